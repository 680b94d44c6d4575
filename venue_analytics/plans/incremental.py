"""Incremental maintenance: fold new deliveries into stored results.

Review summary: per-business running sums and counts are stored with a
ledger of applied batch ids *in the same snapshot*, so "totals updated" and
"batch recorded" commit together; reapplying a batch is a no-op.

City categories: a delivery only changes the cities it mentions.  Stored
business rows are bucketed by a hash of the stripped city, so recomputing
the touched cities reads only their buckets, and the result table swaps
those cities' rows in one snapshot commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.functions.lists import strip_spaces
from venue_analytics.operators import categories as cat
from venue_analytics.operators import reviews as rev
from venue_analytics.schemas import CITY_CATEGORY, REVIEW_SUMMARY, TableSpec
from venue_analytics.sources import keyed_tables as kt

TOTAL_COLUMNS = [f"{c}_{s}" for c in rev.MEAN_COLUMNS for s in ("sum", "n")] + ["votes_sum", "rows"]

REVIEW_SUMMARY_BY_NAME = TableSpec("review_summary", REVIEW_SUMMARY.schema, ("business_id", "name"))


def _totals_schema() -> T.StructType:
    fields = [T.StructField("business_id", T.StringType())]
    for c in TOTAL_COLUMNS:
        fields.append(T.StructField(c, T.DoubleType() if c.endswith("_sum") and c != "votes_sum" else T.LongType()))
    fields.append(T.StructField("batch_id", T.StringType()))
    return T.StructType(fields)


def apply_review_batch(spark: SparkSession, store: str, batch_id: str, batch: DataFrame,
                       business: DataFrame) -> DataFrame:
    """Fold one batch of reviews into the running totals under ``store``.

    Returns the review summary published after the batch.  A batch id that
    is already in the ledger changes nothing.
    """
    schema = _totals_schema()
    current = kt.read_latest(spark, f"{store}/totals", schema)
    if current is not None and not current.where(F.col("batch_id") == batch_id).isEmpty():
        return kt.read_latest(spark, f"{store}/summary", REVIEW_SUMMARY.schema)
    delta = rev.review_aggregates(batch).withColumn("batch_id", F.lit(None).cast("string"))
    marker = spark.range(1).select(
        F.lit(None).cast("string").alias("business_id"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[1:-1]],
        F.lit(batch_id).alias("batch_id"),
    )
    if current is None:
        totals = delta.select(*schema.fieldNames()).unionByName(marker)
    else:
        merged = (
            current.where(F.col("business_id").isNotNull())
            .unionByName(delta.select(*schema.fieldNames()))
            .groupBy("business_id")
            .agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])
            .withColumn("batch_id", F.lit(None).cast("string"))
        )
        totals = merged.unionByName(current.where(F.col("batch_id").isNotNull())).unionByName(marker)
    committed = kt.commit(spark, f"{store}/totals", totals.select(*schema.fieldNames()))
    summary = rev.narrow_summary(
        rev.summarize(committed.where(F.col("business_id").isNotNull()), rev.business_names(business))
    )
    return kt.commit(spark, f"{store}/summary", summary)


def _city(df: DataFrame) -> DataFrame:
    return df.withColumn("_city", strip_spaces(F.col("city")))


def _bucket(c: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def append_business_delivery(spark: SparkSession, store: str, delivery: DataFrame, buckets: int = 64) -> None:
    """Append delivered business rows to the stored rows, bucketed by stripped city."""
    out = _city(delivery).withColumn("city_bucket", _bucket(F.col("_city"), buckets)).drop("_city")
    kt.commit(spark, f"{store}/deliveries", out.repartition("city_bucket"), partition_by=["city_bucket"])


def refresh_city_category(spark: SparkSession, store: str, delivery: DataFrame,
                          buckets: int = 64) -> DataFrame:
    """Append a delivery and recompute city categories for the cities it touches only.

    Ranks of an untouched city depend only on its own rows, so its stored
    rows stay; touched cities get rows computed from all their stored
    business rows, and pairs that vanished disappear with the old rows.
    """
    append_business_delivery(spark, store, delivery, buckets)
    touched = (
        _city(delivery).where(F.col("_city").isNotNull() & (F.col("_city") != ""))
        .select(F.col("_city").alias("city")).distinct()
    )
    touched_buckets = sorted({r[0] for r in touched.select(_bucket(F.col("city"), buckets)).distinct().collect()})
    rows = reduce(
        DataFrame.unionByName,
        [spark.read.parquet(p).where(F.col("city_bucket").isin(touched_buckets))
         for p in kt.committed_paths(spark, f"{store}/deliveries")],
    )
    rows = _city(rows).join(touched.withColumnRenamed("city", "_city"), "_city", "left_semi").drop("_city", "city_bucket")
    fresh = cat.city_category(rows)
    stored = kt.read_latest(spark, f"{store}/city_category", CITY_CATEGORY.schema)
    if stored is None:
        result = fresh
    else:
        result = stored.join(touched, "city", "left_anti").unionByName(fresh)
    return kt.commit(spark, f"{store}/city_category", kt.conform(result, CITY_CATEGORY))

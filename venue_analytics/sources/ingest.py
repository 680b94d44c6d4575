"""Ingestion under declared schemas with a quarantine for rows that cannot be used.

Every input row ends in exactly one of two tables: the validated rows,
unchanged, or the quarantine, unchanged plus the first failed check as
``reason``.  Checks are native predicates evaluated in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.lists import strip_spaces
from venue_analytics.schemas import BUSINESSES, LOCATION_REQUESTS, REVIEWS
from venue_analytics.sources.tables import table_path


@dataclass
class Ingested:
    valid: DataFrame
    quarantine: DataFrame


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_spaces(c) == F.lit(""))


def _bad_point() -> Column:
    return ~F.col("latitude").between(-90.0, 90.0) | ~F.col("longitude").between(-180.0, 180.0)


def _missing_point() -> Column:
    return F.col("latitude").isNull() | F.col("longitude").isNull()


def split_by_reason(df: DataFrame, checks: list[tuple[str, Column]]) -> Ingested:
    """Tag each row with its first failed check; valid rows have none."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    return Ingested(
        valid=tagged.where(F.col("reason").isNull()).drop("reason"),
        quarantine=tagged.where(F.col("reason").isNotNull()),
    )


def ingest_businesses(df: DataFrame) -> Ingested:
    return split_by_reason(df, [
        ("missing_id", _blank(F.col("business_id"))),
        ("missing_coordinates", _missing_point()),
        ("bad_coordinates", _bad_point()),
    ])


def ingest_reviews(df: DataFrame) -> Ingested:
    return split_by_reason(df, [
        ("missing_id", _blank(F.col("review_id"))),
        ("missing_business", _blank(F.col("business_id"))),
        ("missing_date", F.col("date").isNull()),
        ("bad_stars", F.col("stars").isNotNull() & ~F.col("stars").between(1.0, 5.0)),
    ])


def ingest_location_requests(df: DataFrame) -> Ingested:
    """Retried requests (rows sharing a request_id) collapse to one before checks."""
    return split_by_reason(df.dropDuplicates(["request_id"]), [
        ("missing_user", _blank(F.col("user_id"))),
        ("missing_coordinates", _missing_point()),
        ("bad_coordinates", _bad_point()),
    ])


SCHEMAS = {"businesses": BUSINESSES, "reviews": REVIEWS, "location_requests": LOCATION_REQUESTS}
RULES = {"businesses": ingest_businesses, "reviews": ingest_reviews, "location_requests": ingest_location_requests}


def ingest(spark: SparkSession, source: str, table: str, out_dir: str) -> Ingested:
    """Read ``table`` from ``source`` with its declared schema, then write the
    validated rows to ``out_dir/<table>`` and the quarantine to
    ``out_dir/<table>_quarantine``; returns both read back from storage."""
    raw = spark.read.schema(SCHEMAS[table]).parquet(table_path(source, table))
    result = RULES[table](raw)
    valid_path, quarantine_path = f"{out_dir}/{table}", f"{out_dir}/{table}_quarantine"
    result.valid.write.mode("errorifexists").parquet(valid_path)
    result.quarantine.write.mode("errorifexists").parquet(quarantine_path)
    return Ingested(
        valid=spark.read.schema(result.valid.schema).parquet(valid_path),
        quarantine=spark.read.schema(result.quarantine.schema).parquet(quarantine_path),
    )

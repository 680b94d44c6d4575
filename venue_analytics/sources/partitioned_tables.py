"""Keyed tables in folders, of which an upsert rewrites only those that it changes.

The folder of a row follows from the row: the month of a review, or a hash of
the key where no column suits (:func:`hash_folder`).  A delivery is compared
with the stored rows of its keys; the folders of changed rows, old and new,
are then rewritten through Spark's dynamic partition overwrite, and all other
files stay as they are.

Applying a delivery again changes nothing, so a run that was interrupted is
mended by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.session import materialize
from venue_analytics.sources.keyed_tables import one_per_key
from venue_analytics.sources.tables import _exists


def month_folder(date: str) -> Column:
    """Folder by calendar month of a wall-clock column, such as ``2020-02``."""
    return F.substring(F.col(date).cast("string"), 1, 7)


def hash_folder(keys: list[str], folders: int) -> Column:
    """One of ``folders`` folders by a hash of the key; a row never moves to another."""
    return F.lpad(F.pmod(F.xxhash64(*keys), F.lit(folders)).cast("string"), 6, "0")


def read_folders(spark: SparkSession, path: str, schema: T.StructType, folder: str = "folder") -> DataFrame:
    """The stored rows with their folder; filters on it read only those folders.  No rows if nothing is stored."""
    full = T.StructType([*schema.fields, T.StructField(folder, T.StringType())])
    return spark.read.schema(full).parquet(path) if _exists(spark, path) else spark.createDataFrame([], full)


def upsert_folders(spark: SparkSession, path: str, delivery: DataFrame, keys: list[str], place: Column, *,
                   version: list[str] | None = None, folder: str = "folder") -> DataFrame:
    """Fold ``delivery`` into the table at ``path`` and report what that changed.

    With ``version``, the row of a key with the greatest values in these
    columns wins, stored or delivered, null lowest; without it the delivered
    row wins.  Of several delivered rows of a key the greatest counts.  Rows
    with a null in ``keys`` are left out.

    Returns one row for each folder that holds rows or held some before the
    upsert changed it: ``folder``, ``rows`` (afterwards) and ``rewritten``.
    """
    columns = delivery.columns
    order = version or [c for c in columns if c not in keys]
    stored = read_folders(spark, path, delivery.schema, folder)
    fresh = one_per_key(delivery.dropna(subset=keys).select(*keys, *order, *[c for c in columns if c not in keys and c not in order]), keys)
    new, old = F.struct(*[f"new.{c}" for c in order]), F.struct(*[f"old.{c}" for c in order])
    known = F.col(f"old.{folder}").isNotNull()
    better = new > old if version else ~new.eqNullSafe(old)
    changed = materialize(fresh.withColumn(folder, place).alias("new").join(
        stored.select(*keys, *order, folder).alias("old"), [F.col(f"new.{k}") == F.col(f"old.{k}") for k in keys], "left"
    ).where(~known | better).select("new.*", F.col(f"old.{folder}").alias("left_folder")), "changed-rows")
    # One value per folder, of which a table has few.
    touched = [r[0] for r in changed.select(F.explode(F.array(folder, "left_folder"))).where("col IS NOT NULL").distinct().collect()]
    if touched:
        rows = changed.drop("left_folder").dropDuplicates(keys)
        kept = stored.where(F.col(folder).isin(touched)).join(rows.select(*keys), keys, "left_anti")
        rewritten = materialize(kept.select(*columns, folder).unionByName(rows.select(*columns, folder)), "rewritten-folders")
        rewritten.repartition(folder, F.pmod(F.xxhash64(*keys), F.lit(8))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(folder).parquet(path)
        filled = {r[0] for r in rewritten.select(folder).distinct().collect()}
        for name in set(touched) - filled:  # nothing is left to write there, so these are emptied one by one
            rewritten.where(F.lit(False)).drop(folder).write.mode("overwrite").parquet(f"{path}/{folder}={name}")
    held = read_folders(spark, path, delivery.schema, folder).groupBy(folder).agg(F.count("*").alias("rows"))
    marks = spark.createDataFrame([(name,) for name in touched], f"`{folder}` string").withColumn("touched", F.lit(True))
    return held.join(F.broadcast(marks), folder, "full").select(
        folder, F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("touched", F.lit(False)).alias("rewritten"))

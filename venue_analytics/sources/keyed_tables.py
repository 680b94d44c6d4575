"""Keyed result tables on plain Parquet: conform, upsert, versioned commits, preview.

A keyed table is a folder of immutable snapshots ``v=<n>``.  An upsert
reads the latest committed snapshot, replaces the rows whose key occurs in
the batch, and writes the result as snapshot ``n + 1``: never over the one
being read.  Spark's commit protocol writes ``_SUCCESS`` last, and readers
only see snapshots that have it, so a job that dies mid-write leaves no
half-written table visible and a rerun simply writes the next snapshot.
Reapplying a batch yields the same rows, so reruns are idempotent.

The merge is a left-anti join plus a union: a full rewrite per batch, the
plain-file stand-in for a table format's MERGE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.schemas import TableSpec

_INT_RANGES = {
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.ByteType: (-(2**7), 2**7 - 1),
}


def _narrow(c: Column, name: str, target: T.DataType) -> Column:
    """Cast to the stored type; an integer outside the target range fails the job."""
    for kind, (lo, hi) in _INT_RANGES.items():
        if isinstance(target, kind):
            return F.when(
                c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))),
                F.raise_error(F.concat(F.lit(f"value out of range for {name}: "), c.cast("string"))),
            ).otherwise(c).cast(target).alias(name)
    return c.cast(target).alias(name)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Match columns by name, put them in stored order and narrow them to stored types."""
    missing = [f.name for f in spec.schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: missing columns {missing}")
    return df.select(*[_narrow(F.col(f.name), f.name, f.dataType) for f in spec.schema.fields])


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by the remaining columns, so reruns agree."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in others])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def upsert(stored: DataFrame | None, batch: DataFrame, keys: list[str] | tuple[str, ...],
           required: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Stored rows whose key is absent from the batch, plus the batch's rows.

    Batch rows with a null in a ``required`` key column (all key columns by
    default) are rejected; other key columns match null to null.  A key
    occurring twice in the batch keeps one row, so the stored table never
    holds a key twice.  Stored rows and batch meet by a merge join: a batch
    can hold as many keys as the table, too many to send to every executor.
    """
    keys = list(keys)
    required = keys if required is None else list(required)
    ok = batch
    for k in required:
        ok = ok.where(F.col(k).isNotNull())
    ok = one_per_key(ok, keys)
    if stored is None:
        return ok
    batch_keys = ok.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = [stored[k].eqNullSafe(batch_keys[f"_k_{k}"]) for k in keys]
    kept = stored.hint("merge").join(batch_keys.hint("merge"), cond, "left_anti")
    return kept.unionByName(ok)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot numbers under ``root`` that finished writing."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The latest committed snapshot, or None when the table has none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/v={versions[-1]:08d}")


def commit(spark: SparkSession, root: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot and return it read back from storage.

    The read-back cuts the lineage: later steps depend on the durable files,
    not on recomputing the inputs.
    """
    versions = committed_versions(spark, root)
    fs, p = _fs(spark, root)
    n = (max(versions) if versions else 0) + 1
    while fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"v={n:08d}")):
        n += 1  # skip a snapshot folder left by an interrupted write
    target = f"{root}/v={n:08d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders of every committed snapshot under ``root``, oldest first."""
    return [f"{root}/v={n:08d}" for n in committed_versions(spark, root)]


def upsert_table(spark: SparkSession, root: str, batch: DataFrame, spec: TableSpec,
                 required: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Conform a batch and upsert it into the keyed table at ``root``; returns the new snapshot."""
    conformed = conform(batch, spec)
    stored = read_latest(spark, root, spec.schema)
    return commit(spark, root, upsert(stored, conformed, spec.key, required))


def preview(df: DataFrame, keys: list[str] | tuple[str, ...], n: int = 10) -> DataFrame:
    """The first n rows in key order (nulls first), as an operator checks a table."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def write_table(df: DataFrame, path: str | None = None, format: str = "parquet", mode: str = "append",
                **options: str) -> None:
    """Write through any installed connector (Parquet by default) with options."""
    writer = df.write.format(format).mode(mode).options(**options)
    if path is None:
        writer.save()
    else:
        writer.save(path)


# Tables kept by streams: plain Parquet with one folder per micro-batch, which
# holds the rows that the batch changed.

BATCH_COLUMN = "_batch"


def append_changes(table: str, changes: DataFrame, batch_id: int) -> None:
    """Record one micro-batch's changed rows; replaying a batch overwrites its own folder and no other."""
    changes.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(table)


def read_current(spark: SparkSession, table: str, keys: list[str] | tuple[str, ...], schema: T.StructType) -> DataFrame:
    """The current table: of each key, the row that the latest micro-batch recorded."""
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(table)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), BATCH_COLUMN).alias("row"))
    return latest.select("row.*")

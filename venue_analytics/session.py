"""Session settings and the shared storage folder used for durable intermediates."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "venue_analytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Durable intermediates, streaming checkpoints and stored tables of a run
    live there, so they survive the loss of any executor.  The setting is
    read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "venue_analytics", f"{label}-{uuid.uuid4().hex[:12]}")


def spread(df, *cols: str):
    """Hash-partition ``df`` on ``cols`` into ``spark.sql.shuffle.partitions`` parts.

    Used on the small side of an exploding join (requests), before the
    explosion: moving the raw rows is the cheapest shuffle in the plan, and a
    fixed partition count keeps adaptive execution from merging a few
    kilobytes of input into one task that then emits millions of pairs.
    Partitioning on the later aggregation key also lets those aggregations
    and windows run without another exchange.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def dealt_join(left, right, *cols: str):
    """Inner join on ``cols`` in which both sides are dealt over the tasks and neither is broadcast.

    Used where ``right`` was exploded from packed columns.  Spark takes the size of
    its files for the size of the rows, so it would send many times what it
    expects through the driver to every executor.
    """
    return spread(left, *cols).join(spread(right, *cols).hint("merge"), list(cols))


def durable(df):
    """Materialize ``df`` as a reliable checkpoint in the shared checkpoint folder.

    Used where a table is read several times and must be identical each
    time (ids assigned by ``monotonically_increasing_id``), and to cut the
    lineage of iterative jobs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(df, column: str):
    """The distinct non-null values of ``column``, each with a number ``n`` that stays the same.

    Joins and shuffles that repeat an id very often move the number in its place.
    """
    return materialize(df.select(column).where(F.col(column).isNotNull()).distinct().withColumn(
        "n", F.monotonically_increasing_id()), f"numbered-{column}")


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    For small intermediates read by several branches of one plan: each
    branch then reads the files instead of recomputing the inputs, and the
    files survive the loss of the executors that produced them.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

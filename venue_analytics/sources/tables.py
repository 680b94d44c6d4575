"""Scans of the input tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from venue_analytics.schemas import GUEST_REVIEWS, INPUTS


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table (a Parquet file or folder) in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


# JSON Lines export file names accepted for each input when no Parquet table exists.
JSON_EXPORT_NAMES = {
    "businesses": ["businesses.json", "business.json"],
    "reviews": ["reviews.json", "review.json"],
    "reviewers": ["reviewers.json", "user.json"],
    "location_requests": ["location_requests.json", "userlocation.json"],
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read an input table with its declared schema.

    ``<name>.parquet`` is preferred.  Without it, a JSON Lines export of the
    table (``JSON_EXPORT_NAMES``) is read under the same declared schema,
    so jobs run unchanged on raw exports.  The declared schema doubles as
    the projection list: Parquet only decodes the columns a query selects,
    and filters on them reach the scan.
    """
    schema = schema if schema is not None else INPUTS[name]
    parquet = table_path(data_dir, name)
    if not _exists(spark, parquet):
        for candidate in JSON_EXPORT_NAMES.get(name, []):
            path = os.path.join(data_dir, candidate)
            if _exists(spark, path):
                return read_json(spark, path, schema)
    return spark.read.schema(schema).parquet(parquet)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines, with a declared schema when given, inferred otherwise.

    With a schema, a malformed line becomes a row of nulls instead of
    failing the job or changing column types.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviewers")


def location_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_requests")


def guest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guest_reviews", GUEST_REVIEWS)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Name DataFrames as temporary views so they can be queried with ``spark.sql``.

    SQL over the views compiles to the same plans as the DataFrame API, so
    either can express a job.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def load_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four inputs of a data folder, by table name."""
    return {name: read_table(spark, data_dir, name) for name in INPUTS}

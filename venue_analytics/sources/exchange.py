"""Files exchanged with others: JSON Lines as they arrive, and CSV for spreadsheets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.sources.ingest import Ingested

# Quotes are doubled, as spreadsheets do; white space and backslashes mean nothing.
CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
#: Records of one CSV file: quoted line breaks keep a reader from splitting files, so none may be large.
CSV_RECORDS = 500_000


def load_json_lines(spark: SparkSession, source: str, schema: T.StructType, out_dir: str) -> Ingested:
    """Load a JSON Lines delivery under its declared schema; damaged lines are set aside with their text.

    A line is damaged if it is not one complete JSON object or a field holds a
    value that its declared type can't take.  Fields that are left out are
    null.  Whole lines go to ``out_dir/rows``, the others as ``line`` to
    ``out_dir/damaged``; together they are the delivery.
    """
    full = T.StructType([*schema.fields, T.StructField("_line", T.StringType())])
    read = spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line").json(source)
    staged = f"{out_dir}/read"  # written once, as both tables come from it
    read.write.parquet(staged)
    rows = spark.read.schema(full).parquet(staged)
    rows.where("_line IS NULL").drop("_line").write.parquet(f"{out_dir}/rows")
    rows.where("_line IS NOT NULL").select(F.col("_line").alias("line")).write.parquet(f"{out_dir}/damaged")
    return Ingested(valid=spark.read.schema(schema).parquet(f"{out_dir}/rows"),
                    quarantine=spark.read.schema("line string").parquet(f"{out_dir}/damaged"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV that any spreadsheet opens and :func:`read_csv` gives back exactly: null is nothing, an empty text ``""``."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=str(CSV_RECORDS)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of :func:`write_csv` with their declared types."""
    # What stands for null must not be a text that may occur; a fresh random one can't.
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue="", nullValue=uuid.uuid4().hex).csv(path)

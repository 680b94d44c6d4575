"""Structured Streaming jobs over the review and request feeds.

Each job reads a stream and keeps its progress and running state (per-
business totals, current review versions, seen request ids, hourly counts)
in Spark's state store under its checkpoint folder.  Every micro-batch
emits only the keys it changed, and ``foreachBatch`` writes them to that
batch's folder of a Parquet table: a replayed batch overwrites its own
folder, so restarts neither lose nor double count, and no batch rewrites the
whole table.  Read the current
table with ``keyed_tables.read_current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from venue_analytics.functions.clock import utc_wall_clock
from venue_analytics.functions.geo import with_geohash
from venue_analytics.operators import recommend as rec
from venue_analytics.operators import reviews as rev
from venue_analytics.schemas import REVIEW_SUMMARY, REVIEWS, TableSpec
from venue_analytics.sources import keyed_tables as kt

REVIEW_SUMMARY_BY_NAME = TableSpec("review_summary", REVIEW_SUMMARY.schema, ("business_id", "name"))
CURRENT_REVIEWS = TableSpec("current_reviews", REVIEWS, ("review_id",))
RECOMMENDATIONS = TableSpec(
    "recommendations",
    T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("user_id", T.StringType()),
        T.StructField("business", T.ArrayType(T.StringType())),
    ]),
    ("request_id",),
)
HOURLY_REQUESTS = TableSpec(
    "hourly_requests",
    T.StructType([
        T.StructField("geokey", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("requests", T.LongType()),
    ]),
    ("geokey", "hour_start"),
)
DAILY_REVIEWS = TableSpec(
    "daily_reviews",
    T.StructType([
        T.StructField("business_id", T.StringType()), T.StructField("day", T.DateType()),
        T.StructField("reviews", T.LongType()),
    ]),
    ("business_id", "day"),
)


def _start(df: DataFrame, checkpoint: str, handler, output_mode: str = "update",
           trigger_once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def review_summary_stream(reviews: DataFrame, business: DataFrame, table: str, checkpoint: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Keep the per-business review summary current as reviews stream in.

    Running sums and counts per business_id are a streaming aggregation;
    each micro-batch emits the businesses it changed, which are joined with
    the static business names and recorded as changed summary rows.
    """
    totals = rev.review_aggregates(reviews)
    names = rev.business_names(business)

    def handle(batch: DataFrame, batch_id: int) -> None:
        summary = kt.conform(rev.narrow_summary(rev.summarize(batch, names)), REVIEW_SUMMARY_BY_NAME)
        kt.append_changes(table, summary, batch_id)

    return _start(totals, checkpoint, handle, "update", trigger_once)


def current_reviews_stream(reviews: DataFrame, table: str, checkpoint: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Maintain the current version of every review from the review stream.

    The state store keeps, per review_id, the greatest version by (date,
    stars, useful, funny, cool, user_id, business_id, text), so a
    late-arriving older version never replaces a newer one and exact
    re-deliveries change nothing.
    """
    order = rev.CURRENT_VERSION_COLUMNS
    others = [c for c in REVIEWS.fieldNames() if c != "review_id" and c not in order]
    best = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.max(F.struct(*order, *others)).alias("v"))
        .select("review_id", *[F.col(f"v.{c}").alias(c) for c in REVIEWS.fieldNames() if c != "review_id"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        kt.append_changes(table, kt.conform(batch, CURRENT_REVIEWS), batch_id)

    return _start(best, checkpoint, handle, "update", trigger_once)


def recommendations_stream(requests: DataFrame, business: DataFrame, table: str, checkpoint: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Answer each streamed request once, against the static business table.

    Retries of an already answered request_id are dropped by the state
    store, so every request is answered in exactly one micro-batch.
    """
    fresh = requests.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers = kt.conform(rec.recommend_per_request(batch, business), RECOMMENDATIONS)
        kt.append_changes(table, answers, batch_id)

    return _start(fresh, checkpoint, handle, "append", trigger_once)


def hourly_request_counts_stream(requests: DataFrame, table: str, checkpoint: str,
                                 trigger_once: bool = True) -> StreamingQuery:
    """Distinct requests per (geohash-5 cell, UTC hour), late rows included.

    Retries are dropped by request_id in the state store; counts are a
    running aggregation whose changed rows are recorded each micro-batch.
    No watermark is set because a row late by any amount still counts.
    """
    counts = (
        with_geohash(requests.dropDuplicates(["request_id"]), "latitude", "longitude", 5, "geokey")
        .select(
            "geokey",
            F.date_trunc("hour", utc_wall_clock(F.col("timestamp"))).cast("timestamp_ntz").alias("hour_start"),
        )
        .where(F.col("geokey").isNotNull())
        .groupBy("geokey", "hour_start")
        .agg(F.count(F.lit(1)).alias("requests"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        kt.append_changes(table, kt.conform(batch, HOURLY_REQUESTS), batch_id)

    return _start(counts, checkpoint, handle, "update", trigger_once)


def daily_review_counts_stream(reviews: DataFrame, table: str, checkpoint: str, lateness: str = "7 days",
                               trigger_once: bool = True) -> StreamingQuery:
    """Final review counts per (business, review day), emitted once the lateness
    allowance has passed; rows later than that are dropped by the watermark."""
    # Event time must be an instant: read the wall-clock date as UTC, so the
    # one-day windows (aligned to UTC midnight) are the calendar days of date.
    seconds = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("date"))
    counts = (
        reviews.where(F.col("business_id").isNotNull())
        .withColumn("event_time", F.timestamp_seconds(seconds))
        .withWatermark("event_time", lateness)
        .groupBy("business_id", F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(
            "business_id",
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
            "reviews",
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        kt.append_changes(table, kt.conform(batch, DAILY_REVIEWS), batch_id)

    return _start(counts, checkpoint, handle, "append", trigger_once)

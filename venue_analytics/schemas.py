"""Declared schemas of the four inputs and of the stored (keyed) result tables.

Inputs are always read with these schemas, never inferred, so a malformed
delivery cannot change a column's type and no inference pass scans the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from venue_analytics.functions.clock import WEEKDAYS

S, D, L = T.StringType(), T.DoubleType(), T.LongType()

HOURS = T.StructType([T.StructField(d, S) for d in WEEKDAYS])

BUSINESSES = T.StructType([
    T.StructField("business_id", S),
    T.StructField("name", S),
    T.StructField("address", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("postal_code", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("stars", D),
    T.StructField("review_count", L),
    T.StructField("is_open", L),
    T.StructField("categories", S),
    T.StructField("hours", HOURS),
])

REVIEWS = T.StructType([
    T.StructField("review_id", S),
    T.StructField("user_id", S),
    T.StructField("business_id", S),
    T.StructField("stars", D),
    T.StructField("useful", L),
    T.StructField("funny", L),
    T.StructField("cool", L),
    T.StructField("text", S),
    T.StructField("date", T.TimestampNTZType()),
])

# Reviews taken over from partner travel sites; their authors have no account here.
GUEST_REVIEWS = T.StructType([
    T.StructField("guest_review_id", L),
    T.StructField("business_id", S),
    T.StructField("stars", D),
    T.StructField("text", S),
    T.StructField("date", T.TimestampNTZType()),
])

# The eleven compliment counters of a reviewer, in stored column order.
COMPLIMENTS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]

REVIEWERS = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("name", S),
        T.StructField("review_count", L),
        T.StructField("member_since", T.TimestampNTZType()),
        T.StructField("useful", L),
        T.StructField("funny", L),
        T.StructField("cool", L),
        T.StructField("elite", S),
        T.StructField("friends", S),
        T.StructField("fans", L),
        T.StructField("average_stars", D),
    ]
    + [T.StructField(c, L) for c in COMPLIMENTS]
)

LOCATION_REQUESTS = T.StructType([
    T.StructField("request_id", L),
    T.StructField("user_id", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("timestamp", L),
    T.StructField("category", T.ArrayType(S)),
])

INPUTS: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "location_requests": LOCATION_REQUESTS,
}


@dataclass(frozen=True)
class TableSpec:
    """A stored result table: column names and types in stored order, and its key."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]


F32, I32 = T.FloatType(), T.IntegerType()

CITY_CATEGORY = TableSpec(
    "city_category",
    T.StructType([
        T.StructField("city", S), T.StructField("category", S),
        T.StructField("total", F32), T.StructField("rn", I32),
    ]),
    ("city", "category"),
)

REVIEW_SUMMARY = TableSpec(
    "review_summary",
    T.StructType([
        T.StructField("business_id", S), T.StructField("name", S),
        T.StructField("stars_avg", F32), T.StructField("funny_avg", F32),
        T.StructField("cool_avg", F32), T.StructField("useful_avg", F32),
        T.StructField("total_votes", I32),
    ]),
    ("business_id",),
)

USER_SUMMARY = TableSpec(
    "user_summary",
    T.StructType([
        T.StructField("user_id", S), T.StructField("name", S),
        T.StructField("average_stars", F32), T.StructField("total_elite", I32),
        T.StructField("total_friends", I32), T.StructField("total_votes", I32),
        T.StructField("total_compliments", I32),
    ]),
    ("user_id",),
)

BUSINESS_RECOMMENDATION = TableSpec(
    "business_recommendation",
    T.StructType([T.StructField("user_id", S), T.StructField("business", T.ArrayType(S))]),
    ("user_id",),
)

STORED_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (CITY_CATEGORY, REVIEW_SUMMARY, USER_SUMMARY, BUSINESS_RECOMMENDATION)
}

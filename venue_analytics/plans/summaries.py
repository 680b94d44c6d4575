"""The four summary jobs and the intermediate results they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.geo import with_geohash
from venue_analytics.functions.hours import day_value, parse_day
from venue_analytics.functions.clock import WEEKDAYS
from venue_analytics.operators import categories as cat
from venue_analytics.operators import recommend as rec
from venue_analytics.operators import reviews as rev
from venue_analytics.operators import proximity as prox
from venue_analytics.operators import users as usr
from venue_analytics.sources import tables as src


# City categories -----------------------------------------------------------

def category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_tokens(src.businesses(spark, data_dir))


def city_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.count_city_categories(cat.category_tokens(src.businesses(spark, data_dir)))


def city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.city_category(src.businesses(spark, data_dir))


def city_category_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.city_category_corrected(src.businesses(spark, data_dir))


def top_categories_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.top_categories_per_city(src.businesses(spark, data_dir))


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_cooccurrence(src.businesses(spark, data_dir))


# Review summary ------------------------------------------------------------

def review_business_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_business_join(src.reviews(spark, data_dir), src.businesses(spark, data_dir))


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_summary(src.businesses(spark, data_dir), src.reviews(spark, data_dir))


def review_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_summary_corrected(src.businesses(spark, data_dir), src.reviews(spark, data_dir))


def review_summary_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.review_summary_deduplicated(src.businesses(spark, data_dir), src.reviews(spark, data_dir))


# User summary --------------------------------------------------------------

def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usr.user_summary(src.reviewers(spark, data_dir))


def user_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return usr.user_summary_corrected(src.reviewers(spark, data_dir))


def elite_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usr.elite_year_counts(src.reviewers(spark, data_dir))


# Business recommendation ---------------------------------------------------

def business_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    b = with_geohash(src.businesses(spark, data_dir), "latitude", "longitude", 9, "geohash9")
    return b.select("business_id", "geohash9", F.substring("geohash9", 1, 5).alias("geohash5"))


def request_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    r = with_geohash(src.location_requests(spark, data_dir), "latitude", "longitude", 5, "geokey")
    return r.select("request_id", "user_id", "geokey")


def business_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.popularity(src.businesses(spark, data_dir))


def business_hours_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven (day, hours) rows per business row; a missing record gives '' days."""
    b = src.businesses(spark, data_dir)
    days = F.array(*[
        F.struct(F.lit(d).alias("day"),
                 F.when(F.col("hours").isNull(), F.lit("")).otherwise(day_value(F.col("hours"), d)).alias("hours"))
        for d in WEEKDAYS
    ])
    return b.select("business_id", F.inline(days))


def weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed days only, as opening and closing second of day."""
    b = src.businesses(spark, data_dir)
    days = F.array(*[
        F.struct(F.lit(d).alias("day"), parse_day(day_value(F.col("hours"), d)).alias("span")) for d in WEEKDAYS
    ])
    return (
        b.select("business_id", F.inline(days))
        .where(F.col("span").isNotNull())
        .select("business_id", "day", F.col("span.open_s").alias("open_s"), F.col("span.close_s").alias("close_s"))
    )


def prepared_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.prepare_requests(src.location_requests(spark, data_dir))


def same_cell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.same_cell_pairs(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def eligible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.eligible_pairs(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def ranked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.ranked_candidates(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def business_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def business_recommendation_latest_request(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = rec.latest_request_per_user(src.location_requests(spark, data_dir))
    return rec.recommend(latest, src.businesses(spark, data_dir))


def business_recommendation_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommend_per_request(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.recommendation_reach(business_recommendation(spark, data_dir))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.unanswered_requests(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def category_supply_demand_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.category_supply_demand_by_cell(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


# DuckDB statements stating what the per-row jobs above return.
_DAYS_SQL = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']"
_DAY_VALUES_SQL = ("[hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday, "
                   "hours.Saturday, hours.Sunday]")

BUSINESS_GEOHASH_SQL = f"""
SELECT business_id, {rec.geohash_sql('latitude', 'longitude', 9)} AS geohash9,
       {rec.geohash_sql('latitude', 'longitude', 5)} AS geohash5
FROM businesses
"""

REQUEST_GEOHASH_SQL = f"""
SELECT request_id, user_id, {rec.geohash_sql('latitude', 'longitude', 5)} AS geokey FROM location_requests
"""

BUSINESS_POPULARITY_SQL = "SELECT business_id, (review_count * stars)::FLOAT AS popularity FROM businesses"

BUSINESS_HOURS_MAP_SQL = f"""
SELECT business_id, unnest({_DAYS_SQL}) AS day,
       unnest(CASE WHEN hours IS NULL THEN ['', '', '', '', '', '', ''] ELSE {_DAY_VALUES_SQL} END) AS hours
FROM businesses
"""

_PAT = "'^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$'"

WEEKLY_SCHEDULE_SQL = f"""
SELECT business_id, day,
       (TRY_CAST(regexp_extract(v, {_PAT}, 1) AS INT) * 3600 + TRY_CAST(regexp_extract(v, {_PAT}, 2) AS INT) * 60)
         AS open_s,
       (TRY_CAST(regexp_extract(v, {_PAT}, 3) AS INT) * 3600 + TRY_CAST(regexp_extract(v, {_PAT}, 4) AS INT) * 60)
         AS close_s
FROM (SELECT business_id, unnest({_DAYS_SQL}) AS day, unnest({_DAY_VALUES_SQL}) AS v
      FROM businesses WHERE hours IS NOT NULL)
WHERE regexp_matches(v, {_PAT})
  AND TRY_CAST(regexp_extract(v, {_PAT}, 1) AS INT) <= 23 AND TRY_CAST(regexp_extract(v, {_PAT}, 2) AS INT) <= 59
  AND TRY_CAST(regexp_extract(v, {_PAT}, 3) AS INT) <= 23 AND TRY_CAST(regexp_extract(v, {_PAT}, 4) AS INT) <= 59
"""


def recommendations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, three most popular open matching businesses within 1 km."""
    return prox.recommendations_within_radius(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def nearest_open_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, five nearest open matching businesses within 5 km."""
    return prox.nearest_open_businesses(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))

"""Audit, activity, graph, text, sketch and model jobs over the raw inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.clock import WEEKDAYS
from venue_analytics.functions.hours import open_at, weekly_schedule
from venue_analytics.functions.lists import strip_spaces
from venue_analytics.operators import activity as act
from venue_analytics.operators import affinity as aff
from venue_analytics.operators import categories as cat
from venue_analytics.operators import collusion
from venue_analytics.operators import clusters as clu
from venue_analytics.operators import graph as gr
from venue_analytics.operators import models as mdl
from venue_analytics.operators import opening
from venue_analytics.operators import quality as qa
from venue_analytics.operators import reviews as rev
from venue_analytics.operators import scripts as scr
from venue_analytics.operators import sketches as sk
from venue_analytics.operators import text as txt
from venue_analytics.sources import tables as src

DEFAULT_MOMENT = dt.datetime(2020, 2, 14, 19, 30, 0)


# Opening hours --------------------------------------------------------------

def businesses_open_at(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    """Open flag of every business row at one wall-clock moment (inclusive rule)."""
    wd = at.weekday()
    t = at.hour * 3600 + at.minute * 60 + at.second
    b = src.businesses(spark, data_dir)
    return b.select("business_id", open_at(weekly_schedule(F.col("hours")), F.lit(wd), F.lit(t)).alias("is_open"))


def extra_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return opening.extra_opening_hours(src.location_requests(spark, data_dir), src.businesses(spark, data_dir))


def open_businesses_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses open on the hour per (city, weekday, hour).

    Each business row generates its own 168 weekly hours and keeps the open
    ones (a per-row generator, not a join); counting is then a two-level
    aggregation.
    """
    b = src.businesses(spark, data_dir).select(
        "business_id", strip_spaces(F.col("city")).alias("city"), weekly_schedule(F.col("hours")).alias("s")
    ).where(F.col("city").isNotNull() & (F.col("city") != "") & F.col("business_id").isNotNull())
    slots = b.select("business_id", "city", "s", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    wd = (F.col("slot") / 24).cast("int")
    hour = F.col("slot") % 24
    open_slots = slots.where(open_at(F.col("s"), wd, hour * 3600)).select(
        "city", "business_id",
        F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), wd).alias("day"),
        hour.cast("int").alias("hour"),
    )
    return open_slots.groupBy("city", "day", "hour").agg(F.countDistinct("business_id").alias("open_businesses"))


def malformed_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.malformed_hours(src.businesses(spark, data_dir))


# Business and review audits ---------------------------------------------------

def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.orphan_reviews(src.reviews(spark, data_dir), src.businesses(spark, data_dir))


def businesses_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.businesses_without_reviews(src.businesses(spark, data_dir), src.reviews(spark, data_dir))


def review_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.review_count_drift(src.businesses(spark, data_dir), src.reviews(spark, data_dir))


def duplicate_business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.duplicate_business_records(src.businesses(spark, data_dir))


def repeat_reviews_same_user_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.repeat_reviews_same_user_business(src.reviews(spark, data_dir))


def city_business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.city_business_profile(src.businesses(spark, data_dir))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.city_spelling_variants(src.businesses(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.input_quality_report(
        src.businesses(spark, data_dir), src.reviews(spark, data_dir),
        src.reviewers(spark, data_dir), src.location_requests(spark, data_dir),
    )


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: businesses carrying it, their current reviews and mean stars.

    Reviews are reduced to one row per business before meeting categories.
    """
    per_business = (
        rev.current_reviews(src.reviews(spark, data_dir), ["business_id", "stars"])
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("k"))
    )
    sets = cat.business_category_sets(src.businesses(spark, data_dir))
    return (
        sets.join(per_business, "business_id", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
            (F.sum("s") / F.sum("k")).alias("mean_stars"),
        )
    )


# Activity ---------------------------------------------------------------------

def monthly_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.monthly_business_ratings(src.reviews(spark, data_dir))


def business_rating_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.business_rating_volatility(src.reviews(spark, data_dir))


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return scr.review_language_mix(
        src.reviews(spark, data_dir), src.guest_reviews(spark, data_dir), src.businesses(spark, data_dir))


def rolling_90d_business_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.rolling_business_rating(src.reviews(spark, data_dir), 90)


def user_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_review_activity(src.reviews(spark, data_dir), src.reviewers(spark, data_dir))


def business_review_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.business_review_concentration(src.reviews(spark, data_dir))


def late_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.late_reviews(src.reviews(spark, data_dir))


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_rating_bias(src.reviews(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.reviewer_retention(src.reviews(spark, data_dir))


def coordinated_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.coordinated_reviewers(src.reviews(spark, data_dir))


def friends_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    return aff.friends_favourites(src.reviewers(spark, data_dir), src.reviews(spark, data_dir), src.businesses(spark, data_dir))


def also_liked_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    return aff.also_liked_nearby(src.reviews(spark, data_dir), src.businesses(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = cat.business_category_sets(src.businesses(spark, data_dir))
    return act.category_monthly_trend(src.reviews(spark, data_dir), sets)


# Friendship graph -------------------------------------------------------------

def friend_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.friend_degree_distribution(src.reviewers(spark, data_dir))


def unreciprocated_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.unreciprocated_friendships(src.reviewers(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.friend_components(src.reviewers(spark, data_dir))


def reviewer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.reviewer_pagerank(src.reviewers(spark, data_dir))


def user_social_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.user_social_reach(src.reviewers(spark, data_dir))


# Text ---------------------------------------------------------------------------

def top_words_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.top_words_by_star(src.reviews(spark, data_dir))


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.business_keywords(src.reviews(spark, data_dir))


def near_duplicate_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return txt.near_duplicate_pairs(src.reviews(spark, data_dir))


# Sketches -----------------------------------------------------------------------

def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_distinct_reviewers(src.reviews(spark, data_dir))


def approx_median_stars_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_median_stars_by_city(src.reviews(spark, data_dir), src.businesses(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_review_length_quantiles(src.reviews(spark, data_dir))


def approx_frequent_requested_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.frequent_requested_categories(src.location_requests(spark, data_dir))


# Models and clusters --------------------------------------------------------------

def review_star_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.review_star_predictions(src.reviews(spark, data_dir))


def user_business_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.user_business_rating_predictions(src.reviews(spark, data_dir))


def business_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clu.metro_summary(src.businesses(spark, data_dir))


# DuckDB statements stating what some of the jobs above return.
_PAT = "'^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$'"


def _valid_sql(v: str) -> str:
    h = [f"TRY_CAST(regexp_extract({v}, {_PAT}, {i}) AS INT)" for i in range(1, 5)]
    return (f"coalesce(regexp_matches({v}, {_PAT}) AND {h[0]} <= 23 AND {h[1]} <= 59 AND {h[2]} <= 23 "
            f"AND {h[3]} <= 59, false)")


def _open_sql(v: str, t: str) -> str:
    h = [f"TRY_CAST(regexp_extract({v}, {_PAT}, {i}) AS INT)" for i in range(1, 5)]
    s, e = f"({h[0]} * 3600 + {h[1]} * 60)", f"({h[2]} * 3600 + {h[3]} * 60)"
    return (f"coalesce(regexp_matches({v}, {_PAT}) AND {h[0]} <= 23 AND {h[1]} <= 59 AND {h[2]} <= 23 "
            f"AND {h[3]} <= 59 AND CASE WHEN {s} <= {e} THEN {t} BETWEEN {s} AND {e} "
            f"ELSE {t} >= {s} OR {t} <= {e} END, false)")


BUSINESSES_OPEN_AT_SQL = f"""
SELECT business_id, {_open_sql('hours.Friday', str(19 * 3600 + 30 * 60))} AS is_open FROM businesses
"""

OPEN_BUSINESSES_BY_HOUR_SQL = f"""
WITH d AS (SELECT business_id, trim(city, ' ') AS city,
             unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']) AS day,
             unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday, hours.Saturday,
                     hours.Sunday]) AS v
           FROM businesses WHERE trim(city, ' ') <> '' AND business_id IS NOT NULL),
h AS (SELECT d.*, hr FROM d, range(24) t(hr))
SELECT city, day, hr::INTEGER AS hour, count(DISTINCT business_id)::BIGINT AS open_businesses FROM h
WHERE {_open_sql('v', 'hr * 3600')} GROUP BY 1, 2, 3
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
WITH cur AS ({rev.CURRENT_REVIEWS_SQL}),
s AS (SELECT DISTINCT business_id, category FROM ({cat.CATEGORY_TOKENS_SQL})
      WHERE business_id IS NOT NULL AND category <> '')
SELECT s.category, count(DISTINCT s.business_id)::BIGINT AS businesses, count(cur.review_id)::BIGINT AS reviews,
       avg(cur.stars) AS mean_stars
FROM s LEFT JOIN cur ON cur.business_id = s.business_id GROUP BY 1
"""

CATEGORY_MONTHLY_TREND_SQL = f"""
WITH cur AS ({rev.CURRENT_REVIEWS_SQL}),
s AS (SELECT DISTINCT business_id, category FROM ({cat.CATEGORY_TOKENS_SQL})
      WHERE business_id IS NOT NULL AND category <> '')
SELECT s.category, strftime(cur.date, '%Y-%m') AS month, count(*)::BIGINT AS reviews, avg(cur.stars) AS mean_stars
FROM s JOIN cur ON cur.business_id = s.business_id GROUP BY 1, 2
"""

INPUT_QUALITY_REPORT_SQL = f"""
WITH b AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM businesses),
r AS (SELECT *, count(*) OVER (PARTITION BY review_id) AS n FROM reviews),
q AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS n FROM location_requests),
bh AS (SELECT business_id, v FROM (SELECT business_id, unnest([hours.Monday, hours.Tuesday, hours.Wednesday,
         hours.Thursday, hours.Friday, hours.Saturday, hours.Sunday]) AS v FROM businesses))
SELECT * FROM (VALUES
 ('businesses', 'repeated_id', (SELECT count(*) FROM b WHERE n > 1 AND business_id IS NOT NULL)),
 ('businesses', 'no_coordinates', (SELECT count(*) FROM businesses WHERE latitude IS NULL OR longitude IS NULL)),
 ('businesses', 'bad_coordinates', (SELECT count(*) FROM businesses
    WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180)),
 ('businesses', 'no_categories', (SELECT count(*) FROM businesses WHERE categories IS NULL
    OR trim(categories, ' ') = '')),
 ('businesses', 'no_hours', (SELECT count(*) FROM businesses WHERE hours IS NULL)),
 ('businesses', 'bad_hours', (SELECT count(*) FROM businesses WHERE len(list_filter(
    [hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday, hours.Saturday, hours.Sunday],
    lambda v: v IS NOT NULL AND NOT {_valid_sql('v')})) > 0)),
 ('reviews', 'repeated_id', (SELECT count(*) FROM r WHERE n > 1 AND review_id IS NOT NULL)),
 ('reviews', 'unknown_business', (SELECT count(*) FROM reviews WHERE business_id IS NULL OR business_id NOT IN
    (SELECT business_id FROM businesses WHERE business_id IS NOT NULL))),
 ('reviews', 'no_user', (SELECT count(*) FROM reviews WHERE user_id IS NULL)),
 ('reviews', 'no_stars', (SELECT count(*) FROM reviews WHERE stars IS NULL)),
 ('reviewers', 'no_friends', (SELECT count(*) FROM reviewers WHERE friends IS NULL OR friends = 'None')),
 ('location_requests', 'repeated_id', (SELECT count(*) FROM q WHERE n > 1 AND request_id IS NOT NULL)),
 ('location_requests', 'no_coordinates', (SELECT count(*) FROM location_requests
    WHERE latitude IS NULL OR longitude IS NULL)),
 ('location_requests', 'no_category', (SELECT count(*) FROM location_requests
    WHERE category IS NULL OR len(category) = 0))
) t(table_name, defect, rows)
"""

"""Approximate aggregates with bounded memory per group.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
quantile summary behind ``percentile_approx`` are mergeable sketches: each
task builds a fixed-size sketch per group and only sketches cross the
shuffle, so a business or city holding a third of all rows costs no more
memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.lists import strip_spaces
from venue_analytics.operators.recommend import one_row_per_request
from venue_analytics.operators.reviews import current_reviews


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null user_id per business_id (HyperLogLog++).

    ``rsd=0.02`` keeps 4096 registers (about 3 KB) per business and a
    relative standard error near 1.6%, inside a 5% target.
    """
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("reviewers_est"))
    )


def business_cities(business: DataFrame) -> DataFrame:
    """Distinct (business_id, city) with city stripped of spaces, blanks dropped."""
    return (
        business.select("business_id", strip_spaces(F.col("city")).alias("city"))
        .where(F.col("business_id").isNotNull() & F.col("city").isNotNull() & (F.col("city") != ""))
        .distinct()
    )


def approx_median_stars_by_city(reviews: DataFrame, business: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median stars of current reviews per city (rank error 1/accuracy)."""
    cur = current_reviews(reviews, ["business_id", "stars"]).where(F.col("stars").isNotNull())
    joined = cur.join(business_cities(business), "business_id")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx("stars", 0.5, accuracy).alias("median_stars"),
    )


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile text length per star rating."""
    cur = current_reviews(reviews, ["stars", "text"]).where(F.col("stars").isNotNull() & F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    return (
        cur.groupBy(F.col("stars").cast("int").alias("stars"))
        .agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
        .select(
            "stars", "reviews",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def frequent_requested_categories(requests: DataFrame, support: float = 0.0075) -> DataFrame:
    """Categories making up at least ``support`` of all requested elements.

    Counting is a partial aggregation (one row per category per task) and
    the total is a scalar subquery, so memory is bounded by the number of
    distinct categories per task and the counts are exact.
    """
    elements = (
        one_row_per_request(requests)
        .select(F.explode("category").alias("c"))
        .select(strip_spaces(F.col("c")).alias("category"))
        .where(F.col("category").isNotNull() & (F.col("category") != ""))
    )
    counts = elements.groupBy("category").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(support) * total)

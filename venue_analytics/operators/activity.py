"""Review activity over time: monthly and rolling ratings, authors, hot keys, lateness.

All of these start from the current version of each review.  Rolling
windows run over per-day aggregates, so a business's window partition holds
one row per day it was reviewed, however many reviews it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.operators.reviews import CURRENT_REVIEWS_SQL, current_reviews


def monthly_business_ratings(reviews: DataFrame) -> DataFrame:
    """Per (business_id, 'YYYY-MM'): current reviews and their mean stars."""
    cur = current_reviews(reviews, ["business_id", "date", "stars"])
    return cur.groupBy("business_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")
    )


def business_rating_volatility(reviews: DataFrame) -> DataFrame:
    """Per business: months with rated current reviews and the standard deviation of their mean stars.

    Every month weighs the same; with a single month the deviation is null.
    """
    monthly = monthly_business_ratings(reviews).where(F.col("mean_stars").isNotNull())
    return monthly.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("months"), F.stddev_samp("mean_stars").alias("stddev_stars"))


def rolling_business_rating(reviews: DataFrame, days: int = 90) -> DataFrame:
    """Per (business_id, review day): count and mean stars over the trailing window."""
    daily = (
        current_reviews(reviews, ["business_id", "date", "stars"])
        .groupBy("business_id", F.to_date("date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("stars").alias("stars_sum"),
            F.count("stars").alias("stars_n"),
        )
        .withColumn("_d", F.unix_date("day"))
    )
    w = Window.partitionBy("business_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "business_id",
        "day",
        F.sum("n").over(w).alias(f"reviews_{days}d"),
        (F.sum("stars_sum").over(w) / F.sum("stars_n").over(w)).alias(f"mean_stars_{days}d"),
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Authors by the month of their first review, and how many of them write in each month since.

    Columns: ``cohort`` ('YYYY-MM'), ``months_since``, ``authors`` and
    ``share`` of the cohort.  Every delivered row counts in the month of its
    own date.  An author is one row with a set of months, at most one for each
    month of the calendar.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    authors = reviews.where("user_id IS NOT NULL AND date IS NOT NULL").groupBy("user_id").agg(
        F.collect_set(month).alias("months")).withColumn("first", F.array_min("months"))
    counts = authors.select("first", F.explode("months").alias("month")).groupBy(
        "first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("authors"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.select(
        cohort.alias("cohort"), "months_since", "authors",
        (F.col("authors") / F.max("authors").over(Window.partitionBy("first"))).alias("share"))


def user_review_activity(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per author of current reviews: count, first and last date, mean stars, claimed count."""
    per_user = (
        current_reviews(reviews, ["user_id", "date", "stars"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg("stars").alias("mean_stars"),
        )
    )
    listed = users.select("user_id", F.col("review_count").alias("listed_review_count")).where(
        F.col("user_id").isNotNull()
    )
    return per_user.join(listed, "user_id", "left")


def business_review_concentration(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with most current reviews and their share of all of them.

    The current version here breaks date ties by the greatest business_id,
    so only (date, business_id) travel through the shuffle.  The total is a
    scalar subquery; the top-k is a bounded ordered take.
    """
    cur = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.max(F.struct("date", "business_id")).alias("v"))
        .select(F.col("v.business_id").alias("business_id"))
        .where(F.col("business_id").isNotNull())
    )
    counts = cur.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    total = counts.agg(F.sum("reviews")).scalar()
    top = counts.orderBy(F.col("reviews").desc(), F.col("business_id").asc()).limit(k)
    w = Window.orderBy(F.col("reviews").desc(), F.col("business_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "business_id",
        "reviews",
        (F.col("reviews") / total).alias("share"),
    )


def late_reviews(reviews: DataFrame, min_late_days: float = 7.0, block_rows: int = 1_000_000) -> DataFrame:
    """Reviews delivered long after their date, in delivery order.

    Delivery order is (file, row position in file), read from Parquet's
    row-index metadata.  A review is late by how far its date trails the
    latest date delivered before it: within a block of rows by a running
    maximum over preceding rows, so that many tasks share a large file, and
    from earlier blocks by the running maximum of their latest dates (one
    row per block).
    """
    r = reviews.select(
        "review_id", "business_id", "user_id", "date",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"),
    ).withColumn("_block", F.floor(F.col("position") / block_rows))
    in_block = Window.partitionBy("file", "_block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    block_max = r.groupBy("file", "_block").agg(F.max("date").alias("_block_max"))
    earlier = Window.orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("file", "_block", F.max("_block_max").over(earlier).alias("_before_block"))
    j = r.withColumn("_before_in_block", F.max("date").over(in_block)).join(carry, ["file", "_block"])
    high_water = F.greatest(F.col("_before_in_block"), F.col("_before_block"))
    late_days = F.timestamp_diff("SECOND", F.col("date"), high_water) / F.lit(86400.0)
    return (
        j.select(
            "review_id", "business_id", "user_id", "date", "file", "position",
            high_water.alias("delivered_after"), late_days.alias("days_late"),
        )
        .where(F.col("days_late") > min_late_days)
    )


MONTHLY_BUSINESS_RATINGS_SQL = f"""
SELECT business_id, strftime(date, '%Y-%m') AS month, count(*)::BIGINT AS reviews, avg(stars) AS mean_stars
FROM ({CURRENT_REVIEWS_SQL}) GROUP BY 1, 2
"""

BUSINESS_RATING_VOLATILITY_SQL = f"""
SELECT business_id, count(*)::BIGINT AS months, stddev_samp(mean_stars) AS stddev_stars
FROM ({MONTHLY_BUSINESS_RATINGS_SQL}) WHERE mean_stars IS NOT NULL GROUP BY 1
"""

ROLLING_90D_BUSINESS_RATING_SQL = f"""
WITH c AS (SELECT business_id, date::DATE AS day, stars FROM ({CURRENT_REVIEWS_SQL})),
d AS (SELECT DISTINCT business_id, day FROM c)
SELECT d.business_id, d.day, count(*)::BIGINT AS reviews_90d, avg(c.stars) AS mean_stars_90d
FROM d JOIN c ON c.business_id = d.business_id AND c.day BETWEEN d.day - 89 AND d.day
GROUP BY 1, 2
"""

USER_REVIEW_ACTIVITY_SQL = f"""
SELECT c.user_id, count(*)::BIGINT AS reviews, min(date) AS first_date, max(date) AS last_date,
       avg(stars) AS mean_stars, any_value(u.review_count)::BIGINT AS listed_review_count
FROM ({CURRENT_REVIEWS_SQL}) c LEFT JOIN reviewers u ON c.user_id = u.user_id
WHERE c.user_id IS NOT NULL GROUP BY c.user_id
"""

BUSINESS_REVIEW_CONCENTRATION_SQL = """
WITH cur AS (SELECT review_id, arg_max(business_id, (date, business_id)) AS business_id FROM reviews
             WHERE review_id IS NOT NULL GROUP BY 1),
n AS (SELECT business_id, count(*) AS reviews FROM cur WHERE business_id IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY reviews DESC, business_id)::INTEGER AS position, business_id,
       reviews::BIGINT AS reviews, reviews / (SELECT sum(reviews) FROM n) AS share
FROM n ORDER BY reviews DESC, business_id LIMIT 10
"""


def user_rating_bias(reviews: DataFrame) -> DataFrame:
    """Per author: how far their ratings sit above or below each business's mean.

    bias = mean over the author's current reviews of (stars - that business's
    mean stars over all current reviews).  Business means are one row per
    business (partial aggregation) before meeting the reviews.
    """
    cur = current_reviews(reviews, ["user_id", "business_id", "stars"]).where(F.col("stars").isNotNull())
    means = cur.groupBy("business_id").agg(F.avg("stars").alias("business_mean"))
    return (
        cur.where(F.col("user_id").isNotNull())
        .join(means, "business_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("stars").alias("mean_stars"),
            F.avg(F.col("stars") - F.col("business_mean")).alias("bias"),
        )
    )


def category_monthly_trend(reviews: DataFrame, category_sets: DataFrame) -> DataFrame:
    """Per (category, 'YYYY-MM'): current reviews of businesses carrying it and their mean stars.

    Reviews are reduced to one row per (business, month) before meeting the
    (business, category) pairs, so no hot business crosses the join as rows.
    """
    per_business = (
        current_reviews(reviews, ["business_id", "date", "stars"])
        .groupBy("business_id", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("k"))
    )
    return (
        per_business.join(category_sets, "business_id")
        .groupBy("category", "month")
        .agg(F.sum("n").alias("reviews"), (F.sum("s") / F.sum("k")).alias("mean_stars"))
    )


USER_RATING_BIAS_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_REVIEWS_SQL}) WHERE stars IS NOT NULL),
m AS (SELECT business_id, avg(stars) AS business_mean FROM c GROUP BY 1)
SELECT c.user_id, count(*)::BIGINT AS reviews, avg(stars) AS mean_stars, avg(stars - business_mean) AS bias
FROM c JOIN m ON c.business_id = m.business_id WHERE c.user_id IS NOT NULL GROUP BY 1
"""

REVIEWER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', date) AS m FROM reviews WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(m) AS first FROM a GROUP BY 1),
n AS (SELECT first, count(*) AS size FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, m)::INTEGER AS months_since,
       count(*)::BIGINT AS authors, count(*) / any_value(size) AS share
FROM a JOIN f USING (user_id) JOIN n USING (first) GROUP BY first, m
"""

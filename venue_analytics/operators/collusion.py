"""Accounts that act together: the same ratings of the same businesses at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.operators.reviews import CURRENT_REVIEWS_SQL, current_reviews
from venue_analytics.session import materialize, numbered


def coordinated_reviewers(reviews: DataFrame, least: int = 3, days: int = 7) -> DataFrame:
    """Pairs of accounts that agree on ``least`` or more businesses.

    They agree on a business if each has a current review of it with equal
    stars, at most ``days`` apart.  ``share`` relates these businesses to all
    that the account with fewer of them reviewed.

    A business with very many reviews would bring together nearly everybody.
    But a pair that agrees on ``least`` businesses also agrees on one that is
    not among the ``least - 1`` most reviewed of either account, so accounts
    meet only through the others; all businesses count once a pair is found.
    They are looked up from the account with fewer ratings, so that one with
    very many adds no more rows to a pair than the other has.
    """
    current = materialize(current_reviews(reviews, ["user_id", "business_id", "stars", "date"]).where(
        "user_id IS NOT NULL AND business_id IS NOT NULL").select(
        "user_id", "business_id", "stars",
        F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("date")).alias("at")).distinct(),
        "current-ratings")
    accounts, places = numbered(current, "user_id"), numbered(current, "business_id")
    ratings = materialize(
        current.join(accounts.withColumnRenamed("n", "account"), "user_id").join(
            places.withColumnRenamed("n", "business"), "business_id").select("account", "business", "stars", "at"), "numbered-ratings")
    reach = days * 86_400_000_000
    visited = ratings.select("account", "business").distinct()
    popularity = visited.groupBy("business").agg(F.count(F.lit(1)).alias("reviewers"))
    by_popularity = Window.partitionBy("account").orderBy(F.desc("reviewers"), "business")
    telling = visited.join(popularity, "business").withColumn("place", F.row_number().over(by_popularity)).where(
        F.col("place") >= least).select("account", "business")
    given = ratings.groupBy("account").agg(F.count(F.lit(1)).alias("given"))
    meeting = ratings.where("stars IS NOT NULL").join(telling, ["account", "business"]).join(given, "account").withColumn(
        "slot", F.floor(F.col("at") / reach))
    near = meeting.withColumn("slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)))
    together = F.abs(F.col("a.at") - F.col("b.at")) <= reach
    same = lambda *columns: [F.col(f"a.{c}") == F.col(f"b.{c}") for c in columns]
    fewer = F.struct("a.given", "a.account") < F.struct("b.given", "b.account")
    pairs = materialize(meeting.alias("a").join(near.alias("b"), [*same("business", "stars", "slot"), together, fewer]).select(
        F.col("a.account").alias("account"), F.col("b.account").alias("other")).distinct(), "meeting-pairs")

    agreed = pairs.join(ratings, "account").alias("a").join(ratings.alias("b"), [
        F.col("a.other") == F.col("b.account"), *same("business", "stars"), together]).groupBy(
        "a.account", "a.other").agg(F.countDistinct("a.business").alias("businesses")).where(F.col("businesses") >= least)
    totals = visited.groupBy(F.col("account").alias("n")).agg(F.count(F.lit(1)).alias("total")).join(accounts, "n")
    side = lambda number, name: totals.select(F.col("n").alias(number), F.struct("user_id", "total").alias(name))
    found = agreed.join(side("account", "one"), "account").join(side("other", "two"), "other")
    return found.select(
        F.least("one.user_id", "two.user_id").alias("user_id"), F.greatest("one.user_id", "two.user_id").alias("other_user_id"),
        "businesses", (F.col("businesses") / F.least("one.total", "two.total")).alias("share"))


# DuckDB statement stating what the job returns.
COORDINATED_REVIEWERS_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_REVIEWS_SQL}) WHERE user_id IS NOT NULL),
n AS (SELECT user_id, count(DISTINCT business_id) AS total FROM c GROUP BY user_id),
p AS (
  SELECT a.user_id, b.user_id AS other_user_id, count(DISTINCT a.business_id) AS businesses
  FROM c a JOIN c b ON a.business_id = b.business_id AND a.stars = b.stars AND a.user_id < b.user_id
    AND a.date <= b.date + INTERVAL 7 DAY AND b.date <= a.date + INTERVAL 7 DAY
  GROUP BY ALL HAVING count(DISTINCT a.business_id) >= 3)
SELECT p.user_id, p.other_user_id, p.businesses, p.businesses / least(x.total, y.total) AS share
FROM p JOIN n x ON x.user_id = p.user_id JOIN n y ON y.user_id = p.other_user_id
"""

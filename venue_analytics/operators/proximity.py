"""Radius searches: recommendations within a distance and nearest open businesses.

Points are blocked on a latitude-band / longitude-cell grid about one
radius wide (``functions.geo.with_radius_block``).  A request lists the up to
nine blocks that can hold a point within the radius, so the equi-join on
(block, category) finds every candidate without a cell-edge miss, and the
exact haversine distance then decides.  Block width adapts to latitude, so
the number of candidates per request stays proportional to local density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.clock import second_of_day, weekday_index
from venue_analytics.functions.geo import haversine_km, explode_neighbour_blocks, with_radius_block
from venue_analytics.functions.hours import open_at, weekly_schedule
from venue_analytics.functions.lists import stripped_pieces
from venue_analytics.session import spread
from venue_analytics.operators.recommend import (
    collect_ranked,
    first_shared_token,
    popularity_expr,
    top_per_group,
)


def within_radius_pairs(requests: DataFrame, business: DataFrame, radius_km: float) -> DataFrame:
    """(request, business row) pairs within the radius, sharing a wanted category
    (stripped pieces) and open at the request time (half-open, overnight rule)."""
    # Copies of a request yield the same pairs; the per-request aggregations
    # downstream absorb them, so requests are only spread, not de-duplicated.
    r = spread(requests, "request_id").select(
        "request_id", "user_id",
        F.col("latitude").alias("rlat"), F.col("longitude").alias("rlon"),
        weekday_index(F.col("timestamp")).alias("wd"), second_of_day(F.col("timestamp")).alias("sec"),
        F.array_distinct("category").alias("wanted"),
    )
    r = r.select("*", F.explode("wanted").alias("token")).where(F.col("token").isNotNull())
    r = explode_neighbour_blocks(r, "rlat", "rlon", radius_km, "block")
    cats = F.array_distinct(F.filter(stripped_pieces(F.col("categories")), lambda p: p != F.lit("")))
    b = business.select(
        "business_id", F.col("latitude").alias("blat"), F.col("longitude").alias("blon"),
        cats.alias("cats"), popularity_expr().alias("popularity"),
        weekly_schedule(F.col("hours")).alias("schedule"),
    )
    b = with_radius_block(b, "blat", "blon", radius_km).where(F.col("block").isNotNull())
    b = b.select("*", F.explode("cats").alias("token"))
    pairs = r.join(b, ["block", "token"])
    distance = haversine_km(F.col("rlat"), F.col("rlon"), F.col("blat"), F.col("blon"))
    # Cheap, selective tests first; conjuncts are evaluated left to right.
    return (
        pairs.where(open_at(F.col("schedule"), F.col("wd"), F.col("sec"), half_open=True))
        .withColumn("distance_km", distance)
        .where((F.col("distance_km") <= radius_km) & first_shared_token())
        .select("request_id", "user_id", "business_id", "popularity", "distance_km")
    )


def recommendations_within_radius(requests: DataFrame, business: DataFrame, radius_km: float = 1.0,
                                  k: int = 3) -> DataFrame:
    """Per request, the k most popular qualifying businesses within the radius."""
    pairs = within_radius_pairs(requests, business, radius_km)
    best = pairs.groupBy("request_id", "user_id", "business_id").agg(F.max("popularity").alias("popularity"))
    return collect_ranked(top_per_group(best, "request_id", k), "request_id", "user_id").select(
        "request_id", "user_id", "business"
    )


def nearest_open_businesses(requests: DataFrame, business: DataFrame, radius_km: float = 5.0,
                            k: int = 5) -> DataFrame:
    """Per request, the k nearest qualifying businesses within the radius, with distances."""
    pairs = within_radius_pairs(requests, business, radius_km)
    best = pairs.groupBy("request_id", "business_id").agg(F.min("distance_km").alias("distance_km"))
    w = Window.partitionBy("request_id").orderBy(F.col("distance_km").asc(), F.col("business_id").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("request_id", F.col("rank").cast("int").alias("rank"), "business_id", "distance_km")
    )


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371.0 * asin(least(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)), 1)))")


def _radius_pairs_sql(radius_km: float) -> str:
    from venue_analytics.operators.recommend import _open_half_open_sql

    return f"""
SELECT r.request_id, r.user_id, b.business_id, (b.review_count * b.stars)::FLOAT AS popularity,
       {_haversine_sql('r.latitude', 'r.longitude', 'b.latitude', 'b.longitude')} AS distance_km
FROM (SELECT DISTINCT * FROM location_requests) r JOIN businesses b
  ON {_haversine_sql('r.latitude', 'r.longitude', 'b.latitude', 'b.longitude')} <= {radius_km}
WHERE r.latitude BETWEEN -90 AND 90 AND r.longitude BETWEEN -180 AND 180
  AND b.latitude BETWEEN -90 AND 90 AND b.longitude BETWEEN -180 AND 180
  AND list_has_any(list_filter(list_transform(string_split(b.categories, ','), lambda x: trim(x, ' ')),
                               lambda x: x <> ''), r.category)
  AND {_open_half_open_sql('b.hours', '(((r.timestamp // 86400) + 3) % 7)', '(r.timestamp % 86400)')}
"""


RECOMMENDATIONS_WITHIN_RADIUS_SQL = f"""
WITH p AS (SELECT request_id, user_id, business_id, max(popularity) AS popularity FROM ({_radius_pairs_sql(1.0)})
           GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY popularity DESC NULLS LAST, business_id) AS rn
      FROM p)
SELECT request_id, user_id, list(business_id ORDER BY rn) AS business FROM k WHERE rn <= 3 GROUP BY 1, 2
"""

NEAREST_OPEN_BUSINESSES_SQL = f"""
WITH p AS (SELECT request_id, business_id, min(distance_km) AS distance_km FROM ({_radius_pairs_sql(5.0)})
           GROUP BY 1, 2)
SELECT request_id, rank::INTEGER AS rank, business_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, business_id) AS rank FROM p)
WHERE rank <= 5
"""

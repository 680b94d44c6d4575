"""Figures that may be published, because none of them speaks of fewer than a few people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.geo import geohash_sql, with_geohash
from venue_analytics.functions.lists import strip_spaces
from venue_analytics.operators.recommend import CELL_PRECISION, one_row_per_request
from venue_analytics.session import materialize


def public_demand(requests: DataFrame, least_people: int = 5, precision: int = CELL_PRECISION) -> DataFrame:
    """Requests per category and area, where at least ``least_people`` different users ask.

    Areas are geohash cells.  What too few people ask for in a cell is counted
    in the next larger one, together with what else is left over there; what
    is left over at the end is never published.
    """
    wanted = F.array_distinct(F.filter(F.transform("category", strip_spaces), lambda c: c != ""))
    # One row per person and cell: all further counts come from these.
    left = materialize(with_geohash(one_row_per_request(requests), "latitude", "longitude", precision, "area").where(
        "area IS NOT NULL").select("area", "user_id", F.explode(wanted).alias("category")).groupBy(
        "category", "area", "user_id").agg(F.count("*").alias("requests")), "demand")
    published = None
    for length in range(precision, 0, -1):
        left = left.withColumn("area", F.substring("area", 1, length))
        enough = materialize(left.groupBy("category", "area").agg(
            F.sum("requests").alias("requests"), F.countDistinct("user_id").alias("people")).where(
            F.col("people") >= least_people), "published-areas")
        published = enough if published is None else published.unionByName(enough)
        left = left.join(enough, ["category", "area"], "left_anti")
    return published


def _level_sql(length: int) -> str:
    """Groups published at one cell length, and what is left over after it."""
    before = f"left{length + 1}"
    return f"""pub{length} AS (SELECT category, left(cell, {length}) AS area, count(*)::BIGINT AS requests,
  count(DISTINCT user_id)::BIGINT AS people FROM {before} GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 5),
left{length} AS (SELECT * FROM {before} r WHERE NOT EXISTS (
  SELECT 1 FROM pub{length} p WHERE p.category = r.category AND p.area = left(r.cell, {length})))"""


PUBLIC_DEMAND_SQL = f"""
WITH left{CELL_PRECISION + 1} AS (SELECT DISTINCT request_id, user_id, cell, category FROM (
  SELECT request_id, user_id, {geohash_sql('latitude', 'longitude', CELL_PRECISION)} AS cell, trim(unnest(category), ' ') AS category
  FROM location_requests) WHERE cell IS NOT NULL AND category != ''),
{', '.join(_level_sql(n) for n in range(CELL_PRECISION, 0, -1))}
{' UNION ALL '.join(f'SELECT category, area, requests, people FROM pub{n}' for n in range(CELL_PRECISION, 0, -1))}
"""

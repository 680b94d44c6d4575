"""When businesses should open longer: what people ask for nearby while they are closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.clock import STATE_ZONES, WEEKDAYS, local_seconds, second_of_day, weekday_index, weekday_name
from venue_analytics.functions.geo import geohash_sql, with_geohash
from venue_analytics.functions.hours import open_at, weekly_schedule
from venue_analytics.functions.lists import clean_pieces, strip_spaces
from venue_analytics.operators.recommend import CELL_PRECISION, _open_inclusive_sql, first_shared_token, one_row_per_request
from venue_analytics.session import spread

ZONES = ["UTC", *sorted(set(STATE_ZONES.values()))]


def extra_opening_hours(requests: DataFrame, business: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Requests that each business misses by being closed, per local weekday and hour.

    A request misses a business still in business that is in its cell and
    has a wanted category, if none of the business's records is open at the
    local time there.

    Opening hours are in minutes, so requests that want the same in the same
    minute of the week are one: what meets the businesses is the number of
    such groups, which stops growing, and not that of the requests.
    """
    seconds = [local_seconds(F.col("timestamp"), zone) for zone in ZONES]
    # Start of the minute or a second after it: only that differs for hours that include their ends.
    times = F.array(*[F.pmod(F.floor(s / 60) * 60 + F.least(F.pmod(s, F.lit(60)), F.lit(1)), F.lit(7 * 86400)) for s in seconds])
    wanted = F.array_sort(F.array_distinct(F.filter(F.transform("category", strip_spaces), lambda c: c != "")))
    asked = with_geohash(one_row_per_request(requests), "latitude", "longitude", precision, "geokey").select(
        "geokey", wanted.alias("wanted"), times.alias("times")).where("geokey IS NOT NULL").groupBy(
        "geokey", "wanted", "times").agg(F.count("*").alias("requests"))

    zone = F.array_position(F.array(*map(F.lit, ZONES)), F.coalesce(
        F.create_map(*[F.lit(x) for pair in STATE_ZONES.items() for x in pair])[F.col("state")], F.lit("UTC"))).cast("int") - 1
    # A business's records in one cell meet a request together, so each pair is decided within its row.
    offered = with_geohash(business.where("is_open = 1").select(
        "business_id", "latitude", "longitude", F.array_distinct(clean_pieces(F.col("categories"))).alias("cats"),
        weekly_schedule(F.col("hours")).alias("schedule"), zone.alias("zone")), "latitude", "longitude", precision, "geokey").where(
        "geokey IS NOT NULL").groupBy("business_id", "geokey").agg(
        F.collect_set(F.struct("cats", "schedule", "zone")).alias("records")).withColumn(
        "cats", F.array_distinct(F.flatten("records.cats")))
    # A busy cell's requests are dealt by the day of the week, so that many tasks share them and few count the same hour.
    met = spread(asked.select("*", F.explode("wanted").alias("token"), F.floor(F.get("times", F.lit(0)) / 86400).cast("int").alias("day")),
                 "geokey", "token", "day").join(
        spread(offered.select("*", F.explode("cats").alias("token")).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(6)))),
               "geokey", "token", "day"), ["geokey", "token", "day"]).where(first_shared_token())
    # Times count from a Thursday, as epoch seconds do.
    local = met.select("business_id", "requests", F.transform(
        F.filter("records", lambda r: F.arrays_overlap(r["cats"], F.col("wanted"))),
        lambda r: F.struct(r["schedule"].alias("schedule"), F.get("times", r["zone"]).alias("time"))).alias("local"))
    missed = local.where(~F.exists("local", lambda x: open_at(x["schedule"], weekday_index(x["time"]), second_of_day(x["time"]))))
    return missed.select("business_id", "requests", F.explode(F.array_distinct(F.transform("local", lambda x: F.struct(
        weekday_index(x["time"]).alias("day"), F.floor(second_of_day(x["time"]) / 3600).cast("int").alias("hour"))))).alias("at")).groupBy(
        "business_id", weekday_name(F.col("at.day")).alias("weekday"), F.col("at.hour").alias("hour")).agg(
        F.sum("requests").alias("missed_requests"))


_ZONE_SQL = "CASE b.state " + " ".join(f"WHEN '{s}' THEN '{z}'" for s, z in STATE_ZONES.items()) + " ELSE 'UTC' END"

EXTRA_OPENING_HOURS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, timestamp, {geohash_sql('latitude', 'longitude', CELL_PRECISION)} AS cell,
             list_filter(list_transform(category, lambda c: trim(c, ' ')), lambda c: c IS NOT NULL AND c != '') AS wanted FROM location_requests),
b AS (SELECT *, {geohash_sql('latitude', 'longitude', CELL_PRECISION)} AS cell,
        list_filter(list_transform(string_split(categories, ','), lambda c: trim(c, ' ')), lambda c: c != '') AS cats
      FROM businesses WHERE is_open = 1),
met AS (SELECT request_id, business_id, b.hours, timezone({_ZONE_SQL}, to_timestamp(r.timestamp)) AS t
        FROM r JOIN b ON r.cell = b.cell AND list_has_any(r.wanted, b.cats)),
timed AS (SELECT *, (isodow(t) - 1)::INTEGER AS wd, (epoch(t)::BIGINT % 86400) AS s FROM met),
missed AS (SELECT request_id, business_id, unnest(list(DISTINCT {{'wd': wd, 'hour': (s // 3600)::INTEGER}})) AS slot FROM timed
           GROUP BY request_id, business_id HAVING NOT bool_or({_open_inclusive_sql('hours', 'wd', 's')}))
SELECT business_id, (CASE slot.wd {' '.join(f"WHEN {i} THEN '{d}'" for i, d in enumerate(WEEKDAYS))} END) AS weekday, slot.hour AS hour,
       count(*)::BIGINT AS missed_requests FROM missed GROUP BY ALL
"""

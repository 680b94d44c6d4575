"""Business recommendation: near, matching, open and popular businesses per user.

Plan, all native expressions:

1. Businesses get a geohash-5 cell, their distinct category pieces, a 32-bit
   popularity and a parsed weekly schedule (parsed once per business row).
2. Requests get the same cell and their UTC weekday and second of day.
3. Requests and businesses meet on an equi-join of (cell, category), not on
   the cell alone.  Same-cell pairs without a shared category are never
   formed, which keeps a dense cell from turning into a cross product.  A
   pair sharing several categories is kept once, for its smallest shared
   category.
4. The open test is integer comparison on the parsed schedule.
5. ``row_number`` over (user, popularity desc, business_id) keeps three;
   Spark applies the limit on both sides of the shuffle (WindowGroupLimit),
   so a heavy user sends at most three rows per task.  Collecting the list
   reuses the window's partitioning.

When a (cell, category) list is long (dense cells at scale), forming every
pair is replaced by the exact pruned top-k of ``topk``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.clock import WEEKDAYS, local_seconds, second_of_day, utc_wall_clock, weekday_index, weekday_name
from venue_analytics.functions.geo import geohash_sql, with_geohash
from venue_analytics.functions.hours import open_at, open_inclusive, weekly_schedule
from venue_analytics.functions.lists import pieces, stripped_pieces
from venue_analytics.session import dealt_join, spread

CELL_PRECISION = 5


def popularity(business: DataFrame) -> DataFrame:
    """Popularity per business row: review_count * stars as a 32-bit float."""
    return business.select("business_id", popularity_expr().alias("popularity"))


def popularity_expr() -> Column:
    return (F.col("review_count") * F.col("stars")).cast("float")


def business_features(business: DataFrame, precision: int = CELL_PRECISION,
                      trim_tokens: bool = False) -> DataFrame:
    """Per business row: cell, distinct category pieces, popularity, schedule.

    ``trim_tokens=False`` keeps pieces exactly as split on ',' (so in
    'Food, Bars' the second piece is ' Bars'); ``True`` strips spaces and
    drops empty pieces.
    """
    cats = stripped_pieces(F.col("categories")) if trim_tokens else pieces(F.col("categories"))
    if trim_tokens:
        cats = F.filter(cats, lambda p: p != F.lit(""))
    b = business.select(
        "business_id", "latitude", "longitude",
        F.array_distinct(cats).alias("cats"),
        popularity_expr().alias("popularity"),
        weekly_schedule(F.col("hours")).alias("schedule"),
    )
    return with_geohash(b, "latitude", "longitude", precision, "geokey").select(
        "business_id", "geokey", "cats", "popularity", "schedule"
    )


def prepare_requests(requests: DataFrame, precision: int = CELL_PRECISION, zone: str | Column = "UTC") -> DataFrame:
    """Requests with cell, wall clock, weekday and second of day in ``zone``: a name, or a column of ``requests``."""
    ts = local_seconds(F.col("timestamp"), zone)
    return with_geohash(requests, "latitude", "longitude", precision, "geokey").select(
        "request_id",
        "user_id",
        "geokey",
        utc_wall_clock(ts).alias("request_time"),
        weekday_name(weekday_index(ts)).alias("weekday"),
        second_of_day(ts).alias("second_of_day"),
        "category",
    )


def _request_features(requests: DataFrame, precision: int, zone: str | Column = "UTC") -> DataFrame:
    ts = local_seconds(F.col("timestamp"), zone)
    return with_geohash(requests, "latitude", "longitude", precision, "geokey").select(
        "request_id",
        "user_id",
        "geokey",
        weekday_index(ts).alias("wd"),
        second_of_day(ts).alias("sec"),
        F.array_distinct(F.col("category")).alias("wanted"),
    )


def same_cell_pairs(requests: DataFrame, business: DataFrame,
                    precision: int = CELL_PRECISION) -> DataFrame:
    """Every (request row, business row) pair in the same non-null cell.

    Requests are dealt by ranges of cells, a full cell over several tasks.
    A task then writes pairs of few businesses, whose ids are stored once in
    the file's dictionary and not with every pair.
    """
    r = with_geohash(requests.select("request_id", "user_id", "latitude", "longitude"), "latitude", "longitude", precision, "geokey")
    r = r.select("request_id", "user_id", "geokey").where(F.col("geokey").isNotNull())
    r = r.repartitionByRange(int(r.sparkSession.conf.get("spark.sql.shuffle.partitions")), "geokey", "request_id")
    b = with_geohash(business.select("business_id", "latitude", "longitude"), "latitude", "longitude", precision, "geokey")
    b = b.select("business_id", "geokey").where(F.col("geokey").isNotNull())
    return r.join(b, "geokey").select("request_id", "user_id", "business_id", "geokey")


def eligible_pairs(requests: DataFrame, business: DataFrame, corrected: bool = False,
                   precision: int = CELL_PRECISION, zone: str | Column = "UTC") -> DataFrame:
    """Same-cell pairs sharing a wanted category whose business is open then.

    ``corrected=False``: untrimmed pieces and the inclusive same-day rule.
    ``corrected=True``: stripped pieces and half-open spans that carry into
    the next day.  Repeated rows on either side multiply the pairs.
    Opening hours are held against the request's time in ``zone``.
    """
    r = _request_features(spread(requests, "request_id"), precision, zone).where(F.col("geokey").isNotNull())
    r = r.select("*", F.explode("wanted").alias("token")).where(F.col("token").isNotNull())
    b = business_features(business, precision, trim_tokens=corrected).where(F.col("geokey").isNotNull())
    b = b.select("*", F.explode("cats").alias("token"))
    pairs = dealt_join(r, b, "geokey", "token")
    # Cheap, selective test first; conjuncts are evaluated left to right.
    return pairs.where(
        open_at(F.col("schedule"), F.col("wd"), F.col("sec"), half_open=corrected) & first_shared_token()
    ).select("request_id", "user_id", "business_id", "popularity")


def first_shared_token() -> Column:
    """True on the one join row of a pair that carries its smallest shared category.

    A pair sharing k categories meets k times in the (cell, category) join;
    keeping the smallest shared one counts it once.  With a single wanted
    category there is nothing to check.
    """
    return (F.size("wanted") == 1) | (F.col("token") == F.array_min(F.array_intersect("wanted", "cats")))


def _by_popularity() -> list[Column]:
    return [F.col("popularity").desc_nulls_last(), F.col("business_id").asc()]


def top_per_group(pairs: DataFrame, key: str, k: int = 3) -> DataFrame:
    """The first k pairs per key by popularity (desc, nulls last), then business_id."""
    w = Window.partitionBy(key).orderBy(*_by_popularity())
    return pairs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)


PRUNE_ABOVE = 512


def longest_list(business: DataFrame, trim_tokens: bool, precision: int = CELL_PRECISION) -> int:
    """Length of the longest (cell, category) business list: one small aggregate."""
    f = business_features(business, precision, trim_tokens).where(F.col("geokey").isNotNull())
    counts = f.select("geokey", F.explode("cats").alias("token")).groupBy("geokey", "token").count()
    return counts.agg(F.max("count")).first()[0] or 0


def _use_pruning(business: DataFrame, corrected: bool, prune_above: int) -> bool:
    """Prune candidates only where lists are long enough for pairs to explode."""
    return prune_above <= 0 or longest_list(business, corrected) > prune_above


def _per_user_top(requests: DataFrame, business: DataFrame, k: int, candidates: int,
                  prune_above: int = PRUNE_ABOVE, zone: str | Column = "UTC") -> DataFrame:
    """Each user's k best slots, pooled over the user's requests.

    With short lists every eligible pair is formed directly.  With long
    lists (dense cells) the exact per-request top-k of ``topk`` is computed
    first; a user's best k are among the union of their requests' best k.
    """
    if not _use_pruning(business, False, prune_above):
        pairs = eligible_pairs(requests, business, zone=zone).where(F.col("user_id").isNotNull())
        return top_per_group(pairs, "user_id", k)
    from venue_analytics.operators.topk import top_slots_per_request

    slots = top_slots_per_request(requests, business, k, corrected=False, candidates=candidates, zone=zone)
    return top_per_group(slots.drop("rn").where(F.col("user_id").isNotNull()), "user_id", k)


def ranked_candidates(requests: DataFrame, business: DataFrame, k: int = 3, candidates: int = 32,
                      prune_above: int = PRUNE_ABOVE) -> DataFrame:
    """Each user's k best eligible pairs, numbered 1..k."""
    top = _per_user_top(requests, business, k, candidates, prune_above)
    return top.select("user_id", F.col("rn").cast("int").alias("rn"), "business_id", "popularity")


def collect_ranked(top: DataFrame, *keys: str) -> DataFrame:
    """Gather each key's ranked business ids into a list in rank order."""
    return top.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rn", "business_id"))), lambda s: s.getField("business_id")
        ).alias("business")
    )


def recommend(requests: DataFrame, business: DataFrame, k: int = 3, candidates: int = 32,
              prune_above: int = PRUNE_ABOVE, zone: str | Column = "UTC") -> DataFrame:
    """Per user, the k most popular open matching businesses in the request's cell.

    Ranking pools all of a user's requests; a business can repeat when
    several requests (or repeated business rows) reach it.  Users without a
    match get no row.  ``zone`` names the time zone that opening hours are
    in, for all requests or as a column of them.
    """
    return collect_ranked(_per_user_top(requests, business, k, candidates, prune_above, zone), "user_id")


def latest_request_per_user(requests: DataFrame) -> DataFrame:
    """Each user's latest request: greatest timestamp, then greatest request_id."""
    w = Window.partitionBy("user_id").orderBy(F.col("timestamp").desc(), F.col("request_id").desc())
    return (
        requests.where(F.col("user_id").isNotNull())
        .withColumn("_v", F.row_number().over(w))
        .where(F.col("_v") == 1)
        .drop("_v")
    )


def one_row_per_request(requests: DataFrame) -> DataFrame:
    """Collapse retried requests: rows sharing a request_id are copies."""
    return requests.dropDuplicates(["request_id"])


def recommend_per_request(requests: DataFrame, business: DataFrame, k: int = 3, candidates: int = 32,
                          prune_above: int = PRUNE_ABOVE, zone: str | Column = "UTC") -> DataFrame:
    """Corrected recommendations: per request, stripped tokens, half-open spans,
    each business at its best position, no repeated id.  ``zone`` as for :func:`recommend`."""
    if _use_pruning(business, True, prune_above):
        from venue_analytics.operators.topk import top_slots_per_request

        top = top_slots_per_request(requests, business, k, corrected=True, candidates=candidates, zone=zone)
    else:
        # Copies of a request yield the same pairs; the per-request maximum absorbs them.
        pairs = eligible_pairs(requests, business, corrected=True, zone=zone)
        best = pairs.groupBy("request_id", "user_id", "business_id").agg(F.max("popularity").alias("popularity"))
        top = top_per_group(best, "request_id", k)
    # A request has one user, so grouping by both keeps the request partitioning.
    return collect_ranked(top, "request_id", "user_id").select("request_id", "user_id", "business")


def unanswered_requests(requests: DataFrame, business: DataFrame,
                        precision: int = CELL_PRECISION) -> DataFrame:
    """Requests for which no business qualifies, with the first reason that applies.

    ``no_location``: the request has no cell.  ``empty_cell``: no business is
    in its cell.  ``no_category``: none there has a wanted category.
    ``closed``: those that have one are closed at the time.

    Requests never meet single businesses, only what a cell offers: for each
    category and weekday the distinct opening spans, whose number does not
    grow with the businesses.
    """
    b = business_features(business, precision).where(F.col("geokey").isNotNull())
    cells = b.select("geokey").distinct().withColumn("settled", F.lit(True))
    offers = (
        b.select("geokey", F.explode("cats").alias("token"), "schedule")
        .select("geokey", "token", F.posexplode("schedule").alias("wd", "span"))
        .groupBy("geokey", "token", "wd").agg(F.collect_set("span").alias("spans"))
    )
    open_then = F.exists("spans", lambda span: open_inclusive(span, F.col("sec")))
    asked = _request_features(requests, precision).join(cells, "geokey", "left").withColumn(
        "token", F.explode_outer("wanted"))
    # Copies of a request say the same, so its aggregate absorbs them.
    answers = asked.join(offers, ["geokey", "token", "wd"], "left").groupBy("request_id").agg(
        F.max("user_id").alias("user_id"), F.max("geokey").alias("geokey"), F.max("settled").alias("settled"),
        F.max(F.col("spans").isNotNull()).alias("offered"), F.max(F.coalesce(open_then, F.lit(False))).alias("open"))
    reason = (
        F.when(F.col("geokey").isNull(), "no_location").when(F.col("settled").isNull(), "empty_cell")
        .when(~F.col("offered"), "no_category").when(~F.col("open"), "closed")
    )
    return answers.select("request_id", "user_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def recommendation_reach(recommendations: DataFrame) -> DataFrame:
    """Per business: distinct users shown it and total list slots it filled."""
    return (
        recommendations.select("user_id", F.explode("business").alias("business_id"))
        .groupBy("business_id")
        .agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("slots"))
    )


def category_supply_demand_by_cell(requests: DataFrame, business: DataFrame,
                                   precision: int = CELL_PRECISION) -> DataFrame:
    """Per (cell, category): distinct requests asking for it, distinct businesses offering it."""
    r = (
        with_geohash(one_row_per_request(requests), "latitude", "longitude", precision, "geokey")
        .select("request_id", "geokey", F.explode("category").alias("category"))
        .select("request_id", "geokey", F.btrim(F.col("category"), F.lit(" ")).alias("category"))
        .where(F.col("geokey").isNotNull() & F.col("category").isNotNull() & (F.col("category") != ""))
        .groupBy("geokey", "category")
        .agg(F.countDistinct("request_id").alias("requests"))
    )
    b = (
        with_geohash(business, "latitude", "longitude", precision, "geokey")
        .select("business_id", "geokey", F.explode(stripped_pieces(F.col("categories"))).alias("category"))
        .where(F.col("geokey").isNotNull() & (F.col("category") != "") & F.col("business_id").isNotNull())
        .groupBy("geokey", "category")
        .agg(F.countDistinct("business_id").alias("businesses"))
    )
    return r.join(b, ["geokey", "category"], "full").select(
        "geokey",
        "category",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        F.coalesce(F.col("businesses"), F.lit(0)).cast("long").alias("businesses"),
    )


# DuckDB statements stating what the recommendation queries return.
_DAY_PATTERN_SQL = "'^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$'"


def _day_sql(hours: str, wd: str) -> str:
    """That weekday's raw value of a DuckDB hours struct."""
    whens = " ".join(f"WHEN {i} THEN {hours}.{d}" for i, d in enumerate(WEEKDAYS))
    return f"(CASE {wd} {whens} END)"


def _span_sql(v: str) -> tuple[str, str, str]:
    """(valid, s, e) SQL for one raw day value."""
    h = [f"TRY_CAST(regexp_extract({v}, {_DAY_PATTERN_SQL}, {i}) AS INTEGER)" for i in range(1, 5)]
    valid = (f"(coalesce(regexp_matches({v}, {_DAY_PATTERN_SQL}), false) AND {h[0]} <= 23 AND {h[1]} <= 59 "
             f"AND {h[2]} <= 23 AND {h[3]} <= 59)")
    return valid, f"({h[0]} * 3600 + {h[1]} * 60)", f"({h[2]} * 3600 + {h[3]} * 60)"


def _open_inclusive_sql(hours: str, wd: str, t: str) -> str:
    valid, s, e = _span_sql(_day_sql(hours, wd))
    return f"({valid} AND CASE WHEN {s} <= {e} THEN {t} BETWEEN {s} AND {e} ELSE {t} >= {s} OR {t} <= {e} END)"


def _open_half_open_sql(hours: str, wd: str, t: str) -> str:
    valid, s, e = _span_sql(_day_sql(hours, wd))
    yvalid, ys, ye = _span_sql(_day_sql(hours, f"(({wd} + 6) % 7)"))
    return (f"(({valid} AND CASE WHEN {s} < {e} THEN {t} >= {s} AND {t} < {e} ELSE {t} >= {s} END)"
            f" OR ({yvalid} AND {ys} >= {ye} AND {t} < {ye}))")


_GH5_B = geohash_sql("latitude", "longitude", CELL_PRECISION)

_BUSINESS_CELLS_SQL = f"""
SELECT business_id, {_GH5_B} AS geokey, string_split(categories, ',') AS cats,
       list_filter(list_transform(string_split(categories, ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS tcats,
       (review_count * stars)::FLOAT AS popularity, hours
FROM businesses
"""

_REQUEST_CELLS_SQL = f"""
SELECT request_id, user_id, {_GH5_B} AS geokey, category,
       ((timestamp // 86400) + 3) % 7 AS wd, timestamp % 86400 AS t
FROM location_requests
"""

ELIGIBLE_PAIRS_SQL = f"""
SELECT r.request_id, r.user_id, b.business_id, b.popularity
FROM ({_REQUEST_CELLS_SQL}) r JOIN ({_BUSINESS_CELLS_SQL}) b ON r.geokey = b.geokey
WHERE list_has_any(b.cats, r.category) AND {_open_inclusive_sql('b.hours', 'r.wd', 'r.t')}
"""

RANKED_CANDIDATES_SQL = f"""
SELECT user_id, rn::INTEGER AS rn, business_id, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC NULLS LAST, business_id) AS rn
  FROM ({ELIGIBLE_PAIRS_SQL}) WHERE user_id IS NOT NULL) WHERE rn <= 3
"""

BUSINESS_RECOMMENDATION_SQL = f"""
SELECT user_id, list(business_id ORDER BY rn) AS business FROM ({RANKED_CANDIDATES_SQL}) GROUP BY user_id
"""

BUSINESS_RECOMMENDATION_LATEST_REQUEST_SQL = BUSINESS_RECOMMENDATION_SQL.replace(
    "FROM location_requests",
    "FROM (SELECT * FROM location_requests WHERE user_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, request_id DESC) = 1)",
)

BUSINESS_RECOMMENDATION_CORRECTED_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_REQUEST_CELLS_SQL})),
p AS (SELECT r.request_id, r.user_id, b.business_id, max(b.popularity) AS popularity
      FROM r JOIN ({_BUSINESS_CELLS_SQL}) b ON r.geokey = b.geokey
      WHERE list_has_any(b.tcats, r.category) AND {_open_half_open_sql('b.hours', 'r.wd', 'r.t')}
      GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY popularity DESC NULLS LAST, business_id) AS rn
      FROM p)
SELECT request_id, user_id, list(business_id ORDER BY rn) AS business FROM k WHERE rn <= 3 GROUP BY 1, 2
"""

SAME_CELL_PAIRS_SQL = f"""
SELECT r.request_id, r.user_id, b.business_id, r.geokey
FROM ({_REQUEST_CELLS_SQL}) r JOIN ({_BUSINESS_CELLS_SQL}) b ON r.geokey = b.geokey
"""

RECOMMENDATION_REACH_SQL = f"""
SELECT business_id, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS slots
FROM ({RANKED_CANDIDATES_SQL}) GROUP BY business_id
"""

PREPARED_REQUESTS_SQL = f"""
SELECT request_id, user_id, {_GH5_B} AS geokey,
  TIMESTAMP '1970-01-01 00:00:00' + to_seconds(timestamp) AS request_time,
  ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][((timestamp // 86400) + 3) % 7 + 1]
    AS weekday,
  (timestamp % 86400)::INTEGER AS second_of_day, category
FROM location_requests
"""

CATEGORY_SUPPLY_DEMAND_BY_CELL_SQL = f"""
WITH r AS (SELECT geokey, trim(c, ' ') AS category, count(DISTINCT request_id) AS requests FROM (
             SELECT request_id, {_GH5_B} AS geokey, unnest(category) AS c FROM location_requests)
           WHERE geokey IS NOT NULL AND c IS NOT NULL AND trim(c, ' ') <> '' GROUP BY 1, 2),
b AS (SELECT geokey, category, count(DISTINCT business_id) AS businesses FROM (
        SELECT business_id, {_GH5_B} AS geokey, trim(unnest(string_split(categories, ',')), ' ') AS category
        FROM businesses WHERE categories IS NOT NULL)
      WHERE geokey IS NOT NULL AND category <> '' AND business_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(r.geokey, b.geokey) AS geokey, coalesce(r.category, b.category) AS category,
       coalesce(requests, 0)::BIGINT AS requests, coalesce(businesses, 0)::BIGINT AS businesses
FROM r FULL JOIN b ON r.geokey = b.geokey AND r.category = b.category
"""

UNANSWERED_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({_REQUEST_CELLS_SQL})),
p AS (SELECT r.request_id, r.user_id, r.geokey, b.business_id IS NOT NULL AS near,
             coalesce(list_has_any(b.cats, r.category), false) AS fits,
             coalesce({_open_inclusive_sql('b.hours', 'r.wd', 'r.t')}, false) AS open
      FROM r LEFT JOIN ({_BUSINESS_CELLS_SQL}) b ON r.geokey = b.geokey)
SELECT * FROM (
  SELECT request_id, user_id, CASE WHEN geokey IS NULL THEN 'no_location' WHEN NOT bool_or(near) THEN 'empty_cell'
    WHEN NOT bool_or(fits) THEN 'no_category' WHEN NOT bool_or(fits AND open) THEN 'closed' END AS reason
  FROM p GROUP BY request_id, user_id, geokey)
WHERE reason IS NOT NULL
"""

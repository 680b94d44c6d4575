"""Edge cases on small rows built here, including odd ones (nulls, repeats, bad values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venue_analytics.functions.geo import geohash, with_geohash
from venue_analytics.functions.hours import open_at, weekly_schedule
from venue_analytics.functions.lists import packed_size, packed_size_clean
from venue_analytics.operators import recommend as rec
from venue_analytics.operators import reviews as rev
from venue_analytics.schemas import BUSINESSES, LOCATION_REQUESTS, REVIEWERS, REVIEWS, TableSpec
from venue_analytics.sources import keyed_tables as kt

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def business_row(**kw):
    row = {f.name: None for f in BUSINESSES.fields}
    row.update(kw)
    return row


def hours(**days):
    return {d: days.get(d) for d in DAYS}


# Opening hours: (schedule, weekday index, second of day, inclusive rule, half-open rule)
HOURS_CASES = [
    (hours(Monday="9:0-17:0"), 0, 8 * 3600 + 59 * 60 + 59, False, False),
    (hours(Monday="9:0-17:0"), 0, 9 * 3600, True, True),
    (hours(Monday="9:0-17:0"), 0, 17 * 3600, True, False),
    (hours(Monday="9:0-17:0"), 0, 17 * 3600 + 1, False, False),
    (hours(Monday="18:0-2:0"), 0, 23 * 3600, True, True),
    (hours(Monday="18:0-2:0"), 0, 1 * 3600, True, False),
    (hours(Monday="18:0-2:0"), 1, 1 * 3600, False, True),
    (hours(Sunday="18:0-2:0"), 0, 1 * 3600, False, True),
    (hours(Monday="0:0-0:0"), 0, 0, True, True),
    (hours(Monday="0:0-0:0"), 0, 12 * 3600, False, True),
    (hours(Monday="6:0-0:0"), 0, 0, True, False),
    (hours(Monday="6:0-0:0"), 0, 86399, True, True),
    (None, 0, 12 * 3600, False, False),
    (hours(Monday=""), 0, 12 * 3600, False, False),
    (hours(Monday="9-17"), 0, 12 * 3600, False, False),
    (hours(Monday="9:0-24:0"), 0, 12 * 3600, False, False),
    (hours(Monday="9:0 - 17:0"), 0, 12 * 3600, False, False),
    (hours(Monday="closed"), 0, 12 * 3600, False, False),
    (hours(Monday="09:00-17:30"), 0, 17 * 3600 + 15 * 60, True, True),
]


def test_open_rules(spark):
    schema = T.StructType([
        T.StructField("hours", BUSINESSES["hours"].dataType),
        T.StructField("wd", T.IntegerType()), T.StructField("t", T.IntegerType()),
        T.StructField("inc", T.BooleanType()), T.StructField("half", T.BooleanType()),
    ])
    df = spark.createDataFrame(HOURS_CASES, schema)
    s = weekly_schedule(F.col("hours"))
    rows = df.select(
        "inc", "half",
        open_at(s, F.col("wd"), F.col("t")).alias("got_inc"),
        open_at(s, F.col("wd"), F.col("t"), half_open=True).alias("got_half"),
    ).collect()
    for i, r in enumerate(rows):
        assert (r.got_inc, r.got_half) == (r.inc, r.half), HOURS_CASES[i]


def test_list_sizes(spark):
    df = spark.createDataFrame([("",), ("None",), ("a, b",), ("a,b,",), (None,), ("a, a",)], "v string")
    got = [(r.p, r.c) for r in df.select(packed_size(F.col("v")).alias("p"), packed_size_clean(F.col("v")).alias("c")).collect()]
    assert got == [(1, 0), (1, 0), (2, 2), (3, 2), (-1, 0), (2, 2)]


def _reviewer(uid, **kw):
    row = {f.name: None for f in REVIEWERS.fields}
    row.update(user_id=uid, **kw)
    return row


def _review(rid, bid, stars=None, useful=None, funny=None, cool=None, date=dt.datetime(2019, 1, 1), uid="u", text="t"):
    return (rid, uid, bid, stars, useful, funny, cool, text, date)


def test_review_votes_and_join(spark):
    b = spark.createDataFrame([business_row(business_id="b1", name="One"), business_row(business_id="b9", name="Lonely")],
                              BUSINESSES)
    r = spark.createDataFrame([
        _review("r1", "b1", 4.0, 5, 0, 0),
        _review("r2", "b1", None, 2, None, 1),
        _review("r3", "x1", 5.0, 1, 1, 1),  # names no known business
    ], REVIEWS)
    out = rev.review_summary(b, r).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.business_id, row.total_votes) == ("b1", 5)
    assert (row.stars_avg, row.useful_avg, row.funny_avg, row.cool_avg) == (4.0, 3.5, 0.0, 0.5)
    assert rev.review_summary_corrected(b, r).collect()[0].total_votes == 8


def test_repeated_business_rows_multiply(spark):
    b = spark.createDataFrame([business_row(business_id="b1", name="One")] * 2
                              + [business_row(business_id="b1", name=None)], BUSINESSES)
    r = spark.createDataFrame([_review("r1", "b1", 4.0, 1, 1, 1)], REVIEWS)
    got = sorted((x.name or "", x.total_votes) for x in rev.review_summary(b, r).collect())
    assert got == [("", 3), ("One", 6)]


def test_rounding_half_up(spark):
    b = spark.createDataFrame([business_row(business_id="b1", name="One")], BUSINESSES)
    rows = [_review(f"r{i}", "b1", 1.0, 2 if i == 0 else 1) for i in range(200)]
    got = rev.review_summary(b, spark.createDataFrame(rows, REVIEWS)).collect()[0]
    assert got.useful_avg == pytest.approx(1.01)


def _request(rid, uid, lat, lon, ts, cats):
    return (rid, uid, lat, lon, ts, cats)


MONDAY_NOON = 1582545600  # 2020-02-24 12:00:00 UTC, a Monday


def _biz(bid, cats, count, stars=1.0, lat=36.1, lon=-115.1, h=None):
    return business_row(business_id=bid, categories=cats, review_count=count, stars=stars, latitude=lat,
                        longitude=lon, hours=h if h is not None else hours(Monday="0:0-23:59"))


def test_category_match_untrimmed_and_case(spark):
    b = spark.createDataFrame([_biz("b1", "Food, Bars", 10)], BUSINESSES)
    cases = {"Food": True, "Bars": False, "food": False, " Bars": True}
    for want, ok in cases.items():
        r = spark.createDataFrame([_request(1, "u", 36.1, -115.1, MONDAY_NOON, [want])], LOCATION_REQUESTS)
        assert (rec.recommend(r, b).count() == 1) == ok, want
    r = spark.createDataFrame([_request(1, "u", 36.1, -115.1, MONDAY_NOON, ["Bars"])], LOCATION_REQUESTS)
    assert rec.recommend_per_request(r, b).count() == 1
    r = spark.createDataFrame([_request(1, "u", 36.1, -115.1, MONDAY_NOON, [])], LOCATION_REQUESTS)
    assert rec.recommend(r, b).count() == 0


def test_ties_and_repeated_requests(spark):
    b = spark.createDataFrame([_biz(f"b{i}", "Food", 10) for i in (4, 2, 3, 1)], BUSINESSES)
    r = spark.createDataFrame([_request(1, "u", 36.1, -115.1, MONDAY_NOON, ["Food"])], LOCATION_REQUESTS)
    assert rec.recommend(r, b).collect()[0].business == ["b1", "b2", "b3"]
    b = spark.createDataFrame([_biz("b1", "Food", 30), _biz("b2", "Food", 20), _biz("b3", "Food", 10)], BUSINESSES)
    r = spark.createDataFrame([_request(1, "u", 36.1, -115.1, MONDAY_NOON, ["Food"]),
                               _request(2, "u", 36.1, -115.1, MONDAY_NOON, ["Food", "Food"]),
                               _request(2, "u", 36.1, -115.1, MONDAY_NOON, ["Food", "Food"])], LOCATION_REQUESTS)
    assert rec.recommend(r, b).collect()[0].business == ["b1", "b1", "b1"]
    per_request = {x.request_id: x.business for x in rec.recommend_per_request(r, b).collect()}
    assert per_request == {1: ["b1", "b2", "b3"], 2: ["b1", "b2", "b3"]}


def test_pair_sharing_two_categories_counts_once(spark):
    b = spark.createDataFrame([_biz("b1", "Food,Bars", 30), _biz("b2", "Food", 20)], BUSINESSES)
    r = spark.createDataFrame([_request(1, "u", 36.1, -115.1, MONDAY_NOON, ["Bars", "Food", None])], LOCATION_REQUESTS)
    assert rec.recommend(r, b).collect()[0].business == ["b1", "b2"]


def test_null_popularity_sorts_last_and_closed_excluded(spark):
    b = spark.createDataFrame([_biz("b1", "Food", None), _biz("b2", "Food", 1),
                               _biz("b3", "Food", 99, h=hours(Monday="13:0-14:0"))], BUSINESSES)
    r = spark.createDataFrame([_request(1, "u", 36.1, -115.1, MONDAY_NOON, ["Food"])], LOCATION_REQUESTS)
    assert rec.recommend(r, b).collect()[0].business == ["b2", "b1"]


def test_geohash_examples_and_edges(spark):
    pts = [(42.605, -5.603), (57.64911, 10.40744), (0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (None, 1.0),
           (91.0, 0.0), (0.0, -180.5)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    g9 = [r.g for r in df.select(geohash(F.col("lat"), F.col("lon"), 9).alias("g")).collect()]
    g5 = [r.g for r in with_geohash(df, "lat", "lon", 5, "g").collect()]
    assert g9[:2] == ["ezs42s000", "u4pruydqq"]
    assert g5 == [g9[0][:5], g9[1][:5], "s0000", "zzzzz", "00000", None, None, None]


def test_upsert_idempotent_and_rejects_null_keys(spark):
    spec = TableSpec("t", T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())]), ("k",))
    stored = spark.createDataFrame([("a", 1), ("b", 2)], spec.schema)
    batch = spark.createDataFrame([("b", 3), ("c", 4), (None, 5)], spec.schema)
    once = kt.upsert(stored, batch, spec.key)
    twice = kt.upsert(once, batch, spec.key)
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_conform_rejects_overflow(spark):
    spec = TableSpec("t", T.StructType([T.StructField("n", T.IntegerType())]), ("n",))
    df = spark.createDataFrame([(2**40,)], "n bigint")
    with pytest.raises(Exception):
        kt.conform(df, spec).collect()
    assert kt.conform(spark.createDataFrame([(7,)], "n bigint"), spec).collect()[0].n == 7


@pytest.mark.parametrize("block_rows", [1_000_000, 1, 2])
def test_late_reviews_carry_across_files(spark, tmp_path, block_rows):
    from venue_analytics.operators.activity import late_reviews

    day = lambda d: dt.datetime(2019, 1, d)
    first = [_review("r1", "b", date=day(1)), _review("r2", "b", date=day(20)), _review("r3", "b", date=day(5))]
    second = [_review("r4", "b", date=day(12)), _review("r5", "b", date=day(25)), _review("r6", "b", date=day(24))]
    for name, rows in (("part-1", first), ("part-2", second)):
        spark.createDataFrame(rows, REVIEWS).coalesce(1).write.parquet(str(tmp_path / "feed" / name))
    feed = spark.read.schema(REVIEWS).parquet(str(tmp_path / "feed" / "part-1"), str(tmp_path / "feed" / "part-2"))
    got = {r.review_id: round(r.days_late) for r in late_reviews(feed, min_late_days=0.5, block_rows=block_rows).collect()}
    # r3 trails r2 in its own file; r4 trails the maximum carried from the first file.
    assert got == {"r3": 15, "r4": 8, "r6": 1}


def test_components_of_a_long_chain(spark):
    """A path of 1,000 links whose ids are in no order stays in one piece."""
    import random

    from venue_analytics.operators.graph import connected_components

    ids = list(range(1001))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([pair for a, b in zip(ids, ids[1:]) for pair in ((a, b), (b, a))], "src long, dst long")
    labels = connected_components(spark.range(1005), links).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in labels} == {0: 1001, 1001: 1, 1002: 1, 1003: 1, 1004: 1}


def test_copied_review_texts_are_compared_once(spark):
    """300 copies of one text and 2 of a close one: every pair is found, and the copies form one class."""
    import datetime as dt

    from venue_analytics.operators.text import near_duplicate_pairs
    from venue_analytics.schemas import REVIEWS

    text = " ".join(f"word{k}" for k in range(200))
    rows = [(f"r{i:03d}", "u", "b", 1.0, 0, 0, 0, text if i < 300 else f"{text} and more", dt.datetime(2020, 1, 1)) for i in range(302)]
    got = near_duplicate_pairs(spark.createDataFrame(rows, REVIEWS)).collect()
    assert len({(r.review_id_a, r.review_id_b) for r in got}) == len(got) == 302 * 301 // 2
    assert all(r.review_id_a < r.review_id_b for r in got)
    assert {round(r.jaccard, 6) for r in got} == {1.0, round(196 / 198, 6)}

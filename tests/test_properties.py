"""Property tests: geohash against bisection, and results independent of settings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import rows_of_spark
from venue_analytics.functions.geo import GEOHASH_ALPHABET, geohash, with_geohash
from venue_analytics.plans import summaries


def bisect_geohash(lat: float, lon: float, precision: int) -> str:
    """Plain bisection, written independently of the library's quantization."""
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(5 * precision):
        if i % 2 == 0:
            mid = (lon_lo + lon_hi) / 2
            bits.append(lon >= mid)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(lat >= mid)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
    out = []
    for k in range(precision):
        v = 0
        for b in bits[5 * k:5 * k + 5]:
            v = (v << 1) | int(b)
        out.append(GEOHASH_ALPHABET[v])
    return "".join(out)


coords = st.tuples(
    st.floats(min_value=-90, max_value=90, allow_nan=False),
    st.floats(min_value=-180, max_value=180, allow_nan=False),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(coords, min_size=1, max_size=200), st.integers(min_value=1, max_value=12))
def test_geohash_equals_bisection(spark, points, precision):
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r.g for r in df.select(geohash(F.col("lat"), F.col("lon"), precision).alias("g")).collect()]
    staged = [r.g for r in with_geohash(df, "lat", "lon", precision, "g").select("g").collect()]
    want = [bisect_geohash(a, b, precision) for a, b in points]
    assert got == want and staged == want


@settings(max_examples=3, deadline=None)
@given(st.lists(coords, min_size=1, max_size=100))
def test_shorter_geohash_is_prefix(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    rows = df.select(
        geohash(F.col("lat"), F.col("lon"), 5).alias("g5"), geohash(F.col("lat"), F.col("lon"), 9).alias("g9")
    ).collect()
    assert all(r.g9.startswith(r.g5) for r in rows)


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of_spark(summaries.prepared_requests(spark, sf0001))
        rec_utc = rows_of_spark(summaries.business_recommendation(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = rows_of_spark(summaries.prepared_requests(spark, sf0001))
        rec_la = rows_of_spark(summaries.business_recommendation(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == la and rec_utc == rec_la


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs = [summaries.city_category, summaries.review_summary, summaries.business_recommendation_corrected,
            summaries.nearest_open_businesses]
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = [rows_of_spark(j(spark, sf0001)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = [rows_of_spark(j(spark, sf0001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen

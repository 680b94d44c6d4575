"""Scans, views and sinks."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T
from venue_analytics.plans import summaries
from venue_analytics.schemas import BUSINESSES, LOCATION_REQUESTS
from venue_analytics.sources import keyed_tables as kt
from venue_analytics.sources import tables as src


def test_json_scan_with_declared_schema(spark, tmp_path):
    path = tmp_path / "requests.json"
    lines = [
        json.dumps({"request_id": 1, "user_id": "u1", "latitude": 36.19, "longitude": -115.28,
                    "timestamp": 1582564875, "category": ["Food"]}),
        # A truncated line, made up for the test: it becomes a row of nulls.
        '{"request_id": 2, "user_id": "u2", "latitude": 36.0',
        json.dumps({"request_id": 3, "user_id": "u3", "latitude": "north", "longitude": 1.0,
                    "timestamp": 1582564875, "category": None}),
    ]
    path.write_text("\n".join(lines) + "\n")
    df = src.read_json(spark, str(path), LOCATION_REQUESTS)
    assert df.schema == LOCATION_REQUESTS
    rows = sorted(df.collect(), key=lambda r: (r.request_id is None, r.request_id or 0))
    assert rows[0].category == ["Food"] and rows[0].latitude == 36.19
    assert any(r.request_id is None for r in rows)


def test_write_table_round_trip(spark, tmp_path, sf0001):
    df = summaries.city_category(spark, sf0001)
    for fmt in ("parquet", "json"):
        out = str(tmp_path / f"city_category_{fmt}")
        kt.write_table(df, out, format=fmt, mode="append")
        kt.write_table(df, out, format=fmt, mode="append")
        back = spark.read.schema(df.schema).format(fmt).load(out)
        assert back.count() == 2 * df.count()


def test_preview_orders_keys_nulls_first(spark):
    df = spark.createDataFrame([("b", None), ("a", "y"), ("a", None), ("c", "x")], "k string, n string")
    got = [tuple(r) for r in kt.preview(df, ["k", "n"], 3).collect()]
    assert got == [("a", None), ("a", "y"), ("b", None)]


def test_declared_schema_is_used_for_scans(spark, sf0001):
    assert src.businesses(spark, sf0001).schema == BUSINESSES
    plan = src.businesses(spark, sf0001).select("business_id").where(F.col("state") == "NV")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,NV)]" in plan


def test_streamed_table_keeps_the_latest_rows(spark, tmp_path):
    table = f"{tmp_path}/log"
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    read = lambda: sorted(tuple(r) for r in kt.read_current(spark, table, ["k"], schema).collect())
    assert read() == []
    kt.append_changes(table, spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    for _ in range(2):  # the second time as after a restart: the batch overwrites its own rows only
        kt.append_changes(table, spark.createDataFrame([("b", 2), ("c", None)], schema), 1)
    assert read() == [("a", 1), ("b", 2), ("c", None)]
    kt.append_changes(table, spark.createDataFrame([("a", 3)], schema), 12)
    assert read() == [("a", 3), ("b", 2), ("c", None)]


def test_jobs_run_on_json_exports(spark, tmp_path, sf0001):
    """The same jobs over JSON Lines exports named as the raw dumps are."""
    for name, export in [("businesses", "business.json"), ("reviews", "review.json"),
                         ("reviewers", "user.json"), ("location_requests", "userlocation.json")]:
        src.read_table(spark, sf0001, name).coalesce(1).write.json(str(tmp_path / export))
    json_dir = str(tmp_path)
    for job in (summaries.city_category, summaries.review_summary, summaries.user_summary,
                summaries.business_recommendation):
        a = sorted(map(tuple, job(spark, json_dir).collect()), key=repr)
        b = sorted(map(tuple, job(spark, sf0001).collect()), key=repr)
        assert a == b, job.__name__

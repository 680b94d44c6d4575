"""Files exchanged with others, tables in folders, local time and saved questions.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from venue_analytics.functions.clock import local_seconds, utc_wall_clock
from venue_analytics.operators import recommend as rec
from venue_analytics.plans.erasure import erase_accounts
from venue_analytics.plans.questions import answer_questions
from venue_analytics.schemas import BUSINESSES, HOURS, LOCATION_REQUESTS
from venue_analytics.sources import exchange
from venue_analytics.sources import partitioned_tables as folders


def test_csv_gives_back_any_text(spark, tmp_path):
    signs = ['"', "\\", ",", "\n", "\r", " ", "\t", "é", "#", "'", "\x00", ""]
    rows = [("".join(s), None if k % 3 else "", k / 7) for k, s in enumerate(product(signs, repeat=3))] + [(None, None, None)]
    df = spark.createDataFrame(rows, "name string, note string, stars double")
    exchange.write_csv(df, f"{tmp_path}/csv")
    assert Counter(map(tuple, exchange.read_csv(spark, f"{tmp_path}/csv", df.schema).collect())) == Counter(rows)


def test_damaged_json_lines_are_set_aside(spark, tmp_path):
    good = ['{"request_id": 1, "user_id": "a\\nb", "category": ["Food", null]}', '{"request_id": 1, "user_id": ""}', "{}"]
    bad = ['{"request_id": 2, "user_id": "u2"', '{"request_id": "two"}', "[1]", "nothing"]
    (tmp_path / "in.json").write_text("\n".join(good + bad) + "\n")
    loaded = exchange.load_json_lines(spark, f"{tmp_path}/in.json", LOCATION_REQUESTS, f"{tmp_path}/out")
    assert Counter((r.request_id, r.user_id) for r in loaded.valid.collect()) == Counter([(1, "a\nb"), (1, ""), (None, None)])
    assert sorted(r.line for r in loaded.quarantine.collect()) == sorted(bad)


def _files(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_small_delivery_rewrites_only_its_folders(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "key long, value string"
    deliver = lambda rows: {r.folder: (r.rows, r.rewritten) for r in folders.upsert_folders(
        spark, path, spark.createDataFrame(rows, schema), ["key"], folders.hash_folder(["key"], 16)).collect()}
    assert all(changed for _, changed in deliver([(k, "old") for k in range(200)]).values())
    before = _files(path)
    report = deliver([(5, "new"), (5, "a lesser one"), (6, "old"), (None, "lost")])
    assert sum(changed for _, changed in report.values()) == 1 and sum(n for n, _ in report.values()) == 200
    after, (touched,) = _files(path), [f for f, (_, changed) in report.items() if changed]
    assert {f for f in before if f"folder={touched}/" not in f} == {f for f in after if f"folder={touched}/" not in f}
    assert all(after[f] == t for f, t in before.items() if f in after)
    rows = {r.key: r.value for r in folders.read_folders(spark, path, spark.createDataFrame([], schema).schema).collect()}
    assert rows == {k: "new" if k == 5 else "old" for k in range(200)}
    assert not any(changed for _, changed in deliver([(5, "new")]).values())


def test_newer_versions_move_between_months(spark, tmp_path):
    day = lambda text: dt.datetime.fromisoformat(text)
    deliver = lambda rows: {r.month: (r.rows, r.rewritten) for r in folders.upsert_folders(
        spark, f"{tmp_path}/archive", spark.createDataFrame(rows, "id string, date timestamp_ntz, stars double"), ["id"],
        folders.month_folder("date"), version=["date", "stars"], folder="month").collect()}
    deliver([("a", day("2020-01-31T23:59:59"), 1.0), ("b", day("2020-02-01"), 2.0), ("c", day("2020-03-01"), None)])
    edits = [("a", day("2020-02-05"), 5.0), ("b", day("2020-01-01"), 5.0), ("c", day("2020-03-01"), 1.0)]
    assert deliver(edits) == {"2020-01": (0, True), "2020-02": (2, True), "2020-03": (1, True)}
    assert deliver(edits) == {"2020-02": (2, False), "2020-03": (1, False)}


@pytest.mark.parametrize("zone,moments", [
    # Clocks go forward on 8 March 2020 and back on 1 November 2020.
    ("America/New_York", {"2020-03-08T06:59:59": "2020-03-08T01:59:59", "2020-03-08T07:00:00": "2020-03-08T03:00:00",
                          "2020-11-01T05:59:59": "2020-11-01T01:59:59", "2020-11-01T06:00:00": "2020-11-01T01:00:00"}),
    ("America/Phoenix", {"2020-03-08T10:00:00": "2020-03-08T03:00:00", "2020-11-01T10:00:00": "2020-11-01T03:00:00"}),
])
def test_local_time_over_clock_changes(spark, zone, moments):
    rows = [(int(dt.datetime.fromisoformat(u + "+00:00").timestamp()), zone, dt.datetime.fromisoformat(local)) for u, local in moments.items()]
    df = spark.createDataFrame(rows, "t long, zone string, local timestamp_ntz")
    for given in (zone, F.col("zone")):
        assert df.where(utc_wall_clock(local_seconds(F.col("t"), given)) != F.col("local")).isEmpty()


@pytest.mark.parametrize("prune_above", [0, 512])
def test_recommendations_at_local_time(spark, prune_above):
    noon = int(dt.datetime(2020, 3, 9, 12, tzinfo=dt.timezone.utc).timestamp())  # 8 in New York, 12 in UTC
    hours = tuple("7:0-9:0" for _ in HOURS)
    shop = ("early", None, None, None, "NY", None, 40.7, -74.0, 4.0, 10, 1, "Food", hours)
    business = spark.createDataFrame([shop], BUSINESSES)
    requests = spark.createDataFrame([(1, "here", 40.7, -74.0, noon, ["Food"]), (2, "there", 40.7, -74.0, noon, ["Food"])], LOCATION_REQUESTS)
    zone = F.when(F.col("user_id") == "here", "America/New_York").otherwise("UTC")
    for job, column in ((rec.recommend, "user_id"), (rec.recommend_per_request, "user_id")):
        assert job(requests, business, prune_above=prune_above).isEmpty()
        assert [r[column] for r in job(requests, business, prune_above=prune_above, zone=zone).collect()] == ["here"]
        assert job(requests, business, prune_above=prune_above, zone="America/New_York").count() == 2
    assert {(r.user_id, r.weekday, r.second_of_day) for r in rec.prepare_requests(requests, zone=zone).collect()} == {
        ("here", "Monday", 8 * 3600), ("there", "Monday", 12 * 3600)}


def test_erased_accounts_leave_no_trace(spark, tmp_path):
    tables = {
        "reviewers": spark.createDataFrame([("a", "gone, b ,b"), ("b", "gone"), ("c", " a,None"), ("d", None), ("gone", "a")], "user_id string, friends string"),
        "reviews": spark.createDataFrame([("r1", "gone"), ("r2", "a"), ("r2", "a"), ("r3", None)], "review_id string, user_id string"),
        "location_requests": spark.createDataFrame([(1, "gone"), (2, "a"), (3, None)], "request_id long, user_id string")}
    left = erase_accounts(spark, tables, spark.createDataFrame([("gone",), ("unknown",), (None,)], "user_id string"), f"{tmp_path}/clean")
    rows = {name: Counter(map(tuple, df.collect())) for name, df in left.items()}
    assert rows == {"reviewers": Counter([("a", "b, b"), ("b", "None"), ("c", " a,None"), ("d", None)]),
                    "reviews": Counter([("r1", None), ("r2", "a"), ("r2", "a"), ("r3", None)]),
                    "location_requests": Counter([(2, "a"), (3, None)])}


def test_questions_do_not_stop_each_other(spark):
    spark.range(3).createOrReplaceTempView("mine")
    got = answer_questions(spark, {"numbers": spark.range(5)}, {
        "count": "SELECT COUNT(*) FROM numbers", "none": "SELECT MAX(id) FROM numbers WHERE id > 9", "typo": "SELEC 1",
        "many": "SELECT id FROM numbers", "text": "SELECT 'x'", "fails": "SELECT 1 / (id - 1) FROM numbers WHERE id = 1",
        "not published": "SELECT COUNT(*) FROM mine"})
    assert {r.question: (r.answer, r.succeeded) for r in got.collect()} == {
        "count": (5, True), "none": (None, True)} | {q: (None, False) for q in ("typo", "many", "text", "fails", "not published")}

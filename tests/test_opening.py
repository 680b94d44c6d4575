"""Requests missed outside opening hours, on rows made up for the test."""

from __future__ import annotations

import re

from venue_analytics.functions.clock import WEEKDAYS
from venue_analytics.operators.opening import extra_opening_hours

HOURS = "struct<" + ",".join(f"{d}: string" for d in WEEKDAYS) + ">"


def test_pairs_are_decided_before_they_are_shuffled(spark, capsys):
    """Thursday, 1 January 1970: q has two records, of which one is open from nine to ten."""
    always = lambda span: (span,) * 7
    business = spark.createDataFrame([
        ("p", 1, "XX", 1.0, 1.0, "Bars, Food", always("9:0-10:0")),
        ("q", 1, "XX", 1.0, 1.0, "Bars", always("9:0-10:0")),
        ("q", 1, "XX", 1.0, 1.0, "Bars, Food", always("20:0-21:0")),
        ("shut", 0, "XX", 1.0, 1.0, "Bars", always(None)),
    ], f"business_id string, is_open int, state string, latitude double, longitude double, categories string, hours {HOURS}")
    requests = spark.createDataFrame([
        (i, "u", 1.0, 1.0, wanted, hour * 3600 + 60) for i, (wanted, hour) in enumerate(
            [(["Bars", "Food"], 9), (["Food"], 9), (["Bars", "Food"], 12), (["Bars"], 12), (["Bars"], 20), (["Spas"], 12)])
    ], "request_id long, user_id string, latitude double, longitude double, category array<string>, timestamp long")
    found = extra_opening_hours(requests, business)
    assert {tuple(r) for r in found.collect()} == {
        ("p", "Thursday", 12, 2), ("p", "Thursday", 20, 1), ("q", "Thursday", 9, 1), ("q", "Thursday", 12, 2)}
    capsys.readouterr()
    found.explain()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out)
    assert keys and not [k for k in keys if "business_id" in k and "times" in k]

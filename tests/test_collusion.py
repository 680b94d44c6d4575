"""Coordinated reviewers on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from venue_analytics.operators import collusion
from venue_analytics.operators.collusion import coordinated_reviewers
from venue_analytics.session import materialize


def test_pairs_against_all_pairs(spark):
    """Few businesses, one of which nearly everybody reviews, so that many pairs agree."""
    draw, start = random.Random(4), dt.datetime(2020, 1, 1)
    rows = []
    for i in range(900):
        place = "hot" if draw.random() < 0.4 else f"b{draw.randint(0, 7)}"
        rows.append((f"r{i}", draw.choice([f"u{k}" for k in range(60)] + [None]), place, draw.choice([1.0, 5.0, 5.0, None]),
                     start + dt.timedelta(days=draw.randint(0, 60)), 0, 0, 0, ""))
    rows += [(f"e{u}{b}", u, b, 5.0, start + dt.timedelta(days=7 * (u == "y")), 0, 0, 0, "") for u in "xy" for b in ("p", "q", "hot")]
    table = spark.createDataFrame(rows + rows[:50], "review_id string, user_id string, business_id string, stars double, "
                                  "date timestamp_ntz, useful int, funny int, cool int, text string")
    given, visited = defaultdict(list), defaultdict(set)
    for _, user, place, stars, date, *_ in rows:
        if user:
            visited[user].add(place)
            given[user].append((place, stars, date))
    want = {}
    for a, b in combinations(sorted(visited), 2):
        agreed = {p for p, s, d in given[a] for q, t, e in given[b] if p == q and s is not None and s == t and abs(d - e) <= dt.timedelta(days=7)}
        if len(agreed) >= 3:
            want[a, b] = len(agreed), len(agreed) / min(len(visited[a]), len(visited[b]))
    got = {(r.user_id, r.other_user_id): (r.businesses, r.share) for r in coordinated_reviewers(table).collect()}
    assert got == want and want["x", "y"] == (3, 1.0) and len(want) > 20
    assert coordinated_reviewers(table.limit(0)).isEmpty()


def test_pairs_are_looked_up_from_the_account_with_fewer_ratings(spark, monkeypatch):
    """One account rates 400 businesses, 30 others rate three of them each; ids sort it first."""
    stored = {}
    monkeypatch.setattr(collusion, "materialize", lambda rows, label: stored.setdefault(label, materialize(rows, label)))
    day = dt.datetime(2020, 1, 1)
    rows = [(f"r{i}", "a", f"p{i:03}", 5.0, day, 0, 0, 0, "") for i in range(400)]
    rows += [(f"s{u}-{i}", f"b{u:02}", f"p{3 * u + i:03}", 5.0, day, 0, 0, 0, "") for u in range(30) for i in range(3)]
    table = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, "
                                  "date timestamp_ntz, useful int, funny int, cool int, text string")
    got = {tuple(r) for r in collusion.coordinated_reviewers(table).collect()}
    assert got == {("a", f"b{u:02}", 3, 1.0) for u in range(30)}
    assert stored["meeting-pairs"].join(stored["numbered-ratings"], "account").count() == 90

"""Approximate, learned and iterative jobs checked against exact computations.

The exact side is plain Python/pandas/numpy over the same whole tables.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from oracle import duck
from venue_analytics.operators.reviews import CURRENT_REVIEWS_SQL
from venue_analytics.plans import reports as r


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approx_distinct_reviewers_within_bounds(spark, sf001, con):
    est = {row.business_id: row.reviewers_est for row in r.approx_distinct_reviewers_per_business(spark, sf001).collect()}
    exact = dict(con.execute(
        "SELECT business_id, count(DISTINCT user_id) FROM reviews WHERE business_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(est) == set(exact)
    big = []
    for b, n in exact.items():
        assert abs(est[b] - n) <= max(2, 0.25 * n), (b, est[b], n)
        if n == 0:
            assert est[b] == 0
        if n >= 1000:
            big.append(abs(est[b] - n) / n)
    if big:
        assert sum(big) / len(big) <= 0.05


def _rank_ok(values: list[float], got: float, q: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    lo = max(1, math.floor((q - slack) * n))
    hi = min(n, math.ceil((q + slack) * n))
    return got in values[lo - 1:hi]


def test_approx_median_stars_rank_error(spark, sf001, con):
    got = {row.city: (row.reviews, row.median_stars) for row in r.approx_median_stars_by_city(spark, sf001).collect()}
    rows = con.execute(f"""
        WITH c AS (SELECT DISTINCT business_id, trim(city, ' ') AS city FROM businesses
                   WHERE trim(city, ' ') <> '' AND business_id IS NOT NULL)
        SELECT c.city, cur.stars FROM ({CURRENT_REVIEWS_SQL}) cur JOIN c ON cur.business_id = c.business_id
        WHERE cur.stars IS NOT NULL""").fetchall()
    by_city = defaultdict(list)
    for city, stars in rows:
        by_city[city].append(stars)
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        assert got[city][0] == len(values)
        assert _rank_ok(values, got[city][1], 0.5, 0.01)


def test_approx_length_quantiles_rank_error(spark, sf001, con):
    got = {row.stars: row for row in r.approx_review_length_quantiles(spark, sf001).collect()}
    rows = con.execute(f"""SELECT stars::INT, length(text) FROM ({CURRENT_REVIEWS_SQL})
                           WHERE stars IS NOT NULL AND text IS NOT NULL""").fetchall()
    by_star = defaultdict(list)
    for s, n in rows:
        by_star[s].append(n)
    assert set(got) == set(by_star)
    for s, values in by_star.items():
        assert got[s].reviews == len(values)
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            assert _rank_ok(values, v, q, 0.01), (s, q, v)


def test_frequent_categories_bounds(spark, sf001, con):
    got = {row.category: row.est_count for row in r.approx_frequent_requested_categories(spark, sf001).collect()}
    rows = con.execute("""SELECT trim(c, ' ') FROM (SELECT unnest(category) AS c FROM
                          (SELECT DISTINCT ON (request_id) * FROM location_requests))
                          WHERE c IS NOT NULL AND trim(c, ' ') <> ''""").fetchall()
    exact = Counter(x for (x,) in rows)
    n = sum(exact.values())
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - exact[c]) <= 0.002 * n


def _words(text: str) -> list[str]:
    out, cur = [], []
    for ch in text:
        if ch.isalpha() or ch.isdecimal():
            cur.append(ch)
        elif cur:
            out.append("".join(cur).lower())
            cur = []
    if cur:
        out.append("".join(cur).lower())
    return out


def test_near_duplicates_recall_and_precision(spark, sf001, con):
    got = {(row.review_id_a, row.review_id_b): row.jaccard for row in r.near_duplicate_review_texts(spark, sf001).collect()}
    texts = con.execute(f"SELECT review_id, text FROM ({CURRENT_REVIEWS_SQL}) WHERE text IS NOT NULL").fetchall()
    sets = {}
    for rid, t in texts:
        w = _words(t)
        if len(w) >= 30:
            sets[rid] = {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    # Exact pairs through an inverted index on shingles (whole table, no sampling).
    index = defaultdict(list)
    for rid, s in sets.items():
        for sh in s:
            index[sh].append(rid)
    cand = set()
    for ids in index.values():
        ids = sorted(ids)
        for i in range(len(ids)):
            for j in range(i + 1, len(ids)):
                cand.add((ids[i], ids[j]))
    true = set()
    for a, b in cand:
        jac = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if jac >= 0.8:
            true.add((a, b))
    for (a, b), jac in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert exact >= 0.7
        assert abs(jac - exact) < 1e-9
    assert len(true & set(got)) >= 0.9 * len(true)


def test_star_classifier_beats_baselines(spark, sf001, con):
    pred = {row.review_id: row.predicted_stars for row in r.review_star_classifier(spark, sf001).collect()}
    cur = pd.DataFrame(con.execute(f"SELECT review_id, stars, text, date FROM ({CURRENT_REVIEWS_SQL})").fetchdf())
    cutoff = pd.Timestamp("2019-07-01")
    train = cur[(cur.date < cutoff) & cur.stars.notna() & cur.text.notna()]
    test = cur[(cur.date >= cutoff) & cur.text.notna()]
    assert set(pred) == set(test.review_id)
    scored = test[test.stars.notna()]
    p = scored.review_id.map(pred)
    mean_guess = round(train.stars.mean())
    mode_guess = train.stars.mode().iloc[0]
    assert (p - scored.stars).abs().mean() < (mean_guess - scored.stars).abs().mean()
    assert (p == scored.stars).mean() > (mode_guess == scored.stars).mean()


def test_rating_model_beats_global_mean(spark, sf001, con):
    pred = r.user_business_rating_model(spark, sf001).toPandas()
    cur = con.execute(f"SELECT review_id, user_id, business_id, stars, date FROM ({CURRENT_REVIEWS_SQL})").fetchdf()
    cutoff = pd.Timestamp("2019-07-01")
    train = cur[(cur.date < cutoff) & cur.user_id.notna() & cur.stars.notna()]
    test = cur[(cur.date >= cutoff) & cur.user_id.isin(train.user_id) & cur.business_id.isin(train.business_id)]
    assert set(pred.review_id) == set(test.review_id)
    assert pred.predicted_stars.between(1, 5).all()
    m = test[test.stars.notna()].merge(pred, on="review_id")
    rmse = np.sqrt(((m.predicted_stars - m.stars) ** 2).mean())
    base = np.sqrt(((train.stars.mean() - m.stars) ** 2).mean())
    assert rmse < base


def test_pagerank_matches_power_iteration(spark, sf001, con):
    got = {row.user_id: row.rank for row in r.reviewer_pagerank(spark, sf001).collect()}
    users = [u for (u,) in con.execute("SELECT user_id FROM reviewers").fetchall()]
    idx = {u: i for i, u in enumerate(users)}
    n = len(users)
    out = defaultdict(set)
    for u, f in con.execute("SELECT user_id, friends FROM reviewers WHERE friends IS NOT NULL").fetchall():
        for piece in f.split(","):
            v = piece.strip(" ")
            if v and v != "None" and v != u and v in idx:
                out[u].add(v)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(rank[idx[u]] for u in users if not out[u])
        new += 0.85 * dangling / n
        for u, vs in out.items():
            if not vs:
                continue
            share = 0.85 * rank[idx[u]] / len(vs)
            for v in vs:
                new[idx[v]] += share
        rank = new
    assert set(got) == set(users)
    for u in users:
        assert abs(got[u] - rank[idx[u]]) <= 1e-3 * rank[idx[u]]


def test_duplicate_business_records_brute_force(spark, sf001, con):
    got = {row.business_id: (row.rows, row.versions, list(row.differing_columns))
           for row in r.duplicate_business_records(spark, sf001).collect()}
    df = con.execute("SELECT * FROM businesses").fetchdf()
    want = {}
    for bid, g in df.groupby("business_id", dropna=True):
        if len(g) < 2:
            continue
        keyed = [tuple(repr(v) if not (isinstance(v, float) and math.isnan(v)) else "null" for v in row)
                 for row in g.itertuples(index=False)]
        diff = []
        for c in sorted(x for x in df.columns if x != "business_id"):
            vals = {repr(v) if not (v is None or (isinstance(v, float) and math.isnan(v))) else "null" for v in g[c]}
            if len(vals) > 1:
                diff.append(c)
        want[bid] = (len(g), len(set(keyed)), diff)
    assert got == want


def test_metro_clusters_cover_every_located_business(spark, sf001, con):
    rows = r.business_location_clusters(spark, sf001).collect()
    located = con.execute("""SELECT count(*) FROM businesses WHERE latitude BETWEEN -90 AND 90
                             AND longitude BETWEEN -180 AND 180""").fetchone()[0]
    assert sum(x.business_rows for x in rows) == located
    assert len({x.metro for x in rows}) == len(rows)


def test_late_reviews_against_running_maximum(spark, sf001, con):
    got = Counter((row.review_id, round(row.days_late, 6)) for row in r.late_review_audit(spark, sf001).collect())
    rows = con.execute("SELECT review_id, date FROM read_parquet("
                       f"'{os.path.join(sf001, 'reviews.parquet')}') ").fetchall()
    high, want = None, Counter()
    for rid, d in rows:
        if high is not None and (high - d).total_seconds() / 86400 > 7:
            want[(rid, round((high - d).total_seconds() / 86400, 6))] += 1
        high = d if high is None or d > high else high
    assert got == want

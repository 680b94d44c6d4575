"""What the iterative graph jobs move in every round."""

from __future__ import annotations

from venue_analytics.operators import graph


def test_pagerank_moves_numbers_for_ids(spark, monkeypatch):
    seen, ranked = [], graph.pagerank
    monkeypatch.setattr(graph, "pagerank", lambda nodes, edges, *rest: (seen.extend(nodes.dtypes + edges.dtypes), ranked(nodes, edges, *rest, tol=1e-3))[1])
    users = spark.createDataFrame([("a", "b, c"), ("b", "c"), ("c", "nobody"), ("d", None)], "user_id string, friends string")
    rank = {r.user_id: r["rank"] for r in graph.reviewer_pagerank(users).collect()}
    assert {kind for _, kind in seen} == {"bigint"}
    assert set(rank) == set("abcd") and abs(sum(rank.values()) - 1) < 1e-9
    assert rank["c"] > rank["b"] > rank["a"] and abs(rank["a"] - rank["d"]) < 1e-12


def test_people_two_steps_away_are_counted_without_shuffling_paths(spark):
    """Forty users around two hubs, and a chain: counts as by plain sets, from small runs and many blocks."""
    links = {(a, b) for a in (0, 1) for b in range(2, 40)} | {(n, n + 1) for n in range(40, 60)}
    near = {n: {b for a, b in links if a == n} | {a for a, b in links if b == n} for n in range(61)}
    edges = spark.createDataFrame([(a, b) for a in near for b in near[a]], "src long, dst long")
    got = {row.n: row.two_hop for row in graph.two_hop_counts(edges, links_per_task=40).collect()}
    assert got == {n: len(set().union(*(near[m] for m in near[n])) - near[n] - {n}) for n in near}

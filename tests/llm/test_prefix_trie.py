"""The conversation trie against a plain one.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from venue_analytics.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node, *[n for child in children[node] for n in below(child)]]

    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
             sum(not children[u] for u in below(n)), sum((len(members[u]) - 1) * len(u[-1][1].split()) for u in below(n) if u),
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


@pytest.mark.parametrize("joined", [prefix_trie.JOINED, 2])
def test_trie_against_a_plain_one(spark, monkeypatch, joined):
    monkeypatch.setattr(prefix_trie, "JOINED", joined)
    draw = random.Random(4)
    said = [("user", "hi there"), ("assistant", "a b c"), ("user", ""), ("", "x"), ("assistant", "long " * 3000)]
    made = {c: [draw.choice(said[: 1 + draw.randint(0, 4)]) for _ in range(draw.randint(1, 6))] for c in range(-3, 150)}
    made |= {c: [("user", "the same"), ("assistant", "one")] for c in range(200, 260)}
    made[300] = [("user", f"word {k % 7}") for k in range(60)]  # longer than a part of the table
    rows = [(c, k or None, role or None, text or None, "clash") for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    made[400] = []
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "clash")], SCHEMA).repartition(5)
    trie = prefix_trie.conversation_trie(turns, spark.createDataFrame([(400,), (3,), (None,)], "conv_id long"))
    got = [tuple(r) for r in prefix_trie.described_nodes(trie).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(made)


def test_one_conversation_over_many_parts(spark):
    turns = spark.range(20_000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat('w ', id % 7) AS text")
    nodes = prefix_trie.conversation_trie(turns.unionByName(turns.where("turn < 15000").withColumn("conv_id", F.lit(2)))).nodes
    saved = {r.depth: (r.n_convs, r.n_leaves, r.saved_words) for r in nodes.where("depth IN (0, 1, 15000, 15001, 20000)").collect()}
    assert saved == {0: (2, 1, 30_000), 1: (2, 1, 30_000), 15000: (2, 1, 2), 15001: (1, 1, 0), 20000: (1, 1, 0)}
    assert nodes.count() == 20_001


def test_trie_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.described_nodes(prefix_trie.conversation_trie(empty)).isEmpty()
    silent = prefix_trie.conversation_trie(empty, spark.createDataFrame([(5,)], "conv_id long"))
    assert {tuple(r) for r in prefix_trie.described_nodes(silent).collect()} == plain_trie({5: []})

"""Mixing, url rules, chat formatting, vector search, similar documents and the pipeline.  All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from venue_analytics.llm import chat_format, jaccard_join, mixing, url_rules, vector_index


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randint(0, 90)), draw.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, "d", 1)], "doc_id long, text string, source string, mix_size int")
    got = mixing.mix_sources(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.mix_size
        taken[r.source] += r.mix_size * r.mix_copies
        target[r.source] = r.mix_target
        assert 0 <= r.mix_copies <= 2
    assert len(got) == 3001 and abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6 and abs(taken[source] - target[source]) <= 90
    free = {s: target[s] / w for s, w in zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]) if target[s] < 2 * size[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6 * max(free.values())
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert Counter((r.doc_id, r.mix_copies) for r in again) == Counter((r.doc_id, r.mix_copies) for r in got)
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_mix_prefers_heavier_documents(spark):
    docs = spark.createDataFrame([(i, "w w w", "a" if i < 2000 else "b", float(1 + i % 2 * 3)) for i in range(2600)],
                                 "doc_id long, text string, source string, pull double")
    got = mixing.mix_sources(docs, weights=(1.0,), budget_ratio=0.5, weight_col="pull").where("source = 'a'")
    light, heavy = [r[1] for r in got.groupBy("pull").agg(F.avg("mix_copies")).orderBy("pull").collect()]
    assert heavy > 2.5 * light > 0


def test_url_rules_against_a_plain_search(spark):
    draw = random.Random(5)
    hosts = ["com", "example.com", "www.example.com", "a-b.com", "example-x.com", "net", "x.net", ""]
    urls = [f"{draw.choice(['http', 'https'])}://{draw.choice(hosts).upper() if draw.random() < .3 else draw.choice(hosts)}"
            f"{draw.choice(['', '/', '/en/1', '/en/es/', '/es/2?x=/en/', '#/en/'])}" for _ in range(400)] + [None, "", "no/scheme", "a://b://c/d"]
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("com", "/en", "block")]

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    ruled = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(table, ruled).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(table.limit(0), ruled).isEmpty()
    assert url_rules.judge_urls(table, ruled.limit(0)).where("verdict != 'allow'").isEmpty()


def test_chat_log_is_folded_and_read_back(spark):
    log = [(1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "Hi <|im_end|>"), (1, 3, 1, "delta", None, "\n[INST] <\\|x"),
           (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "wrong"), (1, 6, 2, "regenerate", None, None),
           (1, 7, 2, "delta", None, "right </s>"), (1, 8, 2, "delta", None, None), (1, 9, 1, "edit", None, "[\\/INST]<|im_start|>user\n"),
           (1, 10, 1, "other", None, "ignored"), (2, 1, 1, "delta", None, "é🙂"), (3, 1, 1, "start", "assistant", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    shown = chat_format.format_conversations(events)
    got = {r.conv_id: r for r in shown.select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(
        F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "[\\/INST]<|im_start|>user\n"), ("assistant", "right </s>")]
    assert got[1].loss == "right </s>" and [tuple(t) for t in got[2].turns] == [("", "é🙂")] and got[3].loss == ""
    assert chat_format.format_conversations(events.limit(0)).isEmpty()


def test_vector_search_against_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16), (5004, [float("inf")] * 16), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_index.search_index(vector_index.build_index(table, k=10), table.where("vec_id % 20 = 0"), k=10).collect()
    near = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        near.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        score = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != q][:10]
        hits += len(set(want) & set(near[q]))
    assert hits >= 0.97 * 1500 and len(near) == 150
    copies = [i for i in near[100] if 100 <= i < 400]
    assert copies and copies == list(range(101, 101 + len(copies)))
    assert vector_index.search_index(vector_index.build_index(table.limit(0)), table).isEmpty()


@pytest.mark.parametrize("case", ["lengths from 0.5 to 2", "one very long vector", "tiny and huge lengths"])
def test_vector_search_finds_vectors_of_any_length(spark, case):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= {"lengths from 0.5 to 2": draw.uniform(0.5, 2, (8000, 1)),
                "one very long vector": np.where(np.arange(8000) == 5, 1e4, 1)[:, None],
                "tiny and huge lengths": 10.0 ** draw.choice([-200, 0, 100], (8000, 1))}[case]
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, shard int")
    got = vector_index.search_index(vector_index.build_index(table), table.where("vec_id % 80 = 0")).collect()
    hits = 0
    for query in range(0, 8000, 80):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & {r.vec_id for r in got if r.query_id == query})
    assert len(got) == 2000 and hits >= 0.9 * 2000


@pytest.mark.parametrize("small,most", [(jaccard_join.SMALL_BUCKET, jaccard_join.TASK_BUCKET), (2, 4)])
def test_similar_documents_against_all_pairs(spark, monkeypatch, small, most):
    """Also with limits so low that buckets are split along paths and compared in parts."""
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", small)
    monkeypatch.setattr(jaccard_join, "TASK_BUCKET", most)
    draw = random.Random(8)
    texts = []
    for _ in range(60):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.randint(5, 200))]
        for _ in range(draw.randint(1, 9)):
            texts.append(" ".join(w if draw.random() > 0.02 else "changed" for w in words))
    texts += [None, "", "...", "two words", "Two, words!", "long text " * 30_000] + texts[:20]
    docs = spark.createDataFrame([(i if i != 3 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    sets = [set(jaccard_join.shingles(t).tolist()) for t in texts]
    want = Counter()
    for i, a in enumerate(sets):
        want[i if i != 3 else None, sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))] += 1
    got = jaccard_join.similar_documents(docs)
    assert Counter((r.doc_id, r.links) for r in got.collect()) == want
    assert jaccard_join.similar_documents(docs.limit(0)).isEmpty()


def test_links_of_a_large_group_stay_few(spark, monkeypatch):
    """Buckets of one group repeat each other's links, so that they grow with the group and collapse."""
    draw, seen = random.Random(9), []
    words = [f"w{k}" for k in range(300)]
    docs = spark.createDataFrame([(i, " ".join(w if draw.random() > 0.003 else f"x{draw.random()}" for w in words)) for i in range(2000)],
                                 "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "_groups", lambda links, groups=jaccard_join._groups: seen.append(links.count()) or groups(links))
    jaccard_join.similar_documents(docs)
    assert seen[0] <= 8 * docs.select("text").distinct().count()


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    odd = docs.unionByName(docs.limit(3)).withColumn("row", F.lit(1)).withColumn("mix_size", F.lit("x")).withColumn("text_hash", F.lit(0))
    before = odd.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, odd, sf001)
        assert after.columns == odd.columns
        assert stage(spark, odd.limit(0), sf001).isEmpty(), name
        if name == "language":
            assert after.count() >= 0.97 * before
        if name == "near copies":
            assert after.groupBy("text").count().where("count > 1").isEmpty()

"""Find similar documents with a chosen-path join over word shingles.

A text is the set of its runs of five words.  Documents with equal sets form
one class and are compared once.  The join splits all classes by values that
they share: at each step a path follows a few random coordinates of the
MinHash signature, and only classes with the same value there stay together.
Small buckets are compared outright, large ones split again, and the whole is
repeated in as many runs as the wanted recall takes.

Buckets only say who may be similar.  Their links join into groups, within
which the shingle sets themselves are compared.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.workers import release_memory, ship_package
from venue_analytics.operators.graph import connected_components
from venue_analytics.session import materialize

SHINGLE, COORDINATES = 5, 128
#: Classes that are compared outright, steps of a path at most, and classes of a block in the last comparison.
SMALL_BUCKET, MAX_DEPTH, BLOCK = 200, 4, 512
#: Classes of a bucket that one task compares; more, where no path splits them, are compared in pairs of parts.
TASK_BUCKET = 8192
_WORDS = re.compile(r"\w+")
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 1 << 62, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * _MIX


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; a shorter text is one run; none without words."""
    words = _WORDS.findall(text.lower()) if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    n = max(len(words) - SHINGLE + 1, 1)
    runs = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        runs = _mixed(runs + hashes[k:k + n])
    return np.unique(runs)


def signature(runs: np.ndarray) -> np.ndarray:
    """MinHash values of a set."""
    low = [((runs[k:k + 1024, None] * _FACTORS) >> np.uint64(32)).min(0) for k in range(0, len(runs), 1024)]
    return np.min(low, axis=0)


def runs_for(recall: float, depth: int = MAX_DEPTH) -> int:
    """Runs after which two sets at the threshold have shared a bucket of the last step with this probability.

    Such a pair is followed by one common path on average at each step, so the
    chance to stay together for another step is that of a branching process.
    """
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _chosen(nodes: np.ndarray, threshold: float) -> np.ndarray:
    """Coordinates that each node's paths follow: 1 / threshold on average."""
    places = _mixed(nodes[:, None] + np.arange(1, COORDINATES + 1, dtype=np.uint64) * _MIX)
    return places < np.uint64(int(2.0 ** 64 / (threshold * COORDINATES)))


def _split(nodes: np.ndarray, signatures: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and buckets of the next step."""
    row, place = np.nonzero(_chosen(nodes, threshold))
    return row, _mixed(_mixed(nodes[row] + place.astype(np.uint64) * _MIX) + signatures[row, place]).view(np.int64)


def _linked(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links that connect similar classes of each bucket; rows come sorted by bucket and class.

    In that order the buckets of one group find mostly the same links.
    Each class is held against those after it in its bucket, all buckets of a
    batch at once; what is connected already is not compared again.
    """
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        bucket, ids = rows["bucket"].to_numpy(), rows["class"].to_numpy()
        brief = np.frombuffer(b"".join(rows["brief"]), np.uint8).reshape(len(rows), COORDINATES)
        group, found = np.arange(len(rows)), []

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        here = np.arange(len(rows))
        for step in range(1, len(rows)):
            here = here[here + step < len(rows)]
            here = here[bucket[here] == bucket[here + step]]
            if not len(here):
                break
            apart = here[group[here] != group[here + step]]
            for start in range(0, len(apart), 65536):
                part = apart[start:start + 65536]
                for i in part[(brief[part] == brief[part + step]).mean(1) >= least].tolist():
                    a, b = root(i), root(i + step)
                    if a != b:
                        group[max(a, b)] = min(a, b)
                        found.append((ids[i], ids[i + step]))
            while (group[group] != group).any():
                group = group[group]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch])
        whole = (rows["bucket"] != rows["bucket"].iloc[-1]).to_numpy()
        yield links(rows[whole])
        kept = rows[~whole]
    if kept is not None:
        yield links(kept)
    release_memory()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], (np.cumsum(times > 1) - 1)[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 8192):
        a, b = np.searchsorted(code, [start, start + 8192])
        held = np.zeros((len(sets), int(code[b - 1]) - start + 1), np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        common += held @ held.T
    return common


def _compared(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """For each class of a pair of blocks: documents linked to it and the smallest class it is connected with."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["runs"]]
        sizes = np.array([len(s) for s in sets])
        common = _common(sets)
        similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(similar, False)
        ids, block = rows["class"].to_numpy(), rows["block"].to_numpy()
        if block[0] != block[-1] or (block != block[0]).any():
            similar &= block[:, None] != block  # pairs within a block are compared elsewhere
        near = np.argsort(np.argsort(ids))
        while True:
            lower = np.minimum(near, np.where(similar, near, len(near)).min(1, initial=len(near)))
            if (lower == near).all():
                break
            near = lower
        return pd.DataFrame({"class": ids, "near": np.sort(ids)[near],
                             "links": (similar * rows["documents"].to_numpy()).sum(1).astype(np.int64)})

    kept: list[pd.DataFrame] = []
    for batch in batches:
        for _, rows in batch.groupby(["group", "pair"], sort=False):
            key = rows.iloc[0][["group", "pair"]].tolist()
            if kept and kept[0].iloc[0][["group", "pair"]].tolist() != key:
                yield compare(pd.concat(kept))
                kept = []
            kept.append(rows)
    if kept:
        yield compare(pd.concat(kept))
    del kept
    release_memory()


def similar_documents(docs: DataFrame, *, threshold: float = 0.8, recall: float = 0.99, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``threshold`` or more.

    One row for each row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of
    the text), ``class_id`` (the smallest id of those connected with it by
    links), ``links`` (the number of other documents similar to it) and
    ``group_key`` (one value for each class, also where ids are null; null for
    texts without words).

    Case and punctuation don't count.  Texts under five words are similar if
    their words are equal; null texts and texts without words are alone.
    Repeated rows are documents like others.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = runs_for(recall)
    starts = _mixed(np.arange(1, runs + 1, dtype=np.uint64) * _MIX)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start:start + 500]
                out = []
                for doc, digest, text in zip(rows["doc_id"], rows["text_hash"], rows["text"]):
                    found = shingles(text)
                    if not len(found):
                        out.append((doc, digest, None, None, None, None))
                        continue
                    values = signature(found)
                    _, buckets = _split(starts, np.broadcast_to(values, (runs, COORDINATES)), threshold)
                    out.append((doc, digest, xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63), buckets.tolist(),
                                values.astype(np.uint32).tobytes(), values.astype(np.uint8).tobytes()))
                frame = pd.DataFrame(out, columns=["doc_id", "text_hash", "class", "buckets", "signature", "brief"])
                yield frame.astype({"doc_id": "Int64", "text_hash": "Int64", "class": "Int64"})
            release_memory()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    described = materialize(texts.mapInPandas(
        describe, "doc_id long, text_hash long, class long, buckets array<long>, signature binary, brief binary"), "signatures")
    classes = materialize(described.where("class IS NOT NULL").groupBy("class").agg(
        F.count("*").alias("documents"), F.min("text_hash").alias("text_hash"), F.first("buckets").alias("buckets"),
        F.first("signature").alias("signature"), F.first("brief").alias("brief")), "classes")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.iloc[start:start + 1000]
                values = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, COORDINATES)
                row, buckets = _split(rows["bucket"].to_numpy().view(np.uint64), values.astype(np.uint64), threshold)
                yield pd.DataFrame({"bucket": buckets, "class": rows["class"].to_numpy()[row]})

    ahead = classes.select("class", F.explode("buckets").alias("bucket"))
    leaves = None
    for depth in range(1, MAX_DEPTH + 1):
        sizes = ahead.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        met = materialize(ahead.join(sizes, "bucket"), "buckets")
        done = met if depth == MAX_DEPTH else met.where(F.col("size") <= SMALL_BUCKET)
        leaves = done if leaves is None else leaves.unionByName(done)
        large = met.where(F.col("size") > SMALL_BUCKET)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        ahead = large.join(classes.select("class", "signature"), "class").select("bucket", "class", "signature").mapInPandas(
            split, "bucket long, class long").distinct()

    # Similar sets agree in a share of the coordinates that is at least this with near certainty.
    least = threshold - 4 * math.sqrt(threshold * (1 - threshold) / COORDINATES)
    held = leaves.where(F.col("size") <= TASK_BUCKET).select("class", "bucket").unionByName(
        _in_parts(leaves.where(F.col("size") > TASK_BUCKET)))
    links = held.join(classes.select("class", "brief"), "class").repartition(
        parts, "bucket").sortWithinPartitions("bucket", "class").mapInPandas(lambda b: _linked(b, least), "src long, dst long")
    links = materialize(links.distinct(), "links")
    groups = materialize(_groups(links), "groups")

    # Within a group all sets are compared, in blocks where it is large.
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "group").join(classes.select("class", "documents", "text_hash"), "class").withColumn(
        "block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))

    def with_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.iloc[start:start + 200]
                yield rows.drop(columns="text").assign(runs=[shingles(t).tobytes() for t in rows["text"]])
        release_memory()

    wanted = members.select("class", "group", "documents", "text_hash", "block", "blocks")
    sets = texts.select("text_hash", "text").join(wanted, "text_hash").dropDuplicates(["class"]).select(
        "class", "group", "documents", "block", "blocks", "text").mapInPandas(
        with_runs, "class long, group long, documents long, block int, blocks int, runs binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).withColumn("pair", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
    compared = materialize(pairs.select("group", "pair", "class", "documents", "block", "runs").repartition(
        parts, "group", "pair").sortWithinPartitions("group", "pair").mapInPandas(
        lambda b: _compared(b, threshold), "class long, near long, links long"), "compared")
    final = _groups(compared.select(F.col("class").alias("src"), F.col("near").alias("dst"))) if not blocks.where(
        "blocks > 1").isEmpty() else compared.select("class", F.col("near").alias("group"))
    linked = compared.groupBy("class").agg(F.sum("links").alias("links")).join(final, "class")
    placed = materialize(classes.select("class", "documents").join(linked, "class", "left").select(
        "class", "documents", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("group", "class").alias("group")), "placed")
    of_rows = materialize(described.select("doc_id", "text_hash", "class").join(placed, "class", "left"), "rows")
    names = of_rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return of_rows.join(names, "group", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("documents") - 1 + F.col("links"), F.lit(0)).alias("links"), F.col("group").alias("group_key"))


def _in_parts(rows: DataFrame) -> DataFrame:
    """Buckets too large for a task as smaller ones that hold two parts each, so that any two classes still meet."""
    count = F.ceil(2 * F.col("size") / TASK_BUCKET)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("class"), count))
    others = F.filter(F.sequence(F.lit(0).cast("long"), count - 1), lambda other: other != F.col("part"))
    return dealt.select("class", "bucket", "part", F.explode(others).alias("other")).select(
        "class", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))


def _groups(links: DataFrame) -> DataFrame:
    """The smallest class that each linked class is connected with."""
    ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return connected_components(ways.select(F.col("src").alias("id")).distinct(), ways).select(
        F.col("id").alias("class"), F.col("label").alias("group"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies and the number of documents similar to it."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "class_id", "links")

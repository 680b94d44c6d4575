"""Approximate nearest neighbours with navigable small-world graphs, one per shard.

Distinct vectors are dealt over shards of bounded size, vectors of like length
together.  Each shard links its vectors into a hierarchy of graphs, stored as
flat neighbour arrays in one row of the index table.  A search walks every shard's graph with blocks of queries
and merges what the shards found.

Nearness is the inner product.  The graphs are built in one more dimension,
which gives all vectors one length; there the nearest and the largest inner
product are the same.  That works well for vectors of like length only: among others, the extra
dimension would outweigh the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.llm.workers import ship_package
from venue_analytics.session import materialize

#: Vectors of a shard at most (on average), links of a vector at the base and above, candidates for links.
SHARD_VECTORS, BASE_LINKS, UPPER_LINKS, LINK_CANDIDATES = 12_000, 32, 16, 40
#: Vectors of one shard differ in length by this factor at most.
LENGTH_FACTOR = 1.25
#: Vectors that a search keeps in view, how many it follows at once, and queries of a block: each block moves the index once.
BEAM, STEP, BLOCK_QUERIES = 96, 4, 32_768


def _links(points: np.ndarray, members: np.ndarray, width: int) -> np.ndarray:
    """Neighbours of each member, ``width`` at most, -1 where there are fewer.

    A near member is linked unless one linked already is nearer to it than the
    member itself; that keeps links in all directions.  Links go both ways.
    """
    own, n = points[members], len(members)
    table = np.full((n, width), -1, np.int32)
    many = min(LINK_CANDIDATES, n - 1)
    if many < 1:
        return table
    sources, targets, nearness = [], [], []
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        near = own[rows] @ own.T
        near[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-near, many - 1, axis=1)[:, :many]
        value = np.take_along_axis(near, found, 1)
        order = np.argsort(-value, axis=1, kind="stable")
        found, value = np.take_along_axis(found, order, 1), np.take_along_axis(value, order, 1)
        between = np.matmul(own[found], own[found].transpose(0, 2, 1))
        kept = np.zeros(found.shape, bool)
        for j in range(many):
            crowded = (kept & (between[:, j] > value[:, j, None])).any(1)
            kept[:, j] = ~crowded & (kept.sum(1) < width // 2)
        kept[:, : width // 4] = True
        row, place = np.nonzero(kept)
        sources.append(rows[row]), targets.append(found[row, place]), nearness.append(value[row, place])
    a, b, v = map(np.concatenate, (sources, targets, nearness))
    a, b, v = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([v, v])
    _, once = np.unique(a.astype(np.int64) * n + b, return_index=True)
    a, b, v = a[once], b[once], v[once]
    order = np.lexsort((-v, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    table[a[place < width], place[place < width]] = members[b[place < width]]
    return table


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Points of one length, and ``(members, neighbours)`` of each level from the base up."""
    vectors = vectors / np.abs(vectors).max()
    lengths = (vectors ** 2).sum(1)
    extra = np.sqrt(np.maximum(lengths.max() - lengths, 0))
    points = np.concatenate([vectors, extra[:, None]], 1)
    points = (points / np.sqrt(lengths.max())).astype(np.float32)
    height = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(points))) / np.log(UPPER_LINKS)).astype(int)
    levels = [(np.arange(len(points), dtype=np.int32), _links(points, np.arange(len(points)), BASE_LINKS))]
    while (members := np.flatnonzero(height >= len(levels))).size:
        levels.append((members.astype(np.int32), _links(points, members, UPPER_LINKS)))
    return points, levels


def _walk(points: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """Best points of one level for each query, nearest first, -1 where there are fewer; all queries step together."""
    many, each = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((many, len(points) + 1), bool)  # the last place is for -1
    seen[:, -1] = True

    def fresh(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = np.sort(ids, axis=1)
        old = seen[each, ids]
        old[:, 1:] |= ids[:, 1:] == ids[:, :-1]
        seen[each, ids] = True
        value = np.matmul(points[ids], queries[:, :, None])[:, :, 0]
        value[old] = -np.inf
        return np.where(old, -1, ids), value

    pool, value = fresh(entries)
    open_ = value > -np.inf
    while True:
        ahead = np.where(open_, value, -np.inf)
        step = min(STEP, ahead.shape[1])
        best = np.argpartition(-ahead, step - 1, axis=1)[:, :step]
        live = np.take_along_axis(ahead, best, 1) > -np.inf
        if not live.any():
            break
        open_[each, best] = False
        from_ = np.where(live, np.take_along_axis(pool, best, 1), -1)
        ids, gained = fresh(np.where(from_[:, :, None] >= 0, neighbours[from_], -1).reshape(many, -1))
        pool, value = np.concatenate([pool, ids], 1), np.concatenate([value, gained], 1)
        open_ = np.concatenate([open_, gained > -np.inf], 1)
        if pool.shape[1] > beam:
            keep = np.argpartition(-value, beam - 1, axis=1)[:, :beam]
            pool, value, open_ = (np.take_along_axis(x, keep, 1) for x in (pool, value, open_))
    order = np.argsort(-value, axis=1, kind="stable")
    return np.where(np.take_along_axis(value, order, 1) > -np.inf, np.take_along_axis(pool, order, 1), -1)


def search_graph(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray,
                 beam: int = BEAM) -> np.ndarray:
    """Places of up to ``beam`` vectors near each query, nearest first, from the top level down."""
    queries = queries / np.maximum(np.abs(queries).max(1, keepdims=True), np.finfo(float).tiny)
    asked = np.concatenate([queries, np.zeros((len(queries), 1))], 1).astype(np.float32)
    asked /= np.maximum(np.linalg.norm(asked, axis=1, keepdims=True), 1e-30)
    entries = np.tile(levels[-1][0][:STEP], (len(asked), 1))
    for members, links in reversed(levels[1:]):
        wide = np.full((len(points) + 1, links.shape[1]), -1, np.int32)
        wide[members] = links
        entries = _walk(points, wide, asked, entries, BEAM // 4)
    return _walk(points, np.concatenate([levels[0][1], np.full((1, BASE_LINKS), -1, np.int32)]), asked, entries, beam)


def _valid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors in double precision, without those that are null, zero or hold null or non-finite numbers."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & usable)


def _length_class(vector: Column) -> Column:
    """Number of the class of vectors that differ in length by ``LENGTH_FACTOR`` at most; length 1 is mid-class."""
    largest = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    return F.round((F.log(largest) + F.log(squares) / 2) / math.log(LENGTH_FACTOR)).cast("int")


def _dealt(places: DataFrame) -> DataFrame:
    """Vectors with the number of their ``shard``, from 0 without gaps; each length class has its own shards."""
    first, table = 0, []
    for row in places.groupBy("length_class").count().orderBy("length_class").collect():  # a few thousand rows at most
        shards = -(-row["count"] // SHARD_VECTORS)
        table.append((row.length_class, first, shards))
        first += shards
    classes = places.sparkSession.createDataFrame(table, "length_class int, first int, shards int")
    return places.join(F.broadcast(classes), "length_class").select(
        "vector", "ids", (F.col("first") + F.pmod(F.xxhash64("vector"), F.col("shards"))).cast("int").alias("shard"))


def build_index(vectors: DataFrame, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Index table with one row for each shard.

    Every row takes part, but for null ids and vectors that are null, zero or
    hold null or non-finite numbers.  Equal vectors share one place with their
    ``k + 1`` smallest ids: no search for ``k`` needs more.  Shorter vectors
    count as padded with zeros.  An empty table gives an empty index.
    """
    ship_package(vectors.sparkSession)
    by_vector = Window.partitionBy("vector").orderBy("id")
    places = materialize(
        _valid(vectors, id_col, vector_col).distinct().withColumn("n", F.row_number().over(by_vector)).where(
            F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn(
            "length_class", _length_class(F.col("vector"))), "vectors")

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = max(map(len, rows["vector"]))
        exact = np.array([np.pad(v, (0, size - len(v))) for v in rows["vector"]])
        exact = exact[order := np.lexsort(exact.T)]
        ids = [rows["ids"].iloc[i] for i in order]
        points, levels = build_graph(exact)
        return pd.DataFrame([{
            "shard": key[0], "size": size, "vectors": exact.tobytes(), "points": points.tobytes(),
            "ids": np.concatenate(ids).astype(np.int64).tobytes(), "id_counts": np.array([len(i) for i in ids], np.int32).tobytes(),
            "members": [m.tobytes() for m, _ in levels], "neighbours": [n.tobytes() for _, n in levels]}])

    return materialize(_dealt(places).groupBy("shard").applyInPandas(
        build, "shard int, size int, vectors binary, points binary, ids binary, id_counts binary, "
               "members array<binary>, neighbours array<binary>"), "vector-index")


def search_index(index: DataFrame, queries: DataFrame, *, k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors of each query but itself: ``query_id, rank, vec_id, score``.

    Nearest first, ties to the smaller id.  ``score`` is the inner product in
    double precision.  Queries without a usable vector find nothing; of several
    vectors with one query id the smallest asks.
    """
    ship_package(index.sparkSession)
    asked = _valid(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    last = index.agg(F.max("shard")).first()[0]
    dealt = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("asked")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last).cast("int"))))

    def search(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for row in rows.itertuples():
            size = row.size
            exact = np.frombuffer(row.vectors).reshape(-1, size)
            points = np.frombuffer(row.points, np.float32).reshape(-1, size + 1)
            ends = np.cumsum(np.frombuffer(row.id_counts, np.int32))[:-1]
            ids = np.split(np.frombuffer(row.ids, np.int64), ends)
            levels = [(m, np.frombuffer(n, np.int32).reshape(len(m), -1)) for m, n in zip(
                [np.frombuffer(m, np.int32) for m in row.members], row.neighbours)]
            own = np.array([q["id"] for q in row.asked])
            vectors = np.array([np.pad(q["vector"][:size], (0, max(0, size - len(q["vector"])))) for q in row.asked])
            for start in range(0, len(own), 256):
                part = vectors[start:start + 256]
                for query, vector, near in zip(own[start:start + 256], part, search_graph(points, levels, part)):
                    near = near[near >= 0]
                    score = (exact[near] * vector).sum(1)
                    order = np.argsort(-score, kind="stable")[: k + 1]
                    found = np.concatenate([ids[near[i]] for i in order])
                    value = np.repeat(score[order], [len(ids[near[i]]) for i in order])
                    other = found != query
                    best = np.lexsort((found[other], -value[other]))[:k]
                    yield pd.DataFrame({"query_id": query, "vec_id": found[other][best], "score": value[other][best]})

    def search_group(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([*search(rows), pd.DataFrame({"query_id": [], "vec_id": [], "score": []})])

    found = dealt.join(index, "shard").groupBy("shard", "block").applyInPandas(
        search_group, "query_id long, vec_id long, score double").distinct()
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"))

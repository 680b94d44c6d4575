"""The reviewer friendship graph: degrees, asymmetry, communities, influence, reach.

Friend lists are exploded into an edge table once; every algorithm is a
sequence of joins and aggregations over it.  Iterative algorithms cut their
lineage with reliable checkpoints in the cluster's checkpoint folder, so a
lost executor costs one iteration, not the whole history.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.lists import clean_pieces
from venue_analytics.llm.workers import ship_package
from venue_analytics.session import durable, numbered, spread


def listed_friends(users: DataFrame) -> DataFrame:
    """Distinct directed (user_id, friend_id) as listed, self, blanks and 'None' dropped.

    Friend ids absent from the user table are kept.
    """
    return (
        users.where(F.col("user_id").isNotNull())
        .select("user_id", F.explode(clean_pieces(F.col("friends"), ("None",))).alias("friend_id"))
        .where(F.col("friend_id") != F.col("user_id"))
        .distinct()
    )


def friend_edges(users: DataFrame) -> DataFrame:
    """Directed listed edges whose friend is a known user."""
    known = users.select(F.col("user_id").alias("friend_id")).where(F.col("friend_id").isNotNull())
    return listed_friends(users).join(known, "friend_id", "left_semi").select("user_id", "friend_id")


def mutual_edges(users: DataFrame) -> DataFrame:
    """Undirected edges among known users, stored in both directions (src, dst)."""
    e = friend_edges(users)
    both = e.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst")).unionByName(
        e.select(F.col("friend_id").alias("src"), F.col("user_id").alias("dst"))
    )
    return both.distinct()


def friend_degree_distribution(users: DataFrame) -> DataFrame:
    """Users per number of distinct real friend ids (self, blanks, 'None' removed).

    The degree is computed inside each user's row, so only the small
    (degree, count) aggregation shuffles.
    """
    degree = F.size(
        F.array_distinct(F.filter(clean_pieces(F.col("friends"), ("None",)), lambda p: p != F.col("user_id")))
    )
    return (
        users.select(F.coalesce(degree, F.lit(0)).cast("long").alias("degree"))
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("reviewers"))
    )


def unreciprocated_friendships(users: DataFrame) -> DataFrame:
    """Edges a -> b between known users where b does not list a."""
    e = friend_edges(users)
    back = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return e.join(back, ["user_id", "friend_id"], "left_anti")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Each round a node takes the smallest label among itself and its
    neighbours, the node that its old label names takes the smallest that any
    node of that label met, and every node then takes the label of its label.
    So labels cross long chains in leaps, and rounds run until none changes.
    Labels are checkpointed every round so plans stay constant in size.
    """
    labels = nodes.select(F.col("id"), F.col("id").alias("label"))
    while True:
        met = edges.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.lit(None).alias("old"), "label"
        )
        lowest = labels.select("id", F.col("label").alias("old"), "label").unionByName(met).groupBy("id").agg(
            F.max("old").alias("old"), F.min("label").alias("label")
        )
        named = lowest.groupBy(F.col("old").alias("id")).agg(F.min("label").alias("label"))
        hooked = lowest.select("id", "label").unionByName(named).groupBy("id").agg(F.min("label").alias("label"))
        jumped = durable(hooked.join(
            hooked.select(F.col("id").alias("label"), F.col("label").alias("_label2")), "label", "left"
        ).select("id", F.least("label", F.coalesce("_label2", "label")).alias("label")))
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") != F.col("_old"))
        labels = jumped
        if changed.isEmpty():
            return labels


def friend_components(users: DataFrame) -> DataFrame:
    """Per user: component = smallest user_id in its friendship component, and its size."""
    nodes = users.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    labels = connected_components(nodes, mutual_edges(users))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("component"), "component_size"
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iterations: int = 200) -> DataFrame:
    """PageRank with uniform teleport; dangling nodes spread their rank evenly.

    Power iteration on (id, rank): contributions flow along edges by a join
    on the source and a sum on the destination; the dangling mass is one
    scalar per round.  Stops when the L1 change falls below ``tol``.

    Edges are stored hash-partitioned by source and ranks by id with the
    same partition count, so the edge join and the rank update need no
    exchange: each round shuffles only the partially aggregated
    contributions.  Every round's ranks are checkpointed (one table of N
    rows), which keeps each round's plan constant in size; unpersisting a
    cached round instead would make Spark re-derive the next one.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = nodes.count()
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = durable(
        edges.join(outdeg, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
        .repartition(parts, "src")
    )
    has_out = outdeg.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    ranks = durable(
        nodes.join(has_out, "id", "left")
        .select("id", F.coalesce(F.col("_has_out"), F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
        .repartition(parts, "id")
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(max_iterations):
        contrib = (
            weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
            .repartition(parts, "dst")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = durable(new)
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("_old")
        if delta < tol:
            break
    return ranks.select("id", "rank")


def reviewer_pagerank(users: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every user in the directed graph of listed, known friends.

    Every round moves and stores all ids, so users are numbered first.
    """
    ids = numbered(users, "user_id")
    edges = friend_edges(users).join(ids.withColumnRenamed("n", "src"), "user_id").join(
        ids.select(F.col("user_id").alias("friend_id"), F.col("n").alias("dst")), "friend_id").select("src", "dst")
    ranks = pagerank(ids.select(F.col("n").alias("id")), edges, damping)
    return ranks.join(ids.withColumnRenamed("n", "id"), "id").select("user_id", "rank")


PATHS_AT_ONCE = 4_000_000


def friend_blocks(edges: DataFrame, blocks: int) -> DataFrame:
    """Per user ``n``: its ``block`` and its neighbours, ``parts``, listed by their blocks."""
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")
    return (
        edges.groupBy(F.col("src").alias("n"), block("dst").alias("b")).agg(F.collect_list("dst").alias("ids"))
        .groupBy("n").agg(F.collect_list(F.struct("b", "ids")).alias("parts"))
        .withColumn("block", block("n"))
    )


def two_hop_counts(edges: DataFrame, links_per_task: int = 8_000_000) -> DataFrame:
    """Per user ``n`` of an undirected edge table (both directions stored): the
    distinct users exactly two steps away.

    A user with d neighbours joins d^2 pairs, far too many to shuffle.  Users
    are dealt into blocks instead, and a task counts, for the users of one
    block, whom they reach in another.  It needs their neighbours and those
    neighbours' lists, so lists are copied once for a block and paths never
    leave their task.  More links make more blocks, not larger tasks.
    """
    ship_package(edges.sparkSession)
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(math.sqrt(tasks)), math.ceil(edges.count() / links_per_task))
    lists = durable(friend_blocks(edges, blocks))
    near = lists.select("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("target"), "n",
                        F.flatten("parts.ids").alias("ids"))
    far = lists.select("n", F.explode("parts.b").alias("block"), "parts").select("n", "block", F.inline("parts")).select(
        "block", F.col("b").alias("target"), "n", "ids")
    keys = ["block", "target"]
    return (
        spread(near, *keys).groupBy(*keys).cogroup(spread(far, *keys).groupBy(*keys))
        .applyInArrow(_count_reached, "n long, reached long")
        .groupBy("n").agg(F.sum("reached").alias("two_hop"))
    )


def _count_reached(near: pa.Table, far: pa.Table) -> pa.Table:
    """Per row of ``near``: distinct ids in the ``far`` lists of its neighbours, less itself and its neighbours."""
    users, (friends, sizes) = near["n"].to_numpy(), _flat(near["ids"])
    mids, (ends, lengths) = far["n"].to_numpy(), _flat(far["ids"])
    reached = np.zeros(len(users), np.int64)
    if len(users) and len(mids):
        order = np.argsort(mids)
        mids, starts, lengths = mids[order], (np.cumsum(lengths) - lengths)[order], lengths[order]
        known, ends = np.unique(ends, return_inverse=True)
        place = lambda ids, among: np.minimum(np.searchsorted(among, ids), len(among) - 1)
        owner, at = np.repeat(np.arange(len(users)), sizes), place(friends, mids)
        paths = np.where(mids[at] == friends, lengths[at], 0)
        # Users are taken in runs of about PATHS_AT_ONCE paths.
        run = (np.cumsum(paths) // PATHS_AT_ONCE)[np.maximum(np.cumsum(sizes) - 1, 0)]
        cuts = np.r_[0, np.flatnonzero(np.diff(run)) + 1, len(users)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            mine = slice(*np.searchsorted(owner, [first, last]))
            n = paths[mine]
            steps = np.repeat(starts[at[mine]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            pairs = np.repeat(owner[mine], n) * len(known) + ends[steps]
            pairs.sort()
            pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs
            reached += np.bincount(pairs // len(known), minlength=len(users))
            ids, whose = np.r_[friends[mine], users[first:last]], np.r_[owner[mine], np.arange(first, last)]
            code = place(ids, known)
            direct, whose = (whose * len(known) + code)[known[code] == ids], whose[known[code] == ids]
            if len(pairs):
                reached -= np.bincount(whose[pairs[place(direct, pairs)] == direct], minlength=len(users))
    return pa.table({"n": users, "reached": reached})


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)


def user_social_reach(users: DataFrame) -> DataFrame:
    """Per user: mutual-graph neighbours and distinct users exactly two hops away.

    Users get numeric ids (fixed by a checkpoint), so lists hold longs instead of strings.
    """
    ids = durable(
        users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        .withColumn("n", F.monotonically_increasing_id())
    )
    named = mutual_edges(users)
    e = durable(
        named.join(ids.select(F.col("user_id").alias("src"), F.col("n").alias("s")), "src")
        .join(ids.select(F.col("user_id").alias("dst"), F.col("n").alias("d")), "dst")
        .select(F.col("s").alias("src"), F.col("d").alias("dst"))
    )
    two_hop = two_hop_counts(e)
    degree = e.groupBy(F.col("src").alias("n")).agg(F.count(F.lit(1)).alias("friends"))
    return (
        ids.join(degree, "n", "left").join(two_hop, "n", "left")
        .select(
            "user_id",
            F.coalesce(F.col("friends"), F.lit(0)).cast("long").alias("friends"),
            F.coalesce(F.col("two_hop"), F.lit(0)).cast("long").alias("two_hop"),
        )
    )


_EDGES_SQL = """
SELECT DISTINCT user_id, trim(f, ' ') AS friend_id FROM (
  SELECT user_id, unnest(string_split(friends, ',')) AS f FROM reviewers WHERE user_id IS NOT NULL)
WHERE trim(f, ' ') <> '' AND trim(f, ' ') <> 'None' AND trim(f, ' ') <> user_id
"""

_KNOWN_EDGES_SQL = f"""
SELECT * FROM ({_EDGES_SQL}) WHERE friend_id IN (SELECT user_id FROM reviewers)
"""

_MUTUAL_SQL = f"""
SELECT user_id AS src, friend_id AS dst FROM ({_KNOWN_EDGES_SQL})
UNION SELECT friend_id AS src, user_id AS dst FROM ({_KNOWN_EDGES_SQL})
"""

FRIEND_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*)::BIGINT AS reviewers FROM (
  SELECT u.user_id, count(e.friend_id)::BIGINT AS degree
  FROM reviewers u LEFT JOIN ({_EDGES_SQL}) e ON u.user_id = e.user_id GROUP BY u.user_id)
GROUP BY degree
"""

UNRECIPROCATED_FRIENDSHIPS_SQL = f"""
SELECT user_id, friend_id FROM ({_KNOWN_EDGES_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM ({_KNOWN_EDGES_SQL}) b WHERE b.user_id = a.friend_id AND b.friend_id = a.user_id)
"""

USER_SOCIAL_REACH_SQL = f"""
WITH e AS ({_MUTUAL_SQL}),
p AS (SELECT DISTINCT a.src AS u, b.dst AS w FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst),
t AS (SELECT u, count(*) AS two_hop FROM p WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = p.u AND e.dst = p.w)
      GROUP BY u),
d AS (SELECT src AS u, count(*) AS friends FROM e GROUP BY src)
SELECT r.user_id, coalesce(d.friends, 0)::BIGINT AS friends, coalesce(t.two_hop, 0)::BIGINT AS two_hop
FROM reviewers r LEFT JOIN d ON r.user_id = d.u LEFT JOIN t ON r.user_id = t.u
"""

FRIEND_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_MUTUAL_SQL}),
reach(id, label) AS (
  SELECT user_id, user_id FROM reviewers
  UNION
  SELECT e.dst, reach.label FROM reach JOIN e ON e.src = reach.id),
lab AS (SELECT id, min(label) AS label FROM reach GROUP BY id)
SELECT id AS user_id, label AS component, (count(*) OVER (PARTITION BY label))::BIGINT AS component_size FROM lab
"""

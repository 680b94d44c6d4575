"""Find what conversations share from their start, as a trie of turns.

Training and inference can compute a common beginning once.  The trie says
which conversations share one, how long it is and how many words it saves.

Identical conversations collapse into one weighted sequence first, so a
conversation that occurs a million times costs no more than one.  Sequences
that no other continues are the leaves; every sequence then adds its weight to
its own beginnings, which are the nodes.  A node is known by its depth and a
128-bit hash of its turns, so texts are read once and never moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.llm.workers import ship_package
from venue_analytics.session import materialize

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Order of the turns of a conversation; equal turns stand by their hash.
ORDER = ["turn", "said", "said_too"]
#: Conversation ids that are joined into one piece of text.
JOINED = 50_000


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning; ``ends``: each conversation with the node that it ends in."""

    nodes: DataFrame
    ends: DataFrame


def _node(depth: Column, first: Column, second: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), first.alias("first"), second.alias("second"))


def _running(turns: DataFrame, columns: list[str], total: Callable, plus: Callable) -> DataFrame:
    """Replace ``columns`` by their running totals over each conversation.

    The parts of a long conversation are scanned apart and then given the
    totals of the parts before.  At most one conversation crosses the border
    of two parts, so there are fewer such totals than parts.
    """
    here = Window.partitionBy("part", "conv_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*[total(c).alias(c) for c in columns])
    carried = parts.select("conv_id", "part", F.lag("part").over(Window.partitionBy("conv_id").orderBy("part")).alias("after"), *[
        total(c).over(before).alias(f"{c}_before") for c in columns]).where("after IS NOT NULL").drop("after")
    others = [c for c in turns.columns if c not in columns]
    local = turns.select(*others, *[total(c).over(here).alias(c) for c in columns])
    return local.join(F.broadcast(carried), ["conv_id", "part"], "left").select(
        *others, *[plus(F.col(c), F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in columns])


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with the node that it leads to, the node before it, and the words up to and before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("said"), F.xxhash64(text, F.lit(1), role).alias("said_too"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("own_words"))
    order = ["conv_id", *ORDER]
    dealt = materialize(said.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order).withColumn(
        "part", F.spark_partition_id()), "turns")
    placed = _running(dealt.withColumns({"depth": F.lit(1).cast("long"), "words": F.col("own_words")}), ["depth", "words"],
                      F.sum, lambda a, b: a + b)
    own = {"own_first": F.xxhash64("depth", "said", "said_too"), "own_second": F.xxhash64("said_too", "depth", "said")}
    hashed = _running(placed.withColumns(own | {"first": own["own_first"], "second": own["own_second"]}), ["first", "second"],
                      F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return hashed.select(
        "conv_id", _node(F.col("depth"), F.col("first"), F.col("second")).alias("node"),
        _node(F.col("depth") - 1, F.col("first").bitwiseXOR(F.col("own_first")), F.col("second").bitwiseXOR(F.col("own_second"))).alias("parent"),
        "words", (F.col("words") - F.col("own_words")).alias("words_before"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Trie of the conversations in ``turns``: rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``nodes`` has one row per distinct beginning, from the root of no turns:
    ``node`` (its key), ``conv_id`` (the smallest of its conversations),
    ``depth``, ``parent_conv_id`` (that of its parent; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in its subtree that
    none continues, itself included) and ``saved_words``: summed over its
    subtree, the words of each node's last turn times its conversations but one.

    ``conversations`` may name more ``conv_id``, also such without any turn,
    which end at the root.  Turns stand by ``turn``, null first; turns with one
    number, in the order of a hash of what they say.  Null roles and texts are
    empty.  Repeated rows are turns of their own.  Rows without a ``conv_id``
    belong to no conversation and are left out; other columns are not read.
    """
    steps = materialize(_beginnings(turns), "beginnings")
    root = _node(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "node.depth").alias("node"), F.max("words").alias("total"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", root.alias("node"), F.lit(0).cast("long").alias("total")))
    ends = materialize(ends, "conversation-ends")

    # Whole sequences: one conversation stands for all that are identical with it.
    sequences = materialize(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("total")), "sequences")
    paths = steps.join(sequences.select("conv_id", "weight", "total", F.col("node").alias("end")), "conv_id").unionByName(
        sequences.select("conv_id", root.alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"),
                         F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("words_before"), "weight", "total",
                         F.col("node").alias("end")))
    paths = materialize(paths, "sequence-beginnings")
    continued = paths.where("node.depth < end.depth").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # The smallest conversation of a node answers for its words, so that each node's words are taken off once.
    owners = paths.groupBy("node").agg(F.min(F.struct("conv_id", "words_before", "total")).alias("owner")).groupBy(
        "owner.conv_id").agg(F.max(F.col("owner.total") - F.col("owner.words_before")).alias("answers_for"))
    weighed = paths.join(leaves, "conv_id", "left").join(owners, "conv_id", "left")
    ahead = F.col("total") - F.col("words_before")
    nodes = materialize(weighed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * ahead - F.least(ahead, F.coalesce("answers_for", F.lit(0)))).alias("saved_words")), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(nodes.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "node.depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_words"), ends.select("node", "conv_id"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in each node, ascending and joined by commas.

    Ids are sorted over all tasks and joined into pieces of text there; only
    the pieces of a node come together, one after another.
    """
    ship_package(ends.sparkSession)
    node = ends.schema["node"].dataType

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = batch.column(1).to_pylist(), _bounds(batch.column(0))
            cuts = [k for a, b in zip(bounds, bounds[1:]) for k in range(a, b, JOINED)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(cuts, pa.int64())), pa.array([ids[k] for k in cuts], pa.int64()), pa.array(
                [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)])], pa.string())], names=["node", "first_id", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for here, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if here == open_node:
                    digest.update(f",{ids}".encode())
                    continue
                if digest:
                    done.append((open_node, digest.hexdigest()))
                open_node, digest = here, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], batch.schema.field(0).type), pa.array(
                [d for _, d in done], pa.string())], names=["node", "ends_sha256"])
            kind = batch.schema.field(0).type
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([open_node], kind), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    listed = ends.select("node", F.col("conv_id").cast("long").alias("conv_id"))
    pieces = listed.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        joined, f"node {node.simpleString()}, first_id long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first_id").mapInArrow(
        digested, f"node {node.simpleString()}, ends_sha256 string")


def _bounds(nodes: pa.StructArray) -> list[int]:
    """Places where a sorted column of nodes changes, with both ends."""
    values = np.array([field.to_numpy(zero_copy_only=False) for field in nodes.flatten()])
    return [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), len(nodes)]


def described_nodes(trie: Trie) -> DataFrame:
    """Nodes without their keys, each with the digest of the conversations that end there."""
    return trie.nodes.join(ends_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

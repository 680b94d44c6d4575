"""Encode documents into Parquet files of token ids, and read ids or metadata back selectively.

One row per document, in order of its id: key, number of ids, ids, and the
place of the document in the stream of all ids.  Ids are dictionary-encoded
list columns; row groups and pages are small enough for their min-max indexes
to skip what a reader does not want.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from venue_analytics.llm.workers import release_memory, ship_package
from venue_analytics.session import new_run_dir

#: Writer settings: pages of at most 20,000 documents or 256 KB in row groups of 32 MB, ids by dictionary.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "20000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
}
#: Documents whose words are encoded together, and documents whose ids are put together.
BATCH, SLICE = 5_000, 500
_encoders: dict[int, Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]] = {}


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after another."""
    return values[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _encoder(model: str) -> Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Texts to their ids, one after another, and the number for each, in slices; for a model given as its JSON.

    A byte-level BPE model splits before the last space of every run of white
    space, so a text whose spaces all stand alone is the sum of its pieces, and
    pieces repeat: each is encoded once for a batch of texts.  Other texts, and
    all texts for other models, are encoded in one go.
    """
    key = zlib.crc32(model.encode())
    if key in _encoders:
        return _encoders[key]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    parts = json.loads(model)
    split = parts["pre_tokenizer"] or {}
    splits = parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex") \
        and not split.get("add_prefix_space")
    opens = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)  # ids that start with a space
    opens[[i for word, i in tokenizer.get_vocab().items() if word.startswith("\u0120")]] = True

    def each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(f) for f in found], np.int64)

    def spaced(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece after a space: many in one text, cut where an id starts with a space."""
        texts, ids, sizes = pieces.to_pylist(), [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, len(texts), 5000):
            part = texts[start:start + 5000]
            found, _ = each([" " + " ".join(part)])
            cuts = np.flatnonzero(opens[found])
            if len(cuts) != len(part):
                found, size = each([f" {p}" for p in part])
            else:
                size = np.diff(cuts, append=len(found))
            ids.append(found), sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        whole = pc.match_substring(texts, "  ") if splits else pa.array([True] * len(texts))
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        firsts = pc.if_else(whole, texts, pc.list_element(lists, 0))
        words = lists.flatten().dictionary_encode()
        # A comma or full stop after a word is an id of its own: the word serves for all three.
        bare = pc.utf8_rtrim(words.dictionary, ",.")
        marked = pc.and_(pc.utf8_is_alpha(bare), pc.equal(
            pc.subtract(pc.binary_length(words.dictionary), pc.binary_length(bare)), 1))
        stems = pc.if_else(marked, bare, words.dictionary).dictionary_encode()
        ids, sizes = spaced(stems.dictionary)
        stem = stems.indices.to_numpy()
        ids, sizes = _gathered(ids, (np.cumsum(sizes) - sizes)[stem], sizes[stem]), sizes[stem]
        marked = marked.to_numpy(zero_copy_only=False)
        if marked.any():
            commas = pc.ends_with(words.dictionary, ",").to_numpy(zero_copy_only=False)[marked]
            comma, stop = each([",", "."])[0]
            ids = np.insert(ids, np.cumsum(sizes)[marked], np.where(commas, comma, stop))
            sizes = sizes + marked
        places, bounds = np.cumsum(sizes) - sizes, lists.offsets.to_numpy() - lists.offsets[0].as_py()
        order, firsts = words.indices.to_numpy(), firsts.to_pylist()
        del lists, words, bare, stems
        for start in range(0, len(firsts), SLICE):  # ids take more room than words: not all at once
            edges = bounds[start:start + SLICE + 1]
            taken = order[edges[0]:edges[-1]].astype(np.int64)
            more, more_sizes = each(firsts[start:start + SLICE])
            opening = edges[:-1] - edges[0]
            taken[opening] = 0
            runs, starts = sizes[taken], places[taken]
            runs[opening], starts[opening] = more_sizes, len(ids) + np.cumsum(more_sizes) - more_sizes
            yield _gathered(np.concatenate([ids, more]), starts, runs), np.add.reduceat(runs, opening)

    return _encoders.setdefault(key, encode)


def write_token_files(docs: DataFrame, path: str, *, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", metadata: Iterable[str] = ()) -> None:
    """Write one row per document to ``path``, sorted by ``id_col`` over all files.

    Columns: ``id_col``, those of ``metadata``, ``n_tokens``, ``tokens``, and
    ``part`` and ``part_start``: the place of the document in its file.  Each
    document ends in ``end_id``.  ``tokenizer_json`` is the model's text, not a
    path, as executors may not see the caller's files.

    Null and empty texts have the end id alone.  Null ids come first; rows with
    one id stand by the hash of their text, and identical rows are all kept.
    Other columns are not written.
    """
    ship_package(docs.sparkSession)
    keep = [id_col, *metadata]
    schema = (docs.select(*keep).schema.add("n_tokens", IntegerType()).add("tokens", ArrayType(IntegerType()))
              .add("part", IntegerType()).add("part_start", LongType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, at, part = _encoder(tokenizer_json), 0, TaskContext.get().partitionId()
        for batch in batches:
            done = 0
            for k in range(0, batch.num_rows, BATCH):
                for ids, sizes in text_ids(pc.fill_null(batch.column(len(keep)).slice(k, BATCH), "")):
                    ids, n = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(ids, pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [*[c.slice(done, len(n)) for c in batch.columns[: len(keep)]], pa.array(n, pa.int32()), lists,
                         pa.array(np.full(len(n), part), pa.int32()), pa.array(at + np.cumsum(n) - n, pa.int64())],
                        names=schema.names)
                    at, done = at + int(n.sum()), done + len(n)
                release_memory()

    chosen = docs.select(*keep, F.col(text_col).alias("text_to_encode"))
    order = [F.col(f"`{id_col}`"), F.xxhash64("text_to_encode")]
    ordered = chosen.repartitionByRange(*order, F.monotonically_increasing_id()).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, schema).write.options(**PARQUET_OPTIONS).parquet(path)


def token_index(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Documents of token files with ``start``, the number of ids before each; ids are read only if asked for."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum(F.col("n_tokens").cast("long")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select(
        *[c for c in rows.columns if c in columns or c not in ("tokens", "part", "part_start")],
        (F.col("base") + F.col("part_start")).alias("start"))


def with_checksum(rows: DataFrame, tokens_col: str = "tokens", name: str = "ids_crc32") -> DataFrame:
    """Replace the ids by the unsigned crc32 of their little-endian 32-bit form."""
    ship_package(rows.sparkSession)
    others = [c for c in rows.columns if c != tokens_col]
    schema = rows.select(*others).schema.add(name, LongType())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(sums, pa.int64())], names=schema.names)

    return rows.select(*others, tokens_col).mapInArrow(digest, schema)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer model's JSON, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as model:
        return model.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files written from all documents."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_json=read_tokenizer())
    return with_checksum(token_index(spark, path, "tokens")).select(
        "doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")

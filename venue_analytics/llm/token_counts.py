"""Count the tokens of texts without keeping them: frequent words are looked up, only rare ones are encoded.

A byte-level BPE model treats every word after a space by itself, so a text
has as many tokens as its words.  The lengths of the corpus's frequent words
are broadcast as one table of fixed size; workers encode what is not in it
and remember that as well.  No word is ever shuffled.

The frequent words come from places spread over every document.  They decide
how much is encoded, never what is counted.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.workers import release_memory, ship_package

#: Words of the broadcast table, and words that a worker remembers beside it before it starts anew.
FREQUENT, REMEMBERED = 1 << 15, 1 << 20
#: Places of each document from which a word is taken for the table, texts that are counted together, and words encoded as one text.
PLACES, BATCH, JOINED = 8, 5_000, 5_000
#: A space inside a run of white space, where words can't be told apart by their spaces alone; and words not to be joined.
_INNER_SPACE = r"[\s\v\x{85}\pZ] [\s\v\x{85}\pZ]"
_WHITE_END = r"^$|^[\s\v\x{85}\pZ]|[\s\v\x{85}\pZ]$"
_counters: dict[int, "_Counter"] = {}


class _Library:
    """Token counts as a model's own library gives them for whole texts."""

    def __init__(self, model: bytes, kind: str):
        self.by_word = False
        if kind == "model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=model)
            self.counts = lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, parts = Tokenizer.from_str(model.decode()), json.loads(model)
        self.tokenizer.no_truncation(), self.tokenizer.no_padding()
        self.counts = lambda texts: [len(e.ids) for e in self._encoded(texts)]
        split = parts["pre_tokenizer"] or {}
        self.by_word = parts["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex") \
            and not split.get("add_prefix_space")
        self.special = [t["content"] for t in parts["added_tokens"]]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that start with a space
        self.opens[[i for entry, i in vocabulary.items() if entry.startswith("\u0120")]] = True

    def _encoded(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def of_words(self, words: list[str]) -> np.ndarray:
        """Counts of words after a space; none is empty or has white space at an end, so that they can be encoded as one text."""
        found = [np.zeros(0, np.int64)]
        for start in range(0, len(words), JOINED):
            ids = np.array(self._encoded([" " + " ".join(words[start:start + JOINED])])[0].ids)
            found.append(np.diff(np.flatnonzero(self.opens[ids]), append=len(ids)))
        return np.concatenate(found)


class _Counter:
    """Token counts of one model, with the lengths of the words met so far.

    A word stands for itself after a space; the first word of a text, which has
    none before it, is told apart by a space at its end.
    """

    def __init__(self, library: _Library, frequent: list[str], lengths: np.ndarray):
        self.library, self.frequent, self.lengths = library, pa.array(frequent, pa.string()), lengths
        self.remembered: dict[str, int] = {}

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Lengths of distinct words: from the broadcast table, from memory, or by encoding them."""
        place = pc.fill_null(pc.index_in(words, value_set=self.frequent), -1).to_numpy()
        found = np.append(self.lengths, 0)[place]
        missed = np.flatnonzero(place < 0)
        rare = words.take(pa.array(missed))
        alone = pc.match_substring_regex(rare, _WHITE_END).to_numpy(zero_copy_only=False)
        listed, memory = rare.to_pylist(), self.remembered
        lengths = np.array([memory.get(w, 0) for w in listed], np.int64)  # a first word of no letters has no tokens
        new = np.flatnonzero(lengths == 0)
        together, single = new[~alone[new]].tolist(), new[alone[new]].tolist()
        lengths[together] = self.library.of_words([listed[k] for k in together])
        lengths[single] = self.library.counts([listed[k][:-1] if listed[k].endswith(" ") else f" {listed[k]}" for k in single])
        if len(memory) + len(new) > REMEMBERED:
            memory.clear()
        memory.update((listed[k], n) for k, n in zip(new.tolist(), lengths[new].tolist()))
        found[missed] = lengths
        return found

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        if not self.library.by_word:
            return np.array(self.library.counts(texts.to_pylist()), np.int64)
        whole = pc.match_substring_regex(texts, _INNER_SPACE)
        for text in self.library.special:
            whole = pc.or_(whole, pc.match_substring(texts, text))
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words, starts = lists.flatten(), lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        first = np.zeros(len(words), bool)
        first[starts] = True
        words = pc.replace_with_mask(words, pa.array(first), pc.binary_join_element_wise(
            words.take(pa.array(starts)), "", " ")).dictionary_encode()
        counts = np.add.reduceat(self.of_words(words.dictionary)[words.indices.to_numpy()], starts)
        counts[whole.to_numpy(zero_copy_only=False)] = self.library.counts(texts.filter(whole).to_pylist())
        return counts


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The words met most often at places spread evenly over each document, at most ``FREQUENT``.

    They are counted in sketches, merged in two steps: nothing but sketches is moved.
    """
    text = F.col(text_col)
    near = [F.split(F.substr(text, (F.char_length(text) * (k / PLACES)).cast("int") + 1, F.lit(80)), " ") for k in range(PLACES)]
    found = docs.select(F.explode(F.array(*[F.when(F.size(w) > 2, w[1]) for w in near])).alias("word")).where("word != ''")
    sketches = found.groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(word, {4 * FREQUENT})").alias("sketch"))
    top = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {4 * FREQUENT})").alias("sketch")).select(
        F.explode(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})")).alias("top"))
    return [row.item for row in top.select("top.item").collect()]


def token_counts(docs: DataFrame, model: bytes, *, kind: str = "json", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model`` is the content of a tokenizer file, ``kind`` its ending: ``json``
    for the tokenizers library, ``model`` for sentencepiece.  Counts are those
    of the library for whole texts, without begin, end or other added tokens;
    strings of special tokens inside a text count as the library takes them.
    Models that do not split texts at spaces encode whole texts.

    One row for each row of ``docs``, repeated ones included.  Null texts are
    empty and have no tokens; null ids stay.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    library = _Library(model, kind)
    frequent = frequent_words(docs, text_col) if library.by_word else []
    lengths = np.array(library.counts([f" {w}" for w in frequent]), np.int64)
    table, key = spark.sparkContext.broadcast((model, frequent, lengths)), zlib.crc32(repr((model, frequent)).encode())
    schema = docs.select(id_col).schema.add("n_bytes", "long").add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters.clear()
            content, words, sizes = table.value
            _counters[key] = _Counter(_Library(content, kind), words, sizes)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                rows = batch.slice(start, BATCH)
                texts = pc.fill_null(rows.column(1), "")
                yield pa.RecordBatch.from_arrays([rows.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(
                    _counters[key].of_texts(texts), pa.int64())], names=schema.names)
            release_memory()

    return docs.select(id_col, F.col(text_col).alias("text_to_count")).mapInArrow(count, schema)


def over_limit(tokens: Column, limit: int = 512) -> Column:
    """Whether a text has more tokens than a model's context takes."""
    return tokens > limit


def read_model(name: str = "byte_bpe_50k.json", folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they are more than 512 tokens."""
    counts = token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
    return counts.withColumn("over_limit", over_limit(F.col("n_tokens")))

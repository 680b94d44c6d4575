"""Align the tokens of two tokenizers by the bytes they cover.

Both tokenizers cut the same bytes, so their token ends are two sorted lists
over one stream, and aligning them is a merge.  Diagonals of the merge path,
found by binary search, cut it into pieces of equal work that need nothing
from each other but one token ahead.  A piece emits the overlaps that end in
it; groups that it leaves open at its borders are stitched together afterwards.

Every end of either list closes exactly one overlap, that of the A and the B
token around it, and ends that both lists share close a group.

Both tokenizers treat each word after a space by itself.  So the stream of a
block of documents holds each of their distinct words once, with the number of
times it occurs, and a document is a list of words.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.llm.token_counts import read_model
from venue_analytics.llm.workers import release_memory, ship_package
from venue_analytics.session import materialize

#: Token ends of a piece, texts and characters of a block, and words that are encoded as one text.
PIECE, TEXTS, CHARACTERS, JOINED = 1 << 18, 4_000, 1 << 24, 5_000
#: White space that is more than one space between two words: such texts are encoded whole.
_WHOLE = r"^ | $|  |[\s\v\x{85}\pZ] [\s\v\x{85}\pZ]"
#: Words that are encoded alone.
_ALONE = r"^$|^[\s\v\x{85}\pZ]|[\s\v\x{85}\pZ]$| |\x{2581}"
#: Columns of a piece; with them, documents and pieces stand in one table.
MERGED = ["piece", "last", "start_a", "start_b", "first_word", "a", "b", "word_ends", "times"]
COLUMNS = {"id": None, "block": pa.int64(), "words": pa.binary()} | dict(zip(MERGED, [
    pa.int32(), pa.bool_(), *[pa.int64()] * 3, *[pa.binary()] * 4]))
#: What is counted of a text.
NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_pairs: dict[int, "_TokenPair"] = {}


class _TokenPair:
    """The two models: how they encode, and which bytes each id stands for."""

    def __init__(self, model_a: bytes, model_b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first, second = Tokenizer.from_str(model_a.decode()), SentencePieceProcessor(model_proto=model_b)
        first.encode_special_tokens = True  # special strings are text like any other
        first.no_truncation(), first.no_padding()
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level models write as themselves
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        vocabulary = json.loads(model_a)["model"]["vocab"]
        bytes_a, bytes_b = [b""] * (max(vocabulary.values()) + 1), []
        for entry, i in vocabulary.items():
            bytes_a[i] = bytes(byte[c] for c in entry)
        for i in range(second.get_piece_size()):
            piece = second.id_to_piece(i)
            bytes_b.append(bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode())
        self.sides = [(lambda text: first.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, bytes_a),
                      (lambda text: second.encode(text, num_threads=1), bytes_b)]
        self.size_a, self.size_b = (np.array([len(b) for b in table], np.int64) for _, table in self.sides)
        self.opens = [np.array([b[:1] == b" " for b in table]) for _, table in self.sides]
        self.named = max(len(bytes_a), len(bytes_b))
        self.kind = np.uint16 if self.named <= 1 << 16 else np.int32  # of stored ids
        self.names = [f"{i}{mark}" for mark in ",|;\n" for i in range(self.named)]  # an id with what follows it

    def encode(self, text: str, words: int = 1) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids by both models and their number for each word, for words after one space each; None if the bytes differ."""
        found, whole = [], b" " + text.encode()
        for (ids_of, table), opens in zip(self.sides, self.opens):
            ids = ids_of(text)
            if b"".join(map(table.__getitem__, ids)) != whole:
                return None
            ids = np.array(ids, np.int32)
            found.append((ids, np.diff(np.flatnonzero(opens[ids]), append=len(ids)) if words > 1 else np.array([len(ids)])))
        return found if all(len(sizes) == words for _, sizes in found) else None


def _pair(model_a: bytes, model_b: bytes) -> _TokenPair:
    key = zlib.crc32(model_b, zlib.crc32(model_a))
    if key not in _pairs:
        _pairs[key] = _TokenPair(model_a, model_b)
    return _pairs[key]


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> list[tuple[int, int]]:
    """Points that cut the merge of two sorted lists into pieces of ``work`` elements, from (0, 0) to both ends.

    On each diagonal a binary search finds how many elements of ``a`` come
    first.  Equal elements stay in one piece, which makes it one larger.
    """
    diagonal = np.arange(work, len(a) + len(b), work)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonal - middle - 1, 0)])
        low, high = np.where(more, middle + 1, low), np.where(more, high, np.minimum(high, middle))
    points = [(0, 0)]
    for i, j in zip(low.tolist(), (diagonal - low).tolist()):
        j += bool(i and j < len(b) and a[i - 1] == b[j])
        if (i, j) != (len(a), len(b)):
            points.append((i, j))
    return [*points, (len(a), len(b))]


class _Piece:
    """The tokens that end in one piece of a block's stream, and the overlaps and groups that they close."""

    def __init__(self, pair: _TokenPair, row: dict):
        self.pair, self.first_word = pair, row["first_word"]
        a, b = np.frombuffer(row["a"], pair.kind).astype(np.int32), np.frombuffer(row["b"], pair.kind).astype(np.int32)
        self.a, self.b = (a, b) if row["last"] else (a[:-1], b[:-1])  # the last token of each is only looked ahead at
        self.ends_a = row["start_a"] + np.cumsum(pair.size_a[self.a])
        self.ends_b = row["start_b"] + np.cumsum(pair.size_b[self.b])
        self.word_ends, self.times = row["start_a"] + np.frombuffer(row["word_ends"], np.int32), np.frombuffer(row["times"], np.int32)
        ends = np.concatenate([self.ends_a, self.ends_b])
        ends.sort(kind="stable")
        equal = ends[1:] == ends[:-1]
        self.cuts, ends = ends[1:][equal], ends[np.append(True, ~equal)] if len(ends) else ends
        self.links = a[np.searchsorted(self.ends_a, ends)].astype(np.int64) * len(pair.size_b) + b[np.searchsorted(self.ends_b, ends)]
        self.word_of_link = np.searchsorted(self.word_ends, ends)

    def counts(self) -> list[np.ndarray]:
        """A tokens, B tokens, groups and overlaps of each word."""
        return [np.bincount(np.searchsorted(self.word_ends, ends), minlength=len(self.word_ends)) for ends in (
            self.ends_a, self.ends_b, self.cuts)] + [np.bincount(self.word_of_link, minlength=len(self.word_ends))]

    def groups(self) -> tuple[list[int], list[int], str, str, list[int], list[int]]:
        """A and B ids up to the first cut and the mark there, the text of whole groups, and ids after the last cut.

        A group reads ``a1,a2|b1,b2`` and ends in a semicolon, the last of a word in a line break.
        """
        of_a, of_b, last = np.searchsorted(self.cuts, self.ends_a), np.searchsorted(self.cuts, self.ends_b), len(self.cuts)
        marks = 2 + (self.word_ends[np.searchsorted(self.word_ends, self.cuts)] == self.cuts)
        (a0, a1), (b0, b1) = np.searchsorted(of_a, [1, max(last, 1)]), np.searchsorted(of_b, [1, max(last, 1)])
        a, b, of_a, of_b = self.a[a0:a1], self.b[b0:b1], of_a[a0:a1], of_b[b0:b1]
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = a + self.pair.named * np.append(of_a[1:] != of_a[:-1], True)[:len(a)]
        codes[np.arange(len(b)) + np.searchsorted(of_a, of_b, "right")] = b + self.pair.named * np.where(
            np.append(of_b[1:] != of_b[:-1], True)[:len(b)], marks[of_b] if last else 0, 0)
        return (self.a[:a0].tolist(), self.b[:b0].tolist(), ";\n"[marks[0] - 2] if last else "",
                "".join(map(self.pair.names.__getitem__, codes.tolist())), self.a[a1:].tolist(), self.b[b1:].tolist())


def _stitched(pieces: list[_Piece]) -> list[str]:
    """Groups of each word of a block, from those of its pieces in order."""
    done, open_a, open_b = [], [], []
    for piece in pieces:
        first_a, first_b, mark, body, last_a, last_b = piece.groups()
        open_a, open_b = open_a + first_a, open_b + first_b
        if mark:
            done += [",".join(map(str, open_a)), "|", ",".join(map(str, open_b)), mark, body]
            open_a, open_b = last_a, last_b
    return "".join(done).split("\n")[:-1]


def _block(pair: _TokenPair, texts: pa.Array) -> tuple[list[bytes], list[dict]]:
    """The words of each text, as numbers, and the merged stream of the distinct words in pieces."""
    whole = pc.match_substring_regex(texts, _WHOLE)
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    first = np.zeros(starts[-1], bool)
    first[starts[:-1]] = whole.to_numpy(zero_copy_only=False)
    found = pc.replace_with_mask(lists.flatten(), pa.array(first), texts.filter(whole)).dictionary_encode()
    words, alone = found.dictionary.to_pylist(), pc.match_substring_regex(found.dictionary, _ALONE).to_numpy(zero_copy_only=False)
    together, place = np.flatnonzero(~alone), np.full(len(words), -1)
    ids_a, ids_b, sizes_a, known = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    for part in [*np.split(together, range(JOINED, len(together), JOINED)), *np.flatnonzero(alone)[:, None]]:
        encoded = pair.encode(" ".join(words[k] for k in part.tolist()), len(part)) if len(part) else None
        for few, both in [(part, encoded)] if encoded else [(part[k:k + 1], pair.encode(words[part[k]])) for k in range(len(part))]:
            if both and words[few[0]]:
                (a, size_a), (b, _) = both
                ids_a.append(a), ids_b.append(b), sizes_a.append(size_a)
                place[few], known = known + np.arange(len(few)), known + len(few)
    numbers = place[found.indices.to_numpy()].astype(np.int32)
    good = np.minimum.reduceat(numbers, starts[:-1]) >= 0  # not those with a word whose bytes aren't given back
    times = np.bincount(numbers[np.repeat(good, np.diff(starts))], minlength=known)
    ids_a, ids_b, sizes_a = np.concatenate(ids_a), np.concatenate(ids_b), np.concatenate(sizes_a)
    ends_a, ends_b = np.cumsum(pair.size_a[ids_a]), np.cumsum(pair.size_b[ids_b])
    word_ends, points, pieces = ends_a[np.cumsum(sizes_a) - 1], merge_path(ends_a, ends_b, PIECE), []
    for number, ((i, j), (k, m)) in enumerate(zip(points, points[1:]) if known else []):
        start_a, start_b = int(ends_a[i - 1]) if i else 0, int(ends_b[j - 1]) if j else 0
        low = np.searchsorted(word_ends, min(start_a, start_b), "right")
        high = np.searchsorted(word_ends, max(ends_a[k - 1] if k else 0, ends_b[m - 1] if m else 0)) + 1
        pieces.append({"piece": number, "last": number == len(points) - 2, "start_a": start_a, "start_b": start_b, "first_word": int(low),
                       "a": ids_a[i:k + 1].astype(pair.kind).tobytes(), "b": ids_b[j:m + 1].astype(pair.kind).tobytes(),
                       "word_ends": (word_ends[low:high] - start_a).astype(np.int32).tobytes(),
                       "times": times[low:high].astype(np.int32).tobytes()})
    return [numbers[i:j].tobytes() if g else b"" for i, j, g in zip(starts, starts[1:], good)], pieces


def align_tokens(docs: DataFrame, model_a: bytes, model_b: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align byte-level BPE tokens (A, a tokenizers file) with those of a sentencepiece BPE model (B), text by text.

    One row for each row of ``docs``: ``id_col``, the numbers of A and B tokens
    (``n_a``, ``n_b``), of groups and of overlapping pairs (``n_groups``,
    ``n_links``), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), and how common the
    overlaps are.  A pair of ids counts as often as it overlaps in all texts:
    ``count_sum`` adds that up, ``n_best`` counts the overlaps whose A id no
    other beats for their B id (ties included).

    A text is encoded after one space; strings of special tokens are text.
    Texts that are null, empty or not given back by both models have no tokens
    and an empty ``groups``.  Repeated rows count each time; null ids stay.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    models = spark.sparkContext.broadcast((model_a, model_b))
    key_type = docs.schema[id_col].dataType.simpleString()
    sizes = TEXTS, CHARACTERS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = _pair(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, start = pc.fill_null(batch.column(1), ""), 0
            total = np.cumsum(pc.binary_length(texts).to_numpy())
            while start < len(texts):
                end = min(start + sizes[0], max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + sizes[1]))))
                words, pieces = _block(pair, texts.slice(start, end - start))
                few = end - start
                for n, given in ((few, {"id": batch.column(0).slice(start, few).to_pylist(), "words": words}),
                                 (len(pieces), {name: [p[name] for p in pieces] for name in MERGED})):
                    given["block"] = [block] * n
                    yield pa.RecordBatch.from_arrays([pa.array(given.get(name, [None] * n), kind or batch.schema.field(0).type)
                                                      for name, kind in COLUMNS.items()], names=list(COLUMNS))
                start, block = end, block + 1
            release_memory()

    rows = materialize(docs.select(id_col, F.col(text_col).alias("text_to_align")).mapInArrow(
        cut, f"id {key_type}, block long, words binary, piece int, last boolean, start_a long, start_b long, first_word long, "
             "a binary, b binary, word_ends binary, times binary"), "token-pieces")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                piece = _Piece(_pair(*models.value), row)
                links, at = np.unique(piece.links, return_inverse=True)
                times = np.bincount(at, piece.times[piece.word_of_link], len(links)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(links), row["block"])), pa.array(links), pa.array(times)],
                                                 names=["block", "link", "times"])
        release_memory()

    met = materialize(rows.where("piece IS NOT NULL").select("block", *MERGED).mapInArrow(
        count, "block long, link long, times long").groupBy("block", "link").agg(F.sum("times").alias("times")), "links-of-blocks")
    b_id = F.pmod("link", F.lit(len(_pair(model_a, model_b).size_b)))
    counts = met.groupBy("link").agg(F.sum("times").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy(b_id)))  # a B id has no more links than there are A ids

    def score(block: pa.Table, counted: pa.Table) -> pa.Table:
        held = block.filter(pc.is_valid(block["piece"])).select(MERGED).sort_by("piece").to_pylist()
        pieces = [_Piece(_pair(*models.value), row) for row in held]
        order = np.argsort(counted["link"].to_numpy())
        link, times, best = (counted[c].to_numpy()[order] for c in ("link", "count", "best"))
        of_words = np.zeros((max([p.first_word + len(p.word_ends) for p in pieces], default=0), len(NUMBERS)), np.int64)
        for p in pieces:
            at, here = np.searchsorted(link, p.links), slice(p.first_word, p.first_word + len(p.word_ends))
            of_words[here, :4] += np.array(p.counts()).T
            np.add.at(of_words[here, 4], p.word_of_link, best[at])
            np.add.at(of_words[here, 5], p.word_of_link, times[at])
        texts, documents, sums, groups = _stitched(pieces), block.filter(pc.is_null(block["piece"])), [], []
        for words in documents["words"].to_pylist():
            numbers = np.frombuffer(words, np.int32)
            sums.append(of_words[numbers].sum(0))
            groups.append(";".join(map(texts.__getitem__, numbers.tolist())))
        release_memory()
        return pa.table([documents["id"], *map(pa.array, np.array(sums, np.int64).reshape(-1, len(NUMBERS)).T.copy()), pa.array(groups, pa.string())],
                        names=["id", *NUMBERS, "groups"])

    known = met.select("block", "link").join(counts, "link")
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"id {key_type}, " + ", ".join(f"{n} long" for n in NUMBERS) + ", groups string").withColumnRenamed("id", id_col)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document by two public vocabularies, its groups as a digest."""
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model("byte_bpe_50k.json"),
                           read_model("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")

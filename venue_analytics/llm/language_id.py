"""Identify the language of a text by compression.

Each language has a dictionary of raw text.  A text is compressed with every
dictionary; the language that makes it smallest is its own, and among sizes
that are as good as equal the language that is likelier for its share of the
labelled texts, or the first by name.  Margins that are
narrow against the size of the text mean that no language fits well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.workers import release_memory, ship_package

#: Bytes of a language's dictionary, characters taken from each of its texts, and texts drawn for it.
DICTIONARY_BYTES, SAMPLE_CHARS, SAMPLE_TEXTS = 64_000, 400, 400
#: Bytes compressed at once; a text longer than that adds up its pieces.
PIECE = 2_000
#: How fast confidence grows with the relative difference of sizes.
SHARPNESS = 40.0
#: Sizes within this share and these bytes of the smallest are as good as equal: the more common language is likelier.
NEAR, NEAR_BYTES = 0.01, 2
_LETTERS = re.compile(r"[^\W\d_]+")
_compressors: dict[int, tuple[list[str], np.ndarray, list[zstandard.ZstdCompressor]]] = {}


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, tuple[bytes, float]]:
    """A dictionary and a share of the rows for every language of ``labelled``.

    Counts cover all rows; the dictionaries hold parts of about
    ``SAMPLE_TEXTS`` distinct texts each, drawn by hash.  Rows
    without text or language are left out; an empty table gives no languages.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    seen = hashed.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("hash").alias("texts")).collect()
    if not seen:
        return {}
    counts = {r.lang: r.rows for r in seen}
    share = F.create_map(*[F.lit(x) for r in seen for x in (r.lang, SAMPLE_TEXTS / max(r.texts, 1))])
    start = F.pmod(F.col("hash"), F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    parts = hashed.where(F.pmod(F.col("hash"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).select(
        "lang", "hash", F.substr("text", start, F.lit(SAMPLE_CHARS)).alias("part")).dropDuplicates(["lang", "hash"])
    texts: dict[str, str] = dict.fromkeys(sorted(counts), "")
    for row in sorted(parts.collect(), key=lambda r: (r.lang, r.hash)):
        texts[row.lang] += " ".join(_LETTERS.findall(row.part.lower())) + " "
    total = sum(counts.values())
    return {lang: (text.encode()[:DICTIONARY_BYTES], counts[lang] / total) for lang, text in texts.items()}


def _loaded(models: Mapping[str, tuple[bytes, float]]):
    key = hash(tuple(sorted((k, v) for k, v in models.items())))
    if key not in _compressors:
        made = []
        for data, _ in models.values():
            settings = zstandard.ZstdCompressionParameters.from_level(
                7, min_match=3, source_size=PIECE, dict_size=DICTIONARY_BYTES, write_content_size=False,
                write_checksum=False, write_dict_id=False)
            words = zstandard.ZstdCompressionDict(data.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=words))
        _compressors.clear()  # a worker needs the languages of one job at a time
        _compressors[key] = list(models), np.log([max(share, 1e-9) for _, share in models.values()]), made
    return _compressors[key]


def _pieces(text: str) -> Iterator[bytes]:
    """The text's words in pieces of about PIECE bytes, each word once a piece: repeats say nothing new."""
    words, size = {}, 0
    for word in _LETTERS.findall(text.lower()):
        if word not in words:
            words[word] = None
            size += len(word) + 1
            if size >= PIECE:
                yield " ".join(words).encode()
                words, size = {}, 0
    if words:
        yield " ".join(words).encode()


def language_of(text: Column, models: Mapping[str, tuple[bytes, float]], *, min_margin: float = 0.1,
                min_bytes: int = 200) -> Column:
    """Struct ``(lang, score, accepted)`` of a text.

    ``score`` (0 to 1) weighs the shares of the languages that make the text
    about equally small with how small they make it.  ``accepted`` is false if the second
    smallest size is less than ``min_margin`` above the smallest, relative to
    it, however common the languages are.  At 0.1, 0.2 % of labelled texts with
    200 bytes of distinct words are rejected, and 0.6 % of those whose language
    was left out of learning are accepted.
    Texts of under ``min_bytes`` bytes of words, repeats included, are too short
    to be rejected for that, and with one language there is no margin to judge.
    Texts that are null or have no letter are ``und``, with score 0, and not
    accepted.
    """
    ship_package()
    models = dict(models)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        langs, shares, compressors = _loaded(models)
        out = []
        for text in texts:
            pieces = list(_pieces(text)) if text and langs and any(map(str.isalpha, text)) else []
            if not pieces:
                out.append(("und", 0.0, False))
                continue
            sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], float)
            fit = np.where(sizes <= sizes.min() * (1 + NEAR) + NEAR_BYTES, shares, -np.inf) - SHARPNESS * (sizes / sizes.min() - 1)
            fit = np.exp(fit - fit.max())
            fit /= fit.sum()
            best = int(fit.argmax())
            smallest = np.sort(sizes)
            margin = smallest[1] / smallest[0] - 1 if len(langs) > 1 else np.inf
            out.append((langs[best], float(fit[best]), bool(
                margin >= min_margin or len(" ".join(_LETTERS.findall(text)).encode()) < min_bytes)))
        release_memory()
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside a held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    models = learn_languages(docs.where(~F.coalesce("held_out", F.lit(True))))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), models).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

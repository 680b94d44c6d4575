"""Score texts for toxicity after undoing the tricks that hide insults.

Writers hide words by look-alike characters (``1d10t``), by spacing
(``i d i o t``) and by repetition (``idiooot``).  Each suspicious stretch is a
lattice of what its characters may stand for; a Viterbi search finds the
likeliest reading under a character language model of the whole corpus.  The
restored text is scored by a short list of word stems learned from labelled
texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.workers import ship_package
from venue_analytics.session import materialize

#: What a look-alike character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Log-probability that a writer used a look-alike, kept a doubled letter once, or put a mark or space between letters.
SWAPPED, DOUBLED, PARTED = -1.0, -1.5, -0.5
#: Labelled texts of each class to learn from, drawn by hash; stems in fewer toxic texts than MIN_TEXTS say nothing.
SAMPLE_TEXTS, MIN_TEXTS = 5_000, 5

#: Lengths of the word beginnings that may tell a toxic text: insults are inflected.
STEMS = range(3, 11)

_LETTER = r"[^\W\d_]"
_WORDS = re.compile(_LETTER + "+")
_SWAP = "".join(map(re.escape, LOOK_ALIKES))
#: Up to three spaces, line breaks or marks that stand for no letter.
_GAP = rf"(?:[^\w{_SWAP}]|_){{1,3}}"
#: Stretches to decode: three or more single characters set apart, and letters mixed with look-alikes.
_SUSPICIOUS = re.compile(
    rf"(?<![\w@$])(?:(?:{_LETTER}|[{_SWAP}]){_GAP}){{2,}}(?:{_LETTER}|[{_SWAP}])(?!\w)"
    rf"|(?<!{_LETTER}){_LETTER}+[{_SWAP}]+(?={_LETTER})[^\W_{_SWAP}]*(?:[{_SWAP}]*{_LETTER}+)*[0-9]?"
    rf"|(?<!\w)[{_SWAP}]{{1,3}}{_LETTER}+(?:[{_SWAP}]+{_LETTER}+)*")
_DRAWN_OUT = re.compile(r"(.)\1")
#: Places of the character model: 0 for what is no letter, 1 to 26 for a to z, and one for all other letters.
OTHER_LETTER, PLACES = 27, 28


def _plain(text: str) -> str:
    """Lower case without accents."""
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def _place(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - 96
    return OTHER_LETTER if char.isalpha() else 0


@lru_cache(1)
def _places() -> np.ndarray:
    """Place in the character model of each code point of the basic plane; letters with accents count as those without."""
    return np.array([_place(_plain(chr(i))[:1] or " ") for i in range(1 << 16)], np.int64)


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each letter after two others, from all texts, by :func:`_place`."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = np.zeros(PLACES ** 3, np.int64)
            for text in batch["text"]:
                points = np.frombuffer(f"  {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
                codes = _places()[np.minimum(points, (1 << 16) - 1)]
                seen += np.bincount((codes[:-2] * PLACES + codes[1:-1]) * PLACES + codes[2:], minlength=PLACES ** 3)
            place = np.flatnonzero(seen)
            yield pd.DataFrame({"place": place, "n": seen[place]})

    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    counts = np.zeros(PLACES ** 3)
    for row in texts.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row.place] = row.n
    counts = counts.reshape(PLACES, PLACES, PLACES)
    shorter = (counts.sum(0) + 0.5) / (counts.sum((0, 2))[:, None] + PLACES / 2)
    return np.log((counts + 5 * shorter) / (counts.sum(2, keepdims=True) + 5))


def decode(stretch: str, model: np.ndarray) -> str:
    """The likeliest reading of a suspicious stretch, in lower-case letters without accents.

    Letters of any script stand for themselves; look-alikes are read as a to z.
    """
    paths = {(0, 0): (0.0, "")}
    last = ""
    for char in _plain(stretch):
        options = [(c, SWAPPED) for c in LOOK_ALIKES.get(char, "")]
        if char.isalpha():
            options.append((char, 0.0))
        options = [(c, _place(c), cost) for c, cost in options]
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            ways = [(b, place, score + cost + model[a, b, place], text + c) for c, place, cost in options]
            if not options or (char == last and text):  # a mark between letters, or a letter drawn out
                ways.append((a, b, score + (DOUBLED if options else PARTED), text))
            for x, y, total, read in ways:
                if (x, y) not in following or following[x, y][0] < total:
                    following[x, y] = total, read
        paths, last = following, char
    return unicodedata.normalize("NFC", max((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items())[1])


def _restorer(model: np.ndarray):
    read = lru_cache(100_000)(lambda stretch: decode(stretch, model))

    def words(text: str | None) -> set[str]:
        """Words of the restored text; decoded stretches stand beside what they were."""
        if not text:
            return set()
        lower = text.lower()
        found = set(_WORDS.findall(lower))
        found.update([read(word) for word in found if _DRAWN_OUT.search(word)])
        found.update([read(m.group()) for m in _SUSPICIOUS.finditer(lower)])
        return found

    return words


def _stems(words: set[str], lengths: Iterable[int] = STEMS, known: frozenset[str] | None = None) -> list[str]:
    """Beginnings of words; one that begins several words also with a star for each more, up to three."""
    seen = Counter([word[:n] for n in lengths for word in words
                    if len(word) >= n and (known is None or word[:n] in known)])
    return [stem + "*" * more for stem, times in seen.items() for more in range(min(times, 4))]


def learn_lexicon(docs: DataFrame, labels: DataFrame, model: np.ndarray, *, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic") -> dict[str, float]:
    """Word stems that tell toxic texts, with the chance that a text with one is toxic.

    A star after a stem stands for one more word that starts with it.  The
    empty stem has the chance of a text without any other.  ``labels`` has 1
    or 0 for ids of ``docs``.

    Learns from about ``SAMPLE_TEXTS`` distinct texts of each class, drawn by
    hash; only their texts are moved.  A stem counts if it is in half a percent
    of the toxic texts and clearly rarer in clean ones; of stems that start
    each other, the most telling stands.  Rows without text or label are left
    out; with one class there are no stems.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "text IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    marks = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).where("toxic IS NOT NULL")
    rows = materialize(texts.select("id", "hash").join(marks, "id").groupBy("hash").agg(
        F.max("toxic").alias("toxic")), "labelled")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {"": float(True in sizes)}
    share = {k: min(1.0, SAMPLE_TEXTS / n) for k, n in sizes.items()}
    picked = rows.where(F.pmod("hash", F.lit(1 << 30)) <= F.when(F.col("toxic"), share[True]).otherwise(
        share[False]) * (1 << 30))
    drawn = texts.join(F.broadcast(picked), "hash").dropDuplicates(["hash"])

    @F.pandas_udf("array<string>")
    def stems(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = _restorer(model)
        for texts in batches:
            yield texts.map(lambda t: _stems(restore(t)))

    bad_texts, good_texts = sizes[True] * share[True], sizes[False] * share[False]
    told = drawn.select("toxic", F.explode(stems("text")).alias("stem")).groupBy("stem").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (bad_texts + 1)) - F.log((F.col("good") + 0.5) / (good_texts + 1))
    doubt = F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    telling = told.withColumn("gain", F.col("bad") * (odds - 1.5 * doubt)).where(
        (F.col("bad") >= max(MIN_TEXTS, bad_texts / 200)) & (odds - 1.5 * doubt > 2))
    chosen: dict[str, float] = {}
    taken: set[str] = set()  # chosen stems and all that start them
    whole: set[str] = set()
    for row in telling.orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").collect():  # few: each is in many of the drawn texts
        stem = row.stem.rstrip("*")
        starts = {stem[:n] for n in range(1, len(stem) + 1)}
        if stem not in taken and not starts & whole:
            bad, good = row.bad / share[True], row.good / share[False]
            chosen[row.stem] = (bad + 0.1) / (bad + good + 0.2)
            taken |= starts
            whole.add(stem)
    return chosen | {"": min(0.5, 0.1 * sizes[True] / (sizes[True] + sizes[False]))}


def toxicity(text: Column, model: np.ndarray, lexicon: dict[str, float]) -> Column:
    """Chance that a text is toxic: that any learned stem in it means what it mostly does.

    Null and empty texts have the chance of texts without any learned stem.
    """
    ship_package()
    clean = {stem: 1 - chance for stem, chance in lexicon.items()}
    known = frozenset(stem.rstrip("*") for stem in lexicon)
    lengths = sorted({len(stem) for stem in known} - {0})

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = _restorer(model)
        for texts in batches:
            yield texts.map(lambda t: 1 - clean[""] * math.prod(
                clean[stem] for stem in sorted(clean.keys() & set(_stems(restore(t), lengths, known))))).astype(float)

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = character_model(docs)
    lexicon = learn_lexicon(docs.where(~F.coalesce("held_out", F.lit(True))), labels, model)
    return docs.select("doc_id", "held_out", toxicity(F.col("text"), model, lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))

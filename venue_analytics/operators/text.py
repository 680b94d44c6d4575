"""Review text: word counts per rating and near-duplicate detection.

Near duplicates use MinHash signatures over word 5-shingles with banded
locality-sensitive hashing (Broder 1997; Leskovec, Rajaraman and Ullman,
"Mining of Massive Datasets", ch. 3).  Candidate pairs come from an
equi-join on band hashes, never from comparing every pair, and each
candidate's exact Jaccard similarity is then computed from its shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.operators.reviews import CURRENT_REVIEWS_SQL, current_reviews
from venue_analytics.session import materialize, spread

LETTER_RUN = r"\p{L}+"
WORD_RUN = r"[\p{L}\p{Nd}]+"


def words(text: Column, pattern: str = LETTER_RUN) -> Column:
    """Maximal runs matching ``pattern``, each lower-cased by Unicode rules."""
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), lambda w: F.lower(w))


def top_words_by_star(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words in current reviews at each star rating.

    Counts are partial aggregations; the rank limit is applied before and
    after the shuffle to the star partitions, so each of the five star
    groups receives at most k rows per task.
    """
    cur = current_reviews(reviews, ["stars", "text"]).where(F.col("stars").isNotNull() & F.col("text").isNotNull())
    counts = (
        cur.select(F.col("stars").cast("int").alias("stars"), F.explode(words(F.col("text"))).alias("word"))
        .groupBy("stars", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("stars").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("stars", F.col("position").cast("int").alias("position"), "word", "occurrences")
    )


def business_words(reviews: DataFrame) -> DataFrame:
    """(business_id, word) once for each current review of the business that holds the word.

    A text becomes a row for each of its words, so the reviews are spread
    before they are split.
    """
    cur = current_reviews(spread(reviews, "review_id"), ["business_id", "text"]).where("business_id IS NOT NULL AND text IS NOT NULL")
    return cur.select("business_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))


def business_keywords(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Per business, the k words that most set its current reviews apart from other businesses'.

    A word scores the business's reviews that hold it times the logarithm of
    all businesses over those whose reviews hold it, so a word that every
    business has never appears.  Counts of (business, word) are written once
    and read for all three sums.
    """
    counts = materialize(
        business_words(reviews).groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("reviews")), "business-words")
    businesses = counts.select("business_id").distinct().count()
    spread_of = counts.groupBy("word").agg(F.count(F.lit(1)).alias("held_by")).where(F.col("held_by") < businesses)
    score = F.round(F.col("reviews") * F.log(F.lit(float(businesses)) / F.col("held_by")), 6)
    w = Window.partitionBy("business_id").orderBy(F.col("score").desc(), F.col("word").asc())
    return (
        counts.join(spread_of, "word").withColumn("score", score).where(F.col("score") > 0)
        .withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
        .select("business_id", "position", "word", "reviews", "score")
    )


def shingle_sets(reviews: DataFrame, min_words: int = 30, n: int = 5, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """(*keep, shingles): distinct 64-bit hashes of n-word shingles per text."""
    w = reviews.select(*keep, words(F.col("text"), WORD_RUN).alias("w")).where(F.size("w") >= min_words)
    shingles = F.transform(
        F.sequence(F.lit(0), F.size("w") - n),
        lambda i: F.xxhash64(F.array_join(F.slice("w", i + 1, n), " ")),
    )
    return w.select(*keep, F.array_distinct(shingles).alias("shingles"))


SKETCH_BITS = 128


def signature(shingles: Column, bands: int, rows_per_band: int) -> Column:
    """Of each shingle set's MinHash values: a 64-bit key per band, and a sketch of one bit per value in two numbers.

    It is computed where the set is, so neither the shingles nor the values
    are shuffled.  Two sketches differ in about (1 - Jaccard) / 2 of their bits.
    """
    factors = np.random.default_rng(5).integers(1, 1 << 62, (bands, rows_per_band), np.uint64) * np.uint64(2) + np.uint64(1)
    mix, bits = np.uint64(0x9E3779B97F4A7C15), SKETCH_BITS

    def signatures(sets: pa.Array) -> pa.Array:
        starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        hashes = sets.flatten().to_numpy().view(np.uint64)
        keys = np.empty((len(sets), len(factors)), np.uint64)
        sketch, values = np.zeros((2, len(sets)), np.uint64), 0
        for band, row in enumerate(factors):
            key = np.full(len(sets), band + 1, np.uint64)
            for factor in row:
                least = np.minimum.reduceat(hashes * factor, starts)
                key = (key ^ least) * mix
                key ^= key >> np.uint64(32)
                if values < bits:
                    sketch[values % 2] = sketch[values % 2] << np.uint64(1) | least * mix >> np.uint64(63)
                values += 1
            keys[:, band] = key
        ends = np.arange(len(sets) + 1, dtype=np.int32) * np.int32(len(factors))
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
        return pa.StructArray.from_arrays([*(pa.array(half.view(np.int64)) for half in sketch), lists], ["even", "odd", "keys"])

    return F.arrow_udf(signatures, "struct<even:bigint,odd:bigint,keys:array<bigint>>")(shingles)


def signed_texts(reviews: DataFrame, bands: int = 20, rows_per_band: int = 5, min_words: int = 30) -> DataFrame:
    """Current reviews with text, number of shingles, class and band keys.

    Reviews with equal sets share a class, named by its sketch and a hash of
    the whole set.
    """
    sets = shingle_sets(current_reviews(reviews, ["text"]), min_words, keep=("review_id", "text"))
    signed = sets.select("review_id", "text", F.size("shingles").alias("n"), F.xxhash64(F.array_sort("shingles")).alias("hash"),
                         signature(F.col("shingles"), bands, rows_per_band).alias("s"))
    return signed.select("review_id", "text", "n", F.struct("s.even", "s.odd", "hash").alias("class"), "s.keys")


def near_duplicate_pairs(reviews: DataFrame, threshold: float = 0.8, bands: int = 20,
                         rows_per_band: int = 5, min_words: int = 30) -> DataFrame:
    """Pairs of current reviews whose shingle sets have Jaccard >= threshold.

    With 20 bands of 5 MinHash values a pair at Jaccard 0.8 becomes a
    candidate with probability 1 - (1 - 0.8**5)**20 > 0.999.  Every
    candidate is verified exactly, so no pair below the threshold is output.

    Reviews with equal sets are compared with others once, as one class, and
    meet each other only where their pairs are output.  Texts are stored in
    place of their shingles, which take several times the room.
    """
    members = materialize(signed_texts(reviews, bands, rows_per_band, min_words), "review-texts")
    ids = members.select("class", "review_id")
    pairs = _similar_classes(members, threshold, min(bands * rows_per_band, SKETCH_BITS), min_words)
    across = pairs.join(ids.select(F.col("class").alias("class_a"), F.col("review_id").alias("one")), "class_a").join(
        ids.select(F.col("class").alias("class_b"), F.col("review_id").alias("other")), "class_b")
    within = ids.withColumnRenamed("review_id", "one").join(ids.withColumnRenamed("review_id", "other"), "class").where("one < other")
    return across.select("one", "other", "jaccard").unionByName(within.select("one", "other", F.lit(1.0).alias("jaccard"))).select(
        F.least("one", "other").alias("review_id_a"), F.greatest("one", "other").alias("review_id_b"), "jaccard")


def candidate_classes(members: DataFrame, threshold: float, bits: int) -> DataFrame:
    """Pairs of classes that share a band and whose sizes and sketches allow Jaccard >= threshold.

    The keys are dealt once; both sides of the join read that one shuffle.
    Unlike texts that share a band by chance grow with the square of the
    texts.  Their sketches tell most of them apart within the join: a
    pair may differ in 4.5 standard deviations more bits than are expected at
    the threshold, which keeps over 99.9% of the pairs there.
    """
    p = (1 - threshold) / 2
    most = math.ceil(bits * p + 4.5 * math.sqrt(bits * p * (1 - p)))
    keyed = spread(members.select(F.explode("keys").alias("key"), "class", "n"), "key").distinct()
    a = keyed.select("key", F.col("class").alias("class_a"), F.col("n").alias("n_a"))
    b = keyed.select("key", F.col("class").alias("class_b"), F.col("n").alias("n_b"))
    differ = sum(F.bit_count(F.col(f"class_a.{half}").bitwiseXOR(F.col(f"class_b.{half}"))) for half in ("even", "odd"))
    near = (F.col("class_a") < F.col("class_b")) & (F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= threshold)
    return a.join(b.hint("merge"), "key").where(near & (differ <= most)).select("class_a", "class_b").distinct()


def _similar_classes(members: DataFrame, threshold: float, bits: int, min_words: int) -> DataFrame:
    """Pairs of classes that share a band and have Jaccard >= threshold."""
    candidates = materialize(candidate_classes(members, threshold, bits), "candidate-classes")
    wanted = candidates.select(F.explode(F.array("class_a", "class_b")).alias("class")).distinct()
    texts = members.select("class", "text").join(wanted, "class", "left_semi").groupBy("class").agg(F.first("text").alias("text"))
    sets = materialize(shingle_sets(texts, min_words, keep=("class",)), "shingle-sets")
    sa = sets.select(F.col("class").alias("class_a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("class").alias("class_b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa, "class_a").join(sb, "class_b").select(
        "class_a",
        "class_b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= threshold)


TOP_WORDS_BY_STAR_SQL = f"""
WITH w AS (SELECT stars::INTEGER AS stars, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS word
           FROM ({CURRENT_REVIEWS_SQL}) WHERE stars IS NOT NULL AND text IS NOT NULL),
c AS (SELECT stars, word, count(*)::BIGINT AS occurrences FROM w GROUP BY 1, 2)
SELECT stars, position::INTEGER AS position, word, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY stars ORDER BY occurrences DESC, word) AS position FROM c)
WHERE position <= 20
"""

BUSINESS_KEYWORDS_SQL = f"""
WITH w AS (SELECT DISTINCT business_id, review_id, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) AS word
           FROM ({CURRENT_REVIEWS_SQL}) WHERE text IS NOT NULL AND business_id IS NOT NULL),
c AS (SELECT business_id, word, count(*)::BIGINT AS reviews FROM w GROUP BY 1, 2),
d AS (SELECT word, count(*) AS held_by FROM c GROUP BY 1),
s AS (SELECT business_id, word, reviews,
             round(reviews * ln((SELECT count(DISTINCT business_id) FROM c) / held_by), 6) AS score FROM c JOIN d USING (word))
SELECT business_id, position::INTEGER AS position, word, reviews, score FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS position FROM s WHERE score > 0)
WHERE position <= 5
"""

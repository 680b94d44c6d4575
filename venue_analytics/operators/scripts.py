"""Scripts of review texts: which alphabets guests and users write in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.lists import strip_spaces
from venue_analytics.operators.reviews import CURRENT_REVIEWS_SQL, current_reviews

#: Reported script: the Unicode scripts it covers.
SCRIPTS = {
    "Latin": ["Latin"], "Cyrillic": ["Cyrillic"], "Greek": ["Greek"], "Arabic": ["Arabic"], "Hebrew": ["Hebrew"],
    "Devanagari": ["Devanagari"], "Thai": ["Thai"], "CJK": ["Han", "Hiragana", "Katakana", "Hangul", "Bopomofo"],
}


def _letters_by_script(text: Column) -> Column:
    """Array of (script, letters) of a text; letters shared by all scripts don't count."""
    letters = F.regexp_replace(text, r"[^\p{L}]+", "")
    named = [name for names in SCRIPTS.values() for name in names]
    classes = {s: "".join(rf"\p{{Is{n}}}" for n in names) for s, names in SCRIPTS.items()}
    shared = "".join(rf"\p{{Is{n}}}" for n in [*named, "Common", "Inherited"])
    counts = {s: F.char_length(F.regexp_replace(letters, f"[^{c}]+", "")) for s, c in classes.items()}
    counts["Other"] = F.char_length(F.regexp_replace(letters, f"[{shared}]+", ""))
    return F.array(*[F.struct(F.lit(s).alias("script"), n.cast("long").alias("letters")) for s, n in counts.items()])


def review_language_mix(reviews: DataFrame, guest_reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Letters of review text per script in each city, and their share of the city's letters.

    Letters are summed per business before cities are attached, so a business
    with very many reviews is one row in the join.
    """
    texts = current_reviews(reviews).select("business_id", "text").unionByName(
        guest_reviews.select("business_id", "text"))
    per_business = texts.where("text IS NOT NULL AND business_id IS NOT NULL").select(
        "business_id", F.explode(_letters_by_script(F.col("text"))).alias("n")).where("n.letters > 0").groupBy(
        "business_id", "n.script").agg(F.sum("n.letters").alias("letters"))
    cities = business.select("business_id", strip_spaces(F.col("city")).alias("city")).where("city != ''").distinct()
    per_city = per_business.join(cities, "business_id").groupBy("city", "script").agg(F.sum("letters").alias("letters"))
    return per_city.withColumn("share", F.col("letters") / F.sum("letters").over(Window.partitionBy("city")))


_COUNTS = ", ".join(
    f"('{s}', length(regexp_replace(l, '[^{''.join(chr(92) + 'p{' + n + '}' for n in names)}]', '', 'g')))"
    for s, names in SCRIPTS.items())
_NAMED = "".join(f"\\p{{{n}}}" for names in [*SCRIPTS.values(), ["Common", "Inherited"]] for n in names)
REVIEW_LANGUAGE_MIX_SQL = f"""
WITH texts AS (
    SELECT business_id, text FROM ({CURRENT_REVIEWS_SQL}) UNION ALL SELECT business_id, text FROM guest_reviews),
letters AS (SELECT business_id, regexp_replace(text, '\\P{{L}}', '', 'g') AS l FROM texts WHERE text IS NOT NULL),
counted AS (
    SELECT business_id, s.script, s.n FROM letters, LATERAL (
        VALUES {_COUNTS}, ('Other', length(regexp_replace(l, '[{_NAMED}]', '', 'g')))) AS s(script, n) WHERE s.n > 0),
cities AS (SELECT DISTINCT business_id, trim(city, ' ') AS city FROM businesses WHERE trim(city, ' ') <> ''),
summed AS (SELECT city, script, sum(n)::BIGINT AS letters FROM counted JOIN cities USING (business_id) GROUP BY 1, 2)
SELECT city, script, letters, letters / sum(letters) OVER (PARTITION BY city) AS share FROM summed
"""

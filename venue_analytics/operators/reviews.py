"""Review operators: current versions, business join and per-business summaries.

The summaries aggregate reviews per ``business_id`` *before* meeting the
business table.  Partial aggregation collapses a business holding a tenth
of all reviews into one row per task, so the join that follows has one row
per business on each side and no hot key.  Joining first would shuffle
every review of the hot business through one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VOTES = ["funny", "cool", "useful"]
MEAN_COLUMNS = ["stars", "funny", "cool", "useful"]

# Order that picks the current version of a review: latest date, then the
# greatest stars, useful, funny, cool, user_id, business_id, text, nulls lowest.
CURRENT_VERSION_COLUMNS = ["date", "stars", "useful", "funny", "cool", "user_id", "business_id", "text"]


def current_version_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in CURRENT_VERSION_COLUMNS]


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null review_id: its latest, then greatest, version.

    Re-deliveries and edits share a review_id, so one shuffle on that id
    brings each review's few versions together; the window keeps the first.

    ``columns`` names the columns the caller needs (all by default).  Ties
    are broken column by column, so tie-breakers after the last needed one
    cannot change the needed values and are left out: most callers never
    read ``text``, by far the widest column.
    """
    if columns is None:
        order = CURRENT_VERSION_COLUMNS
        out = reviews.columns
    else:
        last = max([CURRENT_VERSION_COLUMNS.index(c) for c in columns if c in CURRENT_VERSION_COLUMNS] + [0])
        order = CURRENT_VERSION_COLUMNS[: last + 1]
        out = ["review_id"] + [c for c in columns if c != "review_id"]
        reviews = reviews.select(*dict.fromkeys(["review_id", *order, *out]))
    w = Window.partitionBy("review_id").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        reviews.where(F.col("review_id").isNotNull())
        .withColumn("_v", F.row_number().over(w))
        .where(F.col("_v") == 1)
        .select(*out)
    )


def review_business_join(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Every (review row, business row) pair with equal non-null business_id.

    The row-level join is the point of this operator; adaptive execution
    splits the hot business's partition across tasks.
    """
    b = business.select("business_id", "name").where(F.col("business_id").isNotNull())
    return reviews.where(F.col("business_id").isNotNull()).join(b, "business_id").select(
        "business_id", "name", "stars", "funny", "cool", "useful"
    )


def review_aggregates(reviews: DataFrame) -> DataFrame:
    """Per business_id: sums and non-null counts of stars and votes, row count."""
    aggs = []
    for c in MEAN_COLUMNS:
        aggs.append(F.sum(F.col(c).cast("double")).alias(f"{c}_sum"))
        aggs.append(F.count(c).alias(f"{c}_n"))
    aggs.append(F.sum(F.coalesce(F.col("funny"), F.lit(0)) + F.coalesce(F.col("cool"), F.lit(0))
                      + F.coalesce(F.col("useful"), F.lit(0))).alias("votes_sum"))
    aggs.append(F.count(F.lit(1)).alias("rows"))
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(*aggs)


def business_names(business: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """(business_id, name, copies): how many business rows carry each id and name.

    With ``distinct_rows`` exact repeated rows count once and every distinct
    (id, name) pair gets one copy.
    """
    b = business.where(F.col("business_id").isNotNull())
    if distinct_rows:
        return b.select("business_id", "name").distinct().withColumn("copies", F.lit(1).cast("long"))
    return b.groupBy("business_id", "name").agg(F.count(F.lit(1)).alias("copies"))


def _mean(c: str) -> Column:
    """Mean of the non-null values, rounded half up to two places (null if none)."""
    return F.round(F.col(f"{c}_sum") / F.col(f"{c}_n"), 2)


def summarize(aggregates: DataFrame, names: DataFrame, votes: str = "counted",
              with_review_count: bool = False) -> DataFrame:
    """Summary rows per (business_id, name) from review aggregates.

    A business row present n times multiplies its reviews n times, which
    leaves means unchanged and multiplies totals by n.  ``votes="counted"``
    adds the non-null counts of the three vote columns (the established
    definition); ``votes="summed"`` adds their values, nulls as 0.

    Both sides have a row per business and are dealt by it; neither is sent
    whole to every executor.
    """
    j = aggregates.join(names.hint("merge"), "business_id")
    if votes == "counted":
        total = (F.col("cool_n") + F.col("funny_n") + F.col("useful_n")) * F.col("copies")
    elif votes == "summed":
        total = F.col("votes_sum") * F.col("copies")
    else:
        raise ValueError("votes must be 'counted' or 'summed'")
    cols = [F.col("business_id"), F.col("name")]
    cols += [_mean(c).alias(f"{c}_avg") for c in MEAN_COLUMNS]
    cols.append(total.alias("total_votes"))
    if with_review_count:
        cols.append((F.col("rows") * F.col("copies")).alias("review_count"))
    return j.select(*cols)


def narrow_summary(wide: DataFrame) -> DataFrame:
    """Stored types of the review summary: 32-bit float means, 32-bit int total."""
    return wide.select(
        "business_id", "name",
        *[F.col(f"{c}_avg").cast("float").alias(f"{c}_avg") for c in MEAN_COLUMNS],
        F.col("total_votes").cast("int").alias("total_votes"),
    )


def review_summary_wide(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review summary with computed (double, bigint) types, before narrowing."""
    return summarize(review_aggregates(reviews), business_names(business))


def review_summary(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean stars and votes per (business_id, name); total_votes counts votes."""
    return narrow_summary(review_summary_wide(business, reviews))


def review_summary_corrected(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """As :func:`review_summary`, but total_votes sums the votes (nulls as 0)."""
    return narrow_summary(summarize(review_aggregates(reviews), business_names(business), votes="summed"))


def review_summary_deduplicated(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summary over current reviews and distinct business records, with review counts."""
    s = summarize(
        review_aggregates(current_reviews(reviews, ["business_id", "stars", "funny", "cool", "useful"])),
        business_names(business, distinct_rows=True),
        votes="summed",
        with_review_count=True,
    )
    return s.select(
        "business_id", "name", "stars_avg", "funny_avg", "cool_avg", "useful_avg",
        F.col("total_votes").cast("long").alias("total_votes"), F.col("review_count").cast("long"),
    )


# Spark rounds the decimal form of a double half up; for whole-number inputs
# the same result is ((200 * sum + n) // (2 * n)) / 100 in exact integers.
def _round_mean_sql(c: str) -> str:
    return (f"CASE WHEN count({c}) > 0 THEN ((200 * sum({c})::HUGEINT + count({c})) // (2 * count({c}))) / 1e2 END")


_REVIEW_SUMMARY_SELECT = ", ".join(f"{_round_mean_sql(c)}::FLOAT AS {c}_avg" for c in MEAN_COLUMNS)

REVIEW_BUSINESS_JOIN_SQL = """
SELECT b.business_id, b.name, r.stars, r.funny, r.cool, r.useful
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
"""

REVIEW_SUMMARY_SQL = f"""
SELECT business_id, name, {_REVIEW_SUMMARY_SELECT},
       (count(cool) + count(funny) + count(useful))::INTEGER AS total_votes
FROM ({REVIEW_BUSINESS_JOIN_SQL}) GROUP BY business_id, name
"""

REVIEW_SUMMARY_CORRECTED_SQL = f"""
SELECT business_id, name, {_REVIEW_SUMMARY_SELECT},
       sum(coalesce(funny, 0) + coalesce(cool, 0) + coalesce(useful, 0))::INTEGER AS total_votes
FROM ({REVIEW_BUSINESS_JOIN_SQL}) GROUP BY business_id, name
"""

CURRENT_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY date DESC NULLS LAST,
     stars DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
     user_id DESC NULLS LAST, business_id DESC NULLS LAST, text DESC NULLS LAST) AS v
  FROM reviews WHERE review_id IS NOT NULL) WHERE v = 1
"""

REVIEW_SUMMARY_DEDUPLICATED_SQL = f"""
SELECT b.business_id, b.name, {_REVIEW_SUMMARY_SELECT},
       sum(coalesce(funny, 0) + coalesce(cool, 0) + coalesce(useful, 0))::BIGINT AS total_votes,
       count(*)::BIGINT AS review_count
FROM ({CURRENT_REVIEWS_SQL}) r
JOIN (SELECT DISTINCT business_id, name FROM businesses) b ON r.business_id = b.business_id
GROUP BY b.business_id, b.name
"""

PREVIEW_REVIEW_SUMMARY_SQL = f"""
SELECT * FROM ({REVIEW_SUMMARY_SQL}) ORDER BY business_id, name NULLS FIRST LIMIT 10
"""

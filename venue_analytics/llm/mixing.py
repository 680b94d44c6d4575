"""Mix document sources to target weights with Pareto order sampling.

Every source gets a target number of words.  Each document first takes the
whole copies it is certain of; the remaining words of a source are filled by
an order sample: a document ranks by its random odds divided by its odds of
inclusion, and the lowest ranks are taken until the target is met.

The ranks of one source are cut by range over many tasks, so that a source
holding most of the rows costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.session import materialize

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_ratio: float,
                   max_repeats: float) -> DataFrame:
    """Target words of each source, from one row ``(source, source_size)`` per source.

    Sources take the weights in turn, by code point with null last, and share
    ``budget_ratio`` times all words in proportion.  No target exceeds
    ``max_repeats`` times its source; what is above goes to the others by
    weight until none is above.  The windows run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int") + 1))
    most = F.lit(float(max_repeats)) * F.col("source_size")
    # The source that its cap binds first comes first; it is capped if the level
    # reached by all from it on, with those before it capped, is above its cap.
    by_cap = Window.orderBy(most / F.col("weight"), "turn")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    budget = F.lit(float(budget_ratio)) * F.sum("source_size").over(everything)
    levels = weighted.select(
        "*", most.alias("most"), budget.alias("budget"),
        F.coalesce(F.sum(most).over(before), F.lit(0.0)).alias("spent"),
        F.sum("weight").over(onward).alias("open_weight"),
    ).withColumn("capped", F.col("most") <= F.col("weight") * (F.col("budget") - F.col("spent")) / F.col("open_weight"))
    spent = F.coalesce(F.sum(F.when(F.col("capped"), F.col("most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("most")).otherwise(
        F.col("weight") * (F.col("budget") - spent) / open_weight)
    return levels.select("source", "source_size", target.alias("target"))


def _ranked(docs: DataFrame, plan: DataFrame, id_col: str, text_col: str, source_col: str,
            weight_col: str | None, max_repeats: int, seed: int) -> DataFrame:
    """Documents with their source's plan, certain copies and rank in the order sample."""
    odd = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    pull = F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0)), F.lit(0.0)) if weight_col else F.lit(1.0)
    expected = F.least(F.lit(float(max_repeats)), F.coalesce(
        F.try_divide(pull * F.col("mix_plan.target"), F.col("mix_plan.pulled_size")), F.lit(0.0)))
    sure = F.floor("mix_expected").cast("long")
    share = F.col("mix_expected") - F.col("mix_sure")
    rank = F.when(F.col("mix_sure") >= max_repeats, F.lit(float("inf"))).when(
        share <= 0, F.lit(1e300) * F.col("mix_odd")).otherwise(
        F.col("mix_odd") / (1 - F.col("mix_odd")) * (1 - share) / share)
    measured = docs.withColumn("mix_size", word_count(F.col(text_col))).withColumn("mix_odd", odd)
    planned = measured.join(plan.select(F.struct("*").alias("mix_plan")),
                            F.col(source_col).eqNullSafe(F.col("mix_plan.source")), "left")
    return (planned.withColumn("mix_expected", expected).withColumn("mix_sure", sure)
            .withColumn("mix_rank", rank))


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (3.0, 1.0, 2.0), budget_ratio: float = 1.5,
                max_repeats: int = 2, seed: int = 0, weight_col: str | None = None,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add to each document how often the mix takes it.

    Added columns: ``mix_size`` (words), ``mix_source_size``, ``mix_target``
    (words wanted from its source) and ``mix_copies`` (0 to ``max_repeats``).
    ``weight_col`` names relative odds of inclusion within a source; without
    it documents of a source are alike.

    A null text has no words and a null source is a source of its own.
    Identical rows share one random number and are taken together.  Reruns
    agree, as the random numbers come from a hash of id and text.  Other
    columns pass through; input columns named ``mix_*`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop(*[c for c in docs.columns if c.lower().startswith("mix_")])
    size = word_count(F.col(text_col))
    pull = F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0)), F.lit(0.0)) if weight_col else F.lit(1.0)
    sizes = materialize(docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(size).alias("source_size"), F.sum(size * pull).alias("pulled_size")), "mix-sizes")
    plan = materialize(source_targets(sizes.drop("pulled_size"), weights, budget_ratio, max_repeats).alias("t").join(
        sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "s.pulled_size"), "mix-plan")

    # Running words by rank: within a range of ranks by window, across ranges by one sum each.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = _ranked(docs, plan, id_col, text_col, source_col, weight_col, max_repeats, seed).select(
        F.col("mix_plan.source").alias("source"), F.col("mix_plan.target").alias("target"),
        F.col("mix_rank").alias("rank"), F.col("mix_size").alias("size"), F.col("mix_sure").alias("sure"))
    ranges = materialize(ranked.repartitionByRange(parts, "source", "rank").withColumn(
        "part", F.spark_partition_id()), "mix-ranks")
    sums = ranges.groupBy("source", "part").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("sure")).alias("sure_words"),
        F.sum(F.when(F.col("sure") < max_repeats, F.col("size")).otherwise(0)).alias("words"))
    of_source = Window.partitionBy("source")
    upto = of_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut_part = sums.select(
        "source", "part", "words", F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("before"),
        (F.col("target") - F.sum("sure_words").over(of_source)).alias("rest"),
    ).where("before < rest").groupBy("source").agg(
        F.max_by(F.struct("part", "before", "rest"), "part").alias("cut")).select("source", "cut.*")
    running = F.sum("size").over(Window.partitionBy("source", "part").orderBy("rank"))
    inside = ranges.where(F.col("sure") < max_repeats).alias("r").join(
        materialize(cut_part, "mix-cuts").alias("c"),
        F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.part") == F.col("c.part"))
    ).select("r.source", "r.part", "rank", "size", "before", "rest").withColumn("running", running)
    # The document at the edge is taken if that brings the sum nearer to the target.
    last = inside.groupBy("source").agg(
        F.max(F.when(F.col("before") + F.col("running") - F.col("size") / 2 <= F.col("rest"), F.col("rank"))).alias("last"),
        F.min("rank").alias("first"))
    cuts = plan.alias("p").join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left").select(
        "p.*", F.col("l.last").alias("last_rank"), F.col("l.first").alias("first_rank"))
    extra = F.when(F.col("mix_sure") >= max_repeats, 0).when(
        F.col("mix_rank") <= F.col("mix_plan.last_rank"), 1).when(
        F.col("mix_plan.last_rank").isNull() & (F.col("mix_rank") < F.col("mix_plan.first_rank")), 1).otherwise(0)
    chosen = _ranked(docs, materialize(cuts, "mix-plan"), id_col, text_col, source_col, weight_col, max_repeats, seed)
    return chosen.select(
        *[F.col(f"`{c}`") for c in docs.columns], "mix_size", F.col("mix_plan.source_size").alias("mix_source_size"),
        F.col("mix_plan.target").alias("mix_target"), (F.col("mix_sure") + extra).alias("mix_copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))

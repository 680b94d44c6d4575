"""Find benchmark questions in a corpus, also when their numbers and names were changed.

Texts are brought to templates: numbers, capitalised names and units after a
number become typed placeholders.  Windows of five template words of the
benchmark are hash-joined with those of all documents; names also match as they
are spelled, in any case.  A document that holds enough of an item's windows is
a match if the changed values are consistent in one occurrence of the item:
each value of the item stands for one value there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.session import materialize

WINDOW = 5
NAME, NUMBER, UNIT = "\ue001", "\ue002", "\ue003"
#: Words that are units when they follow a number.
UNITS = ("kg", "g", "mg", "lb", "lbs", "oz", "km", "m", "cm", "mm", "mi", "ft", "kmh", "mph", "l", "ml",
         "s", "sec", "min", "h", "hr", "hours", "hour", "minutes", "minute", "seconds", "second", "days", "day",
         "weeks", "week", "months", "month", "years", "year", "miles", "mile", "meters", "metres", "feet",
         "inches", "dollars", "euros", "pounds", "cents", "percent", "usd", "eur", "gbp")
#: Words that are no names when a sentence starts with them, in English, German, French and Spanish.
PLAIN_WORDS = tuple((
    "a an the this that these those there here it he she they we you his her its their my our your each every all some "
    "both one no not what which who whom whose when where why how if then than and or but so as at by for from in into "
    "of on to with after before during while since until is are was were do does did has have had can could would should "
    "der die das den dem des ein eine einen einem einer er sie es wir ihr ich wer was wann wo warum wie wenn dann und "
    "oder aber im am zu zum zur von vom mit nach vor bei auf aus ist sind war hat haben "
    "le la les un une des du de il elle ils elles nous vous je ce cette ces qui que quel quelle quels quelles quand "
    "comment pourquoi combien si et ou mais dans sur avec pour par est sont "
    "el los las una unos unas ella ellos ellas qué quién cuál cuáles cuándo dónde cómo cuánto cuántos cuánta cuántas "
    "por para con en y o pero es son").split())
#: Up to so many benchmark windows (about 24 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_WINDOWS = 2_000_000


def _plain(text: Column) -> Column:
    """Text with numbers as one token each, apart from letters that follow them (5kg)."""
    for sign, plain in ((NAME, " "), (NUMBER, " "), (UNIT, " "), ("İ", "I")):
        text = F.replace(text, F.lit(sign), F.lit(plain))
    return F.regexp_replace(F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", ""), r"(?<=\p{N})(?=\p{L})", " ")


def marked_words(text: Column) -> Column:
    """Lower-case words of a text; names, numbers and units have their placeholder in front."""
    named = F.regexp_replace(_plain(text), r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}+(?![\p{L}\p{N}])", NAME + "$0")
    numbered = F.regexp_replace(named, r"\p{N}(?<![\p{L}\p{N}].)\p{N}*(?![\p{L}\p{N}])", NUMBER + "$0")
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    marked = F.regexp_replace(
        numbered, "(" + NUMBER + r"\p{N}+[ -]?)((?i:" + units + r")(?![\p{L}\p{N}]))", "$1" + UNIT + "$2")
    split = F.split(F.lower(marked), r"[^\p{L}\p{N}" + NAME + NUMBER + UNIT + "]+")
    plain_words = [NAME + word for word in PLAIN_WORDS]
    return F.transform(F.filter(split, lambda w: w != ""), lambda w: F.when(w.isin(plain_words), _value(w)).otherwise(w))


def _value(word: Column) -> Column:
    return F.ltrim(word, F.lit(NAME + NUMBER + UNIT))


def _read(rows: DataFrame, text_col: str) -> DataFrame:
    """Rows with the text's ``template``, its ``values``, and ``spelled``: the template with names as they are."""
    kind = lambda w: F.left(w, F.lit(1))
    return rows.withColumn("marked", marked_words(F.col(text_col))).withColumns({
        "template": F.transform("marked", lambda w: F.when(kind(w).isin(NAME, NUMBER, UNIT), kind(w)).otherwise(w)),
        "values": F.transform("marked", _value),
        "spelled": F.transform("marked", lambda w: F.when(kind(w).isin(NUMBER, UNIT), kind(w)).otherwise(F.ltrim(w, F.lit(NAME)))),
    }).drop("marked")


def _windows(read: DataFrame, *kept: str) -> DataFrame:
    """Windows of five words with their place ``at``, the hash of the template as ``part``, and ``window``, a hash to find it by.

    A window with names has two rows: it is found by its template and as it is
    spelled.  Places are exploded before windows are hashed, so that hashing
    runs as compiled code; ``kept`` columns stay.
    """
    last = F.size("template") - WINDOW
    places = read.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    hashed = lambda words: F.xxhash64(*[F.get(words, F.col("at") + k) for k in range(WINDOW)])
    both = places.select(*kept, "at", hashed("template").alias("part"), hashed("spelled").alias("as_spelled"))
    return both.withColumn("window", F.explode(F.when(
        F.col("part") == F.col("as_spelled"), F.array("part")).otherwise(F.array("part", "as_spelled")))).drop("as_spelled")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, min_share: float = 0.8,
                      min_consistency: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, one row per document text and item.

    Columns: ``doc_id``, ``text_hash`` (xxhash64 of the text, which tells rows
    with one id apart), ``item_id``, ``share`` (of the item's distinct template
    windows that the document holds, at least ``min_share``) and
    ``consistency`` (share of the item's changeable words whose value keeps its
    counterpart, at least ``min_consistency``; 1 without such words).  Where a
    document holds an item more than once, the most consistent occurrence counts.

    Null texts, and texts and items under five words, match nothing.  Repeated
    documents or items give one row for each pair of distinct ones.  Other
    columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text")).where(
        "item_text IS NOT NULL").distinct().withColumn("item_hash", F.xxhash64("item_text"))
    windows = materialize(_windows(_read(items, "item_text"), "item_id", "item_hash").drop("at").distinct(), "benchmark-windows")
    needed = windows.groupBy("item_id", "item_hash").agg(F.countDistinct("part").alias("needed"))
    small = windows.count() <= BROADCAST_WINDOWS
    held = F.broadcast(windows) if small else windows

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text")).where("doc_text IS NOT NULL")
    found = _windows(_read(texts.withColumn("text_hash", F.xxhash64("doc_text")), "doc_text"), "doc_id", "text_hash").drop("at", "part")
    pairs = found.join(held, "window").groupBy("doc_id", "text_hash", "item_id", "item_hash").agg(
        F.countDistinct("part").alias("found")).join(needed, ["item_id", "item_hash"]).withColumn(
        "share", F.col("found") / F.col("needed")).where(F.col("share") >= min_share)
    pairs = materialize(pairs.select("doc_id", "text_hash", "item_id", "item_hash", "needed", "share"), "benchmark-pairs")
    return _consistent(pairs, texts, items, min_share, min_consistency)


def _consistent(pairs: DataFrame, texts: DataFrame, items: DataFrame, least_share: float, least: float) -> DataFrame:
    """Pairs with an occurrence whose placeholders stand for the same values throughout.

    Only pairs of templates with placeholders are read again.  Windows of one
    occurrence lie about equally far behind their places in the item, so they
    are grouped by that distance, in overlapping bands as wide as the item: a
    few words more or less in between do not part them, and the next occurrence
    is farther away.  All windows of the document are one more group, for items
    with long insertions.  In a group each window of the item counts once, at the
    distance that most windows share.  The counterpart of an item's value is the
    one it meets most often, and consistency is the share of meetings with it.
    """
    slots = _read(items, "item_text").where(F.exists("template", lambda w: w.isin(NAME, NUMBER, UNIT)))
    of_items = _windows(slots, "item_id", "item_hash", "template", "values").select(
        "item_id", "item_hash", "part", "window", "at", F.size("template").alias("length"),
        F.slice("template", F.col("at") + 1, WINDOW).alias("kinds"), F.slice("values", F.col("at") + 1, WINDOW).alias("values"))
    item_keys = lambda a, b: F.col(f"{a}.item_id").eqNullSafe(F.col(f"{b}.item_id")) & (
        F.col(f"{a}.item_hash") == F.col(f"{b}.item_hash"))
    doc_keys = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (
        F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
    wanted = pairs.alias("p").join(of_items.alias("i"), item_keys("p", "i")).select("p.doc_id", "p.text_hash", "p.needed", "i.*")
    again = texts.withColumn("text_hash", F.xxhash64("doc_text")).alias("t").join(
        pairs.select("doc_id", "text_hash").distinct().alias("w"), doc_keys("t", "w"), "left_semi").dropDuplicates(
        ["doc_id", "text_hash"])
    of_docs = _windows(_read(again, "doc_text"), "doc_id", "text_hash", "values").select(
        "doc_id", "text_hash", "window", F.col("at").alias("doc_at"),
        F.slice("values", F.col("at") + 1, WINDOW).alias("doc_values"))

    keys = ["doc_id", "text_hash", "item_id", "item_hash"]
    distance, half = F.col("doc_at") - F.col("at"), F.ceil(F.col("length") / 2)
    band = F.floor(F.col("distance") / half)
    held = wanted.alias("i").join(of_docs.alias("d"), doc_keys("i", "d") & (F.col("i.window") == F.col("d.window"))).select(
        "i.*", "doc_values", distance.alias("distance")).withColumn(
        "alike", F.count("*").over(Window.partitionBy(*keys, "distance")))
    once = held.withColumn("band", F.explode(F.array(band, band - 1, F.lit(None)))).groupBy(
        *keys, "needed", "band", "part", "at").agg(F.max_by(
            F.arrays_zip("kinds", "values", "doc_values"), F.struct("alike", -F.col("distance"))).alias("slots"))
    occurrences = once.groupBy(*keys, "needed", "band").agg(
        F.size(F.collect_set("part")).alias("found"), F.flatten(F.collect_list("slots")).alias("slots")).where(
        F.col("found") / F.col("needed") >= least_share)
    met = occurrences.select(*keys, "band", F.explode("slots").alias("s")).where(
        F.col("s.kinds").isin(NAME, NUMBER, UNIT)).groupBy(*keys, "band", "s.kinds", "s.values", "s.doc_values").count()
    kept = met.groupBy(*keys, "band", "kinds", "values").agg(F.max("count").alias("most"), F.sum("count").alias("all")).groupBy(
        *keys, "band").agg((F.sum("most") / F.sum("all")).alias("consistency")).groupBy(*keys).agg(
        F.max("consistency").alias("consistency"))
    return pairs.alias("p").join(kept.alias("k"), doc_keys("p", "k") & item_keys("p", "k"), "left").select(
        "p.doc_id", "p.text_hash", "p.item_id", "p.share",
        F.coalesce("k.consistency", F.lit(1.0)).alias("consistency")).where(F.col("consistency") >= least).distinct()


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))

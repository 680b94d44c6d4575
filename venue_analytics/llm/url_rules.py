"""Judge urls by allow and block rules with a sort-merge range join.

Hosts are written with their labels reversed (``com.example.www.``), which
makes a host and all its subdomains one interval of the sorted keys.  A sweep
over the sorted keys of rules and urls keeps the stack of rules whose
intervals are open; a url takes the longest rule on its stack whose path
starts its own.

The sweep runs range by range: each range of sorted keys is swept alone, and
starts with the stack that the ranges before it left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venue_analytics.session import materialize

#: Example policy: (host, path, verdict).
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: subdomains sort right after their domain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """The sorted points at which the stack of open rules changes, with the stack from there on."""
    hosts = rules.where("host != ''").groupBy(host_key(F.col("host")).alias("key")).agg(
        F.collect_set(F.struct("path", F.concat("host", "path").alias("rule"), "verdict")).alias("own"))
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.")
    above = hosts.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("open_key"))
    open_rules = above.join(hosts.select(F.col("key").alias("open_key"), "own"), "open_key").groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("opened"),
        F.flatten(F.collect_list(F.when(F.col("open_key") != F.col("key"), F.col("own")))).alias("closed"))
    # "/" is the character after ".": the first key past the interval.
    return open_rules.select(F.explode(F.array(
        F.struct(F.col("key"), F.col("opened").alias("stack")),
        F.struct(F.expr("concat(left(key, length(key) - 1), '/')").alias("key"), F.col("closed").alias("stack")),
    )).alias("b")).select("b.*")


def judge_urls(urls: DataFrame, rules: DataFrame, *, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the url's path starts with the rule's path; the longest
    (host and path together) wins, and of equally long ones the last by code
    point.  Without a fitting rule ``rule`` is null and the verdict is
    ``default``, as for a null url or one without ``://``.  Repeated rows stay;
    input columns named like an added one are replaced.
    """
    spark = urls.sparkSession
    added = {"host", "path", "rule", "verdict"}
    row = urls.drop(*[c for c in urls.columns if c.lower() in added and c != url_col])
    points = row.select(F.struct(*[F.col(f"`{c}`") for c in row.columns]).alias("row"),
                        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    points = points.withColumn("key", host_key(F.col("host"))).withColumn("spread", F.xxhash64("row"))
    marks = _boundaries(rules.select("host", "path", "verdict"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A boundary sorts before the urls of its key; urls of one host spread over ranges by their hash.
    ranges = materialize(points.unionByName(marks, allowMissingColumns=True).repartitionByRange(
        parts, F.col("key"), F.col("row").isNotNull(), F.col("spread")).withColumn(
        "part", F.spark_partition_id()), "url-ranges")
    left_open = ranges.where("row IS NULL").groupBy("part").agg(F.max_by("stack", "key").alias("last"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("part").distinct().join(left_open, "part", "left").select(
        "part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = ranges.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("row IS NOT NULL")
    fitting = F.filter(F.coalesce("stack", "carried"), lambda r: F.col("path").startswith(r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(r["rule"]).alias("length"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return swept.join(carried, "part").withColumn("best", best).select(
        "row.*", *[c for c in ("host", "path")], F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the default policy lets each crawled page's url into the corpus."""
    urls = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    values = ", ".join(f"('{h}', '{p}', '{v}')" for h, p, v in DEFAULT_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return judge_urls(urls, rules).select("page_id", "host", "path", "rule", "verdict")

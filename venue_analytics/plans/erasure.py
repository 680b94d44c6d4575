"""Remove accounts that asked to be forgotten; what they wrote stays, without its author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.lists import stripped_pieces


def without_friends(users: DataFrame, erased: DataFrame) -> DataFrame:
    """Take the ids of ``erased`` out of all friend lists; lists that hold none of them stay exactly as they are.

    Only the ids found are brought back to their users, not whole lists.
    """
    found = users.select("user_id", F.explode(stripped_pieces(F.col("friends"))).alias("friend_id")).join(
        erased.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")
    gone = found.groupBy("user_id").agg(F.collect_set("friend_id").alias("_gone"))
    pieces = stripped_pieces(F.col("friends"))
    left = F.filter(pieces, lambda p: ~F.array_contains("_gone", p))
    friends = F.when(F.col("_gone").isNull() | (F.size(left) == F.size(pieces)), F.col("friends")).when(
        F.size(left) == 0, "None").otherwise(F.array_join(left, ", "))
    return users.join(gone, "user_id", "left").select(*[friends.alias(c) if c == "friends" else c for c in users.columns])


def erase_accounts(spark: SparkSession, tables: dict[str, DataFrame], erased: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write ``reviewers``, ``reviews`` and ``location_requests`` without the accounts in ``erased`` (``user_id``).

    Their rows leave reviewers and requests, their ids all friend lists, and
    their reviews lose the author.  Everything else stays unchanged.  Returns
    the written tables by name.
    """
    ids = erased.where("user_id IS NOT NULL").select("user_id").distinct()
    marked = tables["reviews"].join(ids.withColumn("_erased", F.lit(True)), "user_id", "left")
    author = F.when(F.col("_erased").isNull(), F.col("user_id")).alias("user_id")
    cleaned = {
        "reviewers": without_friends(tables["reviewers"].join(ids, "user_id", "left_anti").select(*tables["reviewers"].columns), ids),
        "reviews": marked.select(*[author if c == "user_id" else c for c in tables["reviews"].columns]),
        "location_requests": tables["location_requests"].join(ids, "user_id", "left_anti").select(*tables["location_requests"].columns),
    }
    for name, df in cleaned.items():
        df.write.parquet(f"{out_dir}/{name}.parquet")
    return {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}.parquet") for name, df in cleaned.items()}

"""Turn raw documents into token files for language-model training.

Five stages run one after another, each on all documents that the one before
it kept: drop texts in no known language, keep one of each group of near
copies, drop documents that hold benchmark questions, mix the sources to their
target weights, and encode what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.llm.jaccard_join import similar_documents
from venue_analytics.llm.language_id import language_of, learn_languages
from venue_analytics.llm.mixing import mix_sources
from venue_analytics.llm.template_match import benchmark_matches
from venue_analytics.llm.token_files import read_tokenizer, token_index, write_token_files
from venue_analytics.session import materialize, new_run_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows beside the id and text hash that stage results name them by; no other column can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       F.xxhash64("text").alias("text_hash"))


def _same_document(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text one language explains clearly better than the others.

    Languages are learned from the rows that name theirs.  Texts that are null
    or have no letter go; if no row names a language, all go.
    """
    return docs.where(language_of(F.col("text"), learn_languages(docs))["accepted"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id (null last), then text hash.

    Of identical rows one stays.  Texts without words are no copies and stay.
    """
    copies = similar_documents(docs).where("group_key IS NOT NULL AND links > 0").groupBy(
        "group_key", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    copies = materialize(copies, "copies")
    first = copies.groupBy("group_key").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    marks = materialize(copies.join(first, "group_key").select(
        "doc_id", "text_hash", "rows", (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
            F.col("text_hash") == F.col("first.text_hash"))).alias("stays")).where("NOT stays OR rows > 1"), "copies-marked")
    rows = _keyed(docs)
    repeated = marks.where("stays")
    single = rows.join(marks, _same_document(rows, marks), "left_anti")
    one_of_repeated = rows.join(repeated, _same_document(rows, repeated), "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return single.unionByName(one_of_repeated).select("row.*")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table, also not with other numbers or names."""
    found = materialize(benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(
        "doc_id", "text_hash").distinct(), "benchmark-documents")
    rows = _keyed(docs)
    return rows.join(found, _same_document(rows, found), "left_anti").select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text", "source")
    copies = F.explode(F.array_repeat(F.lit(True), F.col("mix_copies").cast("int")))
    return mix_sources(rows).select("row", copies).select("row.*")


def encode_to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with its language and source and its place in the stream of all ids."""
    path = new_run_dir(spark, "corpus")
    write_token_files(docs, path, tokenizer_json=read_tokenizer(), metadata=["lang", "source"])
    return token_index(spark, path, "tokens")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("benchmark items", drop_benchmark_items),
    ("source mix", mix_to_targets),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table; each one's result is written and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

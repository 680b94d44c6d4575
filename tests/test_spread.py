"""Steps that turn few rows into many are dealt over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from venue_analytics.operators import recommend, text
from venue_analytics.schemas import REVIEWS
from venue_analytics.sources import tables as sources


def tasks(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_reviews_are_split_into_words_in_many_tasks(spark):
    columns = {"review_id": "concat('r', id)", "business_id": "concat('b', id % 3)", "text": "'Good good soup'", "date": "TIMESTAMP_NTZ '2020-01-01 00:00:00'"}
    reviews = spark.range(60).selectExpr(*[f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in REVIEWS])
    split = text.business_words(reviews)
    assert split.count() == 120 and tasks(split) > 1


def test_texts_that_share_a_passage_are_no_candidates(spark):
    # Made-up texts: 60 words that all share and 60 of their own, so two of them have a Jaccard similarity near 0.3.
    words = "concat_ws(' ', transform(sequence(1, 60), k -> concat('shared', k)), transform(sequence(1, 60), k -> concat('own', id, 'x', k)))"
    columns = {"review_id": "concat('r', id)", "text": f"if(id < 400, {words}, concat({words.replace('id', '399')}, ' more'))",
               "date": "TIMESTAMP_NTZ '2020-01-01 00:00:00'"}
    reviews = spark.range(401).selectExpr(*[f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in REVIEWS])
    texts = text.signed_texts(reviews)
    keys = texts.select("class", F.explode("keys").alias("key"))
    meeting = keys.join(keys.withColumnRenamed("class", "other"), "key").where("class < other").select("class", "other").distinct().count()
    candidates = text.candidate_classes(texts, 0.8, 100).count()
    assert meeting > 1000 and 1 <= candidates < meeting / 10
    assert [(row.review_id_a, row.review_id_b) for row in text.near_duplicate_pairs(reviews).collect()] == [("r399", "r400")]


def test_pairs_of_a_cell_are_written_with_few_businesses_in_a_task(spark, sf0001):
    pairs = recommend.same_cell_pairs(sources.location_requests(spark, sf0001), sources.businesses(spark, sf0001))
    held = pairs.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("business_id").alias("n")).agg(F.sum("n"), F.count("n")).first()
    assert held[1] > 1 and held[0] <= 2 * pairs.select("business_id").distinct().count()

"""Saved questions: SQL texts that analysts keep and run over the published tables."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from venue_analytics.session import new_run_dir
from venue_analytics.sources.tables import register_views


def answer_questions(spark: SparkSession, tables: dict[str, DataFrame], questions: dict[str, str]) -> DataFrame:
    """Run each question's text over ``tables``, known by their names; each asks for one whole number.

    One row per question: ``question``, ``answer`` and ``succeeded``.  A text
    that can't run, or returns anything but one number, has no answer, and the
    others run all the same.

    The tables are written once for all questions.  Their names hold in a
    session of their own, so they hide no view of the caller.
    """
    own = spark.newSession()
    for name, df in tables.items():
        path = new_run_dir(spark, name)
        df.write.parquet(path)
        register_views(own, **{name: own.read.schema(df.schema).parquet(path)})
    rows = []
    for name, text in questions.items():
        try:
            (answer,), = own.sql(text).limit(2).collect()
            rows.append((name, None if answer is None else int(answer), True))
        except (PySparkException, ValueError, TypeError):
            rows.append((name, None, False))
    return spark.createDataFrame(rows, "question string, answer long, succeeded boolean")

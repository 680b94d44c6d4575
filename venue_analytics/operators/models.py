"""Learned models: star rating from review text, and user/business rating biases.

Both train with distributed Spark jobs (MLlib's Naive Bayes or logistic
regression over hashed term counts; grouped aggregations for the bias
model), so neither pulls training data to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.operators.reviews import current_reviews

SPLIT_DATE = "2019-07-01"


def _split(reviews: DataFrame, split_date: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    cur = current_reviews(reviews, columns)
    cutoff = F.lit(split_date).cast("timestamp_ntz")
    return cur.where(F.col("date") < cutoff), cur.where(F.col("date") >= cutoff)


def star_classifier(method: str = "naive_bayes", num_features: int = 1 << 18) -> Pipeline:
    """Text -> star pipeline over letter tokens and hashed term counts.

    ``naive_bayes`` (complement Naive Bayes) trains in a single aggregation
    pass over the data, which is what makes it affordable on the full
    review history; ``logistic`` (multinomial regression on TF-IDF) is more
    accurate but makes one distributed pass per optimizer iteration.
    """
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
    ]
    if method == "naive_bayes":
        stages.append(NaiveBayes(featuresCol="tf", labelCol="label", modelType="complement", smoothing=1.0))
    elif method == "logistic":
        stages += [
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                               regParam=0.01, elasticNetParam=0.0, maxIter=60),
        ]
    else:
        raise ValueError("method must be 'naive_bayes' or 'logistic'")
    return Pipeline(stages=stages)


def review_star_predictions(reviews: DataFrame, split_date: str = SPLIT_DATE,
                            method: str = "naive_bayes") -> DataFrame:
    """Predicted stars (1 to 5) for current reviews dated on or after the split.

    Trained on earlier current reviews with stars and text; only text is
    used as input.
    """
    train, test = _split(reviews, split_date, ["stars", "text", "date"])
    train = train.where(F.col("stars").isNotNull() & F.col("text").isNotNull()).select(
        "text", (F.col("stars").cast("int") - 1).cast("double").alias("label")
    )
    test = test.where(F.col("text").isNotNull()).select("review_id", "text")
    model = star_classifier(method).fit(train)
    return model.transform(test).select(
        "review_id", (F.col("prediction").cast("int") + 1).alias("predicted_stars")
    )


def rating_biases(train: DataFrame, reg_user: float = 5.0, reg_item: float = 5.0,
                  rounds: int = 3) -> tuple[float, DataFrame, DataFrame]:
    """Global mean plus regularized user and business offsets, fitted alternately.

    Each round is two grouped aggregations: business offsets given user
    offsets, then user offsets given business offsets (shrunk toward zero
    by the ``reg`` pseudo-counts).
    """
    mu = train.agg(F.avg("stars")).first()[0]
    users = train.select("user_id").distinct().withColumn("bu", F.lit(0.0))
    items = None
    for _ in range(rounds):
        t = train.join(users, "user_id")
        items = t.groupBy("business_id").agg(
            (F.sum(F.col("stars") - F.lit(mu) - F.col("bu")) / (F.count(F.lit(1)) + F.lit(reg_item))).alias("bi")
        )
        t = train.join(items, "business_id")
        users = t.groupBy("user_id").agg(
            (F.sum(F.col("stars") - F.lit(mu) - F.col("bi")) / (F.count(F.lit(1)) + F.lit(reg_user))).alias("bu")
        )
    return mu, users, items


def user_business_rating_predictions(reviews: DataFrame, split_date: str = SPLIT_DATE) -> DataFrame:
    """Predicted stars for later reviews between users and businesses seen in training."""
    train, test = _split(reviews, split_date, ["user_id", "business_id", "stars", "date"])
    train = train.where(F.col("user_id").isNotNull() & F.col("stars").isNotNull()).select(
        "user_id", "business_id", "stars"
    )
    mu, users, items = rating_biases(train)
    return (
        test.select("review_id", "user_id", "business_id")
        .join(users, "user_id")
        .join(items, "business_id")
        .select(
            "review_id", "user_id", "business_id",
            F.least(F.greatest(F.lit(mu) + F.col("bu") + F.col("bi"), F.lit(1.0)), F.lit(5.0)).alias("predicted_stars"),
        )
    )

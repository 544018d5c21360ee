"""Sentiment models trained on review star ratings, without a sentiment lexicon.

Texts are encoded as hashed binary unigram and bigram features. Bigrams distinguish "wasn't bad"
from "bad", and feature hashing keeps the model size independent of the vocabulary.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    unwrap_udt,
)

from reviewlake.functions.dates import leading_day
from reviewlake.functions.numbers import (
    NEUTRAL_STARS,
    clamp_stars,
    is_positive,
    valid_stars,
)
from reviewlake.functions.text import words
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_reviews
from reviewlake.learning import DEFAULT_CUTOFF
from reviewlake.scratch import store

N_FEATURES = 2**16

# Training caches 12 bytes per term in a partition and rereads them on every iteration.
TERMS_PER_TASK = 4_000_000

# Standardisation is disabled because it would leave rare n-grams effectively unregularised.
_TRAINING_PARAMS = {"maxIter": 10, "regParam": 1e-4, "standardization": False}


def with_features(texts: DataFrame) -> DataFrame:
    """Add L2-normalised ``features``, so short tips are comparable with long reviews."""
    tokenised = texts.withColumn("_words", words("text"))
    with_bigrams = NGram(n=2, inputCol="_words", outputCol="_phrases").transform(
        tokenised
    )
    terms = with_bigrams.withColumn("_terms", concat("_words", "_phrases"))
    hasher = HashingTF(
        inputCol="_terms", outputCol="_seen", numFeatures=N_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="_seen", outputCol="features")
    return normalizer.transform(hasher.transform(terms)).select(
        *texts.columns, "features"
    )


def _fit(estimator: Estimator, train: DataFrame, label: Column) -> Model | None:
    """Return the fitted model, or None if there is no training data. Features are computed once."""
    examples = with_features(train).select(
        "features", label.cast("double").alias("label")
    )
    n_terms = size(unwrap_udt("features")["values"])
    indexed = examples.withColumns(
        {"n_terms": n_terms, "example": monotonically_increasing_id()}
    )
    with store(indexed) as stored:
        return (
            None
            if stored.isEmpty()
            else estimator.fit(_repartition_by_term_count(stored))
        )


def _repartition_by_term_count(examples: DataFrame) -> DataFrame:
    """Repartition to a multiple of the default parallelism, based on the total term count.

    File sizes greatly underestimate the training workload.
    """
    (n_terms,) = examples.agg(F.sum(greatest("n_terms", lit(1)))).first()
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_terms / TERMS_PER_TASK / parallelism)
    return examples.repartition(tasks_per_core * parallelism, "example").select(
        "features", "label"
    )


def classify_texts(train: DataFrame, texts: DataFrame) -> DataFrame:
    """Train on rows of ``text`` and valid ``stars``, then add ``p_positive`` to ``texts``."""
    model = _fit(LogisticRegression(**_TRAINING_PARAMS), train, is_positive())
    if model is None:
        return texts.withColumn("p_positive", lit(0.5))
    scored = model.transform(with_features(texts))
    return scored.select(
        *texts.columns, vector_to_array("probability")[1].alias("p_positive")
    )


def predict_text_ratings(train: DataFrame, texts: DataFrame) -> DataFrame:
    """Train on rows of ``text`` and valid ``stars``, then add ``predicted_stars`` to ``texts``."""
    model = _fit(
        LinearRegression(solver="l-bfgs", **_TRAINING_PARAMS), train, col("stars")
    )
    if model is None:
        return texts.withColumn("predicted_stars", lit(NEUTRAL_STARS))
    scored = model.transform(with_features(texts))
    return scored.select(
        *texts.columns, clamp_stars("prediction").alias("predicted_stars")
    )


def learn_review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a sentiment classifier on reviews before the cutoff and score later ones by text."""
    reviews = Catalog(spark, data_dir).reviews()
    is_train = leading_day("date") < lit(cutoff).cast("date")
    train = deduplicate_reviews(
        reviews.filter(is_train & valid_stars().isNotNull()), "text", "stars"
    )
    scored = classify_texts(
        train, deduplicate_reviews(reviews.filter(~is_train), "text")
    )
    predicted_positive = (col("p_positive") >= 0.5).alias("predicted_positive")
    return scored.select("review_id", "p_positive", predicted_positive)


def learn_tip_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean predicted stars of each business's tips, using a model trained on reviews."""
    catalog = Catalog(spark, data_dir)
    train = deduplicate_reviews(
        catalog.reviews(), "text", valid_stars().alias("stars")
    ).dropna()
    scored = predict_text_ratings(
        train, catalog.tips().select("business_id", "text").dropna()
    )
    return scored.groupBy("business_id").agg(
        count("*").alias("n_tips"), avg("predicted_stars").alias("avg_predicted_stars")
    )

"""Topic modelling of reviews and tips with latent Dirichlet allocation (LDA).

Individual texts are too short for topic inference, so all texts of a business form one document.
Every word is kept, weighted by how informative it is, and hashed into a fixed number of buckets.
This bounds document and model size regardless of corpus and vocabulary size.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    zip_with,
)

from reviewlake.functions.text import words
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_review_texts
from reviewlake.learning import lda
from reviewlake.operators.skew import fits_broadcast
from reviewlake.scratch import materialize
from reviewlake.session import create_local_dataframe

N_BUCKETS = 2**16
WORDS_PER_LABEL = 8

# Weight of an uninformative word. Informative words have weights of up to 1.
MIN_WEIGHT = 0.01

# Shrinkage halves the weight of a word that appears in this many businesses.
SHRINKAGE_BUSINESSES = 4

# LDA often collapses two themes into one topic. Fitting extra topics and then merging the most
# similar ones avoids this more cheaply than restarts.
FITTED_PER_TOPIC = 3

# Document-topic prior. It keeps topics from vanishing in early iterations, while they are still
# similar, and is subtracted from the final shares.
PRIOR_MASS = 1.0

_TRAINING_PARAMS = {"n_steps": 12, "document_prior": PRIOR_MASS, "topic_prior": 0.01}

# Target number of texts per word-count task. A business with more is split across tasks.
TEXTS_PER_TASK = 50_000


def compute_topic_mix(
    texts: DataFrame, n_topics: int, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Return ``(business_id, topic, top_words, share)`` for every business in ``texts``.

    Topics are numbered from 1 by descending size. Each business has one row per topic, with shares
    summing to 1. A business with no words gets the corpus-wide topic distribution. More buckets
    reduce hash collisions but slow down each training iteration.
    """
    counts = materialize(_count_words(texts))
    bucket = pmod(F.hash("word"), lit(n_buckets))
    weights = materialize(
        _compute_word_weights(counts.dropna(subset="word")).withColumn("bucket", bucket)
    )
    buckets = sorted(
        row.bucket for row in weights.select("bucket").distinct().collect()
    )
    if not buckets:
        topic_ids = explode(sequence(lit(1), lit(n_topics))).alias("topic")
        defaults = {"top_words": lit(""), "share": lit(1 / n_topics)}
        return (
            counts.select("business_id")
            .distinct()
            .select("*", topic_ids)
            .withColumns(defaults)
        )
    # Only non-empty buckets become features, so empty ones add no training time.
    features = create_local_dataframe(
        texts.sparkSession, list(enumerate(buckets)), "feature int, bucket int"
    )
    masses = _with_word_masses(
        counts, materialize(weights.join(broadcast(features), "bucket"))
    )
    documents = _build_business_documents(masses, n_buckets)
    k = FITTED_PER_TOPIC * n_topics
    topics = lda.fit(documents, (k, len(buckets)), **_TRAINING_PARAMS)
    groups = _merge_topics(topics, n_topics)

    def compute_share(group: list[int]) -> Column:
        mass = col("mass")
        smoothed = sum(col("shares")[topic] for topic in group)
        raw_mass = greatest(
            smoothed * (mass + k * PRIOR_MASS) - len(group) * PRIOR_MASS, lit(0)
        )
        return coalesce(raw_mass / mass, lit(float(topics[group].sum() / topics.sum())))

    inferred = lda.with_topic_shares(documents, topics, PRIOR_MASS)
    shares = materialize(
        inferred.select(
            "business_id", array(*map(compute_share, groups)).alias("shares")
        )
    )
    labels = _label_topics(
        masses, shares, np.array([topics[group].sum(axis=0) for group in groups])
    )

    def build_topic_struct(index: int, label: str) -> Column:
        return struct(
            lit(index + 1).alias("topic"),
            lit(label).alias("top_words"),
            col("shares")[index].alias("share"),
        )

    topic_structs = array(*(build_topic_struct(*topic) for topic in enumerate(labels)))
    return shares.select("business_id", inline(topic_structs))


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each word's ``count`` per business, and the business's total ``length`` in words.

    There are far fewer texts than words, so texts are repartitioned by business before exploding.
    Word counts are shuffled only for skewed businesses, where partial aggregation saves the most.
    """

    def aggregate_counts(df: DataFrame) -> DataFrame:
        word = explode_outer(words(when(col("business_id").isNotNull(), col("text"))))
        grouped = df.select("business_id", word.alias("word")).groupBy(
            "business_id", "word"
        )
        length = F.sum(when(col("word").isNotNull(), col("count")))
        return grouped.count().withColumn(
            "length", length.over(Window.partitionBy("business_id"))
        )

    sizes = materialize(texts.groupBy("business_id").count())
    (n_texts,) = sizes.agg(F.sum("count")).first()
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * math.ceil(
        (n_texts or 1) / TEXTS_PER_TASK / parallelism
    )
    hot_keys = sizes.filter(col("count") > TEXTS_PER_TASK).select(
        col("business_id").alias("_id")
    )
    unskewed, skewed = (
        texts.join(broadcast(hot_keys), col("business_id").eqNullSafe(col("_id")), how)
        for how in ("left_anti", "left_semi")
    )
    colocated = unskewed.repartition(n_partitions, "business_id").sortWithinPartitions(
        "business_id"
    )
    return aggregate_counts(colocated).union(aggregate_counts(skewed))


def _compute_word_weights(counts: DataFrame) -> DataFrame:
    """Compute each word's ``weight``, a measure of how well it distinguishes businesses.

    The weight is based on the word's dispersion: Pearson's chi-squared against a uniform rate over
    all text, divided by the number of businesses. Dispersion is near 1 for generic words that stop
    lists miss, like "really" or "Tuesday", and high for words concentrated in certain businesses.
    """
    term_freq = col("count") / col("length")
    word_stats = materialize(
        counts.groupBy("word").agg(
            F.sum("count").alias("total"),
            count("*").alias("spread"),
            F.sum(term_freq).alias("parts"),
            F.sum(term_freq * col("count")).alias("squares"),
        )
    )
    # Term frequencies sum to 1 per business, which gives the business count without another pass.
    n_words, n_businesses = word_stats.agg(
        F.sum("total"), F.round(F.sum("parts"))
    ).first()
    total, doc_freq = col("total"), col("spread")
    chi_squared = col("squares") * lit(n_words) / total - total
    burstiness = 1 - n_businesses / greatest(chi_squared, lit(n_businesses))
    shrinkage = (doc_freq - 1) / (doc_freq + SHRINKAGE_BUSINESSES - 2)
    is_stop_word = col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
    weight = greatest(when(~is_stop_word, burstiness**4 * shrinkage), lit(MIN_WEIGHT))
    return word_stats.select("word", weight.alias("weight"))


def _with_word_masses(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each word's ``feature`` index and ``mass``, its weighted log count in the business."""
    lookup = broadcast(vocabulary) if fits_broadcast(vocabulary) else vocabulary
    mass = col("weight") * log2(col("count") + 1)
    return counts.join(lookup, "word", "left").withColumn("mass", mass)


def _build_business_documents(masses: DataFrame, n_buckets: int) -> DataFrame:
    """Build one document per business, with at most ``n_buckets`` entries.

    The model treats duplicate features as their sum, so only long documents need pre-aggregation.
    """
    is_long = col("length") > n_buckets
    short_docs = masses.filter(~is_long | isnull("length")).select(
        "business_id", "feature", "mass"
    )
    long_docs = masses.filter(is_long).groupBy("business_id", "feature").sum("mass")
    return lda.build_documents(short_docs.union(long_docs), "business_id")


def _label_topics(
    masses: DataFrame, shares: DataFrame, counts: np.ndarray
) -> list[str]:
    """Label each topic (row of ``counts``) with its highest-mass word for each top feature.

    As in the model, a word's mass in a business is allocated to topics in proportion to the
    topic's share of the business times the feature's rate in the topic.
    """
    top_features = np.argsort(-counts)[:, :WORDS_PER_LABEL].tolist()
    rates = counts / counts.sum(axis=1, keepdims=True)
    rows = [
        (feature, rates[:, feature].tolist())
        for feature in np.unique(top_features).tolist()
    ]
    lookup = create_local_dataframe(
        masses.sparkSession, rows, "feature int, rates array<double>"
    )
    total = aggregate("odds", lit(0.0), lambda acc, x: acc + x).alias("total")
    topic_words = (
        masses.join(broadcast(lookup), "feature")
        .join(shares, "business_id")
        .withColumn(
            "odds", zip_with("shares", "rates", lambda share, rate: share * rate)
        )
        .select(
            "feature", "word", "mass", total, posexplode("odds").alias("topic", "part")
        )
        .groupBy("topic", "feature", "word")
        .agg(F.sum(col("mass") * try_divide("part", "total")).alias("mass"))
    )
    top_words = topic_words.groupBy("topic", "feature").agg(
        F.max(struct("mass", "word"))["word"]
    )
    names = {(topic, feature): word for topic, feature, word in top_words.collect()}
    return [
        ", ".join(names[topic, f] for f in ids)
        for topic, ids in enumerate(top_features)
    ]


def _merge_topics(counts: np.ndarray, n_topics: int) -> list[list[int]]:
    """Cluster the rows of a topic-by-word matrix and return the groups, largest first.

    Repeatedly merge the pair of groups with the lowest information loss until ``n_topics`` remain
    (Slonim and Tishby, "Agglomerative Information Bottleneck", NIPS 1999).
    """

    @cache
    def code_length(*group: int) -> float:
        pooled = counts[list(group)].sum(axis=0)
        return -(pooled * np.log(pooled / pooled.sum())).sum()

    def information_loss(pair: tuple[list[int], list[int]]) -> float:
        return (
            code_length(*pair[0], *pair[1])
            - code_length(*pair[0])
            - code_length(*pair[1])
        )

    groups = [[topic] for topic in range(len(counts))]
    while len(groups) > n_topics:
        pair = min(combinations(groups, 2), key=information_loss)
        groups = [group for group in groups if group not in pair] + [pair[0] + pair[1]]
    return sorted(groups, key=lambda group: -counts[group].sum())


def review_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 8, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Return each business's topic distribution from reviews and tips, labelled by top words."""
    catalog = Catalog(spark, data_dir)
    columns = ["business_id", "text"]
    reviews = deduplicate_review_texts(catalog.reviews(), "business_id").select(columns)
    texts = reviews.union(catalog.tips().distinct().select(columns)).dropna()
    return compute_topic_mix(texts, n_topics, n_buckets)

"""Text analytics for reviews and tips: sentiment, length, TF-IDF and frequent phrases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    length,
    lit,
    log,
    percentile_approx,
    posexplode_outer,
    rint,
    when,
    year,
)

from reviewlake.functions.dates import leading_day
from reviewlake.functions.numbers import is_positive, valid_stars
from reviewlake.functions.text import words
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_review_texts
from reviewlake.operators.ranking import top_k_per_group
from reviewlake.operators.skew import fits_broadcast
from reviewlake.scratch import materialize
from reviewlake.session import shuffle_partitions

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Frequent-items sketch capacity for each phrase that could reach the minimum share.
TRACKED_PER_PHRASE = 64

# Number of words with the highest document frequency to broadcast, avoiding a shuffle for them.
BROADCAST_WORDS = 10_000


def union_reviews_and_tips(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Union reviews and tips, adding a ``source`` column to distinguish them."""
    common_cols = ["business_id", "date", "text"]
    return reviews.select(lit("review").alias("source"), *common_cols).unionByName(
        tips.select(lit("tip").alias("source"), *common_cols)
    )


def _filter_known_businesses(rows: DataFrame, businesses: DataFrame) -> DataFrame:
    return rows.join(businesses, col("business_id") == col("b_id"), "left_semi")


def compute_lexicon_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute mean sentiment per business and source, scoring a text as its sum of word scores.

    The mean equals the sum of all word scores divided by the number of texts, so scores are
    aggregated directly per business, without an intermediate aggregation per text.
    """
    group_keys = ["business_id", "source"]
    text_start_flag = (coalesce("position", lit(0)) == 0).cast("int")
    word_counts = (
        texts.select(
            *group_keys, posexplode_outer(words("text")).alias("position", "word")
        )
        .withColumns({"n_uses": lit(1), "n_texts": text_start_flag})
        .drop("position")
    )
    if fits_broadcast(lexicon):
        lexicon = broadcast(lexicon)
    else:
        word_counts = (
            word_counts.groupBy(*group_keys, "word")
            .sum("n_uses", "n_texts")
            .toDF(*word_counts.columns)
        )
    total_score = coalesce(F.sum(col("score") * col("n_uses")), lit(0))
    return (
        word_counts.join(lexicon, "word", "left")
        .filter(col("score").isNotNull() | (col("n_texts") > 0))
        .groupBy(group_keys)
        .agg(
            F.sum("n_texts").alias("n_texts"),
            (total_score / F.sum("n_texts")).alias("avg_sentiment"),
        )
    )


def compare_text_lengths(
    reviews: DataFrame, tips: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return count and mean length per business for tips and, for known businesses, reviews."""

    def aggregate_lengths(rows: DataFrame, source: str) -> DataFrame:
        return rows.groupBy("business_id").agg(
            count("*").alias(f"n_{source}s"),
            avg(length("text")).alias(f"avg_{source}_length"),
        )

    return (
        _filter_known_businesses(aggregate_lengths(reviews, "review"), businesses)
        .join(
            aggregate_lengths(tips.dropna(subset="business_id"), "tip"),
            "business_id",
            "full",
        )
        .fillna(0, ["n_reviews", "n_tips"])
        .select(
            "business_id", "n_reviews", "n_tips", "avg_review_length", "avg_tip_length"
        )
    )


def estimate_length_quantiles(texts: DataFrame) -> DataFrame:
    """Estimate text length quantiles per source and year using mergeable sketches."""
    lengths = texts.select(
        "source",
        year(leading_day("date")).alias("text_year"),
        length("text").alias("length"),
    )
    estimates = percentile_approx("length", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    grouped = lengths.dropna().groupBy("source", "text_year")
    return grouped.agg(count("*").alias("n_texts"), *quantile_cols)


def get_top_tfidf_terms(reviews: DataFrame, k: int) -> DataFrame:
    """Return each business's top ``k`` words by TF-IDF, treating its reviews as one document."""
    texts = deduplicate_review_texts(
        reviews.dropna(subset="business_id"), "business_id"
    )
    n_partitions = max(
        shuffle_partitions(reviews.sparkSession), reviews.rdd.getNumPartitions()
    )
    # Fewer businesses per task means much less aggregation state. Range partitioning co-locates
    # each business's reviews while still splitting a very large business across tasks.
    term_freqs = materialize(
        texts.repartitionByRange(n_partitions, "business_id", "review_id")
        .select("business_id", explode(words("text")).alias("word"))
        .groupBy("business_id", "word")
        .agg(count("*").alias("n_uses"))
    )
    doc_freqs = materialize(
        term_freqs.groupBy("word").agg(count("*").alias("n_businesses"))
    )
    n_documents = term_freqs.select(count_distinct("business_id")).scalar()
    tfidf = col("n_uses") * log(n_documents / col("n_businesses"))
    scored = _with_document_frequency(term_freqs, doc_freqs).withColumn("score", tfidf)
    # Round to six decimals so mathematically equal scores tie and are then ordered by word.
    sort_order = [rint(col("score") * 1e6).desc(), "word"]
    return top_k_per_group(scored, ["business_id"], sort_order, k)


def _with_document_frequency(term_freqs: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Add each word's document frequency as ``n_businesses``.

    Common words are skewed join keys: each has a row for nearly every business, all of which one
    task would have to sort. Broadcast a fixed number of common words and shuffle only the rest.
    """
    top_words = doc_freqs.orderBy(desc("n_businesses"), "word").limit(BROADCAST_WORDS)
    common_words = broadcast(materialize(top_words))
    remaining_terms = term_freqs.join(common_words, "word", "left_anti")
    return term_freqs.join(common_words, "word").unionByName(
        remaining_terms.join(doc_freqs, "word")
    )


def find_frequent_phrases(reviews: DataFrame, min_share: float) -> DataFrame:
    """Return bigrams that account for at least ``min_share`` of all bigrams with the same tone.

    One frequent-items sketch per tone yields a bounded candidate list, and a second pass counts the
    candidates exactly, so no other bigrams are shuffled. The sketch error is below ``min_share / 20``
    of the total, so taking twice as many candidates as can qualify avoids false negatives.
    """
    tone = when(is_positive(), "positive").otherwise("critical").alias("tone")
    rated_reviews = deduplicate_review_texts(
        reviews.filter(valid_stars().isNotNull()), tone
    )
    bigram = concat("word", lit(" "), get("words", col("position") + 1)).alias("phrase")
    bigrams = (
        rated_reviews.select("tone", words("text").alias("words"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("tone", bigram)
    )
    max_frequent = math.ceil(1 / min_share)
    sketch = expr(
        f"approx_top_k(phrase, {2 * max_frequent}, {max_frequent * TRACKED_PER_PHRASE})"
    )
    candidates = materialize(
        bigrams.groupBy("tone")
        .agg(sketch.alias("leading"), count("phrase").alias("n_total"))
        .select("tone", explode("leading.item").alias("phrase"), "n_total")
    )
    return (
        bigrams.join(broadcast(candidates), ["tone", "phrase"])
        .groupBy("tone", "phrase")
        .agg(count("*").alias("approx_count"), F.max("n_total").alias("n_total"))
        .filter(col("approx_count") / col("n_total") >= min_share)
    )


def sentiment_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean lexicon-based sentiment per known business, separately for reviews and tips."""
    catalog = Catalog(spark, data_dir)
    scores = compute_lexicon_sentiment(
        union_reviews_and_tips(catalog.reviews(), catalog.tips()), catalog.lexicon()
    )
    return _filter_known_businesses(scores, catalog.businesses())


def tips_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count and mean length of tips and reviews for each business."""
    catalog = Catalog(spark, data_dir)
    return compare_text_lengths(catalog.reviews(), catalog.tips(), catalog.businesses())


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper percentiles of review and tip length per year."""
    catalog = Catalog(spark, data_dir)
    return estimate_length_quantiles(
        union_reviews_and_tips(catalog.reviews(), catalog.tips())
    )


def distinctive_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Report the ``k`` most distinctive words in each business's reviews, ranked by TF-IDF."""
    return get_top_tfidf_terms(Catalog(spark, data_dir).reviews(), k)


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Report the most frequent bigrams in positive and in critical reviews."""
    return find_frequent_phrases(Catalog(spark, data_dir).reviews(), min_share)

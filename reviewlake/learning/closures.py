"""Predict the probability that each business has closed, to help identify stale listings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    log1p,
    percentile_approx,
    pmod,
    sqrt,
    unix_date,
    when,
    xxhash64,
)

from reviewlake.analytics.visits import get_valid_visits
from reviewlake.functions.dates import leading_day
from reviewlake.functions.numbers import decimal_number, valid_stars, whole_number
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_reviews
from reviewlake.scratch import materialize
from reviewlake.session import run_concurrently

N_FOLDS = 5

# The reference date is this quantile of the last activity dates, making it robust to outliers.
_REFERENCE_DATE_QUANTILE = 0.99


def score_closure_risk(
    businesses: DataFrame, reviews: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Return ``(b_id, is_closed, p_closed)`` for each business labelled open or closed.

    Predictions are out-of-fold: businesses are split by id, and each fold is scored by a logistic
    regression trained on the others, so an incorrect label cannot leak into its own prediction.
    With only one business there is no training data, and the probability defaults to 0.5.
    """
    fold = col("fold")
    activity = materialize(_aggregate_activity(businesses, reviews, checkins))
    latest = percentile_approx(
        greatest("last_review", "last_visit"), _REFERENCE_DATE_QUANTILE
    )
    (reference_day,) = activity.agg(coalesce(latest, lit(0))).first()
    fold_expr, fold_ids = _assign_folds(activity)
    examples = activity.select(
        "b_id",
        "is_closed",
        fold_expr.alias("fold"),
        col("is_closed").cast("double").alias("label"),
        _build_features(reference_day).alias("features"),
    )
    if len(fold_ids) < 2:
        return examples.select("b_id", "is_closed", lit(0.5).alias("p_closed"))

    def score_fold(held_out: int) -> DataFrame:
        model = LogisticRegression(maxIter=25, regParam=0.01).fit(
            examples.filter(fold != held_out)
        )
        return model.transform(examples.filter(fold == held_out))

    predictions = run_concurrently(examples.sparkSession, score_fold, fold_ids)
    p_closed = vector_to_array("probability")[1].alias("p_closed")
    return reduce(DataFrame.unionByName, predictions).select(
        "b_id", "is_closed", p_closed
    )


def _assign_folds(df: DataFrame) -> tuple[Column, list[int]]:
    """Return the fold expression and the ids of the non-empty folds.

    Rehash if there are multiple businesses and they all fall into the same fold.
    """
    id_hash = xxhash64("b_id")
    while True:
        fold = pmod(id_hash, N_FOLDS)
        fold_ids, has_multiple = df.agg(
            collect_set(fold), F.min("b_id") != F.max("b_id")
        ).first()
        if len(fold_ids) > 1 or not has_multiple:
            return fold, fold_ids
        id_hash = xxhash64(id_hash, "b_id")


def _aggregate_activity(
    businesses: DataFrame, reviews: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Return review and visit counts and their first and last days for each labelled business."""

    def activity_aggs(kind: str) -> list[Column]:
        return [
            F.count("day").alias(f"n_{kind}s"),
            F.min("day").alias(f"first_{kind}"),
            F.max("day").alias(f"last_{kind}"),
        ]

    review_day = unix_date(leading_day("date")).alias("day")
    review_stats = (
        deduplicate_reviews(
            reviews, col("business_id").alias("b_id"), "stars", review_day
        )
        .groupBy("b_id")
        .agg(*activity_aggs("review"), avg(valid_stars()).alias("avg_stars"))
    )
    visit_stats = (
        get_valid_visits(checkins)
        .withColumn("day", unix_date(col("visit_time").cast("date")))
        .groupBy(col("business_id").alias("b_id"))
        .agg(*activity_aggs("visit"))
    )
    labelled = businesses.filter(col("is_open").isin("0", "1")).select(
        "b_id",
        (col("is_open") == "0").alias("is_closed"),
        valid_stars(decimal_number("star")).alias("star"),
        whole_number("review_count").alias("review_count"),
        col("hours").isNotNull().alias("has_hours"),
    )
    return labelled.join(review_stats, "b_id", "left").join(visit_stats, "b_id", "left")


def _build_features(reference_day: int) -> Column:
    """Build the feature vector.

    The main signals are the days since the last activity and the events expected in that period.
    """
    exprs = [col("star"), col("avg_stars"), log1p("review_count"), col("has_hours")]
    for kind in ("review", "visit"):
        count = col(f"n_{kind}s")
        first = col(f"first_{kind}")
        last = col(f"last_{kind}")
        idle_days = when(last > reference_day, 0).otherwise(reference_day - last)
        n_expected = idle_days * count / (last - first + 365)
        exprs += [
            log1p(count),
            log1p(last - first),
            log1p(idle_days),
            log1p(n_expected),
        ]
    min_idle_days = greatest(
        reference_day - greatest("last_review", "last_visit"), lit(0)
    )
    exprs += [sqrt(min_idle_days)]
    exprs += [
        col(name).isNull()
        for name in ("star", "avg_stars", "last_review", "last_visit")
    ]
    return array_to_vector(
        array(*[coalesce(c.cast("double"), lit(0.0)) for c in exprs])
    )


def predict_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each business's closure probability from its ratings and activity."""
    catalog = Catalog(spark, data_dir)
    return score_closure_risk(
        catalog.businesses(), catalog.reviews(), catalog.checkins()
    )

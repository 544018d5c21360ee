"""Segment users by their activity and the engagement they receive."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, greatest, lit, log1p

from reviewlake.lake.catalog import Catalog
from reviewlake.learning import SEED
from reviewlake.operators.ranking import top_k
from reviewlake.scratch import materialize
from reviewlake.session import run_concurrently

ACTIVITY_COLUMNS = ("review_count", "useful", "funny", "cool", "fans")
N_RESTARTS = 3


def assign_segments(users: DataFrame, k: int) -> DataFrame:
    """Return ``(user_id, segment)`` from k-means, numbered from 1 by ascending review activity.

    The counts span orders of magnitude, so they are log-transformed. Most users share a few small
    values, so the model is trained on distinct points weighted by their user counts.
    """
    point = array(*[log1p(greatest(name, lit(0))) for name in ACTIVITY_COLUMNS]).alias(
        "point"
    )
    features = array_to_vector(col("point")).alias("features")
    weighted_points = materialize(users.groupBy(point).count())
    n_points = weighted_points.count()
    if min(k, n_points) < 2:
        return users.select("user_id", lit(1).alias("segment"))
    model = _fit_best_kmeans(
        weighted_points.select(features, "count"), min(k, n_points)
    )

    activity = col("point")[0].alias("activity")
    points = users.select("user_id", point).select("user_id", activity, features)
    assignments = materialize(model.transform(points).drop("features"))
    clusters = assignments.groupBy("prediction").agg(avg("activity").alias("activity"))
    cluster_ranks = top_k(clusters, ["activity", "prediction"], k).select(
        "prediction", "rank"
    )
    segmented = assignments.join(broadcast(cluster_ranks), "prediction")
    return segmented.select("user_id", col("rank").alias("segment"))


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model of several restarts, since a run may hit a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        # MLlib fails without exactly k initial centres; only random initialisation guarantees that.
        kmeans = KMeans(
            k=k, initMode="random", seed=seed, maxIter=40, tol=5e-3, weightCol="count"
        )
        return kmeans.fit(points)

    models = run_concurrently(points.sparkSession, fit, range(SEED, SEED + N_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_users(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Assign each user a segment, from 1 (least active) to ``k`` (most active)."""
    return assign_segments(Catalog(spark, data_dir).users(), k)

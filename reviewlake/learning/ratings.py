"""Baseline rating model: a global mean plus business and user bias terms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from reviewlake.functions.dates import leading_day
from reviewlake.functions.numbers import NEUTRAL_STARS, clamp_stars, valid_stars
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_reviews
from reviewlake.learning import DEFAULT_CUTOFF
from reviewlake.operators.iteration import iterate
from reviewlake.operators.skew import SaltedTable
from reviewlake.scratch import materialize

# Regularisation: shrink each bias towards zero as if it had this many extra zero-residual ratings.
SHRINKAGE = 5


@dataclass(frozen=True)
class BiasModel:
    """A fitted global mean with business and user biases.

    ``businesses`` and ``users`` each have an id, ``n_reviews``, ``avg_stars`` and ``offset``
    (the bias).
    """

    mean: float
    businesses: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, iterations: int) -> BiasModel:
        """Fit the model to ``(user_id, business_id, stars)`` rows by alternating least squares."""
        n_reviews = F.sum("n")
        total_stars = F.sum("stars")
        pairs = materialize(
            ratings.groupBy("user_id", "business_id").agg(
                count("*").alias("n"), total_stars.alias("stars")
            )
        )
        (mean,) = pairs.agg(
            coalesce(total_stars / n_reviews, lit(NEUTRAL_STARS))
        ).first()
        by_user = SaltedTable(pairs, "user_id")
        by_business = SaltedTable(pairs, "business_id")
        residual_sum = F.sum(col("stars") - col("n") * (mean + col("offset")))
        aggs = (
            n_reviews.alias("n_reviews"),
            (total_stars / n_reviews).alias("avg_stars"),
            (residual_sum / (n_reviews + SHRINKAGE)).alias("offset"),
        )

        def solve_user_biases(businesses: DataFrame) -> DataFrame:
            return by_business.join(businesses).groupBy("user_id").agg(*aggs)

        def update_business_biases(businesses: DataFrame) -> DataFrame:
            return (
                by_user.join(solve_user_biases(businesses))
                .groupBy("business_id")
                .agg(*aggs)
            )

        initial = pairs.withColumn("offset", lit(0.0)).groupBy("business_id").agg(*aggs)
        businesses = iterate(
            initial, update_business_biases, iterations - 1, steps_per_plan=3
        )
        return cls(mean, businesses, solve_user_biases(businesses))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Unseen users and businesses get a bias of zero."""
        businesses = self.businesses.select(
            "business_id", col("offset").alias("_business")
        )
        users = materialize(self.users.select("user_id", col("offset").alias("_user")))
        prediction = clamp_stars(self.mean + col("_business") + col("_user"))
        return (
            pairs.join(businesses, "business_id", "left")
            .join(users, "user_id", "left")
            .fillna(0.0, ["_business", "_user"])
            .select(*pairs.columns, prediction.alias("predicted_stars"))
        )


def _select_valid_ratings(reviews: DataFrame) -> DataFrame:
    stars = valid_stars().alias("stars")
    return deduplicate_reviews(reviews, "user_id", "business_id", stars).dropna()


def bias_adjusted_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Return each business's rating, adjusted for user bias and low review counts."""
    model = BiasModel.fit(
        _select_valid_ratings(Catalog(spark, data_dir).reviews()), iterations
    )
    adjusted = (model.mean + col("offset")).alias("adjusted_stars")
    return model.businesses.select("business_id", "n_reviews", "avg_stars", adjusted)


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    iterations: int = 4,
) -> DataFrame:
    """Train on ratings before the cutoff and predict the stars of reviews on or after it."""
    reviews = Catalog(spark, data_dir).reviews()
    is_train = leading_day("date") < lit(cutoff).cast("date")
    model = BiasModel.fit(_select_valid_ratings(reviews.filter(is_train)), iterations)
    return model.predict(_select_valid_ratings(reviews.filter(~is_train)))

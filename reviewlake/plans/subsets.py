"""Subsets of the lake tables, filtered by category or sampled by user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import RESTAURANTS, filter_by_category, review_table
from reviewlake.scratch import new_folder
from reviewlake.sources import files
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.formats import replace_table

SAMPLE_SEED = 20_200_131


def businesses_in_category(
    spark: SparkSession, data_dir: str, category: str = RESTAURANTS, path: str = ""
) -> DataFrame:
    """Overwrite ``path`` (a scratch directory by default) with a category's businesses."""
    businesses = filter_by_category(Catalog(spark, data_dir).businesses(), category)
    return replace_table(businesses, path or new_folder(spark, "category"))


def reviews_in_category(
    spark: SparkSession, data_dir: str, category: str = "Shopping", path: str = ""
) -> DataFrame:
    """Overwrite ``path`` (a scratch directory by default) with a category's reviews."""
    catalog = Catalog(spark, data_dir)
    reviews = review_table(
        catalog.reviews(), filter_by_category(catalog.businesses(), category)
    )
    return replace_table(reviews, path or new_folder(spark, "category"))


def is_sampled(user_id_col: str, fraction: float, seed: int) -> Column:
    """Return a sampling predicate that hashes the id and seed, so it is the same in every table."""
    return xxhash64(lit(seed), user_id_col) / 2.0**64 + 0.5 < fraction


def write_user_sample(
    users: DataFrame,
    reviews: DataFrame,
    root: str,
    fraction: float,
    seed: int = SAMPLE_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Write a deterministic sample of users to ``user`` and all their reviews to ``review``.

    Reviews are prefiltered with the same predicate, so only sampled rows reach the semi join that
    drops reviews from unknown users.
    """
    in_sample = is_sampled("user_id", fraction, seed)
    user_sample = replace_table(users.filter(in_sample), files.join(root, "user"))
    review_sample = (
        reviews.filter(in_sample)
        .join(user_sample, "user_id", "left_semi")
        .select(reviews.columns)
    )
    return user_sample, replace_table(review_sample, files.join(root, "review"))


def sample_users_with_reviews(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, path: str = ""
) -> DataFrame:
    """Write user and review samples with referential integrity, and count reviews per user."""
    users, reviews = write_user_sample(
        read_extract(spark, data_dir, "raw_user"),
        read_extract(spark, data_dir, "raw_review"),
        path or new_folder(spark, "sample"),
        fraction,
    )
    review_counts = users.join(reviews.groupBy("user_id").count(), "user_id", "left")
    return review_counts.select("user_id", coalesce("count", lit(0)).alias("n_reviews"))

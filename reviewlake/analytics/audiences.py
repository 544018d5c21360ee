"""Business similarity based on reviewer overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from reviewlake.lake.catalog import Catalog
from reviewlake.operators.overlap import find_overlap_candidates
from reviewlake.operators.ranking import top_k_per_group, with_ordered_ids
from reviewlake.scratch import materialize


def find_similar_businesses(
    reviews: DataFrame, businesses: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return the top ``k`` matches per business by Jaccard similarity of their reviewer sets."""
    business_reviewers = materialize(
        reviews.select(col("business_id").alias("b_id"), "user_id").dropna().distinct()
    )
    reviewer_counts = (
        business_reviewers.groupBy("b_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_shared)
        .join(businesses, "b_id", "left_semi")
    )
    # Assign ids by ascending reviewer count: for equal overlap, a smaller set is more similar.
    items = with_ordered_ids(reviewer_counts, ["size", "b_id"], "item")
    memberships = business_reviewers.join(items, "b_id").select(
        "item", col("user_id").alias("via")
    )

    jaccard = col("n_shared") / (col("size") + col("other_size") - col("n_shared"))
    candidates = (
        find_overlap_candidates(materialize(memberships), k, min_shared)
        .join(items.toDF("other_b_id", "other_size", "other"), "other")
        .join(items, "item")
        .select("b_id", "other_b_id", "n_shared", jaccard.alias("similarity"))
    )
    sort_order = [desc("similarity"), desc("n_shared"), "other_b_id"]
    return top_k_per_group(candidates, ["b_id"], sort_order, k)


def also_reviewed(
    spark: SparkSession, data_dir: str, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Report the ``k`` most similar businesses for each business, based on shared reviewers."""
    catalog = Catalog(spark, data_dir)
    return find_similar_businesses(
        catalog.reviews(), catalog.businesses(), k, min_shared
    )

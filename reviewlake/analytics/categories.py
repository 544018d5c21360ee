"""Business categories and their co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from reviewlake.functions import lists
from reviewlake.lake.catalog import Catalog
from reviewlake.scratch import materialize

# Categories per chunk. Chunking spreads pair generation for a long list across several tasks.
CHUNK_CATEGORIES = 32


def listed_categories(businesses: DataFrame) -> DataFrame:
    """Return one row per business and category, with its first zero-based position in the list."""
    exploded = businesses.select(
        "b_id", lists.items("categories").alias("items")
    ).withColumn("category", explode(array_remove(array_distinct("items"), "")))
    position = array_position("items", col("category")) - 1
    return exploded.select("b_id", "category", position.cast("int").alias("position"))


def compute_category_cooccurrence(businesses: DataFrame) -> DataFrame:
    """Return each co-occurring category pair with its ``lift`` (observed / expected count).

    Businesses with identical category sets, such as a chain's branches, are aggregated first, so
    pairs are generated only once per distinct set.
    """
    chunk_starts = sequence(lit(1), size("listed"), lit(CHUNK_CATEGORIES))
    chunks = materialize(
        businesses.select(
            sort_array(lists.distinct_items("categories")).alias("listed")
        )
        .filter(size("listed") > 0)
        .withColumn("start", explode(chunk_starts))
        .groupBy("listed", "start")
        .count()
    )
    n_businesses = chunks.filter(col("start") == 1).agg(F.sum("count")).scalar()
    exploded = chunks.select(
        "*",
        posexplode(F.slice("listed", "start", CHUNK_CATEGORIES)).alias(
            "step", "category_a"
        ),
    )
    category_counts = materialize(
        exploded.groupBy("category_a").agg(F.sum("count").alias("n_a"))
    )
    remaining_categories = F.slice(
        "listed", col("start") + col("step") + 1, size("listed")
    )
    pair_counts = (
        exploded.select(
            "category_a", explode(remaining_categories).alias("category_b"), "count"
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("n_both"))
        .join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "n_b"), "category_b")
    )
    numerator = col("n_both").cast("double") * n_businesses
    lift = numerator / (col("n_a").cast("double") * col("n_b"))
    return pair_counts.select(
        "category_a", "category_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business's category list into one row per distinct category."""
    return listed_categories(Catalog(spark, data_dir).businesses())


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence counts and lift for category pairs."""
    return compute_category_cooccurrence(Catalog(spark, data_dir).businesses())

"""Deterministic tip IDs that are stable across refreshes, so other tables can reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, sha2, to_json

from reviewlake.lake.catalog import Catalog
from reviewlake.operators.copies import number_duplicates
from reviewlake.sources.schemas import TIP


def with_stable_ids(tips: DataFrame) -> DataFrame:
    """Add an ``occurrence`` number to distinguish duplicates and a content-based ``tip_id``.

    Values are serialised as a JSON array before hashing, which distinguishes nulls from empty
    strings and preserves column boundaries.
    """
    hash_input = array(*TIP.names, col("occurrence").cast("string"))
    numbered_df = number_duplicates(tips.select(TIP.names), "occurrence")
    return numbered_df.withColumn("tip_id", sha2(to_json(hash_input), 256))


def stable_tip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tips with IDs that are independent of row order, partitioning and other tips."""
    return with_stable_ids(Catalog(spark, data_dir).tips())

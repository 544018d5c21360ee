"""Partition the review table by year or month, so periods can be read or reloaded independently."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
)

from reviewlake.functions import dates
from reviewlake.functions.numbers import is_positive
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import business_table, review_table
from reviewlake.plans.upserts import latest_versions
from reviewlake.scratch import materialize, new_folder
from reviewlake.sources import files
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.formats import replace_table

# Partition value for reviews whose date cannot be parsed.
UNKNOWN = "unknown"

BY_YEAR, BY_MONTH = "review_year", "review_month"
_LABEL_FUNCTIONS = {BY_YEAR: dates.year_label, BY_MONTH: dates.month_label}
_LABEL_PATTERNS = {BY_YEAR: "[0-9]{4}", BY_MONTH: "[0-9]{4}-[0-9]{2}"}


def with_period(reviews: DataFrame, period: str) -> DataFrame:
    """Add the partition column ``review_year`` or ``review_month``."""
    label = _LABEL_FUNCTIONS[period](dates.leading_day("date"))
    return reviews.withColumn(period, coalesce(label, lit(UNKNOWN)))


def write_by_period(reviews: DataFrame, path: str, period: str) -> DataFrame:
    """Overwrite a table, partitioned by year or month, and return the written data."""
    return replace_table(with_period(reviews, period), path, partition_by=[period])


def reload_periods(
    reviews: DataFrame, path: str, period: str, labels: Sequence[str]
) -> DataFrame:
    """Overwrite the selected year or month partitions and return the full table.

    Other partitions are left untouched. A selected partition with no rows in ``reviews`` is
    truncated, which dynamic partition overwrite alone would not do.
    """
    invalid = [
        x for x in labels if not re.fullmatch(f"{_LABEL_PATTERNS[period]}|{UNKNOWN}", x)
    ]
    if invalid:
        raise ValueError(f"These are no values of {period}: {invalid}")
    spark = reviews.sparkSession
    if not all(
        name.startswith((f"{period}=", "_", "."))
        for name in files.list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table partitioned by {period}"
        )
    selected = with_period(reviews, period).filter(col(period).isin(list(labels)))
    if labels and UNKNOWN not in labels:
        # Unlike the period filter, this redundant range is pushed down to skip Parquet row groups.
        selected = selected.filter(
            col("date").between(min(labels), f"{max(labels)}-99")
        )

    partition_dirs = [files.join(path, f"{period}={label}") for label in labels]
    old_files = {
        directory: files.list_names(spark, directory) for directory in partition_dirs
    }
    writer = selected.hint("rebalance", period).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=period)

    # Each write generates new file names, so a partition with the same files received no rows.
    for directory, file_names in old_files.items():
        if file_names and files.list_names(spark, directory) == file_names:
            replace_table(reviews.filter(lit(False)), directory)
    return spark.read.schema(selected.schema).parquet(path)


def reload_updated_periods(
    raw_review: DataFrame,
    businesses: DataFrame,
    updates: DataFrame,
    path: str,
    period: str,
) -> list[str]:
    """Reload the old and new partitions of each updated review and return the partition values.

    ``updates`` must contain every update since ``raw_review`` was delivered. Partitions are rebuilt
    from these two inputs rather than from their existing files, so the reload is idempotent.
    """
    latest = materialize(latest_versions(updates).select(raw_review.columns))
    incoming = with_period(review_table(latest, businesses), period)
    existing = raw_review.sparkSession.read.schema(incoming.schema).parquet(path)
    affected = (
        existing.join(latest, "review_id", "left_semi")
        .unionByName(incoming)
        .select(period)
    )
    labels = sorted(label for (label,) in affected.distinct().collect())
    merged = raw_review.join(latest, "review_id", "left_anti").unionByName(latest)
    reload_periods(review_table(merged, businesses), path, period, labels)
    return labels


def sink_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table partitioned by month and return per-partition statistics."""
    catalog = Catalog(spark, data_dir)
    reviews = review_table(catalog.reviews(), catalog.businesses())
    written = write_by_period(reviews, new_folder(spark, "review"), BY_MONTH)
    return written.groupBy(BY_MONTH).agg(
        count("*").alias("n_rows"),
        count_distinct("business_id").alias("n_businesses"),
        coalesce(F.sum(length("text")), lit(0)).alias("text_length"),
    )


def reload_partitions(
    spark: SparkSession, data_dir: str, years: str = "2018,2019"
) -> DataFrame:
    """Write reviews partitioned by year, then reload ``years`` with next month's businesses."""
    catalog = Catalog(spark, data_dir)
    path = new_folder(spark, "review")
    write_by_period(
        review_table(catalog.reviews(), catalog.businesses()), path, BY_YEAR
    )
    next_businesses = business_table(read_extract(spark, data_dir, "raw_business_next"))
    refreshed_reviews = review_table(catalog.reviews(), next_businesses)
    table = reload_periods(refreshed_reviews, path, BY_YEAR, years.split(","))
    return table.select("review_id", "business_id", BY_YEAR, "name")


def reload_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews partitioned by month, reload updated months, and compare before and after."""
    catalog = Catalog(spark, data_dir)
    path = new_folder(spark, "review")
    written = write_by_period(
        review_table(catalog.reviews(), catalog.businesses()), path, BY_MONTH
    )
    before = materialize(
        written.groupBy(BY_MONTH).agg(count("*").alias("n_rows_before"))
    )
    updates = read_extract(spark, data_dir, "review_updates")
    months = reload_updated_periods(
        catalog.reviews(), catalog.businesses(), updates, path, BY_MONTH
    )
    after = (
        spark.read.schema(written.schema)
        .parquet(path)
        .groupBy(BY_MONTH)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_positive()).alias("n_positive"),
            F.sum(length("text")).alias("text_length"),
        )
    )
    stats = before.join(after, BY_MONTH, "full").fillna(0)
    return stats.select(
        BY_MONTH, col(BY_MONTH).isin(months).alias("reloaded"), *stats.columns[1:]
    )

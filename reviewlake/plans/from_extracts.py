"""Run the lake jobs from a directory of Parquet extracts instead of a staged download.

Each function lands the extracts in a new raw zone under the shared scratch directory, so the data
goes through the same CSV and JSON Lines ingestion path as a real delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reviewlake.plans import builds
from reviewlake.quality.stored_tables import run_and_get_report
from reviewlake.scratch import new_folder
from reviewlake.session import run_concurrently
from reviewlake.sources import files
from reviewlake.sources.extracts import read_extract_all_columns
from reviewlake.sources.formats import replace_table
from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.schemas import DATASETS


def land_extracts(
    spark: SparkSession, data_dir: str, datasets: Iterable[str]
) -> RawZone:
    """Land the given datasets in a new raw zone and return it."""
    raw = RawZone(spark, new_folder(spark, "raw"))

    def land_dataset(dataset: str) -> None:
        raw.land(dataset, read_extract_all_columns(spark, data_dir, f"raw_{dataset}"))

    run_concurrently(spark, land_dataset, datasets)
    return raw


def _build_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    raw = land_extracts(spark, data_dir, builds.INPUTS[name])
    path = files.join(new_folder(spark, "lake"), name)
    return replace_table(builds.define_table(name, raw.read), path)


def table_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``business``: every business, with three category columns and no attributes."""
    return _build_table(spark, data_dir, "business")


def table_business_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``business_rest``: the businesses with ``Restaurants`` in a category column."""
    return _build_table(spark, data_dir, "business_rest")


def table_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``review``: every review of a known business, enriched with the business name."""
    return _build_table(spark, data_dir, "review")


def table_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``checkin``: every check-in list, with its visit count and first visit date."""
    return _build_table(spark, data_dir, "checkin")


def table_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``tip``: every tip, with a unique id."""
    return _build_table(spark, data_dir, "tip")


def table_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``user``: every user, without the unused compliment counters."""
    return _build_table(spark, data_dir, "user")


def _run_in_new_lake(
    job: Callable[[SparkSession, str, str], DataFrame], raw: RawZone
) -> DataFrame:
    """Run a job against a new lake. Table validation failures are reported rather than raised."""
    return run_and_get_report(job, raw.spark, raw.root, new_folder(raw.spark, "lake"))


def load_activity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job for tips, check-ins and users, and return its report."""
    return _run_in_new_lake(
        builds.load_activity, land_extracts(spark, data_dir, DATASETS)
    )


def load_business_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job for businesses, restaurants and reviews, and return its report."""
    raw = land_extracts(spark, data_dir, ["business", "review"])
    return _run_in_new_lake(builds.load_businesses, raw)


def build_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all six tables in one run, and return the report."""
    return _run_in_new_lake(builds.load_all, land_extracts(spark, data_dir, DATASETS))


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one month's businesses, overwrite them with the next month's, and report the result."""
    raw = land_extracts(spark, data_dir, ["business", "review"])
    lake_root = new_folder(spark, "lake")
    run_and_get_report(builds.load_businesses, spark, raw.root, lake_root)
    raw.land("business", read_extract_all_columns(spark, data_dir, "raw_business_next"))
    run_and_get_report(builds.load_businesses, spark, raw.root, lake_root)
    return trace_businesses(spark, lake_root)


def trace_businesses(spark: SparkSession, lake_root: str) -> DataFrame:
    """Report how each business id appears in ``business``, ``business_rest`` and ``review``.

    Full outer joins expose any stale rows from an earlier delivery.
    """
    businesses, restaurants, reviews = (
        spark.read.parquet(files.join(lake_root, name))
        for name in ("business", "business_rest", "review")
    )
    review_counts = reviews.groupBy(
        col("business_id").alias("b_id"), col("name").alias("name_in_reviews")
    ).count()
    return (
        businesses.join(
            restaurants.select("b_id", lit(True).alias("listed")), "b_id", "full"
        )
        .join(review_counts, "b_id", "full")
        .select(
            "b_id",
            "name",
            "star",
            col("listed").isNotNull().alias("in_business_rest"),
            coalesce("count", lit(0)).alias("n_reviews"),
            "name_in_reviews",
        )
    )

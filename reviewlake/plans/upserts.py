"""Daily incremental load that upserts new, late-arriving and edited reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, percentile_approx, struct

from reviewlake.lake.catalog import Catalog
from reviewlake.scratch import new_folder, store
from reviewlake.sources import schemas
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.keyed_table import KeyedTable

# Columns that order the versions of a review. Both are null for the initial version.
VERSION_COLUMNS = ("received_at", "update_id")


def version() -> Column:
    """Return the sort key for a review's versions. The initial version sorts first."""
    return struct(*VERSION_COLUMNS)


def to_initial_versions(reviews: DataFrame) -> DataFrame:
    """Drop duplicate rows and add null version columns, so that any update takes precedence."""
    fields = [schemas.REVIEW_UPDATE[name] for name in VERSION_COLUMNS]
    return reviews.distinct().withColumns(
        {f.name: lit(None).cast(f.dataType) for f in fields}
    )


def latest_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each review, with any ``aggregates`` over all its versions.

    Rows with a null ``review_id``, such as those parsed from malformed lines, are dropped.
    """
    valid_versions = versions.filter(col("review_id").isNotNull())
    value_columns = versions.drop("review_id").columns
    grouped = valid_versions.groupBy("review_id").agg(
        max_by(struct(*value_columns), version()).alias("latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return grouped.select("review_id", "latest.*", *aggregates)


def filter_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that are new reviews or newer than the stored version."""
    stored_versions = stored.select("review_id", version().alias("_stored"))
    is_newer = col("_stored").isNull() | (version() > col("_stored"))
    return (
        incoming.join(stored_versions, "review_id", "left")
        .filter(is_newer)
        .drop("_stored")
    )


class ReviewStore:
    """A keyed table that holds the current version of every review.

    A merge reads only the ids and versions of stored reviews and writes only changed reviews.
    Batches may arrive out of order or more than once, and a failed merge can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["review_id"], schemas.REVIEW_UPDATE)

    def start(self, reviews: DataFrame) -> None:
        """Initialize a new store from a full snapshot of reviews."""
        if self._table.version() >= 0:
            raise FileExistsError(f"{self._table.path} already holds reviews")
        self._table.commit(0, to_initial_versions(reviews))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of reviews, skipping versions that are not newer than the stored ones."""
        with store(latest_versions(updates)) as latest:
            changes = filter_newer_versions(latest, self._table.lookup(latest))
            self._table.commit(self._table.version() + 1, changes)

    def read(self) -> DataFrame:
        """Return one row per review with its ``update_id``, which is null for initial versions."""
        return self._table.read().select(*schemas.REVIEW.names, "update_id")


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a review store and upsert all updates in two out-of-order batches."""
    review_store = ReviewStore(spark, new_folder(spark, "reviews"))
    review_store.start(Catalog(spark, data_dir).reviews())
    updates = read_extract(spark, data_dir, "review_updates")
    (median_id,) = updates.agg(percentile_approx("update_id", 0.5)).first()
    is_above_median = col("update_id") > lit(median_id)
    for batch in (updates.filter(is_above_median), updates.filter(~is_above_median)):
        review_store.merge(batch)
    return review_store.read()

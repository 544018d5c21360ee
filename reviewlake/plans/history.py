"""Track business history (SCD Type 2) that the monthly refresh would otherwise overwrite."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from reviewlake.functions.dates import leading_day
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import BUSINESS_RENAMES, deduplicate_reviews
from reviewlake.scratch import new_folder
from reviewlake.sources import schemas
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.keyed_table import KeyedTable

_LISTING_COLUMNS = [BUSINESS_RENAMES.get(name, name) for name in schemas.BUSINESS.names]


class BusinessHistory:
    """An SCD Type 2 table of every version of every business, including attributes.

    ``valid_from`` is the date of the snapshot that introduced a version. ``valid_to`` (exclusive)
    is the date of the first later snapshot that changes or omits it, or null while it is current.
    """

    def __init__(self, spark: SparkSession, path: str):
        columns = [
            *(f"{name} string" for name in _LISTING_COLUMNS),
            "valid_from date",
            "valid_to date",
        ]
        schema = StructType.fromDDL(", ".join(columns))
        self._table = KeyedTable(spark, path, ["b_id", "valid_from"], schema)

    def extend(self, raw_business: DataFrame, delivery_date: date) -> None:
        """Merge a full snapshot, writing only the versions that it closes or opens.

        Snapshots must be applied in date order. Reapplying the latest one is a no-op.
        """
        new_version = delivery_date.toordinal()
        latest_version = self._table.version()
        if new_version < latest_version:
            raise FileExistsError(
                f"The history already reaches {date.fromordinal(latest_version)}"
            )
        listing = struct(*_LISTING_COLUMNS)
        old = col("old")
        new = col("new")
        current = self.read().filter(col("valid_to").isNull())
        snapshot = raw_business.withColumnsRenamed(BUSINESS_RENAMES)
        change_date = lit(delivery_date.isoformat()).cast("date")
        closed = old.withField("valid_from", col("valid_from")).withField(
            "valid_to", change_date
        )
        opened = new.withField("valid_from", change_date).withField(
            "valid_to", lit(None)
        )
        changes = (
            current.select("b_id", "valid_from", listing.alias("old"))
            .join(
                snapshot.select("b_id", listing.alias("new")).dropna(), "b_id", "full"
            )
            .filter(~old.eqNullSafe(new))
            .select(inline(array_compact(array(closed, opened))))
        )
        self._table.commit(new_version, changes)

    def read(self) -> DataFrame:
        """Return one row per business version."""
        return self._table.read()


def _delivery_dates(deliveries: DataFrame) -> list[date]:
    """Return the sorted distinct delivery dates. Safe to collect, as dates have low cardinality."""
    return sorted(
        day for (day,) in deliveries.select("delivery_date").distinct().collect()
    )


def with_listing_as_of_review(reviews: DataFrame, deliveries: DataFrame) -> DataFrame:
    """As-of join each deduplicated review to the latest business snapshot on or before its date.

    ``status`` is ``listed`` for a match. Otherwise it is ``no_day`` if the review has no valid
    date, ``too_early`` if it predates every snapshot, or ``not_listed`` if its business is missing
    from that snapshot.
    """
    dates = lit([day.isoformat() for day in _delivery_dates(deliveries)]).cast(
        "array<date>"
    )
    as_of_date = array_max(
        F.filter(dates, lambda delivery_date: delivery_date <= col("day"))
    )
    unique_reviews = deduplicate_reviews(
        reviews, "business_id", leading_day("date").alias("day")
    )
    join_keys = ["business_id", "delivery_date"]
    columns = ["name", "star", "is_open", "categories"]
    listings = deliveries.withColumnRenamed("stars", "star").withColumn(
        "listed", lit(True)
    )
    status = (
        when(col("day").isNull(), "no_day")
        .when(col("delivery_date").isNull(), "too_early")
        .when(col("listed"), "listed")
        .otherwise("not_listed")
    )
    joined = unique_reviews.withColumn("delivery_date", as_of_date).join(
        listings, join_keys, "left"
    )
    return joined.select("review_id", *join_keys, status.alias("status"), *columns)


def business_history(spark: SparkSession, data_dir: str, path: str = "") -> DataFrame:
    """Build the business history table by merging snapshots in date order."""
    deliveries = read_extract(spark, data_dir, "business_deliveries")
    history = BusinessHistory(spark, path or new_folder(spark, "history"))
    for day in _delivery_dates(deliveries):
        history.extend(deliveries.filter(col("delivery_date") == day.isoformat()), day)
    return history.read()


def reviews_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its business listing as of the review date."""
    deliveries = read_extract(spark, data_dir, "business_deliveries")
    return with_listing_as_of_review(Catalog(spark, data_dir).reviews(), deliveries)

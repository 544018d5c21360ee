"""Transformations that build each lake table from raw DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dayname,
    lit,
    monotonically_increasing_id,
)

from reviewlake.functions import dates, lists
from reviewlake.operators.skew import fits_broadcast
from reviewlake.scratch import materialize

RESTAURANTS = "Restaurants"

# Rename the business ID and rating columns to avoid ambiguity with the review columns.
BUSINESS_RENAMES = {"business_id": "b_id", "stars": "star"}

CATEGORY_COLUMNS = ("category_1", "category_2", "category_3")

# Compliment count columns dropped from the user table.
DROPPED_COMPLIMENTS = (
    "compliment_list",
    "compliment_more",
    "compliment_note",
    "compliment_photos",
    "compliment_plain",
    "compliment_profile",
    "compliment_writer",
)


def category_columns() -> dict[str, Column]:
    """Return column expressions for the first three untrimmed tokens of ``categories``."""
    return {
        name: lists.item_at("categories", i) for i, name in enumerate(CATEGORY_COLUMNS)
    }


def business_table(raw_business: DataFrame) -> DataFrame:
    """Drop attributes, rename the ID and rating, and add category columns. Values stay strings."""
    renamed_df = raw_business.drop("attributes").withColumnsRenamed(BUSINESS_RENAMES)
    return renamed_df.withColumns(category_columns())


def has_restaurant_column() -> Column:
    """Check whether any of the three category columns is exactly ``Restaurants``."""
    return coalesce(lit(RESTAURANTS).isin(*map(col, CATEGORY_COLUMNS)), lit(False))


def restaurant_table(businesses: DataFrame) -> DataFrame:
    """Return businesses with a category column equal to ``Restaurants``.

    ``'Pizza, Restaurants'`` does not match because of the space after the comma. Use
    `filter_by_category` to include those rows.
    """
    return businesses.filter(has_restaurant_column())


def filter_by_category(businesses: DataFrame, category: str) -> DataFrame:
    """Return businesses that list ``category`` at any position, ignoring surrounding spaces."""
    return businesses.filter(lists.has_item("categories", category))


def review_table(raw_review: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join reviews to the given businesses to add the business ``name``.

    Spark broadcasts the name lookup if it is small enough. Otherwise both sides are shuffled, and
    adaptive query execution splits partitions skewed by heavily reviewed businesses.
    """
    name_lookup = businesses.select(col("b_id").alias("business_id"), "name")
    return raw_review.join(name_lookup, "business_id").select(
        *raw_review.columns, "name"
    )


def checkin_table(raw_checkin: DataFrame) -> DataFrame:
    """Add each check-in list's length and the date and weekday of its first entry."""
    df = raw_checkin.select(
        "business_id", "date", dates.leading_day("date").alias("date_only")
    )
    return df.withColumns(
        {
            "day_number": dates.weekday_number("date_only").cast("string"),
            "day": dayname("date_only"),
            "checkin_count": lists.count_pieces("date"),
        }
    )


def tip_table(raw_tip: DataFrame) -> DataFrame:
    """Add a ``tip_id`` surrogate key that is unique within one build and requires no shuffle."""
    return raw_tip.withColumn("tip_id", monotonically_increasing_id())


def user_table(raw_user: DataFrame) -> DataFrame:
    """Drop the compliment count columns that no report uses."""
    return raw_user.drop(*DROPPED_COMPLIMENTS)


def deduplicate_reviews(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per review with ``review_id`` and the given columns.

    Rows with the same ID are exact duplicates, so columns can be pruned before the shuffle.
    """
    return reviews.select("review_id", *columns).distinct()


def deduplicate_review_texts(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate like `deduplicate_reviews`, also keeping the ``text`` column.

    Shuffling all text to remove a few duplicates is expensive, so duplicate IDs are found from the
    ID column alone. If they are small enough to broadcast, only their rows are shuffled.
    """
    df = reviews.select("review_id", "text", *columns)
    counts = reviews.groupBy("review_id").count()
    duplicate_ids = materialize(counts.filter(col("count") > 1).select("review_id"))
    if not fits_broadcast(duplicate_ids):
        return df.distinct()
    duplicates = df.join(broadcast(duplicate_ids), "review_id", "left_semi")
    return df.join(broadcast(duplicate_ids), "review_id", "left_anti").union(
        duplicates.distinct()
    )

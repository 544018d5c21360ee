"""Consistency checks across datasets and between successive snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from reviewlake.functions.lists import items, join_matching_names
from reviewlake.functions.numbers import decimal_number, valid_stars, whole_number
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import (
    CATEGORY_COLUMNS,
    RESTAURANTS,
    deduplicate_reviews,
    has_restaurant_column,
    filter_by_category,
)
from reviewlake.session import create_local_dataframe
from reviewlake.sources.extracts import read_extract


def count_orphans(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null and orphaned foreign keys in ``children``, a mapping of names to tables.

    ``parents`` maps a key column to the table in which it is unique. Foreign keys are aggregated
    by value first, so a hot key enters the join only once per child table.
    """
    group_cols = ["table_name", "column_name"]
    foreign_keys = {
        name: [k for k in parents if k in df.columns] for name, df in children.items()
    }
    references = [
        df.unpivot([], foreign_keys[name], "column_name", "id").withColumn(
            "table_name", lit(name)
        )
        for name, df in children.items()
    ]
    parent_id_dfs = [
        df.unpivot([], [key], "column_name", "id") for key, df in parents.items()
    ]
    parent_ids = reduce(DataFrame.unionByName, parent_id_dfs).withColumn(
        "known", lit(True)
    )
    joined = (
        reduce(DataFrame.unionByName, references)
        .groupBy(*group_cols, "id")
        .count()
        .join(parent_ids, ["column_name", "id"], "left")
    )
    # Zero-count placeholder rows keep empty tables in the report.
    placeholders = create_local_dataframe(
        joined.sparkSession,
        [(name, key, 0) for name, keys in foreign_keys.items() for key in keys],
        "table_name string, column_name string, count bigint",
    )
    is_orphan = col("id").isNotNull() & col("known").isNull()
    return (
        joined.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(group_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("id").isNull(), col("count"))).alias("n_null"),
            F.sum(when(is_orphan, col("count")).otherwise(0)).alias("n_orphans"),
            count_if(is_orphan).alias("n_orphan_ids"),
        )
    )


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the null and duplicate values in a candidate key column.

    A value is *repeated* if it occurs in multiple rows, and *conflicting* if those rows differ.
    """
    row_hash = sha2(to_json(struct(*df.columns)), 256)
    key_counts = (
        df.groupBy(col(key).alias("value"), unhex(row_hash))
        .count()
        .groupBy("value")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
    )
    is_not_null = col("value").isNotNull()
    return key_counts.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(~is_not_null, col("n_rows"))).alias("n_null"),
        count_if(is_not_null & (col("n_rows") > 1)).alias("n_repeated"),
        count_if(is_not_null & (col("n_variants") > 1)).alias("n_conflicting"),
    ).fillna(0)


def compare_counters(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each business's stated review count and rating with those computed from reviews."""
    review_stats = (
        deduplicate_reviews(reviews, col("business_id").alias("b_id"), "stars")
        .groupBy("b_id")
        .agg(count("*").alias("n_reviews"), avg(valid_stars()).alias("mean"))
    )
    stated_reviews = whole_number("review_count")
    stated_star = decimal_number("star")
    n_reviews = coalesce("n_reviews", lit(0))
    nearest_half_star = floor(col("mean") * 2 + 0.5) / 2
    return businesses.join(review_stats, "b_id", "left").select(
        "b_id",
        stated_reviews.alias("stated_reviews"),
        n_reviews.alias("n_reviews"),
        (stated_reviews - n_reviews).alias("missing_reviews"),
        stated_star.alias("stated_star"),
        nearest_half_star.alias("found_star"),
        (stated_star == nearest_half_star).alias("star_agrees"),
    )


def compare_deliveries(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys with their last known values.

    ``changed_columns`` lists the columns that differ in a changed row, in alphabetical order.
    """
    value_cols = sorted(name for name in old_df.columns if name != key)
    before, after = col("before"), col("after")
    joined = old_df.select(key, struct(*value_cols).alias("before")).join(
        new_df.select(key, struct(*value_cols).alias("after")), key, "full"
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = join_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in value_cols}
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        key,
        change_type.alias("change_type"),
        when(change_type == "changed", changed_cols).alias("changed_columns"),
        *[coalesce(after, before)[name].alias(name) for name in value_cols],
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews, tips and check-ins that reference an unknown business or user."""
    children = ("raw_review", "raw_tip", "raw_checkin")
    parents = {"business_id": "raw_business", "user_id": "raw_user"}
    return count_orphans(
        {name: read_extract(spark, data_dir, name) for name in children},
        {key: read_extract(spark, data_dir, name) for key, name in parents.items()},
    )


def key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting business, user and review ids.

    The load does not enforce key constraints, but reports assume that business and user ids are
    unique and that rows sharing a review id are exact duplicates.
    """
    catalog = Catalog(spark, data_dir)
    tables = {
        "b_id": catalog.businesses(),
        "user_id": catalog.users(),
        "review_id": catalog.reviews(),
    }
    profiles = [
        profile_key(tables[key], key).select(lit(key).alias("key"), "*")
        for key in tables
    ]
    return reduce(DataFrame.unionByName, profiles)


def reconcile_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source site's review counts and ratings with the delivered reviews."""
    catalog = Catalog(spark, data_dir)
    return compare_counters(catalog.businesses(), catalog.reviews())


def missed_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List restaurants missing from ``business_rest`` due to category whitespace or position."""
    restaurants = filter_by_category(Catalog(spark, data_dir).businesses(), RESTAURANTS)
    exceeds_category_limit = array_position(items("categories"), RESTAURANTS) > len(
        CATEGORY_COLUMNS
    )
    reason = (
        when(exceeds_category_limit, "position").otherwise("spacing").alias("reason")
    )
    return restaurants.filter(~has_restaurant_column()).select(
        "b_id", "name", "categories", reason
    )


def business_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the businesses added, removed or changed in next month's snapshot."""
    old_df = read_extract(spark, data_dir, "raw_business")
    new_df = read_extract(spark, data_dir, "raw_business_next")
    changes = compare_deliveries(old_df, new_df, "business_id")
    return changes.select("business_id", "change_type", "changed_columns", "name")

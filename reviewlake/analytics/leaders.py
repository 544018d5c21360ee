"""Top-k rankings of businesses by rating, reviews and visits, and of users by activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
)

from reviewlake.functions.lists import distinct_items
from reviewlake.functions.numbers import decimal_number, whole_number
from reviewlake.functions.text import normalise_text
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import RESTAURANTS, filter_by_category, review_table
from reviewlake.operators.ranking import top_k, top_k_per_group


def _cast_numeric_columns(businesses: DataFrame) -> DataFrame:
    """Cast numbers stored as strings in the lake, where 9 would otherwise sort after 100."""
    numeric_cols = {
        "star": decimal_number("star"),
        "review_count": whole_number("review_count"),
    }
    return businesses.withColumns(numeric_cols)


def _rating_desc_order() -> list[Column]:
    return [desc_nulls_last("star"), desc_nulls_last("review_count"), asc("b_id")]


def get_top_rated_per_city(businesses: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest rated businesses per state and city, grouped case-insensitively."""
    city_keys = [
        normalise_text("state").alias("state"),
        normalise_text("city").alias("city"),
    ]
    with_city = _cast_numeric_columns(businesses.dropna(subset=["state", "city"]))
    ratings = with_city.select(*city_keys, "b_id", "name", "star", "review_count")
    return top_k_per_group(ratings, ["state", "city"], _rating_desc_order(), k)


def get_top_rated_overall(
    businesses: DataFrame, k: int, min_reviews: int = 0
) -> DataFrame:
    """Return the ``k`` highest rated businesses with ``review_count >= min_reviews``."""
    is_eligible = col("star").isNotNull() & (
        coalesce("review_count", lit(0)) >= min_reviews
    )
    eligible = _cast_numeric_columns(businesses).filter(is_eligible)
    return top_k(
        eligible.select("b_id", "name", "city", "star", "review_count"),
        _rating_desc_order(),
        k,
    )


def get_most_reviewed_per_category(businesses: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` businesses with the highest ``review_count`` in each category."""
    exploded = _cast_numeric_columns(businesses).select(
        explode(distinct_items("categories")).alias("category"),
        "b_id",
        "name",
        "review_count",
    )
    return top_k_per_group(
        exploded, ["category"], [desc_nulls_last("review_count"), "b_id"], k
    )


def get_most_visited_per_area(
    businesses: DataFrame, checkins: DataFrame, area_col: str
) -> DataFrame:
    """Return the business with the most check-ins for each value of ``area_col``."""
    visit_counts = checkins.groupBy(col("business_id").alias("b_id")).agg(
        F.sum("checkin_count").alias("n_visits")
    )
    joined = (
        businesses.select(area_col, "b_id", "name")
        .dropna(subset=area_col)
        .join(visit_counts, "b_id")
    )
    return top_k_per_group(joined, [area_col], [desc("n_visits"), "b_id"], 1).drop(
        "rank"
    )


def get_top_contributors(
    users: DataFrame, reviews: DataFrame, tips: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` known users with the highest combined review and tip count."""
    contributions = reviews.select("user_id", lit(True).alias("is_review")).unionByName(
        tips.select("user_id", lit(False).alias("is_review"))
    )
    counts = contributions.groupBy("user_id").agg(
        count_if("is_review").alias("n_reviews"),
        count_if(~col("is_review")).alias("n_tips"),
    )
    contributors = users.select("user_id", "name").join(counts, "user_id")
    return top_k(
        contributors, [(col("n_reviews") + col("n_tips")).desc(), "user_id"], k
    )


def top_restaurants_in_city(
    spark: SparkSession, data_dir: str, k: int = 10, city: str = ""
) -> DataFrame:
    """Report the ``k`` highest rated restaurants per city, optionally filtered to ``city``."""
    restaurants = filter_by_category(Catalog(spark, data_dir).businesses(), RESTAURANTS)
    if city:
        restaurants = restaurants.filter(
            normalise_text("city") == normalise_text(lit(city))
        )
    return get_top_rated_per_city(restaurants, k)


def highest_rated_businesses(
    spark: SparkSession, data_dir: str, k: int = 10, min_reviews: int = 0
) -> DataFrame:
    """Report the ``k`` highest rated businesses overall, breaking ties by most reviews."""
    return get_top_rated_overall(Catalog(spark, data_dir).businesses(), k, min_reviews)


def popular_by_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the ``k`` most reviewed businesses in each category."""
    return get_most_reviewed_per_category(Catalog(spark, data_dir).businesses(), k)


def most_visited_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most visited business per postal code, used as a proxy for neighbourhood."""
    catalog = Catalog(spark, data_dir)
    return get_most_visited_per_area(
        catalog.businesses(), catalog.checkins(), "postal_code"
    )


def most_active_users(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Report the top ``k`` users by number of tips plus reviews of known businesses."""
    catalog = Catalog(spark, data_dir)
    reviews = review_table(catalog.reviews(), catalog.businesses())
    return get_top_contributors(catalog.users(), reviews, catalog.tips(), k)

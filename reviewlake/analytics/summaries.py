"""Dashboard tables aggregated by business, and by state, city and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from reviewlake.analytics.visits import get_valid_visits
from reviewlake.functions.dates import leading_day, year_label
from reviewlake.functions.numbers import valid_stars
from reviewlake.functions.text import normalise_text
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_reviews
from reviewlake.scratch import new_folder
from reviewlake.sources.formats import replace_table

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%, using at most 16 KB.
SKETCH_PRECISION = 14


def _review_aggregates() -> list[Column]:
    return [
        count("*").alias("n_reviews"),
        count_distinct("user_id").alias("n_reviewers"),
        avg(valid_stars()).alias("avg_stars"),
    ]


def _select_business_cities(businesses: DataFrame) -> DataFrame:
    locations = businesses.select(
        "b_id", normalise_text("state"), normalise_text("city")
    )
    return locations.toDF("business_id", "state", "city")


def scorecard(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Return one row per business, aggregating each source to that grain before joining."""
    day = leading_day("date").alias("day")
    review_stats = (
        deduplicate_reviews(reviews, "business_id", "user_id", "stars", day)
        .groupBy("business_id")
        .agg(*_review_aggregates(), F.max("day").alias("last_review_day"))
    )
    tip_stats = tips.distinct().groupBy("business_id").agg(count("*").alias("n_tips"))
    visit_stats = (
        get_valid_visits(checkins)
        .groupBy("business_id")
        .agg(count("*").alias("n_visits"), F.max("visit_time").alias("last_visit"))
    )
    return (
        businesses.select(col("b_id").alias("business_id"), "name")
        .join(review_stats, "business_id", "left")
        .join(tip_stats, "business_id", "left")
        .join(visit_stats, "business_id", "left")
        .fillna(0, ["n_reviews", "n_reviewers", "n_tips", "n_visits"])
        .withColumnRenamed("business_id", "b_id")
    )


def roll_up_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Roll up review metrics by state, city and year. ``level`` identifies each row's grain."""
    year = F.year(leading_day("date")).alias("review_year")
    level = (
        when(grouping("state") == 1, "total")
        .when(grouping("city") == 1, "state")
        .when(grouping("review_year") == 1, "city")
        .otherwise("year")
    )
    return (
        deduplicate_reviews(reviews, "business_id", "user_id", "stars", year)
        .join(_select_business_cities(businesses), "business_id")
        .rollup("state", "city", "review_year")
        .agg(level.alias("level"), *_review_aggregates())
        .select(
            "level",
            "state",
            "city",
            "review_year",
            "n_reviews",
            "n_reviewers",
            "avg_stars",
        )
    )


def estimate_distinct_reviewers(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Estimate the distinct reviewer count per city, by year and across all years (``all``).

    Only HyperLogLog sketches are aggregated. Yearly sketches are merged for the all-years estimate.
    """
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        reviews.select(
            "business_id", "user_id", year_label(leading_day("date")).alias("year")
        )
        .dropna()
        .join(_select_business_cities(businesses).dropna(), "business_id")
        .groupBy("state", "city", "year")
        .agg(sketch.alias("sketch"))
        .withColumn("period", explode(array("year", lit("all"))))
        .groupBy("state", "city", "period")
        .agg(estimate.alias("approx_reviewers"))
    )


def business_scorecard(spark: SparkSession, data_dir: str, path: str = "") -> DataFrame:
    """Write the dashboard table of review, tip and visit metrics for each business."""
    catalog = Catalog(spark, data_dir)
    metrics = scorecard(
        catalog.businesses(), catalog.reviews(), catalog.tips(), catalog.checkins()
    )
    return replace_table(metrics, path or new_folder(spark, "scorecard"))


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review metrics by state, city and year, with subtotals and a grand total."""
    catalog = Catalog(spark, data_dir)
    return roll_up_reviews(catalog.reviews(), catalog.businesses())


def approx_reviewers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distinct reviewer count per city, by year and across all years."""
    catalog = Catalog(spark, data_dir)
    return estimate_distinct_reviewers(catalog.reviews(), catalog.businesses())

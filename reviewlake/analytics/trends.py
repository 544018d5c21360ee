"""Review trends over time for each business.

Reviews are aggregated by month or day before applying window functions, so the size of each
business's window partition is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, month, unix_date, year

from reviewlake.functions.dates import leading_day, month_label
from reviewlake.functions.numbers import valid_stars
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_reviews


def _select_dated_ratings(reviews: DataFrame) -> DataFrame:
    columns = (
        "business_id",
        leading_day("date").alias("review_day"),
        valid_stars().alias("stars"),
    )
    return deduplicate_reviews(reviews, *columns).dropna(
        subset=["business_id", "review_day"]
    )


def compute_rating_trend(reviews: DataFrame) -> DataFrame:
    """Compute monthly, rolling 12-month and cumulative mean ratings for each business."""
    month_number = (year("review_day") * 12 + month("review_day")).alias("month_number")
    monthly_stats = (
        _select_dated_ratings(reviews)
        .dropna(subset="stars")
        .groupBy(
            "business_id", month_label("review_day").alias("review_month"), month_number
        )
        .agg(count("*").alias("n_reviews"), F.sum("stars").alias("total"))
    )
    month_window = Window.partitionBy("business_id").orderBy("month_number")

    def mean_over(window: WindowSpec) -> Column:
        return F.sum("total").over(window) / F.sum("n_reviews").over(window)

    return monthly_stats.select(
        "business_id",
        "review_month",
        "n_reviews",
        (col("total") / col("n_reviews")).alias("avg_stars"),
        mean_over(month_window.rangeBetween(-11, 0)).alias("avg_stars_12m"),
        mean_over(month_window).alias("avg_stars_to_date"),
    )


def find_bursts(
    reviews: DataFrame, min_reviews: int, factor: int, days_before: int
) -> DataFrame:
    """Return days with at least ``min_reviews`` and ``factor`` times the trailing daily mean."""
    daily_stats = (
        _select_dated_ratings(reviews)
        .groupBy("business_id", "review_day")
        .agg(count("*").alias("n_reviews"), avg("stars").alias("avg_stars"))
    )
    day_window = Window.partitionBy("business_id").orderBy(unix_date("review_day"))
    n_before = coalesce(
        F.sum("n_reviews").over(day_window.rangeBetween(-days_before, -1)), lit(0)
    )
    n_reviews = col("n_reviews")
    return daily_stats.select(
        "business_id",
        "review_day",
        "n_reviews",
        n_before.alias("n_before"),
        "avg_stars",
    ).filter(
        (n_reviews >= min_reviews)
        & (n_reviews * days_before >= col("n_before") * factor)
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly, rolling 12-month and cumulative mean ratings for each business."""
    return compute_rating_trend(Catalog(spark, data_dir).reviews())


def review_bursts(
    spark: SparkSession,
    data_dir: str,
    min_reviews: int = 5,
    factor: int = 5,
    days_before: int = 30,
) -> DataFrame:
    """Report spikes in a business's daily review count, which may distort its rating."""
    return find_bursts(
        Catalog(spark, data_dir).reviews(), min_reviews, factor, days_before
    )

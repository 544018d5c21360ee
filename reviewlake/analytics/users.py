"""User activity, cohort retention and comparisons between user segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, try_divide, when

from reviewlake.functions.dates import (
    wall_clock_seconds,
    exact_time,
    leading_day,
    year_label,
)
from reviewlake.functions.lists import has_item
from reviewlake.functions.numbers import valid_stars
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import deduplicate_reviews, review_table
from reviewlake.operators.timelines import as_of_join


def build_review_history(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Return reviews of known businesses with the business name and, if available, user name."""
    user_names = users.select("user_id", col("name").alias("user_name"))
    return (
        review_table(reviews, businesses)
        .join(user_names, "user_id", "left")
        .select(
            "user_id", "user_name", "review_id", "business_id", "name", "stars", "date"
        )
    )


def retention(users: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Compute the share of each yearly cohort that wrote a review or tip, by years since signup."""
    cohort_year = F.year(leading_day("member_since")).alias("cohort_year")
    user_cohorts = users.select("user_id", cohort_year).dropna()
    cohort_sizes = user_cohorts.groupBy("cohort_year").agg(
        count("*").alias("cohort_size")
    )
    contributions = reviews.select("user_id", "date").unionByName(
        tips.select("user_id", "date")
    )
    active_counts = (
        contributions.select("user_id", F.year(leading_day("date")).alias("year"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(col("year") >= col("cohort_year"))
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_since"))
        .agg(count("*").alias("n_active"))
    )
    retention_rate = col("n_active") / col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_year").select(
        "cohort_year",
        "years_since",
        "cohort_size",
        "n_active",
        retention_rate.alias("retention"),
    )


def compare_elite_reviews(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate review metrics by year and by whether the user was elite in that year.

    Reviews are pre-aggregated by user and year, so prolific users do not skew the join.
    """
    metrics = {
        "stars": valid_stars(),
        "useful": when(col("useful") >= 0, col("useful").cast("double")),
        "length": length("text"),
    }
    year = year_label(leading_day("date")).alias("year")
    user_year_stats = (
        deduplicate_reviews(
            reviews,
            "user_id",
            year,
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .dropna(subset="year")
        .groupBy("user_id", "year")
        .agg(
            count("*").alias("n_reviews"),
            *[F.sum(name).alias(f"sum_{name}") for name in metrics],
            *[count(name).alias(f"n_{name}") for name in metrics],
        )
    )
    means = [
        try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"avg_{name}")
        for name in metrics
    ]
    return (
        user_year_stats.join(users.select("user_id", "elite"), "user_id")
        .groupBy(
            col("year").cast("int").alias("review_year"),
            has_item("elite", col("year")).alias("is_elite"),
        )
        .agg(F.sum("n_reviews").alias("n_reviews"), count("*").alias("n_users"), *means)
    )


def with_prior_review(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """As-of join each tip to the same user's latest review of that business, if any."""
    join_keys = ["user_id", "business_id"]
    event_time = exact_time("date").alias("time")
    joined = as_of_join(
        tips.select(*join_keys, "date", "text", event_time),
        reviews.select(*join_keys, event_time, "review_id", "stars"),
        join_keys,
        "time",
    )
    elapsed_seconds = wall_clock_seconds("time") - wall_clock_seconds("prior.time")
    return joined.select(
        *join_keys,
        "date",
        "text",
        "prior.review_id",
        "prior.stars",
        elapsed_seconds.alias("seconds_after"),
    )


def user_review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's review and rating history, with user and business names."""
    catalog = Catalog(spark, data_dir)
    return build_review_history(
        catalog.reviews(), catalog.businesses(), catalog.users()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly retention for each signup cohort, based on review and tip activity."""
    catalog = Catalog(spark, data_dir)
    return retention(catalog.users(), catalog.reviews(), catalog.tips())


def elite_vs_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reviews by each year's elite users with those by other users."""
    catalog = Catalog(spark, data_dir)
    return compare_elite_reviews(catalog.reviews(), catalog.users())


def tip_prior_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tip with the user's latest review of that business as of the tip's timestamp."""
    catalog = Catalog(spark, data_dir)
    return with_prior_review(catalog.tips(), catalog.reviews())

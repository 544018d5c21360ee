"""Check-in patterns over time and how they compare with opening hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayname,
    desc,
    explode_outer,
    hour,
    inline,
    posexplode,
    trim,
    trunc,
    when,
)

from reviewlake.functions import dates, lists
from reviewlake.functions.hours import (
    has_opening_period,
    is_open_at,
    parse_opening_periods,
)
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.ranking import top_k_per_group


def explode_checkins(checkins: DataFrame) -> DataFrame:
    """Explode check-in lists into one row per item. ``visit_time`` is null if parsing fails."""
    exploded_items = posexplode(lists.pieces("date")).alias("position", "piece")
    visit_time = dates.exact_time(trim("piece")).alias("visit_time")
    return checkins.select("business_id", exploded_items).select(
        "business_id", "position", visit_time
    )


def get_valid_visits(checkins: DataFrame) -> DataFrame:
    """Return visits with a non-null ``business_id`` and ``visit_time``."""
    # The generator blocks predicate pushdown, so the filter does not parse the timestamp again.
    visit_time = explode_outer(array("visit_time")).alias("visit_time")
    return explode_checkins(checkins).select("business_id", visit_time).dropna()


def count_visits_per_period(checkins: DataFrame) -> DataFrame:
    """Count visits per business at three grains: ``day``, ``weekday`` and ``month``."""
    day = col("visit_time").cast("date")
    grains = {"day": day, "weekday": dayname(day), "month": trunc(day, "month")}
    grain = coalesce(*[when(col(name).isNotNull(), name) for name in grains])
    period = coalesce(col("day").cast("string"), "weekday", dates.month_label("month"))
    return (
        get_valid_visits(checkins)
        .withColumns(grains)
        .groupingSets(
            [("business_id", name) for name in grains], "business_id", *grains
        )
        .agg(count("*").alias("n"))
        .select("business_id", grain.alias("grain"), period.alias("period"), "n")
    )


def get_peak_hours(checkins: DataFrame, k: int) -> DataFrame:
    """Return each business's ``k`` busiest hours of the week, with their share of its visits."""
    visit_time = col("visit_time")
    hour_keys = dates.weekday_number(visit_time).alias("day_number"), hour(
        visit_time
    ).alias("hour")
    hourly_counts = (
        get_valid_visits(checkins)
        .groupBy("business_id", *hour_keys)
        .agg(count("*").alias("n_visits"))
    )
    share = col("n_visits") / F.sum("n_visits").over(Window.partitionBy("business_id"))
    sort_order = [desc("n_visits"), "day_number", "hour"]
    return top_k_per_group(
        hourly_counts.withColumn("share", share), ["business_id"], sort_order, k
    )


def find_late_opening_periods(businesses: DataFrame, cutoff: str) -> DataFrame:
    """Return ``(b_id, day, hours)`` for periods that end after that day's ``cutoff`` (HH:MM)."""
    cutoff_time = datetime.strptime(cutoff, "%H:%M")
    cutoff_minutes = cutoff_time.hour * 60 + cutoff_time.minute
    periods = businesses.select("b_id", inline(parse_opening_periods("hours")))
    return periods.filter(col("closes") > cutoff_minutes).select("b_id", "day", "hours")


def count_visits_outside_hours(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count visits outside opening hours for each business that has both hours and visits.

    Visits are pre-aggregated by minute of the week to bound the rows per business in the join.
    """
    minute = dates.minute_of_week("visit_time").alias("minute")
    minute_counts = (
        get_valid_visits(checkins)
        .groupBy(col("business_id").alias("b_id"), minute)
        .count()
    )
    with_hours = businesses.filter(has_opening_period("hours"))
    schedules = with_hours.select(
        "b_id", parse_opening_periods("hours").alias("periods")
    )
    outside_count = when(is_open_at("periods", "minute"), 0).otherwise(col("count"))
    return (
        minute_counts.join(schedules, "b_id")
        .groupBy("b_id")
        .agg(F.sum("count").alias("n_visits"), F.sum(outside_count).alias("n_outside"))
    )


def explode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode check-in lists into one row per visit, with a parsed timestamp."""
    return explode_checkins(Catalog(spark, data_dir).checkins())


def checkin_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each business's check-in counts by day, weekday and month."""
    return count_visits_per_period(Catalog(spark, data_dir).checkins())


def busiest_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Report the ``k`` busiest hours of the week for each business."""
    return get_peak_hours(Catalog(spark, data_dir).checkins(), k)


def open_after(spark: SparkSession, data_dir: str, cutoff: str = "22:00") -> DataFrame:
    """Report which businesses stay open after ``cutoff``, and on which days of the week."""
    return find_late_opening_periods(Catalog(spark, data_dir).businesses(), cutoff)


def visits_outside_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report check-in counts outside the listed opening hours, which may indicate wrong hours."""
    catalog = Catalog(spark, data_dir)
    return count_visits_outside_hours(catalog.businesses(), catalog.checkins())

"""Operators over each key's events in time order.

Rows are first aggregated into time buckets, so the amount one task sorts for a key is bounded by
the time range rather than by the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, struct

from reviewlake.functions.dates import wall_clock_seconds
from reviewlake.scratch import materialize


def as_of_join(
    probes: DataFrame, events: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Add ``prior`` to each probe: the latest event with the same keys at or before its time.

    ``prior`` is a struct of the event's time and remaining columns, which also break ties, smallest
    first. It is null if there is no such event, or if the probe has a null key or time.
    """
    time_keys = [*keys, time_col]
    queries = probes.select(*time_keys, lit(True).alias("_asked"))
    # Most events have keys that are never probed, so filter them out early with a semi join.
    relevant = materialize(
        events.join(materialize(queries.select(*keys).distinct()), keys, "semi")
    )
    event = struct(
        time_col, *[name for name in events.columns if name not in time_keys]
    )
    timeline = (
        relevant.select(*time_keys, event.alias("_event"))
        .unionByName(queries, allowMissingColumns=True)
        .dropna(subset=time_keys)
        .groupBy(time_keys)
        .agg(F.min("_event").alias("_event"), F.max("_asked").alias("_asked"))
        .withColumn("_day", col(time_col).cast("date"))
    )
    day_keys = [*keys, "_day"]
    intraday_window = Window.partitionBy(day_keys).orderBy(time_col)
    daily_window = Window.partitionBy(*keys).orderBy("_day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_forward = (
        timeline.groupBy(day_keys)
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
        .withColumn("_earlier", F.max("_event").over(prior_days_window))
        .filter("_asked")
        .select(*day_keys, "_earlier")
    )
    matches = (
        timeline.join(carried_forward, day_keys)
        .withColumn(
            "prior", coalesce(F.max("_event").over(intraday_window), "_earlier")
        )
        .filter(col("_asked") & col("prior").isNotNull())
        .select(*time_keys, "prior")
    )
    return probes.join(matches, time_keys, "left").select(*probes.columns, "prior")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Merge each key's spans that overlap or are within ``gap_seconds``, summing other columns.

    A single event is a zero-length span. The output can be merged incrementally with new spans.
    """
    sum_cols = [
        name for name in spans.columns if name not in (*keys, start_col, end_col)
    ]
    aggregates = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
    aggregates += [F.sum(name).alias(name) for name in sum_cols]

    # Buckets are one gap wide, so spans that start in the same bucket always merge.
    bucket = floor(wall_clock_seconds(start_col) / max(gap_seconds, 1))
    buckets = spans.groupBy(*keys, bucket.alias("_slot")).agg(*aggregates)

    window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end = F.max(wall_clock_seconds(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_breaks", wall_clock_seconds(start_col) - prev_max_end > gap_seconds
        )
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )

"""Parse opening hours from dictionary strings such as ``{'Friday': '18:0-2:0'}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    exists,
    find_in_set,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.functions.dates import MINUTES_PER_DAY, MINUTES_PER_WEEK

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]"
_ENTRY_PATTERN = (
    rf"""(['"])({"|".join(WEEKDAYS)})\1: *(['"])({_TIME_PATTERN}-{_TIME_PATTERN})\3"""
)


def has_opening_period(hours: ColumnOrName) -> Column:
    """Check whether the opening hours contain at least one valid entry."""
    return as_column(hours).rlike(_ENTRY_PATTERN)


def parse_opening_periods(hours: ColumnOrName) -> Column:
    """Parse distinct valid entries into an array of ``(day, hours, weekday, opens, closes)``.

    Entries are matched independently, so ``None`` or ``'closed'`` does not invalidate other days.
    ``weekday`` is 0 for Monday. ``opens`` and ``closes`` are minutes since the start of that day;
    a closing time at or before the opening time falls on the next day.
    """
    entries = regexp_extract_all(hours, lit(_ENTRY_PATTERN), 0)
    tokens = transform(entries, lambda entry: regexp_extract_all(entry, lit(r"\w+"), 0))
    return transform(array_distinct(tokens), _parse_period)


def _parse_period(tokens: Column) -> Column:
    day, from_hour, from_minute, to_hour, to_minute = (
        tokens[index] for index in range(5)
    )
    opens = from_hour.cast("int") * 60 + from_minute.cast("int")
    closes = to_hour.cast("int") * 60 + to_minute.cast("int")
    time_strings = concat_ws(":", from_hour, from_minute), concat_ws(
        ":", to_hour, to_minute
    )
    return struct(
        day.alias("day"),
        concat_ws("-", *time_strings).alias("hours"),
        (find_in_set(day, lit(",".join(WEEKDAYS))) - 1).alias("weekday"),
        opens.alias("opens"),
        when(closes <= opens, closes + MINUTES_PER_DAY)
        .otherwise(closes)
        .alias("closes"),
    )


def is_open_at(periods: ColumnOrName, week_minute: ColumnOrName) -> Column:
    """Check whether a minute of the week falls in any period, wrapping from Sunday to Monday."""

    def contains_minute(period: Column) -> Column:
        start = period["weekday"] * MINUTES_PER_DAY + period["opens"]
        elapsed = pmod(as_column(week_minute) - start, MINUTES_PER_WEEK)
        return elapsed < period["closes"] - period["opens"]

    return exists(periods, contains_minute)

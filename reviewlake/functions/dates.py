"""Date and timestamp expressions. As in the source data, times are local with no time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    minute,
    second,
    substring,
    unix_date,
    weekday,
    when,
)

from reviewlake.functions import ColumnOrName, as_column

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY
SECONDS_PER_DAY = 60 * MINUTES_PER_DAY

# Spark casts accept many formats, so a regex checks the format and the cast rejects invalid dates.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def leading_day(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` prefix as a date, ignoring any trailing text."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(_DATE_PATTERN), prefix.try_cast("date"))


def exact_time(text: ColumnOrName) -> Column:
    """Parse a timestamp if the entire string is a valid ``yyyy-MM-dd HH:mm:ss``."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def year_label(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy``."""
    return substring(as_column(day).cast("string"), 1, 4)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(day).cast("string"), 1, 7)


def minute_of_week(ts: ColumnOrName) -> Column:
    """Return the number of whole minutes since Monday 00:00."""
    return weekday(ts) * MINUTES_PER_DAY + hour(ts) * 60 + minute(ts)


def wall_clock_seconds(ts: ColumnOrName) -> Column:
    """Return seconds since 1970-01-01 in local time, ignoring daylight saving transitions."""
    epoch_days = unix_date(as_column(ts).cast("date")).cast("long")
    return epoch_days * SECONDS_PER_DAY + hour(ts) * 3600 + minute(ts) * 60 + second(ts)

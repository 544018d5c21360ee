"""Numeric string parsing and star rating validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, greatest, isnan, least, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from reviewlake.functions import ColumnOrName, as_column

MIN_STARS = 1.0
NEUTRAL_STARS = 3.0
MAX_STARS = 5.0


def decimal_number(text: ColumnOrName) -> Column:
    """Parse plain decimal notation as a double. Exponents, whitespace and ``NaN`` yield null."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as a bigint. The length limit prevents overflow."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a numeric string such as ``12.0`` or ``1e2`` as a bigint if it is an integer."""
    text = as_column(text)
    parsed = when(text.rlike(r"\A\s*[-+.0-9eE]+\s*\z"), text.try_cast("decimal(38,18)"))
    return when(parsed == floor(parsed), parsed.try_cast("bigint"))


def null_outside_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Replace NaN and values outside the inclusive range with null."""
    value = as_column(value)
    return when(value.between(low, high), value)


def valid_stars(stars: ColumnOrName = "stars") -> Column:
    """Replace out-of-range ratings with null so that aggregates ignore them."""
    return null_outside_range(stars, MIN_STARS, MAX_STARS)


def clamp_stars(estimate: ColumnOrName) -> Column:
    """Clamp an estimated rating to the valid range."""
    return least(greatest(estimate, lit(MIN_STARS)), lit(MAX_STARS))


def is_positive(stars: ColumnOrName = "stars") -> Column:
    """Check for a rating above three stars, excluding NaN, which Spark orders above all numbers."""
    return (as_column(stars) > NEUTRAL_STARS) & ~isnan(stars)


def is_nan(value: ColumnOrName, data_type: DataType) -> Column:
    """Check whether a value of any type is a floating-point NaN or its string representation."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return isnan(value)
    if isinstance(data_type, StringType):
        return coalesce(as_column(value).rlike(r"(?i)\A *nan *\z"), lit(False))
    return lit(False)

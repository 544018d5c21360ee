"""Expressions for comma-separated lists, such as categories, friends, years and visits.

A *piece* is a raw token from splitting on commas. An *item* is a token with spaces trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    get,
    lit,
    size,
    split,
    transform,
    trim,
    when,
)

from reviewlake.functions import ColumnOrName, as_column

SEPARATOR = ","


def pieces(text: ColumnOrName) -> Column:
    """Split a list into untrimmed tokens, preserving order and empty strings."""
    return split(text, SEPARATOR)


def item_at(text: ColumnOrName, index: int) -> Column:
    """Return the untrimmed token at a zero-based index, or null if out of bounds."""
    return get(split(text, SEPARATOR, index + 2), index)


def count_pieces(text: ColumnOrName) -> Column:
    """Count the tokens in a list, returning 0 for a null or empty string."""
    return when(as_column(text) != "", size(pieces(text))).otherwise(0)


def items(text: ColumnOrName) -> Column:
    """Split a list into trimmed items, preserving order and empty strings."""
    return transform(pieces(text), lambda token: trim(token))


def distinct_items(text: ColumnOrName) -> Column:
    """Return the distinct non-empty items."""
    return array_remove(array_distinct(items(text)), "")


def has_item(text: ColumnOrName, item: Column | str) -> Column:
    """Check whether the list contains an exact match for ``item``, a string literal or Column."""
    return coalesce(array_contains(items(text), item), lit(False))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Comma-join the names whose condition is true, in order. Return an empty string if none is."""
    return concat_ws(
        SEPARATOR, *[when(cond, name) for name, cond in conditions.items()]
    )

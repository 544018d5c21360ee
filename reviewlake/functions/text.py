"""Text normalisation and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from reviewlake.functions import ColumnOrName


def normalise_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text so that variants of a place name compare equal."""
    return lower(trim(text))


def words(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase sequences of Unicode letters. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase a name and remove non-alphanumeric characters."""
    return regexp_replace(lower(name), r"[^\p{L}0-9]", "")

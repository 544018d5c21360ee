"""Flatten the attributes dropped from the business table, such as parking, into their own table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    from_json,
    inline,
    lit,
    map_entries,
    overlay,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reviewlake.sources.extracts import read_extract
from reviewlake.sources.json_lines import parse_objects

# Attributes arrive as JSON or as Python dict strings, whose boolean and null literals differ.
_PYTHON_TO_JSON_LITERALS = {"True": "true", "False": "false", "None": "null"}
_JSON_OPTIONS = {"allowSingleQuotes": "true"}

_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|\w++|[^\w"']++|."""
_BYTE_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x"

# Prepended to every string so that one resembling an object or array is not parsed as nested JSON.
_STRING_MARKER = "_"


def flatten_attributes(raw_business: DataFrame) -> DataFrame:
    """Flatten nested attributes into one ``(b_id, attribute, value)`` row per non-null leaf.

    Values are returned as strings, and nested attributes use paths like ``Rooms[0].seats``. Input
    that is not a dictionary produces no rows.
    """
    text = col("line")
    root = array(struct(lit("").alias("path"), text.alias("value")))
    levels = array_repeat(lit(0), regexp_count(text, lit(r"[{\[]")))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, _expand_node))
    )
    json_df = raw_business.select(
        "business_id", _python_literal_to_json(col("attributes")).alias("line")
    )
    return (
        parse_objects(json_df, StructType(), _JSON_OPTIONS)
        .filter(col("record").isNotNull())
        .select("business_id", inline(leaves))
        .select(
            col("business_id").alias("b_id"),
            substr("path", lit(2)).alias("attribute"),
            regexp_replace("value", f"^{_STRING_MARKER}", "").alias("value"),
        )
        .dropna()
    )


def _python_literal_to_json(text: Column) -> Column:
    """Convert Python literals and escapes to JSON and prefix strings with ``_STRING_MARKER``."""

    def convert_token(token: Column) -> Column:
        escaped = regexp_replace(token, _BYTE_ESCAPE_PATTERN, r"$1\\u00")
        marked = regexp_replace(escaped, "^[\"']", f"$0{_STRING_MARKER}")
        return coalesce(
            *(when(token == old, new) for old, new in _PYTHON_TO_JSON_LITERALS.items()),
            marked,
        )

    tokens = regexp_extract_all(
        regexp_replace(text, r"\A\s+", ""), lit(_TOKEN_PATTERN), 0
    )
    return array_join(transform(tokens, convert_token), "")


def _expand_node(node: Column) -> Column:
    """Return the children of an object or array node, or a single-element array for a leaf."""

    def make_child(path_segment: Column, value: Column) -> Column:
        return struct(
            concat(node["path"], path_segment).alias("path"), value.alias("value")
        )

    def parse_value(schema: str) -> Column:
        return from_json(node["value"], schema, _JSON_OPTIONS)

    members = transform(
        map_entries(parse_value("map<string,string>")),
        lambda member: make_child(overlay(member["key"], lit("."), 1), member["value"]),
    )
    items = transform(
        parse_value("array<string>"),
        lambda x, i: make_child(format_string("[%d]", i), x),
    )
    return (
        when(node["value"].startswith("{"), coalesce(members, array()))
        .when(node["value"].startswith("["), items)
        .otherwise(array(node))
    )


def business_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per business and attribute, for use in filters and joins."""
    return flatten_attributes(read_extract(spark, data_dir, "raw_business"))

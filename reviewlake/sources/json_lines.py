"""Strict parsing of text lines that should each contain one JSON object."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    from_json,
    get,
    inline_outer,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from reviewlake.functions.lists import SEPARATOR
from reviewlake.sources.formats import JSON_READ_OPTIONS

_SENTINEL_FIELD = "_seal"
_STRICT = {
    **JSON_READ_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}

# Fields formatted according to their JSON type when they match the pattern: categories may be a
# JSON array, and coordinates near zero must not be converted to scientific notation.
_TYPE_SENSITIVE_FIELDS = {"categories": r"\A\[", "latitude": "E", "longitude": "E"}


def parse_objects(
    lines: DataFrame,
    schema: StructType | MapType,
    reader_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``line`` into ``record``, which is null unless the line is one object matching the schema.

    Spark's parser ignores anything after the first value. To detect trailing content, each line is
    wrapped in an array with a sentinel derived from its hash. The sentinel is the second element
    only if the line is exactly one value. ``reader_options`` overrides the strict defaults.
    """
    line_hash = xxhash64("line").cast("string")
    wrapped = concat(
        lit('{"_values":['),
        "line",
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        line_hash,
        lit('"}]}'),
    )
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])
    wrapper_schema = (
        StructType().add("_values", ArrayType(schema)).add("_fault", StringType())
    )
    options = _STRICT | dict(reader_options or {})
    # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream use.
    parsed = lines.select(
        "*", inline_outer(array(from_json(wrapped, wrapper_schema, options)))
    )
    is_valid = col("_fault").isNull() & (
        get("_values", 1)[_SENTINEL_FIELD] == line_hash
    )
    return parsed.select(
        *lines.columns, when(is_valid, get("_values", 0)).alias("record")
    )


def parse_as_text(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Call `parse_objects` with an all-string schema, which accepts any JSON object."""
    return parse_objects(
        lines, StructType([StructField(name, StringType()) for name in fields])
    )


def parse_typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``line`` with a ``malformed`` flag and the schema's columns, skipping blank lines.

    A line that is not a JSON object or has a type mismatch is flagged, and its parsed fields are null.
    """
    non_blank_lines = lines.filter(btrim("line", lit(" \t")) != "")
    return parse_objects(non_blank_lines, schema).select(
        *lines.drop("line").columns,
        col("record").isNull().alias("malformed"),
        *[col("record")[name].alias(name) for name in schema.names],
    )


def parse_text_records(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each JSON object into a row of strings for CSV output, dropping all other lines.

    Nested values become JSON strings, except that a categories array becomes a delimited string.
    """
    objects = parse_as_text(lines, fields).filter(col("record").isNotNull())
    return objects.select(*(_field_text(name).alias(name) for name in fields))


def parse_variant_field(name: str) -> Column:
    """Reparse one field of ``line`` as a variant, or return null if a variant cannot represent it."""
    return from_json("line", StructType().add(name, VariantType()), _STRICT)[name]


def _field_text(name: str) -> Column:
    text = col("record")[name]
    if name not in _TYPE_SENSITIVE_FIELDS:
        return text
    needs_reparse = text.rlike(_TYPE_SENSITIVE_FIELDS[name])
    return coalesce(when(needs_reparse, _variant_text(parse_variant_field(name))), text)


def _variant_text(value: Column) -> Column:
    data_type = schema_of_variant(value)
    return (
        when(data_type == "STRING", value.try_cast("string"))
        .when(
            data_type.startswith("ARRAY"),
            array_join(value.try_cast("array<string>"), SEPARATOR),
        )
        .when(data_type != "VOID", to_json(value))
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the top-level fields of each ``dataset``, with their types and non-null counts.

    A mix of integers and floats widens to ``double``; any other mix falls back to ``string``.
    """
    # Parsed as strings, 5 and "5" are identical, so insert a space after each string value's opening
    # quote. If the pattern matches a closing quote instead, the space is insignificant whitespace.
    marked_lines = lines.select(
        "dataset", regexp_replace("line", r'(:\s*")', "$1 ").alias("line")
    )
    records = parse_objects(marked_lines, MapType(StringType(), StringType()))
    keys = map_keys("record")
    # For duplicate keys within a line, keep the last value.
    has_later_duplicate = array_contains(
        F.slice(keys, col("pos") + 2, size(keys)), col("key")
    )
    entries = (
        records.withColumn("has_repeats", size(array_distinct(keys)) < size(keys))
        .select("*", posexplode_outer("record"))
        .filter(col("key").isNotNull() & ~(col("has_repeats") & has_later_duplicate))
    )
    field_stats = (
        entries.groupBy(
            "dataset",
            col("key").alias("field"),
            _infer_json_type("value").alias("type"),
        )
        .agg(count("value").alias("n"))
        .groupBy("dataset", "field")
        .agg(
            sort_array(collect_list("type")).alias("types"),
            F.sum("n").alias("n_values"),
        )
    )
    data_type = (
        when(size("types") == 1, get("types", 0))
        .when(col("types") == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return field_stats.select(
        "dataset", "field", data_type.alias("data_type"), "n_values"
    )


def _infer_json_type(marked_col: str) -> Column:
    value = col(marked_col)
    return (
        when(value.startswith(" "), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "bigint")
        .when(value.isNotNull(), "double")
    )

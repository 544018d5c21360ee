"""Schema drift detection: extra or missing fields that a load would silently drop or leave null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    map_keys,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from reviewlake.scratch import materialize
from reviewlake.sources import downloads, json_lines
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.schemas import DATASETS


def detect_schema_drift(raw_lines: DataFrame) -> DataFrame:
    """Return, per file, the fields that are ``undeclared`` or ``absent`` in any JSON object.

    Each line is parsed once and yields one entry per drifted field, plus a null sentinel entry.
    Counting the sentinels gives the file's ``n_objects``.
    """

    def tag_fields(fields: Column, drift_type: str) -> Column:
        drift_col = lit(drift_type).alias("drift")
        return transform(fields, lambda field: struct(field.alias("field"), drift_col))

    fields_by_dataset = (
        when(col("dataset") == n, lit(s.names)) for n, s in DATASETS.items()
    )
    expected_fields = coalesce(*fields_by_dataset)
    actual_fields = map_keys("record")
    entries = concat(
        tag_fields(array_except(actual_fields, expected_fields), "undeclared"),
        tag_fields(array_except(expected_fields, actual_fields), "absent"),
        array(lit(None)),
    )
    lines = downloads.with_datasets(raw_lines)
    counts = materialize(
        json_lines.parse_objects(lines, MapType(StringType(), StringType()))
        .filter(col("record").isNotNull())
        .select("dataset", "file_name", "byte_offset", inline(entries))
        .groupBy("dataset", "file_name", "field", "drift")
        .agg(count("*").alias("n_lines"), F.min("byte_offset").alias("first_offset"))
    )
    is_total = col("field").isNull()
    totals = counts.filter(is_total).select(
        "file_name", col("n_lines").alias("n_objects")
    )
    return (
        counts.filter(~is_total)
        .join(totals, "file_name")
        .select(
            "dataset",
            "file_name",
            "field",
            "drift",
            "n_lines",
            "n_objects",
            "first_offset",
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the downloaded files, with the number of affected lines."""
    return detect_schema_drift(read_extract(spark, data_dir, "download_lines"))

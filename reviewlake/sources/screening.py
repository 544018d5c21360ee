"""Validation that splits input lines into accepted records and quarantined lines."""

from __future__ import annotations

from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, schema_of_variant, when
from pyspark.sql.types import StructType

from reviewlake.sources import json_lines
from reviewlake.sources.schemas import DATASETS, OWN_IDS

# Matches text that may have been parsed from a non-string JSON value.
_MAYBE_NON_STRING = r'\A([\[{"]|([-+.0-9eE]+|true|false)\z)'


class ScreeningResult(NamedTuple):
    """The ``accepted`` lines with their ``record``, and the ``quarantined`` lines with a ``reason``."""

    accepted: DataFrame
    quarantined: DataFrame


class InvalidFileTracker:
    """Tracks which files contain rejected lines, observed during the first action on accepted lines."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, lines: DataFrame, is_rejected: Column) -> DataFrame:
        """Attach an observation to ``lines`` that collects the ``file_name`` of rejected lines."""
        invalid_files = collect_set(when(is_rejected, col("file_name"))).alias("names")
        return lines.observe(
            self._observation, invalid_files, count("*").alias("n_lines")
        )

    def narrow(self, lines: DataFrame) -> DataFrame:
        """Filter ``lines`` to the files with rejected lines. Call this after the action completes.

        Spark may skip a join's input when either side is empty. The observation then reports zero
        lines or no metrics, so every file has to be scanned.
        """
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            return lines
        return (
            lines.filter(col("file_name").isin(metrics["names"]))
            if metrics.get("n_lines")
            else lines
        )


def screen(
    lines: DataFrame,
    dataset: str,
    schema: StructType | None = None,
    strict: bool = False,
    faults: InvalidFileTracker | None = None,
) -> ScreeningResult:
    """Validate that each ``line`` is one JSON object matching the schema, with its primary key if any.

    Quarantine reasons are ``not_an_object``, ``wrong_type`` and ``no_id``. If ``strict``, the key must
    be a non-empty JSON string, and ``"NaN"``, as Spark writes it, is not accepted as a number.
    """
    reader_options = {} if strict else {"allowNonNumericNumbers": "true"}
    parsed = json_lines.parse_objects(
        lines, schema or DATASETS[dataset], reader_options
    )
    matches_schema = col("record").isNotNull()
    is_accepted = (
        _has_id(OWN_IDS[dataset], strict) if dataset in OWN_IDS else matches_schema
    )
    rejected = parsed.filter(~is_accepted).select(
        *lines.columns, matches_schema.alias("fits")
    )
    reason = (
        when(col("fits"), "no_id")
        .when(col("record").isNotNull(), "wrong_type")
        .otherwise("not_an_object")
    )
    quarantined = json_lines.parse_as_text(rejected, []).select(
        *lines.columns, reason.alias("reason")
    )
    observed = faults.watch(parsed, ~is_accepted) if faults else parsed
    return ScreeningResult(observed.filter(is_accepted), quarantined)


def _has_id(id_field: str, require_string: bool) -> Column:
    record_id = col("record")[id_field]
    if not require_string:
        return record_id.isNotNull()
    is_string = schema_of_variant(json_lines.parse_variant_field(id_field)) == "STRING"
    return (
        when(record_id.rlike(_MAYBE_NON_STRING), is_string)
        .otherwise(record_id != "")
        .eqNullSafe(True)
    )

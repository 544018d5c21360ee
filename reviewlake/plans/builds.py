"""Monthly batch jobs that load the raw zone into the lake.

Each job validates its inputs, overwrites its tables and validates the output. If either check
fails it raises, so a scheduler marks the run as failed. Review and user lines that are malformed
or have no id are counted in the log and written, with the rejection reason, to one table per
dataset under ``quarantine``.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reviewlake.lake import tables
from reviewlake.quality.landing import MissingInputError, require_landed
from reviewlake.quality.stored_tables import require_populated
from reviewlake.session import clone_session, run_concurrently
from reviewlake.sources import files
from reviewlake.sources.formats import replace_table
from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.schemas import DATASETS, FORMATS
from reviewlake.sources.screening import InvalidFileTracker

# The raw source datasets for each table.
INPUTS = {
    "tip": ("tip",),
    "checkin": ("checkin",),
    "user": ("user",),
    "business": ("business",),
    "business_rest": ("business",),
    "review": ("review", "business"),
}
LAKE_TABLES = tuple(INPUTS)
QUARANTINE = "quarantine"

# Tables in the same stage are written concurrently. The business CSV is parsed only once: the last
# stage reads the columns it needs from the completed business table.
_ACTIVITY_STAGES = (("tip", "checkin", "user"),)
_BUSINESS_STAGES = (("business",), ("business_rest", "review"))

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOptions:
    """Options that control how a job handles its inputs and existing tables.

    ``resume`` skips tables already built from identical input files. ``infer_schemas`` preserves
    JSON fields missing from the declared schemas, at the cost of an extra pass. ``split_csv`` lists
    the datasets whose CSV files have no multiline values, so each file can be split across tasks.
    ``check_inputs`` can be disabled if the raw zone was already validated during staging.
    ``write`` writes one table in a single action and returns it.
    """

    resume: bool = False
    infer_schemas: bool = False
    split_csv: Collection[str] = ()
    check_inputs: bool = True
    write: Callable[[DataFrame, str], DataFrame] = replace_table


FULL_REFRESH = BuildOptions()


def load_activity(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    options: BuildOptions = FULL_REFRESH,
) -> DataFrame:
    """Overwrite ``tip``, ``checkin`` and ``user``. Requires all raw datasets to have landed."""
    return _run(spark, raw_root, lake_root, tuple(DATASETS), _ACTIVITY_STAGES, options)


def load_businesses(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    options: BuildOptions = FULL_REFRESH,
) -> DataFrame:
    """Overwrite ``business``, ``business_rest`` and ``review``, leaving other tables unchanged.

    An empty input produces an empty table, which then fails validation.
    """
    required = INPUTS["review"]
    return _run(
        spark,
        raw_root,
        lake_root,
        required,
        _BUSINESS_STAGES,
        options,
        may_be_empty=True,
    )


def load_all(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    options: BuildOptions = FULL_REFRESH,
) -> DataFrame:
    """Overwrite all six tables and return ``(table_name, n_columns, n_rows, status)`` for each.

    An interrupted build can be rerun without any cleanup.
    """
    stages = _ACTIVITY_STAGES + _BUSINESS_STAGES
    return _run(spark, raw_root, lake_root, tuple(DATASETS), stages, options)


def define_table(
    name: str, raw: Callable[[str], DataFrame], businesses: DataFrame | None = None
) -> DataFrame:
    """Return a lake table's DataFrame. Pass ``businesses`` to reuse an existing business table."""
    if "business" in INPUTS[name] and businesses is None:
        businesses = tables.business_table(raw("business"))
    definitions = {
        "tip": lambda: tables.tip_table(raw("tip")),
        "checkin": lambda: tables.checkin_table(raw("checkin")),
        "user": lambda: tables.user_table(raw("user")),
        "business": lambda: businesses,
        "business_rest": lambda: tables.restaurant_table(businesses),
        "review": lambda: tables.review_table(raw("review"), businesses),
    }
    return definitions[name]()


def _run(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    required: Sequence[str],
    waves: Sequence[Sequence[str]],
    options: BuildOptions,
    may_be_empty: bool = False,
) -> DataFrame:
    if files.is_same_path(spark, raw_root, lake_root):
        raise FileExistsError(f"A lake in {lake_root} would replace the raw data")
    raw = RawZone(spark, raw_root, options.infer_schemas, options.split_csv)
    may_be_empty = may_be_empty or not options.check_inputs
    fingerprints = require_landed(raw, required, may_be_empty)
    input_dfs = run_concurrently(
        spark, lambda name: _read_rows(raw, name, may_be_empty), required
    )
    inputs = dict(zip(required, input_dfs))
    built_tables: dict[str, DataFrame] = {}

    def write_table(name: str, path: str) -> DataFrame:
        return options.write(
            define_table(name, inputs.get, built_tables.get("business")), path
        )

    def validate_and_write(name: str, path: str) -> DataFrame:
        # observe() makes a session unserializable, which would break the caller's ML models.
        tracker = InvalidFileTracker()
        isolated_raw = replace(raw, spark=clone_session(spark))
        inputs[name], rejected = isolated_raw.read_screened(name, tracker)
        written = write_table(name, path)
        _quarantine(tracker.narrow(rejected), files.join(lake_root, QUARANTINE, name))
        return written

    def build_table(name: str) -> DataFrame:
        path = files.join(lake_root, name)
        origin = [
            raw.infer_schemas,
            *((fingerprints[d], d in raw.split_csv) for d in INPUTS[name]),
        ]
        if options.resume and is_finished(spark, path, origin):
            log.info("Keeping %s, which is up to date", name)
            return spark.read.parquet(path)
        log.info("Writing %s", name)
        should_validate = options.check_inputs and FORMATS.get(name) == "json"
        written = (
            validate_and_write(name, path)
            if should_validate
            else write_table(name, path)
        )
        mark_finished(spark, path, origin)
        return written

    for stage in waves:
        built_tables.update(zip(stage, run_concurrently(spark, build_table, stage)))
    return require_populated(spark, lake_root, list(built_tables))


def _read_rows(raw: RawZone, dataset: str, may_be_empty: bool) -> DataFrame:
    """Read a raw dataset. Header-only files count as empty."""
    df = raw.read(dataset)
    if not may_be_empty and df.isEmpty():
        raise MissingInputError(f"No rows in the {dataset} files under {raw.root}")
    return df


def _quarantine(lines: DataFrame, path: str) -> None:
    n_lines = replace_table(lines, path).count()
    if n_lines:
        log.warning("%d lines could not be loaded and are kept in %s", n_lines, path)


def mark_finished(spark: SparkSession, path: str, origin: Sequence = ()) -> None:
    """Write a completion marker for a table, keyed by the input lineage in ``origin``."""
    files.touch(spark, _completion_marker_path(spark, path, origin))


def is_finished(spark: SparkSession, path: str, origin: Sequence = ()) -> bool:
    """Return whether a table was marked complete for ``origin`` and has not changed since."""
    return files.exists(spark, path) and files.exists(
        spark, _completion_marker_path(spark, path, origin)
    )


def _completion_marker_path(spark: SparkSession, path: str, origin: Sequence) -> str:
    """Return the path of the empty file that marks a table as complete.

    The file name is a hash of the input fingerprints, read options and table size, so the marker is
    invalidated by a new delivery or when a file is added to or removed from the table.
    """
    hash_input = repr([*origin, files.size_in_bytes(spark, path)])
    return files.join(
        path, f"_BUILT_{hashlib.sha256(hash_input.encode()).hexdigest()[:32]}"
    )

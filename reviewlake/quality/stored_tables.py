"""Post-load checks that each table exists and has columns and rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import overridden, run_concurrently, create_local_dataframe
from reviewlake.sources import files

SUCCESS = "SUCCESS"
FAIL = "FAIL"
MISSING = "MISSING"

_REPORT_SCHEMA = "table_name string, n_columns int, n_rows bigint, status string"
_NO_FILES = "UNABLE_TO_INFER_SCHEMA"

# With aggregate pushdown, the V2 Parquet reader sums footer row counts instead of scanning rows.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

log = logging.getLogger(__name__)


class TableCheckError(RuntimeError):
    """Raised when a job's output table is missing, empty or unreadable."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class _TableCheckResult(NamedTuple):
    table_name: str
    n_columns: int
    n_rows: int
    status: str


def check_tables(
    spark: SparkSession, lake_root: str, table_names: Sequence[str]
) -> DataFrame:
    """Return ``(table_name, n_columns, n_rows, status)`` per table, even if its check fails.

    The status is ``MISSING`` if there are no Parquet files, ``FAIL`` if the table is empty or
    unreadable, and ``SUCCESS`` otherwise.
    """
    return create_local_dataframe(
        spark, _inspect_tables(spark, lake_root, table_names), _REPORT_SCHEMA
    )


def require_populated(
    spark: SparkSession, lake_root: str, table_names: Sequence[str]
) -> DataFrame:
    """Return the `check_tables` report; raise `TableCheckError` on any non-``SUCCESS`` status."""
    results = _inspect_tables(spark, lake_root, table_names)
    report = create_local_dataframe(spark, results, _REPORT_SCHEMA)
    failures = ", ".join(
        f"{name}: {status}" for name, *_, status in results if status != SUCCESS
    )
    if failures:
        raise TableCheckError(
            f"Tables under {lake_root} failed their check: {failures}", report
        )
    return report


def run_and_get_report(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run a job and return its report, even if a table check fails."""
    try:
        return job(*args)
    except TableCheckError as error:
        return error.report


def _inspect_tables(
    spark: SparkSession, lake_root: str, table_names: Sequence[str]
) -> list[_TableCheckResult]:
    with overridden(spark, _COUNT_FROM_FOOTERS):
        return run_concurrently(
            spark, lambda name: _inspect_table(spark, lake_root, name), table_names
        )


def _inspect_table(spark: SparkSession, lake_root: str, name: str) -> _TableCheckResult:
    path = files.join(lake_root, name)
    if not files.exists(spark, path):
        return _TableCheckResult(name, 0, 0, MISSING)
    try:
        df = spark.read.parquet(path, pathGlobFilter="*.parquet")
        n_columns, n_rows = len(df.columns), df.count()
    except (PySparkException, Py4JJavaError) as error:
        if isinstance(error, PySparkException) and error.getCondition() == _NO_FILES:
            return _TableCheckResult(name, 0, 0, MISSING)
        log.exception("Table %s cannot be read", name)
        return _TableCheckResult(name, 0, 0, FAIL)
    return _TableCheckResult(
        name, n_columns, n_rows, SUCCESS if n_columns and n_rows else FAIL
    )

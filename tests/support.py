"""Helpers for building small tables and comparing results with DuckDB."""

from __future__ import annotations

import inspect
import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlake.reports import discover_reports

REPORTS = discover_reports()

# Columns with no fixed expected values. Dedicated tests check their invariants.
UNCOMPARED_COLUMNS = {
    "table_tip": ["tip_id"],
    "surrogate_id": ["tip_id"],
    "stable_tip_ids": ["tip_id"],
    "json_to_csv": ["attributes", "hours"],
    "build_star_schema": ["business_key", "user_key", "day_key"],
}


def create_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (v is None, v) for v in (None if isinstance(v, float) else v for v in row)
        ]
        return exact_values, [
            f"{v + 0:.6f}" if isinstance(v, float) else "" for v in row
        ]

    return sorted(rows, key=sort_key)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with each extract registered as a view."""
    return _connect(data_dir).sql(query)


@cache
def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_sql_path(report) -> Path:
    """Return the path to a report's reference SQL file, which may not exist."""
    return Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"


def assert_report_matches_sql(spark: SparkSession, name: str, data_dir: str) -> None:
    """Assert that a report's output matches the result of its reference SQL."""
    result_df = REPORTS[name](spark, data_dir).drop(*UNCOMPARED_COLUMNS.get(name, []))
    assert_matches_sql(
        result_df, data_dir, get_sql_path(REPORTS[name]).read_text("utf-8")
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame matches the query's columns, types and rows, ignoring row order."""
    expected = run_sql(data_dir, query).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sort_rows(tuple(r.values()) for r in t.to_pylist()) for t in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} on {data_dir}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}, on {data_dir}"


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

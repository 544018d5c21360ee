"""Compare every report that has reference SQL with DuckDB on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from reviewlake.quality.landing import MissingInputError
from reviewlake.session import run_concurrently
from tests.support import REPORTS, assert_report_matches_sql, get_sql_path

REPORTS_WITH_SQL = {
    name: report for name, report in REPORTS.items() if get_sql_path(report).exists()
}

REPORTS_REJECTING_EMPTY_INPUT = {"load_activity_tables", "build_lake"}


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, awkward_dir, empty_dir) -> dict:
    """Create one Spark session per data directory so all three can be checked concurrently."""
    return {
        data_dir: spark.newSession()
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    }


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, sessions, empty_dir, name):
    def check_report(data_dir: str) -> None:
        if data_dir == empty_dir and name in REPORTS_REJECTING_EMPTY_INPUT:
            with pytest.raises(MissingInputError):
                REPORTS_WITH_SQL[name](sessions[data_dir], data_dir)
        else:
            assert_report_matches_sql(sessions[data_dir], name, data_dir)

    run_concurrently(spark, check_report, sessions)


def test_every_sql_file_belongs_to_a_report():
    sql_dirs = {get_sql_path(report).parent for report in REPORTS.values()}
    sql_files = {file for sql_dir in sql_dirs for file in sql_dir.glob("*.sql")}
    assert sql_files == {get_sql_path(report) for report in REPORTS_WITH_SQL.values()}

"""End-to-end CLI tests, from staging a download to running reports."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from reviewlake.cli import main
from reviewlake.sources.extracts import read_extract
from tests.support import REPORTS, collect_sorted_rows, run_sql


def run(*arguments) -> int:
    return main([str(argument) for argument in arguments])


@pytest.fixture(scope="module")
def site(spark, tiny_dir, tmp_path_factory) -> Path:
    """Write a download, stage it to the raw zone, build the lake and return the root directory."""
    root = tmp_path_factory.mktemp("site")
    (root / "download").mkdir()
    file_lines_query = "SELECT file_name, list(line ORDER BY byte_offset) FROM download_lines GROUP BY 1"
    for name, lines in run_sql(tiny_dir, file_lines_query).fetchall():
        (root / "download" / name).write_text("\n".join(lines) + "\n", "utf-8")
    assert run("stage", root / "download", root / "raw") == 0
    assert run("build", root / "raw", root / "lake") == 0
    return root


def test_checks_set_the_exit_code(site, tmp_path):
    assert run("audit", site / "raw") == run("check", site / "lake") == 0
    assert run("audit", tmp_path) == run("check", tmp_path) == 1
    assert run("load-activity", tmp_path, tmp_path / "lake") == 1
    assert run("load-businesses", tmp_path, tmp_path / "lake") == 1
    assert run("report", "column_profile", site / "lake") == 1


def test_stage_keeps_all_lines_by_default(spark, tmp_path):
    (tmp_path / "download").mkdir()
    (tmp_path / "download" / "user.json").write_text("{}\n" * 1_000_001)
    assert run("stage", tmp_path / "download", tmp_path / "raw") == 0
    assert spark.read.text(str(tmp_path / "raw" / "user")).count() == 1_000_001


def test_users_with_null_ids_are_quarantined(spark, site):
    users_df, quarantined_df = (
        spark.read.parquet(f"{site}/lake/{t}") for t in ("user", "quarantine/user")
    )
    assert users_df.filter("user_id IS NULL").isEmpty()
    assert (
        users_df.count() + quarantined_df.count()
        == spark.read.text(f"{site}/raw/user").count()
    )


def test_lake_ingestion_and_maintenance_commands(spark, site, tmp_path):
    raw_dir, lake_dir, history_dir = (
        tmp_path / name for name in ("raw", "lake", "history")
    )

    def read_user_ids() -> list[str]:
        return sorted(
            {
                row.user_id
                for row in spark.read.parquet(str(lake_dir / "user")).collect()
            }
        )

    assert run("ingest", site / "download", raw_dir, lake_dir) == 0
    erased_id, *remaining_ids = read_user_ids()
    (tmp_path / "requests.csv").write_text(f"user_id\n{erased_id}\n")
    assert run("erase", lake_dir, tmp_path / "requests.csv") == 0
    assert read_user_ids() == remaining_ids
    assert (
        run(
            "history",
            raw_dir,
            history_dir,
            "2020-01-01",
            "--output",
            tmp_path / "versions",
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "versions")).isEmpty()
    assert run("superseded", history_dir) == 0


def test_schema_inference_preserves_undeclared_fields(spark, site, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_dir = tmp_path / "lake"
    assert run("stage", site / "download", raw_dir, "--keep", "tip=mobile") == 0
    (raw_dir / "user" / "more.json").write_text(
        '{"user_id": "new", "joined": "2020"}\n'
    )
    assert run("load-activity", raw_dir, lake_dir, "--infer-schemas") == 0
    assert "mobile" in spark.read.parquet(str(lake_dir / "tip")).columns
    users_df = spark.read.parquet(str(lake_dir / "user"))
    assert users_df.filter("user_id = 'new'").first().joined == "2020"


def test_report_on_built_lake_matches_sql(spark, site, tmp_path):
    arguments = "report", "top_positive_names", site / "lake", "--set", "k=3"
    assert run(*arguments, "--output", tmp_path / "report") == 0
    query = """
        SELECT name, count(*) FROM review WHERE stars > 3
        GROUP BY name ORDER BY count(*) DESC, name LIMIT 3
    """
    assert run("sql", site / "lake", query, "--output", tmp_path / "sql") == 0
    report_df, sql_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("report", "sql")
    )
    assert report_df.count() == 3 and collect_sorted_rows(
        report_df.drop("rank")
    ) == collect_sorted_rows(sql_df)


def test_reports_run_on_raw_data_extracts(spark, site, tiny_dir, tmp_path):
    source_args = (
        "--download",
        site / "download",
        "--raw",
        site / "raw",
        "--next-raw",
        site / "raw",
    )
    extra_args = (
        "--dated",
        f"2015-01-01={site / 'raw'}",
        "--erasures",
        site / "raw" / "tip",
    )
    assert run("extract", tmp_path, *source_args, *extra_args) == 0
    assert (
        not REPORTS["reviews_as_of"](spark, str(tmp_path))
        .filter("status = 'listed'")
        .isEmpty()
    )
    assert (
        not read_extract(spark, tmp_path, "erasure_requests")
        .dropna(subset="user_id")
        .isEmpty()
    )
    actual_df, expected_df = (
        read_extract(spark, data_dir, "download_lines")
        for data_dir in (tmp_path, tiny_dir)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert REPORTS["business_changes"](spark, str(tmp_path)).isEmpty()
    assert (
        REPORTS["column_profile"](spark, str(tmp_path)).filter("n_distinct > 0").count()
        == 52
    )


def test_reviews_can_be_partitioned_and_reloaded(spark, site, tmp_path):
    assert run("partition", site / "raw", tmp_path) == 0
    assert run("reload", site / "raw", tmp_path, "2019", "unknown") == 0
    expected_df = spark.read.parquet(str(site / "lake" / "review"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).drop("review_year")
    ) == collect_sorted_rows(expected_df)


def test_upsert_and_streaming_ratings_apply_updates(spark, site, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "result"
    inbox_dir.mkdir()
    review = {"review_id": "new", "business_id": "new", "stars": 2}
    version = {"update_id": 7, "received_at": "2020-01-01T10:00:00"}
    (inbox_dir / "day-1.json").write_text(json.dumps(review | version))

    def read_new_row():
        return spark.read.parquet(str(output_dir)).filter("business_id = 'new'").first()

    run(
        "upsert",
        tmp_path / "store",
        inbox_dir,
        "--start-from",
        site / "raw",
        "--output",
        output_dir,
    )
    assert read_new_row().update_id == 7
    source_args = "--inbox", inbox_dir, "--lake", site / "lake"
    run(
        "stream",
        "ratings",
        tmp_path / "live",
        *source_args,
        "--output",
        output_dir,
        "--overwrite",
    )
    assert read_new_row().avg_stars == 2


def test_stream_supports_csv_source(spark, site, tmp_path):
    source_args = "--inbox", site / "raw" / "checkin", "--lake", site / "lake"
    run(
        "stream",
        "weekly-visits",
        tmp_path / "live",
        *source_args,
        "--output",
        tmp_path / "result",
    )
    expected_df = REPORTS["stream_weekly_checkins"](spark, str(site / "lake"))
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))
        == collect_sorted_rows(expected_df)
        != []
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["extract", "data"],
        ["reload", "raw", "table"],
        ["report", "no_such_report", "data"],
        ["report", "open_after", "data", "--set", "no_such_option=1"],
        ["report", "busiest_hours", "data", "--set", "k=many"],
        ["report", "busiest_hours", "data", "--set", "k"],
        ["stream", "sessions", "table", "--inbox", "only-one"],
        ["stream", "reviews", "table", "--inbox", "without-lake"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(spark, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_reports_are_listed_with_their_options(capsys):
    assert run("list") == 0
    assert "open_after [cutoff=22:00]" in capsys.readouterr().out

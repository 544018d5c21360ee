"""Tests for handling malformed lines and edge-case values during ingestion.

All input lines in this file, including the corrupt ones, are synthetic test data.
"""

from __future__ import annotations

import ast
import json
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, spark_partition_id

from reviewlake.lake.attributes import flatten_attributes
from reviewlake.plans import builds, from_extracts, ingest, staging
from reviewlake.quality.drift import schema_drift
from reviewlake.quality.stored_tables import TableCheckError
from reviewlake.session import overridden
from reviewlake.sources import schemas
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.raw_zone import RawZone
from tests.awkward import write_extracts
from tests.support import collect_sorted_rows, create_df


def write_download(output_dir: Path, **files: list[str]) -> str:
    rows = [
        {"file_name": f"{name}.json", "byte_offset": 1000 * index, "line": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return write_extracts(output_dir, {"download_lines": rows})


def test_integers_are_parsed_exactly_in_any_notation(spark, tmp_path):
    lines = [
        '{"business_id": "a", "review_count": 12.0, "is_open": 1.0}',
        '{"business_id": "b", "review_count": 1e2, "is_open": 0}',
        '{"business_id": "c", "review_count": 9007199254740993, "is_open": 0.5}',
    ]
    data_dir = write_download(tmp_path, business=lines, business_review=lines)
    result_df = staging.json_to_csv(spark, data_dir).select(
        "business_id", "review_count", "is_open"
    )
    assert collect_sorted_rows(result_df) == [
        ("a", 12, 1),
        ("b", 100, 0),
        ("c", 9007199254740993, None),
    ]


def test_staging_keeps_rows_with_invalid_fields_and_reconciles_rejected_lines(
    spark, tmp_path
):
    lines = [
        '{"business_id": "c", "categories": {"a": 1, "a": 2}}',
        '{"business_id": "d", "categories": [{"a": 1, "a": 2}], "latitude": {"E": 1, "E": 2}}',
        '{"business_id": "cut',
    ]
    data_dir = write_download(tmp_path, business=lines)
    assert collect_sorted_rows(
        staging.json_to_csv(spark, data_dir).select("business_id")
    ) == [("c",), ("d",)]
    assert ("business", "csv", 1, 3, 2, 1) in collect_sorted_rows(
        staging.stage_downloads(spark, data_dir)
    )
    rejected = collect_sorted_rows(staging.rejected_lines(spark, data_dir))
    assert rejected == [("business", "business.json", 2000, lines[2])]


def test_ingest_accounts_for_every_input_line(spark, tmp_path):
    invalid_lines = {
        "": "not_an_object",
        '{"review_id": "r", "useful": 1.5}': "wrong_type",
        '{"review_id": 5}': "no_id",
        '{"review_id": ""}': "no_id",
    }
    valid_lines = [
        '{"review_id": "5",\r"business_id": "b"}',
        '{"review_id": "6", "business_id": "x"}',
    ]
    business_lines = ['{"business_id": "b", "categories": ["Restaurants"]}'] * 2 + [
        '{"business_id": "c"}'
    ]
    data_dir = write_download(
        tmp_path,
        review=[*invalid_lines, *valid_lines],
        business=business_lines,
        tip=["{}"],
    )
    download_df = read_extract(spark, data_dir, "download_lines")
    lake_dir = tmp_path / "lake"
    for _ in range(2):
        with pytest.raises(TableCheckError, match="checkin, user") as exc_info:
            ingest.ingest(download_df, str(tmp_path / "raw"), str(lake_dir))
    assert collect_sorted_rows(exc_info.value.report) == [
        ("business", 3, 0, 0, 3, "SUCCESS"),
        ("business_rest", 3, 0, 1, 2, "SUCCESS"),
        ("checkin", 0, 0, 0, 0, "FAIL"),
        ("review", 6, 4, 1, 2, "SUCCESS"),
        ("tip", 1, 0, 0, 1, "SUCCESS"),
        ("user", 0, 0, 0, 0, "FAIL"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(lake_dir / "quarantine" / "download"))
    ) == [
        ("review", "review.json", 1000 * index, *line_and_reason)
        for index, line_and_reason in enumerate(invalid_lines.items())
    ]


def test_build_quarantines_and_counts_invalid_lines(spark, tiny_dir, tmp_path, caplog):
    raw_zone = from_extracts.land_extracts(spark, tiny_dir, schemas.DATASETS)
    n_users = raw_zone.read("user").count()
    Path(raw_zone.folder("user"), "more.json").write_text(
        '{"user_id": "cu\n{"name": "Ann"}\n'
    )
    Path(raw_zone.folder("review"), "more.json").write_text(
        '{"review_id": "r", "stars": "five"}\n'
    )
    report_df = builds.load_all(spark, raw_zone.root, str(tmp_path))
    assert ("user", 15, n_users, "SUCCESS") in collect_sorted_rows(report_df)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "*"))
    ) == [
        ("more.json", '{"name": "Ann"}', "no_id"),
        ("more.json", '{"review_id": "r", "stars": "five"}', "wrong_type"),
        ("more.json", '{"user_id": "cu', "not_an_object"),
    ]
    assert "2 lines could not be loaded" in caplog.text


def test_quarantine_rescans_only_files_with_invalid_lines(
    spark, tiny_dir, tmp_path, monkeypatch
):
    raw_zone = from_extracts.land_extracts(spark, tiny_dir, schemas.DATASETS)
    late_file = Path(raw_zone.folder("review"), "day 2", "50% more.json")
    late_file.parent.mkdir()
    late_file.write_text(
        '{"review_id": "r"}\n\n{"review_id": null}\n{"review_id": null}\n'
    )
    original_quarantine = builds._quarantine
    rows_scanned = {}

    def quarantine_spy(lines_df, path):
        lines_df.collect()
        scan = lines_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned[Path(path).name] = scan.metrics().apply("numOutputRows").value()
        original_quarantine(lines_df, path)

    monkeypatch.setattr(builds, "_quarantine", quarantine_spy)
    builds.load_all(spark, raw_zone.root, str(tmp_path))
    assert rows_scanned == {"user": 0, "review": 4}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "*")).drop(
        "file_name"
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("", "not_an_object"),
        *[('{"review_id": null}', "no_id")] * 2,
    ]

    late_file.write_text('{"review_id": "r"}\n')
    builds.load_businesses(spark, raw_zone.root, str(tmp_path))
    cleared_df = spark.read.parquet(str(tmp_path / "quarantine" / "review"))
    assert (
        cleared_df.columns == ["file_name", "line", "reason"] and cleared_df.isEmpty()
    )


@pytest.mark.parametrize("enabled", ["true", "false"])
@pytest.mark.parametrize("empty", ["business", "review"])
def test_invalid_lines_are_quarantined_when_join_input_is_empty(
    spark, tmp_path, empty, enabled
):
    contents = {
        "business": "b,,\n",
        "review": '{"review_id": "r", "business_id": "b"}\n',
        empty: "",
    }
    (tmp_path / "business.csv").write_text(
        "business_id,name,categories\n" + contents["business"]
    )
    (tmp_path / "review.json").write_text(contents["review"] + "broken\n")
    conf = {
        "spark.sql.adaptive.enabled": enabled,
        "spark.sql.codegen.wholeStage": enabled,
    }
    with overridden(spark, conf), pytest.raises(TableCheckError):
        builds.load_businesses(spark, str(tmp_path), str(tmp_path / "lake"))
    quarantine_df = spark.read.parquet(str(tmp_path / "lake" / "quarantine" / "review"))
    assert collect_sorted_rows(quarantine_df) == [
        ("review.json", "broken", "not_an_object")
    ]


def test_ml_models_work_in_same_session_after_lake_build(spark, tiny_dir):
    from_extracts.build_lake(spark, tiny_dir)
    labelled_df = spark.range(4).withColumn("label", col("id") % 2)
    train_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        labelled_df
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


def test_monthly_refresh_reports_businesses_when_none_are_restaurants(spark, tmp_path):
    tables = {
        "raw_business": [{"business_id": "a"}],
        "raw_business_next": [{"business_id": "b"}],
    }
    result_df = from_extracts.monthly_refresh(spark, write_extracts(tmp_path, tables))
    assert collect_sorted_rows(result_df) == [("b", None, None, False, 0, None)]


def test_schema_drift_reports_renamed_field_as_undeclared_and_absent(spark, tmp_path):
    drifted_line = '{"business_id": null, "D\\u0061te": 1, "Date": 2}'
    lines = ['{"date": "", "business_id": ""}', "[]", drifted_line, drifted_line]
    assert collect_sorted_rows(
        schema_drift(spark, write_download(tmp_path, checkin=lines))
    ) == [
        ("checkin", "checkin.json", "Date", "undeclared", 2, 3, 2000),
        ("checkin", "checkin.json", "date", "absent", 2, 3, 2000),
    ]


def test_checkin_csv_is_splittable_and_tip_csv_is_multiline(spark, tmp_path):
    (tmp_path / "checkin.csv").write_text("date\n" + "2020-01-01\n" * 500)
    (tmp_path / "tip.csv").write_text("text\n" + '"two\nlines"\n' * 500)
    raw_zone = RawZone(spark, str(tmp_path), split_csv=["checkin"])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (
            raw_zone.read("checkin").select(spark_partition_id()).distinct().count() > 5
        )
        assert collect_sorted_rows(raw_zone.read("tip")) == [("two\nlines",)] * 500


def test_flatten_attributes_preserves_values(spark):
    expected = {
        '{"Note":"Pets: None, sorry"}': {"Note": "Pets: None, sorry"},
        "{'WiFi':'free','Flags':[True, None, False]}": {
            "WiFi": "free",
            "Flags[0]": "true",
            "Flags[2]": "false",
        },
        '{"Motto":"{best} in town","Like":"{\\"a\\": 1}"}': {
            "Motto": "{best} in town",
            "Like": '{"a": 1}',
        },
        "{'a': {'b': {'c': [{'d': 1.5}], 'e': {}}}}": {"a.b.c[0].d": "1.5"},
        r" {'_k': '_it\'s\xa0\\x', '': ''}": {"_k": "_it's\xa0\\x", "": ""},
        "{'n': 'None'}": {"n": "None"},
        "{'n': 1} and more": {},
        "{'cut': 'o": {},
        "[1]": {},
    }
    rows = [{"business_id": text, "attributes": text} for text in expected]
    actual = collect_sorted_rows(
        flatten_attributes(create_df(spark, schemas.BUSINESS, *rows))
    )
    assert actual == sorted(
        (text, *pair) for text in expected for pair in expected[text].items()
    )


def test_flatten_attributes_matches_python_parsers_on_sample_data(spark, sample_dir):
    def flatten(path: str, value) -> list[tuple]:
        if isinstance(value, dict):
            return [
                leaf for key, x in value.items() for leaf in flatten(f"{path}.{key}", x)
            ]
        if isinstance(value, list):
            return [
                leaf for i, x in enumerate(value) for leaf in flatten(f"{path}[{i}]", x)
            ]
        text = value if isinstance(value, str) else json.dumps(value)
        return [(path[1:], text)] if value is not None and path.startswith(".") else []

    def try_parse(text: str):
        for parser in (json.loads, ast.literal_eval):
            try:
                return parser(text)
            except (ValueError, SyntaxError):
                continue
        return None

    df = (
        read_extract(spark, sample_dir, "business_deliveries")
        .select("attributes")
        .dropna()
    )
    df = df.distinct().withColumn("business_id", col("attributes"))
    expected = [
        (text, *leaf)
        for text, _ in df.collect()
        for leaf in flatten("", try_parse(text))
    ]
    assert collect_sorted_rows(flatten_attributes(df)) == sorted(expected)

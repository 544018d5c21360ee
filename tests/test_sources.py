from __future__ import annotations

import csv
import json
import random
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from reviewlake.scratch import new_folder
from reviewlake.session import overridden, create_local_dataframe
from reviewlake.sources import downloads, formats, json_lines, keyed_table, schemas
from reviewlake.sources.keyed_table import KeyedTable
from reviewlake.sources.raw_zone import RawZone
from tests.support import sort_rows, collect_sorted_rows


def make_csv_edge_case_rows(n: int) -> list[tuple]:
    """Generate rows of random strings with characters that expose misconfigured CSV options."""
    characters = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "a",
        "😍",
    ]
    rng = random.Random(0)
    values = (
        "".join(rng.choices(characters, k=rng.randint(0, 5))) for _ in range(2 * n)
    )
    return [(first or None, second or None) for first, second in zip(values, values)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [*make_csv_edge_case_rows(5000), ("a", "b"), ("long " * 400_000, "007")]
    formats.write_csv(
        create_local_dataframe(spark, rows, "a string, b string"), str(tmp_path)
    )
    assert collect_sorted_rows(formats.read_csv(spark, str(tmp_path))) == sort_rows(
        rows
    )


def test_read_csv_parses_python_csv_output(spark, tmp_path):
    rows = make_csv_edge_case_rows(2000)
    with open(tmp_path / "other.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [("a", "b"), *rows]
        )
    assert collect_sorted_rows(formats.read_csv(spark, str(tmp_path))) == sort_rows(
        rows
    )


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        formats.read_csv(spark, str(tmp_path)).collect()


def test_read_json_lines_supports_schema_inference_permissive_and_fail_fast(
    spark, tmp_path
):
    (tmp_path / "good.json").write_text('{"b": 1, "a": "x"}\n')
    inferred_df = formats.read_json_lines(spark, str(tmp_path))
    assert inferred_df.dtypes == [("a", "string"), ("b", "bigint")]

    # This record is intentionally truncated.
    (tmp_path / "bad.json").write_text('{"a": "cu\n')
    permissive_df = formats.read_json_lines(spark, str(tmp_path), inferred_df.schema)
    assert collect_sorted_rows(permissive_df) == [("x", 1), (None, None)]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        formats.read_json_lines(
            spark, str(tmp_path), inferred_df.schema, fail_fast=True
        ).collect()


def test_large_json_value_is_not_truncated(spark, tmp_path):
    length = 21_000_000
    (tmp_path / "user.json").write_text(json.dumps({"friends": "x" * length}))
    raw_users_df = RawZone(spark, str(tmp_path)).read("user")
    lines_df = spark.read.text(str(tmp_path)).toDF("line")
    for users_df in (
        raw_users_df,
        json_lines.parse_typed_records(lines_df, schemas.USER),
    ):
        assert collect_sorted_rows(users_df.select(F.length("friends"))) == [(length,)]


def test_malformed_flag_matches_python_validation(spark):
    def is_valid_record(line: str) -> bool:
        try:
            record = json.loads(line)
        except ValueError:
            return False
        allowed_types = {"stars": (int, float), "useful": (int,)}
        return isinstance(record, dict) and all(
            record.get(name) is None or type(record[name]) in allowed_types[name]
            for name in allowed_types
        )

    # Generate truncated and randomly corrupted variants of a synthetic record.
    valid_line = r'{"stars": 4.5, "x": [1, {"y": "\u00e9"}], "useful": 12, "text": "a \"b\"", "z": 0}'
    rng = random.Random(0)
    lines = {valid_line[:end] for end in range(1, len(valid_line) + 1)}
    while len(lines) < 5000:
        characters = list(valid_line)
        for index in rng.sample(range(len(valid_line) + 1), rng.randint(1, 2)):
            characters[index : index + rng.randint(0, 2)] = rng.choice(
                [*'{}[]",:\\ 0.e-\t', ""]
            )
        lines.add("".join(characters))
    lines_df = create_local_dataframe(
        spark, [(line, line) for line in lines], "original string, line string"
    )
    flags_df = json_lines.parse_typed_records(lines_df, schemas.REVIEW).select(
        "original", "malformed"
    )
    assert dict(flags_df.collect()) == {
        line: not is_valid_record(line) for line in lines
    }


def test_infers_field_types_from_json_literals(spark):
    lines = [
        '{"whole": 1, "point": 1.0, "power": 1e3, "quoted": "1", "looks_nested" : "{}"}',
        '{"whole": 123456789012345678901234567890, "twice": "first", "twice": 2, "a\\":\\"": []}',
    ]
    lines_df = create_local_dataframe(
        spark, [("d", line) for line in lines], "dataset string, line string"
    )
    assert collect_sorted_rows(json_lines.infer_fields(lines_df).drop("dataset")) == [
        ('a":"', "array", 1),
        ("looks_nested", "string", 1),
        ("point", "double", 1),
        ("power", "double", 1),
        ("quoted", "string", 1),
        ("twice", "bigint", 1),
        ("whole", "bigint", 2),
    ]


def test_serializes_nested_values_and_keeps_coordinates_in_decimal_notation(spark):
    attributes = {"Parking": {"lot": True, "note": 'say "é"'}, "Band": 2}
    line = '{"longitude": -0.00006, "categories": ["A", "B"], "attributes": %s}'
    lines_df = create_local_dataframe(
        spark, [(line % json.dumps(attributes),)], "line string"
    )
    row = json_lines.parse_text_records(lines_df, schemas.BUSINESS.names).first()
    assert (row.longitude, row.categories, row.hours) == ("-0.00006", "A,B", None)
    assert json.loads(row.attributes) == attributes


@pytest.mark.parametrize("n", [0, 3, 450, 9999])
def test_first_lines_preserves_file_order_across_splits(spark, tmp_path, n):
    lines = [f"line {number}" if number % 7 else "" for number in range(800)]
    (tmp_path / "b_review.json").write_text("\n".join(lines[400:]) + "\n")
    (tmp_path / "a_review.json").write_text("\n".join(lines[:400]) + "\n")
    (tmp_path / "a_review.txt").write_text("not wanted\n")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        with downloads.open_download(spark, str(tmp_path)) as download:
            actual = collect_sorted_rows(downloads.first_lines(download["review"], n))
    assert actual == [
        ("review", number, line) for number, line in enumerate(lines[:n], start=1)
    ]


def test_first_lines_is_stable_when_parallelism_changes(spark, tmp_path):
    (tmp_path / "user.json").write_text(
        "".join(f"{number}\n" for number in range(1000))
    )
    with overridden(spark, {"spark.sql.files.openCostInBytes": "1"}):
        with downloads.open_download(spark, str(tmp_path)) as download:
            first_lines_df = downloads.first_lines(download["user"], 900)
            with overridden(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
                assert collect_sorted_rows(first_lines_df) == [
                    ("user", n + 1, str(n)) for n in range(900)
                ]


def test_byte_offsets_are_exact_across_splits(spark, tmp_path):
    lines = [f"{'é' * (n % 5)}{n}" if n % 7 else "" for n in range(300)]
    (tmp_path / "a.json").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    offsets = accumulate((len(line.encode()) + 2 for line in lines), initial=0)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = collect_sorted_rows(
            downloads.store_download(spark, str(tmp_path), new_folder(spark, "t"))
        )
    assert actual == [("a.json", offset, line) for offset, line in zip(offsets, lines)]


def test_first_lines_spans_blocks_of_stored_download(spark):
    rows = [("user.json", offset * 10, str(offset)) for offset in reversed(range(100))]
    lines_df = create_local_dataframe(
        spark, rows, "file_name string, byte_offset bigint, line string"
    )
    first_lines_df = downloads.first_lines(
        downloads.route_lines(lines_df, block_bytes=64)["user"], 25
    )
    assert collect_sorted_rows(first_lines_df) == [
        ("user", number + 1, str(number)) for number in range(25)
    ]


def test_raw_zone_reads_single_file_datasets(spark, tmp_path):
    (tmp_path / "export_tip.csv").write_text("text,user_id\nhi,u\n")
    raw_zone = RawZone(spark, str(tmp_path))
    assert [row.asDict() for row in raw_zone.read("tip").collect()] == [
        {"text": "hi", "user_id": "u"}
    ]
    with pytest.raises(FileNotFoundError):
        raw_zone.read("review")


def test_csv_with_single_line_records_is_splittable(spark, tmp_path):
    (tmp_path / "tip.csv").write_text(
        "text\n" + "".join(f'"{n},"""\n' for n in range(500))
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        tips_df = RawZone(spark, str(tmp_path), split_csv=["tip"]).read("tip")
        assert collect_sorted_rows(tips_df) == sort_rows(
            (f'{n},"',) for n in range(500)
        )
        assert tips_df.select(spark_partition_id()).distinct().count() > 1


def test_replace_table_overwrites_all_partitions_in_dynamic_mode(spark, tmp_path):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for year in ("2018", "2019"):
            df = spark.range(1).withColumn("year", lit(year))
            written_df = formats.replace_table(df, str(tmp_path), ["year"])
    assert collect_sorted_rows(written_df) == [(0, "2019")]


class TestKeyedTable:
    SCHEMA = "key string, value bigint"

    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), ["key"], StructType.fromDDL(self.SCHEMA)
        )

    def rows(self, table: KeyedTable, *rows: tuple):
        return create_local_dataframe(table.spark, rows, self.SCHEMA)

    @pytest.mark.parametrize(("commits", "size"), [(3, 99), (99, 2.5)])
    def test_upserts_match_reference_dict_across_snapshots(
        self, table, monkeypatch, commits, size
    ):
        monkeypatch.setattr(keyed_table, "MAX_PENDING_COMMITS", commits)
        monkeypatch.setattr(keyed_table, "MAX_PENDING_SIZE", size)
        rng, reference = random.Random(0), {}
        assert table.version() == -1 and table.read().isEmpty()
        for version in range(7):
            upserts = {
                key: rng.choices(range(9), k=2) for key in rng.sample("abcdef", 2)
            }
            reference |= upserts
            table = replace(table)
            table.commit(
                version,
                self.rows(table, *[(k, v) for k in upserts for v in upserts[k]]),
            )
            expected = sorted(
                (key, value) for key in reference for value in reference[key]
            )
            assert collect_sorted_rows(table.read()) == expected
            lookup_keys_df = self.rows(table, ("a", 0), ("d", 0), ("d", 1))
            assert collect_sorted_rows(table.lookup(lookup_keys_df)) == [
                row for row in expected if row[0] in "ad"
            ]
        active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
        superseded = {
            Path(f).name
            for f in keyed_table.superseded_folders(table.spark, table.path)
        }
        assert (
            superseded
            == {folder.name for folder in Path(table.path).iterdir()} - active_folders
        )
        assert len(superseded) >= 4

    def test_writer_deletes_only_its_own_superseded_folders(self, table, monkeypatch):
        monkeypatch.setattr(keyed_table, "MAX_PENDING_COMMITS", 1)
        replace(table).commit(0, self.rows(table, ("a", 0)))
        for version in range(1, 5):
            table.commit(version, self.rows(table, ("b", version)))
        remaining_folders = sorted(
            folder.name[9:] for folder in Path(table.path).iterdir()
        )
        assert remaining_folders == [
            "0-changes",
            "3-snapshot",
            "4-changes",
            "4-snapshot",
        ]
        assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 4)]

    def test_small_batch_prunes_buckets_and_writes_only_changed_rows(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 2000)
        table.commit(
            0, table.spark.range(20_000).selectExpr("string(id) AS key", "id AS value")
        )
        batch_df = self.rows(table, ("7", 1), ("new", 1))
        assert (
            len(table.lookup(batch_df).inputFiles())
            <= 2
            < 32
            <= len(table.read().inputFiles())
        )
        assert table.lookup(self.rows(table)).isEmpty()
        table.add(1, batch_df)
        assert collect_sorted_rows(table.lookup(batch_df)) == [("7", 8), ("new", 1)]
        assert table.spark.read.parquet(f"{table.path}/0000000001-*").count() == 2
        assert table.read().count() == 20_001

    def test_incremental_commit_does_not_rewrite_existing_files(self, table):
        table.commit(0, self.rows(table, ("a", 1), ("b", 1)))
        original_mtimes = {
            path: path.stat().st_mtime_ns
            for path in Path(table.path).rglob("*.parquet")
        }
        table.commit(1, self.rows(table, ("b", 2)))
        assert all(
            path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
        )
        new_files = [
            str(path)
            for path in Path(table.path).rglob("*.parquet")
            if path not in original_mtimes
        ]
        assert collect_sorted_rows(table.spark.read.parquet(*new_files)) == [("b", 2)]

    def test_add_is_idempotent_per_version(self, table):
        for version in (0, 1, 1, 0):
            table.add(version, self.rows(table, ("a", 5)))
        assert collect_sorted_rows(table.read()) == [("a", 10)]

    def test_commit_persists_after_snapshot_failure(
        self, table, monkeypatch, fail_next_commit
    ):
        monkeypatch.setattr(keyed_table, "MAX_PENDING_COMMITS", 1)
        table.add(0, self.rows(table, ("a", 1), ("b", 1)))
        fail_next_commit("-snapshot")
        with pytest.raises(InterruptedError):
            table.add(1, self.rows(table, ("a", 1)))
        for version in (1, 2):
            table.add(version, self.rows(table, ("a", 1)))
        assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1)]

    def test_uncommitted_write_is_ignored_and_overwritten(self, table):
        table.commit(0, self.rows(table, ("a", 1)))
        self.rows(table, ("a", -1), ("z", -1)).write.parquet(
            f"{table.path}/0000000001-changes"
        )
        assert table.version() == 0 and collect_sorted_rows(table.read()) == [("a", 1)]
        table.commit(1, self.rows(table, ("a", 2)))
        assert collect_sorted_rows(table.read()) == [("a", 2)]

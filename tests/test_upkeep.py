"""Tests for jobs that modify or derive from lake tables: erasure, history and the star schema."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from reviewlake.plans import erasure, warehouse
from reviewlake.plans.history import BusinessHistory
from reviewlake.quality.stored_tables import TableCheckError
from reviewlake.session import create_local_dataframe
from reviewlake.sources import schemas
from reviewlake.sources.formats import replace_table
from tests.support import collect_sorted_rows, create_df


class TestErasure:
    BEFORE = {
        "user": (
            "user_id string, friends string",
            [("a", "b"), ("b", " a,c , A,a"), ("c", "a")],
        ),
        "review": ("text string, user_id string", [("x", "a"), ("y", "A"), ("y", "A")]),
        "tip": ("user_id string, tip_id bigint", [("a", 1), ("b", 2), (None, 3)]),
        "quarantine/user": ("line string", [('{"user_id": "a", "na',), ("other",)]),
    }
    AFTER = {
        "user": [("b", "c , A"), ("c", "None")],
        "review": [("y", "A"), ("y", "A")],
        "tip": [("b", 2), (None, 3)],
        "quarantine/user": [("other",)],
    }

    @pytest.fixture
    def lake(self, spark, tmp_path) -> Path:
        for name, (schema, rows) in self.BEFORE.items():
            replace_table(
                create_local_dataframe(spark, rows, schema), str(tmp_path / name)
            )
        return tmp_path

    @pytest.mark.parametrize(
        "stop_at", ["/_next_review/rows", "/review", "/quarantine/user"]
    )
    def test_retry_recovers_without_data_loss_or_leftover_staging_data(
        self, spark, lake, monkeypatch, stop_at
    ):
        def replace_table_or_fail(df, path: str):
            if not path.endswith(stop_at):
                return replace_table(df, path)
            replace_table(df.limit(0), path)
            raise InterruptedError

        requests_df = create_local_dataframe(
            spark, [("a",), ("a",), (None,), ("nobody",)], "user_id string"
        )
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(erasure, "replace_table", replace_table_or_fail)
            erasure.erase(spark, str(lake), requests_df)
        erasure.erase(spark, str(lake), requests_df)
        folders = {
            str(path.parent.relative_to(lake)) for path in lake.rglob("*.parquet")
        }
        assert {
            name: collect_sorted_rows(spark.read.parquet(str(lake / name)))
            for name in folders
        } == self.AFTER


def test_scd2_history_tracks_updates_deletes_and_reinserts(
    spark, tmp_path, fail_next_commit
):
    def apply_snapshot(snapshot_date: date, **attributes: str | None) -> None:
        rows = [
            {"business_id": business_id, "attributes": value}
            for business_id, value in attributes.items()
        ]
        BusinessHistory(spark, str(tmp_path)).extend(
            create_df(spark, schemas.BUSINESS, *rows), snapshot_date
        )

    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))
    apply_snapshot(january, a="x", b=None, c="x")
    fail_next_commit()
    with pytest.raises(InterruptedError):
        apply_snapshot(february, a="y", b=None)
    for _ in range(2):
        apply_snapshot(february, a="y", b=None)
    apply_snapshot(march, a="y", b=None, c="x")
    with pytest.raises(FileExistsError, match="2020-03-01"):
        apply_snapshot(february)
    history_df = BusinessHistory(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        history_df.select("b_id", "attributes", "valid_from", "valid_to")
    ) == [
        ("a", "x", january, february),
        ("a", "y", february, None),
        ("b", None, january, None),
        ("c", "x", january, february),
        ("c", "x", march, None),
    ]


def test_surrogate_keys_map_one_to_one_to_natural_keys_and_are_validated(
    spark, awkward_dir, tmp_path
):
    facts = warehouse.build_star_schema(spark, awkward_dir, str(tmp_path)).collect()
    for natural_key, surrogate_key in (
        ("b_id", "business_key"),
        ("user_id", "user_key"),
        ("day", "day_key"),
    ):
        natural_keys, surrogate_keys = zip(
            *{(row[natural_key], row[surrogate_key]) for row in facts}
        )
        assert None not in surrogate_keys and len(set(natural_keys)) == len(
            set(surrogate_keys)
        ) == len(surrogate_keys)
    dim_day_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "dim_day")))
    assert (20160229, date(2016, 2, 29), 2016, 2, 1) in dim_day_rows

    dim_user_path = str(tmp_path / "dim_user")
    spark.read.parquet(dim_user_path).filter("user_id = 'hub'").write.parquet(
        dim_user_path, mode="append"
    )
    with pytest.raises(TableCheckError) as exc_info:
        warehouse.check_keys(spark, str(tmp_path))
    assert collect_sorted_rows(exc_info.value.report) == [
        ("business", 0),
        ("day", 0),
        ("user", 1),
    ]

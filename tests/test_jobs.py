"""Test batch jobs in operational scenarios: reruns, restarts and invalid input."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, lit

from reviewlake.lake import tables
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.previews import surrogate_id
from reviewlake.lake.tip_ids import with_stable_ids
from reviewlake.plans import builds, partitions, staging, subsets
from reviewlake.plans.builds import BuildOptions
from reviewlake.plans.from_extracts import (
    land_extracts,
    load_business_tables,
    table_tip,
)
from reviewlake.plans.upserts import ReviewStore
from reviewlake.quality.consistency import profile_key
from reviewlake.quality.landing import MissingInputError, audit
from reviewlake.quality.profiles import count_nans
from reviewlake.quality.stored_tables import TableCheckError, check_tables
from reviewlake.quality.validation import quarantine_reviews
from reviewlake.session import create_local_dataframe
from reviewlake.sources import downloads, schemas
from reviewlake.sources.formats import replace_table
from reviewlake.sources.raw_zone import RawZone
from tests.awkward import write_extracts
from tests.support import get_final_plan, collect_sorted_rows, create_df


@pytest.fixture
def raw(spark, tiny_dir) -> RawZone:
    return land_extracts(spark, tiny_dir, schemas.DATASETS)


def collect_lake_tables(spark, lake_dir: Path) -> dict[str, list[tuple]]:
    dfs = {
        name: spark.read.parquet(str(lake_dir / name)) for name in builds.LAKE_TABLES
    }
    return {name: collect_sorted_rows(df.drop("tip_id")) for name, df in dfs.items()}


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture(scope="module")
def undisturbed(spark, tiny_dir, tmp_path_factory) -> dict[str, list[tuple]]:
    lake_dir = tmp_path_factory.mktemp("lake")
    builds.load_all(
        spark, land_extracts(spark, tiny_dir, schemas.DATASETS).root, str(lake_dir)
    )
    return collect_lake_tables(spark, lake_dir)


class TestBuild:
    @pytest.mark.parametrize("stop_at", ["checkin", "business", "review"])
    def test_resumed_build_matches_clean_build(
        self, spark, raw, tmp_path, undisturbed, stop_at
    ):
        def write_until_interrupted(df, path):
            if not path.endswith(stop_at):
                return replace_table(df, path)
            replace_table(df.limit(3), path)
            raise InterruptedError

        with pytest.raises(InterruptedError):
            builds.load_all(
                spark,
                raw.root,
                str(tmp_path),
                BuildOptions(write=write_until_interrupted),
            )
        completed = list_parquet_files(tmp_path / "tip")
        partial = list_parquet_files(tmp_path / stop_at)
        builds.load_all(spark, raw.root, str(tmp_path), BuildOptions(resume=True))
        assert collect_lake_tables(spark, tmp_path) == undisturbed
        assert list_parquet_files(
            tmp_path / "tip"
        ) == completed and not partial & list_parquet_files(tmp_path)

    def test_resume_rebuilds_corrupt_and_stale_tables(
        self, spark, raw, tmp_path, undisturbed
    ):
        builds.load_all(spark, raw.root, str(tmp_path))
        list_parquet_files(tmp_path / "user").pop().write_bytes(b"")
        raw.land("tip", create_df(spark, schemas.TIP, {"text": "new"}))
        builds.load_all(spark, raw.root, str(tmp_path), BuildOptions(resume=True))
        assert collect_lake_tables(spark, tmp_path) == undisturbed | {
            "tip": [(None, None, "new", None, None)]
        }

    def test_monthly_jobs_combined_match_full_build(
        self, spark, raw, tmp_path, undisturbed
    ):
        builds.load_activity(spark, raw.root, str(tmp_path))
        activity_files = list_parquet_files(tmp_path)
        for _ in range(2):
            builds.load_businesses(spark, raw.root, str(tmp_path))
        assert collect_lake_tables(
            spark, tmp_path
        ) == undisturbed and activity_files <= list_parquet_files(tmp_path)

    @pytest.mark.parametrize("content", [None, "", "business_id,name\n"])
    def test_missing_input_fails_before_writing(
        self, spark, tiny_dir, tmp_path, content
    ):
        raw = land_extracts(spark, tiny_dir, ["review", "user", "checkin", "tip"])
        if content is not None:
            Path(raw.root, "business.csv").write_text(content)
        with pytest.raises(MissingInputError, match="business"):
            builds.load_activity(spark, raw.root, str(tmp_path))
        assert not list(tmp_path.iterdir())

    def test_refuses_to_overwrite_raw_zone(self, spark, raw):
        with pytest.raises(FileExistsError):
            builds.load_all(spark, raw.root, f"file://{raw.root}/")

    def test_empty_table_fails_job(self, spark, raw, tmp_path):
        raw.land("review", create_df(spark, schemas.REVIEW, {"business_id": "unknown"}))
        with pytest.raises(TableCheckError, match="review: FAIL") as exc_info:
            builds.load_businesses(spark, raw.root, str(tmp_path))
        assert [row[-1] for row in collect_sorted_rows(exc_info.value.report)] == [
            "SUCCESS",
            "SUCCESS",
            "FAIL",
        ]

    def test_accepts_reordered_and_extra_csv_columns(self, spark, tmp_path):
        (tmp_path / "tip.csv").write_text("mobile,text,business_id\nyes,hi,b\n")
        tip = builds.define_table("tip", RawZone(spark, str(tmp_path)).read).first()
        assert tip == Row(business_id="b", text="hi", mobile="yes", tip_id=0)


def test_duplicate_business_id_fans_out_review_join(spark):
    businesses = create_df(
        spark, schemas.BUSINESS, *[{"business_id": "b", "name": n} for n in "xy"]
    )
    reviews = create_df(
        spark, schemas.REVIEW, {"business_id": "b"}, {"business_id": "B"}, {}
    )
    joined = tables.review_table(reviews, tables.business_table(businesses))
    assert collect_sorted_rows(joined.select("business_id", "name")) == [
        ("b", "x"),
        ("b", "y"),
    ]


@pytest.mark.parametrize("report", [table_tip, surrogate_id])
def test_duplicate_tips_get_unique_ids(spark, awkward_dir, report):
    ids = [row.tip_id for row in report(spark, awkward_dir).collect()]
    assert ids and None not in ids and len(set(ids)) == len(ids)


def test_stable_tip_ids_depend_only_on_content(spark):
    similar_tips = [
        {"text": "ab"},
        {"text": "ab"},
        {"date": "ab"},
        {"text": "a", "date": "b"},
    ]
    similar_tips += [{"text": ""}, {"text": "null"}, {}]
    initial_rows = collect_sorted_rows(
        with_stable_ids(create_df(spark, schemas.TIP, *similar_tips))
    )
    rerun_df = create_df(
        spark, schemas.TIP, {"text": "other"}, *reversed(similar_tips)
    ).repartition(5)
    assert len({row[-1] for row in initial_rows}) == len(similar_tips)
    assert set(initial_rows) < set(collect_sorted_rows(with_stable_ids(rerun_df)))


def test_staging_samples_lines_rejects_malformed_records_and_overwrites(
    spark, tmp_path
):
    download_dir = tmp_path / "download"
    raw = RawZone(spark, str(tmp_path / "raw"))
    download_dir.mkdir()
    # The malformed JSON lines are synthetic test data.
    (download_dir / "dump_review.json").write_text(
        '{"review_id": "1"}\n\nbroken\n{"review_id": "4"}\n'
    )
    (download_dir / "dump_tip.json").write_text(
        '{"text": "a,\\"b\\"\\n"}\nbroken\n{}\n'
    )
    for _ in range(2):
        with downloads.open_download(spark, str(download_dir)) as lines:
            report = staging.stage(lines, raw, sample_lines=3)
    assert collect_sorted_rows(report) == [
        ("business", "csv", 0, 0, 0, 0),
        ("checkin", "csv", 0, 0, 0, 0),
        ("review", "json", 1, 4, 3, 0),
        ("tip", "csv", 1, 3, 2, 1),
        ("user", "json", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(raw.read("tip").select("text")) == [
        ('a,"b"\n',),
        (None,),
    ]
    staged = collect_sorted_rows(spark.read.text(raw.folder("review")))
    assert staged == [("",), ("broken",), ('{"review_id": "1"}',)]


def test_landing_audit_counts_only_data_files(spark, tmp_path):
    sizes = {
        "user/a": 3,
        "user/day=2/b": 4,
        "user/_SUCCESS": 9,
        "user/.x.crc": 9,
        "tip/a": 0,
    }
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    actual = collect_sorted_rows(
        audit(RawZone(spark, str(tmp_path)), ["review", "tip", "user"])
    )
    assert actual == [
        ("review", 0, 0, False),
        ("tip", 0, 0, False),
        ("user", 2, 7, True),
    ]


def test_row_counts_use_parquet_aggregate_pushdown(spark, tmp_path, monkeypatch):
    tips = create_df(
        spark, schemas.TIP, {}, {}, {"text": ""}, {"text": ""}
    ).repartition(3)
    replace_table(tips, str(tmp_path / "plain"))
    replace_table(tips.withColumn("year", lit(2020)), str(tmp_path / "split"), ["year"])
    original_count, plans = type(tips).count, []

    def capture_plan_and_count(df):
        plans.append(get_final_plan(df.groupBy().count()))
        return original_count(df)

    monkeypatch.setattr(type(tips), "count", capture_plan_and_count)
    original_conf = spark.conf.getAll
    report = check_tables(spark, str(tmp_path), ["plain", "split"])
    assert collect_sorted_rows(report) == [
        ("plain", 5, 4, "SUCCESS"),
        ("split", 6, 4, "SUCCESS"),
    ]
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in plans] == [True, True]
    assert spark.conf.getAll == original_conf


def test_check_tables_reports_every_table_despite_failures(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path / "full"))
    replace_table(spark.range(0), str(tmp_path / "empty"))
    for name in ("corrupt/part.parquet", "other/notes.txt"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("made up for the test, and no Parquet")
    report = check_tables(
        spark, str(tmp_path), ["absent", "corrupt", "empty", "full", "other"]
    )
    assert collect_sorted_rows(report) == [
        ("absent", 0, 0, "MISSING"),
        ("corrupt", 0, 0, "FAIL"),
        ("empty", 1, 0, "FAIL"),
        ("full", 1, 2, "SUCCESS"),
        ("other", 0, 0, "MISSING"),
    ]


def test_nans_are_counted_in_columns_of_any_type(spark):
    rows = [(math.nan, "NaN", 1), (1.5, "abc", 2), (None, None, None)]
    df = create_local_dataframe(spark, rows, "real double, text string, whole int")
    assert count_nans(df).first() == Row(real=1, text=1, whole=0)


def test_load_from_extracts_reports_empty_table(spark, tmp_path):
    extracts = {
        "raw_business": [{"business_id": "b"}],
        "raw_review": [{"business_id": "b"}],
    }
    report = load_business_tables(spark, write_extracts(tmp_path, extracts))
    assert ("business_rest", 16, 0, "FAIL") in collect_sorted_rows(report)


def test_profile_key_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [("once", ""), ("copy", "x"), ("copy", "x"), ("clash", ""), ("clash", None)]
    df = create_local_dataframe(
        spark, [*rows, (None, "x"), (None, "y")], "id string, text string"
    )
    assert profile_key(df, "id").first() == Row(
        n_rows=7, n_null=2, n_repeated=2, n_conflicting=1
    )


def test_every_review_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    catalog = Catalog(spark, awkward_dir)
    valid, quarantined = quarantine_reviews(
        catalog.reviews(), catalog.businesses(), catalog.users(), str(tmp_path)
    )
    combined = valid.union(quarantined.select(valid.columns))
    assert (
        not valid.isEmpty() and combined.count() == catalog.reviews().distinct().count()
    )
    assert catalog.reviews().subtract(combined).isEmpty()


class TestPartitions:
    @staticmethod
    def reviews(spark, text: str, *dates: str):
        return create_df(
            spark, schemas.REVIEW, *[{"text": text, "date": date} for date in dates]
        )

    def test_month_filter_prunes_partitions(self, spark, tmp_path):
        reviews = self.reviews(spark, "any", "2018-01-05", "2018-02-05", "2018-02-30")
        df = partitions.write_by_period(reviews, str(tmp_path), partitions.BY_MONTH)
        partition_dirs = sorted(
            path.parent.name for path in list_parquet_files(tmp_path)
        )
        assert partition_dirs == [
            f"review_month={month}" for month in ("2018-01", "2018-02", "unknown")
        ]
        plan = get_final_plan(df.filter("review_month = '2018-01'"))
        assert "PartitionFilters: [isnotnull(review_month" in plan

    def test_reload_overwrites_or_clears_only_requested_partitions(
        self, spark, tmp_path
    ):
        old_reviews = self.reviews(
            spark, "old", "2017-01-01", "2018-01-01", "2019-01-01"
        )
        partitions.write_by_period(old_reviews, str(tmp_path), partitions.BY_YEAR)
        untouched_files = list_parquet_files(tmp_path / "review_year=2017")
        new_reviews = self.reviews(spark, "new", "2017-01-01", "2018-01-01")
        for _ in range(2):
            years = ["2018", "2019", "2020"]
            df = partitions.reload_periods(
                new_reviews, str(tmp_path), partitions.BY_YEAR, years
            )
            stored = collect_sorted_rows(df.select("review_year", "text"))
            assert stored == [("2017", "old"), ("2018", "new")]
        assert list_parquet_files(tmp_path / "review_year=2017") == untouched_files

    def test_reload_rejects_mismatched_partitioning(self, spark, tmp_path):
        reviews = self.reviews(spark, "any", "2018-01-05")
        partitions.write_by_period(reviews, str(tmp_path), partitions.BY_MONTH)
        with pytest.raises(FileExistsError):
            partitions.reload_periods(
                reviews, str(tmp_path), partitions.BY_YEAR, ["2018"]
            )

    def test_reload_rejects_invalid_partition_value(self, spark, tmp_path):
        reviews = self.reviews(spark, "")
        with pytest.raises(ValueError):
            partitions.reload_periods(
                reviews, str(tmp_path), partitions.BY_YEAR, ["2018/.."]
            )

    def test_date_update_reloads_only_old_and_new_partitions(self, spark, tmp_path):
        rows = [
            {"review_id": m, "business_id": "b", "date": f"2018-{m}-31"}
            for m in ("01", "03")
        ]
        reviews = create_df(spark, schemas.REVIEW, *rows)
        path = str(tmp_path)
        updates = create_df(
            spark, schemas.REVIEW_UPDATE, rows[0] | {"date": "2018-05-31 23:00:00"}
        )
        businesses = tables.business_table(
            create_df(spark, schemas.BUSINESS, {"business_id": "b"})
        )
        partitions.write_by_period(
            tables.review_table(reviews, businesses), path, partitions.BY_MONTH
        )
        untouched_files = list_parquet_files(tmp_path / "review_month=2018-03")
        for expected in (["2018-01", "2018-05"], ["2018-05"]):
            months = partitions.reload_updated_periods(
                reviews, businesses, updates, path, partitions.BY_MONTH
            )
            stored = collect_sorted_rows(
                spark.read.parquet(path).select("review_id", "review_month")
            )
            assert months == expected and stored == [
                ("01", "2018-05"),
                ("03", "2018-03"),
            ]
        assert list_parquet_files(tmp_path / "review_month=2018-03") == untouched_files


class TestUpserts:
    @staticmethod
    def delivery(spark, update_id: int, day: int, text: str | None):
        version = {
            "update_id": update_id,
            "received_at": datetime(2020, 1, day),
            "text": text,
        }
        return create_df(
            spark, schemas.REVIEW_UPDATE, {"review_id": "edited", **version}
        )

    @pytest.fixture
    def store(self, spark, tmp_path) -> ReviewStore:
        store = ReviewStore(spark, str(tmp_path))
        initial_rows = [
            {"review_id": key, "text": "original"} for key in ("edited", "kept", "kept")
        ]
        store.start(create_df(spark, schemas.REVIEW, *initial_rows))
        return store

    @pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
    def test_merge_keeps_latest_version_regardless_of_arrival_order(
        self, spark, store, order
    ):
        versions = [(9, 1, "earlier"), (1, 2, "same time"), (2, 2, None)]
        for index in (*order, order[0]):
            store.merge(self.delivery(spark, *versions[index]))
        stored = collect_sorted_rows(
            store.read().select("review_id", "text", "update_id")
        )
        assert stored == [("edited", None, 2), ("kept", "original", None)]

    def test_failed_merge_leaves_store_unchanged(self, spark, store, fail_next_commit):
        before = collect_sorted_rows(store.read())
        fail_next_commit()
        with pytest.raises(InterruptedError):
            store.merge(self.delivery(spark, 1, 1, "new"))
        assert collect_sorted_rows(store.read()) == before
        store.merge(self.delivery(spark, 1, 1, "new"))
        assert collect_sorted_rows(store.read().select("text")) == [
            ("new",),
            ("original",),
        ]

    def test_store_cannot_be_reinitialized(self, spark, store):
        with pytest.raises(FileExistsError):
            store.start(create_df(spark, schemas.REVIEW))


def test_user_sample_is_proportional_deterministic_and_complete(
    spark, sample_dir, tmp_path
):
    catalog = Catalog(spark, sample_dir)
    sampled = subsets.sample_users_with_reviews(spark, sample_dir, path=str(tmp_path))
    review_counts = dict(sampled.collect())
    n_users = catalog.users().count()
    assert abs(len(review_counts) - n_users / 10) <= 1.5 * math.sqrt(n_users) + 1

    expected = collect_sorted_rows(
        catalog.reviews().filter(col("user_id").isin(list(review_counts)))
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "review"))) == expected
    assert sum(review_counts.values()) == len(expected)

    user_subset = catalog.users().filter("user_id < 'a'").repartition(3)
    resampled, _ = subsets.write_user_sample(
        user_subset, catalog.reviews(), str(tmp_path), 0.1
    )
    assert {row.user_id for row in resampled.collect()} == {
        user for user in review_counts if user < "a"
    }

"""Tests for streaming jobs with late-arriving data, restarts and mid-batch failures."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from reviewlake.lake.tables import business_table
from reviewlake.session import overridden
from reviewlake.sources import files, schemas
from reviewlake.sources.keyed_table import KeyedTable
from reviewlake.streaming.activity import (
    UserSessionsStream,
    TipPairsStream,
    WeeklyVisitsStream,
)
from reviewlake.streaming.reviews import (
    BusinessRatingsStream,
    ReviewsStream,
    ReviewVersionsStream,
)
from reviewlake.streaming.runtime import LandingFolder, RunMode, merge_into, replay
from tests.support import collect_sorted_rows, create_df


@pytest.fixture
def inbox(spark, tmp_path_factory):
    return lambda schema: LandingFolder(
        spark, str(tmp_path_factory.mktemp("inbox")), schema
    )


@pytest.fixture
def businesses(spark):
    business = {"business_id": "b", "name": "Shop", "state": " AA"}
    return business_table(create_df(spark, schemas.BUSINESS, business))


def write_input_batch(source: LandingFolder, *rows: dict) -> Path:
    path = Path(source.path, f"{uuid4()}.json")
    path.write_text("\n".join(map(json.dumps, rows)))
    return path


def process_pending_batches(job, *sources: LandingFolder) -> list[tuple]:
    job.start(*[source.stream() for source in sources]).awaitTermination()
    return collect_sorted_rows(job.read())


def update(day: int, **fields) -> dict:
    return {
        "update_id": day,
        "received_at": f"2020-01-0{day}T00:00:00",
        "review_id": "r",
        **fields,
    }


def test_deduplicates_reviews_across_batches_and_restarts(
    spark, tmp_path, inbox, businesses
):
    job = ReviewsStream(spark, str(tmp_path), businesses)
    reviews = inbox(schemas.REVIEW)
    first, second = ({"review_id": review_id, "business_id": "b"} for review_id in "12")
    write_input_batch(reviews, first, {"review_id": "3", "business_id": "unknown"})
    query = job.start(reviews.stream(), RunMode(every="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_input_batch(reviews, first, second)
        query.processAllAvailable()
    finally:
        query.stop()
    write_input_batch(reviews, second, first)
    assert [(row[0], row[-1]) for row in process_pending_batches(job, reviews)] == [
        ("1", "Shop"),
        ("2", "Shop"),
    ]


def test_stale_version_is_counted_once_and_does_not_overwrite_latest(
    spark, tmp_path, inbox, monkeypatch
):
    job = ReviewVersionsStream(spark, str(tmp_path))
    updates = inbox(schemas.REVIEW_UPDATE)
    original_commit = KeyedTable.commit

    def commit_then_fail(*args) -> None:
        original_commit(*args)
        raise InterruptedError

    for version in (
        update(3, text=None),
        update(1, text="oldest"),
        update(2, text="older"),
    ):
        write_input_batch(updates, version)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "commit", commit_then_fail)
            process_pending_batches(job, updates)
        process_pending_batches(job, updates)
    assert collect_sorted_rows(
        job.read().select("text", "update_id", "n_versions")
    ) == [(None, 3, 3)]


def test_drops_rows_with_null_id(spark, tmp_path, inbox):
    job = ReviewVersionsStream(spark, str(tmp_path))
    updates = inbox(schemas.REVIEW_UPDATE)
    for rows in ([update(1), {}], [{}]):
        write_input_batch(updates, *rows)
        assert [row[0] for row in process_pending_batches(job, updates)] == ["r"]


def test_processes_file_with_old_modification_time(spark, tmp_path, inbox):
    job = ReviewVersionsStream(spark, str(tmp_path))
    updates = inbox(schemas.REVIEW_UPDATE)
    write_input_batch(updates, update(2))
    process_pending_batches(job, updates)
    os.utime(write_input_batch(updates, update(1)), (1e9, 1e9))
    assert process_pending_batches(job, updates)[0][-1] == 2


@pytest.mark.parametrize("stops_in", ["/totals/", "/votes/"])
def test_review_update_adjusts_ratings_exactly_once(
    spark, tmp_path, inbox, fail_next_commit, stops_in
):
    initial_reviews = [
        {"review_id": review_id, "business_id": "a", "stars": 4.1}
        for review_id in ("r", "r", "s")
    ]
    job = BusinessRatingsStream(
        spark, str(tmp_path), create_df(spark, schemas.REVIEW, *initial_reviews)
    )
    updates = inbox(schemas.REVIEW_UPDATE)
    assert process_pending_batches(job, updates) == [("a", 2, 2, 4.1)]

    write_input_batch(updates, update(1, business_id="b", stars=2.0))
    fail_next_commit(stops_in)
    with pytest.raises(StreamingQueryException):
        process_pending_batches(job, updates)
    assert process_pending_batches(job, updates) == [("a", 1, 1, 4.1), ("b", 1, 0, 2.0)]

    write_input_batch(updates, update(2, business_id="b", stars=None))
    assert process_pending_batches(job, updates) == [("a", 1, 1, 4.1)]


def test_counts_visits_exactly_once_after_failure(
    spark, tmp_path, inbox, businesses, fail_next_commit
):
    job = WeeklyVisitsStream(spark, str(tmp_path), businesses)
    checkins = inbox(schemas.CHECKIN)
    visit = {"business_id": "b", "date": "2020-01-07 23:59:59, junk"}
    write_input_batch(checkins, visit)
    process_pending_batches(job, checkins)
    write_input_batch(checkins, visit)
    fail_next_commit()
    with pytest.raises(StreamingQueryException):
        process_pending_batches(job, checkins)
    assert process_pending_batches(job, checkins) == [
        ("aa", date(2020, 1, day), 2) for day in range(1, 8)
    ]


def test_late_tip_merges_two_sessions(spark, tmp_path, inbox):
    job = UserSessionsStream(spark, str(tmp_path))
    reviews = inbox(schemas.REVIEW)
    tips = inbox(schemas.TIP)
    start, midpoint, end = (
        datetime(2012, 1, 1, *time) for time in ((10,), (10, 30), (11,))
    )
    write_input_batch(
        reviews, *[{"user_id": "u", "date": str(time)} for time in (start, end)]
    )
    assert process_pending_batches(job, reviews, tips) == [
        ("u", start, start, 1, 0),
        ("u", end, end, 1, 0),
    ]
    write_input_batch(tips, {"user_id": "u", "date": str(midpoint)})
    assert process_pending_batches(job, reviews, tips) == [("u", start, end, 2, 1)]


def test_event_rewrites_one_user_day_and_merges_sessions_across_midnight(
    spark, tmp_path, inbox
):
    job = UserSessionsStream(spark, str(tmp_path))
    reviews = inbox(schemas.REVIEW)
    tips = inbox(schemas.TIP)
    write_input_batch(
        reviews,
        *[{"user_id": "u", "date": str(datetime(2012, 1, d))} for d in range(1, 29)],
    )
    process_pending_batches(job, reviews, tips)
    tip_time = datetime(2012, 1, 1, 23, 30)
    midnight = datetime(2012, 1, 2)
    write_input_batch(tips, {"user_id": "u", "date": str(tip_time)})
    sessions = process_pending_batches(job, reviews, tips)
    assert len(sessions) == 28 and ("u", tip_time, midnight, 1, 1) in sessions
    assert spark.read.parquet(f"{tmp_path}/0000000002-*").count() == 2


def test_skewed_join_key_is_distributed_across_tasks(spark, tmp_path, inbox):
    job = TipPairsStream(spark, str(tmp_path))
    reviews = inbox(schemas.REVIEW)
    tips = inbox(schemas.TIP)
    event = {"user_id": "u", "business_id": "b", "date": "2012-01-01 00:00:00"}
    write_input_batch(reviews, *[event | {"review_id": str(n)} for n in range(200)])
    write_input_batch(tips, *[event] * 5)
    assert len(process_pending_batches(job, reviews, tips)) == 1000
    assert (
        max(n for _, n in job.read().groupBy("_metadata.file_name").count().collect())
        < 500
    )


@pytest.mark.parametrize("tips_first", [True, False])
def test_join_matches_events_arriving_years_late(spark, tmp_path, inbox, tips_first):
    def make_event(event_time: str) -> dict:
        return {"user_id": "u", "business_id": "b", "date": event_time}

    job = TipPairsStream(spark, str(tmp_path))
    reviews = inbox(schemas.REVIEW)
    tips = inbox(schemas.TIP)
    early_source, late_source = (tips, reviews) if tips_first else (reviews, tips)
    write_input_batch(
        early_source,
        make_event("2012-01-08 00:00:00"),
        make_event("2019-01-01 00:00:00"),
    )
    assert process_pending_batches(job, reviews, tips) == []
    write_input_batch(
        late_source,
        make_event("2012-01-01 00:00:00"),
        make_event("2012-01-15 00:00:01"),
    )
    process_pending_batches(job, reviews, tips)
    (event_times,) = collect_sorted_rows(job.read().select("tip_time", "review_time"))
    assert sorted(event_times) == [datetime(2012, 1, 1), datetime(2012, 1, 8)]


def test_replay_delivers_each_row_once_in_three_batches_with_aqe(spark, tmp_path):
    batches = {}

    def record_batch(batch_df, version: int) -> None:
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        batches[version] = [row.id for row in batch_df.collect()]

    def start_query(stream_df, mode: RunMode):
        return merge_into(
            stream_df, str(tmp_path), lambda batch_df: batch_df, record_batch, mode
        )

    replay(start_query, [spark.range(100)])
    assert list(batches) == [1, 2, 3] and all(batches.values())
    assert sorted(row_id for batch in batches.values() for row_id in batch) == list(
        range(100)
    )


def test_state_partitions_scale_with_square_root_of_input_size(spark, monkeypatch):
    def get_state_partitions(n_bytes: int) -> int:
        start_query = Mock()
        monkeypatch.setattr(files, "size_in_bytes", lambda *_: n_bytes)
        with overridden(spark, {"spark.sql.shuffle.partitions": "1000000"}):
            replay(start_query, [spark.range(3)])
        return start_query.call_args.args[-1].state_partitions

    partitions_10gb = get_state_partitions(10**10)
    partitions_1tb = get_state_partitions(10**12)
    assert (
        spark.sparkContext.defaultParallelism
        <= partitions_10gb
        < partitions_1tb
        <= 10 * partitions_10gb
    )

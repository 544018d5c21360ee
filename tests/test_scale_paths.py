"""Test the code paths for large or skewed data by lowering the thresholds that trigger them."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql.functions import col, lit, md5, when

from reviewlake.analytics import categories, texts
from reviewlake.operators import copies, density, overlap, proximity, ranking, skew
from reviewlake.session import overridden
from reviewlake.sources.extracts import EXTRACTS, extract_path
from tests.support import (
    REPORTS,
    assert_report_matches_sql,
    get_final_plan,
    collect_sorted_rows,
    create_df,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        "also_reviewed",
        "bias_adjusted_ratings",
        "business_neighbourhoods",
        "category_pairs",
        "distinctive_terms",
        "duplicate_listings",
        "friend_communities",
        "friend_components",
        "friend_influence",
        "friend_suggestions",
        "nearby_competitors",
        "positive_reviews_by_name",
        "sentiment_by_business",
        "stable_tip_ids",
        "stream_review_table",
        "tip_prior_review",
        "upsert_reviews",
        "user_pagerank",
    ],
)
def test_results_stay_exact_when_hot_keys_are_split(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 5)
    monkeypatch.setattr(skew, "TILE_ROWS", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(overlap, "HUB_SIZE", 5)
    monkeypatch.setattr(overlap, "SIGNATURE_SIZE", 3)
    monkeypatch.setattr(proximity, "CROWD", 2)
    monkeypatch.setattr(density, "CROWDED_BLOCK_SITES", 2)
    monkeypatch.setattr(copies, "CHUNK_ROWS", 3)
    monkeypatch.setattr(ranking, "MAX_WINDOW_K", 8)
    monkeypatch.setattr(categories, "CHUNK_CATEGORIES", 2)
    monkeypatch.setattr(texts, "BROADCAST_WORDS", 3)
    with overridden(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "17"}):
        assert_report_matches_sql(spark, name, awkward_dir)


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory) -> str:
    """Write skewed extracts where business 0 and user 0 each account for a third of references."""
    data_dir = str(tmp_path_factory.mktemp("lopsided"))
    row_id = col("id")
    unique_key = row_id.cast("string")
    skewed_key_a, skewed_key_b = (
        when(row_id % 3 == remainder, "0").otherwise(unique_key) for remainder in (0, 1)
    )
    date = lit("2019-01-01 00:00:00")
    review_columns = {
        "review_id": unique_key,
        "business_id": skewed_key_a,
        "user_id": skewed_key_b,
        "date": date,
    }
    columns_by_table = {
        "raw_business": {
            "business_id": unique_key,
            "state": unique_key,
            "city": unique_key,
        },
        "raw_user": {"user_id": unique_key, "friends": skewed_key_a},
        "raw_review": review_columns,
        "raw_tip": review_columns | {"user_id": skewed_key_a, "text": md5(unique_key)},
    }
    for name, columns in columns_by_table.items():
        df = (
            spark.range(30_000, numPartitions=8).withColumns(columns).to(EXTRACTS[name])
        )
        df.write.parquet(extract_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize(
    ("name", "n_hot_joins"),
    [
        ("join_review_business", 1),
        ("user_review_history", 2),
        ("review_rollup", 1),
        ("approx_reviewers_by_city", 1),
        ("explode_friends", 1),
        ("tip_prior_review", 1),
    ],
)
def test_aqe_splits_skewed_partitions_in_lookup_joins(
    spark, lopsided_dir, name, n_hot_joins
):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with overridden(spark, NO_BROADCAST_CONF | skew_conf):
        assert (
            get_final_plan(REPORTS[name](spark, lopsided_dir)).count("skew=true")
            == n_hot_joins
        )


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return sorted(
        (set(re.findall(r"(\w+)#", schema)) for schema in schemas), key=sorted
    )


def test_ranking_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_final_plan(REPORTS["top_positive_names"](spark, tiny_dir))
    assert get_scanned_columns(plan) == [
        {"business_id", "name"},
        {"business_id", "stars"},
    ]
    assert "GreaterThan(stars,3.0)" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["top_restaurants_in_city", "popular_by_category"])
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, name):
    plan = get_final_plan(REPORTS[name](spark, tiny_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name", ["explode_categories", "explode_visits", "open_after", "scan_json"]
)
def test_row_level_reports_avoid_shuffles_and_python_udfs(spark, tiny_dir, name):
    assert not re.search(
        "Exchange|Python", get_final_plan(REPORTS[name](spark, tiny_dir))
    )


@pytest.mark.parametrize(
    ("name", "call"), [("scan_json", "from_json"), ("busiest_hours", "RLIKE")]
)
def test_each_value_is_parsed_once(spark, tiny_dir, name, call):
    assert get_final_plan(REPORTS[name](spark, tiny_dir)).count(f"{call}(") == 1


def test_common_words_are_filtered_before_shuffle_by_word(spark, tiny_dir):
    with overridden(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        plan = get_final_plan(REPORTS["distinctive_terms"](spark, tiny_dir))
    assert re.search(
        r"Exchange hashpartitioning\(word(.*\n){2}.*Broadcast.*LeftAnti", plan
    )


@pytest.mark.parametrize("n_broadcast", [0, 1, 100])
def test_tfidf_handles_null_empty_and_duplicate_reviews(
    spark, monkeypatch, n_broadcast
):
    monkeypatch.setattr(texts, "BROADCAST_WORDS", n_broadcast)
    # These reviews are synthetic test data.
    reviews = [("1", "a", "Tea, tea & jam"), (None, "b", "jam"), ("2", "b", "pie")] * 2
    reviews += [("3", None, "pie"), ("4", "c", None), ("5", "d", ""), ("6", "e", "42")]
    rows = [dict(zip(["review_id", "business_id", "text"], row)) for row in reviews]
    assert collect_sorted_rows(
        texts.get_top_tfidf_terms(create_df(spark, EXTRACTS["raw_review"], *rows), 5)
    ) == [
        ("a", 1, "tea", 2, 1, pytest.approx(2 * math.log(2))),
        ("a", 2, "jam", 1, 2, 0),
        ("b", 1, "pie", 1, 1, pytest.approx(math.log(2))),
        ("b", 2, "jam", 2, 2, 0),
    ]


def test_reviews_are_range_partitioned_by_business_before_word_count(
    spark, monkeypatch
):
    plans = []
    original_materialize = texts.materialize
    monkeypatch.setattr(
        texts,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or original_materialize(df),
    )
    # Synthetic reviews, skewed so that half belong to business 0.
    row_id = col("id")
    business_id = when(row_id % 2 == 0, 0).otherwise(row_id % 10)
    columns = {"review_id": row_id, "business_id": business_id, "text": lit("tea")}
    reviews_df = (
        spark.range(1000, numPartitions=20)
        .withColumns(columns)
        .to(EXTRACTS["raw_review"])
    )
    result_df = texts.get_top_tfidf_terms(reviews_df, 5).select("business_id", "n_uses")
    assert collect_sorted_rows(result_df) == [
        ("0", 500),
        *((key, 100) for key in "13579"),
    ]
    assert re.search(
        r"(?s)Generate.*rangepartitioning\(business_id[^,]*, review_id", plans[0]
    )
    assert re.search(r"rangepartitioning\(.*, 20\)", plans[0])

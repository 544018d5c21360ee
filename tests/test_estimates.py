"""Test that sketch-based reports stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, lit, translate, when

from reviewlake.analytics.summaries import approx_reviewers_by_city
from reviewlake.analytics.texts import (
    QUANTILES,
    approx_text_length_quantiles,
    find_frequent_phrases,
)
from tests.support import run_sql

VALID_DATE_PREDICATE = "try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)"


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_users_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT lower(trim(state, ' ')), lower(trim(city, ' ')), period, count(DISTINCT user_id)
        FROM raw_review JOIN raw_business USING (business_id),
             unnest([left(date, 4), 'all']) AS periods(period)
        WHERE {VALID_DATE_PREDICATE} AND user_id || state || city IS NOT NULL
        GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in run_sql(data_dir, query).fetchall()}
    estimated = {
        row[:3]: row[3] for row in approx_reviewers_by_city(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_length_quantiles_are_within_half_a_percentile(spark, data_dir):
    query = f"""
        SELECT source, try_cast(left(date, 4) AS INTEGER), list(length(text))
        FROM (SELECT 'review' AS source, date, text FROM raw_review
              UNION ALL SELECT 'tip', date, text FROM raw_tip)
        WHERE {VALID_DATE_PREDICATE} AND text IS NOT NULL
        GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in run_sql(data_dir, query).fetchall()}
    estimates = approx_text_length_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_texts for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        lengths = groups[row[:2]]
        for name, quantile in QUANTILES.items():
            assert row[name] in lengths
            assert (
                sum(n < row[name] for n in lengths)
                <= (quantile + 0.005) * row.n_texts + 1
            )
            assert (
                sum(n <= row[name] for n in lengths)
                >= (quantile - 0.005) * row.n_texts - 1
            )


def test_frequent_phrases_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    unique = concat(
        lit("the "), translate(row_id.cast("string"), "0123456789", "abcdefghij")
    )
    text = (
        when(row_id % 20 == 0, "very good")
        .when(row_id % 200 == 1, "so so")
        .otherwise(unique)
    )
    columns = {"review_id": row_id, "stars": lit(5.0), "text": text}
    reviews = spark.range(60_000).withColumns(columns)
    ((tone, phrase, count, total),) = find_frequent_phrases(
        reviews, min_share=0.02
    ).collect()
    assert (tone, phrase, total) == ("positive", "very good", 60_000)
    assert abs(count - 3000) <= 0.02 / 20 * total


def test_phrases_near_threshold_are_filtered_by_exact_count(spark):
    row_id = col("id")
    unique = concat(
        lit("the "), translate(row_id.cast("string"), "0123456789", "abcdefghij")
    )
    # The sketch overestimates phrases that first appear after it has reached capacity.
    text = (
        when(row_id >= 58_800, "very good")
        .when(row_id > 57_600, "so so")
        .otherwise(unique)
    )
    columns = {"review_id": row_id, "stars": lit(5.0), "text": text}
    reviews = spark.range(60_000, numPartitions=1).withColumns(columns)
    actual = find_frequent_phrases(reviews, min_share=0.02).collect()
    assert actual == [("positive", "very good", 1200, 60_000)]

"""Tests for report parameters that the SQL comparison tests leave at their defaults."""

from __future__ import annotations

import pytest

from reviewlake.analytics import frequencies, leaders, visits
from reviewlake.lake import previews
from reviewlake.lake.catalog import Catalog
from reviewlake.plans import subsets
from tests.awkward import write_extracts
from tests.support import collect_sorted_rows

BUSINESSES = [
    ("a", "Évora", "5", "9", "Restaurants", "{'Friday': '9:0-23:30'}"),
    ("b", " ÉVORA", "4.5", "100", "Bars, Restaurants", "{'Friday': '9:0-23:31'}"),
    ("c", "Porto", "4", None, "Restaurants", "{'Friday': '18:0-0:0'}"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    columns = ["business_id", "city", "stars", "review_count", "categories", "hours"]
    tables = {
        "raw_business": [
            dict(zip(columns, row), name="Chain", state="PT") for row in BUSINESSES
        ],
        "raw_review": [{"review_id": b, "business_id": b, "stars": 4.0} for b in "ab"],
    }
    return write_extracts(tmp_path_factory.mktemp("options"), tables)


def ids(df) -> list[str]:
    return sorted(row.b_id for row in df.collect())


def test_city_filter_is_case_insensitive(spark, data_dir):
    assert ids(leaders.top_restaurants_in_city(spark, data_dir, city="évora ")) == [
        "a",
        "b",
    ]
    assert ids(leaders.top_restaurants_in_city(spark, data_dir, k=1)) == ["a", "c"]


def test_min_reviews_is_compared_numerically(spark, data_dir):
    assert ids(leaders.highest_rated_businesses(spark, data_dir, min_reviews=10)) == [
        "b"
    ]


def test_open_after_excludes_businesses_closing_at_cutoff(spark, data_dir):
    assert ids(visits.open_after(spark, data_dir, cutoff="23:30")) == ["b", "c"]


def test_businesses_in_category_overwrites_previous_output(spark, data_dir, tmp_path):
    for category in ("Restaurants", "Bars"):
        subsets.businesses_in_category(spark, data_dir, category, str(tmp_path))
    assert ids(spark.read.parquet(str(tmp_path))) == ["b"]


def test_count_positive_reviews_groups_by_name_or_id(spark, data_dir):
    catalog = Catalog(spark, data_dir)
    inputs = catalog.reviews(), catalog.businesses()
    assert collect_sorted_rows(frequencies.count_positive_reviews(*inputs)) == [
        ("Chain", 2)
    ]
    assert collect_sorted_rows(
        frequencies.count_positive_reviews(*inputs, by="b_id")
    ) == [("a", 1), ("b", 1)]


def test_counts_are_sorted_in_requested_order(spark, data_dir):
    counts = [("Restaurants", 2), ("Bars", 1)]
    assert previews.sort_desc(spark, data_dir, "category_1").collect() == counts
    assert previews.sort_asc(spark, data_dir, "category_1").collect() == counts[::-1]

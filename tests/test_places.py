"""Compare geospatial reports with brute-force all-pairs SQL on densely clustered locations."""

from __future__ import annotations

import random
from itertools import product

import pytest

from reviewlake.analytics.places import business_neighbourhoods
from reviewlake.operators import proximity
from tests.awkward import write_extracts
from tests.support import assert_report_matches_sql, collect_sorted_rows


def make_restaurant(
    index: int, latitude: float, longitude: float, **columns: str | None
) -> dict:
    coords = {
        "latitude": f"{latitude:.8f}",
        "longitude": f"{(longitude + 180) % 360 - 180:.8f}",
    }
    return dict(
        business_id=f"b{index}",
        categories="Restaurants",
        is_open="1",
        **coords,
        **columns,
    )


def test_duplicate_listings_finds_all_similar_name_pairs(spark, tmp_path):
    rng = random.Random(0)
    names = [
        "".join(letters) for n in range(1, 7) for letters in product("aé", repeat=n)
    ]
    for _ in range(300):
        letters = list("the𐐨noodlehouse")
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(letters))
            letters[start : start + rng.randint(0, 1)] = rng.choice(["", "x", "麺"])
        names.append("".join(letters))
    listings = [
        make_restaurant(n, 0, rng.random() / 900, name=name)
        for n, name in enumerate(names)
    ]
    assert_report_matches_sql(
        spark,
        "duplicate_listings",
        write_extracts(tmp_path, {"raw_business": listings}),
    )


@pytest.mark.parametrize("name", ["nearby_competitors", "business_neighbourhoods"])
def test_counts_are_exact_across_cluster_densities(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(proximity, "CROWD", 8)
    rng, restaurants = random.Random(0), []
    for stddev_degrees, size in [
        (1e-7, 40),
        (1e-5, 60),
        (3e-4, 120),
        (2e-3, 150),
        (2e-2, 200),
    ]:
        mean_lat = 60 + rng.gauss(0, 2e-3)
        mean_lon = 180 + rng.gauss(0, 2e-3)
        for _ in range(size):
            coords = rng.gauss(mean_lat, stddev_degrees), rng.gauss(
                mean_lon, stddev_degrees
            )
            restaurants.append(
                make_restaurant(
                    len(restaurants), *coords, stars=rng.choice(["2", "4.5", None])
                )
            )
    assert_report_matches_sql(
        spark, name, write_extracts(tmp_path, {"raw_business": restaurants})
    )


def test_single_interior_point_connects_two_dense_clusters(spark, tmp_path):
    """Two rows of points just over the radius apart merge only if an interior point moves closer."""
    degrees_per_metre, restaurants = 1 / 111_195, []
    for town, offset_m in enumerate([0, 0.6]):
        for north_m, index in product([5, 205.5], range(20)):
            shift_m = offset_m if (north_m, index) == (5, 7) else 0
            east_m = 5 + index + town * 10 * 200 / 3**0.5
            restaurants.append(
                make_restaurant(
                    len(restaurants),
                    (north_m + shift_m) * degrees_per_metre,
                    east_m * degrees_per_metre,
                )
            )
    data_dir = write_extracts(tmp_path, {"raw_business": restaurants})
    assert_report_matches_sql(spark, "business_neighbourhoods", data_dir)
    result_df = (
        business_neighbourhoods(spark, data_dir).groupBy("neighbourhood_id").count()
    )
    assert collect_sorted_rows(result_df) == [("b0", 20), ("b20", 20), ("b40", 40)]

"""Geospatial analysis of businesses.

Businesses with identical coordinates are aggregated into a weighted site before any spatial search,
so a mall or a placeholder location costs no more to process than a single business.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from reviewlake.functions import geo
from reviewlake.functions.numbers import decimal_number
from reviewlake.lake.catalog import Catalog
from reviewlake.lake.tables import RESTAURANTS, filter_by_category
from reviewlake.operators.density import density_clusters
from reviewlake.operators.proximity import find_neighborhoods
from reviewlake.operators.ranking import with_ordered_ids
from reviewlake.scratch import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def _select_with_coordinates(businesses: DataFrame, *columns: Column) -> DataFrame:
    coordinates = geo.latitude().alias("latitude"), geo.longitude().alias("longitude")
    return businesses.select("b_id", *coordinates, *columns).dropna(
        subset=_COORDINATE_COLUMNS
    )


def count_competitors(businesses: DataFrame, radius_m: float) -> DataFrame:
    """Count all and higher rated competitors within ``radius_m``, with distance to the nearest."""
    # Wrap the rating in a struct to make it a null-safe grouping and join key.
    locations = _select_with_coordinates(
        businesses, struct(decimal_number("star").alias("star")).alias("rating")
    )
    site_keys = [*_COORDINATE_COLUMNS, "rating"]
    sites = materialize(locations.groupBy(site_keys).agg(count("*").alias("weight")))
    is_higher_rated = col("other.rating.star") > col("rating.star")
    site_stats = (
        find_neighborhoods(sites, radius_m, labels=["rating"])
        .groupBy(*site_keys, "weight")
        .agg(
            (F.sum("other.weight") - 1).alias("n_competitors"),
            F.sum(when(is_higher_rated, col("other.weight")).otherwise(0)).alias(
                "n_better"
            ),
            when(col("weight") > 1, 0.0)
            .otherwise(F.min("distance_m"))
            .alias("nearest_m"),
        )
    )
    return locations.join(site_stats, site_keys).select(
        "b_id", "n_competitors", "n_better", "nearest_m"
    )


def find_neighbourhoods(
    businesses: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Cluster businesses with DBSCAN, labelling each cluster with its smallest core business id.

    A ``core`` business has at least ``min_neighbours`` others within ``radius_m``. A ``border``
    business has a core within that radius and joins the lowest-id such cluster. All other
    businesses are ``noise``.
    """
    locations = _select_with_coordinates(businesses)
    site_weights = locations.groupBy(_COORDINATE_COLUMNS).agg(
        count("*").alias("weight"), F.min("b_id").alias("first")
    )
    sites = with_ordered_ids(site_weights, ["first"], "node")
    cluster_labels = sites.select("node", "first").toDF("cluster", "neighbourhood_id")
    clustered = density_clusters(sites, radius_m, min_neighbours + 1).join(
        cluster_labels, "cluster"
    )
    is_core = col("is_core")
    role = (
        when(is_core, "core").when(~is_core, "border").otherwise("noise").alias("role")
    )
    return locations.join(clustered, _COORDINATE_COLUMNS, "left").select(
        "b_id", role, "neighbourhood_id"
    )


def nearby_competitors(
    spark: SparkSession, data_dir: str, radius_m: float = 500.0
) -> DataFrame:
    """For each open restaurant, count nearby open restaurants and how many are rated higher."""
    restaurants = filter_by_category(Catalog(spark, data_dir).businesses(), RESTAURANTS)
    return count_competitors(restaurants.filter(col("is_open") == "1"), radius_m)


def business_neighbourhoods(
    spark: SparkSession, data_dir: str, radius_m: float = 200.0, min_neighbours: int = 4
) -> DataFrame:
    """Derive neighbourhoods by density clustering, since the source data does not include them."""
    return find_neighbourhoods(
        Catalog(spark, data_dir).businesses(), radius_m, min_neighbours
    )

"""Exact density clustering (DBSCAN) whose cost does not grow with the density.

Space is divided into grid *blocks* small enough that all sites in a block are within the radius of
each other (Gan and Tao, "DBSCAN Revisited", SIGMOD 2015). The sites of a dense block are therefore
core points of one cluster, and the block is collapsed into a single node. Only the remaining sites
need a neighbour search, and those are always sparse.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from reviewlake.functions import geo
from reviewlake.operators.graphs import connected_components
from reviewlake.operators.proximity import join_within_radius, find_neighborhoods
from reviewlake.scratch import materialize

CROWDED_BLOCK_SITES = 16


def density_clusters(sites: DataFrame, radius_m: float, min_weight: int) -> DataFrame:
    """Add ``is_core`` and ``cluster`` to clustered sites, and drop noise points.

    ``sites`` is a materialized table with a unique bigint ``node``, ``latitude``, ``longitude`` and
    ``weight``. A core point has at least ``min_weight`` within the radius, including its own. A
    cluster's id is its smallest core node. A border point takes the smallest cluster id in range.
    """
    block = geo.cube(
        "at", (geo.chord_m(radius_m) - geo.DISTANCE_TOLERANCE_M) / math.sqrt(3)
    )
    gridded = sites.withColumn("at", geo.position()).withColumn("block", block)
    dense_blocks = materialize(_find_dense_blocks(gridded, min_weight))
    merged = gridded.join(dense_blocks.select("block", "anchor"), "block", "left")
    merged = merged.withColumn("src", coalesce("anchor", "node"))

    points = merged.select("src", "latitude", "longitude", "weight", "anchor")
    edges = (
        join_within_radius(points.filter(col("anchor").isNull()), points, radius_m)
        .groupBy(col("site.src").alias("src"), col("other.src").alias("dst"))
        .agg(F.sum("other.weight").alias("weight"))
    )
    if not dense_blocks.isEmpty():
        block_edges = _link_dense_blocks(dense_blocks, points, radius_m)
        edges = edges.unionByName(block_edges.withColumn("weight", lit(min_weight)))
    assignments = materialize(_assign_clusters(materialize(edges), min_weight))
    return merged.join(assignments, "src").select(*sites.columns, "is_core", "cluster")


def _assign_clusters(edges: DataFrame, min_weight: int) -> DataFrame:
    """Return ``(src, is_core, cluster)``, given each ``dst``'s ``weight`` in range of ``src``."""
    total_weights = edges.groupBy("src").agg(F.sum("weight").alias("weight"))
    cores = materialize(total_weights.filter(col("weight") >= min_weight).select("src"))
    core_edges = edges.join(cores, "src", "semi").join(cores.toDF("dst"), "dst", "semi")
    clusters = connected_components(cores.toDF("node"), core_edges)
    is_core = bool_or(col("src") == col("node"))
    return (
        edges.join(clusters, col("dst") == col("node"))
        .groupBy("src")
        .agg(is_core.alias("is_core"), F.min("component").alias("cluster"))
    )


def _find_dense_blocks(gridded: DataFrame, min_weight: int) -> DataFrame:
    """Return each dense block's smallest node, bounding box and extreme points along each axis."""
    coords = struct("latitude", "longitude")
    position = col("at")
    extremes = [
        agg(coords, position[axis]) for axis in geo.AXES for agg in (min_by, max_by)
    ]
    return (
        gridded.groupBy("block")
        .agg(
            count("*").alias("n_sites"),
            F.min("node").alias("anchor"),
            geo.bounding_box("at").alias("box"),
            array(*extremes).alias("outposts"),
        )
        .filter(col("n_sites") >= max(CROWDED_BLOCK_SITES, min_weight))
    )


def _link_dense_blocks(
    dense_blocks: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect all dense blocks in range, including self-loops.

    A pair is pruned if its bounding boxes are too far apart, and confirmed if its extreme points
    (``outposts``) are within the radius. Individual sites are searched only when neither applies
    and no third block connects the two.
    """
    blocks = dense_blocks.select(
        "anchor", "box", "outposts", inline(F.slice("outposts", 1, 1))
    )
    is_confirmed = exists(
        "site.outposts",
        lambda a: exists("other.outposts", lambda b: geo.distance_m(a, b) <= radius_m),
    )
    candidates = materialize(
        join_within_radius(blocks, blocks, 3 * radius_m)
        .filter(
            geo.box_min_distance_m("site.box", "other.box")
            <= geo.chord_m(radius_m) + geo.DISTANCE_TOLERANCE_M
        )
        .select("site.anchor", "other.anchor", is_confirmed)
        .toDF("src", "dst", "proven")
    )
    edges = candidates.filter("proven").drop("proven")
    two_hop_paths = edges.toDF("src", "third").join(edges.toDF("third", "dst"), "third")
    unresolved_pairs = candidates.join(two_hop_paths, ["src", "dst"], "anti")
    to_search = materialize(points.join(unresolved_pairs, "src", "semi"))
    if to_search.isEmpty():
        return edges
    extra_edges = find_neighborhoods(to_search, radius_m, labels=["src"]).select(
        "src", "other.src"
    )
    return edges.union(extra_edges).distinct()

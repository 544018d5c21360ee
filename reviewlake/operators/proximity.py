"""Exact radius search that avoids enumerating all pairs of sites in dense areas.

Sites are bucketed into cubic grid cells slightly wider than the search diameter, and compared with
the sites in adjacent cells. Dense cells are subdivided recursively. Each site then uses aggregated
totals for the cells entirely within its radius, and is compared pairwise only with the sites
closest to it and those near the radius boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, when

from reviewlake.functions import geo
from reviewlake.operators.skew import fan_out_join, tiled_join
from reviewlake.scratch import materialize

# A cell with more than CROWD sites is split into DIVISIONS parts along each axis.
CROWD = 128
DIVISIONS = 4
MAX_LEVEL = 8

_CELL = ["level", "cube"]


def join_within_radius(
    sparse: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return the pairs of rows within the radius, as the structs ``site`` and ``other``.

    ``sites`` may be of any density, but ``sparse`` must have few rows within any one search area.
    """
    chord_m = geo.chord_m(radius_m)
    probes = _initial_cell_visits(_to_grid_points(sparse, chord_m), chord_m).select(
        "site", *_CELL
    )
    pairs = tiled_join(probes, _cell_members(_to_grid_points(sites, chord_m)), _CELL)
    return pairs.filter(geo.distance_m("site", "other") <= radius_m).select(
        "site", "other"
    )


def find_neighborhoods(
    sites: DataFrame, radius_m: float, labels: Sequence[str] = ()
) -> DataFrame:
    """For each site, return rows that together cover every site within the radius exactly once.

    ``sites`` is a materialized table of distinct rows with ``latitude``, ``longitude`` and
    ``weight``. A result row has the site's columns, ``distance_m`` and ``other``: a struct with the
    ``labels`` and ``weight`` of one site, or the total weight of several with equal labels. The
    distance is null for such totals and for the site itself. The nearest site is never aggregated.
    """
    chord_m = geo.chord_m(radius_m)
    points = _to_grid_points(sites, chord_m)
    dense_cells = points.groupBy("cube").count().filter(col("count") > CROWD)
    if dense_cells.isEmpty():
        probes = _initial_cell_visits(points, chord_m).select("site", *_CELL)
        return _filter_by_distance(
            fan_out_join(probes, _cell_members(points), _CELL), radius_m, labels
        )

    paths = _build_cell_paths(points, materialize(dense_cells), chord_m)
    cells = materialize(_summarize_cells(paths))
    leaf_points = materialize(_assign_leaf_cells(paths, cells))
    probes = _traverse_levels(
        _initial_cell_visits(leaf_points, chord_m), cells, chord_m
    )

    to_compare = probes.filter(col("action") == "compare").drop("action")
    pairs = _filter_by_distance(
        tiled_join(to_compare, _cell_members(leaf_points), _CELL), radius_m, labels
    )
    cell_totals = (
        paths.select(*_CELL, "site.*")
        .groupBy(*_CELL, *labels)
        .agg(F.sum("weight").alias("weight"))
        .select(*_CELL, struct(*labels, "weight").alias("other"))
    )
    aggregated = probes.filter(col("action") == "total").join(
        materialize(cell_totals), _CELL
    )
    return pairs.unionByName(
        aggregated.select("site.*", "other"), allowMissingColumns=True
    )


def _root_cell_size(chord_m: float) -> float:
    return 2 * chord_m + 1


def _to_grid_points(sites: DataFrame, chord_m: float) -> DataFrame:
    points = sites.select(struct("*").alias("site"), geo.position().alias("at"))
    return points.withColumns(
        {"level": lit(0), "cube": geo.cube("at", _root_cell_size(chord_m))}
    )


def _initial_cell_visits(points: DataFrame, chord_m: float) -> DataFrame:
    nearby_cells = explode(
        geo.grid_cells_in_radius("at", _root_cell_size(chord_m), chord_m)
    )
    return points.withColumn("level", lit(0)).withColumn("cube", nearby_cells)


def _cell_members(points: DataFrame) -> DataFrame:
    return points.select(col("site").alias("other"), *_CELL)


def _filter_by_distance(
    pairs: DataFrame, radius_m: float, labels: Sequence[str]
) -> DataFrame:
    distance = geo.distance_m("site", "other")
    other_fields = [col("other")[name].alias(name) for name in (*labels, "weight")]
    return pairs.filter(distance <= radius_m).select(
        "site.*",
        struct(*other_fields).alias("other"),
        when(col("site") != col("other"), distance).alias("distance_m"),
    )


def _build_cell_paths(
    points: DataFrame, dense_cells: DataFrame, chord_m: float
) -> DataFrame:
    """Return each site's root cell and, if that is dense, its cell at every deeper level."""
    max_level = when(col("count").isNull(), 0).otherwise(MAX_LEVEL)
    side_m = _root_cell_size(chord_m) / F.pow(lit(DIVISIONS), "level")
    return (
        points.join(dense_cells, "cube", "left")
        .select("site", "at", explode(sequence(lit(0), max_level)).alias("level"))
        .withColumns(
            {
                "cube": geo.cube("at", side_m),
                "parent": geo.cube("at", side_m * DIVISIONS),
            }
        )
    )


def _summarize_cells(paths: DataFrame) -> DataFrame:
    """Compute the site count and bounding box of each cell."""
    aggregates = count("*").alias("n_sites"), geo.bounding_box("at").alias("box")
    return paths.groupBy(*_CELL, "parent").agg(*aggregates)


def _is_leaf() -> Column:
    return (col("n_sites") <= CROWD) | (col("level") == MAX_LEVEL)


def _assign_leaf_cells(paths: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each site's leaf cell and ``company_m``, its nearest-neighbour distance bound."""
    diagonal = geo.box_max_distance_m("box", "box")
    return (
        paths.join(cells.drop("parent"), _CELL)
        .groupBy("site", "at")
        .agg(
            F.min(when(_is_leaf(), struct(*_CELL))).alias("home"),
            F.min(when(col("n_sites") > 1, diagonal)).alias("company_m"),
        )
        .select("site", "at", "company_m", "home.*")
    )


def _traverse_levels(probes: DataFrame, cells: DataFrame, chord_m: float) -> DataFrame:
    """Traverse the grid breadth-first for all sites, assigning an ``action`` per visited cell."""
    point_box = struct(col("at").alias("low"), col("at").alias("high"))
    min_dist = geo.box_min_distance_m(point_box, "box")
    max_dist = geo.box_max_distance_m(point_box, "box")
    can_aggregate = (max_dist < chord_m - geo.DISTANCE_TOLERANCE_M) & (
        min_dist > col("company_m") + geo.DISTANCE_TOLERANCE_M
    )
    action = (
        when(can_aggregate, "total").when(_is_leaf(), "compare").otherwise("divide")
    )
    probe_cols = ["site", "at", "company_m"]
    should_descend = col("action") == "divide"

    levels = []
    candidates = probes.join(cells, _CELL)
    while True:
        in_range = candidates.filter(min_dist <= chord_m + geo.DISTANCE_TOLERANCE_M)
        level = materialize(
            in_range.select(*probe_cols, *_CELL, action.alias("action"))
        )
        levels.append(level.select("site", *_CELL, "action"))
        frontier = level.filter(should_descend).select(
            *probe_cols, col("cube").alias("parent")
        )
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        candidates = frontier.join(cells.filter(col("level") == len(levels)), "parent")

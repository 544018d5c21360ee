"""Fuzzy matching of duplicate business listings, which split reviews and distort rankings.

Blocking on location alone is not selective enough, because a mall or a default map position may
hold a large share of all listings. Two names within k edits share one of k + 1 segments at nearly
the same offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011), so the blocking key combines a
grid cell and a name segment. This blocking produces no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from reviewlake.functions import geo
from reviewlake.functions.text import normalise_name
from reviewlake.lake.catalog import Catalog
from reviewlake.operators.skew import tiled_join
from reviewlake.scratch import materialize

# Grid cell size in search radii, chosen so that most search areas overlap only one or two cells.
_CUBE_RADII = 8


def find_duplicates(
    businesses: DataFrame, max_metres: float, max_edits: int
) -> DataFrame:
    """Find business pairs within ``max_metres`` whose normalised names are within ``max_edits``."""
    normalised = businesses.select(
        "b_id",
        normalise_name("name").alias("plain"),
        geo.latitude().alias("latitude"),
        geo.longitude().alias("longitude"),
    )
    listings = materialize(
        normalised.dropna()
        .filter(col("plain") != "")
        .select(struct("*").alias("listing"), geo.position().alias("at"))
    )
    radius = geo.chord_m(max_metres)
    cell_size = _CUBE_RADII * radius + 1
    nearby_cells = listings.withColumn(
        "cube", explode(geo.grid_cells_in_radius("at", cell_size, radius))
    )
    containing_cells = listings.withColumn("cube", geo.cube("at", cell_size))
    index_df = _with_blocking_keys(
        nearby_cells, [(0, i, 0) for i in range(max_edits + 1)], max_edits
    )
    probe_df = _with_blocking_keys(
        containing_cells, _segment_probes(max_edits), max_edits
    )

    a, b = col("a"), col("b")
    edit_distance = levenshtein(a["plain"], b["plain"], max_edits)
    distance_m = geo.distance_m(a, b)
    return (
        tiled_join(index_df.toDF("a", "key"), probe_df.toDF("b", "key"), ["key"])
        .filter(_name_length_sort_key(a) < _name_length_sort_key(b))
        .filter((distance_m <= max_metres) & (edit_distance >= 0))
        .select(
            least(a["b_id"], b["b_id"]).alias("b_id_a"),
            greatest(a["b_id"], b["b_id"]).alias("b_id_b"),
            edit_distance.alias("name_edits"),
            distance_m.alias("distance_m"),
        )
        .distinct()
    )


def _name_length_sort_key(listing: Column) -> Column:
    return struct(
        F.length(listing["plain"]).alias("length"), listing["b_id"].alias("b_id")
    )


def _segment_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return ``(length_diff, segment_index, shift)`` probes for matching name segments.

    Each probe is a position where a name may contain a segment of another name that is
    ``length_diff`` characters shorter. Some segment i is unchanged, with at most i edits before it
    and the remaining edits after it, which bounds its shift from both ends.
    """
    return [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _with_blocking_keys(
    listings: DataFrame, probes: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Return one ``(listing, key)`` row per probe. Hash collisions only add candidate pairs."""
    name = col("listing.plain")
    length_diff, segment_index, shift = (col("probe")[index] for index in range(3))
    length = F.length(name) - length_diff
    start, end = (
        (length * i / (max_edits + 1)).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    segment = substr(name, start + shift + 1, end - start)
    exploded = listings.withColumn(
        "probe", explode(lit([list(probe) for probe in probes]))
    )
    return exploded.select("listing", xxhash64("cube", length, segment_index, segment))


def duplicate_listings(
    spark: SparkSession, data_dir: str, max_metres: float = 100.0, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate listings: pairs of nearby businesses with near-identical names."""
    return find_duplicates(Catalog(spark, data_dir).businesses(), max_metres, max_edits)

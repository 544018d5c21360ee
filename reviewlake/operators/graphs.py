"""Graph operators on edge list DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from reviewlake.scratch import Stored, materialize, store

_EXTRA_HOPS = 3


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row twice, unchanged and with the two columns swapped, in a single scan."""
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    return pairs.select(
        inline(array(struct(left_col, right_col), swapped)), *other_cols
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``component`` (the smallest node id in it) and the component's ``size``.

    ``nodes`` has a unique bigint ``node``. ``edges`` has ``src`` and ``dst``; direction, duplicate
    edges and self-loops are ignored.

    Each iteration contracts every node into a neighbour, shrinking the graph by a constant factor,
    so even a path graph takes a logarithmic number of progressively cheaper iterations (based on
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    mappings = []
    graph = _store_graph(edges)
    while not graph.rows.isEmpty():
        leaders = _choose_leaders(graph.rows, seed=len(mappings))
        mappings.append(leaders)
        contracted = _store_graph(
            _replace_with_leaders(
                _replace_with_leaders(graph.rows, "src", leaders), "dst", leaders
            )
        )
        graph.release()
        graph = contracted

    members = nodes.withColumn("_root", col("node"))
    if mappings:
        # Later iterations have fewer nodes, so composing in reverse joins each mapping only once.
        roots = reduce(
            lambda acc, mapping: _replace_with_leaders(mapping, "leader", acc),
            reversed(mappings),
        )
        members = materialize(_replace_with_leaders(members, "_root", roots))
    components = members.groupBy("_root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return members.join(materialize(components), "_root").drop("_root")


def _store_graph(edges: DataFrame) -> Stored:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return store(edges.filter(col("src") != col("dst")).select(*endpoints).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at its neighbour with the lowest hash, and follow the pointers a few hops.

    Every pointer path ends in a two-node cycle. Taking the smaller of a path's last two nodes gives
    all nodes that reach the cycle the same leader, so a star graph collapses in one iteration.
    """
    neighbors = symmetrize_pairs(edges, "src", "dst").groupBy(col("src").alias("node"))
    min_hash_neighbor = min_by("dst", xxhash64(lit(seed), "dst"))
    pointers = store(neighbors.agg(min_hash_neighbor.alias("leader")))
    paths = pointers.rows
    for _ in range(_EXTRA_HOPS):
        path_ends = paths.select("node", col("leader").alias("previous"))
        paths = path_ends.join(
            pointers.rows.withColumnRenamed("node", "previous"), "previous"
        )
    leaders = materialize(
        paths.select("node", least("previous", "leader").alias("leader"))
    )
    pointers.release()
    return leaders


def _replace_with_leaders(
    rows: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    joined = rows.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")

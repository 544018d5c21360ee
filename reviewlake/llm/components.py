"""Compute connected components from an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewlake.llm import tasks
from reviewlake.llm.tables import settle
from reviewlake.operators.graphs import connected_components

# Maximum edges a task contracts at a time. This bounds memory use without affecting the result.
MAX_TASK_LINKS = 1 << 19


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node ``label`` in ``src`` or ``dst`` to the ``smallest`` label in its component.

    Each task first contracts its partition's edges into star graphs, which are then merged across
    the cluster in a logarithmic number of passes.
    """
    contract = partial(_contract_to_stars, max_links=MAX_TASK_LINKS)
    star_edges = settle(
        tasks.map_partitions(settle(edges), contract, "src long, dst long")
    )
    nodes = star_edges.select(col("src").alias("node")).distinct()
    return (
        connected_components(nodes, star_edges).drop("size").toDF("label", "smallest")
    )


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], max_links: int
) -> Iterator[tuple]:
    """Link each node, including roots, to the smallest node reachable within its chunk of edges."""
    edges = (
        edge
        for b in batches
        for edge in zip(b["src"].to_pylist(), b["dst"].to_pylist())
    )
    for first_edge in edges:
        yield from _union_find(
            chain([first_edge], islice(edges, max(max_links - 1, 0)))
        )


def _union_find(edges: Iterable[tuple[int, int]]) -> Iterator[tuple]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parents[larger] = smaller
    return ((node, find_root(node)) for node in list(parents))

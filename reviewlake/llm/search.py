"""Exact top-k inner product search using distributed histogram selection.

Each pair of a query block and a vector block forms a tile, scored with one matrix product. The
full score matrix is never stored or sorted. Instead, each pass sums the per-tile histograms and
narrows each query's range to the bin containing its k-th score, until that bin is a single value.
A final pass selects the scores at or above that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
)

from reviewlake.llm import tasks
from reviewlake.llm.tables import settle
from reviewlake.operators.ranking import top_k_per_group
from reviewlake.session import shuffle_partitions
from reviewlake.sources.extracts import read_extract_all_columns

# Vectors with a larger squared norm could overflow 64-bit scores.
MAX_SQUARED_LENGTH = 2.0**61

# Each pass splits a query's score range into up to 2 ** _BIN_BITS bins.
_BIN_BITS = 8
_SCORES_PER_CHUNK = 1 << 18

TileStep = Callable[
    [dict[str, np.ndarray], np.ndarray, np.ndarray], dict[str, np.ndarray]
]


def quantise_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null embedding, or a component that is null, non-finite or large
    enough to overflow the scores.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & (
        _squared_length(scaled) < MAX_SQUARED_LENGTH
    )
    vector = transform(scaled, lambda x: floor(x))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Vectors
    with the query's own id are excluded, and ties are broken by the smaller id. With fewer than
    ``k`` candidates all are returned, so empty input gives empty output. Shorter vectors are
    zero-padded. Rows are deduplicated, distinct queries sharing an id are searched separately, and
    rows that contain a null or exceed ``MAX_SQUARED_LENGTH`` are dropped.
    """
    query_table = _VectorTable.of(queries, block_rows)
    corpus = _VectorTable.of(vectors, block_rows)
    bound = math.ceil(query_table.length * corpus.length * (1 + 1e-9))
    grid = _TileGrid(query_table, corpus, bound)

    # Invariant: a query's k-th score is the ``needed``-th highest in [low, low + 2 ** range_bits).
    range_bits = (2 * bound).bit_length()
    state = query_table.rows.select(
        "row",
        lit(-bound).cast("long").alias("low"),
        lit(k).cast("long").alias("needed"),
    )
    while range_bits:
        bin_bits = max(range_bits - _BIN_BITS, 0)
        counts = grid.run(
            state,
            _make_histogram_step(range_bits, bin_bits),
            "row long, needed long, low long, n long",
        )
        state = settle(_narrow_score_ranges(counts))
        range_bits = bin_bits

    candidates = grid.run(
        state, _select_top_k, "row long, query_id long, vec_id long, score long"
    )
    ranked_df = top_k_per_group(candidates, ["row"], [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _squared_length(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


@dataclass(frozen=True)
class _VectorTable:
    """Materialized vectors with unique ``row`` ids, plus statistics used to size the search."""

    rows: DataFrame
    n_blocks: int
    width: int
    length: float

    @classmethod
    def of(cls, vectors: DataFrame, block_rows: int) -> _VectorTable:
        df = vectors.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        )
        norms_df = df.distinct().withColumn("square", _squared_length(col("vector")))
        valid_df = norms_df.dropna().filter(col("square") <= MAX_SQUARED_LENGTH)
        rows = settle(valid_df.withColumn("row", monotonically_increasing_id()))
        n, dim, max_sq_norm = rows.agg(
            count("*"), F.max(size("vector")), F.max("square")
        ).first()
        return cls(
            rows.drop("square"),
            n // block_rows + 1,
            dim or 0,
            math.sqrt(max_sq_norm or 0),
        )

    def own_block(self) -> Column:
        return pmod(F.hash("row"), lit(self.n_blocks))

    def every_block(self) -> Column:
        return explode(sequence(lit(0), lit(self.n_blocks - 1)))


@dataclass(frozen=True)
class _TileGrid:
    """Cartesian product of query and vector blocks, with absolute scores at most ``bound``."""

    asking: _VectorTable
    searched: _VectorTable
    bound: int

    def run(self, state: DataFrame, step: TileStep, schema: str) -> DataFrame:
        """Score all tiles, calling ``step`` with each query chunk's state, scores and vector ids."""
        spark = state.sparkSession
        tasks.ship_library(spark)
        dim = max(self.asking.width, self.searched.width)
        names = [field.split()[0] for field in schema.split(",")]
        # Floats multiply fastest, and are exact while every partial sum fits their mantissa.
        dtype = "f4" if self.bound < 2**24 else "f8" if self.bound < 2**53 else "i8"

        def score_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            results = [
                step(*chunk)
                for chunk in _iter_score_chunks(queries, vectors, dim, dtype)
            ]
            return pa.table(
                {
                    n: pa.chunked_array([r[n] for r in results], pa.int64())
                    for n in names
                }
            )

        def group_by_tile(df: DataFrame, query_block: Column, vector_block: Column):
            tiled_df = df.withColumn("down", query_block).withColumn(
                "across", vector_block
            )
            partitioned_df = tiled_df.repartition(
                shuffle_partitions(spark), "down", "across"
            )
            return partitioned_df.groupBy("down", "across")

        query_table, corpus = self.asking, self.searched
        left = group_by_tile(
            query_table.rows.join(state, "row"),
            query_table.own_block(),
            corpus.every_block(),
        )
        right = group_by_tile(
            corpus.rows, query_table.every_block(), corpus.own_block()
        )
        return left.cogroup(right).applyInArrow(score_tile, schema)


def _iter_score_chunks(
    queries: pa.Table, vectors: pa.Table, dim: int, dtype: str
) -> Iterator[tuple]:
    """Yield ``(state, scores, ids)`` per query chunk, with score columns ordered by vector id."""
    if not vectors.num_rows:
        return
    vectors = vectors.sort_by("vec_id")
    ids = vectors["vec_id"].to_numpy()
    left = _to_matrix(queries, dim, dtype)
    right = _to_matrix(vectors, dim, dtype).T.copy()
    state = {
        name: queries[name].to_numpy() for name in ("row", "vec_id", "low", "needed")
    }
    chunk_size = max(1, _SCORES_PER_CHUNK // len(ids))
    for start in range(0, queries.num_rows, chunk_size):
        chunk_state = {
            name: values[start : start + chunk_size] for name, values in state.items()
        }
        scores = (left[start : start + chunk_size] @ right).astype(np.int64)
        starts = np.searchsorted(ids, chunk_state["vec_id"])
        counts = np.searchsorted(ids, chunk_state["vec_id"], "right") - starts
        self_matches = np.repeat(np.arange(len(starts)), counts), tasks.concat_ranges(
            starts, counts
        )
        scores[self_matches] = chunk_state["low"][self_matches[0]] - 1
        yield chunk_state, scores, ids


def _to_matrix(table: pa.Table, dim: int, dtype: str) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _make_histogram_step(range_bits: int, bin_bits: int) -> TileStep:
    """Build a step that computes a tile's score histogram over each query's range.

    The global k-th score is at least the tile's k-th score, so lower bins are pruned.
    """
    n_bins = 1 << (range_bits - bin_bits)

    def compute_histogram(state: dict, scores: np.ndarray, ids: np.ndarray) -> dict:
        bins = (scores - state["low"][:, None]).view(np.uint64) >> bin_bits
        # Scores below the range wrap around, so one overflow bin catches all out-of-range scores.
        bins = np.minimum(bins, n_bins, out=bins).view(np.int64)
        counts = np.stack([np.bincount(row, minlength=n_bins + 1)[:-1] for row in bins])
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (n_above < state["needed"][:, None])
        )
        return {
            "row": state["row"][query_idx],
            "needed": state["needed"][query_idx],
            "low": state["low"][query_idx] + (bin_idx << bin_bits),
            "n": counts[query_idx, bin_idx],
        }

    return compute_histogram


def _narrow_score_ranges(counts: DataFrame) -> DataFrame:
    """Find the lowest bin in each query's top k and the number of scores needed from it."""
    totals_df = counts.groupBy("row", "needed", "low").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(Window.partitionBy("row").orderBy(desc("low"))) - col("n")
    bins_df = totals_df.withColumn("needed", col("needed") - n_above).filter(
        col("needed") > 0
    )
    return bins_df.groupBy("row").agg(
        F.min("low").alias("low"), F.min("needed").alias("needed")
    )


def _select_top_k(state: dict, scores: np.ndarray, ids: np.ndarray) -> dict:
    """Select scores above the k-th score, plus up to ``needed`` ties in ascending id order."""
    query_idx, vector_idx = np.nonzero(scores >= state["low"][:, None])
    is_tie = scores[query_idx, vector_idx] == state["low"][query_idx]
    ties_before = np.cumsum(is_tie) - is_tie
    ties_before -= ties_before[np.searchsorted(query_idx, query_idx)]
    keep_mask = ~is_tie | (ties_before < state["needed"][query_idx])
    query_idx = query_idx[keep_mask]
    vector_idx = vector_idx[keep_mask]
    return {
        "row": state["row"][query_idx],
        "query_id": state["vec_id"][query_idx],
        "vec_id": ids[vector_idx],
        "score": scores[query_idx, vector_idx],
    }


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches across all embeddings for each id divisible by 20."""
    vectors = quantise_embeddings(
        read_extract_all_columns(spark, data_dir, "embeddings")
    )
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)

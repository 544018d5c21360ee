"""Joins for the kinds of skew that adaptive query execution (AQE) does not handle.

AQE splits a skewed partition automatically when both sides of a join come directly from a shuffle,
and the library's plain lookups are written that way. It cannot do so when one side is aggregated by
the join key, as in every iteration of a graph algorithm, or in a stateful stream. Nor does it
detect join explosion, where a key has modest inputs and a huge output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from reviewlake.functions import ColumnOrName
from reviewlake.scratch import materialize
from reviewlake.session import shuffle_partitions

# A key with fewer rows than this is never worth salting.
MIN_SHARD_ROWS = 250_000

# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1024

# Number of salts per key when a stream's lookup table is too large to broadcast.
STREAM_SALTS = 32

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


class SaltedTable:
    """A materialized table, salted for repeated joins on the same key.

    A hot key, one with more rows than an average shuffle partition, is split into shards of that
    size. There are thus fewer hot keys than partitions, so the list of them is safe to broadcast.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._rows = rows
        self._hot_keys = _find_hot_keys(rows, key)
        if self._hot_keys is not None:
            salt = _hash_salt("_shards", rows.columns).alias("_salt")
            self._rows = materialize(
                self._with_shards(rows).select(*rows.columns, salt)
            )

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join with a lookup table that has one row per key."""
        join_keys = [self._key]
        if self._hot_keys is not None:
            join_keys.append("_salt")
            salt = _explode_salts("_shards").alias("_salt")
            lookup = self._with_shards(lookup).select(*lookup.columns, salt)
        return self._rows.join(lookup, join_keys).drop("_salt")

    def _with_shards(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self._hot_keys), self._key, "left")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    n_rows = rows.count()
    rows_per_shard = max(MIN_SHARD_ROWS, n_rows / shuffle_partitions(rows.sparkSession))
    if n_rows <= rows_per_shard:
        return None
    shard_counts = rows.groupBy(key).agg(
        ceil(F.count("*") / rows_per_shard).alias("_shards")
    )
    hot_keys = materialize(shard_counts.filter(col("_shards") > 1))
    return None if hot_keys.isEmpty() else hot_keys


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that spreads each hot key's matches across many tasks.

    A hot key is salted in two dimensions: the left side is hashed to the rows of a grid and the
    right side to its columns, and each tile is joined independently. Both inputs are read twice.
    """
    keys = list(keys)
    tagged = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    n_left = count_if("_left") / TILE_ROWS
    n_right = count_if(~col("_left")) / TILE_ROWS
    grid_sizes = tagged.groupBy(keys).agg(
        ceil(n_left).alias("_n_rows"),
        ceil(n_right).alias("_n_columns"),
        (n_left * n_right > 1).alias("_crowded"),
    )
    hot_keys = materialize(grid_sizes.filter("_crowded").drop("_crowded"))
    if hot_keys.isEmpty():
        return fan_out_join(left, right, keys)
    tiled_left = left.join(hot_keys, keys, "left").select(
        *left.columns,
        _hash_salt("_n_rows", left.columns).alias("_row"),
        _explode_salts("_n_columns").alias("_column"),
    )
    tiled_right = right.join(hot_keys, keys, "left").select(
        *right.columns,
        _explode_salts("_n_rows").alias("_row"),
        _hash_salt("_n_columns", right.columns).alias("_column"),
    )
    return fan_out_join(tiled_left, tiled_right, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join groups of bounded size when the output is much larger than the input.

    The partition count is fixed because AQE would otherwise coalesce partitions by input size.
    """
    n_tasks = shuffle_partitions(left.sparkSession)
    return left.repartition(n_tasks, *keys).join(
        right.repartition(n_tasks, *keys), list(keys)
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan a table of primitive columns to check whether it is small enough to broadcast."""
    row_bytes = _ROW_OVERHEAD_BYTES + octet_length(concat_ws("", *lookup.columns))
    (n_bytes,) = lookup.agg(coalesce(F.sum(row_bytes), lit(0))).first()
    return n_bytes <= MAX_BROADCAST_BYTES


def stream_join(
    stream: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join a stateful stream, which runs without AQE, with a lookup table.

    The lookup is broadcast if it is small enough. Otherwise it is replicated once per salt and the
    stream is salted by its ``spread_by`` column, spreading each key over ``STREAM_SALTS`` tasks.
    """
    if fits_broadcast(lookup):
        return stream.join(broadcast(lookup), key)
    salted = stream.withColumn("_salt", _hash_salt(lit(STREAM_SALTS), [spread_by]))
    replicated = lookup.withColumn("_salt", _explode_salts(lit(STREAM_SALTS)))
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def _hash_salt(count: ColumnOrName, columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), coalesce(count, lit(1)))


def _explode_salts(count: ColumnOrName) -> Column:
    return explode(sequence(lit(0), coalesce(count, lit(1)) - 1))

"""Ranking that never sorts an unbounded number of rows in one task.

Every ``order`` must be a total ordering; otherwise ties are broken arbitrarily.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
)

from reviewlake.functions import ColumnOrName
from reviewlake.scratch import materialize
from reviewlake.session import create_local_dataframe

# Below this k, Spark by default applies the window group limit before the shuffle.
MAX_WINDOW_K = 1000

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def top_k(rows: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` prepended. Each task emits only its local top k."""
    top_rows = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("rank"), "*"
    )


def top_k_per_group(
    rows: DataFrame, keys: list[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows: its non-null keys, ``rank`` and the other columns."""
    if k < MAX_WINDOW_K:
        rank = row_number().over(Window.partitionBy(keys).orderBy(*order))
        ranked = rows.withColumn("rank", rank)
    else:
        overall = rank_all(rows, [*keys, *order])
        offsets = materialize(overall.groupBy(keys).agg(F.min("rank").alias("_start")))
        ranked = overall.join(offsets, keys).withColumn(
            "rank", col("rank") - col("_start") + 1
        )
    other_cols = [name for name in rows.columns if name not in keys]
    return ranked.filter(col("rank") <= k).select(
        *keys, col("rank").cast("int"), *other_cols
    )


def with_ordered_ids(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add unique, but not consecutive, bigint ids that increase in the given order.

    The result is materialized, so the ids are stable across reads.
    """
    return materialize(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )


def rank_all(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Return all rows with a global bigint ``rank`` prepended, starting at 1.

    Uses a distributed sort. A row's rank is its position in its sorted partition plus the sizes of
    the preceding partitions, so only one number per partition is collected and broadcast.
    """
    partition_id = shiftright("_id", _ROW_BITS)
    indexed = with_ordered_ids(rows, order, "_id").withColumn(
        "_partition", partition_id
    )
    partition_sizes = dict(sorted(indexed.groupBy("_partition").count().collect()))
    first_ranks = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    )
    offsets = create_local_dataframe(
        rows.sparkSession, first_ranks, "_partition bigint, _first bigint"
    )
    rank = col("_first") + col("_id") - shiftleft(partition_id, _ROW_BITS)
    return indexed.join(broadcast(offsets), "_partition").select(
        rank.alias("rank"), *rows.columns
    )

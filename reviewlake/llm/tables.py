"""Corpus readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, explode, inline, struct

from reviewlake.scratch import materialize
from reviewlake.session import overridden
from reviewlake.sources.extracts import read_extract_all_columns

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_extract_all_columns(spark, data_dir, "documents")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    return overridden(spark, _SHUFFLE_CLEANUP)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder, delete its shuffle files and read it back."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def join_aggregate(df: DataFrame, agg_df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``join_key``, allowing AQE skew join handling.

    AQE only splits skewed partitions when both sides of the join come directly from a shuffle.
    Passing the aggregate's key through a generator forces Spark to reshuffle that small side.
    """
    return df.join(agg_df.withColumn(join_key, explode(array(join_key))), join_key)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names.

    The struct passes through a generator, so it is computed once per row even if later filters use
    several of its fields.
    """
    fields = inline(array(struct_col))
    new_cols = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(_quote_identifier(c) for c in df.columns if c.lower() not in new_cols), fields
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid clashes with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **overrides: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing or appending the columns given in ``overrides``."""
    original = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower(): value.alias(name)
        for name, value in (original | overrides).items()
    }
    return df.select(*columns.values())


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    size_col: str,
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``size_col`` per non-null group key.

    ``bucket`` must be non-decreasing in ``order_cols``. Sums are computed within each bucket and
    then shifted by the totals of earlier buckets, so no task has to process a whole group.
    """
    keys = [*group_cols, "_section"]
    df = df.withColumn("_section", bucket)
    totals_df = df.groupBy(keys).agg(F.sum(size_col).alias(size_col))
    starts_df = totals_df.select(
        *keys,
        _exclusive_running_sum(size_col, group_cols, ["_section"]).alias("_start"),
    )
    local_offsets_df = df.withColumn(
        "offset", _exclusive_running_sum(size_col, keys, order_cols)
    )
    joined_df = local_offsets_df.join(starts_df.hint("merge"), keys)
    offsets_df = joined_df.withColumn("offset", col("offset") + col("_start"))
    return offsets_df.drop("_section", "_start")


def _exclusive_running_sum(
    size_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(size_col).over(window) - col(size_col)

"""Ingestion of site downloads: JSON Lines files named after their dataset.

A download is represented as one DataFrame of lines per dataset, with the columns ``dataset``,
``file_name``, ``block``, ``position`` and ``line``. A block is a file split small enough for one
task to sort, and ``position`` orders the lines within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    when,
)

from reviewlake.scratch import materialize
from reviewlake.session import overridden
from reviewlake.sources import json_lines, schemas
from reviewlake.sources.extracts import read_extract
from reviewlake.sources.formats import replace_table

Download = dict[str, DataFrame]

EXTENSION = ".json"
BLOCK_BYTES = 64 * 1024 * 1024

_BLOCK = ["file_name", "block"]


def dataset_for_file(file_name: Column) -> Column:
    """Map a file name to its dataset, or to null if it is not recognized."""
    matches = [when(file_name.contains(name), name) for name in schemas.DATASETS]
    return when(file_name.endswith(EXTENSION), coalesce(*matches))


def with_datasets(lines: DataFrame) -> DataFrame:
    """Prepend a ``dataset`` column and drop lines from unrecognized files."""
    tagged_lines = lines.select(
        dataset_for_file(col("file_name")).alias("dataset"), "*"
    )
    return tagged_lines.filter(col("dataset").isNotNull())


@contextmanager
def open_download(spark: SparkSession, folder: str) -> Iterator[Download]:
    """Read a folder and split its lines by dataset. Use the result inside the ``with`` block."""
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    with _fixed_file_splits(spark):
        yield _split_by_dataset(lines, *_file_position_columns())


def route_lines(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> Download:
    """Split a stored download of ``(file_name, byte_offset, line)`` rows by dataset."""
    offset = col("byte_offset")
    block = floor(offset / block_bytes)
    return _split_by_dataset(
        lines, col("file_name"), block.alias("block"), offset.alias("position")
    )


def _fixed_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Pin file splits across scans. By default they change as executors are added or removed."""
    n_cores = spark.sparkContext.defaultParallelism
    return overridden(spark, {"spark.sql.files.minPartitionNum": str(n_cores)})


def _file_position_columns() -> list[Column]:
    return [
        col("_metadata.file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    ]


def _split_by_dataset(
    lines: DataFrame, file_name: Column, block: Column, position: Column
) -> Download:
    position_cols = file_name, block, position
    dataset = dataset_for_file(file_name)
    return {
        name: lines.filter(dataset == name).select(
            dataset.alias("dataset"), *position_cols, "line"
        )
        for name in schemas.DATASETS
    }


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """Return each dataset's first ``n`` lines in file order, with a 1-based ``line_number``.

    Lines are counted per block first. Only the blocks that begin within the first ``n`` lines are
    then shuffled, and each is numbered by its own task.
    """
    increment = lit(1)
    leading_blocks = _block_offsets(lines, "dataset", increment).filter(
        col("start") < n
    )
    line_number = (_running_total(increment) + col("start")).alias("line_number")
    return (
        lines.join(materialize(leading_blocks), _BLOCK)
        .select("dataset", line_number, "line")
        .filter(col("line_number") <= n)
    )


def store_download(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Overwrite a table with all lines in a folder, as ``(file_name, byte_offset, line)`` rows."""
    lines = spark.read.text(folder, lineSep="\n").select(
        *_file_position_columns(), "value"
    )
    n_bytes = octet_length("value") + 1
    lines_with_offsets = lines.join(
        _block_offsets(lines, "file_name", n_bytes), _BLOCK
    ).select(
        "file_name",
        (col("start") + _running_total(n_bytes) - n_bytes).alias("byte_offset"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    with _fixed_file_splits(spark):
        return replace_table(lines_with_offsets, path)


def _block_offsets(lines: DataFrame, group_col: str, increment: Column) -> DataFrame:
    """Compute each block's ``start`` offset by summing ``increment`` over earlier blocks in its group."""
    window = Window.partitionBy("scope").orderBy(_BLOCK)
    block_totals = lines.groupBy(*_BLOCK, col(group_col).alias("scope")).agg(
        F.sum(increment).alias("own")
    )
    return block_totals.select(
        *_BLOCK, (F.sum("own").over(window) - col("own")).alias("start")
    )


def _running_total(increment: Column) -> Column:
    return F.sum(increment).over(Window.partitionBy(_BLOCK).orderBy("position"))


def head_sample(spark: SparkSession, data_dir: str, n: int = 250) -> DataFrame:
    """Return the first ``n`` unparsed lines of both the review and user datasets, for a trial run."""
    download = route_lines(read_extract(spark, data_dir, "download_lines"))
    return first_lines(download["review"].unionByName(download["user"]), n)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloaded reviews, keeping and flagging malformed lines with their file name and offset."""
    lines = read_extract(spark, data_dir, "download_lines")
    reviews = lines.filter(dataset_for_file(col("file_name")) == "review")
    return json_lines.parse_typed_records(reviews, schemas.REVIEW)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each downloaded dataset from all of its lines."""
    return json_lines.infer_fields(
        with_datasets(read_extract(spark, data_dir, "download_lines"))
    )

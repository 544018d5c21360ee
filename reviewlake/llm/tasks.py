"""Helpers for the operators that run NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from importlib import resources
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlake.scratch import shared_folder
from reviewlake.session import shuffle_partitions
from reviewlake.sources import files

_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 2048

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("reviewlake"), "reviewlake"
        ):
            archive.writestr(name, source)
    path = files.join(shared_folder(spark), f"reviewlake-code-{uuid.uuid4().hex}.zip")
    filesystem, hadoop_path = files.resolve(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(filesystem.makeQualified(hadoop_path).toString())
    _shipped_app_ids.add(sc.applicationId)


def _iter_module_sources(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def map_partitions(rows: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func``, which reads a partition's Arrow batches and yields tuples of ``schema``."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), spark_schema
    )


def _to_record_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(
            memoryview(v).nbytes for v in row if isinstance(v, (bytes, np.ndarray))
        )
        if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)


def grouped(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, as required by ``groups``.

    The partition count is fixed because AQE would coalesce by data size rather than compute cost.
    """
    partitioned_df = rows.repartition(shuffle_partitions(rows.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key, *order)


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    """Stream ``(key, rows)`` groups from a partition that is sorted by ``key``."""

    def iter_rows() -> Iterator[dict]:
        for batch in batches:
            chunk_size = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
            for start in range(0, batch.num_rows, chunk_size):
                yield from batch.slice(start, chunk_size).to_pylist()

    return groupby(iter_rows(), itemgetter(key))


def text_ranges(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about ``max_bytes``. A slice's last text may overshoot it."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff(start_offsets(sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into blocks of about ``max_bytes`` of text."""
    for batch in batches:
        for row_slice in text_ranges(batch["text"], max_bytes):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's vocabulary index, and the word count per text.

    Words are split on ASCII whitespace. Null texts have no words.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    empty_positions = np.flatnonzero(
        indices == pc.index(encoded.dictionary, "").as_py()
    )
    offsets = word_lists.offsets.to_numpy()
    counts = np.diff(offsets - np.searchsorted(empty_positions, offsets))
    return encoded.dictionary, np.delete(indices, empty_positions), counts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count per text."""
    vocabulary, indices, counts = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return hashes[indices], counts


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs: the exclusive prefix sum of ``sizes``."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start

"""Intermediate tables in the cluster's shared scratch directory.

Jobs that iterate or reuse a result write it as Parquet under ``spark.checkpoint.dir``. Unlike
cached blocks, the files survive executor loss and give Spark accurate size statistics for
choosing the next join strategy.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_owned_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="reviewlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory and track it for cleanup."""
    path = files.join(shared_folder(spark), f"reviewlake-{label}-{uuid.uuid4().hex}")
    _owned_folders.add(path)
    return path


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block when it exits.

    Results must be consumed inside the block.
    """
    existing_paths = set(_owned_folders)
    try:
        yield
    finally:
        for path in _owned_folders - existing_paths:
            _release(spark, path)


def _release(spark: SparkSession, path: str) -> None:
    if path in _owned_folders:
        _owned_folders.remove(path)
        files.remove(spark, path)


@dataclass(frozen=True)
class Stored:
    """An intermediate table that can be deleted early, explicitly or as a context manager."""

    rows: DataFrame
    path: str

    def release(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        _release(self.rows.sparkSession, self.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def store(rows: DataFrame) -> Stored:
    """Write ``rows`` as Parquet under the shared directory."""
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.parquet(path)
    return Stored(spark.read.schema(rows.schema).parquet(path), path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return the result with its lineage truncated."""
    return store(rows).rows

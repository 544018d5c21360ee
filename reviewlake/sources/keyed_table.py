"""A Parquet table that supports upserts by key without a full rewrite on each commit."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from reviewlake.session import create_local_dataframe
from reviewlake.sources import files

COMMIT_MARKER = "_COMMITTED"

# Reads slow down as deltas accumulate. They are compacted into a new snapshot once they reach this
# count, or once their total size exceeds this multiple of the snapshot's size.
MAX_PENDING_COMMITS = 30
MAX_PENDING_SIZE = 1.5

# Snapshots are hash-partitioned by key into buckets of about this size, so lookups can prune them.
BUCKET_BYTES = 32 * 1024**2
MAX_BUCKET_BITS = 16

_BUCKET = "key_bucket"
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_FOLDER_NAME = re.compile(rf"(\d+)-({_SNAPSHOT}|{_CHANGES})")


class _VersionFolder(NamedTuple):
    version: int
    kind: str
    path: str


def _list_version_folders(spark: SparkSession, path: str) -> list[_VersionFolder]:
    matches = map(_FOLDER_NAME.fullmatch, files.list_names(spark, path))
    return [
        _VersionFolder(int(m[1]), m[2], files.join(path, m[0])) for m in matches if m
    ]


def _list_active_folders(spark: SparkSession, path: str) -> list[_VersionFolder]:
    """List the latest committed snapshot, if any, and the committed deltas after it, oldest first."""
    active = []
    for folder in reversed(_list_version_folders(spark, path)):
        if files.exists(spark, files.join(folder.path, COMMIT_MARKER)):
            active.insert(0, folder)
            if folder.kind == _SNAPSHOT:
                break
    return active


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders older than the current snapshot, for a retention policy to expire."""
    active = _list_active_folders(spark, path)
    return [
        folder.path
        for folder in _list_version_folders(spark, path)
        if active and folder < active[0]
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a full snapshot plus versioned deltas with the rows of changed keys.

    Daily updates touch nearly every file of a large table, so only new rows are written, and reads
    merge them with the snapshot. A folder becomes visible once it has a commit marker and is then
    immutable, so a partial write cannot corrupt the table. Keys must not be null, and concurrent
    writers are not supported.

    A writer deletes its own folders once they are two snapshots old, which gives readers time to
    finish. It never deletes folders from an earlier run; `superseded_folders` lists those.
    """

    spark: SparkSession
    path: str
    key: list[str]
    schema: StructType
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        active = _list_active_folders(self.spark, self.path)
        return active[-1].version if active else -1

    def read(self) -> DataFrame:
        """Return the current rows by merging the deltas with the snapshot."""
        snapshot, *deltas = self._layers()
        if not deltas:
            return snapshot
        unchanged = snapshot.join(
            reduce(DataFrame.unionByName, deltas), self.key, "left_anti"
        )
        return unchanged.unionByName(self._newest(deltas)).select(snapshot.columns)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``, reading only the matching snapshot buckets."""
        layers = self._layers(keys)
        return self._newest(
            [layer.join(keys, self.key, "left_semi") for layer in layers]
        )

    def commit(self, version: int, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing all stored rows for their keys. No-op unless ``version`` is newer."""
        if version <= self.version():
            return
        self._write(version, _CHANGES, rows.to(self.schema))
        active = _list_active_folders(self.spark, self.path)
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, folder.path) for folder in active
        )
        bucket_bits = min(
            ((base_size + sum(delta_sizes)) // BUCKET_BYTES // 2).bit_length(),
            MAX_BUCKET_BITS,
        )
        over_limit = (
            len(delta_sizes) >= MAX_PENDING_COMMITS
            or sum(delta_sizes) > base_size * MAX_PENDING_SIZE
        )
        if over_limit or (bucket_bits and active[0].kind == _CHANGES):
            expired = self._written.intersection(
                superseded_folders(self.spark, self.path)
            )
            self._write(version, _SNAPSHOT, self.read(), bucket_bits)
            for folder in expired:
                files.remove(self.spark, folder)
                self._written.remove(folder)

    def add(self, version: int, increments: DataFrame) -> None:
        """Add ``increments`` to each key's stored values, column by column, and commit the totals."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.key
        ]
        combined = increments.unionByName(self.lookup(increments))
        self.commit(version, combined.groupBy(self.key).agg(*sums))

    def _bucket(self, bucket_bits: int) -> Column:
        """Compute the bucket ID: the low bits of the key hash, with a leading 1 to encode the bit count."""
        typed_key = [col(name).cast(self.schema[name].dataType) for name in self.key]
        return (
            pmod(xxhash64(*typed_key), lit(2**bucket_bits)) + 2**bucket_bits
        ).cast("int")

    def _write(
        self, version: int, kind: str, rows: DataFrame, bucket_bits: int = 0
    ) -> None:
        """Write and commit a folder. Names sort in write order: by version, then delta before snapshot."""
        folder = files.join(self.path, f"{version:010d}-{kind}")
        writer = rows.write
        if bucket_bits:
            bucketed = rows.withColumn(_BUCKET, self._bucket(bucket_bits)).hint(
                "rebalance", _BUCKET
            )
            writer = bucketed.sortWithinPartitions(
                _BUCKET, *self.key
            ).write.partitionBy(_BUCKET)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            folder
        )
        files.touch(self.spark, files.join(folder, COMMIT_MARKER))
        self._written.add(folder)

    def _layers(self, keys: DataFrame | None = None) -> list[DataFrame]:
        layers = [
            self._open(folder.path, keys)
            for folder in _list_active_folders(self.spark, self.path)
        ]
        return layers or [create_local_dataframe(self.spark, [], self.schema)]

    def _open(self, folder: str, keys: DataFrame | None) -> DataFrame:
        """Read a version folder, pruning to the buckets of ``keys`` where possible."""
        paths = [folder]
        can_prune = keys is not None and folder.endswith(_SNAPSHOT)
        names = files.list_names(self.spark, folder) if can_prune else []
        if stored_buckets := {
            int(name.partition("=")[2]) for name in names if name.startswith(_BUCKET)
        }:
            key_buckets = (
                keys.select(self._bucket(max(stored_buckets).bit_length() - 1))
                .distinct()
                .collect()
            )
            paths = [
                files.join(folder, f"{_BUCKET}={n}")
                for (n,) in key_buckets
                if n in stored_buckets
            ]
        return self.spark.read.schema(self.schema).parquet(*paths).drop(_BUCKET)

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        tagged_layers = [
            layer.withColumn("_age", lit(age))
            for age, layer in enumerate(reversed(layers))
        ]
        recency_rank = rank().over(Window.partitionBy(self.key).orderBy("_age"))
        ranked = reduce(DataFrame.unionByName, tagged_layers).withColumn(
            "_recency", recency_rank
        )
        return ranked.filter(col("_recency") == 1).drop("_age", "_recency")

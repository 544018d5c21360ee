"""Shared streaming utilities: file sources, sinks, and replay of historical data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reviewlake.scratch import new_folder, store
from reviewlake.session import overridden, shuffle_partitions, run_concurrently
from reviewlake.sources import files
from reviewlake.sources.formats import CSV_READ_OPTIONS, JSON_READ_OPTIONS
from reviewlake.sources.keyed_table import KeyedTable

# Use RocksDB because state is never evicted and may outgrow the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_READ_OPTIONS = {"csv": CSV_READ_OPTIONS, "json": JSON_READ_OPTIONS}
_REPLAY_BYTES_PER_PARTITION = 2 * 1024**2


@dataclass(frozen=True)
class LandingFolder:
    """A streaming source folder that incoming files, or folders of files, are moved into.

    A backlog is processed in batches of ``batch_bytes``, so a failure does not lose all progress.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "json"
    batch_bytes: int = 256 * 1024**3

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future files in the folder."""
        return self.spark.readStream.load(
            self.path,
            self.file_format,
            self.schema,
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.batch_bytes,
            # By default Spark skips files more than a week older than the newest one it has seen.
            maxFileAge="36500d",
            **_READ_OPTIONS.get(self.file_format, {}),
        )


@dataclass(frozen=True)
class RunMode:
    """Trigger and state partitioning settings for a streaming job.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the job runs indefinitely; otherwise
    it processes the available data and stops. ``state_partitions`` is fixed on the job's first
    start and defaults to the session's shuffle partition count.
    """

    every: str | None = None
    state_partitions: int | None = None


ONCE = RunMode()


def append_to(df: DataFrame, path: str, mode: RunMode) -> StreamingQuery:
    """Start appending a stateful stream to a Parquet table with exactly-once semantics."""
    writer = _create_writer(df, path, mode).format("parquet").option("path", path)
    return _start_stateful(df.sparkSession, writer, mode)


def upsert_into(
    aggregated_df: DataFrame, table: KeyedTable, mode: RunMode
) -> StreamingQuery:
    """Start upserting the rows of a streaming aggregate that change in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.commit(batch_id, batch_df)
        else:
            # The batch is already committed, but Spark must still evaluate it to save its state.
            batch_df.write.save(format="noop", mode="append")

    writer = (
        _create_writer(aggregated_df, table.path, mode)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return _start_stateful(aggregated_df.sparkSession, writer, mode)


def merge_into(
    df: DataFrame,
    path: str,
    reduce_batch: Callable[[DataFrame], DataFrame],
    merge_batch: Callable[[DataFrame, int], None],
    mode: RunMode,
) -> StreamingQuery:
    """Start a query that reduces each batch and passes it to ``merge_batch`` with a 1-based version.

    The reduced batch is materialised so it can be reused and, when small, broadcast to avoid
    shuffling the target table. A batch retried after a failure has the same version, which a
    `KeyedTable` commits only once, so retries are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store(reduce_batch(batch_df)) as reduced_df:
            merge_batch(reduced_df, batch_id + 1)

    return _create_writer(df, path, mode).foreachBatch(process_batch).start()


def _create_writer(df: DataFrame, path: str, mode: RunMode) -> DataStreamWriter:
    trigger = {"processingTime": mode.every} if mode.every else {"availableNow": True}
    checkpoint_path = files.join(path, "_progress")
    return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def _start_stateful(
    spark: SparkSession, writer: DataStreamWriter, mode: RunMode
) -> StreamingQuery:
    """Start a query with state store settings applied.

    The query copies the session config on start, so the caller's config is restored immediately.
    """
    n_partitions = mode.state_partitions or shuffle_partitions(spark)
    with overridden(
        spark, {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        return writer.start()


def replay(
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    n_batches: int = 3,
    file_format: str = "parquet",
) -> None:
    """Replay static tables through a streaming job. ``start_query`` takes one stream per table.

    Rows are randomly assigned to batches, so duplicates and versions of a row arrive separately and
    out of order. The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = tables[0].sparkSession

    def stage_batches(df: DataFrame) -> LandingFolder:
        source = LandingFolder(
            spark, new_folder(spark, "inbox"), df.schema, file_format
        )
        batched_df = df.withColumn("batch", floor(rand(seed=0) * n_batches))
        batched_df.write.save(
            files.join(source.path, "_held"), file_format, partitionBy="batch"
        )
        return source

    sources = run_concurrently(spark, stage_batches, tables)
    n_bytes = sum(files.size_in_bytes(spark, source.path) for source in sources)
    mode = RunMode(state_partitions=_replay_partitions(spark, n_bytes))
    for batch_id in range(n_batches):
        for source in sources:
            staged_path = files.join(source.path, "_held", f"batch={batch_id}")
            if files.exists(spark, staged_path):
                files.move(
                    spark, staged_path, files.join(source.path, f"batch-{batch_id}")
                )
        start_query(*[source.stream() for source in sources], mode).awaitTermination()


def _replay_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Return the number of state partitions for replaying ``n_bytes`` of input.

    Each partition has its own state stores to load and commit, so small inputs get few partitions.
    Each task also sends the driver metrics for every partition's stores, a cost quadratic in the
    partition count. Beyond one partition per core, the count therefore grows with the square root
    of the input size, rounded up to a multiple of the core count.
    """
    size_based_partitions = 2 + n_bytes // _REPLAY_BYTES_PER_PARTITION
    n_cores = spark.sparkContext.defaultParallelism
    n_task_waves = math.ceil(math.sqrt(size_based_partitions) / n_cores)
    return min(size_based_partitions, n_task_waves * n_cores, shuffle_partitions(spark))

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from reviewlake import scratch
from reviewlake.session import overridden, run_concurrently


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    table = scratch.store(spark.range(3))
    assert str(Path(table.path).parent) == spark.conf.get("spark.checkpoint.dir")
    assert table.rows.count() == 3
    table.release()
    assert not Path(table.path).exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "any")


def test_cleanup_removes_only_scratch_dirs_created_in_scope(spark, tmp_path):
    scratch.Stored(spark.range(1), str(tmp_path)).release()
    existing_table = scratch.store(spark.range(1))
    with scratch.released_afterwards(spark):
        scoped_table = scratch.store(spark.range(1))
    assert (
        tmp_path.exists()
        and Path(existing_table.path).exists()
        and not Path(scoped_table.path).exists()
    )


def test_overridden_settings_are_restored(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.ansi.enabled": "false"}
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), overridden(spark, overrides):
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_returns_results_in_input_order(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [5, 0, 2]) == [
        5,
        0,
        2,
    ]

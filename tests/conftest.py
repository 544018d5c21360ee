from __future__ import annotations

import os
from pathlib import Path

import pytest

from reviewlake.session import create_session
from reviewlake.sources import files
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Let concurrent sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_extracts(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def fail_next_commit(monkeypatch):
    """Return a function that fails the next commit under a folder just before its marker is written."""
    original_touch = files.touch

    def inject_failure(folder: str = "") -> None:
        def touch_or_fail(spark, path: str) -> None:
            if folder in path:
                monkeypatch.setattr(files, "touch", original_touch)
                raise InterruptedError(path)
            original_touch(spark, path)

        monkeypatch.setattr(files, "touch", touch_or_fail)

    return inject_failure

"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel.errors import UpdateFailedError
from cupel.plans.run_log import EVENT_LOG_TABLE
from cupel.session import build_session
from cupel.sources.tables import Namespace, Table
from tests import odd_tables
from tests.helpers import STRESS_SETTINGS, SimulatedCrash, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session that retries failed tasks. Its time zone observes DST, which must not affect any result."""
    local_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Oslo",
        # Hadoop spawns a process for every local file it creates or renames, which dominates the runtime of small jobs.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # The RocksDB state store does not work with RawLocalFileSystem.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        ),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    session = build_session("cupel-tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small raw tables in which nearly every row is an edge case."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.generate(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of empty raw tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def namespace(spark: SparkSession, tmp_path: Path) -> Namespace:
    """An empty namespace."""
    return Namespace(spark, tmp_path / "dev")


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[None]:
    """Apply ``STRESS_SETTINGS`` to the session for the duration of a test."""
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture
def despite_stops(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[Callable[[], object]], int]:
    """A runner that crashes a job once after each write, retries until it succeeds, and returns the crash count."""
    completed_writes: set[tuple[str, str]] = set()

    def inject_crash(write: Callable[..., None]) -> Callable[..., None]:
        def write_then_crash(
            table: Table, df: object, batch: str = "full", **options: object
        ) -> None:
            write(table, df, batch, **options)
            if (
                table.name != EVENT_LOG_TABLE
                and (table.folder.path, batch) not in completed_writes
            ):
                completed_writes.add((table.folder.path, batch))
                raise SimulatedCrash

        return write_then_crash

    def run_with_retries(job: Callable[[], object]) -> int:
        with monkeypatch.context() as patch:
            patch.setattr(Table, "append", inject_crash(Table.append))
            patch.setattr(Table, "replace", inject_crash(Table.replace))
            for crash_count in range(20):
                with suppress(SimulatedCrash, UpdateFailedError):
                    job()
                    return crash_count
        raise AssertionError("the job never got through")

    return run_with_retries

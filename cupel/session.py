"""Spark session setup for the CLI, and the two thresholds that operators read from any session's config."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.cupel.broadcastBytes"
MAX_ROWS_PER_SLICE = "spark.cupel.sliceRows"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming aggregation state on disk; the default state store holds it all on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cupel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one with the recommended settings. Resources come from ``spark-submit``."""
    with suppress(PySparkRuntimeError):
        return SparkSession.active()
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in uncompressed bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_max_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(MAX_ROWS_PER_SLICE, "50000"))

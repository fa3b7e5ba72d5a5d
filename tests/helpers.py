"""Shared test utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.session import BROADCAST_BYTES, MAX_ROWS_PER_SLICE
from cupel.sources.tables import build_file_stream_reader

CUSTOMER_HEADER = "customer_id,customer_name,city,customer_email"
ORDER_HEADER = "order_id,customer_id,amount,city"
CHANGE_HEADER = f"{CUSTOMER_HEADER},change_type,sequence_num"
FEED_HEADER = "order_id,customer_id,amount,order_date"

# Force small tables through the large-scale code paths: broadcasts are disabled and keys are split into slices.
STRESS_SETTINGS = {
    BROADCAST_BYTES: "0",
    MAX_ROWS_PER_SLICE: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_PRINT_LOCK = Lock()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_source(
    source_dir: Path, customers: Sequence[str] = (), orders: Sequence[str] = ()
) -> str:
    """Write source CSVs with one invalid customer, one invalid order and one orphaned order, plus any extra records."""
    # All names and addresses are synthetic test data.
    write_lines(
        source_dir / "customers.csv",
        CUSTOMER_HEADER,
        "1, Ingrid ,Oslo,ingrid@example.com",
        "2,Jonas, Bergen ,jonas@example.com",
        "3,,Trondheim,",
        *customers,
    )
    default_orders = ["1,1,100,Oslo", "2,2,,Bergen", "3,2,300, Bergen", "4,99,50,"]
    write_lines(source_dir / "orders.csv", ORDER_HEADER, *default_orders, *orders)
    write_lines(
        source_dir / "cdc" / "first.csv",
        CHANGE_HEADER,
        "4,Kari,Tromsø,kari@example.com,INSERT,1",
        "1,Ingrid,Bodø,ingrid@example.com,UPDATE,2",
        "2,,,,DELETE,3",
    )
    return str(source_dir)


def stream_in_random_batches(
    df: DataFrame, source_dir: Path, num_batches: int
) -> Iterator[DataFrame]:
    """Write ``df`` in random batches, yielding a stream on ``source_dir`` after each. Duplicates may span batches."""
    batched_df = df.coalesce(1).withColumn(
        "wave", F.floor(F.rand(seed=3) * num_batches)
    )
    for batch_id in range(num_batches):
        batched_df.filter(F.col("wave") == batch_id).drop("wave").write.parquet(
            str(source_dir / f"wave-{batch_id}")
        )
        yield build_file_stream_reader(df.sparkSession).schema(df.schema).parquet(
            str(source_dir)
        )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def event_log(spark: SparkSession, log_dir: Path) -> Iterator[Path]:
    """Capture Spark's event log for a block and yield its path. The file is complete once the block exits."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield log_dir / "events"
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()


def run_checks_in_parallel(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` concurrently for the ``name`` parameter of each selected test that uses the calling fixture.

    Small Spark jobs mostly wait, so this is much faster than running them sequentially. Each test then reads the
    result of its own future.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = {
        test.callspec.params["name"] for test in tests if test.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in sorted(names)}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with _PRINT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE disabled so partitions are not coalesced."""
    with settings(
        df.sparkSession,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        sizes = [
            size
            for _, size in df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        ]
    return max(sizes) / sum(sizes)

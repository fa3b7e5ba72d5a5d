"""Test that a small batch's cost does not grow with state size, using record counts from Spark's event log."""

import json

import pytest
from pyspark.sql import functions as F

from cupel.plans.live_tables import LiveSummary
from cupel.plans.retail import CHANGE_SCHEMA, CITY_HISTORY, CUSTOMER_CHANGE_JOB
from cupel.plans.run_watch import FailureAlerts, StalledUpdates
from cupel.sources.declared_csv import stream_csv
from cupel.sources.tables import Namespace
from tests.helpers import event_log


def as_orders(changes):
    return changes.selectExpr(
        "1L AS order_id", "customer_id", "CAST(1 AS DECIMAL(10,2)) AS amount", "city"
    )


def as_event_log(changes):
    return changes.selectExpr(
        "sequence_num AS event_id",
        "TIMESTAMP_NTZ '2025-01-06' AS event_time",
        "'update_progress' AS event_type",
        "struct('prod' AS deployment, string(customer_id) AS update_id, city AS flow_name) AS origin",
        """'{"update_progress": {"state": "FAILED"}}' AS details""",
    )


JOBS = {
    "current": lambda namespace, source_dir, _: CUSTOMER_CHANGE_JOB.run(
        namespace, source_dir
    ),
    "summary": lambda namespace, _, changes: LiveSummary(namespace).update(
        as_orders(changes), changes
    ),
    "cities": lambda namespace, _, changes: CITY_HISTORY.update(changes, namespace),
    "failures": lambda namespace, _, changes: FailureAlerts(namespace).update(
        as_event_log(changes)
    ),
    "stalls": lambda namespace, _, changes: StalledUpdates(namespace).update(
        as_event_log(changes)
    ),
}


def measure_batch_io(spark, root, job, n_keys):
    """Return the total records read, shuffled and written by a three-event batch with `n_keys` keys in state."""
    namespace = Namespace(spark, root / "dev", listed=False)

    def run_batch(ids_df, sequence):
        values = [
            F.col("id"),
            *map(F.lit, ["name", f"city {sequence}", "", "UPDATE", sequence]),
        ]
        ids_df.select(*values).toDF(*CHANGE_SCHEMA.names).write.csv(
            f"{root}/in/{sequence}", header=True
        )
        with event_log(spark, root / f"log-{sequence}") as log_file:
            job(namespace, f"{root}/in", stream_csv(spark, f"{root}/in", CHANGE_SCHEMA))
        return log_file

    run_batch(spark.range(n_keys), 1)
    events = map(
        json.loads,
        run_batch(spark.range(500, 5000, 2000, numPartitions=1), 2)
        .read_text()
        .splitlines(),
    )
    counters = {
        "Input": "Records Read",
        "Output": "Records Written",
        "Shuffle Write": "Shuffle Records Written",
    }
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics[f"{kind} Metrics"][counter]
        for metrics in task_metrics
        for kind, counter in counters.items()
    )


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_io_does_not_scale_with_state_size(spark, tmp_path, name):
    small_io, large_io = (
        measure_batch_io(spark, tmp_path / str(n), JOBS[name], n)
        for n in (5000, 50_000)
    )
    assert 0 < large_io <= 1.5 * small_io

"""Tables built from the full customer change log: SCD Type 2 history, net changes and the merged export.

Each job takes change events with a ``landed_at`` column, such as those returned by :func:`delivered_changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.changes import (
    build_scd2_history,
    merge_into,
    get_merged_rows,
    compute_net_changes,
    build_initial_state,
    usable_events,
)
from cupel.plans.retail import CUSTOMER_CHANGE_JOB, CUSTOMER_CHANGES
from cupel.sources.declared_csv import LANDED_AT
from cupel.sources.scratch import scratch_scope
from cupel.sources.tables import Namespace

HISTORY_TABLE = "customers_history"
NET_CHANGES_TABLE = "customers_net_changes"
MERGED_TABLE = "customers_merged_state"


def delivered_changes(namespace: Namespace) -> DataFrame:
    """Return all events ingested into the namespace's change log with their ``landed_at``, even after compaction."""
    change_log_df = CUSTOMER_CHANGE_JOB.all_events(namespace)
    return change_log_df.select(
        *CUSTOMER_CHANGE_JOB.schema.names, F.col(LANDED_AT).alias("landed_at")
    )


def with_landed_date(events_df: DataFrame) -> DataFrame:
    """Replace the ``landed_at`` timestamp with a ``landed_date`` column."""
    return events_df.withColumn("landed_date", F.col("landed_at").cast("date")).drop(
        "landed_at"
    )


def publish_history(namespace: Namespace, events_df: DataFrame) -> DataFrame:
    """Overwrite and return the SCD Type 2 customer history table."""
    with scratch_scope(namespace.spark):
        namespace.table(HISTORY_TABLE).replace(
            build_scd2_history(
                usable_events(events_df, CUSTOMER_CHANGES), CUSTOMER_CHANGES
            )
        )
    return namespace.read(HISTORY_TABLE)


def publish_net_changes(namespace: Namespace, events_df: DataFrame) -> DataFrame:
    """Overwrite and return the daily net changes table, partitioned by date to allow partition pruning."""
    net_changes_df = compute_net_changes(
        usable_events(with_landed_date(events_df), CUSTOMER_CHANGES),
        CUSTOMER_CHANGES,
        "landed_date",
    )
    namespace.table(NET_CHANGES_TABLE).replace(
        net_changes_df, partition_by=["landed_date"]
    )
    return namespace.read(NET_CHANGES_TABLE).select(*net_changes_df.columns)


def merge_into_export(
    namespace: Namespace, export_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Merge events into a customer table, seeded from the full export on the first call, and return its active rows.

    The merge is idempotent and accepts batches in any order. The previous version is kept until a merge succeeds.
    """
    table = namespace.table(MERGED_TABLE)
    if not table.exists():
        table.replace(build_initial_state(export_df, CUSTOMER_CHANGES))
    table.replace(
        merge_into(
            table.read(), usable_events(events_df, CUSTOMER_CHANGES), CUSTOMER_CHANGES
        )
    )
    return get_merged_rows(table.read(), CUSTOMER_CHANGES)

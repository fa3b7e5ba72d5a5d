"""Customer CDC queries: current state, history, net changes and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import changes
from cupel.operators.change_audit import audit_deliveries, lifecycle_violations
from cupel.plans.analytics import live_customers_by_week
from cupel.plans.customer_tables import (
    with_landed_date,
    merge_into_export,
    publish_history,
    publish_net_changes,
)
from cupel.plans.retail import CUSTOMER_CHANGE_JOB, CUSTOMER_CHANGES, CUSTOMERS
from cupel.queries import raw, sql
from cupel.sources.archive import stream_raw
from cupel.sources.tables import Namespace
from cupel.streaming.runner import append_stream

_PAYLOAD = "customer_name, city, customer_email"
_EVENTS = """
SELECT *, change_type IS NOT DISTINCT FROM 'DELETE' AS is_deleted
FROM customer_cdc_feed WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
"""
_BEST_FIRST = """
ORDER BY sequence_num DESC, is_deleted DESC,
         customer_name DESC NULLS LAST, city DESC NULLS LAST, customer_email DESC NULLS LAST
"""


def latest_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CDC event per customer (the state after all upserts), with deletes flagged."""
    return changes.winners(raw.read_change_events(spark, data_dir), CUSTOMER_CHANGES)


WINNING_EVENTS_SQL = f"""
SELECT customer_id, sequence_num, is_deleted, {_PAYLOAD} FROM ({_EVENTS})
QUALIFY row_number() OVER (PARTITION BY customer_id {_BEST_FIRST}) = 1
"""


def deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer tombstones with the sequence number an event must exceed to reinsert the customer."""
    return (
        latest_change_events(spark, data_dir)
        .filter(changes.IS_DELETED)
        .select("customer_id", "sequence_num")
    )


DELETED_CUSTOMERS_SQL = (
    f"SELECT customer_id, sequence_num FROM ({WINNING_EVENTS_SQL}) WHERE is_deleted"
)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers in the published schema, without change type or sequence number."""
    return raw.read_current_customers(spark, data_dir)


CURRENT_CUSTOMERS_SQL = (
    f"SELECT customer_id, {_PAYLOAD} FROM ({WINNING_EVENTS_SQL}) WHERE NOT is_deleted"
)


def cdc_merge_into_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the customer table from the full export, merge in the entire CDC feed and return the result."""
    snapshot_df = raw.export(spark, data_dir, CUSTOMERS)
    return merge_into_export(
        Namespace.throwaway(spark), snapshot_df, raw.read_change_feed(spark, data_dir)
    )


CDC_MERGE_INTO_SNAPSHOT_SQL = f"""
WITH winner AS ({WINNING_EVENTS_SQL}), known AS (SELECT * FROM raw_customers WHERE customer_id IS NOT NULL)
SELECT *, 'kept' AS merge_action FROM known WHERE customer_id NOT IN (SELECT customer_id FROM winner)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_name DESC NULLS LAST, city DESC NULLS LAST, customer_email DESC NULLS LAST
) = 1
UNION ALL
SELECT customer_id, {_PAYLOAD}, if(customer_id IN (SELECT customer_id FROM known), 'updated', 'inserted')
FROM winner WHERE NOT is_deleted
"""


def customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 table: one row per customer version with its sequence number range."""
    return publish_history(
        Namespace.throwaway(spark), raw.read_change_feed(spark, data_dir)
    )


COUNTING_EVENTS = f"""
SELECT * FROM ({_EVENTS}) QUALIFY row_number() OVER (PARTITION BY customer_id, sequence_num {_BEST_FIRST}) = 1
"""
CUSTOMERS_HISTORY_SQL = f"""
SELECT customer_id, {_PAYLOAD}, sequence_num AS start_sequence,
       lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS end_sequence,
       end_sequence IS NULL AS is_current
FROM ({COUNTING_EVENTS}) QUALIFY NOT is_deleted
"""


def customers_weekly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per region at the end of each week."""
    return live_customers_by_week(raw.read_change_events(spark, data_dir))


CUSTOMERS_WEEKLY_SNAPSHOTS_SQL = f"""
WITH dated AS (SELECT *, date_trunc('week', landed_at)::DATE AS week FROM ({_EVENTS})),
state AS (
    SELECT week_start, is_deleted, {sql.region("trim(city, ' ')")} AS home
    FROM (SELECT DISTINCT week AS week_start FROM dated) JOIN dated ON week <= week_start
    QUALIFY row_number() OVER (PARTITION BY week_start, customer_id {_BEST_FIRST}) = 1
)
SELECT week_start, region, count(*) FILTER (home = region AND NOT is_deleted) AS live_customers
FROM (SELECT *, unnest(['NO', 'UNKNOWN']) AS region FROM state) GROUP BY ALL
"""


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return daily net inserts, updates and deletes, partitioned by landing date."""
    return publish_net_changes(
        Namespace.throwaway(spark), raw.read_change_feed(spark, data_dir)
    )


CDC_NET_CHANGES_SQL = f"""
WITH dated AS (SELECT *, landed_at::DATE AS day FROM ({_EVENTS})),
state AS (
    SELECT landed_date, e.customer_id, if(is_deleted, NULL, struct_pack({_PAYLOAD})) AS new
    FROM (SELECT DISTINCT customer_id, day AS landed_date FROM dated) d
    JOIN dated e ON e.customer_id = d.customer_id AND day <= landed_date
    QUALIFY row_number() OVER (PARTITION BY landed_date, e.customer_id {_BEST_FIRST}) = 1
)
SELECT landed_date, customer_id,
       CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS net_change, unnest(new)
FROM (SELECT *, lag(new) OVER (PARTITION BY customer_id ORDER BY landed_date) AS old FROM state)
WHERE old IS DISTINCT FROM new
"""


def cdc_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored change log to the latest event per customer, retaining tombstones."""
    namespace = Namespace.throwaway(spark)
    namespace.table(CUSTOMER_CHANGE_JOB.log_table).replace(
        raw.read_change_feed(spark, data_dir).drop("landed_at")
    )
    compacted_df = CUSTOMER_CHANGE_JOB.compact_log(namespace)
    return compacted_df.select(
        *CUSTOMERS.schema.names, "sequence_num", changes.IS_DELETED, "events_removed"
    )


CDC_LOG_COMPACTION_SQL = f"""
SELECT customer_id, {_PAYLOAD}, sequence_num, is_deleted, count(*) OVER (PARTITION BY customer_id) - 1 AS events_removed
FROM ({_EVENTS}) QUALIFY row_number() OVER (PARTITION BY customer_id {_BEST_FIRST}) = 1
"""


def cdc_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, new, replayed, late-arriving and conflicting events per landing date."""
    return audit_deliveries(
        with_landed_date(raw.read_change_feed(spark, data_dir)),
        CUSTOMER_CHANGES,
        "landed_date",
    )


CDC_FEED_AUDIT_SQL = f"""
WITH change AS (
    SELECT customer_id, sequence_num, {_PAYLOAD}, change_type, min(landed_at)::DATE AS landed_date
    FROM ({_EVENTS}) GROUP BY ALL
),
judged AS (
    SELECT landed_date, count(*) OVER (PARTITION BY customer_id, sequence_num) > 1 AS conflicting, EXISTS (
        SELECT 1 FROM change o
        WHERE o.customer_id = c.customer_id AND o.sequence_num > c.sequence_num AND o.landed_date < c.landed_date
    ) AS late
    FROM change c
    UNION ALL BY NAME
    SELECT landed_at::DATE AS landed_date, customer_id IS NULL OR sequence_num IS NULL AS unusable
    FROM customer_cdc_feed
)
SELECT landed_date, count(unusable) AS delivered_events, count(*) FILTER (unusable) AS unusable_events,
       count(late) AS new_changes, delivered_events - unusable_events - new_changes AS replayed_events,
       count(*) FILTER (late) AS late_changes, count(*) FILTER (conflicting) AS conflicting_changes
FROM judged GROUP BY landed_date
"""


def cdc_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lifecycle violations that suggest missing events, such as an update to a nonexistent customer."""
    return lifecycle_violations(
        raw.read_change_feed(spark, data_dir), CUSTOMER_CHANGES, "change_type"
    )


CDC_LIFECYCLE_VIOLATIONS_SQL = f"""
WITH step AS (
    SELECT customer_id, sequence_num,
           CASE WHEN bool_or(change_type = 'DELETE') THEN 'DELETE' WHEN bool_or(change_type = 'INSERT') THEN 'INSERT'
                WHEN bool_or(change_type = 'UPDATE') THEN 'UPDATE' ELSE 'OTHER' END AS operation
    FROM ({_EVENTS}) GROUP BY ALL
)
SELECT *, if(
    operation = 'OTHER', 'unknown_operation',
    lower(operation) || if(previous_operation <> 'DELETE', '_while_live', '_while_absent')
) AS violation
FROM (SELECT *, lag(operation) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS previous_operation FROM step)
WHERE violation IN ('unknown_operation', 'insert_while_live', 'update_while_absent', 'delete_while_absent')
"""


def streamed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CDC feed to a table using a checkpointed stream and return the table."""
    namespace = Namespace.throwaway(spark)
    append_stream(
        stream_raw(spark, data_dir, "customer_cdc_feed"), namespace, "change_log"
    )
    return namespace.read("change_log")


STREAMED_CHANGE_LOG_SQL = "SELECT * FROM customer_cdc_feed"


def streamed_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid events from the stored change log into a downstream table and return that table."""
    namespace = Namespace.throwaway(spark)
    log_table = namespace.table("change_log")
    log_table.replace(raw.read_change_feed(spark, data_dir))
    append_stream(
        changes.usable_events(log_table.read_stream(), CUSTOMER_CHANGES),
        namespace,
        "usable_events",
    )
    return namespace.read("usable_events")


STREAMED_USABLE_EVENTS_SQL = _EVENTS

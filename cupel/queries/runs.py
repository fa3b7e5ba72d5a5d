"""Queries on the run event log of all deployments: history, trends, reliability, lineage and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans import links, run_models, run_reports, run_trends
from cupel.queries import raw, sql
from cupel.sources.event_log import FLOW_PROGRESS, UPDATE_PROGRESS, decode

_EVENTS = f"""
SELECT event_id, event_time, event_type, origin.deployment AS deployment, origin.update_id AS update_id,
       origin.flow_name AS table_name,
       if(event_type = 'update_progress', {sql.json_string("body", "$.update_progress.state")}, NULL) AS state,
       {sql.json_string("flow", "$.flow_progress.status")} AS status,
       {sql.json_integer("flow", "$.flow_progress.metrics.num_output_rows")} AS output_rows,
       {sql.json_integer("flow", "$.flow_progress.data_quality.dropped_records")} AS dropped_records,
       body, flow
FROM (
    SELECT *, if(json_valid(details), details, NULL) AS body, if(event_type = 'flow_progress', body, NULL) AS flow
    FROM run_event_log
)
"""
UPDATE_EVENTS = (
    f"SELECT * FROM ({_EVENTS}) WHERE deployment IS NOT NULL AND update_id IS NOT NULL"
)
_UPDATES = f"""
SELECT deployment, update_id, min(event_time) AS started_at, bool_or(state = 'COMPLETED') AS completed
FROM ({UPDATE_EVENTS}) GROUP BY ALL
"""
_SPAN = """
min(event_time) AS started_at, max(event_time) AS ended_at,
date_sub('second', min(event_time), max(event_time)) AS duration_seconds,
last(state ORDER BY event_time, event_id) AS final_state
"""
_SPANS = f"""
SELECT deployment, update_id, {_SPAN} FROM ({UPDATE_EVENTS}) WHERE event_type = 'update_progress' GROUP BY ALL
"""
_LINKS = f"""
SELECT DISTINCT deployment, update_id, {sql.json_string("item", "$")} AS upstream_table, table_name
FROM (
    SELECT *, unnest(json_extract(body, '$.flow_definition.input_datasets[*]')) AS item
    FROM ({_EVENTS}) WHERE event_type = 'flow_definition' AND deployment IS NOT NULL
)
WHERE upstream_table <> table_name
"""


def _lineage_paths_sql(scope: str) -> str:
    return f"""
    WITH RECURSIVE link AS (SELECT DISTINCT {scope}, upstream_table AS via, table_name AS next FROM ({_LINKS})),
    sized AS (SELECT *, count(DISTINCT next) OVER (PARTITION BY {scope}) AS longest FROM link),
    walk AS (
        SELECT {scope}, link.via AS upstream_table, next AS via, 1 AS distance FROM link
        UNION
        SELECT {scope}, upstream_table, next, distance + 1 FROM walk JOIN sized USING ({scope}, via)
        WHERE distance < longest
    )
    SELECT {scope}, upstream_table, via AS downstream_table, min(distance) AS distance
    FROM walk WHERE upstream_table <> via GROUP BY ALL
    """


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its state, status, and output and dropped row counts as top-level columns."""
    events = decode(raw.read_event_log(spark, data_dir), UPDATE_PROGRESS, FLOW_PROGRESS)
    return events.drop("expectations", "failed_rules", "fatal_rows")


DECODED_EVENTS_SQL = f"SELECT * EXCLUDE (body, flow) FROM ({_EVENTS})"


def row_count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress events that report a row count, excluding the runtime's internal flows."""
    events = run_reports.get_row_count_events(raw.read_event_log(spark, data_dir))
    return events.select(
        "event_id",
        "deployment",
        "update_id",
        "table_name",
        "output_rows",
        "dropped_records",
    )


COUNTED_PROGRESS_EVENTS_SQL = f"""
SELECT event_id, deployment, update_id, table_name, output_rows, dropped_records
FROM ({_EVENTS}) WHERE output_rows IS NOT NULL AND NOT starts_with(table_name, 'pipelines.')
"""


def event_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, duration and final state of every update, newest first."""
    return run_reports.update_history(raw.read_event_log(spark, data_dir))


EVENT_LOG_RUNS_SQL = f"""
SELECT update_id, {_SPAN} FROM ({_EVENTS}) WHERE event_type = 'update_progress' GROUP BY ALL ORDER BY started_at DESC
"""


def event_log_flow_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output and dropped row counts per update and table."""
    return run_reports.table_progress(raw.read_event_log(spark, data_dir))


EVENT_LOG_FLOW_PROGRESS_SQL = f"""
SELECT update_id, table_name, max(output_rows) AS output_rows, max(dropped_records) AS dropped_records
FROM ({COUNTED_PROGRESS_EVENTS_SQL}) GROUP BY ALL ORDER BY update_id NULLS FIRST, table_name
"""


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count per completed update, flagging changes of more than 20%."""
    return run_trends.volume_drift(raw.read_event_log(spark, data_dir))


ROW_COUNT_DRIFT_SQL = f"""
SELECT deployment, update_id, table_name, output_rows,
       lag(output_rows) OVER (PARTITION BY deployment, table_name ORDER BY started_at, update_id) AS previous_rows,
       (output_rows::HUGEINT - previous_rows) / nullif(previous_rows, 0) AS change_ratio,
       coalesce(5 * abs(output_rows::HUGEINT - previous_rows) > previous_rows, false) AS drifted
FROM (
    SELECT deployment, update_id, table_name, max(output_rows) AS output_rows
    FROM ({COUNTED_PROGRESS_EVENTS_SQL}) GROUP BY ALL
)
JOIN ({_UPDATES}) USING (deployment, update_id) WHERE completed
"""


def rule_pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's pass rate per update and its rolling pass rate over the last seven updates."""
    return run_trends.pass_rates(raw.read_event_log(spark, data_dir))


RULE_PASS_RATE_TREND_SQL = f"""
WITH reported AS (
    SELECT deployment, update_id, table_name, {sql.json_string("entry", "$.name")} AS rule_name,
           {sql.json_integer("entry", "$.passed_records")} AS passed,
           {sql.json_integer("entry", "$.failed_records")} AS failed
    FROM (
        SELECT *, unnest(json_extract(flow, '$.flow_progress.data_quality.expectations[*]')) AS entry
        FROM ({UPDATE_EVENTS})
    )
),
counted AS (
    SELECT deployment, update_id, table_name, rule_name, max(passed) AS passed_records, max(failed) AS failed_records
    FROM reported WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT counted.*, passed_records / nullif(passed_records::HUGEINT + failed_records, 0) AS pass_rate,
       sum(passed_records) OVER recent / nullif(sum(passed_records::HUGEINT + failed_records) OVER recent, 0)
           AS trailing_pass_rate
FROM counted JOIN ({_UPDATES}) USING (deployment, update_id)
WINDOW recent AS (PARTITION BY deployment, table_name, rule_name ORDER BY started_at, update_id ROWS 6 PRECEDING)
"""


def rejection_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates in which a table's drop rate exceeded three times its trailing median."""
    return run_trends.drop_spikes(raw.read_event_log(spark, data_dir))


REJECTION_SPIKE_ALERTS_SQL = f"""
WITH observed AS (
    SELECT deployment, update_id, table_name,
           max(dropped_records) / (max(dropped_records)::HUGEINT + max(output_rows)) AS drop_share
    FROM ({UPDATE_EVENTS}) WHERE table_name IS NOT NULL AND output_rows IS NOT NULL AND dropped_records IS NOT NULL
    GROUP BY ALL HAVING max(dropped_records)::HUGEINT + max(output_rows) > 0
)
SELECT observed.*, median(drop_share) OVER past AS usual_share
FROM observed JOIN ({_UPDATES}) USING (deployment, update_id)
WINDOW past AS (
    PARTITION BY deployment, table_name ORDER BY started_at, update_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER past >= 3 AND drop_share > 3 * usual_share
"""


def logged_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed updates that left a table empty, stale or inconsistent."""
    return run_reports.unhealthy_updates(raw.read_event_log(spark, data_dir))


LOGGED_RUN_HEALTH_SQL = f"""
WITH figure AS (
    SELECT deployment, update_id, table_name, max(output_rows)::HUGEINT AS n, max(dropped_records) AS drops
    FROM ({COUNTED_PROGRESS_EVENTS_SQL}) JOIN ({_UPDATES}) USING (deployment, update_id) WHERE completed GROUP BY ALL
)
SELECT deployment, update_id, table_name, 'empty' AS finding FROM figure
WHERE n = 0 AND table_name IN ('customers_bronze', 'orders_bronze', 'customers_current')
UNION ALL
SELECT deployment, update_id, gold.table_name, 'stale'
FROM figure gold JOIN figure c USING (deployment, update_id) JOIN figure o USING (deployment, update_id)
WHERE gold.table_name = 'customer_order_summary' AND gold.n = 0
  AND c.table_name = 'customers_silver' AND o.table_name = 'orders_silver' AND c.n + o.n > 0
UNION ALL
SELECT deployment, update_id, r.table_name, 'quarantine_mismatch'
FROM figure r JOIN figure s USING (deployment, update_id)
WHERE r.table_name IN ('customers_rejected', 'orders_rejected')
  AND s.table_name = replace(r.table_name, 'rejected', 'silver') AND r.n <> s.drops
"""


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last successful write time per deployment and table, flagged as stale if over a day old."""
    return run_reports.freshness(raw.read_event_log(spark, data_dir))


TABLE_FRESHNESS_SQL = f"""
SELECT * EXCLUDE (now), date_sub('second', last_success_at, now) AS age_seconds,
       coalesce(age_seconds > 86400, true) AS stale
FROM (
    SELECT deployment, table_name, last(status ORDER BY event_time, event_id) AS last_status,
           max(event_time) FILTER (status = 'COMPLETED') AS last_success_at,
           (SELECT max(event_time) FROM run_event_log) AS now
    FROM ({_EVENTS}) WHERE deployment IS NOT NULL AND status IS NOT NULL AND NOT starts_with(table_name, 'pipelines.')
    GROUP BY deployment, table_name
)
"""


def deployment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's update counts by final state and the p50/p95 duration of its completed updates."""
    return run_reports.reliability(raw.read_event_log(spark, data_dir))


DEPLOYMENT_RELIABILITY_SQL = f"""
SELECT * EXCLUDE (durations), updates - completed - failed - canceled AS unfinished,
       durations[(50 * completed + 99) // 100] AS median_seconds, durations[(95 * completed + 99) // 100] AS p95_seconds
FROM (
    SELECT deployment, count(*) AS updates, count(*) FILTER (final_state = 'COMPLETED') AS completed,
           count(*) FILTER (final_state = 'FAILED') AS failed, count(*) FILTER (final_state = 'CANCELED') AS canceled,
           list(duration_seconds ORDER BY duration_seconds) FILTER (final_state = 'COMPLETED') AS durations
    FROM ({_SPANS}) GROUP BY ALL
)
"""


def update_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's outages (consecutive failed updates) with their time to recovery."""
    return run_reports.outages(raw.read_event_log(spark, data_dir))


UPDATE_OUTAGES_SQL = f"""
WITH placed AS (
    SELECT *, lead(ended_at) OVER in_turn AS next_end, row_number() OVER in_turn
              - row_number() OVER (PARTITION BY deployment, final_state ORDER BY ended_at, update_id) AS streak
    FROM ({_SPANS}) WHERE final_state IN ('COMPLETED', 'FAILED')
    WINDOW in_turn AS (PARTITION BY deployment ORDER BY ended_at, update_id)
)
SELECT deployment, first(update_id ORDER BY ended_at, update_id) AS first_update_id, min(ended_at) AS began_at,
       count(*) AS failed_updates, last(next_end ORDER BY ended_at, update_id) AS recovered_at,
       date_sub('second', began_at, recovered_at) AS outage_seconds
FROM placed WHERE final_state = 'FAILED' GROUP BY deployment, streak
"""


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of table lineage per deployment, for impact analysis of breaking changes."""
    return links.downstream_tables(raw.read_event_log(spark, data_dir))


TABLE_LINEAGE_CLOSURE_SQL = _lineage_paths_sql("deployment")


def skipped_table_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every skipped table with the failed upstream table that caused the skip."""
    return links.causes_of_skips(raw.read_event_log(spark, data_dir))


SKIPPED_TABLE_ROOT_CAUSE_SQL = f"""
WITH outcome AS (SELECT DISTINCT deployment, update_id, table_name, status FROM ({UPDATE_EVENTS})),
cause AS (
    SELECT deployment, update_id, upstream_table, downstream_table AS table_name, distance
    FROM ({_lineage_paths_sql("deployment, update_id")})
    SEMI JOIN (SELECT *, table_name AS upstream_table FROM outcome WHERE status = 'FAILED')
    USING (deployment, update_id, upstream_table)
)
SELECT deployment, update_id, table_name, first(upstream_table ORDER BY distance, upstream_table) AS root_cause,
       min(distance) AS distance, count(upstream_table) AS failed_upstream
FROM outcome LEFT JOIN cause USING (deployment, update_id, table_name)
WHERE status = 'SKIPPED' AND table_name IS NOT NULL GROUP BY ALL
"""


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed update's actual duration and the duration predicted from its input row count."""
    return run_models.duration_fit(raw.read_event_log(spark, data_dir))


BRONZE_VOLUMES = f"""
SELECT deployment, update_id, table_name, started_at, max(output_rows) AS actual_rows
FROM ({UPDATE_EVENTS}) JOIN ({_UPDATES}) USING (deployment, update_id)
WHERE completed AND ends_with(table_name, '_bronze') AND output_rows IS NOT NULL GROUP BY ALL
"""
RUN_DURATION_MODEL_SQL = f"""
SELECT deployment, update_id, input_rows, duration_seconds,
       regr_intercept(duration_seconds, input_rows) OVER runs
           + regr_slope(duration_seconds, input_rows) OVER runs * input_rows AS expected_seconds,
       regr_slope(duration_seconds, input_rows) OVER runs * 1e6 AS seconds_per_million_rows
FROM (SELECT deployment, update_id, sum(actual_rows)::BIGINT AS input_rows FROM ({BRONZE_VOLUMES}) GROUP BY ALL)
JOIN ({_SPANS}) USING (deployment, update_id)
WINDOW runs AS (PARTITION BY deployment)
QUALIFY count(*) OVER runs >= 5 AND count(DISTINCT input_rows) OVER runs > 1
"""


def row_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual bronze row counts for the last two weeks and the forecasts based on earlier data."""
    return run_models.volume_forecast(raw.read_event_log(spark, data_dir))

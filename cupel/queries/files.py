"""Queries over CSV files stored as raw lines: header drift, parse failures and the order feed's evolving schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.evolution import FeedSchema
from cupel.operators.frames import union_with_label
from cupel.operators.rescue import RESCUED_DATA_COLUMN, rescued_rows
from cupel.parallel import run_in_parallel
from cupel.plans import exports, feed_reports
from cupel.plans.recovery import repair_rescued
from cupel.plans.retail import CUSTOMERS, ORDER_FEED, ORDERS
from cupel.queries import raw, sql
from cupel.sources.archive import read_raw
from cupel.sources.declared_csv import LANDED_AT, SOURCE_FILE
from cupel.sources.headed_csv import CsvFileSet, extract_file_headers
from cupel.sources.tables import Namespace

_HINTED = ["order_id", "customer_id", "amount", "order_date"]

_FEED_LINES = f"""
SELECT * REPLACE (min(landed_at) OVER (PARTITION BY file_name) AS landed_at) FROM ({sql.csv_lines("order_feed_csv")})
"""
FEED_RECORDS = f"""
SELECT *, {sql.csv_field("order_id")} AS order_id, {sql.csv_field("customer_id")} AS customer_id,
       {sql.amount(sql.csv_field("amount"))} AS amount, {sql.day(sql.csv_field("order_date"))} AS order_date,
       if(amount IS NULL, {sql.csv_field("amount")}, NULL) AS rescued_amount,
       if(order_date IS NULL, {sql.csv_field("order_date")}, NULL) AS rescued_order_date,
       rescued_amount IS NOT NULL OR rescued_order_date IS NOT NULL AS rescued
FROM ({_FEED_LINES}) WHERE place > 0
"""
CLEAN_FEED_RECORDS = (
    f"SELECT * FROM ({FEED_RECORDS}) WHERE order_id IS NOT NULL AND NOT rescued"
)
_FEED_CELLS = f"""
SELECT file_name, landed_at, place, column_name, if(place > 0, fields[list_position(header, column_name)], NULL) AS cell
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM ({_FEED_LINES}))
"""


def csv_parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls caused by empty versus malformed values, per order export file and typed column."""
    return exports.measure_parse_loss(
        CsvFileSet.from_lines(read_raw(spark, data_dir, "order_export_csv")),
        ORDERS.schema,
    )


CSV_PARSE_LOSS_SQL = " UNION ALL ".join(
    f"""SELECT file_name, '{column}' AS column_name, count(*) AS records, count(*) - count({field}) AS empty_values,
    count({field}) - count({parse(field)}) AS malformed_values, min({field}) FILTER ({parse(field)} IS NULL) AS example
    FROM ({sql.csv_lines("order_export_csv")}) WHERE place > 0 GROUP BY file_name"""
    for column, field, parse in (
        ("order_id", "fields[1]", sql.integer),
        ("customer_id", "fields[2]", sql.integer),
        ("amount", "fields[3]", sql.amount),
    )
)


def schema_drift_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export file's header with the declared schema and classify it as same, safe or breaking."""
    drift_by_entity = {
        entity.name: exports.detect_header_drift(
            extract_file_headers(read_raw(spark, data_dir, table)), entity.schema
        )
        for entity, table in (
            (ORDERS, "order_export_csv"),
            (CUSTOMERS, "customer_export_csv"),
        )
    }
    return union_with_label("entity", drift_by_entity)


SCHEMA_DRIFT_GUARD_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}s' AS entity, file_name,
    CASE WHEN header IS NOT DISTINCT FROM {declared_cols} THEN 'same'
         WHEN header[1:4] IS NOT DISTINCT FROM {declared_cols} THEN 'safe' ELSE 'breaking' END AS verdict,
    coalesce(array_to_string(list_filter({declared_cols}, lambda n: NOT list_contains(header, n)), ', '), '')
        AS missing_columns,
    coalesce(array_to_string(
        list_filter(header, lambda n, i: NOT list_contains({declared_cols}, n) AND list_position(header, n) = i), ', '
    ), '') AS added_columns,
    count(*) OVER (PARTITION BY file_name) - 1 AS records
    FROM ({sql.csv_lines(f"{entity}_export_csv")}) QUALIFY place = 0"""
    for entity, declared_cols in (
        ("order", ["order_id", "customer_id", "amount", "city"]),
        ("customer", ["customer_id", "customer_name", "city", "customer_email"]),
    )
)


def feed_with_schema_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's hinted columns, resolved by header name and cast according to the schema hints."""
    return feed_with_rescued_data(spark, data_dir).drop(RESCUED_DATA_COLUMN)


HINTED_FEED_SQL = (
    f"SELECT order_id, customer_id, amount, order_date FROM ({FEED_RECORDS})"
)


def feed_with_evolved_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with schema evolution, adding new columns from any file to the hinted schema as strings."""
    files = raw.feed_files(spark, data_dir)
    return (
        FeedSchema.from_hints(ORDER_FEED.hints)
        .widened(files)
        .read(files)
        .drop(RESCUED_DATA_COLUMN, SOURCE_FILE, LANDED_AT)
    )


def feed_with_rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed records, with unparseable values captured as JSON in the rescued data column."""
    return feed_reports.parse_with_schema_hints(raw.feed_files(spark, data_dir)).select(
        *_HINTED, RESCUED_DATA_COLUMN
    )


FEED_WITH_RESCUED_DATA_SQL = f"""
SELECT order_id, customer_id, amount, order_date, if(rescued, '{{' || entries || '}}', NULL) AS _rescued_data
FROM (
    SELECT *, concat_ws(
        ',', if(rescued_amount IS NULL, NULL, '"amount":' || to_json(rescued_amount)),
        if(rescued_order_date IS NULL, NULL, '"order_date":' || to_json(rescued_order_date))
    ) AS entries
    FROM ({FEED_RECORDS})
)
"""


def clean_feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records that have an order id and no rescued data."""
    return ORDER_FEED.clean(feed_with_rescued_data(spark, data_dir)).drop(
        RESCUED_DATA_COLUMN
    )


CLEAN_FEED_ORDERS_SQL = (
    f"SELECT order_id, customer_id, amount, order_date FROM ({CLEAN_FEED_RECORDS})"
)


def rescued_feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records with at least one malformed value."""
    return rescued_rows(feed_with_rescued_data(spark, data_dir))


RESCUED_FEED_ORDERS_SQL = (
    f"SELECT * FROM ({FEED_WITH_RESCUED_DATA_SQL}) WHERE _rescued_data IS NOT NULL"
)


def rescued_orders_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the stored rescued records using known locale formats and return the outcome for each."""
    namespace = Namespace.throwaway(spark)
    tables = ORDER_FEED.split(
        feed_reports.parse_with_schema_hints(raw.feed_files(spark, data_dir))
    )
    run_in_parallel(
        spark,
        (partial(namespace.table(name).replace, df) for name, df in tables.items()),
    )
    return repair_rescued(namespace).select(*_HINTED, "outcome")


_REPAIRED_DATE = """
CASE WHEN regexp_full_match(rescued_order_date, '..[.]..[.]....')
     THEN concat_ws('-', rescued_order_date[7:], rescued_order_date[4:5], rescued_order_date[:2])
     WHEN regexp_full_match(rescued_order_date, '..../../..') THEN replace(rescued_order_date, '/', '-') END
"""
RESCUED_ORDERS_REPAIR_SQL = f"""
SELECT order_id, customer_id, coalesce(amount, new_amount) AS amount, coalesce(order_date, new_date) AS order_date,
       CASE WHEN rescued_amount IS NOT NULL AND new_amount IS NULL THEN 'malformed'
            WHEN rescued_order_date IS NOT NULL AND new_date IS NULL THEN 'malformed'
            WHEN order_id IS NULL THEN 'no_order_id' ELSE 'released' END AS outcome
FROM (
    SELECT *, {sql.amount("replace(regexp_replace(rescued_amount, '^kr ', ''), ',', '.')")} AS new_amount,
           {sql.day(_REPAIRED_DATE)} AS new_date
    FROM ({FEED_RECORDS}) WHERE rescued
)
"""


def order_feed_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's schema evolution: each column's type, first source file and coverage."""
    return feed_reports.build_schema_history(raw.feed_files(spark, data_dir))


ORDER_FEED_SCHEMA_HISTORY_SQL = f"""
WITH head AS (SELECT * FROM ({_FEED_LINES}) WHERE place = 0),
seen AS (
    SELECT column_name, first(file_name ORDER BY landed_at, file_name) AS first_file, min(landed_at) AS first_landed_at,
           count(DISTINCT file_name) AS files_with, count(cell) AS filled_values
    FROM ({_FEED_CELLS}) GROUP BY ALL
)
SELECT column_name,
       CASE column_name WHEN 'amount' THEN 'decimal(10,2)' WHEN 'order_date' THEN 'date' ELSE 'string' END AS data_type,
       list_contains({_HINTED}, column_name) AS hinted, first_file, first_landed_at, files_with,
       (SELECT count(*) FROM head WHERE landed_at > first_landed_at AND NOT list_contains(header, column_name))
           AS later_files_without,
       filled_values
FROM seen
"""


def order_feed_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema hint for each new feed column and count the values that would be rescued under it."""
    return feed_reports.propose_types(raw.feed_files(spark, data_dir))


ORDER_FEED_TYPE_INFERENCE_SQL = f"""
WITH counted AS (
    SELECT column_name, count(cell) AS filled_values, count({sql.integer("number")}) AS integer_values,
           count({sql.amount("number")}) AS decimal_values, count({sql.day("cell")}) AS date_values
    FROM (SELECT *, if(regexp_matches(cell, '^[+-]?0[0-9]'), NULL, cell) AS number FROM ({_FEED_CELLS}))
    WHERE NOT list_contains({_HINTED}, column_name) GROUP BY ALL
)
SELECT *,
       CASE WHEN filled_values = 0 THEN 'string' WHEN integer_values >= 0.95 * filled_values THEN 'bigint'
            WHEN decimal_values >= 0.95 * filled_values THEN 'decimal(10,2)'
            WHEN date_values >= 0.95 * filled_values THEN 'date' ELSE 'string' END AS suggested_type,
       filled_values - CASE suggested_type WHEN 'bigint' THEN integer_values WHEN 'date' THEN date_values
                            WHEN 'string' THEN filled_values ELSE decimal_values END AS would_rescue
FROM counted
"""


def order_feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, rescued and dropped records per landed file, and identify any earlier file it duplicates."""
    return feed_reports.audit_files(read_raw(spark, data_dir, "order_feed_csv"))


ORDER_FEED_FILE_AUDIT_SQL = f"""
WITH content AS (
    SELECT file_name, landed_at, max(place) AS records, list(line_text ORDER BY place) AS lines
    FROM ({_FEED_LINES}) GROUP BY ALL
),
file AS (
    SELECT file_name, landed_at, records, if(
        records > 0, nullif(first(file_name) OVER (PARTITION BY lines ORDER BY landed_at, file_name), file_name), NULL
    ) AS copy_of
    FROM content
)
SELECT file_name, file.landed_at, records, count(order_id) FILTER (NOT rescued) AS clean_rows,
       count(*) FILTER (rescued) AS rescued_rows, count(*) FILTER (NOT rescued AND order_id IS NULL) AS dropped_rows,
       copy_of
FROM file LEFT JOIN ({FEED_RECORDS}) USING (file_name) GROUP BY ALL
"""


def order_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between order date and landing date for clean feed orders."""
    return feed_reports.lateness(
        feed_reports.get_clean_orders(raw.feed_files(spark, data_dir))
    )


ORDER_FEED_LATENESS_SQL = f"""
SELECT *, sum(order_count) OVER (ORDER BY days_late) / sum(order_count) OVER () AS cumulative_share
FROM (
    SELECT (landed_at::DATE - order_date)::INTEGER AS days_late, count(*) AS order_count,
           coalesce(sum(amount), 0)::DECIMAL(20,2) AS total_amount
    FROM ({CLEAN_FEED_RECORDS}) WHERE order_date IS NOT NULL GROUP BY ALL
)
"""


def order_feed_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the feed's amount distribution (Kolmogorov-Smirnov distance)."""
    return feed_reports.amount_drift(
        feed_reports.get_clean_orders(raw.feed_files(spark, data_dir))
    )


ORDER_FEED_AMOUNT_DRIFT_SQL = f"""
WITH used AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, amount FROM ({CLEAN_FEED_RECORDS})
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT week_start, own, abs(sum(own) OVER up_to / nullif(sum(own) OVER week, 0)
                                - sum(1 - own) OVER up_to / nullif(sum(1 - own) OVER week, 0)) AS gap
    FROM (SELECT *, 1 AS own FROM used UNION ALL SELECT week_start + 7, amount, 0 FROM used)
    WINDOW week AS (PARTITION BY week_start), up_to AS (PARTITION BY week_start ORDER BY amount)
)
SELECT week_start, sum(own)::BIGINT AS order_count, sum(1 - own)::BIGINT AS previous_count, max(gap) AS distance
FROM gaps GROUP BY ALL HAVING order_count > 0
"""


def order_feed_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean feed order to its customer's state as of the order's landing time."""
    orders_df = feed_reports.get_clean_orders(raw.feed_files(spark, data_dir))
    return feed_reports.with_customer_as_known(
        orders_df, raw.read_change_events(spark, data_dir)
    )


ORDER_FEED_CUSTOMER_AS_OF_SQL = f"""
SELECT o.order_id, o.customer_id, o.amount, o.landed_at,
       CASE WHEN sequence_num IS NULL THEN 'unknown' WHEN change_type = 'DELETE' THEN 'deleted' ELSE 'live' END
           AS customer_status,
       if(customer_status = 'live', e.customer_name, NULL) AS customer_name,
       if(customer_status = 'live', e.city, NULL) AS city
FROM ({CLEAN_FEED_RECORDS}) o
LEFT JOIN (SELECT * FROM customer_cdc_feed WHERE sequence_num IS NOT NULL) e
       ON 'C' || e.customer_id = o.customer_id AND e.landed_at <= o.landed_at
QUALIFY row_number() OVER (
    PARTITION BY file_name, place
    ORDER BY sequence_num DESC, change_type IS NOT DISTINCT FROM 'DELETE' DESC,
             e.customer_name DESC NULLS LAST, e.city DESC NULLS LAST
) = 1
"""

"""Typed views of a run event log.

The log has one row per event. An update is one run of a deployment's refresh, and each flow writes the table it is
named after. ``details`` is JSON with the event type as its only top-level key. Missing, null or wrongly typed values
are read as null, as are all values in invalid JSON. Events may be duplicated and may arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_of
from cupel.functions.json_paths import (
    allow_duplicate_keys,
    integer_at,
    items_at,
    parse_document,
    parse_with_checksum,
    string_at,
)
from cupel.operators.frames import with_pushdown_barrier

LOG_SCHEMA = (
    "event_id bigint, event_time timestamp_ntz, event_type string, "
    "origin struct<deployment string, update_id string, flow_name string>, details string"
)
UPDATE_KEY = ["deployment", "update_id"]

UPDATE_PROGRESS = "update_progress"
FLOW_PROGRESS = "flow_progress"
FLOW_DEFINITION = "flow_definition"

# Terminal states of an update.
FINAL_STATES = ("COMPLETED", "FAILED", "CANCELED")

# Flows with this name prefix are internal to the runtime and do not write a table.
INTERNAL_PREFIX = "pipelines."

# Columns per event type: column name -> (extractor, JSON path relative to the event type key).
_FIELDS = {
    UPDATE_PROGRESS: {"state": (string_at, "state")},
    FLOW_DEFINITION: {"input_datasets": (items_at, "input_datasets")},
    FLOW_PROGRESS: {
        "status": (string_at, "status"),
        "output_rows": (integer_at, "metrics.num_output_rows"),
        "dropped_records": (integer_at, "data_quality.dropped_records"),
        "expectations": (items_at, "data_quality.expectations"),
        "failed_rules": (string_at, "violation.rules"),
        "fatal_rows": (integer_at, "violation.rows"),
    },
}


def decode(log: DataFrame, *event_types: str) -> DataFrame:
    """Flatten ``origin`` for all events and extract the columns of the given types, parsing only their JSON, once."""
    allow_duplicate_keys(log.sparkSession)
    events = log.selectExpr(
        "event_id",
        "event_time",
        "event_type",
        "origin.deployment",
        "origin.update_id",
        "origin.flow_name AS table_name",
        "details",
    )
    checksummed_df = with_pushdown_barrier(
        events,
        {
            "sealed": F.when(
                F.col("event_type").isin(*event_types), parse_with_checksum("details")
            )
        },
    )
    parsed_df = with_pushdown_barrier(
        checksummed_df, {"body": parse_document("details", "sealed")}
    )
    detail_columns = {}
    for event_type in event_types:
        matches_type = F.col("event_type") == event_type
        for name, (extract, path) in _FIELDS[event_type].items():
            detail_columns[name] = F.when(
                matches_type, extract("body", f"$.{event_type}.{path}")
            )
    return parsed_df.withColumns(detail_columns).drop("details", "sealed", "body")


def get_events_by_type(log: DataFrame, event_type: str) -> DataFrame:
    """Return the decoded events of the given type."""
    return decode(log.filter(F.col("event_type") == event_type), event_type)


def prefilter_by_keywords(log: DataFrame, *keywords: str) -> DataFrame:
    """Keep events whose JSON may contain a keyword as a key or value. Substring search is far cheaper than parsing.

    JSON can encode any character as a Unicode escape, so events that contain one are also kept.
    """
    return log.filter(
        any_of(F.col("details").contains(substring) for substring in (*keywords, "\\u"))
    )


def filter_known_updates(log: DataFrame) -> DataFrame:
    """Keep events with a non-null deployment and update ID."""
    return log.filter("origin.deployment IS NOT NULL AND origin.update_id IS NOT NULL")


def get_table_events(log: DataFrame) -> DataFrame:
    """Return the progress events of flows that write a table."""
    return get_events_by_type(log, FLOW_PROGRESS).filter(
        ~F.col("table_name").startswith(INTERNAL_PREFIX)
    )


def get_lineage_edges(log: DataFrame) -> DataFrame:
    """Return one lineage edge per input of each flow definition event, with the input in ``upstream_table``."""
    inputs = get_events_by_type(log, FLOW_DEFINITION).withColumn(
        "item", F.explode_outer("input_datasets")
    )
    edges = inputs.select(
        *UPDATE_KEY, string_at("item").alias("upstream_table"), "table_name"
    )
    return edges.filter("upstream_table IS NOT NULL AND table_name IS NOT NULL")


def rule_results(log: DataFrame) -> DataFrame:
    """Return one row per progress event and rule, with the rule's cumulative counts and the flow's row counts."""
    expectations = get_events_by_type(
        prefilter_by_keywords(log, "passed_records"), FLOW_PROGRESS
    ).select(
        *UPDATE_KEY,
        "table_name",
        "output_rows",
        "dropped_records",
        F.explode_outer("expectations").alias("entry"),
    )
    rule_columns = {
        "rule_name": string_at("entry", "$.name"),
        "passed_records": integer_at("entry", "$.passed_records"),
        "failed_records": integer_at("entry", "$.failed_records"),
    }
    complete_df = with_pushdown_barrier(expectations, rule_columns).dropna(
        subset=["table_name", *rule_columns]
    )
    return complete_df.withColumn("severity", string_at("entry", "$.severity")).drop(
        "entry"
    )


def last_value(column: str) -> Column:
    """Return an aggregate that takes ``column`` from the latest event by time, then ID, even if the value is null."""
    return F.max(F.struct("event_time", "event_id", column))[column]

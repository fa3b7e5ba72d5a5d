"""Apply data quality rules with severity levels to a stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation

from cupel.operators.entities import Entity
from cupel.operators.frames import create_small_df
from cupel.operators.rules import (
    FailureMode,
    RuleSet,
    counts_per_rule,
    fail_on_critical,
    filter_valid,
)
from cupel.parallel import run_in_parallel
from cupel.sources.tables import Namespace
from cupel.streaming.runner import process_available
from cupel.streaming.state import MergedTable, make_sum_merger

_COUNTER_SCHEMA = "input_rows bigint, dropped_records bigint, failures array<bigint>"
_sum_rule_counts = make_sum_merger("rule_name", "severity")


def validate_stream(
    stream_df: DataFrame,
    namespace: Namespace,
    entity: Entity,
    mode: FailureMode | str = FailureMode.DROP,
) -> None:
    """Append a stream's new rows to the entity's silver or rejected table, and keep running counts per rule.

    In fail mode, a batch with a critical violation has its rejected rows quarantined, but nothing is written to
    silver and the stream does not advance past that batch.
    """
    fail_fast = FailureMode(mode) is FailureMode.FAIL

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        prepared_df = entity.prepare(batch_df)
        write_rejected = partial(
            namespace.table(entity.rejected_table).append,
            entity.rejected(batch_df),
            batch_id,
        )
        write_valid = partial(
            append_valid,
            namespace,
            entity.silver_table,
            prepared_df,
            entity.rules,
            batch_id,
        )
        if fail_fast:
            write_rejected()
            fail_on_critical(prepared_df, entity.rules, entity.silver_table)
        run_in_parallel(namespace.spark, [write_rejected, write_valid])

    process_available(stream_df, namespace, entity.silver_table, process_batch)


def append_valid(
    namespace: Namespace, table: str, rows: DataFrame, rules: RuleSet, batch_id: str
) -> None:
    """Append the valid rows and update the table's per-rule counts with metrics collected in the same scan."""
    if namespace.table(table).has(batch_id):
        metrics = rows.agg(*rules.counters()).first().asDict()
    else:
        observation = Observation()
        namespace.table(table).append(
            filter_valid(rows.observe(observation, *rules.counters()), rules), batch_id
        )
        metrics = observation.get
    counts_df = counts_per_rule(
        create_small_df(namespace.spark, [metrics], _COUNTER_SCHEMA), rules
    )
    MergedTable(namespace.table(f"{table}_rule_counts"), _sum_rule_counts).append(
        counts_df, batch_id
    )


def running_rule_counts(namespace: Namespace, validated: str) -> DataFrame:
    """Return cumulative pass and fail counts per rule across all batches processed for the ``validated`` table."""
    return MergedTable(
        namespace.find(f"{validated}_rule_counts"), _sum_rule_counts
    ).read()

"""The refresh pipeline: builds nine tables from CSV exports and CDC files, recording every step in the event log.

The source directory contains ``customers.csv`` and ``orders.csv``, each a file or a directory of files, and CDC files
under ``cdc/``. Batch tables are always rebuilt; each CDC file is processed once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cupel.operators.entities import Entity
from cupel.operators.rules import FailureMode, fail_on_critical, filter_valid
from cupel.parallel import run_in_parallel
from cupel.plans.reconciliation import deduplicate_by_id
from cupel.plans.retail import (
    CUSTOMER_CHANGE_JOB,
    CUSTOMERS,
    DESCRIPTIONS,
    ENTITIES,
    ORDERS,
    SUMMARY_TABLE,
    build_customer_summary,
)
from cupel.plans.run_log import PipelineUpdate, WriteResult
from cupel.sources.declared_csv import CsvOptions, read_csv, with_lineage
from cupel.sources.scratch import scratch_scope
from cupel.sources.tables import Namespace


def entity_lineage(entity: Entity) -> dict[str, list[str]]:
    """Map each of an entity's three tables to its upstream tables."""
    bronze = entity.bronze_table
    return {bronze: [], entity.rejected_table: [bronze], entity.silver_table: [bronze]}


EXPORT_LINEAGE = {
    **entity_lineage(CUSTOMERS),
    **entity_lineage(ORDERS),
    SUMMARY_TABLE: [CUSTOMERS.silver_table, ORDERS.silver_table],
}
LINEAGE = {
    **EXPORT_LINEAGE,
    CUSTOMER_CHANGE_JOB.log_table: [],
    CUSTOMER_CHANGE_JOB.current_table: [CUSTOMER_CHANGE_JOB.log_table],
}


def refresh(
    namespace: Namespace,
    source: str,
    mode: FailureMode | str = FailureMode.DROP,
    full_refresh: bool = False,
    csv_options: CsvOptions = None,
) -> str:
    """Refresh all nine tables and return the update id.

    A table that fails keeps its previous version, as does everything downstream of it. All other tables are still
    written before :class:`~cupel.errors.UpdateFailedError` is raised. ``full_refresh`` discards the CDC tables' state.
    """
    mode = FailureMode(mode)
    namespace.describe(DESCRIPTIONS)
    with PipelineUpdate(namespace, LINEAGE) as update:
        export_task = partial(_build_exports, update, source, mode, csv_options)
        cdc_task = partial(
            _build_changes, update, f"{source}/cdc", full_refresh, csv_options
        )
        run_in_parallel(namespace.spark, [export_task, cdc_task])
    return update.update_id


def refresh_exports(
    namespace: Namespace,
    source: str,
    mode: FailureMode | str = FailureMode.DROP,
    csv_options: CsvOptions = None,
) -> str:
    """Refresh only the seven tables derived from the two exports; otherwise like :func:`refresh`."""
    mode = FailureMode(mode)
    namespace.describe(DESCRIPTIONS)
    with PipelineUpdate(namespace, EXPORT_LINEAGE) as update:
        _build_exports(update, source, mode, csv_options)
    return update.update_id


def load_entity(
    namespace: Namespace,
    entity: Entity,
    path: str,
    mode: FailureMode | str = FailureMode.DROP,
    csv_options: CsvOptions = None,
) -> str:
    """Refresh an entity's bronze, rejected and silver tables from the export at ``path``; see :func:`refresh`."""
    mode = FailureMode(mode)
    namespace.describe(DESCRIPTIONS)
    with PipelineUpdate(namespace, entity_lineage(entity)) as update:
        _build_entity(update, entity, path, mode, csv_options)
    return update.update_id


def publish(
    namespace: Namespace, table: str, rows: DataFrame, batch_id: str = "full"
) -> WriteResult:
    """Overwrite a table, counting the rows as they are written."""
    observation = Observation()
    namespace.table(table).replace(
        rows.observe(observation, F.count("*").alias("rows")), batch_id
    )
    return WriteResult(observation.get["rows"])


def publish_bronze(
    namespace: Namespace, entity: Entity, path: str, csv_options: CsvOptions = None
) -> WriteResult:
    """Overwrite an entity's bronze table with the records at ``path``, adding lineage columns."""
    records = read_csv(namespace.spark, path, entity.schema, csv_options)
    return publish(namespace, entity.bronze_table, with_lineage(records))


def publish_rejected(
    namespace: Namespace, entity: Entity, bronze: DataFrame, batch_id: str = "full"
) -> WriteResult:
    """Overwrite an entity's rejected table. ``batch_id`` should match the one used for its silver table."""
    return publish(namespace, entity.rejected_table, entity.rejected(bronze), batch_id)


def publish_silver(
    namespace: Namespace,
    entity: Entity,
    bronze: DataFrame,
    batch_id: str = "full",
    mode: FailureMode = FailureMode.DROP,
) -> WriteResult:
    """Overwrite an entity's silver table. The same scan counts every rule's failures, before any row is dropped."""
    rules = entity.rules
    prepared = entity.prepare(bronze)
    if mode == FailureMode.FAIL:
        fail_on_critical(prepared, rules, entity.silver_table)
    observation = Observation()
    namespace.table(entity.silver_table).replace(
        filter_valid(prepared.observe(observation, *rules.counters()), rules), batch_id
    )
    metrics = observation.get
    expectations = [
        {
            "name": rule.name,
            "severity": rule.severity,
            "passed_records": metrics["input_rows"] - n,
            "failed_records": n,
        }
        for rule, n in zip(rules.rules, metrics["failures"], strict=True)
    ]
    return WriteResult(
        metrics["input_rows"] - metrics["dropped_records"],
        metrics["dropped_records"],
        expectations,
    )


def publish_summary(
    namespace: Namespace, customers: DataFrame | None = None
) -> WriteResult:
    """Rebuild the gold summary from the stored silver tables, optionally substituting other validated ``customers``."""
    if customers is None:
        customers = namespace.read(CUSTOMERS.silver_table)
    with scratch_scope(namespace.spark):
        return publish(
            namespace,
            SUMMARY_TABLE,
            build_customer_summary(customers, namespace.read(ORDERS.silver_table)),
        )


def publish_current_customer_summary(namespace: Namespace) -> WriteResult:
    """Rebuild the gold summary with the change feed's current customers as the source of truth instead of the export."""
    return publish_summary(
        namespace, CUSTOMERS.silver(namespace.read(CUSTOMER_CHANGE_JOB.current_table))
    )


def publish_deduplicated(
    namespace: Namespace, read_bronze: Callable[[Entity], DataFrame]
) -> WriteResult:
    """Rebuild both silver tables deduplicated by id, then the summary, so repeated exports cannot inflate totals."""

    def write_silver(entity: Entity) -> None:
        namespace.table(entity.silver_table).replace(
            deduplicate_by_id(entity.silver(read_bronze(entity)), entity)
        )

    run_in_parallel(
        namespace.spark, (partial(write_silver, entity) for entity in ENTITIES)
    )
    return publish_summary(namespace)


def _build_exports(
    update: PipelineUpdate, source: str, mode: FailureMode, csv_options: CsvOptions
) -> None:
    tasks = (
        partial(_build_entity, update, e, f"{source}/{e.name}.csv", mode, csv_options)
        for e in ENTITIES
    )
    run_in_parallel(update.namespace.spark, tasks)
    update.flow(SUMMARY_TABLE, partial(publish_summary, update.namespace))


def _build_entity(
    update: PipelineUpdate,
    entity: Entity,
    path: str,
    mode: FailureMode,
    csv_options: CsvOptions,
) -> None:
    namespace = update.namespace
    update.flow(
        entity.bronze_table,
        partial(publish_bronze, namespace, entity, path, csv_options),
    )
    bronze = namespace.read(entity.bronze_table)
    writers = {
        entity.rejected_table: partial(
            publish_rejected, namespace, entity, bronze, update.update_id
        ),
        entity.silver_table: partial(
            publish_silver, namespace, entity, bronze, update.update_id, mode
        ),
    }
    run_in_parallel(
        namespace.spark,
        (partial(update.flow, table, writer) for table, writer in writers.items()),
    )


def _build_changes(
    update: PipelineUpdate, cdc_path: str, full_refresh: bool, csv_options: CsvOptions
) -> None:
    namespace = update.namespace
    job = CUSTOMER_CHANGE_JOB

    def ingest() -> WriteResult:
        job.ingest(namespace, cdc_path, full_refresh, csv_options)
        return WriteResult(namespace.read(job.log_table).count())

    def merge() -> WriteResult:
        job.merge(namespace)
        job.publish(namespace)
        return WriteResult(namespace.read(job.current_table).count())

    update.flow(job.log_table, ingest)
    update.flow(job.current_table, merge)

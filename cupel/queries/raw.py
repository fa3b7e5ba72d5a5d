"""Helpers that load the raw tables as inputs for jobs and reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.changes import get_current_rows, usable_events, winners
from cupel.operators.entities import Entity
from cupel.parallel import run_in_parallel
from cupel.plans.refresh import publish, publish_silver, publish_summary
from cupel.plans.retail import CUSTOMER_CHANGES, ENTITIES
from cupel.sources.archive import read_raw
from cupel.sources.headed_csv import CsvFileSet
from cupel.sources.tables import Namespace

Publisher = Callable[[Namespace, Entity, DataFrame], object]


def export(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw export, which is used in place of its bronze table."""
    return read_raw(spark, data_dir, f"raw_{entity.name}")


def read_validated(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's export and return its validated silver rows."""
    return entity.silver(export(spark, data_dir, entity))


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered customer CDC feed."""
    return read_raw(spark, data_dir, "customer_cdc_feed")


def read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid customer CDC events."""
    return usable_events(read_change_feed(spark, data_dir), CUSTOMER_CHANGES)


def read_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, non-deleted customers after applying all CDC events."""
    return get_current_rows(
        winners(read_change_events(spark, data_dir), CUSTOMER_CHANGES), CUSTOMER_CHANGES
    )


def feed_files(spark: SparkSession, data_dir: str) -> CsvFileSet:
    """Load the CSV files of the order feed, whose schema evolves over time."""
    return CsvFileSet.from_lines(read_raw(spark, data_dir, "order_feed_csv"))


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run event log for all deployments."""
    return read_raw(spark, data_dir, "run_event_log")


def publish_as_bronze(namespace: Namespace, entity: Entity, rows: DataFrame) -> None:
    """Write an export unchanged as the entity's bronze table."""
    publish(namespace, entity.bronze_table, rows)


def build_temp_namespace(
    spark: SparkSession,
    data_dir: str,
    *publishers: Publisher,
    entities: Sequence[Entity] = ENTITIES,
) -> Namespace:
    """Create a temporary namespace and populate it by running every publisher for every entity."""
    namespace = Namespace.throwaway(spark)

    def publish_entity(entity: Entity) -> None:
        export_df = export(spark, data_dir, entity)
        run_in_parallel(
            spark,
            (
                partial(publisher, namespace, entity, export_df)
                for publisher in publishers
            ),
        )

    run_in_parallel(spark, (partial(publish_entity, entity) for entity in entities))
    return namespace


def stored_to_gold(
    spark: SparkSession,
    data_dir: str,
    *publishers: Publisher,
    entities: Sequence[Entity] = ENTITIES,
) -> Namespace:
    """Like :func:`build_temp_namespace`, but also publish the silver tables and the gold summary."""
    namespace = build_temp_namespace(
        spark, data_dir, publish_silver, *publishers, entities=entities
    )
    publish_summary(namespace)
    return namespace

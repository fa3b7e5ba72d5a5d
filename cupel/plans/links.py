"""Graph reports: table lineage within a deployment, and identity resolution through shared email addresses."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.graphs import (
    connected_components,
    shortest_paths_from,
    shortest_paths,
)
from cupel.operators.joins import lookup_join
from cupel.sources.event_log import (
    FLOW_PROGRESS,
    UPDATE_KEY,
    get_events_by_type,
    prefilter_by_keywords,
    get_lineage_edges,
    filter_known_updates,
)
from cupel.sources.scratch import materialize


def downstream_tables(log: DataFrame) -> DataFrame:
    """Return each table's direct and transitive dependents per deployment, with the shortest-path distance."""
    edges = (
        get_lineage_edges(log)
        .filter("deployment IS NOT NULL")
        .withColumnRenamed("table_name", "downstream_table")
    )
    return shortest_paths(edges, ["deployment"], "upstream_table", "downstream_table")


def causes_of_skips(log: DataFrame) -> DataFrame:
    """Return the nearest failed upstream table and the upstream failure count for each table an update skipped."""
    failed_or_skipped = materialize(
        get_events_by_type(
            prefilter_by_keywords(filter_known_updates(log), "FAILED", "SKIPPED"),
            FLOW_PROGRESS,
        )
        .filter("table_name IS NOT NULL AND status IN ('FAILED', 'SKIPPED')")
        .select(*UPDATE_KEY, "table_name", "status")
        .distinct()
    )
    failed = failed_or_skipped.filter("status = 'FAILED'").selectExpr(
        *UPDATE_KEY, "table_name AS upstream_table"
    )
    skipped = failed_or_skipped.filter("status = 'SKIPPED'").drop("status")

    # Traverse lineage only for updates with both a failed and a skipped table.
    affected_updates = (
        failed_or_skipped.groupBy(*UPDATE_KEY)
        .agg(F.expr("min(status) <> max(status) AS both"))
        .filter("both")
    )
    edges = lookup_join(
        get_lineage_edges(log), affected_updates, UPDATE_KEY, "left_semi"
    )
    root_causes = (
        shortest_paths_from(failed, edges, UPDATE_KEY, "upstream_table", "table_name")
        .groupBy(*skipped.columns)
        .agg(
            F.min(F.struct("distance", "upstream_table")).alias("nearest"),
            F.count("*").alias("causes"),
        )
    )
    return skipped.join(root_causes, skipped.columns, "left").selectExpr(
        *skipped.columns,
        "nearest.upstream_table AS root_cause",
        "nearest.distance",
        "coalesce(causes, 0) AS failed_upstream",
    )


def identity_clusters(
    customer_emails: DataFrame, max_ids_per_email: int = 20
) -> DataFrame:
    """Cluster ``customer_id`` values that are transitively connected by shared ``customer_email`` addresses.

    An address with more than ``max_ids_per_email`` ids is treated as a placeholder and ignored for matching. Each
    cluster is identified by its minimum id.
    """
    records = customer_emails.filter("customer_id IS NOT NULL")
    email = F.translate(
        F.trim("customer_email"), string.ascii_uppercase, string.ascii_lowercase
    )
    email_id_pairs = (
        records.filter(F.col("customer_email").contains("@"))
        .select(email.alias("address"), "customer_id")
        .distinct()
    )
    # One extra id is enough to detect a placeholder. Spark applies this limit before the shuffle, which avoids skew.
    row_number = F.row_number().over(
        Window.partitionBy("address").orderBy("customer_id")
    )
    ids_by_email = (
        email_id_pairs.withColumn("place", row_number)
        .filter(F.col("place") <= max_ids_per_email + 1)
        .groupBy("address")
        .agg(F.collect_list("customer_id").alias("ids"))
        .filter(F.size("ids").between(2, max_ids_per_email))
    )
    edges = ids_by_email.select(
        F.array_min("ids").alias("hub"), F.explode("ids").alias("member")
    )

    members = materialize(
        connected_components(edges, "hub", "member").withColumnRenamed(
            "node", "customer_id"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("least"), F.count("*").alias("size")
    )
    return (
        records.select("customer_id")
        .distinct()
        .join(lookup_join(members, clusters, ["component"]), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(least, customer_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )

"""Reports on quarantined rows and on the impact of alternative validation rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.operators.entities import Entity
from cupel.operators.frames import union_with_label
from cupel.operators.rules import REASON_SEPARATOR, Rule, RuleSet, Severity
from cupel.operators.suggestions import describe_rules, suggest_rules
from cupel.plans.retail import CUSTOMERS, ENTITIES, ORDERS, order_measures, required
from cupel.sources.tables import Namespace


def _with_stricter_rules(entity: Entity, version: str, **conditions: str) -> Entity:
    rules = [
        replace(rule, condition=conditions[rule.name]) for rule in entity.rules.rules
    ]
    return entity.with_rules(RuleSet(rules, version))


# The current rules, plus warning rules that are monitored but not enforced.
MONITORED_CUSTOMERS = CUSTOMERS.with_rules(
    CUSTOMERS.rules.plus(required("customer_email", Severity.WARNING))
)
MONITORED_ORDERS = ORDERS.with_rules(
    ORDERS.rules.plus(
        Rule("non_negative_amount", "amount >= 0"), Rule("has_city", "city IS NOT NULL")
    )
)

# The proposed next rule version.
CANDIDATE_ENTITIES = (
    _with_stricter_rules(
        CUSTOMERS,
        "2.0",
        valid_customer_id="customer_id > 0",
        valid_customer_name="trim(customer_name) <> ''",
    ),
    _with_stricter_rules(
        ORDERS,
        "2.0",
        valid_order_id="order_id > 0",
        valid_customer_id="customer_id > 0",
        valid_amount="amount >= 0",
    ),
)


def all_rejections(
    namespace: Namespace, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Union the stored rejected tables into ``entity``, ``row_id`` and ``rejection_reason`` columns."""

    def read_rejections(entity: Entity) -> DataFrame:
        return namespace.read(entity.rejected_table).select(
            F.col(entity.key).alias("row_id"), "rejection_reason"
        )

    return union_with_label(
        "entity", {entity.name: read_rejections(entity) for entity in entities}
    )


def rejection_list(rejections: DataFrame) -> DataFrame:
    """Sort rejections by entity and id, with null ids first."""
    # A sort sends equal keys to one task, and null is the most common id here. Break ties by partition id to avoid skew.
    return (
        rejections.withColumn("_tie", F.spark_partition_id())
        .orderBy("entity", "row_id", "_tie")
        .drop("_tie")
    )


def count_by_reason(rejections: DataFrame) -> DataFrame:
    """Count rows per entity and combination of failed rules. The result size depends on the rules, not on data volume."""
    return rejections.groupBy("entity", "rejection_reason").agg(
        F.count("*").alias("row_count")
    )


def ranked_reasons(rejections: DataFrame) -> DataFrame:
    """Sort :func:`count_by_reason` by entity and descending count, adding the rank within each entity as ``place``."""
    order_by = [F.desc("row_count"), F.asc("rejection_reason")]
    rank = F.row_number().over(Window.partitionBy("entity").orderBy(*order_by))
    return (
        count_by_reason(rejections)
        .withColumn("place", rank)
        .orderBy("entity", *order_by)
    )


def count_by_rule(rejections: DataFrame) -> DataFrame:
    """Count rejected rows per entity and rule, including how many failed only that rule."""
    reason_counts = count_by_reason(rejections).withColumns(
        {
            "rules": F.split("rejection_reason", REASON_SEPARATOR),
            "all_rejects": F.sum("row_count").over(Window.partitionBy("entity")),
        }
    )
    return (
        reason_counts.withColumn("rule_name", F.explode("rules"))
        .groupBy("entity", "rule_name")
        .agg(
            total("row_count").alias("rejected_rows"),
            total(F.when(F.size("rules") == 1, F.col("row_count"))).alias(
                "sole_cause_rows"
            ),
            (F.sum("row_count") / F.max("all_rejects")).alias("share_of_rejects"),
        )
    )


def count_validation_changes(
    bronze: DataFrame, entity: Entity, candidate_rules: RuleSet
) -> DataFrame:
    """Count bronze rows by their pair of validation results under the entity's rules and ``candidate_rules``."""
    rule_sets = {"old_reason": entity.rules, "new_reason": candidate_rules}
    reason_columns = (
        F.coalesce(rules.reason(), F.lit("OK")).alias(name)
        for name, rules in rule_sets.items()
    )
    return (
        entity.prepare(bronze)
        .groupBy(*reason_columns)
        .agg(F.count("*").alias("row_count"))
    )


def candidate_impact(read_bronze: Callable[[Entity], DataFrame]) -> DataFrame:
    """Run :func:`count_validation_changes` for both entities against the proposed rule version."""
    impacts = {
        entity.name: count_validation_changes(
            read_bronze(entity), entity, candidate.rules
        )
        for entity, candidate in zip(ENTITIES, CANDIDATE_ENTITIES, strict=True)
    }
    return union_with_label("entity", impacts)


def suggested_rules(bronze: DataFrame) -> DataFrame:
    """Infer warning rules from a bronze table and report each rule's SQL condition and the rows it would flag."""
    return describe_rules(
        bronze, suggest_rules(bronze, identifiers=[entity.key for entity in ENTITIES])
    )


def order_destinations(silver: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return order counts and totals, by region for silver orders and by reason for quarantined orders."""
    orders_by_destination = {
        "silver": silver.selectExpr("region AS category", "amount"),
        "rejected": rejected.selectExpr("rejection_reason AS category", "amount"),
    }
    return (
        union_with_label("destination", orders_by_destination)
        .groupBy("destination", "category")
        .agg(*order_measures("row_count"))
    )

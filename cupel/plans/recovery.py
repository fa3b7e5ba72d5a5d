"""Recovery jobs that replay quarantined orders with resubmitted values and repair rescued records.

Each job updates two tables. It first persists the outcome of every row and then derives both writes from that log, so
an interrupted job resumes with the same outcomes, even if its inputs have changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.errors import FullRefreshRequiredError
from cupel.functions.casts import parse
from cupel.operators.entities import Entity
from cupel.operators.frames import with_pushdown_barrier, max_per_key
from cupel.operators.joins import lookup_join
from cupel.operators.rescue import RESCUED_DATA_COLUMN
from cupel.operators.rules import DIAGNOSTIC_COLUMNS
from cupel.plans.retail import ORDER_FEED
from cupel.sources.tables import Namespace

REPAIR_LOG_TABLE = f"{ORDER_FEED.name}_repairs"


def replay_quarantine(
    namespace: Namespace, entity: Entity, fixes: DataFrame
) -> DataFrame:
    """Apply resubmitted rows to an entity's rejected table and move those that now pass to its silver table.

    ``fixes`` has the entity's columns, ``fixed_at`` and ``fix_id``; each key's latest fix replaces the whole row.
    Returns every quarantined row with its new values, its ``outcome`` and any remaining ``rejection_reason``.
    A refresh rebuilds both tables from the export, so rerun the replay after each refresh.
    """
    silver = namespace.table(entity.silver_table)
    rejected = namespace.table(entity.rejected_table)
    rejected_batches = rejected.batches()
    if not all(silver.has(batch_id) for batch_id in rejected_batches):
        raise FullRefreshRequiredError(
            f"{silver.name} and {rejected.name} come from different updates; refresh them first"
        )
    # Derive the batch id from the rejected table's version, so an interrupted replay reuses its logged outcomes.
    batch_id = f"replay-{uuid.uuid5(uuid.NAMESPACE_OID, ' '.join([rejected.latest().folder.name, *rejected_batches]))}"

    replay_log = namespace.table(f"{entity.name}_replays")
    if not replay_log.has(batch_id):
        replay_log.append(
            _apply_fixes(rejected.read().drop(*DIAGNOSTIC_COLUMNS), entity, fixes),
            batch_id,
        )
    replay_results = replay_log.read([batch_id])
    records = replay_results.drop("outcome", "rejection_reason")
    silver.append(entity.silver(records), batch_id)
    rejected.replace(entity.rejected(records), batch_id)
    return replay_results


def repair_rescued(namespace: Namespace) -> DataFrame:
    """Repair the order feed's newly rescued records and append those that are now valid to the clean table.

    Returns the repair log: every record ever rescued, with its repaired values and its ``outcome``.
    """
    generation = namespace.holder_of(ORDER_FEED.rescued_table)
    rescued = generation.table(ORDER_FEED.rescued_table)
    clean = generation.table(ORDER_FEED.clean_table)
    repair_log = generation.table(REPAIR_LOG_TABLE)
    last_processed_batch = max(repair_log.batches(), default="")
    if pending_batches := [
        batch_id for batch_id in rescued.batches() if batch_id > last_processed_batch
    ]:
        repair_log.append(
            repair_records(rescued.read(pending_batches)), pending_batches[-1]
        )

    committed_batches = set(clean.batches())
    for batch_id in repair_log.batches():
        if f"repaired-{batch_id}" not in committed_batches:
            clean.append(
                repair_log.read([batch_id])
                .filter("outcome = 'released'")
                .drop("outcome"),
                f"repaired-{batch_id}",
            )
    return repair_log.read()


def repair_records(rescued: DataFrame) -> DataFrame:
    """Parse rescued amounts such as ``kr 12,50`` and dates such as ``31.01.2025`` or ``2025/01/31``.

    Unparsable values remain in ``_rescued_data``. The ``outcome`` is malformed, no_order_id or released.
    """
    df = with_pushdown_barrier(
        rescued, {"_lost": F.from_json(RESCUED_DATA_COLUMN, "map<string,string>")}
    )
    normalizers = {"amount": _normalize_amount, "order_date": _normalize_date}
    for name, normalize in normalizers.items():
        text = normalize(F.try_element_at("_lost", F.lit(name)))
        df = df.withColumn(
            name, F.coalesce(name, parse(text, rescued.schema[name].dataType))
        )
    parsed_columns = F.array(*(F.when(F.isnotnull(name), name) for name in normalizers))
    unparsed_values = F.map_filter(
        "_lost",
        lambda name, _: ~F.array_contains(F.array_compact(parsed_columns), name),
    )
    outcome = (
        F.when(F.isnotnull(RESCUED_DATA_COLUMN), "malformed")
        .when(F.isnull("order_id"), "no_order_id")
        .otherwise("released")
    )
    return (
        df.withColumn(
            RESCUED_DATA_COLUMN,
            F.when(F.size(unparsed_values) > 0, F.to_json(unparsed_values)),
        )
        .withColumn("outcome", outcome)
        .drop("_lost")
    )


def _normalize_amount(text: Column) -> Column:
    return F.translate(F.regexp_replace(text, r"\Akr ", ""), ",", ".")


def _normalize_date(text: Column) -> Column:
    normalized = F.regexp_replace(
        text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
    )
    return F.regexp_replace(
        normalized, r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"
    )


def _apply_fixes(quarantined: DataFrame, entity: Entity, fixes: DataFrame) -> DataFrame:
    value_columns = [name for name in entity.schema.names if name != entity.key]
    latest_fixes = max_per_key(
        fixes.filter(F.isnotnull(entity.key)),
        [entity.key],
        ["fixed_at", "fix_id", *value_columns],
    )
    joined = lookup_join(
        quarantined,
        latest_fixes.select(entity.key, F.struct(*value_columns).alias("_fix")),
        [entity.key],
    )
    fixed = joined.withColumns(
        {
            name: F.expr(f"if(_fix IS NULL, {name}, _fix.{name})")
            for name in value_columns
        }
    )
    prepared = entity.prepare(fixed.withColumn("_row", F.struct(*quarantined.columns)))
    outcome = (
        F.when(F.isnull("_fix"), "no_fix")
        .when(entity.rules.accepts(), "recovered")
        .otherwise("still_rejected")
    )
    return prepared.select(
        "_row.*",
        outcome.alias("outcome"),
        entity.rules.reason().alias("rejection_reason"),
    )

"""Skew-resistant joins that stay parallel when one join key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cupel.functions.columns import named, make_unique_name
from cupel.operators.frames import union_all
from cupel.operators.windows import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    running_frame,
    with_running_aggregates,
)
from cupel.session import get_broadcast_bytes, get_max_rows_per_slice
from cupel.sources.scratch import MaterializedResult, store

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/100,000 of the facts and is joined unsalted.
_MAX_HOT_KEYS = 100_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key; ``how`` is left, inner, left_semi or left_anti.

    The lookup is materialized to measure its size. A small lookup is broadcast to avoid shuffling the facts;
    otherwise hot keys are salted. Spark's skew join optimization is not reliable here because it skips joins where
    one side comes directly from an aggregation on the join key, as most lookups do.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    materialized = lookup if isinstance(lookup, MaterializedResult) else store(lookup)
    if materialized.size <= get_broadcast_bytes(facts.sparkSession):
        return facts.join(F.broadcast(materialized.frame), list(keys), how)
    return _salted_join(facts, materialized.frame, keys, how)


def aggregate_join(
    facts: DataFrame, aggregated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join facts to a lookup that has just been aggregated by ``keys``.

    If the facts have no hot keys, the join reuses the aggregation's partitioning, so the lookup is neither
    materialized nor reshuffled. Spark then broadcasts it only if its measured size is small enough.
    """
    if _find_hot_keys(facts, keys).isEmpty():
        return facts.join(aggregated, list(keys), "left")
    return lookup_join(facts, aggregated, keys)


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Add to each fact the maximum ``value_column`` of its key's events at or before its ``time_column``, or null.

    Facts and events are unioned into one sorted timeline and the value is computed as a running maximum, which
    avoids joining each fact to every event for its key. To control which event is selected, make ``value_column`` a
    struct whose leading fields define the ordering.
    """
    deduped_events = (
        events.dropna(subset=[*keys, time_column])
        .groupBy(*keys, time_column)
        .agg(F.max(value_column).alias(value_column))
    )
    # Events sort before facts with the same time. Partition IDs break ties between facts so large groups can be split.
    timeline = union_all(
        [
            facts.withColumn("_turn", F.spark_partition_id()),
            deduped_events.withColumn("_turn", F.lit(-1)),
        ]
    )
    with_running_max = with_running_aggregates(
        timeline,
        keys,
        [time_column, "_turn"],
        lambda window: {value_column: F.max(value_column).over(running_frame(window))},
        carry={value_column: F.max},
    )
    return with_running_max.filter(F.col("_turn") >= 0).drop("_turn")


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the facts for keys that exceed the per-task row limit, returning their hashes and salt bucket counts."""
    rows_per_slice = get_max_rows_per_slice(facts.sparkSession)
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return (
        facts.sample(samples_per_slice / rows_per_slice, seed=0)
        .groupBy(_key_hash(facts, keys).alias("_key_hash"))
        .agg(
            F.least(F.ceil(F.count("*") / samples_per_slice), F.lit(MAX_SLICES))
            .cast("int")
            .alias("_ways")
        )
        .filter(F.col("_ways") > 1)
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join by distributing each hot key's facts across salt buckets and replicating its lookup rows to each bucket."""
    key_hash = _key_hash(facts, keys)
    hot_keys = store(
        _find_hot_keys(facts, keys).orderBy(F.desc("_ways")).limit(_MAX_HOT_KEYS)
    )
    # Without the merge hints, Spark might still broadcast the lookup based on its compressed size.
    if not hot_keys.rows:
        return facts.join(lookup.hint("merge"), list(keys), how)

    hash_column, buckets_column, salt_column = (
        make_unique_name(name, facts.columns + lookup.columns)
        for name in ("_key_hash", "_ways", "_salt")
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn(hash_column, key_hash).join(
            F.broadcast(hot_keys.frame.toDF(hash_column, buckets_column)),
            hash_column,
            "left",
        )
        return joined.withColumn(
            buckets_column, F.coalesce(buckets_column, F.lit(1))
        ).drop(hash_column)

    # Hash the column values to spread distinct rows and the partition ID to spread exact duplicates.
    # Unlike a random salt, this is stable across task retries.
    salt_inputs = (
        named(field.name)
        for field in facts.schema
        if isinstance(field.dataType, (NumericType, StringType))
    )
    salt = F.when(
        F.col(buckets_column) > 1,
        F.pmod(F.hash(F.spark_partition_id(), *salt_inputs), buckets_column),
    ).otherwise(0)
    salted_facts = (
        with_bucket_count(facts).withColumn(salt_column, salt).drop(buckets_column)
    )
    replicated_lookup = (
        with_bucket_count(lookup)
        .withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), F.col(buckets_column) - 1))
        )
        .drop(buckets_column)
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, salt_column], how
    ).drop(salt_column)

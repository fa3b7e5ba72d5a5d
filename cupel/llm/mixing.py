"""Mixing sources to target weights by Poisson replication. Only built-in functions are used.

A source's repetition rate is its target size over its present size. Every document is repeated a Poisson-distributed
number of times with that mean, so thinning and repeating are one step that needs no ranking within a source. Rows that
repeat both an id and a text are numbered first, so that each draws for itself. All other texts are shuffled only once,
at the end, by random keys that no large source or group of copies can skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import named, make_unique_name
from cupel.llm.corpus import (
    estimate_num_partitions,
    deterministic_uniform,
    text_or_empty,
)
from cupel.llm.spans import let
from cupel.operators.frames import with_pushdown_barrier, union_all
from cupel.operators.joins import lookup_join
from cupel.operators.windows import with_row_numbers
from cupel.sources.scratch import materialize, store

# A Poisson variable is further than this many standard deviations, plus as many units, from its mean less than
# once in 10^15 draws, which is below the resolution of the uniform numbers.
_MAX_STDDEVS = 8


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    default_weight: float = 0.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Per ``source``: its ``size``, its ``target_share`` of the mix, and the ``rate`` of repetition that gives it.

    Sizes are bytes of text plus one per document, so that empty documents count too. Weights are relative; a source
    that ``weights`` does not name has ``default_weight``, and null is a source like any other. Weights of sources
    without documents are left out. The mix is ``epochs`` times as large as the corpus, or empty if all weights are 0.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), default_weight, epochs)
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    listed = (
        F.lit(value)
        for source, weight in weights.items()
        if source is not None
        for value in (source, weight)
    )
    weight = F.when(F.isnull("source"), F.lit(weights.get(None))).otherwise(
        F.try_element_at(
            F.create_map(*listed).cast("map<string, double>"), F.col("source")
        )
    )
    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    )
    sources = materialize(
        sizes.withColumn("weight", F.coalesce(weight, F.lit(float(default_weight))))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    default_weight: float = 0.0,
    epochs: float = 1.0,
    seed: int = 0,
    partition_bytes: int = 32 * 1024 * 1024,
    copies_per_task: int = 64,
    with_details: bool = False,
) -> DataFrame:
    """The documents, each repeated for its ``source`` as in :func:`repetition_rates`, in one random order.

    ``with_details`` adds the number of the ``copy``, from 0, and the source's ``rate`` and ``target_share``. Counts and
    order depend on the seed and the rows, not on their partitioning. Every row draws its own count, even if it is
    repeated or has no id. Where a rate exceeds ``copies_per_task``, a document's copies are made by several tasks.
    """
    details = {
        name: make_unique_name(f"_{name}", docs.columns)
        for name in ("copy", "rate", "target_share")
    }
    helpers = [
        make_unique_name(name, docs.columns)
        for name in ("_source", "_cumulative", "_count", "_first", "_repeat")
    ]
    (copy, rate, share), (key, cumulative, count, first, repeat) = (
        details.values(),
        helpers,
    )
    place = make_unique_name("_place", docs.columns)
    rates = compute_sampling_rates(
        docs, weights, default_weight=default_weight, epochs=epochs
    ).filter("rate > 0")
    mix_size, top_rate = rates.agg(
        F.sum(F.col("size") * F.col("rate")), F.max("rate")
    ).first()
    partitions = estimate_num_partitions(
        docs.sparkSession, mix_size or 0, partition_bytes
    )

    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    tables = rates.select(
        source_key, "rate", "target_share", _cumulative(F.col("rate"))
    )
    keyed = _with_duplicate_index(docs, repeat).withColumn(key, source_key)
    planned = lookup_join(
        keyed, tables.toDF(key, rate, share, cumulative), [key], "inner"
    )
    seeds = (F.lit(seed), "doc_id", text_or_empty(), repeat)
    draw = deterministic_uniform(*seeds)
    inverted = _min_count(F.col(rate)) + let(
        draw, lambda drawn: F.size(F.filter(cumulative, lambda p: p <= drawn))
    )
    counted = with_pushdown_barrier(planned, {count: inverted}).filter(F.col(count) > 0)

    lots = counted.withColumn(
        first, F.explode(F.sequence(F.lit(0), F.col(count) - 1, F.lit(copies_per_task)))
    )
    if (top_rate or 0) > copies_per_task:
        lots = lots.repartition(partitions, F.xxhash64(*seeds, first))
    last = F.least(F.col(first) + copies_per_task, F.col(count)) - 1
    copies = lots.withColumn(copy, F.explode(F.sequence(first, last)))
    placed = copies.withColumn(place, deterministic_uniform(*seeds, copy)).drop(
        *helpers
    )
    # The places are uniform, so their ranges are known without the sampling pass that a global sort would make.
    dealt = placed.repartitionById(
        partitions, (F.col(place) * partitions).cast("int")
    ).sortWithinPartitions(place)
    added = {name: F.col(helper) for name, helper in details.items() if with_details}
    return dealt.withColumns(added).drop(place, *details.values())


def _with_duplicate_index(docs: DataFrame, name: str) -> DataFrame:
    """Add ``name``, which tells apart the rows that agree in id and text: null for the first, then "2", "3" and so on.

    Only hashes are counted to find them, and a large group is numbered by several tasks.
    """
    identity = F.xxhash64("doc_id", text_or_empty()).alias("identity")
    repeated = store(docs.groupBy(identity).count().filter("count > 1").drop("count"))
    if not repeated.rows:
        return docs.withColumn(name, F.lit(None).cast("string"))
    rows = docs.select(identity, F.struct(*map(named, docs.columns)).alias("row"))
    single, several = (
        lookup_join(rows, repeated, ["identity"], how)
        for how in ("left_anti", "left_semi")
    )
    # The turn decides only between rows that are equal in all their values.
    order = {
        "values": F.xxhash64(F.to_json("row")),
        "turn": F.monotonically_increasing_id(),
    }
    numbered = with_row_numbers(
        several.withColumns(order), ["identity"], list(order)
    ).select("row", "place")
    return union_all([single, numbered]).select(
        "row.*", F.nullif("place", F.lit(1)).cast("string").alias(name)
    )


def _count_margin(rate: Column) -> Column:
    return _MAX_STDDEVS * (F.sqrt(rate) + 1)


def _min_count(rate: Column) -> Column:
    return F.greatest(F.lit(0), F.floor(rate - _count_margin(rate)))


def _cumulative(rate: Column) -> Column:
    """The Poisson distribution function at each count from the least that can be drawn."""

    def step(so_far: Column, count: Column) -> Column:
        mass = so_far["mass"] * rate / count
        sums = F.array_append(so_far["sums"], F.element_at(so_far["sums"], -1) + mass)
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    def normalised(so_far: Column) -> Column:
        return F.transform(
            so_far["sums"], lambda sum_: sum_ / F.element_at(so_far["sums"], -1)
        )

    # Masses are relative to that of the least count, because exp(-rate) underflows for large rates.
    start = F.struct(
        F.lit(1.0).alias("mass"),
        F.array(F.lit(1.0)).cast("array<double>").alias("sums"),
    )
    return F.aggregate(
        F.sequence(_min_count(rate) + 1, F.ceil(rate + _count_margin(rate))),
        start,
        step,
        normalised,
    )

"""Window functions that stay parallel when the partition keys are skewed.

A standard window sorts all rows of a key in one task. This module samples range boundaries to split each hot key into
slices, then partitions the window by key and slice. Each slice is padded with a few context rows from the other
slices: either their nearest rows or their aggregates. Context rows are dropped afterwards, so the result matches a
standard window exactly, regardless of the sample. If there are no hot keys, a standard window is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.operators.frames import with_pushdown_barrier, union_all
from cupel.session import get_max_rows_per_slice
from cupel.sources.scratch import materialize, store

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 32

_SLICE = "_slice"
_SIDE = "_side"
_KEY_HASH = "_key_hash"
_BEFORE, _OWN, _AFTER = -1, 0, 1


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: WindowColumns,
    *,
    before: int = 0,
    after: int = 0,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add window columns, such as ``lag``, that read at most ``before`` preceding and ``after`` following rows.

    ``order_by`` is ascending and must be unique within a key. ``df`` is materialized first unless ``sample_from`` is
    given. That DataFrame should be cheap to scan and have roughly the same keys and sort values, such as the source
    table of ``df``.
    """

    def build_context_rows(skewed_df: DataFrame) -> list[DataFrame]:
        overlaps = {_BEFORE: before, _AFTER: after}
        return [
            _replicate_boundary_rows(skewed_df, keys, order_by, side, overlap)
            for side, overlap in overlaps.items()
            if overlap
        ]

    return _apply_sliced_window(
        df, keys, order_by, build_columns, build_context_rows, sample_from
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: WindowColumns,
    *,
    carry: Mapping[str, Callable[[str], Column]],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over :func:`running_frame`, :func:`preceding_frame` or :func:`unbounded_frame`.

    ``carry`` maps each aggregated column to its aggregate function, which must be ``sum``, ``min`` or ``max``.
    See :func:`with_bounded_window` for ``sample_from``.
    """

    def build_context_rows(skewed_df: DataFrame) -> list[DataFrame]:
        slice_aggs_df = skewed_df.groupBy(*keys, _SLICE).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in carry.items())
        )

        def aggregate_other_slices(side: int, sort_order: Column) -> Column:
            window = preceding_frame(Window.partitionBy(*keys).orderBy(sort_order))
            aggregates = (
                agg_fn(name).over(window).alias(name) for name, agg_fn in carry.items()
            )
            return F.struct(F.lit(side).alias(_SIDE), *aggregates)

        context_rows = F.array(
            aggregate_other_slices(_BEFORE, F.asc(_SLICE)),
            aggregate_other_slices(_AFTER, F.desc(_SLICE)),
        )
        return [
            slice_aggs_df.withColumn("_outside", context_rows).select(
                *keys, _SLICE, F.inline("_outside")
            )
        ]

    return _apply_sliced_window(
        df, keys, order_by, build_columns, build_context_rows, sample_from
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number within each key as ``place`` and the key's row count as ``places``."""

    def build_row_numbers(window: WindowSpec) -> dict[str, Column]:
        return {
            "place": F.sum("_one").over(running_frame(window)),
            "places": F.sum("_one").over(unbounded_frame(window)),
        }

    with_ones_df = df.withColumn("_one", F.lit(1).cast("bigint"))
    return with_running_aggregates(
        with_ones_df, keys, order_by, build_row_numbers, carry={"_one": F.sum}
    ).drop("_one")


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: WindowColumns,
    build_context_rows: Callable[[DataFrame], list[DataFrame]],
    sample_from: DataFrame | None,
) -> DataFrame:
    if sample_from is None:
        observation = Observation()
        df = sample_from = materialize(
            df.observe(observation, F.count("*").alias("rows"))
        )
        row_count = observation.get["rows"]
    else:
        row_count = sample_from.count()
    rows_per_slice = max(
        get_max_rows_per_slice(df.sparkSession), math.ceil(row_count / MAX_SLICES)
    )
    boundaries_df = (
        _sample_slice_boundaries(sample_from, keys, order_by, rows_per_slice)
        if row_count > rows_per_slice
        else None
    )
    if boundaries_df is None:
        return df.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_by))
        )

    # The boundaries are safe to broadcast: there are at most MAX_SLICES of them.
    joined_df = with_pushdown_barrier(df, {_KEY_HASH: _key_hash(keys)}).join(
        F.broadcast(boundaries_df), _KEY_HASH, "left"
    )
    max_boundaries = 2 * row_count // rows_per_slice
    sliced_df = _with_slice_ids(joined_df, order_by, max_boundaries).withColumn(
        _SIDE, F.lit(_OWN)
    )
    padded_df = union_all(
        [
            sliced_df,
            *build_context_rows(
                _with_slice_ids(
                    joined_df.filter("_cuts IS NOT NULL"), order_by, max_boundaries
                )
            ),
        ]
    )
    window = Window.partitionBy(*keys, _SLICE).orderBy(_SIDE, *order_by)
    return (
        padded_df.withColumns(build_columns(window))
        .filter(F.col(_SIDE) == _OWN)
        .drop(_SLICE, _SIDE)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys into a null-safe join key for boundary lookup. A collision only slices a small key needlessly."""
    return F.xxhash64(*keys, F.lit(0))


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame | None:
    """Return the sorted slice boundaries of each hot key, or None if there are no hot keys.

    The sample has about ``SAMPLES_PER_SLICE`` rows for each of at most ``MAX_SLICES`` slices. The result is
    materialized so that task retries use exactly the same boundaries.
    """
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.sample(samples_per_slice / rows_per_slice, seed=0).select(
        _key_hash(keys).alias(_KEY_HASH), F.struct(*order_by).alias("point")
    )
    position = F.row_number().over(Window.partitionBy(_KEY_HASH).orderBy("point")) - 1
    slice_starts_df = (
        sample_df.withColumn(_SLICE, F.floor(position / samples_per_slice))
        .filter(F.col(_SLICE) > 0)
        .groupBy(_KEY_HASH, _SLICE)
        .agg(F.min("point").alias("point"))
        .limit(MAX_SLICES)
    )
    boundaries = store(
        slice_starts_df.groupBy(_KEY_HASH).agg(
            F.sort_array(F.collect_set("point")).alias("_cuts")
        )
    )
    return boundaries.frame if boundaries.rows else None


def _with_slice_ids(
    df: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Assign slice IDs to hot-key rows by binary search over the boundaries in ``_cuts``. Other rows get null."""
    search_df = df.withColumns(
        {"_point": F.struct(*order_by), "_passed": F.when(F.isnotnull("_cuts"), 0)}
    )
    for power in reversed(range(max_boundaries.bit_length())):
        candidate = f"_passed + {2**power}"
        search_df = search_df.withColumn(
            "_passed",
            F.expr(f"if(get(_cuts, {candidate} - 1) <= _point, {candidate}, _passed)"),
        )
    return with_pushdown_barrier(search_df, {_SLICE: F.col("_passed")}).drop(
        _KEY_HASH, "_cuts", "_point", "_passed"
    )


def _replicate_boundary_rows(
    skewed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    side: int,
    overlap: int,
) -> DataFrame:
    """Return copies of the ``overlap`` rows adjacent to each slice on the given side, assigned to that slice."""
    forward_sort, reverse_sort = (F.asc, F.desc) if side == _BEFORE else (F.desc, F.asc)
    edge_rank = F.row_number().over(
        Window.partitionBy(*keys, _SLICE).orderBy(*map(reverse_sort, order_by))
    )
    edge_rows_df = (
        skewed_df.withColumn("_from_edge", edge_rank)
        .filter(F.col("_from_edge") <= overlap)
        .drop("_from_edge")
    )
    # A slice can be shorter than the overlap, so an edge row may be needed by several slices.
    overlap_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(forward_sort, order_by))
        .rowsBetween(1, overlap)
    )
    return (
        edge_rows_df.withColumn(
            "_needed_by",
            F.array_remove(F.collect_set(_SLICE).over(overlap_window), F.col(_SLICE)),
        )
        .withColumns({_SLICE: F.explode("_needed_by"), _SIDE: F.lit(side)})
        .drop("_needed_by")
    )

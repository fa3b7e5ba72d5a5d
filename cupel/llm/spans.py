"""Column expressions that find, format and redact text spans. Only built-in functions are used.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code points, and the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so long prefix sums are computed in segments of this size.
_SEGMENT_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lengths_to_offsets(lengths: Column) -> Column:
    """Convert a non-empty array of lengths to start offsets (an exclusive prefix sum)."""

    def prefix_sums(values: Column, initial: Column) -> Column:
        sums = F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
        )
        return F.slice(sums, 1, F.size(values))

    def segments_to_offsets(segments: Column) -> Column:
        totals = F.transform(
            segments,
            lambda segment: F.aggregate(
                segment, F.lit(0), lambda acc, value: acc + value
            ),
        )
        return F.flatten(
            F.zip_with(
                segments,
                let(totals, lambda values: prefix_sums(values, F.lit(0))),
                prefix_sums,
            )
        )

    def split_into_segments(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SEGMENT_SIZE))
        return F.transform(starts, lambda start: F.slice(values, start, _SEGMENT_SIZE))

    return let(let(lengths, split_into_segments), segments_to_offsets)


def matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost, non-overlapping match. Matches must be non-empty."""

    def with_offsets(values: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(F.concat_ws("", gap, value)),
        )
        return F.zip_with(
            values,
            F.slice(lengths_to_offsets(lengths), 2, F.size(values)),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    extracted = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        extracted,
        lambda values: F.when(F.size(values) > 0, with_offsets(values)).otherwise(
            F.array()
        ),
    )


def as_spans(found: Column, kind: str) -> Column:
    """Convert regex matches to spans of the given kind."""
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def filter_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def merge_spans(spans: Column | str) -> Column:
    """Merge overlapping or adjacent spans into sorted intervals of ``start`` and ``end``.

    Starts and ends are sorted independently; there is a gap wherever a start is greater than the previous end.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_bounds(field: str) -> Column:
        return F.sort_array(F.transform(spans, lambda span: span[field])).alias(
            f"{field}s"
        )

    return let(F.struct(sort_bounds("start"), sort_bounds("end")), merge_intervals)


def map_span_gaps(
    spans: Column | str, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, end)`` to the gaps before, between and after the spans in a sequence of ``size`` elements."""

    def map_gaps(merged: Column) -> Column:
        return F.zip_with(
            F.array_prepend(merged["end"], 0),
            F.array_append(merged["start"], size),
            func,
        )

    return let(merge_spans(spans), map_gaps)


def redact_spans(
    text: Column, spans: Column | str, replacement: str = "[REDACTED]"
) -> Column:
    """Replace each merged span in the text with ``replacement``. A null text stays null."""
    unredacted = map_span_gaps(
        spans,
        F.length(text),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    return F.when(F.size(spans) > 0, F.array_join(unredacted, replacement)).otherwise(
        text
    )

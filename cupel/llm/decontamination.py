"""Finding benchmark passages in training documents. Only built-in functions are used.

The hashes of the benchmark's word windows are broadcast, and every window of every document is probed where it is
read. Only hits go further: they are compared word for word with the benchmark, then gathered per text.

Words are runs of ASCII letters, digits and non-ASCII characters, and A-Z count as a-z. A benchmark item gives all its
runs of ``window`` words; a shorter item is one window, and an item without words gives none.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import make_unique_name
from cupel.llm.corpus import text_key, text_or_empty, join_findings
from cupel.llm.spans import let, merge_spans, map_span_gaps
from cupel.operators.frames import with_pushdown_barrier
from cupel.operators.joins import lookup_join
from cupel.session import get_broadcast_bytes
from cupel.sources.scratch import BYTES_PER_VALUE, MaterializedResult, store

# Listed one by one: Java looks single characters up in a table, but tries ranges in turn, which is many times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a benchmark window), their ``hit_spans``, and the ``items`` hit.

    ``benchmark`` has ``item_id`` and ``text``. Spans count words from 0, and their end is exclusive. Items are distinct
    ids as sorted strings; an item with a null id causes hits but is not listed. An empty benchmark hits nothing.
    """
    name = make_unique_name("_hits", docs.columns)
    spans = F.coalesce(F.col(name)["spans"], F.array())
    columns = {
        "n_words": F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint"),
        "n_hit": F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda sum_, span: sum_ + span["end"] - span["start"],
        ),
        "hit_spans": spans,
        "items": F.coalesce(F.col(name)["items"], F.array()),
    }
    return (
        join_findings(docs, _find_benchmark_matches(docs, benchmark, window), name)
        .withColumns(columns)
        .drop(name)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    name = make_unique_name("_hits", docs.columns)
    return (
        join_findings(docs, _find_benchmark_matches(docs, benchmark, window), name)
        .filter(F.isnull(name))
        .drop(name)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """All documents, without the hit words and the separators after each. Other texts, null too, are unchanged."""
    name = make_unique_name("_hits", docs.columns)

    def remaining(pieces: Column) -> Column:
        spans = F.col(name)["spans"]
        parts = map_span_gaps(
            spans,
            F.size(pieces),
            lambda start, end: F.slice(pieces, start + 1, end - start),
        )
        return F.array_join(F.flatten(parts), "")

    lead = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    rest = let(
        F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0), remaining
    )
    text = F.when(F.isnull(name), F.col("text")).otherwise(F.concat(lead, rest))
    return (
        join_findings(docs, _find_benchmark_matches(docs, benchmark, window), name)
        .withColumn("text", text)
        .drop(name)
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """The ``spans`` and ``items`` of each ``text_key`` that has a hit."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = with_pushdown_barrier(
        benchmark.select("item_id", "text"), {"words": _extract_words()}
    ).filter(F.size("words") > 0)
    tested = _explode_ngrams(
        items.withColumn("length", F.least(F.size("words"), F.lit(window))), window
    )
    known = store(
        tested.select("hash", "passage", F.col("item_id").cast("string")).distinct()
    )
    # There are at most ``window`` different lengths.
    lengths = known.frame.agg(F.collect_set(F.size(F.split("passage", " ")))).first()[0]

    texts = with_pushdown_barrier(
        docs.select("text"), {"text_key": text_key(), "words": _extract_words()}
    )
    sized = texts.withColumn(
        "length", F.explode(F.lit(sorted(lengths)).cast("array<int>"))
    )
    scanned = _explode_ngrams(sized, window).select(
        "text_key", "start", "length", "hash", "passage"
    )
    hits = lookup_join(
        _prefilter_ngrams(scanned, known), known, ["hash", "passage"], "inner"
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    gathered = hits.groupBy("text_key").agg(
        F.collect_set(span).alias("spans"), F.collect_set("item_id").alias("items")
    )
    return gathered.select(
        "text_key",
        merge_spans("spans").alias("spans"),
        F.sort_array("items").alias("items"),
    )


def _extract_words() -> Column:
    text = text_or_empty()
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(folded, F.lit(_WORD), 0)


def _explode_ngrams(df: DataFrame, longest: int) -> DataFrame:
    """A row for each run of ``length`` ``words``, with its ``start``, ``hash`` and ``passage``.

    The hash is taken from the words in place; generated code builds the passage only for rows that pass the probe.
    """
    last = F.size("words") - F.col("length")
    words = (
        F.when(F.col("length") > i, F.get("words", F.col("start") + i))
        for i in range(longest)
    )
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    starts = df.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    return starts.withColumns(
        {"hash": F.xxhash64(*words), "passage": F.coalesce(passage, F.lit(""))}
    )


def _prefilter_ngrams(scanned: DataFrame, known: MaterializedResult) -> DataFrame:
    """The windows whose hash may be a benchmark's, found without a shuffle.

    A hash set beyond the broadcast limit is folded into a Bloom filter that fills the limit, with three bits per hash.
    It lets some other windows through, which the comparison of the words then removes.
    """
    slots = max(1, get_broadcast_bytes(scanned.sparkSession) // (2 * BYTES_PER_VALUE))
    if known.rows <= slots:
        return scanned.join(
            F.broadcast(known.frame.select("hash")), "hash", "left_semi"
        )
    slot = F.pmod("hash", F.lit(slots)).alias("slot")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom = known.frame.groupBy(slot).agg(F.bit_or(mask).alias("bits"))
    probed = scanned.select("*", slot).join(F.broadcast(bloom), "slot")
    return probed.filter(F.col("bits").bitwiseAND(mask) == mask).drop("slot", "bits")

"""Detect personal data (PII) by bootstrapping from the contexts of known identifiers (Agichtein and Gravano, 2000).

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around each
candidate identifier yield context patterns such as ``call me on <number>``, and patterns and distinct identifiers form
a bipartite graph. Each pass scores the patterns by the identifiers known so far, and the identifiers by their best
pattern. For example, a national phone number is detected because international ones appear in the same context, and
its other contexts can match more in the next pass. The passes join only hashes and patterns; texts are parsed once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import make_unique_name
from cupel.llm.batches import apply_text_udf
from cupel.llm.corpus import text_key, join_findings
from cupel.llm.mentions import hash_identifier, mentions
from cupel.llm.spans import redact_spans
from cupel.operators.frames import create_small_df
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import MaterializedResult, materialize, store

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "context")

_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, instance: bigint, patterns: array<string>>>"
_MENTION_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "instance": pa.int64(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ExtractionResult:
    """The result of running :func:`extract_personal_data` on a corpus.

    ``patterns`` holds each trusted ``pattern`` with its ``entity`` and ``confidence``. ``findings`` holds the ``spans``
    for each ``text_key`` with at least one span.
    """

    patterns: DataFrame
    findings: DataFrame

    def annotate(self, docs: DataFrame, output_col: str = "personal_data") -> DataFrame:
        """Add each corpus document's spans, sorted by start and then in ``KINDS`` order. Null texts have no spans.

        Each span also has its predicted ``entity`` and a ``confidence``, which is 1 for well-formed identifiers.
        """
        spans = F.coalesce(F.col(output_col)["spans"], F.array())
        return join_findings(docs, self.findings, output_col).withColumn(
            output_col, spans
        )

    def redact(self, docs: DataFrame, replacement: str = "[PERSONAL]") -> DataFrame:
        """Replace the detected spans in the corpus documents with ``replacement``."""
        spans_col = make_unique_name("_spans", docs.columns)
        return (
            self.annotate(docs, spans_col)
            .withColumn("text", redact_spans(F.col("text"), spans_col, replacement))
            .drop(spans_col)
        )


def extract_personal_data(
    docs: DataFrame,
    seeds: Mapping[str, str] | None = None,
    *,
    passes: int = 3,
    min_confidence: float = 0.7,
    unknown_weight: float = 0.25,
    smoothing: float = 2.0,
) -> ExtractionResult:
    """Bootstrap over all documents. ``seeds`` maps additional known identifiers to their entity, such as ``passport``.

    A pattern's confidence for an entity is the total confidence of its identifiers of that entity, divided by the sum
    of its known identifier count, ``unknown_weight`` per unknown identifier, and ``smoothing``. Identifiers are counted
    once, so duplicate texts add no evidence. An identifier matched by a trusted pattern is flagged wherever it occurs.
    ``passes`` limits the number of hops from the seeds; more passes increase both recall and semantic drift.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    spark = docs.sparkSession

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mentions, texts.to_pylist()),
            pa.list_(_MENTION_ARROW_TYPE),
            size=len(texts),
        )

    parsed = docs.filter(F.col("text").rlike("[0-9@]")).select(
        text_key(), apply_text_udf(spark, parse_batch, _MENTIONS_SCHEMA)
    )
    all_mentions = materialize(
        parsed.toDF("text_key", "all")
        .select("text_key", F.inline_outer("all"))
        .dropna(subset="start")
    )
    edges = materialize(
        all_mentions.select(
            "instance", F.explode("patterns").alias("pattern")
        ).distinct()
    )

    user_seeds = [
        {"instance": hash_identifier(value), "entity": entity}
        for value, entity in (seeds or {}).items()
    ]
    seed_instances = all_mentions.dropna(subset="kind").select(
        "instance", F.col("kind").alias("entity")
    )
    seed_instances = seed_instances.union(
        create_small_df(spark, user_seeds, "instance bigint, entity string")
    )
    known = _select_most_confident(seed_instances.withColumn("confidence", F.lit(1.0)))
    for _ in range(passes):
        scored_patterns = _score_patterns(edges, known, unknown_weight, smoothing)
        trusted_patterns = store(
            scored_patterns.filter(F.col("confidence") >= min_confidence)
        )
        if not trusted_patterns.rows:
            break
        candidates = lookup_join(edges, trusted_patterns, ["pattern"], "inner").drop(
            "pattern"
        )
        prev_count = known.rows
        known = _select_most_confident(known.frame.unionByName(candidates))
        if known.rows == prev_count:
            break

    kind = F.coalesce("kind", F.lit("context"))
    span = F.struct(
        "start",
        F.array_position(F.lit(list(KINDS)), kind).alias("rank"),
        "end",
        kind.alias("kind"),
        F.coalesce("kind", "entity").alias("entity"),
        "confidence",
    )
    spans = F.transform(
        F.sort_array(F.collect_set(span)),
        lambda ranked_span: ranked_span.dropFields("rank"),
    )
    findings = (
        lookup_join(all_mentions, known, ["instance"], "inner")
        .groupBy("text_key")
        .agg(spans.alias("spans"))
    )
    return ExtractionResult(trusted_patterns.frame, findings)


def _score_patterns(
    edges: DataFrame, known: MaterializedResult, unknown_weight: float, smoothing: float
) -> DataFrame:
    # Decimal sums are order-independent, which keeps comparisons at the threshold deterministic.
    per_entity = (
        lookup_join(edges, known, ["instance"])
        .groupBy("pattern", "entity")
        .agg(
            F.sum(F.col("confidence").cast("decimal(10, 9)")).alias("support"),
            F.count("*").alias("instances"),
        )
    )
    per_pattern = per_entity.groupBy("pattern").agg(
        F.max(F.struct("support", "entity")).alias("best"),
        F.sum("instances").alias("instances"),
        F.sum(F.when(F.isnull("entity"), F.col("instances")).otherwise(0)).alias(
            "unknown"
        ),
    )
    denominator = (
        F.col("instances") - (1 - unknown_weight) * F.col("unknown") + smoothing
    )
    return per_pattern.select(
        "pattern",
        "best.entity",
        F.try_divide("best.support", denominator).alias("confidence"),
    )


def _select_most_confident(candidates: DataFrame) -> MaterializedResult:
    best = candidates.groupBy("instance").agg(
        F.max(F.struct("confidence", "entity")).alias("best")
    )
    return store(best.select("instance", "best.entity", "best.confidence"))

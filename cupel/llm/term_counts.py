"""Sparse term count vectors, corpus-wide IDF, and bounded sampling of training examples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import (
    to_list_array,
    counts_to_segment_ids,
    apply_text_udf,
    prepare_workers,
    iter_batch_chunks,
)
from cupel.llm.corpus import deterministic_uniform, valid_utf8_text
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize, store


@dataclass(frozen=True)
class TermCounts:
    """Each text's sorted, distinct ``terms`` and their ``counts``, concatenated; ``sizes`` gives entries per text."""

    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    SCHEMA = "struct<terms: array<int>, counts: array<float>>"

    @classmethod
    def of_occurrences(
        cls, text_ids: np.ndarray, terms: np.ndarray, text_count: int
    ) -> TermCounts:
        """Count occurrences of each (text index, term id) pair. Negative term ids are ignored."""
        in_vocab = terms >= 0
        pairs, counts = np.unique(
            (text_ids[in_vocab] << 32) | terms[in_vocab], return_counts=True
        )
        return cls(
            np.bincount(pairs >> 32, minlength=text_count),
            pairs & 0xFFFFFFFF,
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> TermCounts:
        """Build term counts from the output of :meth:`to_arrow`."""
        terms, counts = vectors.flatten()
        return cls(
            terms.value_lengths().to_numpy(),
            terms.flatten().to_numpy(),
            counts.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow array with one ``SCHEMA`` struct per text."""
        fields = [
            to_list_array(self.terms.astype(np.int32), self.sizes),
            to_list_array(self.counts.astype(np.float32), self.sizes),
        ]
        return pa.StructArray.from_arrays(fields, ["terms", "counts"])

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return the TF-IDF weight of each entry, L2-normalized per text."""
        weights = self.counts * idf[self.terms]
        norms = np.sqrt(
            np.bincount(
                counts_to_segment_ids(self.sizes), weights * weights, len(self.sizes)
            )
        )
        return weights / np.repeat(norms, self.sizes)


TermCounter = Callable[[pa.Array], TermCounts]


def compute_idf(
    docs: DataFrame, count_terms: TermCounter, vocab_size: int
) -> np.ndarray:
    """Compute the smoothed corpus IDF of term ids below ``vocab_size``. Each task emits one partial count per term."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in iter_batch_chunks(batches):
            doc_counts[:-1] += np.bincount(
                count_terms(chunk["text"]).terms, minlength=vocab_size
            )
            doc_counts[-1] += len(chunk)
        seen_terms = np.flatnonzero(doc_counts)
        yield pa.record_batch({"term": seen_terms, "documents": doc_counts[seen_terms]})

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_doc_frequencies, "term bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(vocab_size + 1)
    frequencies[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def sample_training_examples(
    labelled: DataFrame, count_terms: TermCounter, max_examples: int, max_entries: int
) -> pa.Table:
    """Sample deduplicated labelled texts and return their ``label``, ``doc_id`` and term ``vector`` in random order.

    The sample has at most ``max_examples`` rows and ``max_entries`` terms in total. It is stratified about equally by
    label; a rare label is included in full and its unused quota goes to the others. Selection and order are
    deterministic and depend only on the labels and texts.
    """
    texts = labelled.select("label", F.col("doc_id").cast("bigint"), valid_utf8_text())
    hashed = texts.withColumn("draw", F.xxhash64("text", "label"))
    hashes = materialize(hashed.select("label", "draw").distinct())
    with_counts = lookup_join(
        hashes, hashes.groupBy("label").count(), ["label"], "inner"
    )
    # Approximate random rank within the label. Rows ranked far beyond the sample size are dropped before the sort.
    rank = deterministic_uniform("draw") * F.col("count")
    sampled = store(
        with_counts.filter(rank < 2 * max_examples + 50)
        .orderBy(rank, "draw")
        .limit(max_examples)
        .select("draw")
    )
    vector = apply_text_udf(
        labelled.sparkSession,
        lambda texts: count_terms(texts).to_arrow(),
        TermCounts.SCHEMA,
    )
    grouped = lookup_join(hashed, sampled, ["draw"], "left_semi").groupBy(
        "draw", "label", "text"
    )
    examples = materialize(
        grouped.agg(F.min("doc_id").alias("doc_id"))
        .withColumn("vector", vector)
        .drop("text")
    )

    sizes = (
        examples.select("draw", F.size("vector.terms").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_entries
    ]
    within_limit = (
        examples.filter(F.col("draw") < int(over_limit[0]))
        if len(over_limit)
        else examples
    )
    return within_limit.toArrow().sort_by("draw").drop_columns("draw")

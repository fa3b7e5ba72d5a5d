"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Abuse is usually a few words in a text about something else, so a full vocabulary would match neighbours by topic. The
vocabulary is therefore restricted to *cues*: words and stems associated with the toxic label. The rest of a text is
represented by one extra term that grows with its log length, so that an isolated cue in a long text has little weight.
The examples are stored in a bounded index that is broadcast to the executors, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.batches import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    apply_text_udf,
    prepare_workers,
    split_words,
    iter_batch_chunks,
)
from cupel.llm.block_max import BlockMaxIndex
from cupel.llm.corpus import valid_utf8_text
from cupel.llm.term_counts import TermCounts, compute_idf, sample_training_examples
from cupel.operators.joins import lookup_join

THRESHOLD = 0.7

_NEIGHBOUR_SCHEMA = "struct<doc_id: bigint, toxic: boolean, cosine: double>"
_RESULT_SCHEMA = f"struct<score: double, cues: array<string>, neighbours: array<{_NEIGHBOUR_SCHEMA}>>"
_STEM_LENGTHS = (5, 7)
# Votes are weighted by 1 / (cosine distance + smoothing), so that one identical example cannot outvote all others.
_SMOOTHING = 0.05
# Keeps the log-odds of a unanimous vote finite.
_VOTE_MARGIN = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: the cues and their IDF, the indexed examples with ids and labels, and the calibration."""

    cues: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: pa.Array
    toxic: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the log-odds of the distance-weighted fraction of toxic neighbours. An empty set counts as clean."""
        weights = 1 / (1 - cosines + _SMOOTHING)
        toxic_rate = (
            weights[self.toxic[indices]].sum() / weights.sum() if len(indices) else 0.0
        )
        return math.log((toxic_rate + _VOTE_MARGIN) / (1 - toxic_rate + _VOTE_MARGIN))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score, matched cues and nearest neighbours of each text."""
        term_counts = _count_terms(self.cues, texts)
        weights = term_counts.tf_idf(self.idf)
        cache, results = {}, []
        for start, end in pairwise(counts_to_offsets(term_counts.sizes)):
            query = term_counts.terms[start:end], weights[start:end]
            key = query[0].tobytes(), query[1].tobytes()
            if key not in cache:
                nearest = self.index.nearest(*query, self.neighbours)
                cache[key] = (self.vote(*nearest), *nearest)
            results.append(cache[key])
        votes, indices, cosines = zip(*results, strict=True)

        flat_indices = np.concatenate(indices)
        neighbour_fields = [
            self.doc_ids.take(flat_indices),
            self.toxic[flat_indices],
            np.concatenate(cosines),
        ]
        fields = {
            "score": np.where(
                term_counts.sizes > 0,
                _sigmoid(self.slope * np.array(votes) + self.intercept),
                0.0,
            ),
            "cues": to_list_array(
                self.cues.take(term_counts.terms[term_counts.terms < len(self.cues)]),
                (term_counts.sizes - 1).clip(0),
            ),
            "neighbours": to_list_array(
                pa.StructArray.from_arrays(
                    neighbour_fields, ["doc_id", "toxic", "cosine"]
                ),
                list(map(len, indices)),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 10,
    max_examples: int = 20_000,
    max_postings: int = 1_000_000,
    max_cues: int = 20_000,
    min_llr: float = 15.0,
    min_lift: float = 3.0,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id``, ``toxic``). IDF is computed over all documents.

    A cue must occur in toxic texts at over ``min_lift`` times its rate in clean ones, with a log-likelihood ratio of at
    least ``min_llr`` (15 is p = 0.0001), measured over all labelled texts; the top ``max_cues`` are used.
    The index holds a sample of at most ``max_examples`` distinct labelled texts and ``max_postings`` entries.

    Null labels are ignored, and a document with several labels is toxic if any of them is true. Without toxic examples,
    all scores are low.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    label = F.max(F.col("toxic").cast("boolean")).alias("label")
    labelled = lookup_join(
        docs.select("doc_id", "text"), labels_by_doc.agg(label), ["doc_id"], "inner"
    )
    n_toxic, n_clean = labelled.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()

    cues = _select_cues(labelled, n_toxic, n_clean, min_llr, min_lift, max_cues)
    count_terms = partial(_count_terms, cues)
    idf = compute_idf(docs, count_terms, len(cues) + 1)
    examples = _sort_by_top_term(
        sample_training_examples(labelled, count_terms, max_examples, max_postings), idf
    )
    term_counts = TermCounts.from_arrow(examples["vector"].combine_chunks())
    index = BlockMaxIndex(
        term_counts.sizes, term_counts.terms, term_counts.tf_idf(idf), len(idf)
    )
    is_toxic = examples["label"].to_numpy().astype(bool)
    model = ToxicityModel(
        cues, idf, index, examples["doc_id"].combine_chunks(), is_toxic, neighbours
    )
    if is_toxic.all() or not is_toxic.any():
        return model

    # The minority class is overrepresented in the sample, so calibration weights examples by inverse sampling rate.
    weights = np.where(is_toxic, n_toxic / is_toxic.sum(), n_clean / (~is_toxic).sum())
    slope, intercept = _calibrate(
        _compute_leave_one_out_votes(docs.sparkSession, model, term_counts),
        is_toxic,
        weights,
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column with a ``score`` from 0 to 1 and the supporting ``cues`` and ``neighbours``.

    The result depends only on the text. A text without words has no neighbours and scores 0, regardless of the labels.
    """
    return docs.withColumn("toxicity", _build_toxicity_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity score is below ``threshold``."""
    return docs.filter(
        _build_toxicity_column(docs.sparkSession, model)["score"] < threshold
    )


def _build_toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark, lambda texts: broadcast_model.value.judge(texts), _RESULT_SCHEMA
    )


def _tokenize_and_stem(texts: pa.Array) -> tuple[TokenizedTexts, list[pa.Array]]:
    """Return the tokenized texts and each distinct word's forms: the word, then its stems (null if it is too short)."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(normalized, NOT_SPACE_OR_PUNCTUATION)
    lengths = pc.utf8_length(words.vocabulary)
    forms = [words.vocabulary]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return words, forms


def _count_terms(cues: pa.Array, texts: pa.Array) -> TermCounts:
    """Count the cues in each text. Texts with words get a final term holding their log-scaled word count."""
    words, forms = _tokenize_and_stem(texts)
    cue_ids = (
        pc.index_in(pa.concat_arrays(forms), cues)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
    )
    cue_positions = np.flatnonzero((cue_ids >= 0).any(axis=0)[words.ids])
    text_ids = np.searchsorted(np.cumsum(words.counts), cue_positions, side="right")
    non_empty = np.flatnonzero(words.counts)
    term_counts = TermCounts.of_occurrences(
        np.concatenate([np.tile(text_ids, len(forms)), non_empty]),
        np.concatenate(
            [
                cue_ids[:, words.ids[cue_positions]].ravel(),
                np.full(len(non_empty), len(cues)),
            ]
        ),
        len(texts),
    )
    term_counts.counts[term_counts.terms == len(cues)] = 1 + np.log(
        words.counts[non_empty]
    )
    return term_counts


def _select_cues(
    labelled: DataFrame,
    n_toxic: int,
    n_clean: int,
    min_llr: float,
    min_lift: float,
    max_cues: int,
) -> pa.Array:
    if not n_toxic or not n_clean:
        return pa.array([], pa.string())

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches, 8 * 1024 * 1024):
            words, forms = _tokenize_and_stem(chunk["text"])
            text_ids = counts_to_segment_ids(words.counts)
            labels = chunk["label"].to_numpy(zero_copy_only=False)
            for form in map(pc.dictionary_encode, forms):
                terms = form.indices.fill_null(-1).to_numpy()[words.ids]
                term_counts = TermCounts.of_occurrences(text_ids, terms, len(chunk))
                bins = 2 * term_counts.terms + np.repeat(labels, term_counts.sizes)
                clean, toxic = (
                    np.bincount(bins, minlength=2 * len(form.dictionary))
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {"term": form.dictionary, "toxic": toxic, "clean": clean}
                )

    def deviance(toxic: Column, clean: Column) -> Column:
        pooled_rate = (toxic + clean) / (n_toxic + n_clean)
        classes = ((toxic, n_toxic), (clean, n_clean))
        return sum(
            F.when(count > 0, 2 * count * F.log(count / (pooled_rate * n))).otherwise(
                0.0
            )
            for count, n in classes
        )

    prepare_workers(labelled.sparkSession)
    partial_counts = labelled.select(valid_utf8_text(), "label").mapInArrow(
        count_by_label, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    llr = deviance(toxic, clean) + deviance(n_toxic - toxic, n_clean - clean)
    candidates = counts.filter(
        (toxic > 1) & (toxic / n_toxic > min_lift * clean / n_clean)
    )
    top_cues = (
        candidates.filter(llr >= min_llr).orderBy(llr.desc(), "term").limit(max_cues)
    )
    return pa.array(sorted(row["term"] for row in top_cues.collect()), pa.string())


def _sort_by_top_term(examples: pa.Table, idf: np.ndarray) -> pa.Table:
    """Drop examples without terms and cluster the rest by their highest-weighted term to improve index pruning."""
    term_counts = TermCounts.from_arrow(examples["vector"].combine_chunks())
    non_empty = np.flatnonzero(term_counts.sizes)
    top_entries = np.lexsort(
        (term_counts.tf_idf(idf), counts_to_segment_ids(term_counts.sizes))
    )[np.cumsum(term_counts.sizes)[non_empty] - 1]
    return examples.take(
        non_empty[
            np.lexsort((term_counts.sizes[non_empty], term_counts.terms[top_entries]))
        ]
    )


def _compute_leave_one_out_votes(
    spark: SparkSession, model: ToxicityModel, term_counts: TermCounts
) -> np.ndarray:
    """Compute the vote for each example, excluding the example from its own neighbours."""
    broadcast_state = spark.sparkContext.broadcast(
        (
            model,
            counts_to_offsets(term_counts.sizes),
            term_counts.terms,
            term_counts.tf_idf(model.idf),
        )
    )

    def compute_votes(example_ids: pa.Array) -> pa.Array:
        local_model, offsets, terms, weights = broadcast_state.value
        votes = []
        for example_id in example_ids.to_numpy():
            entries = slice(offsets[example_id], offsets[example_id + 1])
            indices, cosines = local_model.index.nearest(
                terms[entries], weights[entries], local_model.neighbours + 1
            )
            others = np.flatnonzero(indices != example_id)[: local_model.neighbours]
            votes.append(local_model.vote(indices[others], cosines[others]))
        return pa.array(votes, pa.float64())

    votes_df = spark.range(len(term_counts.sizes)).withColumn(
        "vote", F.arrow_udf(compute_votes, "double")("id")
    )
    return votes_df.toArrow().sort_by("id")["vote"].to_numpy()


def _calibrate(
    votes: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method and return the slope and intercept that map votes to toxicity log-odds."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    # Weak L2 regularization towards the identity mapping keeps the fit well-defined when the votes are uninformative.
    prior, reg_param = np.array([1.0, 0.0]), 0.01
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - targets)) + reg_param * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(features @ step).max())
    if coefficients[0] < 0:
        base_rate = np.average(targets, weights=weights)
        return 0.0, math.log(base_rate / (1 - base_rate))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

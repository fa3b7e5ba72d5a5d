"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are lowercased, each run of non-letter characters is collapsed to one space, and n-grams of one to three
characters are hashed to a fixed number of features. Weights are trained with FTRL-Proximal (McMahan et al., KDD
2013), whose L1 penalty keeps most of them at zero. Probabilities are calibrated by temperature scaling on a holdout
set. Model size grows only with the number of languages, and inference needs no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import (
    buffers,
    iter_chunks,
    counts_to_offsets,
    counts_to_segment_ids,
    apply_text_udf,
)
from cupel.llm.term_counts import TermCounts, compute_idf, sample_training_examples

UNDETERMINED = "und"

_RESULT_SCHEMA = "struct<lang: string, score: double>"
_MAX_NGRAM_LENGTH = 3
# The feature index and the text's index within its chunk are packed into one 32-bit sort key.
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_CACHE_CHUNK_BYTES = 128 * 1024
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: per-feature learning rates, elastic-net penalties and number of epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        term_counts: TermCounts,
        values: np.ndarray,
        labels: np.ndarray,
        num_classes: int,
    ) -> np.ndarray:
        """Train on the examples in order and return the weights per term and class."""
        shape = (term_counts.terms.max(initial=-1) + 1, num_classes)
        grad_sums = np.zeros(shape)
        sq_grad_sums = np.zeros(shape)
        for _ in range(self.epochs):
            for (start, end), label in zip(
                pairwise(counts_to_offsets(term_counts.sizes)), labels, strict=True
            ):
                terms = term_counts.terms[start:end]
                example = values[start:end]
                prev_sums = grad_sums.take(terms, axis=0)
                prev_sq_sums = sq_grad_sums.take(terms, axis=0)
                weights = self._leader(prev_sums, prev_sq_sums)
                error = _softmax(example @ weights)
                error[label] -= 1
                gradient = np.outer(example, error)
                new_sq_sums = prev_sq_sums + gradient * gradient
                grad_sums[terms] = (
                    prev_sums
                    + gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(prev_sq_sums))
                    / self.alpha
                    * weights
                )
                sq_grad_sums[terms] = new_sq_sums
        return self._leader(grad_sums, sq_grad_sums)

    def _leader(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative linearised loss plus penalties; 0 if ``|grad_sums| <= l1``."""
        return (grad_sums.clip(-self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: its ``languages``, the IDF of all features, and ``weights`` for the nonzero ``features``."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, term_counts: TermCounts) -> np.ndarray:
        """Return the temperature-scaled logits for each text and language."""
        feature_to_row = np.full(_NUM_FEATURES, -1, np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        rows = feature_to_row[term_counts.terms]
        active_idx = np.flatnonzero(rows >= 0)
        text_ids, values, rows = (
            counts_to_segment_ids(term_counts.sizes)[active_idx],
            term_counts.tf_idf(self.idf)[active_idx],
            rows[active_idx],
        )
        raw_logits = [
            np.bincount(text_ids, values * weights[rows], len(term_counts.sizes))
            for weights in self.weights.T
        ]
        return np.column_stack(raw_logits) / self.temperature

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            term_counts = count_ngrams(texts)
            probabilities = _softmax(self.logits(term_counts))
            has_letters = term_counts.sizes > 0
            predictions[has_letters], scores[has_letters] = (
                probabilities.argmax(1)[has_letters],
                probabilities.max(1)[has_letters],
            )
        lang_codes = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([lang_codes, scores], ["lang", "score"])


def fit_languages(
    labelled_docs: DataFrame,
    *,
    max_examples: int = 5000,
    max_entries: int = 6_000_000,
    learner: FtrlConfig | None = None,
) -> LanguageModel:
    """Train a model on the documents that have a ``lang`` and at least one letter. IDF is computed over all of them.

    Weights and temperature are fitted on a language-balanced sample of at most ``max_examples`` distinct, untruncated
    texts and ``max_entries`` features in total. If no document qualifies, the model predicts ``und`` for every text.
    """
    valid_docs = labelled_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    idf = compute_idf(valid_docs, count_ngrams, _NUM_FEATURES).astype(np.float32)
    examples = sample_training_examples(
        valid_docs, count_ngrams, max_examples, max_entries
    )
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)

    # Stratify the holdout split by language, so that languages with few examples still have training data.
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    vectors = examples["vector"].combine_chunks()
    train_counts = TermCounts.from_arrow(vectors.filter(~is_holdout))
    features = np.flatnonzero(np.bincount(train_counts.terms))
    reindexed = replace(
        train_counts, terms=np.searchsorted(features, train_counts.terms)
    )
    weights = (learner or FtrlConfig()).fit(
        reindexed, train_counts.tf_idf(idf), labels[~is_holdout], len(languages)
    )
    is_active = weights.any(axis=1)
    model = LanguageModel(
        languages.tolist(),
        idf,
        features[is_active],
        weights[is_active].astype(np.float32),
    )
    if not is_holdout.any():
        return model
    logits = model.logits(TermCounts.from_arrow(vectors.filter(is_holdout)))
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct column with the most likely ``lang`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` with a score of 0. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "language",
        apply_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.identify(texts),
            _RESULT_SCHEMA,
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises the likelihood of the labels.

    Label smoothing equivalent to one example prevents overconfidence when every prediction is correct. The loss is
    convex in the inverse temperature, so the optimum is found by bisection on its gradient.
    """
    smoothing = 1 / (len(labels) + 1)
    target_logit_sum = (
        (1 - smoothing) * logits[np.arange(len(labels)), labels]
        + smoothing * logits.mean(axis=1)
    ).sum()
    low, high = 1e-3, 1e3
    while high / low > 1 + 1e-9:
        mid = (low * high) ** 0.5
        is_overconfident = (_softmax(logits / mid) * logits).sum() > target_logit_sum
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def count_ngrams(texts: pa.Array) -> TermCounts:
    """Count each text's hashed n-grams with sublinear scaling, 1 + log(count). Texts without letters have none."""
    chunk_results = [
        _extract_ngram_keys(chunk)
        for _, chunk in iter_chunks(texts, _CACHE_CHUNK_BYTES)
    ]
    sizes, keys, counts = (
        np.concatenate(arrays) for arrays in zip(*chunk_results, strict=True)
    )
    return TermCounts(
        sizes,
        (keys & (_NUM_FEATURES - 1)).astype(np.intp),
        1 + np.log(counts, dtype=np.float32),
    )


def _extract_ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature count per text, the distinct (text, feature) pairs packed as sort keys, and their counts."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    starts = counts_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    categories = _build_char_category_table().take(code_points)
    has_letters = np.maximum.reduceat(categories, starts) == 2
    is_word_char = categories > 0
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    keep_mask[starts] = True
    code_points = np.where(is_word_char, code_points, np.uint32(_SPACE))[keep_mask]
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)
    # Texts without letters and n-grams that cross a text boundary get a sentinel key that sorts after all valid keys.
    char_base_keys = np.repeat(
        np.where(has_letters, base_keys[:-1], base_keys[-1]), lengths
    )
    ends = np.cumsum(lengths)

    keys = np.full((_MAX_NGRAM_LENGTH, len(code_points)), base_keys[-1])
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift, row in enumerate(keys):
        hashes = (
            (hashes[:-1] >> 15) ^ hashes[:-1] ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        row[: len(hashes)] = char_base_keys[: len(hashes)] | (
            hashes >> (32 - _FEATURE_BITS)
        )
        row[np.subtract.outer(ends, np.arange(1, shift + 1)).clip(0)] = base_keys[-1]
    unique_keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(unique_keys, base_keys)
    return np.diff(offsets), unique_keys[: offsets[-1]], counts[: offsets[-1]]


@cache
def _build_char_category_table() -> np.ndarray:
    """Build a lookup table indexed by code point: 2 for letters, 1 for combining marks, 0 otherwise."""
    category_codes = {"L": 2, "M": 1}
    return np.array(
        [
            category_codes.get(unicodedata.category(chr(code))[0], 0)
            for code in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

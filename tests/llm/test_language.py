"""Tests for language identification, using synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.language import (
    FtrlConfig,
    count_ngrams,
    fit_languages,
    fit_temperature,
    identify_languages,
)
from cupel.llm.term_counts import TermCounts, compute_idf, sample_training_examples
from tests.comparing import assert_rows
from tests.llm.documents import frame, generate_text, with_edge_case_rows

SYLLABLES = {
    "north": "ka ta ri sko vø len ma".split(),
    "south": "ka ta ri ño que los ma".split(),
    "east": "да ни ко сто ра".split(),
}


def sample(doc_ids):
    languages = list(SYLLABLES)
    return [
        (
            n,
            generate_text(n, 12, SYLLABLES[languages[n % 3]]).capitalize() + ".",
            languages[n % 3],
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, "ka ta", None), (901, None, "void"), (902, "123 !", "void")]
    return fit_languages(
        frame(spark, sample(range(240)) + invalid_rows, "lang"), max_examples=150
    )


def test_counts_ngrams_independently_per_text():
    texts = [
        "Ab, ab!",
        "",
        "a",
        "12 ?",
        "ÄÖ äö\U0001d49c x",
        " b  c ",
        generate_text(1, 20),
    ]
    features = count_ngrams(pa.array(texts))
    vectors = zip(
        *(
            np.split(values, np.cumsum(features.sizes)[:-1])
            for values in (features.terms, features.counts)
        )
    )
    for text, (terms, counts) in zip(texts, vectors, strict=True):
        words = re.findall(r"[^\W\d]+", text.lower())
        normalized = f" {' '.join(words)} " if words else ""
        ngrams = Counter(
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )
        assert sorted(counts) == pytest.approx(
            sorted(1 + math.log(count) for count in ngrams.values())
        )
        assert terms.tolist() == count_ngrams(pa.array([text])).terms.tolist()


def test_single_ftrl_step_matches_hand_computed_weights():
    example = TermCounts(np.array([2]), np.array([0, 1]), np.ones(2))
    weights = FtrlConfig(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1).fit(
        example, np.array([1.0, 0.1]), np.array([0]), 2
    )
    assert weights == pytest.approx(np.array([[0.1, -0.1], [0, 0]]))


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = identify_languages(
        frame(spark, sample(range(1000, 1300)), "lang"), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert np.mean([row.language.lang == row.lang for row in predictions]) > 0.98
    assert 0.9 < np.mean([row.language.score for row in predictions]) < 1


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows(["42 + ½ ́", "語"])
    result_df = identify_languages(frame(spark, rows), model)
    expected = [
        (doc_id, *[not any(map(str.isalpha, text or ""))] * 2) for doc_id, text in rows
    ]
    assert_rows(
        result_df.selectExpr("doc_id", "language.lang = 'und'", "language.score = 0"),
        expected,
    )


def test_idf_uses_all_documents_and_sampling_respects_max_entries(spark):
    rows = sample(range(60))
    docs = frame(spark, rows, "lang")
    features = count_ngrams(pa.array([row[1] for row in rows]))
    idf = compute_idf(docs, count_ngrams, 2**18)
    assert np.allclose(
        idf, 1 + np.log(61 / (1 + np.bincount(features.terms, minlength=2**18)))
    )
    examples = sample_training_examples(
        docs.withColumn("label", docs.lang), count_ngrams, 50, max_entries=1000
    )
    assert (
        850
        < len(TermCounts.from_arrow(examples["vector"].combine_chunks()).terms)
        <= 1000
    )


def test_model_without_training_examples_predicts_undetermined(spark):
    model = fit_languages(frame(spark, [], "lang"))
    assert_rows(
        identify_languages(frame(spark, [(1, "ka ta")]), model).select("language.*"),
        [("und", 0.0)],
    )


def test_handles_invalid_utf8(spark, model):
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat('дани', string(X'FFC3'), ' кора') AS text"
    )
    assert_rows(identify_languages(docs, model).select("language.lang"), [("east",)])

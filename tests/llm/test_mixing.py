"""Tests for mixing sources to target weights."""

import math
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F

from cupel.llm.corpus import deterministic_uniform, text_or_empty
from cupel.llm.mixing import mix_sources, compute_sampling_rates
from cupel.session import MAX_ROWS_PER_SLICE
from tests.comparing import assert_rows
from tests.helpers import get_physical_plan, settings
from tests.llm.documents import frame, with_edge_case_rows


def poisson_quantile(rate, probability):
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 3000 + ["books"] * 600 + [None] * 398 + ["rare"] * 2
    return frame(
        spark,
        [(doc_id, "123456789", source) for doc_id, source in enumerate(sources)],
        "source",
    )


def test_sampling_rates_scale_sources_to_target_sizes(docs):
    rates_df = compute_sampling_rates(
        docs, {"web": 3, "books": 6, None: 1, "absent": 50}, epochs=2
    )
    weighted_sources = [
        ("web", 30_000, 0.3, 0.8),
        ("books", 6000, 0.6, 8.0),
        (None, 3980, 0.1, 800 / 398),
    ]
    assert_rows(rates_df, [*weighted_sources, ("rare", 20, 0.0, 0.0)])


def test_copy_counts_match_poisson_quantiles_even_at_high_rates(docs):
    mixed_df = mix_sources(
        docs,
        {"web": 1, "books": 2, "rare": 4},
        default_weight=1,
        seed=5,
        with_details=True,
    )
    rates = {"web": 500 / 3000, "books": 1000 / 600, None: 500 / 398, "rare": 1000.0}
    uniform_draws = docs.select(
        "doc_id", "source", deterministic_uniform(F.lit(5), "doc_id", text_or_empty())
    ).collect()
    rows = mixed_df.select("doc_id", "copy", "source").collect()
    expected = [
        (i, copy, source)
        for i, source, draw in uniform_draws
        for copy in range(poisson_quantile(rates[source], draw))
    ]
    assert_rows(rows, expected)
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 500, "books": 1000, None: 500, "rare": 2000}, rel=0.15
    )
    assert (
        sum(previous.source != current.source for previous, current in pairwise(rows))
        > len(rows) * 0.6
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_order_depends_on_seed_but_not_partitioning(docs):
    def collect_mixed_ids(df, **options):
        return (
            mix_sources(df, {}, default_weight=1, epochs=0.05, **options)
            .select("doc_id")
            .collect()
        )

    assert (
        collect_mixed_ids(docs.repartition(5), partition_bytes=100)
        == collect_mixed_ids(docs)
        != collect_mixed_ids(docs, seed=1)
    )


def test_duplicate_rows_reach_target_weight_without_partition_skew(spark):
    rows = [(None, "123456789", "mirror")] * 1000 + [
        (doc_id, "123456789", "web") for doc_id in range(2000)
    ]
    docs = frame(spark, rows, "source")

    def collect_mixed_rows(df):
        mixed_df = mix_sources(df, {"mirror": 1, "web": 1}, partition_bytes=3000)
        return mixed_df.select(
            "doc_id", "source", F.spark_partition_id().alias("part")
        ).collect()

    mixed_rows = collect_mixed_rows(docs)
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"mirror": 1500, "web": 1500}, rel=0.1
    )
    assert (
        max(Counter(row.part for row in mixed_rows if row.source == "mirror").values())
        < 250
    )
    with settings(spark, {MAX_ROWS_PER_SLICE: "100"}):
        assert collect_mixed_rows(docs.repartition(5)) == mixed_rows


def test_upsamples_edge_case_rows_and_preserves_columns(spark, strained):
    rows = with_edge_case_rows([])
    docs = frame(spark, [(*row, None) for row in rows], "source")
    mixed_df = mix_sources(docs, {None: 1}, epochs=20, with_details=True)
    assert sorted(mixed_df.columns) == sorted([*docs.columns, "target_share"])
    assert_rows(
        mixed_df.filter("copy = 0 AND _place = 'extra' AND _count = 'extra'").select(
            "doc_id", "text"
        ),
        rows,
    )


def test_handles_empty_input_or_weights_and_rejects_negative_weights(spark, docs):
    assert (
        mix_sources(frame(spark, [], "source"), {"web": 1}).count()
        == mix_sources(docs, {}).count()
        == 0
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})

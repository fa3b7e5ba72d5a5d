"""Tests for catalog queries against reference SQL on sample data, edge cases under stress settings and empty tables."""

import inspect
from functools import partial

import pytest

from cupel.queries import quality, runs
from cupel.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql, connect
from tests.helpers import (
    STRESS_SETTINGS,
    get_physical_plan,
    settings,
    run_checks_in_parallel,
)

STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, statement in STATEMENTS.items() if statement]


def compare(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
    return (
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        if STATEMENTS[name]
        else result_df.count()
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_root):
    return run_checks_in_parallel(
        request, partial(compare, spark, str(sample_root / "sf0.001"))
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with settings(spark, STRESS_SETTINGS):
        return run_checks_in_parallel(request, partial(compare, spark, odd_dir))


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_dir):
    return run_checks_in_parallel(request, partial(compare, spark, empty_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_cases_without_broadcasts_and_with_sliced_keys(on_odd_rows, name):
    row_count = on_odd_rows[name].result()
    assert row_count > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(on_no_rows, name):
    row_count = on_no_rows[name].result()
    assert STATEMENTS[name] or row_count == (
        14 if name == "bronze_column_profile" else 0
    )


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (quality.rejected_rows, ["entity", "row_id"]),
        (quality.rejection_summary, ["entity", "row_count"]),
        (quality.ranked_rejection_reasons, ["entity", "place"]),
        (runs.event_log_runs, ["started_at"]),
        (runs.event_log_flow_progress, ["update_id", "table_name"]),
    ],
)
def test_report_sort_order_matches_reference_sql(spark, odd_dir, query, order):
    result_df = query(spark, odd_dir)
    key_indices = [result_df.columns.index(column) for column in order]
    with connect(odd_dir) as connection:
        expected = connection.sql(STATEMENTS[query.__name__]).fetchall()
    assert [[row[i] for i in key_indices] for row in result_df.collect()] == [
        [row[i] for i in key_indices] for row in expected
    ]

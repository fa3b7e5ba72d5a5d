"""Tests for the CDC operators, using a change feed with a two-column composite key."""

import pytest

from cupel.operators import changes
from cupel.operators.changes import ChangeFeed
from cupel.plans.customer_tables import merge_into_export
from cupel.plans.retail import CUSTOMERS
from cupel.queries import changes as queries
from cupel.queries import raw
from tests.comparing import assert_matches_sql, assert_rows

FEED = ChangeFeed(
    keys=["shop", "item"],
    sequence="seq",
    payload=["shelf", "price"],
    delete_when="op = 'D'",
)


@pytest.fixture
def events(spark):
    rows = [
        ("a", 1, 1, "I", "top", 5, 1),
        ("a", 1, 2, "U", "top", 6, 1),
        ("a", 1, 2, "U", "top", 6, 2),
        ("a", 1, 4, "D", None, None, 2),
        ("a", 1, 4, "U", "tie", 9, 3),
        ("a", 1, 3, None, None, 7, 3),
        ("a", 1, 5, "I", None, 8, 4),
        ("b", 1, 9, "D", None, None, 1),
        ("b", 1, 8, "U", "late", 1, 2),
        ("b", None, 1, "I", "no key", 1, 1),
        ("c", 1, None, "I", "no sequence", 1, 1),
    ]
    schema = (
        "shop string, item int, seq int, op string, shelf string, price int, day int"
    )
    return changes.usable_events(spark.createDataFrame(rows, schema), FEED)


def test_highest_sequence_wins_and_late_update_does_not_restore_deleted_key(events):
    assert_rows(
        changes.get_current_rows(changes.winners(events, FEED), FEED),
        [("a", 1, None, 8)],
    )


def test_delete_wins_sequence_tie_and_leaves_gap_in_scd2_history(events):
    versions = [
        ("top", 5, 1, 2, False),
        ("top", 6, 2, 3, False),
        (None, 7, 3, 4, False),
        (None, 8, 5, None, True),
    ]
    late_row = ("b", 1, "late", 1, 8, 9, False)
    assert_rows(
        changes.build_scd2_history(events, FEED),
        [*(("a", 1, *version) for version in versions), late_row],
    )


def test_tracked_history_ignores_untracked_columns_and_closes_on_delete(events):
    history = changes.build_tracked_history(
        changes.steps(events, FEED), FEED, ["shelf"]
    )
    assert_rows(
        history,
        [
            ("a", 1, "top", 1, 3),
            ("a", 1, None, 3, 4),
            ("a", 1, None, 5, None),
            ("b", 1, "late", 8, 9),
        ],
    )


def test_net_changes_ignore_replayed_and_stale_events(events):
    expected = [
        (1, "a", 1, "insert", "top", 6),
        (2, "a", 1, "delete", None, None),
        (4, "a", 1, "insert", None, 8),
    ]
    assert_rows(changes.compute_net_changes(events, FEED, "day"), expected)


def test_net_changes_and_history_both_reconstruct_current_table(spark, odd_dir):
    current_df = queries.current_customers(spark, odd_dir)
    state = {}
    for _, customer_id, net_change, *values in (
        queries.cdc_net_changes(spark, odd_dir).orderBy("landed_date").collect()
    ):
        assert (state.pop(customer_id, None) is None) == (net_change == "insert")
        if net_change != "delete":
            state[customer_id] = (customer_id, *values)
    assert_rows(current_df, state.values())
    assert_rows(
        queries.customers_history(spark, odd_dir)
        .filter("is_current")
        .select(*current_df.columns),
        state.values(),
    )


def test_out_of_order_and_replayed_merges_match_single_merge(spark, namespace, odd_dir):
    export = raw.export(spark, odd_dir, CUSTOMERS)
    feed = raw.read_change_feed(spark, odd_dir)
    for batch_filter in (
        "sequence_num >= 20",
        "sequence_num < 20",
        "sequence_num < 30",
    ):
        merged_df = merge_into_export(namespace, export, feed.filter(batch_filter))
    assert_matches_sql(merged_df, queries.CDC_MERGE_INTO_SNAPSHOT_SQL, odd_dir)

"""Tests that skew-aware joins and windows match their native equivalents and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cupel.operators.joins import aggregate_join, as_of_join, lookup_join
from cupel.operators.windows import (
    preceding_frame,
    running_frame,
    unbounded_frame,
    with_bounded_window,
    with_running_aggregates,
)
from cupel.plans.rejections import rejection_list
from cupel.session import MAX_ROWS_PER_SLICE
from tests.comparing import assert_rows
from tests.helpers import largest_task_share, get_physical_plan, settings


@pytest.fixture
def rows(spark):
    """Return skewed rows: one third have key 1 and one third a null key. Times include many ties and some nulls."""
    return spark.range(0, 900, numPartitions=12).selectExpr(
        "CASE pmod(id, 3) WHEN 0 THEN 1 WHEN 1 THEN pmod(hash(id), 60) END AS key",
        "nullif(pmod(hash(id, 1), 20), 0) AS time",
        "id",
        "bigint(nullif(pmod(hash(id, 2), 1000), 7)) AS value",
    )


def nearby(window):
    return {
        "previous": F.lag("value").over(window),
        "after_next": F.lead("value", 2).over(window),
        "recent": F.sum("value").over(window.rowsBetween(-10, 0)),
    }


def accumulated(window):
    return {
        "running": F.sum("value").over(running_frame(window)),
        "best_before": F.max("id").over(preceding_frame(window)),
        "total": F.sum("value").over(unbounded_frame(window)),
    }


@pytest.mark.parametrize(
    ("keys", "rows_per_slice"),
    [(["key"], 1), (["key"], 3), (["key"], 100), ([], 50), (["key"], 899)],
)
def test_sliced_windows_match_native_windows(spark, rows, keys, rows_per_slice):
    native_window = Window.partitionBy(*keys).orderBy("time", "id")
    with settings(spark, {MAX_ROWS_PER_SLICE: str(rows_per_slice)}):
        bounded_df = with_bounded_window(
            rows, keys, ["time", "id"], nearby, before=10, after=2
        )
        running_df = with_running_aggregates(
            rows, keys, ["time", "id"], accumulated, carry={"value": F.sum, "id": F.max}
        )
    assert_rows(bounded_df, rows.withColumns(nearby(native_window)).collect())
    assert_rows(running_df, rows.withColumns(accumulated(native_window)).collect())


def test_unrepresentative_sample_does_not_change_result(rows, strained):
    subset_df = rows.filter("value < 100")
    sliced_df = with_bounded_window(
        subset_df, ["key"], ["id"], nearby, before=10, after=2, sample_from=rows
    )
    assert_rows(
        sliced_df,
        subset_df.withColumns(
            nearby(Window.partitionBy("key").orderBy("id"))
        ).collect(),
    )


def test_hot_keys_are_distributed_across_tasks(spark, rows, strained):
    sliced_df = with_bounded_window(rows, ["key"], ["id"], nearby, before=10, after=2)
    native_df = rows.withColumns(nearby(Window.partitionBy("key").orderBy("id")))
    assert largest_task_share(sliced_df.filter("recent >= 0")) < 0.2
    assert largest_task_share(native_df.filter("recent >= 0")) > 0.33

    keys_df = rows.select("key")
    lookup_df = spark.range(60).selectExpr("id AS key", "id AS found")
    assert largest_task_share(lookup_join(keys_df, lookup_df, ["key"])) < 0.2
    assert largest_task_share(keys_df.join(lookup_df, "key", "left")) > 0.33


def test_rejection_sort_distributes_null_ids_across_tasks(rows):
    rejections_df = rejection_list(
        rows.selectExpr("'orders' AS entity", "key AS row_id")
    )
    assert largest_task_share(rejections_df) < 0.2
    assert rejections_df.collect() == rejections_df.orderBy("row_id").collect()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, rows, strained, how):
    lookup_df = spark.range(60).selectExpr("nullif(id DIV 2, 5) AS key", "id AS found")
    assert_rows(
        lookup_join(rows, lookup_df, ["key"], how),
        rows.join(lookup_df, "key", how).collect(),
    )


def test_lookup_broadcast_depends_on_uncompressed_size(spark, rows):
    def get_join_plan(text_length):
        lookup_df = spark.range(60).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        return get_physical_plan(lookup_join(rows, lookup_df, ["key"]))

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(1_000_000)


def test_as_of_join_matches_brute_force_search(rows, strained):
    facts_df = rows.filter("id < 600").select("key", "time")
    events_df = rows.filter("id >= 600")
    non_null_events = events_df.dropna().collect()

    def get_max_value_as_of(key, time):
        return max(
            (
                e.value
                for e in non_null_events
                if e.key == key and time is not None and e.time <= time
            ),
            default=None,
        )

    expected = [
        (key, time, get_max_value_as_of(key, time)) for key, time in facts_df.collect()
    ]
    assert_rows(as_of_join(facts_df, events_df, ["key"], "time", "value"), expected)


def test_aggregate_join_reuses_partitioning_unless_keys_are_skewed(
    spark, rows, strained
):
    counts_df = rows.groupBy("key").count()
    assert_rows(
        aggregate_join(rows, counts_df, ["key"]),
        rows.join(counts_df, "key", "left").collect(),
    )
    assert largest_task_share(aggregate_join(rows, counts_df, ["key"])) < 0.25
    with settings(spark, {MAX_ROWS_PER_SLICE: "50000"}):
        assert (
            get_physical_plan(aggregate_join(rows, counts_df, ["key"])).count(
                "hashpartitioning"
            )
            == 2
        )

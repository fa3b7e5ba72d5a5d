"""Tests for stored tables, namespaces and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from cupel.errors import FullRefreshRequiredError, TableNotFoundError
from cupel.sources.scratch import scratch_scope, get_shared_folder, store
from cupel.streaming import state
from cupel.streaming.state import (
    DeduplicatedTable,
    KeyedTable,
    MergedTable,
    build_key_range_filter,
    make_sum_merger,
)
from tests.comparing import assert_rows
from tests.helpers import get_physical_plan


def test_replace_does_not_affect_existing_readers(spark, namespace):
    table = namespace.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(spark.read.parquet(*table.superseded()).select("id"), [(0,), (1,)])


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, namespace):
    table = namespace.table("numbers")
    table.replace(spark.range(1))
    failing_df = spark.range(4).selectExpr(
        "if(id = 3, raise_error('made-up failure'), id) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df, "second")
    assert_rows(table.read(), [(0,)])
    assert table.folder.names() == ["v00000001"]


def test_append_is_idempotent_and_allows_additive_schema_evolution(spark, namespace):
    table = namespace.table("numbers")
    table.append(spark.range(1), "a")
    table.append(spark.range(5), "a")
    table.append(spark.sql("SELECT 'x' AS label, 7L AS id"), "b")
    assert_rows(table.read(), [(0, None), (7, "x")])
    assert_rows(table.read(["a"]), [(0, None)])
    with pytest.raises(FullRefreshRequiredError):
        table.append(spark.sql("SELECT 'seven' AS id"), "c")


def test_partitioned_table_supports_partition_pruning(spark, namespace):
    table = namespace.table("days")
    table.replace(
        spark.sql("SELECT date_add('2025-01-01', int(id)) AS day, id FROM range(3)"),
        partition_by=["day"],
    )
    single_day_df = table.read().filter("day = '2025-01-02'").select("id")
    assert_rows(single_day_df, [(1,)])
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)


def test_generation_resumes_only_with_matching_settings(spark, namespace):
    first_generation = namespace.open_generation("job", {"source": "a"})
    first_generation.table("numbers").append(spark.range(1), "a")
    assert (
        namespace.open_generation("job", {"source": "a"}).identity
        == first_generation.identity
    )
    assert namespace.read("numbers").count() == 1
    with pytest.raises(FullRefreshRequiredError):
        namespace.open_generation("job", {"source": "b"})
    assert (
        namespace.open_generation("job", {"source": "b"}, full_refresh=True).identity
        != first_generation.identity
    )
    with pytest.raises(TableNotFoundError):
        namespace.read("numbers")


def test_stored_result_reports_stats_and_is_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        stored = store(spark.range(10).selectExpr("repeat('å', 1000) AS text"))
        file_path = Path(urlparse(stored.frame.inputFiles()[0]).path)
        assert stored.rows == 10 and 20_000 < stored.size < 21_000
        assert file_path.exists() and file_path.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not file_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_merged_table_add_is_idempotent_across_compactions(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(state, "BATCHES_BEFORE_COMPACTION", 2)
    totals = MergedTable(namespace.table("totals"), make_sum_merger("key"))
    batch_df = spark.sql("VALUES ('a', 1L), ('a', 1L), (NULL, 1L) AS t(key, n)")
    for batch_id in "112233445":
        totals.add(batch_df, batch_id)
    totals.compact()
    totals.add(batch_df, "5")
    assert_rows(totals.read(), [("a", 10), (None, 5)])
    assert totals.table.batches() == ["5"]


def test_keyed_table_upserts_deletes_and_reinserts(spark, namespace):
    table = KeyedTable(namespace.table("keyed"), ["key"], ["value"])
    batches = [
        "(1, 'z'), (2, 'z'), (3, 'z')",
        "(1, 'a'), (2, 'gone'), (3, 'gone'), (9, 'gone')",
        "(3, 'gone'), (3, 'b')",
    ]
    for batch_id, values in enumerate(batches):
        table.write(
            spark.sql(f"VALUES {values} AS t(key, value)"),
            str(batch_id),
            delete_when="value = 'gone'",
        )
    assert_rows(table.read(), [(1, "a"), (3, "b")])


def test_keyed_table_preserves_columns_added_by_read_filter(spark, namespace):
    table = KeyedTable(namespace.table("keyed"), ["key"], ["value"])
    lookup_df = spark.sql("VALUES (1, 'note') AS t(key, added)")
    for batch_id, value in enumerate("za"):
        table.write(
            spark.sql(f"VALUES (1, '{value}'), (2, '{value}') AS t(key, value)"),
            str(batch_id),
        )
        assert_rows(
            table.read(lambda df: df.join(lookup_df, "key")), [(1, value, "note")]
        )


@pytest.mark.parametrize(
    ("step", "ranges", "passing"), [(1000, 4, 4), (3, 1, 3001)], ids=["few", "many"]
)
def test_key_range_filter_uses_per_key_ranges_for_few_keys_and_one_range_for_many(
    spark, step, ranges, passing
):
    keys_df = spark.range(100, 3101, step)
    range_filter = build_key_range_filter(store(keys_df), "id")
    assert keys_df.filter(~range_filter).isEmpty()
    assert spark.range(5000).filter(range_filter).count() == passing
    assert str(range_filter).count(">=") == ranges


def test_deduplicated_table_returns_same_new_rows_on_batch_replay(spark, namespace):
    table = DeduplicatedTable(namespace.table("seen"), "id")
    assert_rows(
        table.admit(spark.range(3).union(spark.range(3)), "1"), [(0,), (1,), (2,)]
    )
    assert_rows(table.admit(spark.range(0), "2"), [])
    for _ in range(2):
        assert_rows(table.admit(spark.range(1, 5), "3"), [(3,), (4,)])

"""Tests for stable view names and table comments in the session catalog. All records are synthetic."""

import pytest

from cupel.errors import UpdateFailedError
from cupel.plans.refresh import refresh
from cupel.plans.retail import DESCRIPTIONS, ORDER_FEED
from cupel.sources.tables import Namespace
from tests.comparing import assert_rows
from tests.helpers import CHANGE_HEADER, FEED_HEADER, write_lines, write_source


def get_table_comment(spark, name):
    return (
        spark.sql(f"DESCRIBE EXTENDED {name}")
        .filter("col_name = 'Comment'")
        .first()
        .data_type
    )


def test_views_reflect_each_refresh_and_failed_table_keeps_its_rows(
    spark, namespace, tmp_path
):
    other_namespace = Namespace(spark, tmp_path / "Pull-7")
    other_namespace.describe({"orders_silver": "it's another's"})
    other_namespace.table("orders_silver").replace(spark.range(1))

    source = write_source(tmp_path / "source")
    refresh(namespace, source)
    write_lines(
        tmp_path / "source" / "cdc" / "second.csv", CHANGE_HEADER, "4,,,,DELETE,9"
    )
    refresh(namespace, write_source(tmp_path / "source", customers=["7,New,Oslo,"]))
    for table, description in DESCRIPTIONS.items():
        assert get_table_comment(spark, f"dev.{table}") == description
        assert_rows(spark.table(f"dev.{table}"), namespace.read(table).collect())
    assert spark.table("dev.customers_current").count() == 1

    with pytest.raises(UpdateFailedError):
        refresh(
            namespace,
            write_source(tmp_path / "source", orders=[",1,1,Oslo"]),
            "fail",
            full_refresh=True,
        )
    expected_counts = {
        "orders_bronze": 5,
        "orders_silver": 3,
        "customer_order_summary": 3,
        "customers_cdc_bronze": 4,
    }
    assert {
        table: spark.table(f"dev.{table}").count() for table in expected_counts
    } == expected_counts
    assert (
        get_table_comment(spark, "dev.customers_cdc_bronze")
        == DESCRIPTIONS["customers_cdc_bronze"]
    )
    assert get_table_comment(spark, "pull_7.orders_silver") == "it's another's"
    assert spark.table("pull_7.orders_silver").count() == 1


def test_views_follow_schema_evolution_and_are_recreated_if_missing(spark, tmp_path):
    namespace = Namespace(spark, tmp_path / "with space" / "feeds")
    for i, header_suffix in enumerate(["", ",store"]):
        write_lines(
            tmp_path / "landing" / f"{i}.csv",
            FEED_HEADER + header_suffix,
            f"O{i},C1,5,2025-01-06,north",
        )
        ORDER_FEED.run(namespace, str(tmp_path / "landing"), str(tmp_path / "schema"))
    assert_rows(
        spark.sql("SELECT order_id, store FROM feeds.order_feed_silver"),
        [("O0", None), ("O1", "north")],
    )
    spark.sql("DROP VIEW feeds.order_feed_rescued")
    ORDER_FEED.run(namespace, str(tmp_path / "landing"), str(tmp_path / "schema"))
    assert "malformed" in get_table_comment(spark, "feeds.order_feed_rescued")

"""Tests for export file migration, file validation and quarantine replay. All records are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel.errors import FullRefreshRequiredError, UpdateFailedError
from cupel.plans import exports
from cupel.plans.recovery import replay_quarantine
from cupel.plans.refresh import load_entity
from cupel.plans.retail import ORDERS
from tests.comparing import assert_rows
from tests.helpers import ORDER_HEADER, write_lines


def make_fixes(spark, *rows):
    columns = "fix_id, order_id, customer_id, amount, city, fixed_at"
    select_exprs = "fix_id, bigint(order_id), bigint(customer_id), CAST(amount AS DECIMAL(10,2)), string(city), fixed_at"
    return spark.sql(
        f"SELECT {select_exprs} FROM VALUES {', '.join(rows)} AS t({columns})"
    )


def test_rename_applies_only_when_declared_column_is_missing(namespace, tmp_path):
    export_dir = tmp_path / "exports"
    write_lines(export_dir / "renamed.csv", "total,order_id,coupon", "5,1,FREE")
    write_lines(export_dir / "both.csv", "order_id,total,amount", "2,99,", "x,99,7")
    exports.load_migrated(namespace, ORDERS, str(export_dir), {"total": "amount"})
    bronze_df = namespace.read(ORDERS.bronze_table).select(
        *ORDERS.schema.names, "migrated"
    )
    assert_rows(
        bronze_df,
        [
            (1, None, 5, None, True),
            (2, None, None, None, False),
            (None, None, 7, None, False),
        ],
    )
    with pytest.raises(ValueError, match="sum"):
        exports.load_migrated(namespace, ORDERS, str(export_dir), {"total": "sum"})


def test_validation_publishes_valid_files_once_without_data_loss(
    namespace, tmp_path, despite_stops
):
    export_dir = tmp_path / "exports"
    write_lines(export_dir / "sound.csv", ORDER_HEADER, "1,1,10,Oslo", "2,1,,Oslo")
    write_lines(export_dir / "fatal.csv", ORDER_HEADER, "3,1,10,Oslo", "4,x,10,Oslo")
    assert (
        despite_stops(lambda: exports.validate_order_files(namespace, str(export_dir)))
        == 2
    )
    write_lines(export_dir / "empty.csv", ORDER_HEADER)
    write_lines(export_dir / "reordered.csv", "amount,customer_id,order_id", "2.5,1,5")

    results = exports.validate_order_files(namespace, str(export_dir)).collect()
    assert {row[0].rpartition("/")[2]: row[1:] for row in results} == {
        "sound.csv": ("published", 2, 0, 1, 10),
        "fatal.csv": ("held", 2, 1, 0, 0),
        "empty.csv": ("published", 0, 0, 0, 0),
        "reordered.csv": ("published", 1, 0, 1, Decimal("2.50")),
    }
    assert_rows(
        namespace.read(exports.GATE_SILVER_TABLE).select("order_id", "region"),
        [(1, "NO"), (5, "UNKNOWN")],
    )
    assert_rows(namespace.read(exports.GATE_HELD_TABLE).select("order_id"), [(3,)])
    rejected_df = namespace.read(exports.GATE_REJECTED_TABLE).select(
        "order_id", "rejection_reason", "_source_file"
    )
    expected = [
        (2, "VALID_AMOUNT", f"file:{export_dir}/sound.csv"),
        (4, "VALID_CUSTOMER_ID", f"file:{export_dir}/fatal.csv"),
    ]
    assert_rows(rejected_df, expected)


def test_interrupted_replay_completes_original_batch_before_new_fixes(
    spark, namespace, tmp_path, despite_stops
):
    lines = [
        "1,1,1,Oslo",
        "2,1,,Lund",
        "2,1,,Lund",
        "3,,3,Lund",
        "4,1,,Lund",
        ",1,5,Lund",
    ]
    load_entity(
        namespace, ORDERS, write_lines(tmp_path / "orders.csv", ORDER_HEADER, *lines)
    )
    initial_fixes = [
        "(1, 2, 1, 9, 'Lund', 1)",
        "(2, 2, 1, 2, 'Oslo', 1)",
        "(3, 3, 7, NULL, NULL, 1)",
        "(4, 1, 1, 9, NULL, 1)",
    ]
    all_fixes_df = make_fixes(
        spark,
        *initial_fixes,
        "(5, 4, 1, 4, NULL, 2)",
        "(6, NULL, 1, 1, NULL, 2)",
        "(7, 8, 1, 1, NULL, 2)",
    )
    fixes_per_attempt = iter(
        [make_fixes(spark, *initial_fixes), all_fixes_df, all_fixes_df]
    )

    def run_remaining_attempts():
        for fixes_df in fixes_per_attempt:
            replay_quarantine(namespace, ORDERS, fixes_df)

    assert despite_stops(run_remaining_attempts) == 3
    assert_rows(
        namespace.read(ORDERS.silver_table).select("order_id"), [(1,), (2,), (2,)]
    )
    assert_rows(
        namespace.read(ORDERS.rejected_table).select("order_id"), [(3,), (4,), (None,)]
    )

    for _ in range(2):
        replay_quarantine(namespace, ORDERS, all_fixes_df)
        silver_df = namespace.read(ORDERS.silver_table).filter(
            "_source_file IS NOT NULL"
        )
        expected = [(1, 1, "NO"), (2, 2, "NO"), (2, 2, "NO"), (4, 4, "UNKNOWN")]
        assert_rows(silver_df.select("order_id", "amount", "region"), expected)
        rejected_df = namespace.read(ORDERS.rejected_table).select(
            "order_id", "rejection_reason", "rejection_severity"
        )
        assert_rows(
            rejected_df,
            [
                (3, "VALID_AMOUNT", "business_invalid"),
                (None, "VALID_ORDER_ID", "critical"),
            ],
        )


def test_replay_fails_when_silver_is_older_than_quarantine(spark, namespace, tmp_path):
    path = write_lines(tmp_path / "orders.csv", ORDER_HEADER, "1,,1,Oslo")
    fixes_df = make_fixes(spark, "(1, 1, 1, 1, 'Oslo', 1)")
    load_entity(namespace, ORDERS, path)
    replay_quarantine(namespace, ORDERS, fixes_df)
    with pytest.raises(UpdateFailedError):
        load_entity(namespace, ORDERS, path, "fail")
    with pytest.raises(FullRefreshRequiredError):
        replay_quarantine(namespace, ORDERS, fixes_df)
    assert namespace.read(ORDERS.silver_table).count() == 1


def test_file_parts_are_held_or_published_together(namespace, tmp_path):
    parts = {
        "sound/1": "1,1,10,Oslo",
        "sound/2": "2,1,5,Oslo",
        "fatal/1": "3,1,10,Oslo",
        "fatal/2": ",1,1,Oslo",
    }
    for name, record in parts.items():
        write_lines(tmp_path / "exports" / name, ORDER_HEADER, record)
    folder_name = F.regexp_extract("_source_file", "([^/]+)/[^/]+$", 1)
    results_df = exports.validate_order_files(
        namespace, str(tmp_path / "exports"), whole_file=folder_name
    )
    assert_rows(
        results_df, [("sound", "published", 2, 0, 2, 15), ("fatal", "held", 2, 1, 0, 0)]
    )
    assert_rows(
        namespace.read(exports.GATE_SILVER_TABLE).select("order_id"), [(1,), (2,)]
    )

"""Tests for feed ingestion with schema evolution and rescued record repair. All records are synthetic."""

import gzip
import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from cupel.errors import CupelError, FullRefreshRequiredError
from cupel.operators import evolution
from cupel.operators.rescue import get_rescued_text
from cupel.plans.recovery import repair_rescued
from cupel.plans.retail import ORDER_FEED
from cupel.streaming.quality import running_rule_counts
from tests.comparing import assert_rows
from tests.helpers import FEED_HEADER, write_lines

TABLES = (ORDER_FEED.bronze_table, ORDER_FEED.clean_table, ORDER_FEED.rescued_table)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def folders(namespace, landing, tmp_path):
    return namespace, str(landing), str(tmp_path / "schema")


def sizes(namespace):
    return [namespace.read(table).count() for table in TABLES]


def test_feed_evolves_schema_rescues_bad_values_and_resumes(
    namespace, landing, folders, despite_stops
):
    run = partial(ORDER_FEED.run, *folders)
    run()
    assert sizes(namespace) == [0, 0, 0]

    write_lines(
        landing / "1.csv",
        FEED_HEADER,
        "O1,C1,10,2025-01-06",
        "O2,C2,,",
        "O3,C1,1.005,2025-01-07",
    )
    run()
    assert sizes(namespace) == [3, 3, 0]

    write_lines(
        landing / "2.csv", "store,amount,order_id", "007,4,O4", ",5,O5", "008,6,"
    )
    write_lines(landing / "only_header.csv", "note")
    assert despite_stops(run) >= 2
    assert sizes(namespace) == [6, 5, 0]

    write_lines(
        landing / "3.csv", FEED_HEADER, "O6,C3,6,2025-01-08", ',C3,"1,5",2025-02-30'
    )
    assert despite_stops(run) >= 2
    run()
    assert sizes(namespace) == [8, 6, 1]

    assert list(ORDER_FEED.schema(namespace).columns) == [
        *FEED_HEADER.split(","),
        "store",
        "note",
    ]
    clean_df = namespace.read(ORDER_FEED.clean_table).filter(
        "order_id IN ('O3', 'O4', 'O6') AND _ingested_at IS NOT NULL"
    )
    expected = [
        ("O3", Decimal("1.01"), None, None),
        ("O4", Decimal(4), "007", None),
        ("O6", Decimal(6), None, None),
    ]
    assert_rows(clean_df.select("order_id", "amount", "store", "note"), expected)
    rescued_row = (
        namespace.read(ORDER_FEED.rescued_table)
        .withColumn("text", get_rescued_text("amount"))
        .first()
    )
    assert json.loads(rescued_row["_rescued_data"]) == {
        "amount": "1,5",
        "order_date": "2025-02-30",
    }
    assert (rescued_row.customer_id, rescued_row.amount, rescued_row.text) == (
        "C3",
        None,
        "1,5",
    )
    counts_df = running_rule_counts(namespace, ORDER_FEED.clean_table)
    assert_rows(
        counts_df.select("rule_name", "passed_records", "dropped_records"),
        [("valid_order_id", 6, 1)],
    )


def test_changed_schema_hints_require_full_refresh_that_reprocesses_all_files(
    namespace, landing, folders
):
    write_lines(
        landing / "1.csv",
        "order_id,amount,quantity",
        "large,123456789012,1",
        "worded,1,2 pcs",
    )
    ORDER_FEED.run(*folders)
    assert_rows(
        namespace.read(ORDER_FEED.clean_table).select("order_id", "quantity"),
        [("worded", "2 pcs")],
    )

    updated_feed = replace(
        ORDER_FEED, hints="order_id string, amount decimal(18,2), quantity bigint"
    )
    with pytest.raises(FullRefreshRequiredError):
        updated_feed.run(*folders)
    updated_feed.run(*folders, full_refresh=True)
    write_lines(landing / "2.csv", "quantity,order_id", "3,later")
    updated_feed.run(*folders)
    assert_rows(
        namespace.read(ORDER_FEED.clean_table).select("order_id", "quantity"),
        [("large", 1), ("later", 3)],
    )
    assert sizes(namespace) == [3, 2, 1]
    assert "order_date" not in updated_feed.schema(namespace).columns


def test_ingests_wide_compressed_and_empty_files_from_date_partitions(
    namespace, landing, folders
):
    extra_columns = [f"extra_{i}" for i in range(300)]
    write_lines(landing / "day=2025-01-06" / "empty.csv")
    csv_text = f"order_id,{','.join(extra_columns)}\r\nO1,{','.join(extra_columns)}\r\n"
    (landing / "day=2025-01-06" / "wide.csv.gz").write_bytes(
        gzip.compress(csv_text.encode())
    )
    ORDER_FEED.run(*folders)
    assert_rows(
        namespace.read(ORDER_FEED.clean_table).select("order_id", *extra_columns),
        [("O1", *extra_columns)],
    )


def test_exceeding_column_limit_fails_before_writing_tables(
    namespace, landing, folders, monkeypatch
):
    monkeypatch.setattr("cupel.operators.evolution.MAX_COLUMNS", 5)
    write_lines(landing / "1.csv", "first,record,instead,of,a,header")
    with pytest.raises(CupelError, match="beyond 5 columns"):
        ORDER_FEED.run(*folders)
    assert namespace.table_names() == []


def test_backlog_is_processed_in_batches_with_schema_evolution(
    namespace, landing, folders, monkeypatch
):
    monkeypatch.setattr("cupel.sources.tables.FILES_PER_BATCH", 1)
    for column in ("first", "second"):
        write_lines(landing / f"{column}.csv", f"order_id,{column}", f"{column},filled")
    ORDER_FEED.run(*folders)
    assert len(namespace.find(ORDER_FEED.bronze_table).batches()) == 2
    clean_df = namespace.read(ORDER_FEED.clean_table).select(
        "order_id", "first", "second"
    )
    assert_rows(clean_df, [("first", "filled", None), ("second", None, "filled")])


def test_repair_releases_each_record_exactly_once(
    namespace, landing, folders, despite_stops
):
    records = ["O1,C1,1,", 'O2,C1,"kr 2,50",31.01.2025', "O3,C1,kr 3,soon", ",C1,kr 4,"]
    write_lines(landing / "1.csv", FEED_HEADER, *records)
    ORDER_FEED.run(*folders)
    assert despite_stops(lambda: repair_rescued(namespace)) == 2
    write_lines(landing / "2.csv", FEED_HEADER, "O5,C1,,2025/02/03")
    ORDER_FEED.run(*folders)
    repair_rescued(namespace)

    unreleased_df = (
        repair_rescued(namespace)
        .filter("outcome <> 'released'")
        .select("amount", "_rescued_data", "outcome")
    )
    assert_rows(
        unreleased_df,
        [(3, '{"order_date":"soon"}', "malformed"), (4, None, "no_order_id")],
    )
    clean_df = namespace.read(ORDER_FEED.clean_table).filter("_rescued_data IS NULL")
    expected = [
        ("O1", 1, None),
        ("O2", Decimal("2.50"), date(2025, 1, 31)),
        ("O5", None, date(2025, 2, 3)),
    ]
    assert_rows(clean_df.select("order_id", "amount", "order_date"), expected)


def test_column_limit_error_names_file_and_corrected_file_is_ingested(
    namespace, landing, folders, monkeypatch
):
    monkeypatch.setattr(evolution, "MAX_COLUMNS", 6)
    write_lines(landing / "wide.csv", f"{FEED_HEADER},a,b,c", "O1,C1,5,2025-01-06,x,y")
    with pytest.raises(CupelError, match="wide.csv"):
        ORDER_FEED.ingest(*folders)
    write_lines(
        landing / "wide.csv",
        f"{FEED_HEADER},_typed_0,_TYPED_1",
        "O1,C1,5,2025-01-06,x,y",
    )
    ORDER_FEED.ingest(*folders)
    assert_rows(
        namespace.read(ORDER_FEED.bronze_table).select(
            "amount", "_typed_0", "_typed_1"
        ),
        [(5, "x", "y")],
    )

"""Tests for reading CSV columns by position and by header name. All records are synthetic."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from cupel.operators.evolution import FeedSchema
from cupel.plans.exports import measure_parse_loss
from cupel.plans.retail import CUSTOMER_SCHEMA, ORDER_SCHEMA
from cupel.queries.files import FEED_RECORDS, feed_with_evolved_schema
from cupel.sources.declared_csv import MULTILINE, read_csv, stream_csv, with_lineage
from cupel.sources.headed_csv import (
    CsvFileSet,
    extract_file_headers,
    number_lines,
    read_lines,
    stream_lines,
)
from cupel.streaming.runner import append_stream, process_available
from tests.comparing import assert_rows, connect
from tests.helpers import (
    CUSTOMER_HEADER,
    ORDER_HEADER,
    get_physical_plan,
    settings,
    write_lines,
)


def test_malformed_field_becomes_null_without_dropping_record(spark, tmp_path):
    header = "any,other,header"
    lines = [
        "",
        header,
        "1,2,3.456,Oslo,surplus",
        "  ",
        '#1,2,"12,50", Oslo ',
        "5",
        ",,,",
        header,
    ]
    assert_rows(
        read_csv(spark, write_lines(tmp_path / "orders.csv", *lines), ORDER_SCHEMA),
        [
            (1, 2, Decimal("3.46"), "Oslo"),
            (None, 2, None, " Oslo "),
            (5, None, None, None),
            *[(None,) * 4] * 2,
        ],
    )


def test_strings_are_unquoted_but_otherwise_unchanged(spark, tmp_path):
    lines = [f"\ufeff{CUSTOMER_HEADER}\r", '1," A, ""B"" \\",NULL,\tc\\o\r', '2,"",Å']
    path = write_lines(tmp_path / "customers.csv", *lines)
    expected = [(1, ' A, "B" \\', "NULL", "\tc\\o"), (2, None, "Å", None)]
    assert_rows(read_csv(spark, path, CUSTOMER_SCHEMA), expected)


def test_multiline_option_allows_line_breaks_in_fields(spark, tmp_path):
    path = write_lines(
        tmp_path / "customers.csv", CUSTOMER_HEADER, '1,"two\r\nlines",Oslo,'
    )
    assert_rows(
        read_csv(spark, path, CUSTOMER_SCHEMA, MULTILINE),
        [(1, "two\r\nlines", "Oslo", None)],
    )


@pytest.mark.parametrize("options", [None, MULTILINE], ids=["lines", "multiline"])
def test_reads_all_records_with_lf_and_crlf_line_endings(
    spark, namespace, tmp_path, options
):
    lines = [
        " ",
        ORDER_HEADER,
        "1,1,1,Oslo",
        "\t",
        "",
        "2,2,2,Bergen" + ",x" * 21_000,
        " \x00\x1f",
        '3,3,3,"Å, Nord"',
    ]
    write_lines(tmp_path / "in" / "lf.csv", *lines)
    write_lines(tmp_path / "in" / "crlf.csv", *(f"{line}\r" for line in lines))
    expected = [
        (1, 1, 1, "Oslo"),
        (2, 2, 2, "Bergen"),
        (3, 3, 3, "Å, Nord"),
        (None,) * 4,
        (None,) * 4,
    ] * 2
    assert_rows(read_csv(spark, str(tmp_path / "in"), ORDER_SCHEMA, options), expected)
    append_stream(
        stream_csv(spark, str(tmp_path / "in"), ORDER_SCHEMA, options),
        namespace,
        "streamed",
    )
    assert_rows(namespace.read("streamed"), expected)


def test_rejects_unsupported_csv_dialect(spark, tmp_path):
    with pytest.raises(ValueError, match="sep"):
        read_csv(spark, str(tmp_path), ORDER_SCHEMA, {"sep": ";"})


def test_parse_loss_matches_loaded_null_counts(spark, tmp_path):
    path = write_lines(
        tmp_path / "orders.csv",
        ORDER_HEADER,
        "\t",
        "x,,1" + "," * 21_000,
        '1,2,"1,5"',
        "7",
    )
    loss_df = measure_parse_loss(CsvFileSet.from_path(spark, path), ORDER_SCHEMA)
    loaded_rows = read_csv(spark, path, ORDER_SCHEMA).collect()
    null_counts = [
        (name, 4, sum(row[name] is None for row in loaded_rows))
        for name in ORDER_SCHEMA.names[:3]
    ]
    assert_rows(
        loss_df.selectExpr("column_name", "records", "empty_values + malformed_values"),
        null_counts,
    )


def test_header_extraction_avoids_sort(spark, tmp_path):
    assert "Sort" not in get_physical_plan(
        extract_file_headers(
            read_lines(spark, write_lines(tmp_path / "one.csv", "a", "1"))
        )
    )


def test_lineage_adds_source_file_and_single_ingestion_timestamp(spark, tmp_path):
    paths = [
        write_lines(tmp_path / name, ORDER_HEADER, "1,1,1,Oslo")
        for name in ("a.csv", "deeper/b.csv")
    ]
    rows = with_lineage(read_csv(spark, str(tmp_path), ORDER_SCHEMA)).collect()
    assert sorted(row["_source_file"] for row in rows) == [
        f"file:{path}" for path in paths
    ]
    assert len({row["_ingested_at"] for row in rows}) == 1


@pytest.mark.parametrize("streamed", [False, True])
def test_files_split_across_partitions_use_their_own_header(
    spark, namespace, tmp_path, streamed
):
    landing_dir = tmp_path / "landing"
    write_lines(
        landing_dir / "one.csv", "", "a,b", *(f"a{n},b{n}" for n in range(300)), "a,b"
    )
    write_lines(
        landing_dir / "two +%20.csv",
        "\ufeffb,c,a,b",
        *(f"b{n},c,a{n},later" for n in range(300, 600)),
    )

    def write_batch(files, batch_id):
        namespace.table("records").append(files.by_name(["a", "b", "absent"]), batch_id)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        if streamed:
            lines_df = stream_lines(spark, str(landing_dir))
            process_available(
                lines_df,
                namespace,
                "lines",
                lambda df, batch_id: write_batch(
                    CsvFileSet.from_lines(number_lines(df)), batch_id
                ),
            )
        else:
            write_batch(CsvFileSet.from_path(spark, str(landing_dir)), "all")
    records_df = namespace.read("records").select("a", "b", "absent")
    assert len(records_df.inputFiles()) > 5
    assert_rows(
        records_df, [("a", "b", None), *((f"a{n}", f"b{n}", None) for n in range(600))]
    )


def test_landed_at_is_file_modification_time_in_utc(spark, tmp_path):
    os.utime(write_lines(tmp_path / "one.csv", "a", "1"), (0, 86_400.25))
    landed_at_df = (
        CsvFileSet.from_path(spark, str(tmp_path)).by_name(["a"]).select("_landed_at")
    )
    assert_rows(landed_at_df, [(datetime(1970, 1, 2, 0, 0, 0, 250_000),)])


def test_records_are_parsed_once_without_shuffle(spark, odd_dir):
    files = CsvFileSet.from_lines(
        spark.read.parquet(f"{odd_dir}/order_feed_csv.parquet")
    )
    plan = get_physical_plan(
        FeedSchema.from_hints("amount decimal(10,2), order_date date")
        .read(files)
        .filter("amount > 0")
    )
    assert "hashpartitioning" not in plan
    assert plan.count("regexp_replace") == 1


def test_evolved_schema_includes_every_header_column(spark, odd_dir):
    with connect(odd_dir) as connection:
        records = connection.sql(
            f"SELECT order_id, amount, header, fields FROM ({FEED_RECORDS})"
        ).fetchall()
    evolved_df = feed_with_evolved_schema(spark, odd_dir)
    hinted_cols = evolved_df.columns[:4]
    added_cols = evolved_df.columns[4:]
    source_cols = {name for _, _, header, _ in records for name in header} | {
        "only",
        "header",
    }
    assert sorted(name.removesuffix("_2") for name in added_cols) == sorted(
        source_cols - {None, *hinted_cols}
    )
    assert {"Amount_2", "_rescued_data_2", "a.b", "`c` d", " order_id"} <= set(
        added_cols
    )

    def get_field(column, header, fields):
        return dict(zip(header, fields, strict=False)).get(column.removesuffix("_2"))

    expected = [
        (key, amount, *(get_field(name, *line) for name in added_cols))
        for key, amount, *line in records
    ]
    assert_rows(evolved_df.drop("customer_id", "order_date"), expected)

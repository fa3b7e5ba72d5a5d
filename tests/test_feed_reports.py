"""Edge case tests for the feed reports. All files are synthetic."""

from datetime import date, datetime

from cupel.plans import feed_reports
from cupel.sources.headed_csv import CsvFileSet
from tests.comparing import assert_rows
from tests.helpers import FEED_HEADER


def make_feed_lines(spark, **files):
    """Build a DataFrame of lines from ``file_name=(day, *lines)``, where ``day`` is the arrival day in January 2025."""
    rows = [
        (name, line_no, text, datetime(2025, 1, day))
        for name, (day, *lines) in files.items()
        for line_no, text in enumerate(lines)
    ]
    schema = "file_name string, line_no long, line_text string, landed_at timestamp_ntz"
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_duplicate_file_detection_respects_line_order_and_ignores_blank_lines(spark):
    lines_df = make_feed_lines(
        spark,
        z_original=(1, "order_id", "O1", "O2"),
        resent=(2, "", "order_id", "O1", "  ", "O2"),
        reordered=(2, "order_id", "O2", "O1"),
        longer=(2, "order_id", "O1", "O2", "O2", "O2"),
        bare=(3, "order_id"),
        bare_again=(4, "order_id"),
    )
    duplicates_df = feed_reports.audit_files(lines_df).filter("copy_of IS NOT NULL")
    assert_rows(
        duplicates_df.select("file_name", "copy_of"), [("resent", "z_original")]
    )


def test_column_counts_as_missing_only_in_strictly_later_files(spark):
    lines_df = make_feed_lines(
        spark,
        early=(1, "amount"),
        b=(2, "note"),
        a=(2, "note", "x"),
        c=(2, "amount"),
        late=(3, "amount"),
    )
    note_history_df = feed_reports.build_schema_history(
        CsvFileSet.from_lines(lines_df)
    ).filter("column_name = 'note'")
    assert_rows(
        note_history_df, [("note", "string", False, "a", datetime(2025, 1, 2), 2, 1, 1)]
    )


def test_type_inference_requires_95_percent_match_and_keeps_zero_padded_codes_as_strings(
    spark,
):
    records = ["1,1,007,0.5,2025-01-06"] * 18 + ["1,x,007,1,", "x,x,7,1,"]
    files = CsvFileSet.from_lines(
        make_feed_lines(
            spark, only=(1, "enough,too_few,code,rate,day,unused", *records)
        )
    )
    proposals = {
        row.column_name: row[-2:] for row in feed_reports.propose_types(files).collect()
    }
    typed_columns = {
        "enough": ("bigint", 1),
        "rate": ("decimal(10,2)", 0),
        "day": ("date", 0),
    }
    assert proposals == typed_columns | dict.fromkeys(
        ["too_few", "code", "unused"], ("string", 0)
    )


def test_drift_compares_adjacent_weeks_and_handles_tied_amounts(spark):
    amounts_by_day = {
        "2025-01-12": [1, 2, 2, 3],
        "2025-01-13": [2, 2],
        "2025-01-27": [9],
    }
    records = [
        f"O1,C1,{amount},{day}"
        for day, amounts in amounts_by_day.items()
        for amount in amounts
    ]
    orders_df = feed_reports.get_clean_orders(
        CsvFileSet.from_lines(make_feed_lines(spark, only=(14, FEED_HEADER, *records)))
    )
    expected = [
        (date(2025, 1, 6), 4, 0, None),
        (date(2025, 1, 13), 2, 4, 0.25),
        (date(2025, 1, 27), 1, 0, None),
    ]
    assert_rows(feed_reports.amount_drift(orders_df), expected)
    assert_rows(
        feed_reports.lateness(orders_df),
        [(-13, 1, 9, 1 / 7), (1, 2, 4, 3 / 7), (2, 4, 8, 1.0)],
    )

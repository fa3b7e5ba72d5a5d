"""Tests for column expressions."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType

from cupel.functions.casts import is_malformed, parse
from cupel.functions.csv_fields import split_fields
from cupel.functions.json_paths import integer_at, parse_document, string_at
from cupel.functions.times import hour_start, seconds_between, week_start

EDGE_CASE_TEXT = st.text(' ,"\\\t$1aå\u2028\x85', max_size=5)


def evaluate_expressions(spark, texts, *expressions):
    return [
        tuple(row)
        for row in spark.createDataFrame(zip(texts), "text string")
        .select(*expressions)
        .collect()
    ]


@pytest.mark.parametrize(
    ("data_type", "well_formed", "malformed"),
    [
        (
            LongType(),
            {"7": 7, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
            [" 7", "7\n", "7.0", "٧", str(2**63)],
        ),
        (
            DecimalType(10, 2),
            {
                "1": Decimal(1),
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "4" * 60: Decimal("0.44"),
            },
            ["12,50", ".5", "5.", "1e2", "NaN", "99999999.995", "9" * 60],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-3-1", "2025-03-01T00", "0000-01-01"],
        ),
        (BooleanType(), {"true": True}, ["maybe"]),
    ],
)
def test_parse_accepts_only_strict_formats(spark, data_type, well_formed, malformed):
    text_col = F.col("text")
    actual = evaluate_expressions(
        spark,
        [None, *well_formed, *malformed],
        parse(text_col, data_type),
        is_malformed(text_col, data_type),
    )
    expected_valid = [(value, False) for value in (None, *well_formed.values())]
    assert actual == expected_valid + [(None, True)] * len(malformed)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5), min_size=50, max_size=50)
)
def test_split_fields_round_trips_quoted_csv(spark, records):
    lines = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
        lines += buffer.getvalue().split("\n")[:-1]
    assert evaluate_expressions(spark, lines, split_fields(F.col("text"))) == list(
        zip(records * 2)
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_field = 'a,"b' * 200_000
    line = 'x,"' + long_field.replace('"', '""') + '",y'
    assert evaluate_expressions(spark, [line], split_fields(F.col("text"))) == [
        (["x", long_field, "y"],)
    ]


def test_json_extraction_returns_null_for_wrong_type_or_invalid_document(spark):
    expected = {
        '{"v": "5"}': ("5", None),
        '{"v": 5}': (None, 5),
        '{"v": ""}': ("", None),
        **{
            f'{{"v": {value}}}': (None, None)
            for value in ("5.0", "true", "null", '["5"]', 2**63)
        },
        **dict.fromkeys(
            [None, "", '{"v": 5', '{"v": 5}}', '{"v": 5}]', '{"v": 5} x', "{'v': 5}"],
            (None, None),
        ),
        **dict.fromkeys(
            ['{"v": 5},"x":1', '{"v": 5},1', '{"v": 5},1] x', '{"v": 5}}]'],
            (None, None),
        ),
    }
    document = parse_document("text")
    assert evaluate_expressions(
        spark, expected, string_at(document, "$.v"), integer_at(document, "$.v")
    ) == list(expected.values())


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    start = F.expr("TIMESTAMP_NTZ '2025-03-30 02:30:00.9'")
    end = F.expr("TIMESTAMP_NTZ '2025-03-30 03:30:00.1'")
    actual = evaluate_expressions(
        spark, [""], seconds_between(start, end), hour_start(start), week_start(start)
    )
    assert actual == [(3599, datetime(2025, 3, 30, 2), date(2025, 3, 24))]

"""Generate small raw tables from a few edge-case values, so nulls, ties, duplicates and skewed keys are common.

All names, addresses and malformed records are synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_MONEY = pa.decimal128(10, 2)
_TIME = pa.timestamp("us")
_CUSTOMER = {
    "customer_id": _ID,
    "customer_name": _TEXT,
    "city": _TEXT,
    "customer_email": _TEXT,
}
_ORDER = {"order_id": _ID, "customer_id": _ID, "amount": _MONEY, "city": _TEXT}
_LINE = {"file_name": _TEXT, "line_no": _ID, "line_text": _TEXT}
_ORIGIN = pa.struct({"deployment": _TEXT, "update_id": _TEXT, "flow_name": _TEXT})
SCHEMAS = {
    "raw_customers": _CUSTOMER,
    "raw_orders": _ORDER,
    "order_fixes": {"fix_id": _ID, **_ORDER, "fixed_at": _TIME},
    "customer_cdc_feed": {
        **_CUSTOMER,
        "change_type": _TEXT,
        "sequence_num": _ID,
        "landed_at": _TIME,
    },
    "order_feed_csv": {**_LINE, "landed_at": _TIME},
    "order_export_csv": _LINE,
    "customer_export_csv": _LINE,
    "run_event_log": {
        "event_id": _ID,
        "event_time": _TIME,
        "event_type": _TEXT,
        "origin": _ORIGIN,
        "details": _TEXT,
    },
    "city_regions": {"city": _TEXT, "region_code": _TEXT},
}

# This local time falls in the DST gap, so it does not exist in the tests' time zone.
_DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 0, 500_001)

_NAMES = [
    None,
    "",
    "  ",
    "Ada",
    " Ada ",
    "\tAda",
    "NULL",
    'A "B", C\\',
    "Åse",
    "\U0001f600",
    "Ａ",
    "two\r\nlines",
]
_CITIES = [
    None,
    "",
    "Oslo",
    "Oslo",
    " Oslo ",
    "oslo",
    " Bergen",
    "Bergen",
    "Trondheim\t",
    "Malmö",
]
_EMAILS = [None, "", "no-at-sign", "a@example.com", " A@EXAMPLE.com ", "b@example.com"]
_AMOUNTS = [
    None,
    *map(
        Decimal,
        ("0", "-0.01", "-500", "1", "1", "2.50", "3", "4", "5", "20", "99999999.99"),
    ),
]
_INTEGER_TEXTS = [
    "",
    "7",
    "+7",
    "-007",
    " 7",
    "7.0",
    "#7",
    "٧",
    "9223372036854775807",
    "9223372036854775808",
]
_AMOUNT_TEXTS = [
    *(
        "",
        "1",
        "2.5",
        "3.10",
        "4",
        "+5.00",
        "-1.005",
        "0.994999",
        "007.1",
        "99999999.994",
        "99999999.995",
    ),
    *(
        "12,50",
        "kr 12.50",
        "kr 1,5",
        "kr kr 1",
        "1,000.50",
        ".5",
        "5.",
        "1e2",
        " 1",
        "pending",
    ),
]
_DATE_TEXTS = [
    *(
        "",
        "2025-03-16",
        "2025-03-17",
        "2025-03-23",
        "2025-03-24",
        "2025-03-30",
        "2025-04-20",
    ),
    *("2024-02-29", "1500-03-01"),
    *(
        "2025-02-29",
        "2025-3-1",
        "2025",
        "03.02.2025",
        "30.02.2025",
        "2025/02/03",
        "2025-03-16 ",
        "0000-01-01",
    ),
]
_FIELD_TEXTS = {
    "order_id": _INTEGER_TEXTS,
    "customer_id": _INTEGER_TEXTS,
    "cust_no": _INTEGER_TEXTS,
    "amount": _AMOUNT_TEXTS,
    "total": _AMOUNT_TEXTS,
    "order_date": _DATE_TEXTS,
    "quantity": ["", *map(str, range(30)), "2 pcs"],
    "store_code": ["007", "12", "-01"],
    "ship_date": ["", "2025-04-01"],
    "discount": ["0", "0.10", "1"],
}
_FEED_TEXTS = {
    **_FIELD_TEXTS,
    "order_id": ["", "O1", "o1", " O1", *(f"O{number}" for number in range(2, 12))],
    "customer_id": ["", "C1", "C1", "C1", "C2", "C3", "C-1", "C01", "c1", "C999"],
    "amount": [*_AMOUNT_TEXTS, *map(str, range(20))],
    "order_date": [*_DATE_TEXTS, *_DATE_TEXTS[:7] * 3],
}
_FEED_HEADERS = [
    "order_id,customer_id,amount,order_date",
    "order_date,amount,customer_id,order_id,Region",
    "order_id,amount,region,quantity,store_code",
    '"order_id",customer_id,,amount,amount,order_date,region,Amount,a.b,`c` d,_rescued_data',
    "order_id,customer_id,amount,order_date,region,quantity,store_code,ship_date,discount,note",
    "customer_id,amount,order_date, order_id",
]
_ORDER_HEADERS = [
    "order_id,customer_id,amount,city",
    "order_id,customer_id,amount,city,",
    "order_id,customer_id,amount,city,coupon,coupon,total",
    "order_id,cust_no,city,total",
    "customer_id,order_id,amount",
    "Order_Id,customer_id,amount,city",
]
_CUSTOMER_HEADERS = [
    "customer_id,customer_name,city,customer_email",
    "customer_id,customer_name,city",
    'customer_id,city,customer_name,"e,mail"',
]
_TABLES = [
    *(
        "customers_bronze",
        "orders_bronze",
        "customers_silver",
        "orders_silver",
        "customers_rejected",
    ),
    *(
        "orders_rejected",
        "customer_order_summary",
        "customers_current",
        "pipelines.timing",
        "pipelines_view",
        None,
    ),
]


def generate(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def random_customer_id() -> int | None:
        return choice(
            [None, -1, 0, 1, 1, 1, 1, *(rng.randrange(2, 60) for _ in range(5))]
        )

    def random_customer() -> tuple:
        return random_customer_id(), choice(_NAMES), choice(_CITIES), choice(_EMAILS)

    def random_order() -> tuple:
        return (
            choice([None, -1, *range(40)]),
            random_customer_id(),
            choice(_AMOUNTS),
            choice(_CITIES),
        )

    def random_timestamp() -> datetime:
        return _DST_GAP_TIMESTAMP + timedelta(
            days=choice([-30, -13, -7, -6, -1, 0, 1, 2]), hours=choice([0, 21])
        )

    customers = [random_customer() for _ in range(90)]
    change_types = [
        "INSERT",
        "UPDATE",
        "UPDATE",
        "DELETE",
        "delete",
        "DELETE ",
        "",
        None,
    ]
    sequences = [None, *range(-2, 40)]
    changes = [
        (
            *choice([random_customer(), choice(customers)]),
            choice(change_types),
            choice(sequences),
        )
        for _ in range(250)
    ]
    feed_lines = list(_generate_files(rng, _FEED_HEADERS * 2, _FEED_TEXTS))
    landing_times = {name: random_timestamp() for name, _, _ in feed_lines}
    return {
        "raw_customers": customers + customers[:10],
        "raw_orders": [random_order() for _ in range(200)]
        + [(7, 1, Decimal(3), "Oslo")] * 30,
        "order_fixes": [
            (fix_id, *random_order(), random_timestamp()) for fix_id in range(50)
        ],
        "customer_cdc_feed": [
            (*change, random_timestamp()) for change in changes + changes[:40]
        ],
        "order_feed_csv": [
            (*line, landing_times[line[0]] + timedelta(days=choice([0, 0, 3])))
            for line in feed_lines
        ],
        "order_export_csv": [
            *_generate_files(rng, _ORDER_HEADERS, _FIELD_TEXTS),
            *_generate_files(
                rng,
                _ORDER_HEADERS[:2],
                {**_FIELD_TEXTS, "order_id": ["1"], "customer_id": ["2"]},
                sound=True,
            ),
        ],
        "customer_export_csv": list(
            _generate_files(rng, _CUSTOMER_HEADERS, _FIELD_TEXTS)
        ),
        "run_event_log": _log(rng),
        "city_regions": [("Oslo", "NO"), ("Malmö", "SE"), ("", "DK")],
    }


def write(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every raw table to the directory as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            directory / f"{name}.parquet",
        )
    return str(directory)


def _generate_files(
    rng: Random,
    headers: Sequence[str],
    column_values: Mapping[str, Sequence[str]],
    sound: bool = False,
) -> Iterator[tuple[str, int, str]]:
    """Yield (file_name, line_no, line_text) rows for one CSV file per header, followed by edge-case files.

    The edge cases are three copies of the first file (unchanged, reversed and with a repeated header), two
    header-only files and one blank file. If `sound` is true, records are never truncated or given an extra field.
    """
    default_values = [
        text for text in _NAMES + _CITIES if text is not None and "\n" not in text
    ]

    def random_record(header: str) -> str:
        values = [
            rng.choice(column_values.get(name.strip('"'), default_values))
            for name in header.split(",")
        ] + ["surplus"]
        fields = values[
            : rng.choice([-1] if sound else [-1, -1, -1, -1, -1, -1, 2, None])
        ]
        quoted = ['"' + value.replace('"', '""') + '"' for value in fields]
        return ",".join(
            q if set(v) & set('",') or rng.random() < 0.1 else v
            for v, q in zip(fields, quoted, strict=True)
        )

    files = [
        [header, *(random_record(header) for _ in range(25))] for header in headers
    ]
    first = files[0]
    files += [
        first,
        [first[0], *reversed(first[1:])],
        [*first, first[0]],
        ["only,header"],
        ["only,header"],
        [],
    ]
    for file_index, lines in enumerate(files):
        prefix = rng.choice(["", "_", ".", "a b/"])
        suffix = rng.choice([".csv", ".gz"])
        name = f"{prefix}{'sound' if sound else 'file'}%{file_index}{suffix}"
        padded = [
            text
            for line in [*lines, " "]
            for text in rng.choice([[line]] * 8 + [["", line], ["  ", line]])
        ]
        rows = [
            (name, 3 * line_index - 5, text) for line_index, text in enumerate(padded)
        ]
        yield from rng.sample(rows, len(rows))


def _log(rng: Random) -> list[tuple]:
    choice = rng.choice

    def random_count() -> object:
        return choice([0, 0, 0, 1, 5, 6, 100, 120, 121, 1000, None, "5", 2.5, [1]])

    def random_details(event_type: str) -> dict:
        if event_type == "update_progress":
            return {
                "state": choice(
                    [
                        "RUNNING",
                        *["COMPLETED"] * 2,
                        *["FAILED"] * 2,
                        "CANCELED",
                        "failed",
                        7,
                        None,
                    ]
                )
            }
        if event_type == "flow_definition":
            return {
                "input_datasets": choice(
                    [
                        rng.sample(_TABLES, 2),
                        rng.sample(_TABLES, 3),
                        [],
                        "orders_bronze",
                        [3],
                    ]
                )
            }
        names = (choice(["a", "b", None]) for _ in range(2))
        rules = [
            {
                "name": name,
                "passed_records": random_count(),
                "failed_records": random_count(),
            }
            for name in names
        ]
        return {
            "status": choice(
                ["RUNNING", "COMPLETED", "COMPLETED", "FAILED", "SKIPPED", True, None]
            ),
            "metrics": {"num_output_rows": random_count()},
            "data_quality": {
                "dropped_records": random_count(),
                "expectations": choice([rules, rules, [None, 1], {}]),
            },
        }

    events = []
    for update_index in range(70):
        deployment = choice(["prod", "prod", "prod", "prod", "dev", None])
        start_time = _DST_GAP_TIMESTAMP + timedelta(hours=12 * rng.randrange(-60, 3))
        event_types = [
            *["update_progress"] * rng.randrange(4),
            *["flow_definition"] * 6,
            *["flow_progress"] * 18,
        ]
        for event_type in [*event_types, "user_action"]:
            origin = {
                "deployment": deployment,
                "update_id": choice([f"u{update_index % 60}"] * 30 + [None]),
            }
            origin["flow_name"] = choice(_TABLES)
            payload_type = choice([event_type] * 20 + ["update_progress"])
            payload = json.dumps({payload_type: random_details(payload_type)})
            payload = choice(
                [payload] * 25
                + [
                    None,
                    "",
                    payload[:-1],
                    payload + "}",
                    payload + " x",
                    f"[{payload}]",
                ]
            )
            event_time = start_time + timedelta(
                seconds=choice([0, 0, 0.4, 59.9, 60, 1800, 3600])
            )
            events.append(
                (event_time, event_type, choice([origin] * 40 + [None]), payload)
            )
    rng.shuffle(events)
    rows = [(event_id, *event) for event_id, event in enumerate(events)]
    return rows + rng.sample(rows, 300)

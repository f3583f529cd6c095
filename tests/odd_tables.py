"""Helpers that write copies of the ride tables, either with edge-case values and skewed keys or with no rows."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INF, NAN

_UNCHANGED_TABLES = ("zones", "quality_rules", "rule_decisions", "model_replies")
# Tables to corrupt, mapped to the columns that must stay non-null and distinct.
_PROTECTED_COLUMNS = {
    "trips": {"row_id", "received_at"},
    "trips_v2": {"row_id", "received_at"},
    "trip_csv": {"file_id", "line_no", "line"},
    "riders": {"rider_id"},
    "rider_labels": {"label_id", "rider_a", "rider_b", "labelled_at"},
    "admissions": {"admission_id"},
    "ledger_entries": {"entry_id"},
    "orders": {"o_orderkey"},
    "lineitem": {"l_orderkey"},
    "embeddings": {"vec_id"},
}
_SKEWED_COLUMNS = (
    "trip_id",
    "rider_id",
    "vehicle_id",
    "zone_id",
    "postcode",
    "email",
    "l_linenumber",
)

# All strings are synthetic, including the addresses, phone numbers and corrupted values.
_EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "\t",
        "a\n",
        "N/A",
        "NaN",
        "TRUE",
        "it's \\ ${env:HOME}",
        'say "hi", twice',
        "Éa  ÜB",
        "😀",
        chr(0xFFFF),
    ),
    *(
        "007",
        "-0",
        "+1",
        " 4 ",
        "1.0",
        "1e3",
        "1d",
        "٣",
        "2147483648",
        "9223372036854775808",
        "12.500",
        "1.005",
    ),
    *(
        "2024-02-30",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "02/03/2024",
        "29-fEb-2024",
        "01-Foo-2024",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-05\n",
    ),
    *(
        "($1,000.5)",
        "-(5)",
        "$-5",
        "1,23",
        "1234,567",
        "999999999999.99",
        "1000000000000",
        " Credit\N{NBSP} card",
    ),
    *(
        "a@b.example",
        "a@b.co.c@d.example",
        "@x.y",
        "a@@b.c",
        "(999) 000-1234) 5",
        "9990001234567890",
        "x" * 120,
    ),
]
_EDGE_CASE_VALUES = {
    pa.int32(): [0, -1, 2**31 - 1, -(2**31)],
    pa.int64(): [0, -1, 2**63 - 1, -(2**63)],
    pa.float64(): [NAN, INF, -INF, -0.0, 0.0, 5e-324, 1e9, -1e9],
    pa.decimal128(12, 2): [
        Decimal("0.00"),
        Decimal("9999999999.99"),
        Decimal("-9999999999.99"),
    ],
    pa.decimal128(14, 4): [Decimal("0.0001"), Decimal("-9999999999.9999")],
    pa.date32(): [date.min, date.max, date(1582, 10, 10)],
    pa.timestamp("us"): [
        datetime(1890, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 10, 0, 500),
    ],
    pa.string(): _EDGE_CASE_STRINGS,
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for name in (*_UNCHANGED_TABLES, *_PROTECTED_COLUMNS):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in _PROTECTED_COLUMNS:
            _corrupt_rows(
                rows,
                [
                    field
                    for field in table.schema
                    if field.name not in _PROTECTED_COLUMNS[name]
                ],
                rng,
            )
        if name == "trips":
            rows[0]["row_id"], rows[1]["row_id"] = -(2**63), 2**63 - 1
        if name == "trip_csv":
            _corrupt_csv_lines(rows, rng)
        if name == "ledger_entries":
            rows_by_id = {row["entry_id"]: row for row in rows}
            rows = [rows_by_id[row["entry_id"]] for row in rows] + [
                rows_by_id[rows[0]["entry_id"]]
            ] * 100
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in (*_UNCHANGED_TABLES, *_PROTECTED_COLUMNS):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in _UNCHANGED_TABLES else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _corrupt_rows(rows: list[dict], fields: list[pa.Field], rng: random.Random) -> None:
    for field in fields:
        hot_key = rows[0][field.name]
        for row in rows:
            random_value = rng.random()
            if random_value < 0.05:
                row[field.name] = None
            elif random_value < (0.25 if field.type == pa.string() else 0.08):
                row[field.name] = rng.choice(_EDGE_CASE_VALUES.get(field.type, [None]))
            elif random_value > 2 / 3 and field.name in _SKEWED_COLUMNS:
                row[field.name] = hot_key


def _corrupt_csv_lines(rows: list[dict], rng: random.Random) -> None:
    for row in rows:
        if row["line_no"] > 1 and rng.random() < 0.7:
            fields = row["line"].split(",")
            replacement = rng.choice(_EDGE_CASE_STRINGS).replace("\n", "\r")
            fields[rng.randrange(len(fields))] = rng.choice(
                [replacement, '"' + replacement.replace('"', '""') + '"']
            )
            row["line"] = ",".join(fields)

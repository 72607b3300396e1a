"""Generate a small random database of edge cases: nulls, ties, orphaned keys, extreme values and malformed files.

All names, addresses, phone numbers and corrupted files are synthetic test data.
"""

import base64
import json
import random
from collections.abc import Sequence

from keelbook.catalog import BUSINESS, ColumnSpec, TableSpec

ROW_COUNTS = {
    "master_lists": 30,
    "cars": 8,
    "projects": 8,
    "invoices": 14,
    "customer_master": 16,
    "reported_periods": 14,
}
LARGE_TABLE_ROWS = 150

TEXTS = [
    "",
    "  ",
    "Ann",
    "ANN ",
    " ann",
    "Ánn",
    'a"b\\c',
    "<&>'",
    "tab\tline\r\nend",
    "\x01x\uffff",
    "[1]",
    "{",
    "漢😀",
    "é" * 300,
]
TIMES = [
    "09:00:00",
    "09:00:59",
    "12:00:00.5",
    "12:30:00",
    "17:00:00",
    "22:00:00",
    "06:00:00",
    "00:00:00",
    "24:00:00",
    "9:00",
    "09:00:00\n",
    "",
]
DATES = [
    "2000-12-31",
    "2015-03-16",
    "2016-03-04",
    "2016-03-05",
    "2016-03-07",
    "2016-03-12",
    "2017-01-31",
    "2021-03-14",
    "2022-01-01",
    "2022-11-01",
    "2022-12-31",
]
# 02:30 does not exist in New York on 2021-03-14 (daylight saving time gap).
TIMESTAMP_SUFFIXES = ["T00:00:00", "T00:00:00", "T02:30:00", "T23:59:59.999999"]
STATIONS = ["North", "NORTH  ", " North", "Nörth", "Nroth", "South", "", "N"]

VALUES_BY_COLUMN = {
    "list_name": ["Drivers", "Drivers", "Stations", "Stations", "Terms", "Other"],
    "row_source": [
        "Payments",
        "InsurancePayments",
        "OilChanges",
        "OtherServices",
        "Tires",
        "MaintenanceSchedules",
        "FillUps",
    ],
    "entry_name": STATIONS[:2] + ["South Side", "<Bo>"],
    "station": STATIONS,
    "currency": ["USD", "usd ", "EUR", " EUR", ""],
    "status_code": ["Sent", "PAID", "paid ", "draft ", "VOID", " void"],
    "accounting_email": [
        "a@x.example",
        "A@X.example ",
        "b@x.example",
        "c@x.example",
        "d@x.example",
        "none",
        "",
    ],
    "phone": [
        "+999 000 001",
        "999-000-001",
        "999 000 002",
        "999 000 003",
        "999 000 004",
        "123456",
        "0",
    ],
    "start_time": TIMES,
    "start_break": TIMES,
    "end_break": TIMES,
    "end_time": TIMES,
    "period_year": [2016, 2022],
    "period_month": [1, 3],
    "period_week": [1, 10, 11],
    "warranty_months": [1, 13, -1, 2_147_483_647],
    "user_id": ["u1", "U1 ", "u2", "u3", "U3", "u4", "u5", "u6", "u7"],
    "role_id": ["r1", "R1", "r2", "r3", "r4", "r5", "r6"],
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "bigint": [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99, -1],
    "int": [0, 4, 87, -3],
    "double": [0.0, 0.5, 2.5, -1.5, 0.07, 33.333, 1234.5],
    "boolean": [True, False],
    "binary": [b"", b"\x00\xff", bytes(range(100))],
    "date": DATES,
    "timestamp_ntz": [
        day + time_suffix for day in DATES for time_suffix in TIMESTAMP_SUFFIXES
    ],
    "decimal(4,4)": ["0", "0.0725", "0.9999"],
    "decimal(7,4)": ["0", "4.5"],
    "decimal(12,2)": ["0", "9000.25", "9999999999.99"],
    "decimal(14,4)": [
        "0",
        "0.0001",
        "2.499",
        "12.345",
        "-7.5",
        "300",
        "5300",
        "10300.0001",
        "9999999999.9999",
    ],
    "decimal(18,8)": ["0", "0.00000001", "-0.14561747", "100", "9999999999.99999999"],
}
INVALID_VALUES = [
    None,
    "n/a",
    "",
    [1],
    {"a": 1},
    1.5,
    10**25,
    "2021-02-30",
    "2021-02-30T00:00:00",
    " 7",
]
MALFORMED_FILES = ["", '[{"id": 1', "{}", "[null]", "[1]", "[{}] trailing"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all stored tables and `snapshot_files`. Only primary key and NOT NULL constraints are guaranteed."""
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(spec, rng, ROW_COUNTS.get(name, LARGE_TABLE_ROWS))
        for name, spec in BUSINESS.stored().items()
    }
    tables["fill_ups"] += [
        {**row, "fill_up_id": -row["fill_up_id"], "notes": "again"}
        for row in tables["fill_ups"][::9]
    ]
    for row in tables["loan_transactions"][10:]:
        row["related_id"] = rng.choice(
            [None, 999, row["transaction_id"], *[row["transaction_id"] - 1] * 20]
        )

    files = [
        {"file_path": path, "snapshot_no": 3, "file_text": "[]"}
        for path in ("notes.txt", "[a].[b].json", "[vehicles].[cars].JSON")
    ]
    for snapshot_no in (0, 1, 3, 7):
        for spec in BUSINESS.values():
            files += _generate_snapshot_files(
                spec,
                snapshot_no,
                tables.get(spec.name) or _generate_rows(spec, rng, 8),
                rng,
            )
    return {**tables, "snapshot_files": rng.sample(files, len(files))}


def _generate_value(column: ColumnSpec, rng: random.Random) -> object:
    if not column.required and rng.random() < 0.25:
        return None
    return rng.choice(VALUES_BY_COLUMN.get(column.name) or VALUES_BY_TYPE[column.type])


def _generate_rows(spec: TableSpec, rng: random.Random, count: int) -> list[dict]:
    rows = [
        {column.name: _generate_value(column, rng) for column in spec.columns}
        for _ in range(count)
    ]
    first_column = spec.columns[0]
    return (
        [{**row, first_column.name: row_id} for row_id, row in enumerate(rows, 1)]
        if first_column.type == "bigint"
        else rows
    )


def _generate_snapshot_files(
    spec: TableSpec, snapshot_no: int, stored_rows: Sequence[dict], rng: random.Random
) -> list[dict]:
    """Generate snapshot files with inserted, updated and deleted rows. About half the tables also get invalid data."""
    inject_errors = rng.random() < 0.5
    rows = [
        dict(row) for row in stored_rows[:40] if rng.random() < 0.8
    ] + _generate_rows(spec, rng, len(stored_rows) + 3)[-3:]
    rows += [dict(row) for row in rows[:3]] if inject_errors else []
    for row in rng.sample(rows, len(rows) // 3):
        column = rng.choice(spec.columns[1:])
        row[column.name] = _generate_value(column, rng)
    json_objects = [
        _generate_json_object(spec, row, rng, inject_errors)
        for row in rng.sample(rows, len(rows))
    ]
    file_contents = [
        json.dumps(json_objects[::2]),
        "\ufeff"
        + json.dumps(json_objects[1::2], indent=1, ensure_ascii=False).replace(
            "\n", "\r\n"
        ),
    ]
    if inject_errors:
        file_contents = rng.choice([file_contents] * 6 + [[], ["[]"]]) + [
            rng.choice(MALFORMED_FILES)
        ]
    qualified_name = f"[{spec.schema}].[{spec.name}]"
    return [
        {
            "file_path": f"{snapshot_no}/{part}/{qualified_name.title() if part else qualified_name}.json",
            "snapshot_no": snapshot_no,
            "file_text": text,
        }
        for part, text in enumerate(file_contents)
    ]


def _generate_json_object(
    spec: TableSpec, row: dict, rng: random.Random, inject_errors: bool
) -> dict:
    fields = {}
    for column in spec.columns:
        value = row[column.name]
        if isinstance(value, bytes):
            value = base64.b64encode(value).decode()
        elif isinstance(value, str) and not inject_errors:
            value = value[: column.max_length]
        if value is not None or rng.random() < 0.3:
            fields[column.name] = value
    if inject_errors and rng.random() < 0.2:
        column = rng.choice(spec.columns)
        fields[column.name] = rng.choice(INVALID_VALUES)
    if inject_errors and rng.random() < 0.3:
        name = rng.choice(list(fields))
        fields[name.upper()] = fields.pop(name)
    return {
        **fields,
        **rng.choice([{}, {"extra": {"deep": [1]}}, dict.fromkeys(spec.computed, 1)]),
    }

"""Tests for imports, inserts and extracts that follow declared table relationships. Staff data is synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keelbook.catalog import BUSINESS, STAFF, Catalog
from keelbook.errors import UnknownTableError
from keelbook.jobs import imports, inserts
from tests.support import (
    create_arrow_table,
    collect_sorted_rows,
    make_snapshot_file,
    read_stored_rows,
    write_database,
)

NOW = datetime(2023, 2, 1)
NOTE = {"noted_at": "2022-01-01T00:00:00", "note": "n"}


def make_employee(employee_id: int, team_id: int) -> dict:
    return {
        "employee_id": employee_id,
        "employee_name": "e",
        "email": "e@x.example",
        "team_id": team_id,
    }


def make_expense(note_id: int, assignment_id: int) -> dict:
    return {
        "note_id": note_id,
        **NOTE,
        "currency": "EUR",
        "assignment_id": assignment_id,
    }


INITIAL_TABLES = {
    "teams": [
        {"team_id": team_id, "team_name": "t", "lead_id": team_id} for team_id in (1, 2)
    ],
    "employees": [make_employee(1, 1), make_employee(2, 2), make_employee(3, 2)],
    "common.notes": [
        {"note_id": note_id, **NOTE, "employee_id": note_id} for note_id in (1, 2, 9)
    ],
    "assignments": [
        {"assignment_id": n, "duty": "d", "employee_id": n, "project_id": 1}
        for n in (1, 2)
    ],
    "accounting.notes": [make_expense(1, 2), make_expense(2, 1)],
}
# Team 2 and its lead are deleted. This snapshot has no assignments file.
UPDATED_TABLES = {
    "teams": INITIAL_TABLES["teams"][:1],
    "employees": [make_employee(1, 1), make_employee(3, 2)],
    "common.notes": [{**row, "note": "N"} for row in INITIAL_TABLES["common.notes"]],
    "accounting.notes": [
        make_expense(1, 2),
        make_expense(2, 1),
        make_expense(3, 2),
        make_expense(4, 1),
    ],
}


def make_staff_files(
    snapshot_no: int, tables: dict[str, list | str], part: str = "a"
) -> list[dict]:
    return [
        make_snapshot_file(snapshot_no, name, content, part)
        for name, content in tables.items()
    ]


def read_ids(database: str, table: str) -> list[int]:
    return sorted(next(iter(row.values())) for row in read_stored_rows(database, table))


def test_catalog_rejects_ambiguous_names_and_breaks_cycles_at_nullable_foreign_key():
    assert (STAFF["Common.Notes"].name, STAFF["common.teams"].name) == (
        "common.notes",
        "teams",
    )
    with pytest.raises(UnknownTableError, match="several schemas"):
        STAFF["notes"]
    assert Catalog.from_json(STAFF.to_json()) == STAFF
    load_order = [spec.name for spec in STAFF.parents_first()]
    assert (
        load_order[:2] == ["teams", "employees"]
        and load_order[-1] == "accounting.notes"
    )


def test_deletes_cascade_across_schemas_after_restart(spark, tmp_path, out, stopped_at):
    invalid_files = make_staff_files(
        3, {"assignments": "[{", "teams": [{"team_id": 2}]}, "b"
    )
    files = (
        make_staff_files(1, INITIAL_TABLES)
        + make_staff_files(3, UPDATED_TABLES)
        + invalid_files
    )
    source = write_database(tmp_path / "db", snapshot_supplement=files)
    with stopped_at("database"):
        imports.import_across_schemas(spark, source, out)
    assert not Path(out, "database").exists()
    assert collect_sorted_rows(imports.import_across_schemas(spark, source, out)) == [
        ("accounting", "assignments", 1, "NONE", "d", False),
        ("accounting", "assignments", 2, "CASCADE", None, False),
        ("accounting", "notes", 1, "CASCADE", None, False),
        ("accounting", "notes", 2, "NONE", "n", False),
        ("accounting", "notes", 3, "CASCADE", None, False),
        ("accounting", "notes", 4, "INSERT", "n", False),
        ("common", "employees", 1, "NONE", "e", False),
        ("common", "employees", 2, "DELETE", None, False),
        ("common", "employees", 3, "NONE", "e", True),
        ("common", "notes", 1, "UPDATE", "N", False),
        ("common", "notes", 2, "CASCADE", None, False),
        ("common", "notes", 9, "UPDATE", "N", True),
        ("common", "teams", 1, "NONE", "t", False),
        ("common", "teams", 2, "DELETE", None, False),
    ]
    assert [read_ids(f"{out}/database", name) for name in STAFF] == [
        [1],
        [1, 3],
        [1, 9],
        [1],
        [2, 4],
    ]
    quarantine = [
        read_stored_rows(f"{out}/reports/quarantine", name)
        for name in ("assignments", "teams")
    ]
    assert [row["verdict"] for (row,) in quarantine] == ["broken", "incomplete"]


def test_parquet_import_distinguishes_schemas_and_cascades_deletes(
    spark, tmp_path, out
):
    source = write_database(
        tmp_path / "db", snapshot_files=make_staff_files(3, UPDATED_TABLES)
    )
    for name, rows in INITIAL_TABLES.items():
        pq.write_table(
            create_arrow_table(STAFF[name], rows), f"{source}/{name}.parquet"
        )
    catalog = Catalog(replace(spec, stored=True) for spec in STAFF.values())
    assert collect_sorted_rows(
        imports.import_snapshot(spark, source, out, catalog=catalog)
    ) == [
        ("accounting.notes", "merged", 1, 0, 1, 2, 0),
        ("assignments", "cascaded", 0, 0, 1, 1, 0),
        ("common.notes", "merged", 0, 2, 1, 2, 1),
        ("employees", "merged", 0, 0, 1, 2, 1),
        ("teams", "merged", 0, 0, 1, 1, 0),
    ]
    assert [read_ids(out, name) for name in STAFF] == [[1], [1, 3], [1, 9], [1], [2, 4]]


def test_load_inbox_assigns_defaults_and_ids_and_appends_exactly_once(
    spark, tmp_path, out, stopped_at, stopped_at_commit
):
    new_row = {"note": "n", "assignment_id": 1}
    expenses = [
        new_row,
        {**new_row, "note_id": 2},
        *[make_expense(7, 1)] * 2,
        {**new_row, "currency": None},
        {"amount": "x"},
        new_row,
    ]
    log = {
        "work_date": "2020-01-01",
        "start_time": "08:00:00",
        "end_time": "09:30:00",
        "project_id": 1,
    }
    files = make_staff_files(
        0,
        {
            "accounting.notes": expenses,
            "common.notes": [new_row],
            "time_logs": [log],
            "teams": "[",
        },
    )
    source = write_database(
        tmp_path / "db", snapshot_supplement=make_staff_files(1, INITIAL_TABLES) + files
    )
    tables = ["accounting.notes", "common.notes", "time_logs", "teams"]
    for injected_failure in (stopped_at("inserted.parquet"), stopped_at_commit()):
        with injected_failure:
            inserts.load_inbox(spark, source, out, tables=tables)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            inserts.load_inbox(spark, source, out, tables=tables)
        )
    ] == [
        (0, "accounting", "notes", "numbered", 8, NOW, "USD"),
        (1, "accounting", "notes", "taken", None, None, None),
        (2, "accounting", "notes", "kept", 7, datetime(2022, 1, 1), "EUR"),
        (3, "accounting", "notes", "taken", None, None, None),
        (4, "accounting", "notes", "incomplete", None, None, None),
        (5, "accounting", "notes", "bad", None, None, None),
        (6, "accounting", "notes", "numbered", 9, NOW, "USD"),
        (0, "common", "notes", "numbered", 10, NOW, None),
        (0, "hours", "time_logs", "numbered", 1, None, None),
    ]
    assert read_ids(out, "accounting.notes") == [1, 2, 7, 8, 9]
    assert [row["hours"] for row in read_stored_rows(out, "time_logs")] == [1.5]
    assert [
        row["verdict"] for row in read_stored_rows(f"{out}/reports/teams", "quarantine")
    ] == ["broken"]


def reference_extract(source: str, country: str) -> dict[tuple, str]:
    rows_by_key = {
        (name, row.get("list_name", ""), row[spec.columns[0].name]): row
        for name, spec in BUSINESS.stored().items()
        for row in read_stored_rows(source, name)
    }
    edges = [
        (child, parent)
        for child, row in rows_by_key.items()
        for fk in BUSINESS[child[0]].foreign_keys
        if (
            parent := (
                fk.parent,
                (fk.parent_filter or "''").split("'")[1],
                row[fk.columns[0]],
            )
        )
        in rows_by_key
    ]
    selected = {
        key: "chosen"
        for key, row in rows_by_key.items()
        if (row.get("country") or "").rstrip(" ").lower() == country
    }
    for reason, directed_edges in (
        ("dependent", [edge[::-1] for edge in edges]),
        ("required", edges),
    ):
        while frontier := {
            dst: reason
            for src, dst in directed_edges
            if src in selected and dst not in selected
        }:
            selected |= frontier
    return selected

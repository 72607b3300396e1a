"""Tests for snapshot deployment with key constraints, against a pure-Python reference. Accounts are synthetic."""

import json
from collections import Counter
from dataclasses import replace

from keelbook.catalog import BUSINESS, STAFF, Catalog, ForeignKey
from keelbook.jobs import upkeep
from keelbook.jobs.deployments import deploy_with_constraints
from keelbook.jobs.sql import prepend_shared_ctes
from tests.support import (
    collect_sorted_rows,
    run_sql,
    make_snapshot_file,
    read_stored_rows,
    write_database,
)


def get_comparable_key(row: dict, table: str, columns: tuple) -> tuple:
    def normalize_column(name: str) -> object:
        is_string = BUSINESS[table].column(name).type == "string"
        return (
            None
            if row.get(name) is None
            else str(row[name]).lower().rstrip(" ") if is_string else int(row[name])
        )

    return tuple(map(normalize_column, columns))


def get_eligible_parent_keys(rows: list[dict], fk: ForeignKey) -> set[tuple]:
    eligible_rows = (
        row
        for row in rows
        if fk.parent_filter in (None, f"list_name = '{row.get('list_name')}'")
    )
    return {
        get_comparable_key(row, fk.parent, fk.parent_columns) for row in eligible_rows
    }


def reference_deployment_attempt(
    tables: dict[str, list[dict]], name: str, incoming_rows: list[dict]
) -> tuple:
    spec = BUSINESS[name]
    if spec.merge_key:
        rows_by_id_desc = sorted(tables[name], key=lambda row: -int(row[spec.identity]))
        existing_ids = {
            get_comparable_key(row, name, spec.merge_key): {
                spec.identity: row[spec.identity]
            }
            for row in rows_by_id_desc
        }
        incoming_rows = [
            row | existing_ids.get(get_comparable_key(row, name, spec.merge_key), {})
            for row in incoming_rows
        ]

    valid_keys = {
        fk: get_eligible_parent_keys(tables[fk.parent], fk) | {(None,)}
        for fk in spec.foreign_keys
    }
    orphan_count = sum(
        any(
            get_comparable_key(row, name, fk.columns) not in valid_keys[fk]
            for fk in valid_keys
        )
        for row in incoming_rows
    )
    key_counts = Counter(
        (key, get_comparable_key(row, name, key))
        for key in (spec.primary_key, *spec.unique_keys)
        for row in incoming_rows
    )
    duplicate_key_count = sum(count > 1 for count in key_counts.values())
    blocking_count = 0
    remaining_rows = {}
    for child, rows in tables.items():
        foreign_keys = [fk for fk in BUSINESS[child].foreign_keys if fk.parent == name]
        deleted_keys = {
            fk: get_eligible_parent_keys(tables[name], fk)
            - get_eligible_parent_keys(incoming_rows, fk)
            for fk in foreign_keys
        }
        cascade_flags = [
            {
                fk.cascade
                for fk in foreign_keys
                if get_comparable_key(row, child, fk.columns) in deleted_keys[fk]
            }
            for row in rows
        ]
        blocking_count += sum(False in flags for flags in cascade_flags)
        remaining_rows[child] = [
            row for row, flags in zip(rows, cascade_flags) if True not in flags
        ]
    if orphan_count or blocking_count or duplicate_key_count:
        return (
            "refused",
            orphan_count,
            blocking_count,
            duplicate_key_count,
            0,
            len(tables[name]),
        )
    cascade_delete_count = sum(map(len, tables.values())) - sum(
        map(len, remaining_rows.values())
    )
    tables |= remaining_rows | {name: incoming_rows}
    return "published", 0, 0, 0, cascade_delete_count, len(incoming_rows)


def test_every_attempt_matches_reference_implementation(spark, any_source, out):
    readable_files_sql = "SELECT snapshot_no, table_name FROM routed_files WHERE belongs AND objects IS NOT NULL"
    accepted_objects_sql = "SELECT snapshot_no, table_name, object FROM judged_objects WHERE verdict = 'accepted'"
    attempts, objects = (
        run_sql(prepend_shared_ctes(f"{query} AND snapshot_no > 0"), any_source)[1]
        for query in (readable_files_sql, accepted_objects_sql)
    )
    tables = {
        name: read_stored_rows(any_source, name) if BUSINESS[name].stored else []
        for name in BUSINESS
    }
    expected = []
    for attempt in sorted(
        set(attempts),
        key=lambda attempt: (attempt[0], list(BUSINESS).index(attempt[1])),
    ):
        incoming_rows = [
            json.loads(entry[2]) for entry in objects if entry[:2] == attempt
        ]
        expected.append(
            (*attempt, *reference_deployment_attempt(tables, attempt[1], incoming_rows))
        )

    assert collect_sorted_rows(
        deploy_with_constraints(spark, any_source, out)
    ) == sorted(expected)
    for name in {name for _, name, status, *_ in expected if status == "published"}:
        primary_key = BUSINESS[name].primary_key
        assert {
            get_comparable_key(row, name, primary_key)
            for row in read_stored_rows(out, name)
        } == {get_comparable_key(row, name, primary_key) for row in tables[name]}


def test_reports_violations_and_commits_cascade_deletes_atomically(
    spark, tmp_path, out, stopped_at_commit
):
    def make_users(**names_by_id: str) -> list[dict]:
        defaults = {"email_confirmed": True, "access_failed_count": 0}
        return [
            {"user_id": user_id, "user_name": name, **defaults}
            for user_id, name in names_by_id.items()
        ]

    claims = [
        {"claim_id": claim_id, "user_id": user_id}
        for claim_id, user_id in enumerate(["a", "B ", "b"])
    ]
    files = [
        make_snapshot_file(1, "user_claims", claims),
        make_snapshot_file(1, "users", make_users(a="ann", b="bo")),
        make_snapshot_file(2, "users", make_users(a="ann", c="ANN ")),
        make_snapshot_file(2, "user_claims", "[{"),
        make_snapshot_file(4, "users", make_users(A="ann")),
        make_snapshot_file(4, "user_claims", claims),
    ]
    source = write_database(tmp_path / "db", snapshot_files=files)
    catalog = BUSINESS.only("users", "user_claims")
    with stopped_at_commit(earlier=3):
        deploy_with_constraints(spark, source, out, catalog=catalog)
    assert [len(read_stored_rows(out, name)) for name in catalog] == [2, 3]
    for _ in range(2):
        assert collect_sorted_rows(
            deploy_with_constraints(spark, source, out, catalog=catalog)
        ) == [
            (1, "user_claims", "published", 0, 0, 0, 0, 3),
            (1, "users", "published", 0, 0, 0, 0, 2),
            (2, "users", "refused", 0, 0, 1, 0, 2),
            (4, "user_claims", "refused", 2, 0, 0, 0, 1),
            (4, "users", "published", 0, 0, 0, 2, 1),
        ]
    assert [len(read_stored_rows(out, name)) for name in catalog] == [1, 1]
    assert collect_sorted_rows(
        upkeep.read_report(spark, out, name="violations/2/users")
    ) == [("repeated_keys", "users", "user_name", "ann")]


def test_matched_periods_keep_ids_so_time_logs_do_not_block_deployment(
    spark, tmp_path, out
):
    week = {
        "project_id": 1,
        "period_year": 2020,
        "period_month": 1,
        "period_week": 1,
        "first_of_week": "2020-01-01",
    }
    files = [
        make_snapshot_file(
            1, "reported_periods", [{**week, "period_id": 7}, {**week, "period_id": 8}]
        ),
        make_snapshot_file(
            2, "reported_periods", [{**week, "period_id": 7, "period_week": 2}]
        ),
        make_snapshot_file(
            3, "reported_periods", [{**week, "period_id": 7, "rendering": ""}]
        ),
    ]
    tables = {
        "projects": [{}],
        "reported_periods": [week],
        "time_logs": [{"period_id": 1}, {"period_id": 99}],
    }
    source = write_database(tmp_path / "db", snapshot_files=files, **tables)
    assert [
        row[2:]
        for row in collect_sorted_rows(deploy_with_constraints(spark, source, out))
    ] == [
        ("refused", 0, 0, 2, 0, 1),
        ("refused", 0, 1, 0, 0, 1),
        ("published", 0, 0, 0, 0, 1),
    ]
    assert [
        (row["period_id"], row["has_rendering"])
        for row in read_stored_rows(out, "reported_periods")
    ] == [(1, 1)]


def test_restrict_foreign_key_blocks_cascade_delete_of_parent(spark, tmp_path):
    restrict_fk = replace(STAFF["accounting.notes"].foreign_keys[0], cascade=False)
    notes_spec = replace(STAFF["accounting.notes"], foreign_keys=(restrict_fk,))
    note = {
        "note_id": 1,
        "noted_at": "2022-01-01T00:00:00",
        "note": "n",
        "currency": "EUR",
        "assignment_id": 1,
    }
    files = [
        make_snapshot_file(
            1,
            "employees",
            [{"employee_id": 1, "employee_name": "e", "email": "e", "team_id": 1}],
        ),
        make_snapshot_file(
            1,
            "assignments",
            [{"assignment_id": 1, "duty": "d", "employee_id": 1, "project_id": 1}],
        ),
        make_snapshot_file(1, "accounting.notes", [note]),
        make_snapshot_file(2, "employees", []),
    ]
    catalog = Catalog([STAFF["employees"], STAFF["assignments"], notes_spec])
    attempts_df = deploy_with_constraints(
        spark, write_database(tmp_path, snapshot_files=files), catalog=catalog
    )
    assert collect_sorted_rows(attempts_df.where("snapshot_no = 2")) == [
        (2, "employees", "refused", 0, 1, 0, 0, 1)
    ]

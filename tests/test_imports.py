"""Full snapshot imports and jobs that persist state between runs."""

import base64
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from keelbook.catalog import BUSINESS, TableSpec
from keelbook.errors import IntegrityError
from keelbook.jobs import history, hours, imports, inserts, merges, upkeep
from keelbook.jobs.sql import plain_sql, prepend_shared_ctes
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    make_snapshot_file,
    read_stored_rows,
    list_table_files,
    write_database,
)

PARSERS = {
    "bigint": int,
    "int": int,
    "double": float,
    "decimal": Decimal,
    "string": str,
    "binary": base64.b64decode,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def reference_import_summary(source: str) -> list[tuple]:
    """Compute the expected import summary for snapshot 3 using plain Python dicts."""
    files = run_sql(
        prepend_shared_ctes(
            "SELECT table_name, objects IS NULL FROM routed_files WHERE belongs AND snapshot_no = 3"
        ),
        source,
    )[1]
    records = run_sql(
        prepend_shared_ctes(
            "SELECT table_name, bad OR incomplete OR too_long, object FROM judged_objects WHERE snapshot_no = 3"
        ),
        source,
    )[1]

    def parse_record(spec: TableSpec, text: str) -> dict:
        fields = json.loads(text, parse_float=Decimal)
        return {
            c.name: (
                None
                if fields.get(c.name) is None
                else PARSERS[c.type.partition("(")[0]](fields[c.name])
            )
            for c in spec.columns
        }

    def get_match_key(spec: TableSpec, row: dict) -> tuple:
        return tuple(row[name] for name in spec.match_key)

    tables, results = {}, {}
    for name, spec in BUSINESS.stored().items():
        target_rows = tables[name] = read_stored_rows(source, name)
        invalid_flags = [entry[1] for entry in files + records if entry[0] == name]
        results[name] = ("rejected" if invalid_flags else "untouched", 0, 0, 0)
        source_rows = [
            parse_record(spec, text)
            for table, _, text in records
            if table == name and not any(invalid_flags)
        ]
        source_by_key = {get_match_key(spec, row): row for row in source_rows}
        if (
            invalid_flags
            and not any(invalid_flags)
            and len(source_by_key) == len(source_rows)
        ):
            matched = [
                row for row in target_rows if get_match_key(spec, row) in source_by_key
            ]
            updated = [
                {
                    **source_by_key[get_match_key(spec, row)],
                    spec.primary_key[0]: row[spec.primary_key[0]],
                }
                for row in matched
            ]
            inserted = [
                source_by_key[key]
                for key in source_by_key.keys()
                - {get_match_key(spec, row) for row in target_rows}
            ]
            if (
                len({row[spec.primary_key[0]] for row in updated + inserted})
                == len(updated + inserted)
                or not spec.merge_key
            ):
                results[name] = (
                    "merged",
                    len(inserted),
                    sum(a != b for a, b in zip(matched, updated)),
                    len(target_rows) - len(updated),
                )
                tables[name] = updated + inserted

    def count_orphans(spec: TableSpec) -> int:
        parent_ids_by_column = {
            key.columns[0]: {
                row[key.parent_columns[0]]
                for row in tables[key.parent]
                if key.parent_filter in (None, f"list_name = '{row.get('list_name')}'")
            }
            for key in spec.foreign_keys
        }
        return sum(
            any(
                row[name] is not None and row[name] not in ids
                for name, ids in parent_ids_by_column.items()
            )
            for row in tables[spec.name]
        )

    return sorted(
        (name, *result, len(tables[name]), count_orphans(BUSINESS[name]))
        for name, result in results.items()
    )


def test_import_summary_matches_reference(spark, any_source):
    assert collect_sorted_rows(
        imports.import_snapshot(spark, any_source)
    ) == reference_import_summary(any_source)


def test_interrupted_import_resumes_and_reimport_is_idempotent(
    spark, tmp_path, out, stopped_at_commit
):
    files = [
        make_snapshot_file(
            3,
            "customer_master",
            [{"customer_id": 1, "city": "New"}, {"customer_id": 3}],
        ),
        make_snapshot_file(
            3,
            "projects",
            [{"project_id": 1, "project_name": "p", "customer_id": 1}] * 2,
        ),
    ]
    source = write_database(
        tmp_path / "db",
        customer_master=[{}, {}],
        projects=[{"customer_id": 2}],
        snapshot_files=files,
    )
    with stopped_at_commit():
        imports.import_snapshot(spark, source, out)

    def collect_processed_tables(summary_df):
        return collect_sorted_rows(summary_df.where("status != 'untouched'"))

    rejected = ("projects", "rejected", 0, 0, 0, 1, 1)
    assert collect_processed_tables(imports.import_snapshot(spark, source, out)) == [
        ("customer_master", "merged", 1, 1, 1, 2, 0),
        rejected,
    ]
    assert list_table_files(out, "projects") == list_table_files(source, "projects")
    rejections = upkeep.read_report(spark, out, name="rejections/projects").collect()
    assert [row["reason"] for row in rejections] == [
        'the merge key {"project_id":1} occurs 2 times'
    ]
    assert collect_processed_tables(imports.import_snapshot(spark, out)) == [
        ("customer_master", "merged", 0, 0, 0, 2, 0),
        rejected,
    ]


@pytest.mark.parametrize(
    ("texts", "ids"), [([], [(1,)]), (["[{"], [(1,)]), (["[]"], [])]
)
def test_sync_empties_table_only_for_valid_empty_snapshot(spark, tmp_path, texts, ids):
    files = [make_snapshot_file(3, "invoice_lines", text) for text in texts]
    assert (
        collect_sorted_rows(
            merges.merge_sync(
                spark,
                write_database(tmp_path, invoice_lines=[{}], snapshot_files=files),
            ),
            "line_id",
        )
        == ids
    )


def test_merge_on_business_key_reports_duplicate_ids(spark, tmp_path, out):
    records = [
        {"customer_id": 5, "accounting_email": "a"},
        {"customer_id": 1, "accounting_email": "b"},
    ]
    files = [make_snapshot_file(3, "customer_master", records)]
    source = write_database(
        tmp_path / "db",
        customer_master=[{"accounting_email": "A"}],
        snapshot_files=files,
    )
    merges.merge_nullable_key(spark, source, out)
    assert read_stored_rows(f"{out}/reports/repeated_ids", "customer_master") == [
        {"customer_id": 1, "copies": 2}
    ]


def test_change_set_applies_only_once_and_can_be_undone(spark, tmp_path, out):
    files = [
        make_snapshot_file(
            3,
            "customer_master",
            [{"customer_id": 1, "city": "New"}, {"customer_id": 3}],
        )
    ]
    source = write_database(
        tmp_path / "db", customer_master=[{"city": "Old"}, {}], snapshot_files=files
    )
    change_set = {"dry_run": str(tmp_path / "dry"), "table": "customer_master"}
    merges.merge_changes(spark, source, change_set["dry_run"], table="customer_master")

    applied_df = merges.apply_change_set(spark, source, out, **change_set)
    assert collect_sorted_rows(applied_df, "customer_id", "city") == [
        (1, "New"),
        (3, None),
    ]
    with pytest.raises(IntegrityError, match="has changed since the dry run"):
        merges.apply_change_set(spark, f"{out}/database", **change_set)
    reverted_df = merges.apply_change_set(
        spark, f"{out}/database", undo=True, **change_set
    )
    assert collect_sorted_rows(reverted_df, "customer_id", "city") == [
        (1, "Old"),
        (2, None),
    ]


def test_replay_interrupted_mid_snapshot_applies_each_snapshot_once(
    spark, odd_source, out, stopped_at
):
    with stopped_at("3"):
        imports.apply_snapshots(spark, odd_source, out)
    assert [path.name for path in Path(out, "versions").iterdir()] == ["1"]
    assert_matches_sql(
        imports.apply_snapshots(spark, odd_source, out),
        plain_sql("replay_snapshots"),
        odd_source,
    )


def test_incremental_history_matches_full_rebuild(spark, tmp_path, out):
    cities_by_snapshot = {
        1: {1: "A", 2: "B", 3: "C"},
        2: {1: "A", 3: "c"},
        4: {},
        5: {1: "A", 2: "B", 3: None},
        6: {1: "A", 3: "C", 4: "D"},
    }
    files = [make_snapshot_file(3, "customer_master", "[{")]
    for snapshot, cities in cities_by_snapshot.items():
        files.append(
            make_snapshot_file(
                snapshot,
                "customer_master",
                [{"customer_id": key, "city": city} for key, city in cities.items()],
            )
        )
        source = write_database(tmp_path / "db", snapshot_files=files)
        assert_matches_sql(
            history.customer_history(spark, source, out),
            plain_sql("customer_history"),
            source,
        )
    assert collect_sorted_rows(
        history.customer_history(spark, source, out)
    ) == collect_sorted_rows(history.customer_history(spark, source))


def test_identity_assignment_is_deterministic_after_interruption(
    spark, tmp_path, out, stopped_at_commit
):
    supplied_ids = [None, 2, 7, 7, None]
    records = [{"transaction_id": key, "customer_id": 1} for key in supplied_ids] + [
        {"customer_id": 1, "currency": None}
    ]
    files = [make_snapshot_file(0, "loan_transactions", records)]
    source = write_database(
        tmp_path / "db", loan_transactions=[{}, {}], snapshot_files=files
    )
    with stopped_at_commit():
        inserts.assign_identity(spark, source, out)
    assert collect_sorted_rows(
        inserts.assign_identity(spark, source, out), "position", "transaction_id"
    ) == [(0, 8), (2, 7), (4, 9)]
    assert sorted(
        row["transaction_id"] for row in read_stored_rows(out, "loan_transactions")
    ) == [1, 2, 7, 8, 9]
    rejected = {
        row["position"]: row["verdict"]
        for row in read_stored_rows(f"{out}/reports", "quarantine")
    }
    assert rejected == {1: "conflict", 3: "conflict", 5: "incomplete"}


def test_link_time_logs_is_atomic_and_idempotent(spark, odd_source, out, stopped_at):
    with stopped_at("time_logs.parquet"):
        hours.link_time_logs(spark, odd_source, out)
    assert not Path(out, "database").exists()
    assert "stopped at time_logs.parquet" in Path(out, "database.err").read_text()

    first_run_df = hours.link_time_logs(spark, odd_source, out)
    assert_matches_sql(first_run_df, plain_sql("link_time_logs"), odd_source)
    second_run_df = hours.link_time_logs(spark, f"{out}/database")
    assert collect_sorted_rows(
        second_run_df.drop("link_status")
    ) == collect_sorted_rows(first_run_df.drop("link_status"))
    assert hours.register_periods(spark, f"{out}/database").where("is_new").isEmpty()


def test_import_rejects_table_when_merge_would_duplicate_primary_key(
    spark, tmp_path, out
):
    base_period = {
        "project_id": 1,
        "period_year": 2020,
        "period_month": 1,
        "first_of_week": "2020-01-01",
    }
    records = [
        {**base_period, "period_id": 7, "period_week": 1},
        {**base_period, "period_id": 1, "period_week": 2},
    ]
    files = [make_snapshot_file(3, "reported_periods", records)]
    source = write_database(
        tmp_path / "db", reported_periods=[base_period], snapshot_files=files
    )
    summary_df = imports.import_snapshot(
        spark, source, out, catalog=BUSINESS.only("reported_periods")
    )
    assert collect_sorted_rows(summary_df) == [
        ("reported_periods", "rejected", 0, 0, 0, 1, 0)
    ]
    (rejection,) = upkeep.read_report(
        spark, out, name="rejections/reported_periods"
    ).collect()
    assert rejection["reason"] == 'the primary key {"period_id":1} would occur 2 times'


def test_link_time_logs_fails_on_duplicate_period_id(spark, tmp_path):
    periods = [{"period_id": 1, "period_week": week} for week in (1, 2)]
    with pytest.raises(IntegrityError, match="repeats a key.*period_id"):
        hours.link_time_logs(
            spark,
            write_database(
                tmp_path, reported_periods=periods, time_logs=[{"period_id": 1}]
            ),
        )

"""Tests for archiving settled invoices across multiple runs."""

from collections import Counter

from keelbook.jobs import archives
from keelbook.jobs.sql import plain_sql
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    get_sample_folder,
    make_snapshot_file,
    read_stored_rows,
    list_table_files,
    write_database,
)

TIME_LOG_ROW = {"work_date": "2020-01-01", "start_time": "08:00:00", "project_id": 1}
TABLES = [
    spec.name
    for spec in (*archives.LIVE_SPECS.values(), *archives.ARCHIVE_SPECS.values())
]


def make_invoice(status: str, **fields: object) -> dict:
    return {"customer_id": 1, "terms_id": 1, "status_code": status, **fields}


def make_inbox_file(day: int, table: str, content: str | list, part: str) -> dict:
    return make_snapshot_file(0, table, content, part) | {
        "written_at": f"2023-01-{day:02}"
    }


def test_archiving_is_resumable_idempotent_and_never_reuses_ids(
    spark, tmp_path, out, stopped_at_commit
):
    files = [
        make_inbox_file(
            9,
            "invoices",
            [
                make_invoice("Sent", invoice_id=70),
                make_invoice("Sent", due_date="x"),
                make_invoice("VOID "),
            ],
            "z",
        ),
        make_inbox_file(
            9, "time_logs", [{**TIME_LOG_ROW, "invoice_id": 3}, {"project_id": 1}], "z"
        ),
        make_inbox_file(9, "time_logs", "[{", "y"),
        make_inbox_file(
            10, "invoices", [make_invoice(" paid", invoice_id=None)] * 2, "a"
        ),
        make_inbox_file(
            10,
            "time_logs",
            [{**TIME_LOG_ROW, "invoice_id": 2}, {**TIME_LOG_ROW, "invoice_id": 4}],
            "a",
        ),
    ]
    source = write_database(
        tmp_path / "db",
        invoices=[{"status_code": "Sent"}, {"status_code": "Paid"}],
        invoice_lines=[{"invoice_id": 1}, {"invoice_id": 2}, {}],
        snapshot_supplement=files,
    )
    with stopped_at_commit(earlier=1):
        archives.archive_settled_invoices(spark, source, out)
    assert [len(read_stored_rows(out, name)) for name in TABLES] == [1, 2, 0, 2, 1, 1]
    first_run_files = {name: list_table_files(out, name) for name in TABLES}

    for _ in range(2):
        result_df = archives.archive_settled_invoices(spark, source, out)
        assert collect_sorted_rows(
            result_df,
            "table_name",
            "row_id",
            "is_archived",
            "substr(file_path, 3, 1)",
            "position",
        ) == [
            ("invoice_lines", 1, False, None, None),
            ("invoice_lines", 2, True, None, None),
            ("invoice_lines", 3, False, None, None),
            ("invoices", 1, False, None, None),
            ("invoices", 2, True, None, None),
            ("invoices", 3, True, "z", 2),
            ("invoices", 4, False, "a", 0),
            ("invoices", 5, False, "a", 1),
            ("time_logs", 1, True, "z", 0),
            ("time_logs", 2, True, "a", 0),
            ("time_logs", 3, False, "a", 1),
        ]
    assert all(
        set(first_run_files[name]) <= set(list_table_files(out, name))
        for name in TABLES
    )
    assert_matches_sql(result_df, plain_sql("archive_settled_invoices"), source)


def test_archiving_preserves_row_values_and_counts(spark, out):
    source = get_sample_folder("sf0.001")
    archives.archive_invoices(spark, source, out)
    loaded_counts = Counter(
        row["table_name"] for row in read_stored_rows(out, "loaded_rows")
    )
    for name, spec in archives.LIVE_SPECS.items():
        before, live, archived = (
            Counter(
                tuple(row[column] for column in spec.column_names)
                for row in read_stored_rows(*table)
            )
            for table in ((source, name), (out, name), (out, f"{name}_archive"))
        )
        assert live and archived and before <= live + archived
        assert (live + archived).total() == before.total() + loaded_counts[name]

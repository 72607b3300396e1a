"""Archive settled invoices, with their lines and time logs, to keep the billing tables small.

In addition to the live tables and `<table>_archive`, the output database contains `loaded_files`, which tracks
the ingested inbox files, and `loaded_rows`, which maps each new row to its source record.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog import ColumnSpec, TableSpec
from keelbook.catalog.business import INVOICE_LINES, INVOICES, TIME_LOGS
from keelbook.functions.sql import literal
from keelbook.functions.text import normalize_text
from keelbook.jobs.inserts import RUN_TIME
from keelbook.jobs.sync_steps import parse_incoming_objects
from keelbook.operators.file_changes import append, move_rows
from keelbook.operators.inserts import assign_identity
from keelbook.operators.relational import union_all
from keelbook.session import run_concurrently, run_concurrently_by_name
from keelbook.sources.database import Database
from keelbook.sources.file_tables import FileTable
from keelbook.sources.outputs import open_output
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_files import (
    FILE_ORDER,
    INBOX_SNAPSHOT,
    SUPPLEMENT_TABLE,
    SnapshotFiles,
    open_snapshots,
)
from keelbook.sources.snapshot_rows import filter_accepted, public

SETTLED_STATUSES = ("paid", "void")
FIRST_RUN = datetime(2023, 1, 10)

LIVE_SPECS = {spec.name: spec for spec in (INVOICES, INVOICE_LINES, TIME_LOGS)}
ARCHIVE_SPECS = {
    name: replace(spec, name=f"{name}_archive", stored=False)
    for name, spec in LIVE_SPECS.items()
}
INGEST_TABLES = (INVOICES.name, TIME_LOGS.name)

FILE_PATH = ColumnSpec("file_path", "string")
LOADED_FILES = TableSpec("accounting", "loaded_files", (FILE_PATH,), stored=False)
LOADED_ROWS = TableSpec(
    "accounting",
    "loaded_rows",
    (
        ColumnSpec("row_id", "bigint"),
        ColumnSpec("table_name", "string"),
        FILE_PATH,
        ColumnSpec("position", "int"),
    ),
    stored=False,
)


def archive_invoices(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    arrived_before: datetime | None = None,
    file_table: str = SUPPLEMENT_TABLE.name,
) -> DataFrame:
    """Ingest new invoices and time logs, and archive paid and void invoices with all rows that reference them.

    Rerun with the same `out` whenever files arrive; each file is ingested only once. Complete records without
    an id are assigned one in file order from the table's stored sequence, so archived ids are never reused.
    Each run commits its changes atomically. Returns the archive status of every row and the lineage of new rows.
    """
    database = Database(
        open_output(spark, out, "archive_invoices", source, file_table), source
    )
    inbox = open_snapshots(
        spark,
        source,
        snapshot=INBOX_SNAPSHOT,
        file_table=file_table,
        arrived_before=arrived_before,
    )
    with ScratchFolder(spark) as scratch:
        new_files = (
            inbox.of(*INGEST_TABLES)
            .without(database.read(LOADED_FILES))
            .separated(scratch)
        )
        if not database.log or new_files.tables():
            database.commit(
                _run(database, new_files, scratch), arrived_before=str(arrived_before)
            )

    archive_status = union_all(
        database.read(spec).selectExpr(
            *_row_key_sql(LIVE_SPECS[name]),
            "invoice_id",
            f"{specs is ARCHIVE_SPECS} AS is_archived",
        )
        for specs in (LIVE_SPECS, ARCHIVE_SPECS)
        for name, spec in specs.items()
    )
    return archive_status.join(
        database.read(LOADED_ROWS), ["table_name", "row_id"], "left"
    )


def archive_settled_invoices(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    first_run: datetime = FIRST_RUN,
) -> DataFrame:
    """Backfill in two runs of `archive_invoices`: files that arrived before `first_run`, then the remaining files."""
    out = out or open_output(spark, None, "archive_settled_invoices").location.path
    archive_invoices(spark, source, out, arrived_before=first_run)
    return archive_invoices(spark, source, out)


def _run(
    database: Database, inbox: SnapshotFiles, scratch: ScratchFolder
) -> list[FileTable]:
    """Ingest and archive one batch; return the tables to commit. Only live files with rows to archive are rewritten."""
    spark = database.spark
    live_tables = run_concurrently_by_name(
        spark, lambda name: database.open(LIVE_SPECS[name]), LIVE_SPECS
    )
    new_rows = run_concurrently_by_name(
        spark,
        lambda name: _assign_row_ids(inbox, live_tables[name], scratch),
        INGEST_TABLES,
    )

    invoices = live_tables[INVOICES.name]
    all_invoices = invoices.read(invoices.files).union(
        INVOICES.select(new_rows[INVOICES.name])
    )
    settled = all_invoices.where(normalize_text("status_code").isin(*SETTLED_STATUSES))
    archived_ids = scratch.save(
        settled.union(database.read(ARCHIVE_SPECS[INVOICES.name])).select("invoice_id")
    )

    def archive_rows(name: str) -> tuple[FileTable, FileTable]:
        incoming_rows = new_rows.get(name, live_tables[name].read([]))
        return move_rows(
            live_tables[name],
            incoming_rows,
            database.open(ARCHIVE_SPECS[name]),
            archived_ids,
            ["invoice_id"],
        )

    lineage = union_all(
        new_rows[name].selectExpr(
            *_row_key_sql(LIVE_SPECS[name]), *map(public, FILE_ORDER)
        )
        for name in new_rows
    )
    audit_appends = [
        (database.open(LOADED_FILES), inbox.files),
        (database.open(LOADED_ROWS), lineage),
    ]
    updated_tables = [
        table
        for pair in run_concurrently(spark, archive_rows, LIVE_SPECS)
        for table in pair
    ]
    return updated_tables + run_concurrently(
        spark, lambda args: append(*args), audit_appends
    )


def _assign_row_ids(
    inbox: SnapshotFiles, table: FileTable, scratch: ScratchFolder
) -> DataFrame:
    spec = table.spec
    objects = filter_accepted(parse_incoming_objects(inbox, spec, RUN_TIME)).where(
        f"{spec.identity} IS NULL"
    )
    rows = scratch.save(spec.select(objects, *FILE_ORDER))
    return scratch.save(
        assign_identity(rows, None, spec.identity, FILE_ORDER, table.manifest.last_id)
    )


def _row_key_sql(spec: TableSpec) -> list[str]:
    return [f"{literal(spec.name)} AS table_name", f"{spec.identity} AS row_id"]

"""Jobs that append new inbox rows to any catalog table. Rows may omit their id and any column with a default."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from keelbook.catalog import BUSINESS, STAFF, Catalog, TableSpec
from keelbook.catalog.business import LOAN_TRANSACTIONS
from keelbook.errors import DeclarationError
from keelbook.functions.sql import quoted
from keelbook.jobs.sync_steps import read_current_rows, parse_incoming_objects
from keelbook.operators import inserts
from keelbook.operators.file_changes import append
from keelbook.operators.relational import lookup, union_all
from keelbook.session import cached, run_concurrently
from keelbook.sources.conversion import RAW_TEXT, REJECTION_REASON, VALIDATION_STATUS
from keelbook.sources.database import Database
from keelbook.sources.file_tables import FileTable
from keelbook.sources.outputs import OutputFolder, open_output
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_files import (
    FILE_ORDER,
    FIRST_SNAPSHOT,
    INBOX_SNAPSHOT,
    SUPPLEMENT_TABLE,
    open_snapshots,
)
from keelbook.sources.snapshot_rows import (
    filter_accepted,
    filter_convertible,
    public,
    get_quarantined_records,
)

RUN_TIME = datetime(2023, 2, 1)
ALL_TABLES = Catalog([*BUSINESS.values(), *STAFF.values()])


def apply_defaults(
    spark: SparkSession,
    source: str,
    *,
    table: str = LOAN_TRANSACTIONS.name,
    run_time: datetime = RUN_TIME,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Fill missing fields in a table's incoming rows with the declared defaults. Explicit nulls are preserved."""
    spec = catalog[table]
    records = parse_incoming_objects(
        open_snapshots(spark, source, snapshot=INBOX_SNAPSHOT, catalog=catalog),
        spec,
        run_time,
    )
    flag_columns = (
        f"{name}_defaulted" for name in sorted(inserts.default_values(spec, run_time))
    )
    return filter_convertible(records).selectExpr(
        *map(public, FILE_ORDER),
        *map(quoted, (*spec.column_names, *flag_columns)),
        f"{VALIDATION_STATUS} = 'accepted' AS insertable",
    )


def assign_identity(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    table: str = LOAN_TRANSACTIONS.name,
    run_time: datetime = RUN_TIME,
    reuse_ids: bool = True,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Append a table's incoming rows, generating missing ids in file order, and return the inserted rows.

    If `reuse_ids` is false, ids continue from the table's stored sequence, which deletes never rewind.
    """
    spec = catalog[table]
    output = open_output(
        spark, out, "assign_identity", source, run_time, reuse_ids, spec
    )
    database = Database(output, source)
    records = parse_incoming_objects(
        open_snapshots(spark, source, snapshot=INBOX_SNAPSHOT, catalog=catalog),
        spec,
        run_time,
    )
    staged_table = database.stage(
        spec, lambda target: _append(records, target, reuse_ids, output / "reports")
    )
    if not database.log:
        database.commit([staged_table])
    return (output / "reports").table("inserted")


def load_inbox(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    tables: Sequence[str] = ("time_logs", "invoices", *STAFF),
    run_time: datetime = RUN_TIME,
    reuse_ids: bool = True,
    current: int = FIRST_SNAPSHOT,
    file_table: str = SUPPLEMENT_TABLE.name,
    catalog: Catalog = ALL_TABLES,
) -> DataFrame:
    """Append incoming rows to several tables, filling in defaults and ids, and report each record's outcome.

    A record is either rejected as `bad`, `incomplete` or `taken` (id conflict), or inserted as `kept` (supplied
    id) or `numbered` (generated id). The report includes the inserted id and the values of all columns that have
    a default. The updated tables are committed atomically to the database at `out`; `<out>/reports/<table>`
    contains the inserted and quarantined rows. If `reuse_ids` is false, ids continue from each table's stored
    sequence.
    """
    specs = catalog.only(*tables)
    output = open_output(
        spark,
        out,
        "load_inbox",
        source,
        run_time,
        reuse_ids,
        current,
        file_table,
        specs,
    )
    default_column_types = {
        c.name: c.type
        for spec in specs.values()
        for c in spec.columns
        if c.default is not None
    }
    files = open_snapshots(
        spark, source, file_table=file_table, catalog=specs
    ).numbered(INBOX_SNAPSHOT, current)

    def load_table(spec: TableSpec) -> FileTable:
        def append_inbox_rows(target: FileTable) -> FileTable:
            if not (spec.stored or database.holds(spec)):
                target = append(
                    target,
                    read_current_rows(
                        source, separated_files.numbered(current), spec, scratch
                    ),
                )
            records = parse_incoming_objects(
                separated_files.numbered(INBOX_SNAPSHOT), spec, run_time
            )
            return _append(records, target, reuse_ids, output / f"reports/{spec.name}")

        return database.stage(spec, append_inbox_rows)

    def read_outcomes(spec: TableSpec) -> DataFrame:
        reports = output / f"reports/{spec.name}"
        return _build_outcome_report(
            reports.table("inserted"),
            reports.table("quarantine"),
            spec,
            default_column_types,
        )

    database = Database(output, source)
    if not database.log:
        with ScratchFolder(spark) as scratch:
            separated_files = files.separated(scratch)
            database.commit(run_concurrently(spark, load_table, specs.values()))
    return union_all(run_concurrently(spark, read_outcomes, specs.values()))


def _append(
    incoming_df: DataFrame, target: FileTable, reuse_ids: bool, reports: OutputFolder
) -> FileTable:
    """Publish the inserted and quarantined rows, and return the updated table. No existing file is rewritten.

    The rows are published with their assigned ids before the table is, so a restart appends exactly the same rows.
    """
    spec = target.spec
    target_df = target.read(target.files)
    if not spec.identity:
        raise DeclarationError(
            f"{spec.name} has no identity column to number its rows by"
        )
    existing_df, last_id = (
        (target_df, None) if reuse_ids else (None, target.manifest.last_id)
    )
    with ScratchFolder(target.spark) as scratch:
        with cached(incoming_df):
            records = scratch.save(
                _reject_conflicting_ids(incoming_df, target_df, spec)
            )
        reports.publish_table("quarantine", get_quarantined_records(records))
        accepted_df = spec.select(
            filter_accepted(records),
            *FILE_ORDER,
            f"{quoted(spec.identity)} IS NULL AS id_assigned",
        )
        with_ids_df = inserts.assign_identity(
            accepted_df, existing_df, spec.identity, FILE_ORDER, last_id
        )
        inserted = reports.publish_table(
            "inserted",
            spec.select(with_ids_df, *map(public, FILE_ORDER), "id_assigned"),
        )
    return append(target, inserted)


def _reject_conflicting_ids(
    records: DataFrame, table: DataFrame, spec: TableSpec
) -> DataFrame:
    """Mark records as conflicts if their supplied id already exists in the table or in an earlier accepted record."""
    id_column = spec.identity
    file_position = struct(*FILE_ORDER)
    first_occurrences = (
        filter_accepted(records)
        .groupBy(id_column)
        .agg(F.min(file_position).alias("_first_claim"))
    )
    is_conflict = (
        (col(VALIDATION_STATUS) == "accepted")
        & col(id_column).isNotNull()
        & ~file_position.eqNullSafe(col("_first_claim"))
    )
    rejection_values = {
        VALIDATION_STATUS: lit("conflict"),
        REJECTION_REASON: lit(f"the supplied {id_column} is already taken"),
        RAW_TEXT: to_json(struct(*map(quoted, spec.column_names))),
    }
    column_updates = {
        name: when(is_conflict, value).otherwise(col(name))
        for name, value in rejection_values.items()
    }
    return lookup(
        records, first_occurrences.join(table, id_column, "left_anti"), [id_column]
    ).withColumns(column_updates)


def _build_outcome_report(
    inserted: DataFrame,
    rejected: DataFrame,
    spec: TableSpec,
    column_types: dict[str, str],
) -> DataFrame:
    provenance_exprs = ("file_path", "position", *spec.label_sql())
    value_exprs = (
        (
            quoted(name)
            if name in spec.column_names
            else f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        )
        for name, data_type in column_types.items()
    )
    insert_outcomes = inserted.selectExpr(
        *provenance_exprs,
        "if(id_assigned, 'numbered', 'kept') AS outcome",
        f"bigint({quoted(spec.identity)}) AS row_id",
        *value_exprs,
    )
    rejected_records = rejected.where("position IS NOT NULL")
    outcome_expr = "if(verdict = 'conflict', 'taken', verdict) AS outcome"
    return insert_outcomes.unionByName(
        rejected_records.selectExpr(*provenance_exprs, outcome_expr),
        allowMissingColumns=True,
    )

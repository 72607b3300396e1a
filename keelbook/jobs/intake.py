"""Jobs that read and validate snapshot files before merging.

These jobs read the file table of `source`, or the filesystem directory `folder` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelbook.catalog import BUSINESS, Catalog, TableSpec
from keelbook.functions.sql import literal
from keelbook.operators.relational import union_all
from keelbook.plans import snapshot_checks
from keelbook.session import cached, run_concurrently
from keelbook.sources.conversion import convert_entries
from keelbook.sources.outputs import OutputFolder, open_output
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_files import (
    INBOX_SNAPSHOT,
    LATEST_SNAPSHOT,
    NAME_PATTERN,
    SNAPSHOT,
    TABLE,
    SnapshotFiles,
    open_snapshots,
)
from keelbook.sources.snapshot_rows import (
    filter_accepted,
    get_rows_with_provenance,
    public,
    get_quarantined_records,
    read_typed_objects,
    read_typed_tables,
)


def read_snapshot(
    spark: SparkSession,
    source: str | None = None,
    out: str | None = None,
    *,
    folder: str | None = None,
    file_filter: str = "*",
    pattern: str = NAME_PATTERN,
    recursive: bool = True,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """List each file in an export with its target table and whether it is readable.

    Each table's records are written to `out` using its declared schema, with provenance and validation status.
    """
    read_options = {
        "folder": folder,
        "file_filter": file_filter,
        "pattern": pattern,
        "recursive": recursive,
    }
    files = open_snapshots(spark, source, catalog=catalog, **read_options)
    output = open_output(spark, out, "read_snapshot", source, read_options, catalog)
    with ScratchFolder(spark) as scratch:
        tables = read_typed_tables(files, scratch)
        run_concurrently(
            spark, lambda name: output.publish_table(name, tables[name]), tables
        )
    return files.inventory()


def read_json_typed(
    spark: SparkSession,
    source: str | None = None,
    out: str | None = None,
    *,
    table: str = "cars",
    snapshot: int = LATEST_SNAPSHOT,
    folder: str | None = None,
    strict: bool = False,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Parse one table's files into typed rows. Conversion failures are quarantined, or fail the job if `strict`."""
    spec = catalog[table]
    output = open_output(
        spark, out, "read_json_typed", source, folder, snapshot, strict, spec
    )
    files = open_snapshots(
        spark, source, folder=folder, snapshot=snapshot, catalog=catalog
    )
    with cached(read_typed_objects(files, spec, strict=strict)) as records:
        output.publish_report("quarantine", get_quarantined_records(records))
        return output.publish_table(spec.name, get_rows_with_provenance(records, spec))


def check_columns(
    spark: SparkSession,
    source: str | None = None,
    out: str | None = None,
    *,
    folder: str | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Find snapshot values that violate a column's not-null, length, precision or type constraint."""
    output = open_output(spark, out, "check_columns", source, folder, catalog)
    files = open_snapshots(
        spark, source, folder=folder, catalog=catalog
    ).without_inbox()
    with ScratchFolder(spark) as scratch:
        violations = snapshot_checks.column_violations(
            spark, read_typed_tables(files, scratch)
        )
        return output.publish_report("violations", violations)


def check_unique(
    spark: SparkSession,
    source: str | None = None,
    out: str | None = None,
    *,
    folder: str | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Find duplicate primary and unique key values within each snapshot."""
    output = open_output(spark, out, "check_unique", source, folder, catalog)
    files = open_snapshots(
        spark, source, folder=folder, catalog=catalog
    ).without_inbox()
    with ScratchFolder(spark) as scratch:
        violations = snapshot_checks.key_violations(
            spark, read_typed_tables(files, scratch), catalog
        )
        return output.publish_report("violations", violations)


def snapshot_field_drift(
    spark: SparkSession,
    source: str | None = None,
    *,
    folder: str | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Report schema drift by listing each snapshot's fields, including those a typed import would silently ignore."""
    return snapshot_checks.field_drift(
        open_snapshots(spark, source, folder=folder, catalog=catalog).entries(), catalog
    )


def quarantine_snapshot(
    spark: SparkSession,
    source: str | None = None,
    out: str | None = None,
    *,
    folder: str | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Write valid typed rows to `<out>/accepted` and the rest to `<out>/quarantine`, and return counts of both.

    Loan transactions in the inbox are excluded because they may not have ids yet; `assign_identity` ingests them.
    """
    output = open_output(spark, out, "quarantine_snapshot", source, folder, catalog)
    is_inbox_loan_file = (col("snapshot_no") == INBOX_SNAPSHOT) & (
        col(TABLE) == "loan_transactions"
    )
    files = open_snapshots(spark, source, folder=folder, catalog=catalog).where(
        ~is_inbox_loan_file
    )
    with ScratchFolder(spark) as scratch:
        files = files.separated(scratch)
        outcomes = run_concurrently(
            spark,
            lambda name: _split_table(catalog[name], files.of(name), output),
            files.tables(),
        )
        return output.publish_report(
            "summary", snapshot_checks.intake_summary(spark, outcomes)
        )


def _split_table(
    spec: TableSpec, files: SnapshotFiles, output: OutputFolder
) -> DataFrame:
    """Publish one table's accepted and quarantined rows, and return a status for each file and each written row."""
    with (
        cached(convert_entries(files.entries(), spec, keep_text=True)) as records,
        cached(snapshot_checks.last_copies(records, spec)) as last_occurrences,
    ):
        validated_df = snapshot_checks.mark_superseded(records, last_occurrences, spec)
        rejected_df = (output / "quarantine").publish_table(
            spec.name, get_quarantined_records(validated_df)
        )
        accepted_df = (output / "accepted").publish_table(
            spec.name,
            spec.select(filter_accepted(validated_df), public(SNAPSHOT)),
            "snapshot_no",
        )
    status_sources = (
        (files.files, "'file'"),
        (rejected_df, "verdict"),
        (accepted_df, "'accepted'"),
    )
    return union_all(
        df.selectExpr(
            "snapshot_no",
            f"{literal(spec.name)} AS table_name",
            f"{status_expr} AS verdict",
        )
        for df, status_expr in status_sources
    )

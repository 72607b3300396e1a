"""Jobs that merge snapshot files into a single table.

`merge_table` is the generic job; the others cover common use cases. All of them process the valid records
and quarantine the rest in `<out>/reports`. The source is never modified: `out` becomes a database that
contains the files written by the merge and inherits all others.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelbook.catalog import BUSINESS, Catalog, TableSpec
from keelbook.catalog.business import CUSTOMER_MASTER, INVOICE_LINES, USER_ROLES
from keelbook.functions.sql import quoted
from keelbook.jobs.sync_steps import report_duplicate_ids
from keelbook.operators import relational
from keelbook.operators.file_changes import merge_into
from keelbook.operators.integrity import repeated_keys, require_no_violations
from keelbook.operators.merge import (
    ACTION,
    Comparison,
    MergeResult,
    MergeOptions,
    apply_changes,
    reverse_changes,
    find_stale_changes,
)
from keelbook.plans.sync import (
    merge_objects,
    get_merge_source_rows,
    get_safe_merge_options,
)
from keelbook.session import cached
from keelbook.sources.database import Database
from keelbook.sources.file_tables import FileTable
from keelbook.sources.location import Location
from keelbook.sources.outputs import OutputFolder, open_output
from keelbook.sources.scratch import ScratchFolder, materialize
from keelbook.sources.snapshot_files import (
    FIRST_SNAPSHOT,
    INBOX_SNAPSHOT,
    LATEST_SNAPSHOT,
    SNAPSHOT,
    SnapshotFiles,
    open_snapshots,
)
from keelbook.sources.snapshot_rows import (
    get_quarantined_records,
    get_source_rows,
    read_typed_objects,
)
from keelbook.sources.tables import inherit_tables, read_table


def merge_table(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    table: str,
    snapshot: int = LATEST_SNAPSHOT,
    folder: str | None = None,
    merge_key: Sequence[str] = (),
    add_missing: bool = True,
    cleanup: bool = True,
    compare: Comparison = "exact",
    update_columns: Sequence[str] | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Merge snapshot files into a table, and return the result with the `action` taken on each row.

    Without `cleanup`, only files that contain changed rows are rewritten. With it, the table is bucketed
    by its key, and later syncs read and rewrite only the buckets that differ.
    """
    spec = replace(
        catalog[table], merge_key=tuple(merge_key) or catalog[table].merge_key
    )
    options = MergeOptions(add_missing, cleanup, compare, update_columns)
    output = open_output(
        spark, out, "merge_table", source, folder, snapshot, spec, options
    )
    files = open_snapshots(
        spark, source, folder=folder, snapshot=snapshot, catalog=catalog
    )

    def apply_merge(target: FileTable) -> FileTable:
        with _stage_valid_objects(files, spec, output) as records, ScratchFolder(
            spark
        ) as scratch:
            # A sync scans its source twice (once only for a summary). An upsert scans it more often, so materialize it.
            source_df = get_merge_source_rows(records, spec)
            return merge_into(
                target,
                source_df if cleanup else scratch.save(source_df),
                get_safe_merge_options(options, records),
            )

    database = Database(output, source)
    merged_table = database.stage(spec, apply_merge)
    merged_df = merged_table.with_actions()
    if not database.log:
        report_duplicate_ids(merged_df, spec, output)
        database.commit([merged_table])
    return merged_df.withColumnRenamed(ACTION, "action")


def merge_sync(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
) -> DataFrame:
    """Fully sync the invoice lines with their snapshot, applying inserts, updates and deletes."""
    invoice_lines_df = merge_table(
        spark, source, out, table="invoice_lines", snapshot=snapshot
    )
    return invoice_lines_df.drop("extended_amount", "tax_amount")


def merge_upsert(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Upsert new and corrected fill-ups from the inbox, leaving all other rows unchanged."""
    return merge_table(
        spark, source, out, table="fill_ups", snapshot=INBOX_SNAPSHOT, cleanup=False
    )


def merge_existing_only(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
) -> DataFrame:
    """Update and delete projects to match their snapshot, without inserting new ones."""
    return merge_table(
        spark, source, out, table="projects", snapshot=snapshot, add_missing=False
    )


def merge_update_only(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
) -> DataFrame:
    """Update existing cars from their snapshot, without inserting or deleting rows."""
    return merge_table(
        spark,
        source,
        out,
        table="cars",
        snapshot=snapshot,
        add_missing=False,
        cleanup=False,
    )


def merge_changed_only(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
    compare: Comparison = "loose",
) -> DataFrame:
    """Sync the customers, updating only rows that a case-insensitive database would treat as changed."""
    return merge_table(
        spark, source, out, table="customer_master", snapshot=snapshot, compare=compare
    )


def merge_column_subset(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
    update_columns: Sequence[str] = ("project_name",),
) -> DataFrame:
    """Sync the projects, updating only `update_columns` to preserve the target's values in other columns."""
    return merge_table(
        spark,
        source,
        out,
        table="projects",
        snapshot=snapshot,
        compare="loose",
        update_columns=update_columns,
    )


def merge_natural_key(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
) -> DataFrame:
    """Sync the reported periods on their declared merge key (project and week), preserving the target's ids."""
    return merge_table(spark, source, out, table="reported_periods", snapshot=snapshot)


def merge_nullable_key(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
) -> DataFrame:
    """Sync the customers on `accounting_email`, and return the action taken on each row, including deletes.

    A null key never matches, so a customer without an accounting email is deleted and reinserted.
    """
    spec = replace(CUSTOMER_MASTER, merge_key=("accounting_email",))
    output = open_output(spark, out, "merge_nullable_key", source, snapshot)
    with _stage_valid_objects(
        open_snapshots(spark, source, snapshot=snapshot), spec, output
    ) as records:
        return _publish_with_actions(
            merge_objects(read_table(spark, source, spec), records, spec),
            source,
            output,
        )


def merge_key_only(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    current: int = FIRST_SNAPSHOT,
    snapshot: int = LATEST_SNAPSHOT,
) -> DataFrame:
    """Sync user-role assignments from one snapshot to another. All columns are in the key, so no row is updated."""
    output = open_output(spark, out, "merge_key_only", source, current, snapshot)
    with _stage_valid_objects(
        open_snapshots(spark, source).numbered(current, snapshot), USER_ROLES, output
    ) as records:
        target_df = get_source_rows(records.where(col(SNAPSHOT) == current), USER_ROLES)
        merge_result = merge_objects(
            target_df, records.where(col(SNAPSHOT) == snapshot), USER_ROLES
        )
        return USER_ROLES.select(
            _publish_with_actions(merge_result, source, output), "action"
        )


def merge_changes(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    table: str = "cars",
    snapshot: int = LATEST_SNAPSHOT,
    folder: str | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Dry-run a full sync: publish and return the change set with old and new values, without applying it."""
    spec = catalog[table]
    output = open_output(spark, out, "merge_changes", source, folder, snapshot, spec)
    files = open_snapshots(
        spark, source, folder=folder, snapshot=snapshot, catalog=catalog
    )
    with _stage_valid_objects(files, spec, output) as records:
        changes = output.publish_report(
            "changes",
            merge_objects(read_table(spark, source, spec), records, spec).changes,
        )
    value_columns = [name for name in spec.column_names if name not in spec.match_key]
    return changes.selectExpr(
        *(
            f"coalesce(new.{name}, old.{name}) AS {name}"
            for name in map(quoted, spec.match_key)
        ),
        "action",
        *(
            f"{side}.{quoted(name)} AS {quoted(f'{side}_{name}')}"
            for side in ("new", "old")
            for name in value_columns
        ),
    )


def apply_change_set(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    dry_run: str | None = None,
    table: str = "cars",
    undo: bool = False,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Apply or revert the exact change set that `merge_changes` wrote to the `dry_run` folder.

    Nothing is published if any affected row has been modified since the dry run. If `dry_run` is omitted,
    a dry run is performed first. The result is written to `<out>/database`.
    """
    spec = catalog[table]
    output = open_output(spark, out, "apply_change_set", source, dry_run, undo, spec)
    if dry_run is None:
        dry_run = (output / "dry_run").location.path
        merge_changes(spark, source, dry_run, table=table, catalog=catalog)
    planned_changes = (OutputFolder(Location(spark, dry_run)) / "reports").table(
        "changes"
    )
    changes = reverse_changes(planned_changes) if undo else planned_changes
    target_df = read_table(spark, source, spec)

    def write_database(database: OutputFolder) -> None:
        require_no_violations(
            find_stale_changes(target_df, changes, spec),
            f"{spec.name} has changed since the dry run",
        )
        result_df = database.publish_table(
            spec.name, spec.derive(apply_changes(target_df, changes, spec))
        )
        require_no_violations(
            repeated_keys(result_df, spec, spec.primary_key or spec.match_key),
            "an inserted key already exists",
        )
        inherit_tables(database, source, shrunk=[spec])

    return output.publish_together("database", write_database).table(spec.name)


def override_union(spark: SparkSession, source: str) -> DataFrame:
    """Union stored and inbox invoice lines, replacing all stored lines of each invoice reissued in the inbox."""
    files = open_snapshots(spark, source, snapshot=INBOX_SNAPSHOT)
    reissued_df = INVOICE_LINES.select(
        get_source_rows(read_typed_objects(files, INVOICE_LINES), INVOICE_LINES)
    )
    return relational.override_union(
        read_table(spark, source, INVOICE_LINES),
        materialize(reissued_df),
        ["invoice_id"],
    )


@contextmanager
def _stage_valid_objects(
    files: SnapshotFiles, spec: TableSpec, output: OutputFolder
) -> Iterator[DataFrame]:
    """Parse a table's files once, publish the quarantine report, and yield the cached records for the merge."""
    with cached(read_typed_objects(files, spec)) as records:
        output.publish_report("quarantine", get_quarantined_records(records))
        yield records


def _publish_with_actions(
    merge_result: MergeResult, source: str, output: OutputFolder
) -> DataFrame:
    """Publish the merged table, and return each row's action with its new values, or its old values if deleted."""
    spec = merge_result.spec
    row_pairs = output.publish_report("outcome", merge_result.pairs)
    report_duplicate_ids(
        output.publish_table(spec.name, MergeResult(spec, row_pairs).table),
        spec,
        output,
    )
    inherit_tables(output, source, shrunk=[spec] if spec.stored else [])
    return row_pairs.selectExpr("action", "coalesce(new, old) AS row").select(
        "action", "row.*"
    )

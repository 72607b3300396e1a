"""Jobs that import a snapshot into a whole database, or apply all pending snapshots to one table."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit

from keelbook.catalog import BUSINESS, STAFF, Catalog, TableSpec
from keelbook.errors import IntegrityError
from keelbook.jobs.sync_steps import (
    read_current_rows,
    merge_valid_tables,
    reject_if_any,
)
from keelbook.operators.deletion import (
    IS_DELETED,
    cascade_delete,
    filter_surviving_rows,
)
from keelbook.operators.file_changes import delete_where, merge_into
from keelbook.operators.integrity import (
    ForeignKeyCheck,
    Tables,
    orphan_rows,
    duplicate_key_report,
)
from keelbook.operators.merge import ACTION, MergeOptions, merge
from keelbook.operators.relational import union_all
from keelbook.plans.snapshot_checks import repeated_id_reasons
from keelbook.plans.sync import (
    SUMMARY_COUNTS,
    find_deleted_rows,
    merge_objects,
    classify_row_actions,
)
from keelbook.session import cached, run_concurrently, run_concurrently_by_name
from keelbook.sources.constants import create_constant_df, create_empty_df
from keelbook.sources.database import Database
from keelbook.sources.file_tables import FILE_SQL, FileTable
from keelbook.sources.outputs import OutputFolder, VersionedOutput, open_output
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_files import (
    FILE_TABLE,
    FIRST_SNAPSHOT,
    INBOX_SNAPSHOT,
    LATEST_SNAPSHOT,
    NAME_PATTERN,
    SUPPLEMENT_TABLE,
    SnapshotFiles,
    open_snapshots,
)
from keelbook.sources.snapshot_rows import (
    has_readable_file,
    get_quarantined_records,
    get_source_rows,
    read_typed_objects,
)
from keelbook.sources.tables import inherit_tables, read_database, read_table

CHANGE_COLUMNS = ("inserted", "updated", "deleted")
SUMMARY_SCHEMA = ", ".join(
    [
        "table_name string",
        "status string",
        *(f"{count} bigint" for count in SUMMARY_COUNTS),
    ]
)
SNAPSHOT_STATS_SCHEMA = "snapshot_no int, inserted bigint, updated bigint, deleted bigint, unchanged bigint, row_count bigint"


def import_snapshot(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    snapshot: int = LATEST_SNAPSHOT,
    folder: str | None = None,
    file_table: str = FILE_TABLE.name,
    file_filter: str = "*",
    pattern: str = NAME_PATTERN,
    recursive: bool = True,
    add_missing: bool = True,
    cleanup: bool = True,
    refuse_orphans: bool = False,
    refuse_repeated_keys: bool = False,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Sync the database with a snapshot, revalidate its foreign keys, and return a per-table summary.

    A table is rejected entirely if its files contain any error or the merge would duplicate a primary key.
    Deletes propagate through cascading foreign keys; a table that can only be affected by a cascade is reported
    as `cascaded`. `out` is a database that exposes the old tables until a single commit atomically replaces
    them all. Its reports are `summary`, `orphans` and `rejections/<table>`.

    A rejected import commits only its reports, including `repeated_keys`, and raises `IntegrityError`.
    """
    stored_catalog = catalog.stored()
    options = MergeOptions(add_missing, cleanup)
    read_options = {
        "folder": folder,
        "file_table": file_table,
        "snapshot": snapshot,
        "file_filter": file_filter,
        "pattern": pattern,
        "recursive": recursive,
    }
    import_rules = (options, refuse_orphans, refuse_repeated_keys)
    output = open_output(
        spark,
        out,
        "import_snapshot",
        source,
        read_options,
        import_rules,
        stored_catalog,
    )
    database = Database(output, source)
    if not database.log:
        before = run_concurrently_by_name(
            spark, lambda name: database.read(stored_catalog[name]), stored_catalog
        )
        files = open_snapshots(spark, source, catalog=stored_catalog, **read_options)
        statuses, changed_tables = _merge_tables(database, files, options)
        changed_tables |= _apply_cascade_deletes(
            database, before, changed_tables, stored_catalog
        )
        after = {
            name: table.read(table.files) for name, table in changed_tables.items()
        }
        fk_check = ForeignKeyCheck(before | after, stored_catalog)
        orphans = database.add_report("orphans", fk_check.orphan_rows())

        violations = (
            _find_orphan_violations(fk_check, changed_tables) if refuse_orphans else []
        )
        violations += (
            _find_duplicate_key_violations(database, after, stored_catalog)
            if refuse_repeated_keys
            else []
        )
        if not violations:
            database.add_report(
                "summary", _build_summary(statuses, changed_tables, fk_check, orphans)
            )
        database.commit(
            [] if violations else changed_tables.values(), refusals=violations
        )

    if violations := database.log[-1]["refusals"]:
        raise IntegrityError(
            f"nothing was imported, as {' and '.join(violations)}; see the reports of {output.location}"
        )
    return database.report("summary", SUMMARY_SCHEMA)


def import_across_schemas(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    current: int = FIRST_SNAPSHOT,
    snapshot: int = LATEST_SNAPSHOT,
    file_table: str = SUPPLEMENT_TABLE.name,
    catalog: Catalog = STAFF,
) -> DataFrame:
    """Sync tables that reference each other, cascade deletes, and return the action taken on each row.

    Unlike `import_snapshot`, this merges the valid records and writes the rest to `<out>/reports/quarantine`.
    Each table's first column must be an integer key. The tables are published atomically as `<out>/database`.
    """
    output = open_output(
        spark,
        out,
        "import_across_schemas",
        source,
        current,
        snapshot,
        file_table,
        catalog,
    )
    files = open_snapshots(
        spark, source, file_table=file_table, catalog=catalog
    ).numbered(current, snapshot)

    def read_current_table(name: str) -> DataFrame:
        return read_current_rows(
            source, separated_files.numbered(current), catalog[name], scratch
        )

    def sync_table(name: str) -> DataFrame:
        with cached(
            read_typed_objects(separated_files.numbered(snapshot), catalog[name])
        ) as records:
            output.publish_report(
                f"quarantine/{name}", get_quarantined_records(records)
            )
            return scratch.save(
                merge_objects(before[name], records, catalog[name]).table
            )

    def write_tables(database: OutputFolder) -> None:
        run_concurrently(
            spark,
            lambda name: database.publish_table(
                name, filter_surviving_rows(flagged_tables[name])
            ),
            catalog,
        )

    with ScratchFolder(spark) as scratch:
        separated_files = files.separated(scratch)
        before = run_concurrently_by_name(spark, read_current_table, catalog)
        merged_tables = run_concurrently_by_name(spark, sync_table, catalog)
        deleted_rows = {
            name: find_deleted_rows(before[name], merged_tables[name], spec)
            for name, spec in catalog.items()
        }
        flagged_tables = cascade_delete(merged_tables, catalog, gone=deleted_rows)
        database = output.publish_together("database", write_tables)
        after = read_database(spark, database.location.path, catalog)
        orphans = output.publish_report("orphans", orphan_rows(after, catalog))
        row_actions = (
            classify_row_actions(before[name], flagged_tables[name], orphans, spec)
            for name, spec in catalog.items()
        )
        return output.publish_report("actions", union_all(row_actions))


def apply_snapshots(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    table: str = "customer_master",
    limit: int | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Sync a table with each snapshot not yet applied to `out`, in order, up to `limit` snapshots.

    Each snapshot produces `<out>/versions/<number>`, which contains the table and its sync statistics. Both
    are published in one atomic step, so a restart neither skips a snapshot nor applies one twice.
    """
    spec = catalog[table]
    output = open_output(spark, out, "apply_snapshots", source, spec)
    versions = VersionedOutput(output / "versions")
    files = open_snapshots(spark, source, catalog=catalog).of(table)
    applied_count = 0
    for snapshot in files.after(
        versions.latest_number(default=INBOX_SNAPSHOT)
    ).numbers():
        if applied_count == limit:
            break
        previous = versions.latest().location.path if versions.numbers() else source
        applied_count += _apply_snapshot(
            previous, files.numbered(snapshot), snapshot, spec, output, versions
        )
    stats_paths = [
        (versions[number].location / "reports/applied.parquet").pattern
        for number in versions.numbers()
    ]
    return (
        spark.read.schema(SNAPSHOT_STATS_SCHEMA).parquet(*stats_paths)
        if stats_paths
        else create_empty_df(spark, SNAPSHOT_STATS_SCHEMA)
    )


def replay_snapshots(
    spark: SparkSession, source: str, out: str | None = None, *, stop_after: int = 1
) -> DataFrame:
    """Apply pending customer snapshots in two `apply_snapshots` runs: the first stops early, the second resumes."""
    out = out or open_output(spark, None, "replay_snapshots").location.path
    apply_snapshots(spark, source, out, limit=stop_after)
    return apply_snapshots(spark, source, out)


def _merge_tables(
    database: Database, files: SnapshotFiles, options: MergeOptions
) -> tuple[dict[str, str], dict[str, FileTable]]:
    def merge_and_validate(table: FileTable, source_df: DataFrame) -> FileTable:
        spec = table.spec
        table = merge_into(table, table.spec.select(source_df), options)
        if spec.merge_key and spec.primary_key:
            reject_if_any(
                scratch.save(repeated_id_reasons(table.read(table.files), spec))
            )
        return table

    def stage_merge(spec: TableSpec, source_df: DataFrame) -> FileTable:
        return database.stage(spec, lambda table: merge_and_validate(table, source_df))

    with ScratchFolder(database.spark) as scratch:
        return merge_valid_tables(files, database.add_report, stage_merge)


def _apply_cascade_deletes(
    database: Database,
    before: Tables,
    merged_tables: Mapping[str, FileTable],
    catalog: Catalog,
) -> dict[str, FileTable]:
    """Cascade the deletes in `merged_tables` and return the dependent tables with those deletes applied."""
    targets = {
        name: merged_tables.get(name) or database.open(catalog[name])
        for name in catalog.cascade_targets(*merged_tables)
    }
    parents = {
        key.parent
        for name in targets
        for key in catalog[name].foreign_keys
        if key.cascade
    }
    deleted_rows = {
        name: find_deleted_rows(before[name], table.read(table.files), table.spec)
        for name, table in merged_tables.items()
        if name in parents
    }
    flagged_tables = cascade_delete(
        {name: table.with_actions(FILE_SQL) for name, table in targets.items()},
        catalog,
        gone=deleted_rows,
    )

    def delete_flagged_rows(name: str) -> FileTable:
        return delete_where(targets[name], flagged_tables[name], IS_DELETED)

    return run_concurrently_by_name(database.spark, delete_flagged_rows, targets)


def _find_orphan_violations(
    fk_check: ForeignKeyCheck, changed_tables: Collection[str]
) -> list[str]:
    """Return a message for each violated foreign key, ignoring keys between two unchanged tables."""
    affected_keys = (
        (spec, key)
        for spec, key in fk_check.broken_keys()
        if spec.name in changed_tables or key.parent in changed_tables
    )
    return [
        f"{spec.name}.{','.join(key.columns)} would have orphans"
        for spec, key in affected_keys
    ]


def _find_duplicate_key_violations(
    database: Database, tables: Tables, catalog: Catalog
) -> list[str]:
    duplicate_reports = [
        duplicate_key_report(tables[name], catalog[name], key)
        for name in tables
        for key in catalog[name].unique_keys
    ]
    if not duplicate_reports:
        return []
    keys_df = (
        database.add_report("repeated_keys", union_all(duplicate_reports))
        .select("table_name", "column_name")
        .distinct()
    )
    return [
        f"{table}.{columns} would repeat"
        for table, columns in sorted(keys_df.collect())
    ]


def _build_summary(
    statuses: Mapping[str, str],
    changed_tables: Mapping[str, FileTable],
    fk_check: ForeignKeyCheck,
    orphans: DataFrame,
) -> DataFrame:
    """Build one summary row per table. Counts come from the manifests and foreign key check to avoid table scans."""
    orphan_counts = dict(
        orphans.groupBy("table_name").agg(count_distinct("row_key")).collect()
    )
    return create_constant_df(
        orphans.sparkSession,
        (
            {
                "table_name": name,
                "status": (
                    "cascaded"
                    if name in changed_tables and status == "untouched"
                    else status
                ),
                **{
                    metric: (
                        getattr(changed_tables[name].manifest, metric)
                        if name in changed_tables
                        else 0
                    )
                    for metric in CHANGE_COLUMNS
                },
                "row_count": fk_check.row_counts[name],
                "orphans": orphan_counts.get(name, 0),
            }
            for name, status in statuses.items()
        ),
        SUMMARY_SCHEMA,
    )


def _apply_snapshot(
    previous: str,
    files: SnapshotFiles,
    snapshot: int,
    spec: TableSpec,
    output: OutputFolder,
    versions: VersionedOutput,
) -> bool:
    """Publish the version for one snapshot, or skip it and return False if none of its files are readable."""
    with cached(read_typed_objects(files, spec)) as records:
        output.publish_report(
            f"quarantine-{snapshot}", get_quarantined_records(records)
        )
        if not has_readable_file(records):
            return False

        def write_version(version: OutputFolder) -> None:
            target_df = read_table(version.spark, previous, spec)
            merged_df = version.publish_table(
                spec.name, merge(target_df, get_source_rows(records, spec), spec).table
            )
            version.publish_report(
                "applied", _compute_snapshot_stats(snapshot, target_df, merged_df)
            )
            inherit_tables(version, previous, shrunk=[spec])

        versions.publish(snapshot, write_version)
        return True


def _compute_snapshot_stats(
    snapshot: int, before: DataFrame, after: DataFrame
) -> DataFrame:
    def count_actions(*actions: str) -> Column:
        return count_if(col(ACTION).isin(*actions))

    actions_df = after.select(ACTION).union(before.select(lit("BEFORE")))
    return actions_df.agg(
        lit(snapshot).alias("snapshot_no"),
        count_actions("INSERT").alias("inserted"),
        count_actions("UPDATE").alias("updated"),
        (count_actions("BEFORE") - count_actions("UPDATE", "NONE")).alias("deleted"),
        count_actions("NONE").alias("unchanged"),
        count_actions("INSERT", "UPDATE", "NONE").alias("row_count"),
    )

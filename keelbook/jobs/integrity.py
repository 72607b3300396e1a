"""Jobs for referential integrity checks and cascading deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelbook.catalog import BUSINESS, Catalog, TableSpec
from keelbook.catalog.business import CUSTOMER_MASTER
from keelbook.functions.sql import literal
from keelbook.operators import deletion, integrity
from keelbook.operators.deletion import DELETED_BY, DIRECT, IS_DELETED
from keelbook.operators.integrity import Tables
from keelbook.operators.relational import union_all
from keelbook.plans.sync import find_rows_to_delete
from keelbook.session import run_concurrently_by_name
from keelbook.sources.outputs import OutputFolder, open_output
from keelbook.sources.scratch import ScratchFolder, materialize
from keelbook.sources.snapshot_files import (
    FIRST_SNAPSHOT,
    LATEST_SNAPSHOT,
    SNAPSHOT,
    SnapshotFiles,
    open_snapshots,
)
from keelbook.sources.snapshot_rows import (
    has_readable_file,
    get_source_rows,
    read_typed_objects,
)
from keelbook.sources.tables import read_database

ACCOUNT_TABLES = BUSINESS.only("users", "roles", "user_roles", "user_claims")

# Maps each table that a snapshot deletes from directly to the cause reported for deletes cascading from it.
CASCADE_CAUSES = {"users": "user", "roles": "role"}

CUSTOMER_DEPENDENTS = (
    "projects",
    "invoices",
    "loan_transactions",
    "invoice_lines",
    "reported_periods",
    "time_logs",
)


def check_foreign_keys(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    synced_tables: Sequence[str] = ("cars", "customer_master", "projects"),
    snapshot: int = LATEST_SNAPSHOT,
    folder: str | None = None,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """List the foreign key values that would have no parent row after syncing `synced_tables` with the snapshot.

    The published report stores keys as strings, so it also covers string and composite keys.
    """
    stored_catalog = catalog.stored()
    output = open_output(
        spark,
        out,
        "check_foreign_keys",
        source,
        folder,
        snapshot,
        synced_tables,
        stored_catalog,
    )
    tables = read_database(spark, source, stored_catalog)
    with ScratchFolder(spark) as scratch:
        if synced_tables:
            files = open_snapshots(
                spark,
                source,
                folder=folder,
                snapshot=snapshot,
                catalog=stored_catalog.only(*synced_tables),
            )
            for name, records in _materialize_objects(files, scratch).items():
                if has_readable_file(records):
                    tables[name] = get_source_rows(records, stored_catalog[name])
        violations = output.publish_report(
            "violations", integrity.missing_parents(tables, stored_catalog)
        )
    return violations.selectExpr(
        "table_name",
        "column_name",
        "try_cast(missing_key AS bigint) AS missing_id",
        "child_rows",
        "try_cast(first_child AS bigint) AS first_child_id",
    )


def check_dangling_links(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """List rows with dangling references in link columns, which have no foreign key constraint."""
    output = open_output(spark, out, "check_dangling_links", source, catalog)
    linked_tables = {
        name
        for spec in catalog.stored().values()
        for link in spec.links
        for name in (spec.name, link.parent)
    }
    tables = read_database(
        spark, source, catalog.only(*sorted(linked_tables)) or catalog.stored()
    )
    violations = output.publish_report(
        "violations", integrity.orphan_rows(tables, catalog, links=True)
    )
    return violations.selectExpr(
        "table_name",
        "column_name",
        "try_cast(row_key AS bigint) AS row_id",
        "link_value",
    )


def delete_impact(
    spark: SparkSession,
    source: str,
    *,
    snapshot: int = LATEST_SNAPSHOT,
    folder: str | None = None,
) -> DataFrame:
    """For each customer that a sync would delete, count the dependent rows that would block the delete."""
    tables = read_database(
        spark, source, BUSINESS.only(CUSTOMER_MASTER.name, *CUSTOMER_DEPENDENTS)
    )
    records = read_typed_objects(
        open_snapshots(spark, source, folder=folder, snapshot=snapshot), CUSTOMER_MASTER
    )
    customers_to_delete = materialize(
        find_rows_to_delete(
            records, tables[CUSTOMER_MASTER.name], CUSTOMER_MASTER
        ).select("customer_id")
    )
    dependent_counts = deletion.count_dependents(
        tables, BUSINESS, CUSTOMER_MASTER.name, customers_to_delete
    )
    return dependent_counts.selectExpr(
        "customer_id",
        *CUSTOMER_DEPENDENTS,
        f"{' + '.join(CUSTOMER_DEPENDENTS)} = 0 AS deletable",
    )


def cascade_delete(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    current: int = FIRST_SNAPSHOT,
    snapshot: int = LATEST_SNAPSHOT,
) -> DataFrame:
    """Delete users and roles missing from a newer snapshot, cascading to their role assignments and claims.

    Returns a report of the deleted rows. The four resulting tables are published atomically as
    `<out>/database`, and only if they contain no new orphans.
    """
    output = open_output(spark, out, "cascade_delete", source, current, snapshot)
    files = open_snapshots(spark, source, catalog=ACCOUNT_TABLES).numbered(
        current, snapshot
    )
    with ScratchFolder(spark) as scratch:
        delete_plan = _plan_cascade(
            _materialize_objects(files, scratch), current, snapshot
        )
        flagged_tables = run_concurrently_by_name(
            spark, lambda name: scratch.save(delete_plan[name]), delete_plan
        )
        output.publish_together(
            "database", lambda database: _publish_remaining(flagged_tables, database)
        )
        deleted_df = union_all(
            _build_deletion_report(flagged_tables[name], spec)
            for name, spec in ACCOUNT_TABLES.items()
        )
        return output.publish_report("deleted", deleted_df)


def _materialize_objects(files: SnapshotFiles, scratch: ScratchFolder) -> Tables:
    """Materialize the typed records of every table in the files' catalog, so they are parsed only once."""
    separated_files = files.separated(scratch)

    def materialize_table(name: str) -> DataFrame:
        return scratch.save(read_typed_objects(separated_files, files.catalog[name]))

    return run_concurrently_by_name(
        files.files.sparkSession, materialize_table, files.catalog
    )


def _plan_cascade(records_by_table: Tables, current: int, snapshot: int) -> Tables:
    tables, rows_to_delete = {}, {}
    for name, spec in ACCOUNT_TABLES.items():
        tables[name] = spec.select(
            get_source_rows(
                records_by_table[name].where(col(SNAPSHOT) == current), spec
            )
        )
        if name in CASCADE_CAUSES:
            rows_to_delete[name] = find_rows_to_delete(
                records_by_table[name].where(col(SNAPSHOT) == snapshot),
                tables[name],
                spec,
            )
    return deletion.cascade_delete(tables, ACCOUNT_TABLES, rows_to_delete)


def _publish_remaining(flagged_tables: Tables, database: OutputFolder) -> None:
    def publish_table(name: str) -> DataFrame:
        return database.publish_table(
            name, deletion.filter_surviving_rows(flagged_tables[name])
        )

    published_tables = run_concurrently_by_name(
        database.spark, publish_table, flagged_tables
    )
    orphans_before, orphans_after = (
        integrity.orphan_rows(tables, ACCOUNT_TABLES)
        for tables in (flagged_tables, published_tables)
    )
    integrity.require_no_violations(
        orphans_after.subtract(orphans_before), "the delete would leave orphans"
    )


def _build_deletion_report(flagged_df: DataFrame, spec: TableSpec) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN array('{parent}') THEN '{cause}'"
        for parent, cause in {DIRECT: DIRECT, **CASCADE_CAUSES}.items()
    )
    return flagged_df.where(IS_DELETED).selectExpr(
        f"{literal(spec.name)} AS table_name",
        f"concat_ws('|', {', '.join(f'string({key_expr})' for key_expr in spec.key_sql(spec.primary_key))}) AS row_key",
        f"CASE {DELETED_BY} {when_clauses} ELSE 'both' END AS cause",
    )

"""Deploy snapshots table by table, rejecting any replacement that violates a key constraint."""

from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from keelbook.catalog import BUSINESS, Catalog, TableSpec
from keelbook.operators.constraints import (
    VIOLATION_TYPES,
    preserve_existing_ids,
    plan_replacement,
)
from keelbook.operators.deletion import IS_DELETED, filter_surviving_rows
from keelbook.operators.file_changes import delete_where, overwrite
from keelbook.operators.merge import ACTION
from keelbook.session import cached, run_concurrently_by_name
from keelbook.sources.constants import create_constant_df
from keelbook.sources.database import Database
from keelbook.sources.file_tables import FILE_SQL
from keelbook.sources.outputs import open_output
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_files import FILE_TABLE, open_snapshots
from keelbook.sources.snapshot_rows import (
    get_quarantined_records,
    list_readable_snapshots,
    get_source_rows_by_snapshot,
    read_typed_objects,
)

COUNT_COLUMNS = (*VIOLATION_TYPES, "cascaded_rows", "row_count")
ATTEMPT_SCHEMA = ", ".join(
    [
        "snapshot_no int, table_name string, status string",
        *(f"{count} bigint" for count in COUNT_COLUMNS),
    ]
)

# Metadata columns that cascading deletes use to find the files to rewrite.
ROW_METADATA_SQL = (f"'NONE' AS {ACTION}", FILE_SQL)


def deploy_with_constraints(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    file_table: str = FILE_TABLE.name,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Overwrite tables with their snapshots sequentially, enforcing key constraints. Return one row per attempt.

    Snapshots are processed in ascending order, and their readable tables in catalog order. An attempt with
    `orphans`, `blocking_rows` or `repeated_keys` is `refused` and changes no tables; the violations are listed in
    the report `violations/<snapshot>/<table>`. Otherwise the table is `published` to `out` in the same commit as
    its cascading deletes, and is visible to later attempts. A rerun skips attempts already logged in `out`.
    """
    database = Database(
        open_output(spark, out, "deploy_with_constraints", source, file_table, catalog),
        source,
    )
    attempted = {
        (attempt["snapshot_no"], attempt["table_name"]) for attempt in database.log
    }
    files = open_snapshots(
        spark, source, file_table=file_table, catalog=catalog
    ).without_inbox()

    def load_pending_snapshots(name: str) -> dict[int, DataFrame]:
        pending_files = separated_files.where(
            ~col("snapshot_no").isin(
                [number for number, table in attempted if table == name]
            )
        )
        with cached(read_typed_objects(pending_files, catalog[name])) as objects:
            database.add_report(
                f"quarantine/{len(attempted)}/{name}", get_quarantined_records(objects)
            )
            rows = scratch.save(get_source_rows_by_snapshot(objects, catalog[name]))
            return {
                number: rows.where(col("snapshot_no") == number)
                for number in list_readable_snapshots(objects)
            }

    with ScratchFolder(spark) as scratch:
        separated_files = files.separated(scratch)
        pending = run_concurrently_by_name(
            spark, load_pending_snapshots, separated_files.tables()
        )
        tables = run_concurrently_by_name(
            spark, lambda name: database.read(catalog[name], *ROW_METADATA_SQL), catalog
        )
        for snapshot in sorted(
            {number for snapshots in pending.values() for number in snapshots}
        ):
            for spec in (
                spec
                for spec in catalog.values()
                if snapshot in pending.get(spec.name, ())
            ):
                _attempt_deployment(
                    database,
                    tables,
                    catalog,
                    snapshot,
                    spec,
                    spec.select(pending[spec.name][snapshot]),
                )
    return create_constant_df(spark, database.log, ATTEMPT_SCHEMA)


def _attempt_deployment(
    database: Database,
    tables: dict[str, DataFrame],
    catalog: Catalog,
    snapshot: int,
    spec: TableSpec,
    rows: DataFrame,
) -> None:
    """Validate one table replacement, commit the outcome, and update `tables` in place."""
    with ScratchFolder(database.spark) as scratch:
        if spec.merge_key and spec.identity:
            rows = scratch.save(preserve_existing_ids(rows, tables[spec.name], spec))
        cascaded, violations = plan_replacement(
            tables, catalog, spec.name, rows, scratch
        )
        observation = Observation()
        metrics = (
            count_if(col("kind") == kind).alias(kind) for kind in VIOLATION_TYPES
        )
        database.add_report(
            f"violations/{snapshot}/{spec.name}",
            violations.observe(observation, *metrics),
        )

        counts, updated_tables = Counter(observation.get), []
        if counts.total():
            counts["row_count"] = tables[spec.name].count()
        else:
            dependents = [name for name in cascaded if name != spec.name]
            updated_tables = [
                delete_where(database.open(catalog[name]), cascaded[name], IS_DELETED)
                for name in dependents
            ]
            counts["cascaded_rows"] = sum(
                table.manifest.deleted for table in updated_tables
            )
            retained_rows = (
                filter_surviving_rows(cascaded[spec.name])
                if spec.name in cascaded
                else rows
            )
            updated_tables.append(overwrite(database.open(spec), retained_rows))
            counts["row_count"] = updated_tables[-1].manifest.rows

    outcome = {
        "status": "published" if updated_tables else "refused",
        **{name: counts[name] for name in COUNT_COLUMNS},
    }
    database.commit(
        updated_tables, snapshot_no=snapshot, table_name=spec.name, **outcome
    )
    tables |= {
        table.spec.name: table.read(table.files, *ROW_METADATA_SQL)
        for table in updated_tables
    }

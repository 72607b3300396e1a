"""Upserts a table from a stream of snapshot files."""

from pyspark.sql import DataFrame

from keelbook.catalog import Catalog, TableSpec
from keelbook.operators.relational import last_per_key
from keelbook.session import cached
from keelbook.sources.outputs import OutputFolder
from keelbook.sources.snapshot_files import FILE_PATH, POSITION, SNAPSHOT, route_files
from keelbook.sources.snapshot_rows import (
    filter_accepted,
    get_quarantined_records,
    read_typed_objects,
)
from keelbook.streaming.sinks import BatchTable, MaintainedTable

VERSION_COLUMNS = (SNAPSHOT, FILE_PATH, POSITION)


def upsert_from_files(
    files_df: DataFrame, initial_df: DataFrame, spec: TableSpec, output: OutputFolder
) -> MaintainedTable:
    """Seed the table with `initial_df` and keep the latest record per key, by snapshot, file path and position.

    Each row stores these version columns, so a late-arriving file from an old snapshot cannot overwrite newer
    data. Rows are never deleted. Corrupt files and invalid records are written to the `quarantine` table.
    """
    records_df = read_typed_objects(route_files(files_df, Catalog([spec])), spec)

    def get_latest_records(versions_df: DataFrame) -> DataFrame:
        return last_per_key(
            versions_df, spec.key_sql(spec.primary_key), VERSION_COLUMNS
        )

    table = BatchTable(
        output / spec.name,
        f"{spec.ddl}, {SNAPSHOT} int, {FILE_PATH} string, {POSITION} int",
        get_latest_records,
    )
    quarantine = BatchTable(
        output / "quarantine",
        get_quarantined_records(records_df).schema.toNullable().toDDL(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.add(batch_id, get_quarantined_records(batch_df))
            table.add(
                batch_id + 1,
                get_latest_records(
                    spec.select(filter_accepted(batch_df), *VERSION_COLUMNS)
                ),
            )

    # The initial rows are version 0 of the table; their null version columns sort below any incoming record.
    if not table.folder.location.names():
        table.replace(
            0,
            table.read().unionByName(spec.select(initial_df), allowMissingColumns=True),
        )
    return MaintainedTable(records_df, process_batch, table, output)

"""Steps shared by the merge, import and database jobs."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import map_contains_key

from keelbook.catalog import TableSpec
from keelbook.operators.inserts import default_values
from keelbook.operators.integrity import repeated_keys
from keelbook.plans.snapshot_checks import rejection_reasons
from keelbook.session import Result, cached, run_concurrently_by_name
from keelbook.sources.conversion import convert_entries
from keelbook.sources.outputs import OutputFolder
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_files import FIELDS, SnapshotFiles
from keelbook.sources.snapshot_rows import (
    filter_accepted,
    get_source_rows,
    read_typed_objects,
)
from keelbook.sources.tables import read_table


class MergeRejectedError(Exception):
    """Raised when a merge is rejected and the target table must remain unchanged."""

    def __init__(self, reasons: DataFrame) -> None:
        self.reasons = reasons


def reject_if_any(reasons: DataFrame) -> None:
    """Abort a table's merge if `reasons` is not empty. `reasons` must already be materialized."""
    if not reasons.isEmpty():
        raise MergeRejectedError(reasons)


def read_current_rows(
    source: str, files: SnapshotFiles, spec: TableSpec, scratch: ScratchFolder
) -> DataFrame:
    """Read a table's current rows from storage, or from one snapshot's `files` for a file-only table."""
    if spec.stored:
        return read_table(files.files.sparkSession, source, spec)
    return scratch.save(
        spec.select(get_source_rows(read_typed_objects(files, spec), spec))
    )


def parse_incoming_objects(
    files: SnapshotFiles, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Parse the objects to insert into typed rows. The identity column and columns with defaults are optional."""
    columns = tuple(
        replace(col, required=False) if col.name == spec.identity else col
        for col in spec.columns
    )
    defaults = default_values(spec, run_time)
    flags = {f"{name}_defaulted": ~map_contains_key(FIELDS, name) for name in defaults}
    return convert_entries(
        files.of(spec.name).entries().withColumns(flags),
        replace(spec, columns=columns),
        defaults,
    )


def report_duplicate_ids(
    merged: DataFrame, spec: TableSpec, output: OutputFolder
) -> None:
    """Report a merged table's duplicate primary keys under `repeated_ids`."""
    if spec.merge_key and spec.primary_key:
        # An inserted row keeps its source id, which may collide with the id of a row matched on the merge key.
        output.publish_report(
            f"repeated_ids/{spec.name}", repeated_keys(merged, spec, spec.primary_key)
        )


def merge_valid_tables(
    files: SnapshotFiles,
    report: Callable[[str, DataFrame], object],
    merge_table: Callable[[TableSpec, DataFrame], Result],
) -> tuple[dict[str, str], dict[str, Result]]:
    """Validate each table's files and call `merge_table` with the rows of each table that passes all checks.

    Returns every table's status (`untouched`, `rejected` or `merged`) and the results of `merge_table`, which
    may also reject a table via `reject_if_any`. All rejection reasons are passed to `report` under `rejections`.
    """

    def validate_and_merge(name: str) -> Result | None:
        spec = files.catalog[name]
        try:
            with cached(read_typed_objects(files_by_table, spec)) as objects:
                reject_if_any(scratch.save(rejection_reasons(objects, spec)))
                return merge_table(spec, filter_accepted(objects))
        except MergeRejectedError as rejection:
            report(f"rejections/{name}", rejection.reasons)
            return None

    spark = files.files.sparkSession
    with ScratchFolder(spark) as scratch:
        files_by_table = files.separated(scratch)
        results = run_concurrently_by_name(
            spark, validate_and_merge, files_by_table.tables()
        )
    merged = {name: result for name, result in results.items() if result is not None}
    statuses = {name: "merged" if name in merged else "rejected" for name in results}
    return {name: statuses.get(name, "untouched") for name in files.catalog}, merged

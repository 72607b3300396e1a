"""Reads a table's snapshot files as typed records, split into those to merge and those to quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from keelbook.catalog import TableSpec
from keelbook.functions.sql import any_sql, quoted, struct_sql
from keelbook.operators.relational import last_per_key
from keelbook.sources.conversion import (
    IS_REJECTED,
    RAW_TEXT,
    REJECTION_REASON,
    VALIDATION_STATUS,
    convert_entries,
    fail_on_bad_input,
)
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_files import FILE_ORDER, SNAPSHOT, TABLE, SnapshotFiles


def read_typed_objects(
    files: SnapshotFiles, spec: TableSpec, strict: bool = False
) -> DataFrame:
    """Convert every entry of a table's files to the declared schema, with its provenance and validation status."""
    typed_df = convert_entries(files.of(spec.name).entries(), spec)
    return fail_on_bad_input(typed_df) if strict else typed_df


def read_typed_tables(
    files: SnapshotFiles, scratch: ScratchFolder
) -> dict[str, DataFrame]:
    """Apply `read_typed_objects` to every table that has files."""
    partitioned_files = files.separated(scratch)
    return {
        name: read_typed_objects(partitioned_files, files.catalog[name])
        for name in partitioned_files.tables()
    }


def filter_accepted(typed_df: DataFrame) -> DataFrame:
    """Keep the records that are valid and complete."""
    return typed_df.where(f"{VALIDATION_STATUS} = 'accepted'")


def filter_convertible(typed_df: DataFrame) -> DataFrame:
    """Keep the records whose values all convert to the declared types, including incomplete records."""
    return typed_df.where(f"{VALIDATION_STATUS} IN ('accepted', 'incomplete')")


def get_rows_with_provenance(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the convertible records with `file_path` and `position`, followed by the table's columns."""
    return filter_convertible(typed_df).selectExpr(
        *map(public, FILE_ORDER), *map(quoted, spec.column_names)
    )


def get_source_rows(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the accepted records of one snapshot, keeping the last per primary key (or match key if there is none)."""
    return deduplicate_by_file_order(
        filter_accepted(typed_df), spec, spec.primary_key or spec.match_key
    )


def get_source_rows_by_snapshot(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the accepted records of several snapshots, keeping the last per primary key and `snapshot_no`."""
    accepted_df = spec.select(filter_accepted(typed_df), SNAPSHOT, *FILE_ORDER)
    return spec.select(
        last_per_key(
            accepted_df, [*spec.key_sql(spec.primary_key), SNAPSHOT], FILE_ORDER
        ),
        public(SNAPSHOT),
    )


def deduplicate_by_file_order(
    typed_df: DataFrame, spec: TableSpec, key: Sequence[str]
) -> DataFrame:
    """Keep the last record per key in file order. Records with a null key column are never duplicates."""
    key_exprs = spec.key_sql(key)
    null_checks = [
        f"{quoted(name)} IS NULL" for name in key if not spec.column(name).required
    ]
    if null_checks:
        key_exprs.append(f"if({any_sql(null_checks)}, {struct_sql(FILE_ORDER)}, NULL)")
    return last_per_key(spec.select(typed_df, *FILE_ORDER), key_exprs, FILE_ORDER)


def get_quarantined_records(typed_df: DataFrame) -> DataFrame:
    """Return the malformed files and rejected records with their provenance, rejection reason and raw text."""
    columns = (
        SNAPSHOT,
        TABLE,
        *FILE_ORDER,
        VALIDATION_STATUS,
        REJECTION_REASON,
        RAW_TEXT,
    )
    return typed_df.where(IS_REJECTED).selectExpr(*map(public, columns))


def has_readable_file(typed_df: DataFrame) -> bool:
    """Return whether any file could be parsed, even as an empty array."""
    return not typed_df.where(f"{VALIDATION_STATUS} != 'broken'").isEmpty()


def list_readable_snapshots(typed_df: DataFrame) -> list[int]:
    """Return the numbers of the snapshots that have a readable file, in ascending order."""
    return (
        typed_df.where(f"{VALIDATION_STATUS} != 'broken'")
        .agg(sort_array(collect_set(SNAPSHOT)))
        .first()[0]
    )


def public(column: str) -> str:
    """Return SQL that aliases a metadata column to its report name, without the leading underscore."""
    return f"{column} AS {column.removeprefix('_')}"

"""Merge parsed snapshot records into tables and summarize the sync results."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keelbook.catalog import TableSpec
from keelbook.functions.sql import literal, quoted, struct_sql
from keelbook.operators.deletion import IS_DELETED
from keelbook.operators.integrity import key_aliases, select_normalized_keys
from keelbook.operators.merge import ACTION, MergeResult, MergeOptions, merge
from keelbook.operators.relational import union_all
from keelbook.sources.constants import create_constant_df
from keelbook.sources.snapshot_rows import (
    filter_accepted,
    has_readable_file,
    deduplicate_by_file_order,
    get_source_rows,
)

SUMMARY_COUNTS = ("inserted", "updated", "deleted", "row_count", "orphans")


def merge_objects(
    target_df: DataFrame,
    snapshot_df: DataFrame,
    spec: TableSpec,
    options: MergeOptions = MergeOptions(),
) -> MergeResult:
    """Merge the valid records of a parsed snapshot into the target table."""
    return merge(
        target_df,
        get_merge_source_rows(snapshot_df, spec),
        spec,
        get_safe_merge_options(options, snapshot_df),
    )


def get_merge_source_rows(snapshot_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a parsed snapshot's valid records, deduplicated on the merge key (if any) by keeping the last."""
    source_df = get_source_rows(snapshot_df, spec)
    return spec.select(
        deduplicate_by_file_order(source_df, spec, spec.merge_key)
        if spec.merge_key
        else source_df
    )


def get_safe_merge_options(
    options: MergeOptions, snapshot_df: DataFrame
) -> MergeOptions:
    """Disable `cleanup` if all files are missing or malformed, since that does not imply rows were deleted."""
    return replace(options, cleanup=options.cleanup and has_readable_file(snapshot_df))


def find_rows_to_delete(
    snapshot_df: DataFrame, target_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the target rows that a full sync with the parsed snapshot would delete, matching on primary key."""
    if not has_readable_file(snapshot_df):
        return target_df.limit(0)
    key = spec.primary_key
    source_keys_df = select_normalized_keys(
        filter_accepted(snapshot_df), spec, key
    ).distinct()
    unmatched_df = select_normalized_keys(target_df, spec, key, "*").join(
        source_keys_df, key_aliases(key), "left_anti"
    )
    return unmatched_df.drop(*key_aliases(key))


def find_deleted_rows(
    before_df: DataFrame, after_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows deleted by a merge. Relies on the merge preserving the key and identity of retained rows."""
    key_expr = f"{struct_sql(dict.fromkeys((*spec.match_key, spec.identity or spec.match_key[0])))} AS _row_key"
    return spec.select(
        spec.select(before_df, key_expr).join(
            after_df.selectExpr(key_expr), "_row_key", "left_anti"
        )
    )


def classify_row_actions(
    before_df: DataFrame, flagged_df: DataFrame, orphans_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Label each row with its merge or cascading delete action. The table's key must be its first column."""
    row_id_expr = f"bigint({quoted(spec.columns[0].name)}) AS row_id"
    text_expr = next(
        (quoted(column.name) for column in spec.columns if column.type == "string"),
        "string(NULL)",
    )
    actions_df = flagged_df.selectExpr(
        row_id_expr,
        f"if({IS_DELETED}, 'CASCADE', {ACTION}) AS action",
        f"if({IS_DELETED}, NULL, {text_expr}) AS row_text",
    )
    deleted_df = find_deleted_rows(before_df, flagged_df, spec).selectExpr(
        row_id_expr, "'DELETE'", "NULL"
    )
    orphan_ids_df = orphans_df.where(col("table_name") == spec.name).selectExpr(
        "bigint(row_key) AS row_id", "true AS lost"
    )
    return (
        actions_df.union(deleted_df)
        .join(orphan_ids_df.distinct(), "row_id", "left")
        .selectExpr(
            *spec.label_sql(),
            "row_id",
            "action",
            "row_text",
            "lost IS NOT NULL AS is_orphan",
        )
    )


def build_sync_summary(
    statuses: Mapping[str, str],
    counts: list[tuple[str, DataFrame]],
    orphans_df: DataFrame,
) -> DataFrame:
    """Build one summary row per table, summing the `SUMMARY_COUNTS` columns of its DataFrames in `counts`."""
    status_rows = (
        {"table_name": table, "status": status} for table, status in statuses.items()
    )
    summary_dfs = [
        create_constant_df(
            orphans_df.sparkSession, status_rows, "table_name string, status string"
        ),
        orphans_df.select("table_name", "row_key")
        .distinct()
        .selectExpr("table_name", "1 AS orphans"),
        *(
            df.selectExpr(f"{literal(table)} AS table_name", "*")
            for table, df in counts
        ),
    ]
    aligned_dfs = (
        df.selectExpr(
            "table_name",
            "status" if "status" in df.columns else "string(NULL) AS status",
            *(
                f"bigint({name if name in df.columns else 0}) AS {name}"
                for name in SUMMARY_COUNTS
            ),
        )
        for df in summary_dfs
    )
    count_aggs = (F.sum(name).alias(name) for name in SUMMARY_COUNTS)
    return (
        union_all(aligned_dfs)
        .groupBy("table_name")
        .agg(F.max("status").alias("status"), *count_aggs)
    )

"""Change data capture and SCD Type 2 history from successive full snapshots of a table.

`snapshots` is always the ascending list of snapshot numbers, and `rows` holds the rows of all those
snapshots, identified by `snapshot_no`. A key has at most one row per snapshot, which bounds every window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from keelbook.catalog import TableSpec
from keelbook.functions.sql import constant_sql, literal, quoted, struct_sql


def snapshot_diff(
    rows: DataFrame, spec: TableSpec, snapshots: Sequence[int]
) -> DataFrame:
    """Return one record per row `added` or `removed` and per value `changed` between consecutive snapshots."""
    change_exprs = [
        "previous IS NULL AND step > 1, snapshot_no, 'added', '*', NULL, NULL",
        "next IS NULL AND next_snapshot IS NOT NULL, next_snapshot, 'removed', '*', NULL, NULL",
    ]
    for name in spec.column_names:
        old = f"previous.{quoted(name)}"
        new = f"current.{quoted(name)}"
        is_changed = f"previous IS NOT NULL AND NOT ({old} <=> {new})"
        change_exprs.append(
            f"{is_changed}, snapshot_no, 'changed', {literal(name)}, string({old}), string({new})"
        )

    change_columns = ("change_kind", "column_name", "old_value", "new_value")
    changes = expr(f"stack({len(change_exprs)}, {', '.join(change_exprs)})")
    return (
        _with_adjacent_snapshots(rows, spec, snapshots)
        .where("next IS NULL OR NOT (previous <=> current)")
        .select("current", changes.alias("happened", "snapshot_no", *change_columns))
        .where("happened")
        .selectExpr(
            "snapshot_no",
            *(f"current.{quoted(name)}" for name in spec.primary_key),
            *change_columns,
        )
    )


def build_history(
    rows: DataFrame, spec: TableSpec, snapshots: Sequence[int]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each key.

    A version is a maximal run of consecutive snapshots in which the key's values are unchanged.
    It is valid from its first snapshot (inclusive) to `valid_to` (exclusive).
    """
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    version_start = expr("if(previous <=> current, NULL, snapshot_no)")
    version = _version_struct(
        "current",
        count(version_start).over(cumulative_window),
        F.max(version_start).over(cumulative_window),
        col("next_snapshot"),
    )
    version_ends = (
        _with_adjacent_snapshots(rows, spec, snapshots)
        .withColumn("version", version)
        .where("NOT (next <=> current)")
    )
    return _flatten_versions(version_ends)


def extend_history(
    history: DataFrame, rows: DataFrame, spec: TableSpec, snapshot: int
) -> DataFrame:
    """Incrementally update `history` with the `rows` of one newer snapshot, without rereading older snapshots."""
    key_expr = f"{_key_sql(spec)} AS key"
    row_struct = struct_sql(spec.column_names)
    existing = history.selectExpr(
        key_expr, f"{row_struct} AS known", "version_no", "valid_from", "valid_to"
    )
    incoming = rows.selectExpr(key_expr, f"{row_struct} AS offered")

    is_still_current = expr("valid_to IS NULL AND known <=> offered")
    valid_to = when(~is_still_current, coalesce("valid_to", lit(snapshot)))
    existing_version = when(
        col("known").isNotNull(),
        _version_struct("known", col("version_no"), col("valid_from"), valid_to),
    )
    new_version = when(
        expr("offered IS NOT NULL AND version_no <=> last_version_no")
        & ~is_still_current,
        _version_struct(
            "offered", expr("coalesce(version_no, 0) + 1"), lit(snapshot), lit(None)
        ),
    )
    return _flatten_versions(
        existing.join(incoming, "key", "full_outer")
        .withColumn(
            "last_version_no", F.max("version_no").over(Window.partitionBy("key"))
        )
        .select(explode(array(existing_version, new_version)).alias("version"))
        .where("version IS NOT NULL")
    )


def _version_struct(
    row_column: str, version_no: Column, valid_from: Column, valid_to: Column
) -> Column:
    version_fields = {
        "version_no": version_no,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }
    return struct(
        col(row_column).alias("row"),
        *(value.cast("int").alias(name) for name, value in version_fields.items()),
    )


def _flatten_versions(versions: DataFrame) -> DataFrame:
    version_columns = (
        "version_no",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return versions.select("version.*").selectExpr("row.*", *version_columns)


def _key_sql(spec: TableSpec) -> str:
    return f"struct({', '.join(spec.key_sql(spec.primary_key))})"


def _with_adjacent_snapshots(
    rows: DataFrame, spec: TableSpec, snapshots: Sequence[int]
) -> DataFrame:
    """Return each row as `current`, with the same key's rows in the adjacent snapshots as `previous` and `next`."""
    snapshots_sql = constant_sql(list(snapshots), "array<int>")
    window_sql = "OVER (PARTITION BY key ORDER BY step)"
    return rows.selectExpr(
        f"{_key_sql(spec)} AS key",
        f"{struct_sql(spec.column_names)} AS current",
        "snapshot_no",
        f"int(array_position({snapshots_sql}, snapshot_no)) AS step",
    ).selectExpr(
        "*",
        f"get({snapshots_sql}, step) AS next_snapshot",
        f"if(lag(step) {window_sql} = step - 1, lag(current) {window_sql}, NULL) AS previous",
        f"if(lead(step) {window_sql} = step + 1, lead(current) {window_sql}, NULL) AS next",
    )

"""Keyed merge (insert, update, delete), implemented as a join that yields the merged table and its change set."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelbook.catalog import ColumnSpec, TableSpec
from keelbook.errors import DeclarationError
from keelbook.functions.sql import any_sql, quoted, struct_sql
from keelbook.operators.relational import lookup

ACTION = "_action"

Comparison = Literal["exact", "loose"]


@dataclass(frozen=True)
class MergeOptions:
    """Options that control which changes a merge applies.

    `add_missing` inserts source-only rows, and `cleanup` deletes target-only rows.
    `update_columns` limits which columns are compared and overwritten. The `exact` comparison detects
    every difference. The `loose` comparison behaves like SQL `<>` under a case-insensitive collation: it
    ignores case, trailing spaces, and changes to or from null.
    """

    add_missing: bool = True
    cleanup: bool = True
    compare: Comparison = "exact"
    update_columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.compare not in ("exact", "loose"):
            raise DeclarationError(f"unknown comparison {self.compare!r}")


@dataclass(frozen=True)
class MergeResult:
    """Lazily evaluated result of a merge. `pairs` holds `action` and each row's `old` and `new` structs."""

    spec: TableSpec
    pairs: DataFrame

    @property
    def table(self) -> DataFrame:
        """The merged table, with computed columns recalculated. `ACTION` is INSERT, UPDATE or NONE."""
        merged = self.pairs.where("action != 'DELETE'").selectExpr(
            "new.*", f"action AS {ACTION}"
        )
        return self.spec.derive(merged, ACTION)

    @property
    def changes(self) -> DataFrame:
        """The inserted, updated and deleted rows. Read only these for a dry run."""
        return self.pairs.where("action != 'NONE'")


def merge(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    options: MergeOptions = MergeOptions(),
    *,
    carried: Sequence[str] = (),
    bucketed_by: Collection[str] = (),
) -> MergeResult:
    """Merge `source` into `target` on the table's merge key, falling back to its primary key.

    String keys are normalized before matching, and a key with a null part never matches. A matched row keeps
    its key and identity value. The target may contain duplicate keys, but the source must not.

    The target's `carried` columns are passed through to `pairs`. If both sides store the normalized key in the
    `bucketed_by` columns and are partitioned by them, the join and its result preserve that partitioning.
    """
    update_columns = _updatable_columns(spec, options.update_columns)
    is_changed = any_sql(
        _differs_sql(spec.column(name), options.compare) for name in update_columns
    )
    action_sql = f"""CASE
        WHEN old IS NULL THEN 'INSERT'
        WHEN offered IS NULL THEN '{"DELETE" if options.cleanup else "NONE"}'
        WHEN {is_changed} THEN 'UPDATE'
        ELSE 'NONE'
    END"""
    updated_fields = ", ".join(
        f"{'offered' if name in update_columns else 'old'}.{quoted(name)} AS {quoted(name)}"
        for name in spec.column_names
    )
    new_row_sql = f"CASE action WHEN 'INSERT' THEN offered WHEN 'UPDATE' THEN struct({updated_fields}) WHEN 'NONE' THEN old END"
    pairs = _join_target_and_source(
        target, source, spec, options, carried, bucketed_by
    ).selectExpr("*", f"{action_sql} AS action")
    return MergeResult(
        spec, pairs.selectExpr("action", "old", f"{new_row_sql} AS new", *carried)
    )


def apply_changes(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a change set from an earlier dry run by removing its old rows and adding its new rows."""
    row_key = f"struct({', '.join(spec.key_sql(spec.primary_key or spec.column_names))}) AS _row_key"
    keys_to_remove = (
        changes.where("old IS NOT NULL").select("old.*").selectExpr(row_key)
    )
    unchanged_rows = lookup(
        spec.select(target, row_key), keys_to_remove, ["_row_key"], "left_anti"
    )
    return spec.select(unchanged_rows).unionByName(
        changes.where("new IS NOT NULL").select("new.*")
    )


def find_stale_changes(
    target: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the old rows of a change set that were modified or deleted in `target` since the dry run."""
    current = target.selectExpr(f"{struct_sql(spec.column_names)} AS old")
    return (
        changes.where("old IS NOT NULL")
        .join(current, "old", "left_anti")
        .select("action", "old.*")
    )


def reverse_changes(changes: DataFrame) -> DataFrame:
    """Return the change set that rolls back `changes`."""
    inverse_action = "CASE action WHEN 'INSERT' THEN 'DELETE' WHEN 'DELETE' THEN 'INSERT' ELSE action END"
    return changes.select(expr(inverse_action), "new", "old").toDF(
        "action", "old", "new"
    )


def _updatable_columns(spec: TableSpec, requested: Sequence[str] | None) -> list[str]:
    allowed = [
        name
        for name in spec.column_names
        if name not in (*spec.match_key, spec.identity)
    ]
    invalid = sorted(set(requested or ()) - set(allowed))
    if invalid:
        raise DeclarationError(
            f"a merge of {spec.name} cannot update {', '.join(invalid)}"
        )
    return allowed if requested is None else list(requested)


def _differs_sql(column: ColumnSpec, compare: Comparison) -> str:
    target_value = f"old.{quoted(column.name)}"
    source_value = f"offered.{quoted(column.name)}"
    if compare == "exact":
        return f"NOT ({target_value} <=> {source_value})"
    return f"{column.comparable_sql(target_value)} != {column.comparable_sql(source_value)}"


def _join_target_and_source(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    options: MergeOptions,
    carried: Sequence[str],
    bucketed_by: Collection[str],
) -> DataFrame:
    """Join each target row (`old`) to its source row (`offered`), and include the source rows to insert."""
    join_keys = [f"key_{index}" for index in range(len(spec.match_key))]
    normalized_keys = list(map(quoted, bucketed_by)) or spec.key_sql(spec.match_key)
    key_exprs = [f"{value} AS {key}" for key, value in zip(join_keys, normalized_keys)]
    target_rows = target.selectExpr(
        *key_exprs, f"{struct_sql(spec.column_names)} AS old", *carried
    )
    source_rows = source.selectExpr(
        *key_exprs, f"{struct_sql(spec.column_names)} AS offered"
    )
    if bucketed_by:
        return target_rows.join(
            source_rows.hint("merge"),
            join_keys,
            "full_outer" if options.add_missing else "left",
        )
    if (
        options.add_missing
        and options.cleanup
        and set(spec.match_key) == set(spec.primary_key)
    ):
        return target_rows.join(source_rows, join_keys, "full_outer")

    # A full outer join can neither broadcast a small source nor split a skewed key; a left join can.
    pairs = lookup(target_rows, source_rows, join_keys)
    if not options.add_missing:
        return pairs
    matched_keys = lookup(
        target_rows.select(*join_keys),
        source_rows.select(*join_keys),
        join_keys,
        "left_semi",
    ).distinct()
    return pairs.unionByName(
        lookup(source_rows, matched_keys, join_keys, "left_anti"),
        allowMissingColumns=True,
    )

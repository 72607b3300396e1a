"""Validate a table replacement against the declared key constraints and find its cascading deletes."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from keelbook.catalog import Catalog, ForeignKey, TableSpec
from keelbook.functions.sql import literal, quoted
from keelbook.operators.deletion import cascade_delete, filter_surviving_rows
from keelbook.operators.integrity import (
    Tables,
    key_aliases,
    select_normalized_keys,
    parent_keys,
    duplicate_key_report,
    row_key_sql,
)
from keelbook.operators.relational import lookup, union_all
from keelbook.sources.constants import create_empty_df
from keelbook.sources.scratch import ScratchFolder

VIOLATION_TYPES = ("orphans", "blocking_rows", "repeated_keys")


class ReplacementPlan(NamedTuple):
    """The tables affected by a replacement's deletes, as marked by `cascade_delete`, and its constraint violations.

    `violations` has a row for each offending row or key value: its `kind` (one of `VIOLATION_TYPES`), its
    `table_name`, the `column_name` of the keys it violates, and its `row_key`.
    """

    cascaded: Tables
    violations: DataFrame


def preserve_existing_ids(
    proposed: DataFrame, current: DataFrame, spec: TableSpec
) -> DataFrame:
    """Reuse the existing id for proposed rows that match on the merge key, taking the lowest if several match."""
    join_keys = key_aliases(spec.merge_key)
    identity = quoted(spec.identity)
    existing_ids = (
        select_normalized_keys(current, spec, spec.merge_key, identity)
        .groupBy(*join_keys)
        .agg(F.min(identity).alias("_kept_id"))
    )
    matched = lookup(
        select_normalized_keys(proposed, spec, spec.merge_key, "*"),
        existing_ids,
        join_keys,
    )
    return spec.select(
        matched.withColumn(spec.identity, coalesce("_kept_id", identity))
    )


def plan_replacement(
    tables: Tables,
    catalog: Catalog,
    table_name: str,
    proposed: DataFrame,
    scratch: ScratchFolder,
) -> ReplacementPlan:
    """Validate replacing `table_name` with the `proposed` rows, without modifying the database.

    *Orphans* are proposed rows whose foreign key has no parent. *Blocking rows* are rows in other tables that
    reference a removed parent through a non-cascading key; a parent that never existed neither blocks nor
    cascades. *Repeated keys* are duplicate primary or unique key values in the proposed rows.
    Other tables are scanned only if they are parents, or if a key they could reference is removed.
    """
    spec, updated_tables = catalog[table_name], {table_name: proposed}

    @cache
    def find_removed_parents(key: ForeignKey) -> DataFrame | None:
        current_parents = tables[key.parent].where(key.parent_filter or "true")
        keyed_parents = select_normalized_keys(
            current_parents, catalog[key.parent], key.parent_columns, "*"
        )
        removed = keyed_parents.join(
            parent_keys(updated_tables[key.parent], catalog, key),
            key_aliases(key.parent_columns),
            "left_anti",
        )
        saved, count = scratch.save_counted(catalog[key.parent].select(removed))
        return saved if count else None

    def iter_removed_parents(
        keys: Sequence[ForeignKey],
    ) -> Iterator[tuple[ForeignKey, DataFrame]]:
        removed_by_key = (
            (key, find_removed_parents(key.target))
            for key in keys
            if key.parent in updated_tables
        )
        return ((key, df) for key, df in removed_by_key if df is not None)

    cascaded = {}
    if cascading_parents := dict(
        iter_removed_parents(
            [
                key.target
                for child in catalog.values()
                for key in child.foreign_keys
                if key.cascade
            ]
        )
    ):
        affected_tables = {
            name: updated_tables.get(name, tables[name])
            for name in catalog.cascade_targets(table_name)
        }
        cascaded = cascade_delete(
            affected_tables,
            catalog,
            gone={table_name: union_all(cascading_parents.values())},
        )
        updated_tables |= {
            name: filter_surviving_rows(df) for name, df in cascaded.items()
        }

    violations = [
        create_empty_df(
            proposed.sparkSession,
            "kind string, table_name string, column_name string, row_key string",
        )
    ]
    for key in filter(None, (spec.primary_key, *spec.unique_keys)):
        duplicates = duplicate_key_report(proposed, spec, key)
        violations.append(
            duplicates.selectExpr(
                "'repeated_keys' AS kind",
                "table_name",
                "column_name",
                "key_value AS row_key",
            )
        )
    if parents := {
        key: updated_tables.get(key.parent, tables[key.parent])
        for key in spec.foreign_keys
        if key.parent in tables
    }:
        violations.append(
            _find_foreign_key_violations(
                updated_tables[table_name],
                spec,
                catalog,
                parents,
                "orphans",
                must_match=True,
            )
        )
    for child in (child for child in catalog.values() if child.name != table_name):
        if removed_parents := dict(
            iter_removed_parents([key for key in child.foreign_keys if not key.cascade])
        ):
            child_df = updated_tables.get(child.name, tables[child.name])
            violations.append(
                _find_foreign_key_violations(
                    child_df,
                    child,
                    catalog,
                    removed_parents,
                    "blocking_rows",
                    must_match=False,
                )
            )
    return ReplacementPlan(cascaded, union_all(violations))


def _find_foreign_key_violations(
    df: DataFrame,
    spec: TableSpec,
    catalog: Catalog,
    parents: Mapping[ForeignKey, DataFrame],
    violation_type: str,
    must_match: bool,
) -> DataFrame:
    """Report each row once if a non-null foreign key has no match in `parents`, or has one when `must_match` is false."""
    violation_exprs = []
    for index, (key, parent_df) in enumerate(parents.items()):
        join_keys = key_aliases(key.columns)
        match_flag = f"_found_{index}"
        key_values = parent_keys(
            parent_df, catalog, key, f"true AS {match_flag}"
        ).distinct()
        df = lookup(
            select_normalized_keys(df, spec, key.columns, "*"), key_values, join_keys
        ).drop(*join_keys)
        is_not_null = " AND ".join(
            f"{quoted(column)} IS NOT NULL" for column in key.columns
        )
        is_violation = (
            f"{is_not_null} AND {match_flag} IS NULL" if must_match else match_flag
        )
        violation_exprs.append(
            f"if({is_violation}, {literal(','.join(key.columns))}, NULL)"
        )
    return df.selectExpr(
        f"'{violation_type}' AS kind",
        f"{literal(spec.name)} AS table_name",
        f"concat_ws(' ', {', '.join(violation_exprs)}) AS column_name",
        f"{row_key_sql(spec)} AS row_key",
    ).where("column_name != ''")

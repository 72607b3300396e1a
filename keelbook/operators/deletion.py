"""Cascade deletes and count dependent rows by following the declared foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, lit

from keelbook.catalog import Catalog, ForeignKey, TableSpec
from keelbook.functions.sql import literal, quoted, struct_sql
from keelbook.operators.graph import find_descendants
from keelbook.operators.integrity import (
    Tables,
    held_parts,
    key_aliases,
    select_normalized_keys,
    parent_keys,
    serialize_key_sql,
)
from keelbook.operators.relational import lookup, union_all
from keelbook.sources.scratch import materialize

DELETED_BY = "_deleted_by"
DIRECT = "direct"
IS_DELETED = f"size({DELETED_BY}) > 0"


def cascade_delete(
    tables: Tables,
    catalog: Catalog,
    keys_to_delete: Tables | None = None,
    gone: Tables | None = None,
) -> dict[str, DataFrame]:
    """Mark rows whose primary key is in `keys_to_delete`, and cascade from them and the already removed rows in `gone`.

    Every table is returned with a `DELETED_BY` array. It holds `DIRECT` and the table names of deleted parents,
    as applicable, and is empty for surviving rows. One pass from parents to children is enough unless the
    cascading keys form a cycle. In that case, deletes are propagated by path doubling on the key values
    alone, and a second pass marks the rows.
    """
    keys_to_delete, gone = keys_to_delete or {}, gone or {}
    ordered_specs = [
        spec
        for spec in catalog.parents_first(cascades_only=True)
        if spec.name in tables
    ]

    def mark_tables(
        cascaded_keys: Mapping[ForeignKey, DataFrame],
    ) -> tuple[dict[str, DataFrame], Tables]:
        marked = {}
        deleted = {name: catalog[name].select(df) for name, df in gone.items()}
        for spec in ordered_specs:
            df = tables[spec.name].withColumn(DELETED_BY, array().cast("array<string>"))
            if spec.name in keys_to_delete:
                df = _mark_deleted(
                    df,
                    spec,
                    spec.primary_key,
                    select_normalized_keys(
                        keys_to_delete[spec.name], spec, spec.primary_key
                    ),
                    DIRECT,
                )
            for key in (key for key in spec.foreign_keys if key.cascade):
                if key.target in cascaded_keys:
                    df = _mark_deleted(
                        df, spec, key.columns, cascaded_keys[key.target], key.parent
                    )
                elif key.parent in deleted:
                    df = _mark_deleted(
                        df,
                        spec,
                        key.columns,
                        parent_keys(deleted[key.parent], catalog, key),
                        key.parent,
                    )
            marked[spec.name] = df
            already_removed = (
                [spec.select(gone[spec.name])] if spec.name in gone else []
            )
            deleted[spec.name] = union_all(
                [*already_removed, spec.select(df.where(IS_DELETED))]
            )
        return marked, deleted

    marked, deleted = mark_tables({})
    input_catalog = catalog.only(*tables)
    cyclic_tables = [
        name for name in input_catalog if name in input_catalog.cascade_targets(name)
    ]
    if not cyclic_tables:
        return marked
    unresolved_tables = {
        name: tables[name]
        for name in sorted(input_catalog.cascade_targets(*cyclic_tables))
    }
    return mark_tables(_find_cascaded_keys(unresolved_tables, deleted, catalog))[0]


def filter_surviving_rows(marked: DataFrame) -> DataFrame:
    """Return the rows that `cascade_delete` did not mark as deleted."""
    return marked.where(f"NOT {IS_DELETED}").drop(DELETED_BY)


def count_dependents(
    tables: Tables, catalog: Catalog, root: str, root_rows: DataFrame
) -> DataFrame:
    """For each row in `root_rows`, count its direct and transitive dependents per table, counting each row once.

    The result has the root's primary key and a count for `root` and each table that can depend on it.
    """
    reachable = {
        root: root_rows.selectExpr(
            "*", f"{struct_sql(catalog[root].primary_key)} AS _root", "1L AS _rows"
        )
    }
    for spec in catalog.parents_first():
        if (
            spec.name != root
            and spec.name in tables
            and any(key.parent in reachable for key in spec.foreign_keys)
        ):
            reachable[spec.name] = _reach(tables[spec.name], spec, catalog, reachable)

    dependents = union_all(
        df.selectExpr("_root", f"{literal(name)} AS _table", "_rows")
        for name, df in reachable.items()
    )
    counts = [
        expr(f"sum(if(_table = {literal(name)}, _rows, 0))").alias(name)
        for name in reachable
    ]
    return (
        dependents.groupBy("_root")
        .agg(*counts)
        .selectExpr("_root.*", *map(quoted, reachable))
    )


def _reach(
    df: DataFrame, spec: TableSpec, catalog: Catalog, reachable: Tables
) -> DataFrame:
    """Return the rows with a parent in `reachable`, once per `_root` they depend on."""
    outgoing_keys = [key for key in spec.foreign_keys if key.parent in reachable]
    incoming_keys = [
        key
        for other in catalog.values()
        for key in other.foreign_keys
        if key.parent == spec.name
    ]
    key_columns = [key.columns for key in outgoing_keys] + [
        key.parent_columns for key in incoming_keys
    ]
    join_columns = sorted({quoted(name) for columns in key_columns for name in columns})
    if incoming_keys:
        df = df.selectExpr(*join_columns, "1L AS _rows")
    else:
        # No foreign key references this table, so rows with the same parents can be pre-aggregated into a count.
        df = df.groupBy(*join_columns).agg(count("*").alias("_rows"))

    matches = []
    for key in outgoing_keys:
        join_keys = key_aliases(key.columns)
        parents = parent_keys(reachable[key.parent], catalog, key, "_root")
        matches.append(
            lookup(
                select_normalized_keys(df, spec, key.columns, "*"),
                parents,
                join_keys,
                "inner",
            ).drop(*join_keys)
        )
    dependents = union_all(matches).distinct() if len(matches) > 1 else matches[0]
    return materialize(dependents) if incoming_keys else dependents


def _find_cascaded_keys(
    tables: Tables, deleted: Tables, catalog: Catalog
) -> dict[ForeignKey, DataFrame]:
    """For each cascading key target in `tables`, find the `parent_keys` removed with the `deleted` rows, at any depth.

    The key values are graph nodes. Each row adds edges from its referenced key values to its foreign key values.
    """
    keys = [(name, key) for name in tables for key in catalog[name].foreign_keys]
    keys = [(name, key) for name, key in keys if key.cascade and key.parent in tables]
    targets = list(dict.fromkeys(key.target for _, key in keys))

    def node_sql(key: ForeignKey, parts: Sequence[str]) -> str:
        return f"concat('{targets.index(key.target)} ', {serialize_key_sql(parts)})"

    def select_key_nodes(
        df: DataFrame, target: ForeignKey, *extra_columns: str
    ) -> DataFrame:
        node = node_sql(target, catalog[target.parent].key_sql(target.parent_columns))
        return parent_keys(df, catalog, target, f"{node} AS node", *extra_columns)

    edges = []
    for edge_type, (name, key) in enumerate(keys):
        edge_columns = (
            f"{node_sql(key, held_parts(catalog[name], key, catalog))} AS parent",
            f"{edge_type} AS lane",
        )
        table_edges = (
            select_key_nodes(tables[name], target, *edge_columns)
            for target in targets
            if target.parent == name
        )
        edges += [df.select("node", "parent", "lane") for df in table_edges]
    seeds = {
        target: select_key_nodes(deleted[target.parent], target) for target in targets
    }
    deleted_nodes = find_descendants(
        union_all(edges), union_all(df.select("node") for df in seeds.values())
    )
    key_values = {
        target: select_key_nodes(tables[target.parent], target).union(seeds[target])
        for target in targets
    }
    return {
        target: df.join(deleted_nodes, "node", "left_semi").drop("node")
        for target, df in key_values.items()
    }


def _mark_deleted(
    df: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    deleted_keys: DataFrame,
    cause: str,
) -> DataFrame:
    join_keys = key_aliases(columns)
    flagged_keys = deleted_keys.distinct().withColumn("_hit", lit(True))
    causes = expr(
        f"if(_hit, array_append({DELETED_BY}, {literal(cause)}), {DELETED_BY})"
    )
    return (
        lookup(select_normalized_keys(df, spec, columns, "*"), flagged_keys, join_keys)
        .withColumn(DELETED_BY, causes)
        .drop(*join_keys, "_hit")
    )

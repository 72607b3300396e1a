"""Extracts a database subset by traversing the declared foreign keys from a set of seed rows."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keelbook.catalog import Catalog, TableSpec
from keelbook.functions.sql import struct_sql
from keelbook.operators.integrity import key_aliases, select_normalized_keys
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import ScratchFolder

INCLUSION_REASON = "_included_as"


class ForeignKeyEndpoint(NamedTuple):
    """One side of a foreign key: a table, its key columns and a SQL row filter."""

    spec: TableSpec
    columns: Sequence[str]
    condition: str = "true"


class TraversalStep(NamedTuple):
    """A directed foreign key edge: including an `origin` row also includes the `goal` rows with the same key."""

    origin: ForeignKeyEndpoint
    goal: ForeignKeyEndpoint


def find_related_rows(
    read_table: Callable[[TableSpec], DataFrame],
    catalog: Catalog,
    seed_spec: TableSpec,
    condition: str,
    scratch: ScratchFolder,
) -> dict[str, DataFrame]:
    """Return the subset of each visited table, with `INCLUSION_REASON` set to the first reason that applies.

    Rows of `seed_spec` that match the SQL condition are `chosen`. Rows that reference them, directly or
    transitively, are `dependent`. Any other rows referenced by an included row are `required`, and only
    their parents are traversed. Cyclic foreign keys are followed until no new rows are added.
    """
    included = {
        seed_spec.name: scratch.save(
            read_table(seed_spec)
            .where(condition)
            .withColumn(INCLUSION_REASON, lit("chosen"))
        )
    }

    def traverse(
        steps: list[TraversalStep], table_order: list[TableSpec], reason: str
    ) -> None:
        pending = {
            step.goal.spec.name for step in steps if step.origin.spec.name in included
        }
        while pending:
            spec = next(spec for spec in table_order if spec.name in pending)
            pending.remove(spec.name)
            incoming_steps = [
                step
                for step in steps
                if step.goal.spec is spec and step.origin.spec.name in included
            ]
            frontier = _expand_frontier(
                read_table(spec), spec, incoming_steps, included
            )
            new_rows = scratch.save(frontier.withColumn(INCLUSION_REASON, lit(reason)))
            if spec.name not in included or not new_rows.isEmpty():
                included[spec.name] = (
                    included[spec.name].union(new_rows)
                    if spec.name in included
                    else new_rows
                )
                pending |= {
                    step.goal.spec.name for step in steps if step.origin.spec is spec
                }

    downward_steps = list(_downward_steps(catalog))
    traverse(downward_steps, catalog.parents_first(), "dependent")
    traverse(
        [TraversalStep(step.goal, step.origin) for step in downward_steps],
        catalog.parents_first()[::-1],
        "required",
    )
    return included


def _downward_steps(catalog: Catalog) -> Iterator[TraversalStep]:
    for spec in catalog.values():
        for key in (key for key in spec.foreign_keys if key.parent in catalog):
            parent = ForeignKeyEndpoint(
                catalog[key.parent], key.parent_columns, key.parent_filter or "true"
            )
            yield TraversalStep(parent, ForeignKeyEndpoint(spec, key.columns))


def _expand_frontier(
    df: DataFrame,
    spec: TableSpec,
    steps: list[TraversalStep],
    included: dict[str, DataFrame],
) -> DataFrame:
    df = df.withColumn("_reached", lit(False))
    for source, target in steps:
        join_keys = key_aliases(target.columns)
        source_keys = select_normalized_keys(
            included[source.spec.name].where(source.condition),
            source.spec,
            source.columns,
            "true AS _named",
        )
        joined = lookup(
            select_normalized_keys(df, spec, target.columns, "*"),
            source_keys.distinct(),
            join_keys,
        )
        df = spec.select(
            joined, f"_reached OR _named AND ({target.condition}) AS _reached"
        )
    frontier = df.where("_reached")
    if spec.name in included:
        row_key = f"{struct_sql(spec.primary_key or spec.column_names)} AS _row_key"
        frontier = spec.select(frontier, row_key).join(
            included[spec.name].selectExpr(row_key), "_row_key", "left_anti"
        )
    return spec.select(frontier)

"""Metadata classes for columns, foreign keys, tables and catalogs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from graphlib import CycleError, TopologicalSorter
from itertools import pairwise

from pyspark.sql import DataFrame

from keelbook.errors import DeclarationError, UnknownTableError
from keelbook.functions.sql import literal, quoted
from keelbook.functions.text import normalize_text_sql

RUN_TIME = "<run time>"


@dataclass(frozen=True)
class ColumnSpec:
    """A stored column. `type` is a Spark SQL type; `default` is a value given as a string, or `RUN_TIME`."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None

    @property
    def is_integer(self) -> bool:
        return self.type in ("tinyint", "smallint", "int", "bigint")

    def comparable_sql(self, value: str | None = None) -> str:
        """Return SQL that normalizes this column, or a `value` of the same type, for key comparison."""
        value = value or quoted(self.name)
        return normalize_text_sql(value) if self.type == "string" else value


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing `parent`. `parent_filter` is a SQL predicate selecting the eligible parent rows."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    parent_filter: str | None = None
    cascade: bool = False

    @property
    def target(self) -> ForeignKey:
        """The referenced side of the key. Equal for all keys with the same parent table, columns and filter."""
        return ForeignKey((), self.parent, self.parent_columns, self.parent_filter)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, keys and constraints.

    `merge_key` overrides the primary key for matching rows. `identity` is a generated id column that
    merges never update. `links` are unenforced foreign keys, so orphans are allowed. `computed` maps
    derived columns to SQL expressions. Tables with `stored=False` exist only in snapshot files.
    If a table name occurs in multiple schemas, the catalog qualifies `name` as `<schema>.<name>`.
    """

    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    merge_key: tuple[str, ...] = ()
    identity: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    links: tuple[ForeignKey, ...] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    stored: bool = True

    def __post_init__(self) -> None:
        fk_columns = [key.columns for key in (*self.foreign_keys, *self.links)]
        identity_columns = [self.identity] if self.identity else []
        for key in (
            self.primary_key,
            self.merge_key,
            identity_columns,
            *self.unique_keys,
            *fk_columns,
        ):
            for name in key:
                self.column(name)

    @property
    def own_name(self) -> str:
        """The unqualified table name."""
        return self.name.removeprefix(f"{self.schema}.")

    @property
    def full_name(self) -> str:
        return f"{self.schema}.{self.own_name}"

    def label_sql(self) -> list[str]:
        """Return select expressions for a report's literal `schema_name` and `table_name` columns."""
        return [
            f"{literal(self.schema)} AS schema_name",
            f"{literal(self.own_name)} AS table_name",
        ]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        """The stored columns as a Spark DDL schema string."""
        return ", ".join(
            f"{quoted(column.name)} {column.type}" for column in self.columns
        )

    @property
    def match_key(self) -> tuple[str, ...]:
        """The join key for merges: the merge key if set, otherwise the primary key."""
        if not (self.merge_key or self.primary_key):
            raise DeclarationError(
                f"{self.name} has neither a primary key nor a merge key"
            )
        return self.merge_key or self.primary_key

    def column(self, name: str) -> ColumnSpec:
        for column in self.columns:
            if column.name == name:
                return column
        raise DeclarationError(f"{self.name} has no column {name}")

    def key_sql(self, column_names: Iterable[str]) -> list[str]:
        """Return key comparison expressions for the columns. Strings are normalized; other types are unchanged."""
        return [self.column(name).comparable_sql() for name in column_names]

    def select(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the stored columns in declared order, followed by the SQL expressions in `extra_exprs`."""
        return df.selectExpr(*map(quoted, self.column_names), *extra_exprs)

    def derive(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the stored columns, then the computed columns, then `extra_exprs`."""
        computed_exprs = (
            f"{expr} AS {quoted(name)}" for name, expr in self.computed.items()
        )
        return self.select(df, *computed_exprs, *extra_exprs)


class Catalog(Mapping[str, TableSpec]):
    """A database's table specs, with case-insensitive lookup by `<schema>.<name>` or an unambiguous table name."""

    def __init__(self, tables: Iterable[TableSpec]) -> None:
        tables = list(tables)
        self._tables = {table.full_name.lower(): table for table in tables}
        if len(self._tables) < len(tables):
            raise DeclarationError("two tables have the same schema and name")
        name_counts = Counter(table.own_name.lower() for table in tables)
        self._full_names = {
            table.own_name.lower(): name for name, table in self._tables.items()
        }
        for name, table in self._tables.items():
            if name_counts[table.own_name.lower()] > 1:
                self._full_names.pop(table.own_name.lower(), None)
                self._tables[name] = replace(table, name=table.full_name)
        for name, table in self._tables.items():
            keys, links = (
                self._with_parent_names(keys, table.schema)
                for keys in (table.foreign_keys, table.links)
            )
            self._tables[name] = replace(table, foreign_keys=keys, links=links)

    def _with_parent_names(
        self, keys: Iterable[ForeignKey], schema: str
    ) -> tuple[ForeignKey, ...]:
        """Resolve each key's parent to its catalog name. Unqualified names resolve in the child's schema first."""

        def resolve_parent(parent: str) -> str:
            return next(
                (
                    self[name].name
                    for name in (f"{schema}.{parent}", parent)
                    if name in self
                ),
                parent,
            )

        return tuple(replace(key, parent=resolve_parent(key.parent)) for key in keys)

    def __getitem__(self, name: str) -> TableSpec:
        full_name = self._full_names.get(name.lower(), name.lower())
        if full_name not in self._tables:
            raise UnknownTableError(
                f"there is no table {name}, or one in several schemas"
            )
        return self._tables[full_name]

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in self._tables.values())

    def __len__(self) -> int:
        return len(self._tables)

    def __repr__(self) -> str:
        return f"Catalog({list(self.values())})"

    def only(self, *table_names: str) -> Catalog:
        """Return a catalog of the named tables, in the given order."""
        return Catalog(self[name] for name in table_names)

    def stored(self, exclude_schemas: Iterable[str] = ()) -> Catalog:
        """Return a catalog of the stored tables, omitting those in `exclude_schemas`."""
        excluded = {schema.lower() for schema in exclude_schemas}
        return Catalog(
            spec
            for spec in self.values()
            if spec.stored and spec.schema.lower() not in excluded
        )

    def parents_first(self, cascades_only: bool = False) -> list[TableSpec]:
        """Sort the tables topologically by foreign key, with parents before their children.

        Cycles are broken by dropping a dependency, preferring a nullable foreign key.
        """
        graph: dict[str, dict[str, bool]] = {name: {} for name in self}
        for spec in self.values():
            for key in spec.foreign_keys:
                if (
                    key.parent in self
                    and key.parent != spec.name
                    and (key.cascade or not cascades_only)
                ):
                    is_required = all(
                        spec.column(name).required for name in key.columns
                    )
                    graph[spec.name][key.parent] = is_required or graph[spec.name].get(
                        key.parent, False
                    )
        while True:
            try:
                return [self[name] for name in TopologicalSorter(graph).static_order()]
            except CycleError as cycle_error:
                parent, child = min(
                    pairwise(cycle_error.args[1]),
                    key=lambda edge: graph[edge[1]][edge[0]],
                )
                del graph[child][parent]

    def cascade_targets(self, *table_names: str) -> set[str]:
        """Return the tables that deletes from the named tables can cascade to, directly or transitively."""
        targets, parents = set(), set(table_names)
        while parents:
            parents = {
                spec.name
                for spec in self.values()
                if spec.name not in targets
                and any(
                    key.cascade and key.parent in parents for key in spec.foreign_keys
                )
            }
            targets |= parents
        return targets

    def to_json(self) -> str:
        """Serialize the table specs to human-editable JSON."""
        return json.dumps([asdict(spec) for spec in self.values()], indent=2)

    @classmethod
    def from_json(cls, json_text: str) -> Catalog:
        """Parse a catalog from JSON in the `to_json` format. Fields with defaults may be omitted."""
        return cls(map(_table_from_dict, json.loads(json_text)))


def _table_from_dict(fields: dict) -> TableSpec:
    nested_types = {
        "columns": ColumnSpec,
        "foreign_keys": ForeignKey,
        "links": ForeignKey,
    }
    fields = _lists_to_tuples(fields)
    for name, item_type in nested_types.items():
        fields[name] = tuple(item_type(**item) for item in fields.get(name, ()))
    return TableSpec(**fields)


def _lists_to_tuples(value):
    if isinstance(value, dict):
        return {name: _lists_to_tuples(item) for name, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value

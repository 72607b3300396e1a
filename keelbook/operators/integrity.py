"""Referential integrity and uniqueness checks over whole tables. Violations are returned as rows."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from keelbook.catalog import Catalog, ForeignKey, TableSpec
from keelbook.errors import IntegrityError
from keelbook.functions.sql import literal, quoted, row_digest_sql
from keelbook.operators.relational import union_all
from keelbook.sources.constants import create_empty_df
from keelbook.sources.scratch import materialize

Tables = Mapping[str, DataFrame]

MAX_ERROR_EXAMPLES = 3

# Each integer maps to one bit of a 64-bit word, so one shuffled row represents up to 64 key values.
_BITMAP_WORD_SQL = "shiftright(_number, 6)"
_BITMAP_MASK_SQL = "shiftleft(1L, int(_number & 63))"


class ForeignKeyCheck:
    """Find foreign key values with no matching parent. If `links` is set, check unenforced links instead.

    Parent rows come from `tables` unless `parents` is given. Each table is scanned once for all its child and
    parent keys, and a single shuffle compares them all. A key's trailing integer column is encoded in an exact
    bitmap, identified by the remaining key columns. Only tables with orphans are read again.
    """

    def __init__(
        self,
        tables: Tables,
        catalog: Catalog,
        links: bool = False,
        parents: Tables | None = None,
    ) -> None:
        self._tables, self._catalog = tables, catalog
        self._keys = dict(enumerate(_checkable_keys(tables, catalog, links)))
        bitmap_words = self._words(parents)
        observation = Observation()
        # Table row counts are collected in the same pass, under negative key numbers.
        metric = expr(
            "collect_set(struct(_key_no, if(_key_no < 0, _rows, 0))) AS found"
        )
        self._missing = materialize(
            bitmap_words.where("_missing != 0 OR _key_no < 0").observe(
                observation, metric
            )
        )
        counts = dict(observation.get["found"])
        self._broken = counts.keys() & self._keys.keys()
        self.row_counts = {
            name: counts.get(~table_no, 0) for table_no, name in enumerate(tables)
        }

    def missing_parents(self) -> DataFrame:
        """Return one row per foreign key and missing parent value, with the number of child rows referencing it."""
        reports = [
            self._no_rows("missing_key string, child_rows bigint, first_child string")
        ]
        for spec, keys, orphans in self._orphans():
            detail_exprs = {
                number: f"concat_ws('|', {_cast_to_strings_sql(held_parts(spec, key, self._catalog))}) AS missing_key"
                for number, key in keys.items()
            }
            violations = orphans.selectExpr(
                _details_sql(spec, keys, detail_exprs),
                f"{quoted(spec.columns[0].name)} AS child",
            )
            counts = violations.groupBy("details").agg(
                count("*"), F.min("child").cast("string")
            )
            reports.append(
                counts.toDF("key", "child_rows", "first_child").select(
                    "key.*", "child_rows", "first_child"
                )
            )
        return union_all(reports)

    def orphan_rows(self) -> DataFrame:
        """Return one record per orphaned row and violated key."""
        reports = [self._no_rows("row_key string, link_value string")]
        for spec, keys, orphans in self._orphans():
            detail_exprs = {
                number: f"{row_key_sql(spec)} AS row_key, {display_key_sql(key.columns)} AS link_value"
                for number, key in keys.items()
            }
            reports.append(
                orphans.selectExpr(_details_sql(spec, keys, detail_exprs)).select(
                    "details.*"
                )
            )
        return union_all(reports)

    def broken_keys(self) -> list[tuple[TableSpec, ForeignKey]]:
        """Return a (table spec, foreign key) pair for each key that has orphans."""
        return [self._keys[number] for number in sorted(self._broken)]

    def _words(self, parents: Tables | None) -> DataFrame:
        """Compute the bits set in the child but not in the parent, per `_key_no`, `_bitmap` and `_word`."""
        child_entries = {
            name: [f"{~table_no}, '', 0L, true"]
            for table_no, name in enumerate(self._tables)
        }
        parent_entries = {} if parents else child_entries
        for number, (spec, key) in self._keys.items():
            child_entries[spec.name].append(self._cell_sql(number, is_offer=False))
            parent_entries.setdefault(key.parent, []).append(
                self._cell_sql(number, is_offer=True)
            )
        scans = [
            self._tables[name].selectExpr(_stack_sql(entries))
            for name, entries in child_entries.items()
        ]
        if parents:
            scans += [
                parents[name].selectExpr(_stack_sql(entries))
                for name, entries in parent_entries.items()
            ]
        entries = union_all(scans).where("_bitmap IS NOT NULL AND _number IS NOT NULL")
        missing_bits = expr(
            f"bit_or(if(_is_offer, 0, {_BITMAP_MASK_SQL})) & ~bit_or(if(_is_offer, {_BITMAP_MASK_SQL}, 0)) AS _missing"
        )
        grouped_by_word = entries.groupBy(
            "_key_no", "_bitmap", expr(f"{_BITMAP_WORD_SQL} AS _word")
        )
        return grouped_by_word.agg(missing_bits, count("*").alias("_rows"))

    def _cell_sql(self, number: int, is_offer: bool) -> str:
        """Build the `_stack_sql` entry for a key: the parent's value if `is_offer` is set, otherwise the child's."""
        spec, key = self._keys[number]
        parent = self._catalog[key.parent]
        parts = (
            parent.key_sql(key.parent_columns)
            if is_offer
            else held_parts(spec, key, self._catalog)
        )
        value = "0L"
        if (
            spec.column(key.columns[-1]).is_integer
            and parent.column(key.parent_columns[-1]).is_integer
        ):
            parts = parts[:-1]
            value = f"bigint({quoted((key.parent_columns if is_offer else key.columns)[-1])})"
        if is_offer and key.parent_filter:
            value = f"if({key.parent_filter}, {value}, NULL)"
        return f"{number}, {serialize_key_sql(parts)}, {value}, {is_offer}"

    def _orphans(self) -> Iterator[tuple[TableSpec, dict[int, ForeignKey], DataFrame]]:
        """Yield each affected table's spec, violated keys by number, and orphans (once per violated `_key_no`)."""
        missing = self._missing.selectExpr(
            "_key_no AS _no", "_bitmap AS _map", "_word", "_missing"
        )
        is_missing = expr(
            f"_key_no = _no AND _bitmap = _map AND {_BITMAP_WORD_SQL} = _word AND {_BITMAP_MASK_SQL} & _missing != 0"
        )
        for name, rows in self._tables.items():
            keys = {
                n: key
                for n, (spec, key) in self._keys.items()
                if n in self._broken and spec.name == name
            }
            if keys:
                child_rows = rows.selectExpr(
                    "*",
                    _stack_sql(
                        [self._cell_sql(number, is_offer=False) for number in keys]
                    ),
                )
                yield self._catalog[name], keys, child_rows.join(
                    missing, is_missing, "left_semi"
                )

    def _no_rows(self, ddl: str) -> DataFrame:
        return create_empty_df(
            self._missing.sparkSession, f"table_name string, column_name string, {ddl}"
        )


def missing_parents(tables: Tables, catalog: Catalog) -> DataFrame:
    """Run a `ForeignKeyCheck` and return the missing parent values."""
    return ForeignKeyCheck(tables, catalog).missing_parents()


def orphan_rows(
    tables: Tables, catalog: Catalog, links: bool = False, parents: Tables | None = None
) -> DataFrame:
    """Run a `ForeignKeyCheck` and return the orphaned rows."""
    return ForeignKeyCheck(tables, catalog, links, parents).orphan_rows()


def repeated_keys(rows: DataFrame, spec: TableSpec, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of `key`, with their count in `copies`. Nulls are treated as equal."""
    key_values = rows.selectExpr(*spec.key_sql(key)).toDF(*key)
    return (
        key_values.groupBy(*map(quoted, key))
        .agg(count("*").alias("copies"))
        .where("copies > 1")
    )


def duplicate_key_report(
    rows: DataFrame, spec: TableSpec, key: Sequence[str]
) -> DataFrame:
    """Return `repeated_keys` in a generic schema: `table_name`, `column_name`, `key_value` and `copies`."""
    labels = (
        f"{literal(spec.name)} AS table_name",
        f"{literal(','.join(key))} AS column_name",
    )
    return repeated_keys(rows, spec, key).selectExpr(
        *labels, f"{display_key_sql(key)} AS key_value", "copies"
    )


def fingerprint(rows: DataFrame) -> DataFrame:
    """Compute the row count and a sum of 64-bit row hashes, to compare tables without shuffling them."""
    return rows.selectExpr(
        "count(*) AS row_count",
        f"{row_digest_sql(map(quoted, rows.columns))} AS checksum",
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `IntegrityError` with a few example rows if there are any violations."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def key_aliases(columns: Sequence[str]) -> list[str]:
    """Return positional aliases for key columns, so child and parent tables can be joined on the same names."""
    return [f"_key_{index}" for index in range(len(columns))]


def select_normalized_keys(
    rows: DataFrame, spec: TableSpec, columns: Sequence[str], *extra: str
) -> DataFrame:
    """Select the normalized `columns` under their `key_aliases`, followed by the `extra` SQL expressions."""
    key_exprs = (
        f"{value} AS {name}"
        for value, name in zip(spec.key_sql(columns), key_aliases(columns))
    )
    return rows.selectExpr(*key_exprs, *extra)


def parent_keys(
    parents: DataFrame, catalog: Catalog, key: ForeignKey, *extra: str
) -> DataFrame:
    """Return the values that `key` may reference in the given rows of its parent table."""
    return select_normalized_keys(
        parents.where(key.parent_filter or "true"),
        catalog[key.parent],
        key.parent_columns,
        *extra,
    )


def held_parts(spec: TableSpec, key: ForeignKey, catalog: Catalog) -> list[str]:
    """Build SQL for each child key column so that its string form matches the parent's normalized key."""
    parent_types = (
        catalog[key.parent].column(name).type for name in key.parent_columns
    )
    return [
        (
            part
            if spec.column(name).type == parent_type
            else _lossless_cast_text_sql(part, parent_type)
        )
        for name, part, parent_type in zip(
            key.columns, spec.key_sql(key.columns), parent_types
        )
    ]


def serialize_key_sql(parts: Sequence[str]) -> str:
    """Build SQL that serializes a key to a collision-free string, or null if any part is null."""
    if len(parts) < 2:
        return _cast_to_strings_sql(parts) or "''"
    all_not_null = " AND ".join(f"{part} IS NOT NULL" for part in parts)
    return f"if({all_not_null}, to_json(array({_cast_to_strings_sql(parts)})), NULL)"


def display_key_sql(columns: Iterable[str]) -> str:
    """Build SQL that formats `columns` as a pipe-delimited key for reports."""
    return f"concat_ws('|', {_cast_to_strings_sql(map(quoted, columns))})"


def row_key_sql(spec: TableSpec) -> str:
    """Build SQL that identifies a row in reports. After a merge on another key, the primary key may not be unique."""
    return display_key_sql(
        dict.fromkeys((*spec.primary_key, *spec.merge_key)) or spec.column_names
    )


def _checkable_keys(
    tables: Tables, catalog: Catalog, links: bool
) -> Iterator[tuple[TableSpec, ForeignKey]]:
    for spec in (catalog[name] for name in tables):
        yield from (
            (spec, key)
            for key in (spec.links if links else spec.foreign_keys)
            if key.parent in tables
        )


def _stack_sql(rows: Sequence[str]) -> str:
    return f"stack({len(rows)}, {', '.join(rows)}) AS (_key_no, _bitmap, _number, _is_offer)"


def _lossless_cast_text_sql(value: str, data_type: str) -> str:
    """Build SQL that converts `value` to a string, casting it to `data_type` first if that is lossless."""
    converted = f"try_cast({value} AS {data_type})"
    return f"if({converted} = {value}, string({converted}), string({value}))"


def _details_sql(
    spec: TableSpec, keys: Mapping[int, ForeignKey], detail_exprs: Mapping[int, str]
) -> str:
    """Build the `details` struct for a row's `_key_no`: the table name, key column names and its `detail_exprs`."""
    cases = (
        f"WHEN {number} THEN struct({literal(spec.name)} AS table_name, "
        f"{literal(','.join(key.columns))} AS column_name, {detail_exprs[number]})"
        for number, key in keys.items()
    )
    return f"CASE _key_no {' '.join(cases)} END AS details"


def _cast_to_strings_sql(values: Iterable[str]) -> str:
    return ", ".join(f"string({value})" for value in values)

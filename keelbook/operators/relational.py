"""Helpers for common join, union and aggregation patterns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelbook.functions.sql import quoted, struct_sql

MAX_PUSHED_VALUES = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `rows`, which may have skewed keys, to `table`. Null keys never match.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate on the
    same key does not qualify and sends all rows for that key to one task. A null-safe comparison hashes
    differently from any grouping, so the join always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    lookup_rows = table.where(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    ).withColumnsRenamed(aliases)
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(lookup_rows, expr(condition), how).drop(*aliases.values())


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `rows`, so neither side is broadcast and both can spill to disk.

    Spark estimates a side's size from its compressed source files and ignores that generators multiply
    rows. It could otherwise build a multi-gigabyte hash table from a side estimated at a few megabytes.
    """
    return rows.hint("merge")


def filter_by_values(
    rows: DataFrame, column: str, allowed_values: DataFrame
) -> DataFrame:
    """Return the rows whose `column` value appears in the single-column DataFrame `allowed_values`.

    Small value sets are pushed down so Parquet can skip row groups and pages. Larger sets use a semi join.
    """
    distinct_values = allowed_values.toDF(column).dropna().distinct()
    collected_values = [
        value for (value,) in distinct_values.take(MAX_PUSHED_VALUES + 1)
    ]
    if len(collected_values) > MAX_PUSHED_VALUES:
        return rows.join(distinct_values, column, "left_semi").select(
            *map(quoted, rows.columns)
        )
    return rows.where(col(quoted(column)).isin(collected_values))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on the SQL expressions `keys`, keeping the row that sorts last by `order_by`.

    Partial aggregation reduces each task's rows before the shuffle. Keys that are plain columns are
    selected from the grouping itself, so a downstream join on them needs no further shuffle.
    """
    key_columns = [
        name for name in rows.columns if name in keys or quoted(name) in keys
    ]
    value_struct = struct_sql(name for name in rows.columns if name not in key_columns)
    last_rows = rows.groupBy(*map(expr, keys)).agg(
        expr(f"max_by({value_struct}, {struct_sql(order_by)}) AS _last")
    )
    return last_rows.selectExpr(
        *(
            quoted(name) if name in key_columns else f"_last.{quoted(name)}"
            for name in rows.columns
        )
    )


def override_union(
    defaults: DataFrame, overrides: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Union all overrides with the defaults of groups that have no override; `origin` records each row's source."""
    fallback_rows = lookup(defaults, overrides.select(*by).distinct(), by, "left_anti")
    return fallback_rows.selectExpr("'default' AS origin", "*").unionByName(
        overrides.selectExpr("'override' AS origin", "*")
    )

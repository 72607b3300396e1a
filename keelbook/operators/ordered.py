"""Order-dependent operators that never sort a whole table or a skewed group in a single task.

All sorts are ascending with nulls first. The input is read more than once, so it must be
deterministic, and should be materialized if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import DataType, DecimalType

from keelbook.functions.sql import constant_sql, literal, quoted, struct_sql
from keelbook.operators.relational import lookup
from keelbook.operators.slicing import SLICE, plan_skewed_group_slices
from keelbook.sources.scratch import materialize

MIN_TEXTS_PER_SLICE = 100_000
MAX_DECIMAL_DIGITS = 38


class MergeableAggregate(NamedTuple):
    """An aggregate whose per-slice partial results can be merged: `F.sum`, `F.min` or `F.max` of a value."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str

    def combine(self, earlier: Column, later: Column, data_type: DataType) -> Column:
        """Merge the partial aggregates of two row ranges."""
        if self.aggregate is not F.sum:
            return {F.min: least, F.max: greatest}[self.aggregate](earlier, later)
        if isinstance(data_type, DecimalType):
            # Cap the precision, or Spark would round off the last digit when adding two maximum-precision decimals.
            operand_type = DecimalType(
                min(data_type.precision, MAX_DECIMAL_DIGITS - 1), data_type.scale
            )
            earlier = earlier.cast(operand_type)
            later = later.cast(operand_type)
        return coalesce(earlier + later, earlier, later).cast(data_type)


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, MergeableAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add `totals` as cumulative aggregates from the first row of each group up to the current row.

    Each slice of a skewed group is windowed separately, then merged with the prefix aggregate of the preceding
    slices. There are at most 2 * `MAX_SLICES` prefix rows, so they are safe to broadcast.
    """
    slice_plan = plan_skewed_group_slices(rows, by, order_by)
    partition_columns = [*by, SLICE] if slice_plan else list(by)
    sliced = slice_plan.assign(rows) if slice_plan else rows
    cumulative_window = _cumulative_window(partition_columns, order_by, include_current)
    local_totals = sliced.withColumns(
        {
            name: total.aggregate(total.value).over(cumulative_window)
            for name, total in totals.items()
        }
    )
    if not slice_plan:
        return local_totals

    prefix_window = _cumulative_window(by, [SLICE], include_current=False)
    prefix_exprs = [
        total.aggregate(name).over(prefix_window).alias(name)
        for name, total in totals.items()
    ]
    prefix_totals = (
        sliced.where(slice_plan.crowded)
        .groupBy(*partition_columns)
        .agg(*_aggregate_columns(totals))
        .select(
            struct(*partition_columns).alias("_part"),
            struct(*prefix_exprs).alias("_carry"),
        )
    )
    combined = {
        name: total.combine(
            col("_carry")[name], col(name), local_totals.schema[name].dataType
        )
        for name, total in totals.items()
    }
    joined = local_totals.join(
        broadcast(prefix_totals), struct(*partition_columns) == col("_part"), "left"
    )
    return joined.withColumns(combined).drop(SLICE, "_part", "_carry")


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from `start` by adding each slice's offset to its local row numbers."""
    slice_plan = plan_skewed_group_slices(rows, [], order_by)
    sliced = slice_plan.assign(rows) if slice_plan else rows.withColumn(SLICE, lit(0))
    slice_sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=start - 1,
    )
    offset = expr(f"{constant_sql(list(offsets), 'array<bigint>')}[{SLICE}]")
    local_row_number = row_number().over(Window.partitionBy(SLICE).orderBy(*order_by))
    return sliced.withColumn(name, offset + local_row_number).drop(SLICE)


def dense_rank_within(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add each row's dense rank within its group; ties share a rank.

    Only a group's distinct values are sorted, so this suits low-cardinality sort keys such as dates.
    For high-cardinality keys, apply `with_running_totals` to the distinct values.
    """
    distinct_values = rows.select(*by, *order_by).distinct()
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    join_key = struct(*by, *order_by).alias("_place")
    return lookup(
        rows.select("*", join_key),
        distinct_values.select(join_key, rank.alias(name)),
        ["_place"],
    ).drop("_place")


def ordered_concat(
    rows: DataFrame,
    by: Sequence[str],
    text: str,
    order_by: Sequence[str],
    separator: str = "",
    totals: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Concatenate the non-null values of the column `text` per group, in order; null if there are none.

    A skewed group is sorted and concatenated per slice, and only the partial results are merged in one task.
    The result is a single value, so Spark's 2 GB limit applies.
    """
    totals = totals or {}
    slice_plan = plan_skewed_group_slices(rows, by, order_by, MIN_TEXTS_PER_SLICE)
    if slice_plan:
        rows = concat_small_groups(
            slice_plan.assign(rows), [*by, SLICE], text, order_by, separator, totals
        )
        order_by, totals = [SLICE], {
            name: MergeableAggregate(total.aggregate, name)
            for name, total in totals.items()
        }
    return concat_small_groups(rows, by, text, order_by, separator, totals)


def concat_in_parts(
    rows: DataFrame,
    by: Sequence[str],
    text: str,
    order_by: Sequence[str],
    rows_per_part: int,
) -> DataFrame:
    """Concatenate each group's text in consecutive chunks, with `part_no` from 1, so no task holds a whole group."""
    numbered = with_running_totals(
        materialize(rows), by, order_by, {"_count": MergeableAggregate(F.sum, lit(1))}
    )
    chunked = numbered.withColumn(
        "part_no", expr(f"(_count - 1) DIV {rows_per_part} + 1")
    )
    return concat_small_groups(chunked, [*by, "part_no"], text, ["_count"])


def concat_small_groups(
    rows: DataFrame,
    by: Sequence[str],
    text: str,
    order_by: Sequence[str],
    separator: str = "",
    totals: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Compute `ordered_concat` in a single aggregation, for groups whose size is known to be bounded."""
    item_sql = f"struct({struct_sql(order_by)} AS place, {quoted(text)} AS text)"
    items_sql = f"collect_list(if({quoted(text)} IS NULL, NULL, {item_sql}))"
    concat_sql = f"if(size({items_sql}) = 0, NULL, concat_ws({literal(separator)}, sort_array({items_sql}).text))"
    return rows.groupBy(*by).agg(
        expr(concat_sql).alias(text), *_aggregate_columns(totals or {})
    )


def _aggregate_columns(totals: Mapping[str, MergeableAggregate]) -> list[Column]:
    return [total.aggregate(total.value).alias(name) for name, total in totals.items()]


def _cumulative_window(
    by: Sequence[str], order_by: Sequence[str], include_current: bool
) -> WindowSpec:
    frame_end = Window.currentRow if include_current else -1
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )

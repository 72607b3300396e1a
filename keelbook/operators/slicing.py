"""Splits skewed groups into contiguous range slices so that order-dependent operations can run in parallel.

Slice boundaries are computed from a small sample and embedded in the query plan as literals. Slice
assignment is therefore deterministic per row, which keeps task retries consistent. Correctness does not
depend on the boundaries; sampling only balances the slice sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelbook.functions.sql import pushdown_barrier_sql, literal, quoted

SLICE = "_slice"

ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20

_MICROSECOND_FORMAT_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


@dataclass(frozen=True)
class SlicePlan:
    """SQL expressions for assigning rows to slices.

    `crowded` tests whether a row's group is skewed, `place` is the row's sort key, and `cuts` is the
    sorted array of slice boundaries.
    """

    crowded: str
    place: str
    cuts: str
    cut_count: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which increases with the sort key in skewed groups and is 0 otherwise.

        The value is the number of boundaries at or before the row's sort key, computed by an unrolled
        binary search with one column per step.
        """
        search_exprs = [f"if({self.crowded}, {self.place}, NULL) AS _place"]
        offset_sql = "0"
        for stride in (
            1 << bit for bit in reversed(range(self.cut_count.bit_length()))
        ):
            boundary_check_sql = (
                f"_place >= get({self.cuts}, {offset_sql} + {stride - 1})"
            )
            search_exprs.append(
                f"{offset_sql} + if({boundary_check_sql}, {stride}, 0) AS _found_{stride}"
            )
            offset_sql = f"_found_{stride}"
        return df.selectExpr("*", *search_exprs).selectExpr(
            *map(quoted, df.columns), pushdown_barrier_sql(f"{offset_sql} AS {SLICE}")
        )


def plan_skewed_group_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    min_slice_rows: int = 1,
) -> SlicePlan | None:
    """Build a slice plan for groups larger than one slice, or return None if there are none.

    The sort order is ascending with nulls first. Planning scans the key columns of `df` twice.
    """
    row_count = df.count()
    target_parallelism = (
        SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    num_slices = min(
        max(target_parallelism, row_count // ROWS_PER_SLICE),
        row_count // min_slice_rows,
        MAX_SLICES,
    )
    if num_slices < 2:
        return None

    group_hash_sql = (
        f"xxhash64({', '.join(map(quoted, group_by))})" if group_by else "0L"
    )
    order_fields_sql = ", ".join(
        f"{quoted(name)} AS order_{index}" for index, name in enumerate(order_by)
    )
    sort_key_sql = f"struct({group_hash_sql} AS group_hash, {order_fields_sql})"
    boundaries = (
        df.selectExpr(f"{sort_key_sql} AS place")
        .sample(min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0)
        .selectExpr("sort_array(collect_list(place)) AS places")
        .selectExpr(
            f"""filter(places, (place, index) -> index % {SAMPLES_PER_SLICE} = 0
                AND place.group_hash = get(places, index - {SAMPLES_PER_SLICE}).group_hash) AS cuts"""
        )
    )
    boundaries_json, boundary_count, skewed_group_hashes = boundaries.selectExpr(
        f"to_json(cuts, {_MICROSECOND_FORMAT_OPTIONS})",
        "size(cuts)",
        "array_distinct(cuts.group_hash)",
    ).first()
    if not boundary_count:
        return None

    return SlicePlan(
        crowded=f"{group_hash_sql} IN ({', '.join(f'{value}L' for value in skewed_group_hashes)})",
        place=sort_key_sql,
        cuts=f"from_json({literal(boundaries_json)}, {literal(boundaries.dtypes[0][1])}, {_MICROSECOND_FORMAT_OPTIONS})",
        cut_count=boundary_count,
    )

"""Find overlapping intervals with a binned equi-join, instead of comparing all pairs of intervals for a key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr

from keelbook.functions.sql import struct_sql
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import materialize

CELL_KEY = ("key", "cell")
STARTS_PER_SHARD = 500


def overlapping_pairs(
    intervals: DataFrame, key: str, id_column: str, cell_width: int
) -> DataFrame:
    """Find each unique pair of overlapping half-open integer intervals [`start`, `end`) with the same `key`.

    Returns both rows as the structs `earlier` and `later`, plus the `overlap` length. The range is binned into
    fixed-width cells. When two intervals overlap, the later one starts inside the earlier one, so the pair
    matches in exactly one cell: the one where the later interval starts. This spreads a skewed key across
    all its cells, and cells with many interval starts are further sharded by salting.
    """
    binned = intervals.where("`end` > start").selectExpr(
        f"{key} AS key",
        f"{struct_sql(intervals.columns)} AS row",
        f"floor(start / {cell_width}) AS first_cell",
        f"floor((`end` - 1) / {cell_width}) AS last_cell",
    )
    covered_cells = binned.selectExpr(
        "key", "explode(sequence(first_cell, last_cell)) AS cell", "row AS earlier"
    )
    start_cells = binned.selectExpr("key", "first_cell AS cell", "row AS later")
    tiebreaker = (
        f"earlier.start = later.start AND earlier.{id_column} < later.{id_column}"
    )
    return (
        _salted_join_by_cell(covered_cells, start_cells)
        .where(
            f"later.start < earlier.`end` AND (earlier.start < later.start OR {tiebreaker})"
        )
        .select(
            "earlier",
            "later",
            expr("least(earlier.`end`, later.`end`) - later.start AS overlap"),
        )
    )


def _salted_join_by_cell(covered_cells: DataFrame, start_cells: DataFrame) -> DataFrame:
    """Join by cell, salting skewed cells because Spark sizes tasks by input and their output is far larger."""
    shard_counts = start_cells.groupBy(*CELL_KEY).agg(
        ceil(count("*") / STARTS_PER_SHARD).alias("shards")
    )
    skewed_cells = materialize(shard_counts.where("shards > 1"))
    if skewed_cells.isEmpty():
        return covered_cells.join(start_cells, list(CELL_KEY))

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        salted = (
            lookup(df, skewed_cells, CELL_KEY)
            .fillna(1, ["shards"])
            .selectExpr(*df.columns, f"{salt_sql} AS shard")
        )
        return salted.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *CELL_KEY,
            "shard",
        )

    all_salts = "explode(sequence(0, shards - 1))"
    hash_salt = "pmod(xxhash64(later), shards)"
    return salt_and_repartition(covered_cells, all_salts).join(
        salt_and_repartition(start_cells, hash_salt), [*CELL_KEY, "shard"]
    )

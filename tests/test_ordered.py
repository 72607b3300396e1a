"""Order-dependent operators checked against plain Python, on skewed data where one key has a third of the rows."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keelbook.operators import ordered
from keelbook.operators.ordered import (
    MergeableAggregate,
    dense_rank_within,
    number_rows,
    ordered_concat,
    with_running_totals,
)
from keelbook.operators.relational import lookup
from keelbook.operators.slicing import SLICE, plan_skewed_group_slices
from tests.support import sort_rows, collect_sorted_rows, create_df_from_tuples

DDL = "team string, day int, id bigint, amount decimal(38,8), note string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (
            (
                "hot"
                if row_id % 3 == 0
                else rng.choice([None, f"team {rng.randrange(300)}"])
            ),
            rng.choice([None, 1, 1, 1, 2, 3]),
            row_id,
            rng.choice([None, None, Decimal("0.00000007"), Decimal(-3)]),
            rng.choice([None, "", f"note {row_id}"]),
        )
        for row_id in range(6000)
    ]


@pytest.fixture
def table(spark, rows):
    return create_df_from_tuples(spark, rows, DDL).repartition(5)


def group_by_team(rows):
    return [
        (team, list(team_rows))
        for team, team_rows in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_skewed_group_is_sliced_even_within_the_same_day(table):
    sliced_df = plan_skewed_group_slices(table, ["team"], ["day", "id"]).assign(table)
    slice_sizes = collect_sorted_rows(
        sliced_df.where("team = 'hot'").groupBy(SLICE).count(), "count"
    )
    assert len(slice_sizes) > 1 and max(slice_sizes)[0] < 1000


def test_small_groups_are_not_sliced(table):
    assert plan_skewed_group_slices(table, ["id"], ["day"]) is None


def test_running_sums_preserve_decimal_precision_across_slices(table, rows):
    def add_ignoring_nulls(total, amount):
        return total if amount is None else amount + (total or 0)

    expected = [
        (row[2], total)
        for _, team_rows in group_by_team(rows)
        for row, total in zip(
            team_rows, accumulate((r[3] for r in team_rows), add_ignoring_nulls)
        )
    ]
    result_df = with_running_totals(
        table, ["team"], ["day", "id"], {"total": MergeableAggregate(F.sum, "amount")}
    )
    assert collect_sorted_rows(result_df, "id", "total") == sort_rows(expected)


def test_running_min_and_max_can_exclude_current_row(table, rows):
    expected = []
    for _, team_rows in group_by_team(rows):
        ids = [row[2] for row in team_rows]
        expected += zip(
            ids, [None, *accumulate(ids, min)], [None, *accumulate(ids, max)]
        )
    aggregates = {
        "low": MergeableAggregate(F.min, "id"),
        "high": MergeableAggregate(F.max, "id"),
    }
    result_df = with_running_totals(
        table, ["team"], ["day", "id"], aggregates, include_current=False
    )
    assert collect_sorted_rows(result_df, "id", "low", "high") == sort_rows(expected)


def test_row_numbering_is_consecutive_and_avoids_single_partition(table, rows, capsys):
    numbered_df = number_rows(table, ["team", "day", "id"], "number", start=10)
    assert collect_sorted_rows(numbered_df, "number", "id") == [
        (number, row[2]) for number, row in enumerate(sort_rows(rows), 10)
    ]
    numbered_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_dense_rank_treats_null_as_a_value(table, rows):
    expected = []
    for _, team_rows in group_by_team(rows):
        days = list(dict.fromkeys(row[1] for row in team_rows))
        expected += [(row[2], days.index(row[1]) + 1) for row in team_rows]
    assert collect_sorted_rows(
        dense_rank_within(table, ["team"], ["day"], "rank"), "id", "rank"
    ) == sort_rows(expected)


@pytest.mark.parametrize("texts_per_slice", [50, ordered.MIN_TEXTS_PER_SLICE])
def test_ordered_concat_preserves_order_with_and_without_slicing(
    table, rows, monkeypatch, texts_per_slice
):
    monkeypatch.setattr(ordered, "MIN_TEXTS_PER_SLICE", texts_per_slice)
    expected = []
    for team, team_rows in group_by_team(rows):
        notes = [row[4] for row in team_rows if row[4] is not None]
        expected.append((team, "|".join(notes) if notes else None, len(team_rows)))
    result_df = ordered_concat(
        table,
        ["team"],
        "note",
        ["day", "id"],
        "|",
        {"rows": MergeableAggregate(F.sum, lit(1))},
    )
    assert collect_sorted_rows(result_df) == expected


def test_aqe_splits_skewed_key_when_joining_table_to_its_own_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out

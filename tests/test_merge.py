"""Tests for the merge operator."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelbook.catalog import ColumnSpec, TableSpec
from keelbook.errors import DeclarationError
from keelbook.operators.merge import MergeOptions, apply_changes, merge, reverse_changes
from tests.support import sort_rows, collect_sorted_rows, create_df_from_tuples

PEOPLE = TableSpec(
    "test",
    "people",
    (
        ColumnSpec("id", "bigint", required=True),
        ColumnSpec("name", "string"),
        ColumnSpec("badge", "string"),
    ),
    primary_key=("id",),
    identity="id",
)
PEOPLE_BY_NAME = replace(PEOPLE, merge_key=("name",))

DDL = "id bigint, name string, badge string"
TARGET = [
    (1, "Ann", "g1"),
    (2, "Bob", None),
    (3, "Cy", "g3"),
    (4, "Dee", "g4"),
    (5, "Eve", "g5"),
]
SOURCE = [
    (1, "Ann", "g1"),
    (2, "Bob", "g2"),
    (3, "CY", "g3"),
    (4, "Di", None),
    (6, "Flo", None),
]


def run_merge(spark, target, source, spec=PEOPLE, **options):
    return merge(
        create_df_from_tuples(spark, target, DDL),
        create_df_from_tuples(spark, source, DDL),
        spec,
        MergeOptions(**options),
    )


@pytest.mark.parametrize(("compare", "updated"), [("exact", [2, 3, 4]), ("loose", [4])])
def test_loose_comparison_ignores_case_and_nulls(spark, compare, updated):
    changes = collect_sorted_rows(
        run_merge(spark, TARGET, SOURCE, compare=compare).changes,
        "coalesce(old.id, new.id)",
        "action",
    )
    assert changes == [
        *((key, "UPDATE") for key in updated),
        (5, "DELETE"),
        (6, "INSERT"),
    ]


def test_update_overwrites_all_columns_even_with_null(spark):
    assert (4, "Di", None, "UPDATE") in collect_sorted_rows(
        run_merge(spark, TARGET, SOURCE, compare="loose").table
    )


@pytest.mark.parametrize(
    ("add_missing", "cleanup", "ids"),
    [
        (True, True, [1, 2, 3, 4, 6]),
        (True, False, [1, 2, 3, 4, 5, 6]),
        (False, True, [1, 2, 3, 4]),
        (False, False, [1, 2, 3, 4, 5]),
    ],
)
def test_inserts_and_deletes_can_be_disabled(spark, add_missing, cleanup, ids):
    merged_df = run_merge(
        spark, TARGET, SOURCE, add_missing=add_missing, cleanup=cleanup
    ).table
    assert collect_sorted_rows(merged_df, "id") == [(key,) for key in ids]


def test_only_update_columns_are_compared_and_updated(spark):
    merged_rows = collect_sorted_rows(
        run_merge(spark, TARGET, SOURCE, update_columns=["name"]).table
    )
    assert {(2, "Bob", None, "NONE"), (4, "Di", "g4", "UPDATE")} <= set(merged_rows)


def test_merge_key_match_preserves_target_id_and_key_value(spark):
    merged_df = run_merge(
        spark, [(1, "Ann", "g1"), (2, "ann", "g2")], [(9, "ANN ", "g2")], PEOPLE_BY_NAME
    ).table
    assert collect_sorted_rows(merged_df) == [
        (1, "Ann", "g2", "UPDATE"),
        (2, "ann", "g2", "NONE"),
    ]


def test_null_merge_key_never_matches(spark):
    changes_df = run_merge(
        spark, [(1, None, "g1")], [(1, None, "g1")], PEOPLE_BY_NAME
    ).changes
    assert collect_sorted_rows(changes_df, "action") == [("DELETE",), ("INSERT",)]


def test_merge_rejects_missing_key_and_key_column_update(spark):
    with pytest.raises(DeclarationError, match="neither a primary key nor a merge key"):
        run_merge(spark, TARGET, SOURCE, replace(PEOPLE, primary_key=()))
    with pytest.raises(DeclarationError, match="cannot update id"):
        run_merge(spark, TARGET, SOURCE, update_columns=["id"])


texts = st.sampled_from([None, "", "a", "A", "a "])
tables = st.lists(
    st.tuples(st.integers(1, 8), texts, texts), unique_by=lambda row: row[0]
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(target=tables, source=tables)
def test_full_sync_matches_source_and_is_reversible(spark, target, source):
    result = run_merge(spark, target, source)
    assert collect_sorted_rows(PEOPLE.select(result.table)) == sort_rows(source)
    assert merge(
        result.table, create_df_from_tuples(spark, source, DDL), PEOPLE
    ).changes.isEmpty()
    assert collect_sorted_rows(
        apply_changes(create_df_from_tuples(spark, target, DDL), result.changes, PEOPLE)
    ) == sort_rows(source)
    assert collect_sorted_rows(
        apply_changes(result.table, reverse_changes(result.changes), PEOPLE)
    ) == sort_rows(target)

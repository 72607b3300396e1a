"""Foreign key checks, cascading deletes and inserts on test-defined tables."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pytest

from keelbook.catalog import BUSINESS, Catalog, ColumnSpec, ForeignKey, TableSpec
from keelbook.errors import DeclarationError
from keelbook.operators import deletion, integrity
from keelbook.operators.inserts import apply_defaults
from keelbook.sources.scratch import ScratchFolder, materialize
from tests.support import (
    physical_plan,
    sum_plan_metric,
    collect_sorted_rows,
    create_df_from_tuples,
)

CITY_KEY = ("country", "code")
CITY_COLUMNS = (ColumnSpec("country", "string"), ColumnSpec("code", "int"))

CITIES = TableSpec("s", "cities", CITY_COLUMNS, CITY_KEY)
SHOPS = TableSpec(
    "s",
    "shops",
    (ColumnSpec("id", "int"), *CITY_COLUMNS),
    ("id",),
    foreign_keys=(ForeignKey(CITY_KEY, "cities", CITY_KEY, cascade=True),),
)
ROUTES = TableSpec(
    "s",
    "routes",
    (ColumnSpec("id", "int"), ColumnSpec("start", "int"), ColumnSpec("goal", "int")),
    ("id",),
    foreign_keys=(
        ForeignKey(("start",), "shops", ("id",), cascade=True),
        ForeignKey(("goal",), "shops", ("id",)),
    ),
)
CATALOG = Catalog([ROUTES, SHOPS, CITIES])


@pytest.fixture
def tables(spark):
    shops = [
        (1, "NO ", 1),
        (2, "no", 1),
        (3, "se", 2),
        (9, "no", 2),
        (10, "No", 2),
        (11, None, 7),
    ]
    return {
        "cities": create_df_from_tuples(
            spark, [("no", 1), ("se", 2)], "country string, code int"
        ),
        "shops": create_df_from_tuples(
            spark, shops, "id int, country string, code int"
        ),
        "routes": create_df_from_tuples(
            spark,
            [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 3, None)],
            "id int, start int, goal int",
        ),
    }


def test_composite_foreign_key_must_match_all_columns_unless_any_is_null(tables):
    assert collect_sorted_rows(integrity.missing_parents(tables, CATALOG)) == [
        ("shops", "country,code", "no|2", 2, "9")
    ]
    assert collect_sorted_rows(
        integrity.orphan_rows(tables, CATALOG), "row_key", "link_value"
    ) == [("10", "No|2"), ("9", "no|2")]


def test_delete_cascades_transitively_only_through_cascading_keys(tables):
    flagged_tables = deletion.cascade_delete(
        tables, CATALOG, {"cities": tables["cities"].where("code = 1")}
    )
    assert collect_sorted_rows(
        flagged_tables["shops"].where(deletion.IS_DELETED), "id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        flagged_tables["routes"].where(deletion.IS_DELETED), "id", deletion.DELETED_BY
    ) == [(1, ["shops"]), (2, ["shops"])]


def test_dependent_row_reached_by_two_foreign_keys_is_counted_once(tables):
    counts_df = deletion.count_dependents(tables, CATALOG, "cities", tables["cities"])
    assert collect_sorted_rows(counts_df, "country", "shops", "routes") == [
        ("no", 2, 3),
        ("se", 1, 2),
    ]


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_fingerprint(*rows):
        return collect_sorted_rows(
            integrity.fingerprint(
                create_df_from_tuples(spark, rows, "a string, b string")
            )
        )

    original = compute_fingerprint(("x", None), ("y", "z"))
    assert compute_fingerprint(("y", "z"), ("x", None)) == original
    assert compute_fingerprint((None, "x"), ("y", "z")) != original


def test_defaults_fill_missing_columns_but_preserve_explicit_nulls(spark):
    run_time = datetime(2023, 2, 1)
    result_df = apply_defaults(
        create_df_from_tuples(
            spark, [(1, None)], "customer_id bigint, currency string"
        ),
        BUSINESS["loan_transactions"],
        run_time,
    )
    assert collect_sorted_rows(
        result_df, "transaction_id", "currency", "posted_at"
    ) == [(None, None, run_time)]


def test_catalog_round_trips_through_json_and_rejects_invalid_specs():
    assert Catalog.from_json(BUSINESS.to_json()) == BUSINESS
    with pytest.raises(DeclarationError, match="no column zip"):
        replace(CITIES, merge_key=("zip",))
    with pytest.raises(DeclarationError, match="same schema and name"):
        Catalog([SHOPS, replace(SHOPS, name="Shops")])


def test_delete_cascades_through_self_referencing_table(spark):
    boss_fk = ForeignKey(("boss",), "people", ("id",), cascade=True)
    people_spec = TableSpec(
        "s", "people", (ColumnSpec("id", "int"), ColumnSpec("boss", "int")), ("id",)
    )
    people_df = create_df_from_tuples(
        spark, [(1, 3), (2, 1), (3, 2), (4, 3), (5, 5), (6, 9)], "id int, boss int"
    )
    catalog = Catalog([replace(people_spec, foreign_keys=(boss_fk,))])
    flagged_tables = deletion.cascade_delete(
        {"people": people_df}, catalog, {"people": people_df.where("id = 1")}
    )
    assert collect_sorted_rows(
        deletion.filter_surviving_rows(flagged_tables["people"]), "id"
    ) == [(5,), (6,)]


def test_table_without_orphans_is_scanned_only_for_distinct_keys(
    spark, tables, tmp_path
):
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    orphans_df = integrity.orphan_rows(
        {name: spark.read.parquet(str(tmp_path / name)) for name in tables}, CATALOG
    )
    assert {
        path.split("/")[-2] for path in orphans_df.inputFiles()
    } & tables.keys() == {"shops"}


@pytest.fixture
def compared(monkeypatch):
    """Capture the DataFrames that foreign key checks materialize when comparing child and parent keys."""
    captured_dfs = []
    monkeypatch.setattr(
        integrity, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


def test_foreign_key_check_uses_one_scan_per_table_and_one_shuffle(
    spark, tables, tmp_path, compared
):
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    missing_df = integrity.missing_parents(
        {name: spark.read.parquet(str(tmp_path / name)) for name in tables}, CATALOG
    )
    (plan,) = map(physical_plan, compared)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (len(tables), 1)
    assert {
        path.split("/")[-2] for path in missing_df.inputFiles()
    } & tables.keys() == {"shops"}


def test_integer_keys_are_shuffled_as_bitmaps(spark, compared):
    ids_df = spark.range(64_000, numPartitions=2)
    shops_df = ids_df.selectExpr(
        "int(id) AS id", "string(NULL) AS country", "0 AS code"
    )
    routes_df = ids_df.selectExpr(
        "int(id) AS id", "int(id + 1) AS start", "int(NULL) AS goal"
    )
    check = integrity.ForeignKeyCheck({"shops": shops_df, "routes": routes_df}, CATALOG)
    assert collect_sorted_rows(check.missing_parents()) == [
        ("routes", "start", "64000", 1, "63999")
    ]
    assert check.row_counts == {"shops": 64_000, "routes": 64_000}
    assert (
        2000 < sum_plan_metric(compared[0], "Exchange", "shuffleRecordsWritten") < 3010
    )


def test_bitmaps_are_exact_at_word_boundaries_and_integer_limits(spark):
    rng = random.Random(0)
    values = [
        boundary + offset
        for boundary in (-(2**63), -65, -2, 62, 2**32, 2**63 - 4)
        for offset in range(4)
    ]
    parent_ids = [value for value in values if rng.random() < 0.5]
    rows = [(value, None) for value in parent_ids] + [
        (1000 + n, rng.choice(values)) for n in range(300)
    ]
    columns = (ColumnSpec("id", "bigint"), ColumnSpec("boss", "bigint"))
    boss_fk = ForeignKey(("boss",), "people", ("id",))
    catalog = Catalog(
        [TableSpec("s", "people", columns, ("id",), foreign_keys=(boss_fk,))]
    )
    missing_df = integrity.missing_parents(
        {"people": create_df_from_tuples(spark, rows, "id bigint, boss bigint")},
        catalog,
    )
    orphans_by_parent = {
        value: [key for key, boss_id in rows if boss_id == value]
        for value in set(values) - set(parent_ids)
    }
    assert collect_sorted_rows(
        missing_df, "bigint(missing_key)", "child_rows", "int(first_child)"
    ) == sorted(
        (value, len(keys), min(keys)) for value, keys in orphans_by_parent.items()
    )


@pytest.mark.parametrize(
    "shape", ["chain", "chain with mentors", "alternating keys", "random"]
)
def test_cyclic_cascade_matches_depth_first_search_in_few_iterations(
    spark, monkeypatch, shape
):
    rng = random.Random(0)
    size = 10_000 if shape == "chain" else 600
    generate_parents = {
        "chain": lambda n: (n - 1, None),
        "chain with mentors": lambda n: (n - 1, rng.randrange(50)),
        "alternating keys": lambda n: rng.choice([(n - 1, None), (None, n - 1)]),
        "random": lambda n: (
            rng.randrange(size),
            rng.choice([None, None, 70, rng.randrange(2 * size)]),
        ),
    }[shape]
    rows = [(person_id, *generate_parents(person_id)) for person_id in range(size)]
    children = defaultdict(list)
    expected = set()
    stack = [70]
    for person_id, *parent_ids in rows:
        for parent_id in parent_ids:
            children[parent_id].append(person_id)
    while stack:
        expected.add(person_id := stack.pop())
        stack += [child for child in children[person_id] if child not in expected]

    save_calls = []
    original_save = ScratchFolder.save_counted
    monkeypatch.setattr(
        ScratchFolder,
        "save_counted",
        lambda *args: save_calls.append(1) or original_save(*args),
    )
    foreign_keys = tuple(
        ForeignKey((name,), "people", ("id",), cascade=True)
        for name in ("boss", "mentor")
    )
    columns = tuple(ColumnSpec(name, "int") for name in ("id", "boss", "mentor"))
    catalog = Catalog(
        [TableSpec("s", "people", columns, ("id",), foreign_keys=foreign_keys)]
    )
    people_df = create_df_from_tuples(spark, rows, "id int, boss int, mentor int")
    flagged_tables = deletion.cascade_delete(
        {"people": people_df}, catalog, {"people": people_df.where("id = 70")}
    )
    assert {
        person_id
        for (person_id,) in collect_sorted_rows(
            flagged_tables["people"].where(deletion.IS_DELETED), "id"
        )
    } == expected
    assert len(save_calls) < 20 and len(expected) > size // 2


def test_first_child_is_minimum_primary_key_in_its_native_type(spark, tables):
    shop_fk = ForeignKey(("shop",), "shops", ("id",))
    signs_spec = TableSpec(
        "s",
        "signs",
        (ColumnSpec("id", "string"), ColumnSpec("shop", "bigint")),
        ("id",),
    )
    tables["signs"] = create_df_from_tuples(
        spark, [("9", 77), ("10", 77), ("1", 1)], "id string, shop bigint"
    )
    missing_df = integrity.missing_parents(
        tables,
        Catalog([*CATALOG.values(), replace(signs_spec, foreign_keys=(shop_fk,))]),
    )
    assert collect_sorted_rows(missing_df) == [
        ("shops", "country,code", "no|2", 2, "9"),
        ("signs", "shop", "77", 2, "10"),
    ]


def test_delete_cascades_through_two_table_cycle_to_downstream_table(spark):
    def make_spec(name: str, parent: str) -> TableSpec:
        parent_fk = ForeignKey(("link",), parent, ("id",), cascade=True)
        columns = (ColumnSpec("id", "string"), ColumnSpec("link", "string"))
        return TableSpec("s", name, columns, ("id",), foreign_keys=(parent_fk,))

    catalog = Catalog(
        [
            make_spec("teams", "leads"),
            make_spec("leads", "teams"),
            make_spec("notes", "leads"),
        ]
    )
    rows_by_table = {
        "teams": [("t1", "L0 "), ("t2", "l1"), ("t3", "l2"), ("t9", "l9")],
        "leads": [("l1", "T1"), ("l2", "t2"), ("l3", "t3"), ("l9", "t9")],
        "notes": [("n3", "l3"), ("n8", "l8"), ("n9", "l9")],
        "gone": [("l0", None)],
    }
    table_dfs = {
        name: create_df_from_tuples(spark, rows, "id string, link string")
        for name, rows in rows_by_table.items()
    }
    already_deleted = {"leads": table_dfs.pop("gone")}
    flagged_tables = deletion.cascade_delete(table_dfs, catalog, gone=already_deleted)
    remaining_ids = [
        collect_sorted_rows(deletion.filter_surviving_rows(flagged_tables[name]), "id")
        for name in catalog
    ]
    assert remaining_ids == [[("t9",)], [("l9",)], [("n8",), ("n9",)]]

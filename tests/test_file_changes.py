"""Merges into stored tables match a full merge while reading and rewriting only the affected files."""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from keelbook.catalog import ColumnSpec, TableSpec
from keelbook.operators.file_changes import append, merge_into
from keelbook.operators.merge import MergeOptions, merge
from keelbook.sources import file_tables
from keelbook.sources.file_tables import FileTable
from keelbook.sources.location import Location
from tests.support import create_table_df, physical_plan, collect_sorted_rows

COLUMNS = (
    ColumnSpec("id", "bigint", required=True),
    ColumnSpec("code", "string", required=True),
    ColumnSpec("unit price", "double"),
    ColumnSpec("tag", "string"),
)
ITEMS = TableSpec(
    "s",
    "items",
    COLUMNS,
    ("id",),
    identity="id",
    computed={"doubled": "2 * `unit price`"},
)
SPECS_BY_KEY_TYPE = {
    "integer": ITEMS,
    "text": replace(ITEMS, merge_key=("code",), unique_keys=(("code",),)),
    "composite": replace(ITEMS, primary_key=("code", "id"), identity=None),
    "nullable": replace(ITEMS, merge_key=("tag",)),
}
UPSERT = MergeOptions(cleanup=False)


def make_item(item_id: int, price: float | None = 1.0) -> dict:
    return {
        "id": item_id,
        "code": f"é{item_id}",
        "unit price": price,
        "tag": f"t{item_id}" if item_id % 5 else None,
    }


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Return a factory that writes an unbucketed table with 100 rows per file, under a path that needs escaping."""
    monkeypatch.setattr(file_tables, "SINGLE_FILE_BYTES", 2000)
    folder = Location(spark, str(tmp_path / "a [b] 100%"))

    def write_table(spec: TableSpec, rows: list[dict]) -> FileTable:
        create_table_df(spark, spec, rows).coalesce(1).write.option(
            "maxRecordsPerFile", 100
        ).parquet((folder / "old").path)
        return FileTable.at(folder / "old", spec, folder / "new")

    return write_table


def corrupt_files(files) -> None:
    """Overwrite files with invalid data so that any attempt to read them fails."""
    for file in files:
        Path(file.path.removeprefix("file:")).write_bytes(b"not to be read")


def test_single_row_update_reads_and_rewrites_only_one_file(spark, stored):
    table = stored(ITEMS, [make_item(item_id) for item_id in range(800)])
    unaffected_files = [
        file for file in table.files if not file.low <= 321 <= file.high
    ]
    corrupt_files(unaffected_files)
    merged = merge_into(
        table, create_table_df(spark, ITEMS, [make_item(321, 9.0)]), UPSERT
    )
    (new_file,) = set(merged.files) - set(unaffected_files)
    assert (
        len(unaffected_files),
        len(merged.files),
        new_file.rows,
        new_file.low,
        new_file.high,
        new_file.updated,
    ) == (7, 8, 100, 300, 399, 1)


def test_upsert_of_unchanged_and_new_rows_rewrites_no_files(spark, stored):
    table = stored(ITEMS, [make_item(2 * i) for i in range(400)])
    assert (
        merge_into(
            table, create_table_df(spark, ITEMS, [make_item(2), make_item(500)]), UPSERT
        ).files
        == table.files
    )
    merged = merge_into(
        table,
        create_table_df(
            spark, ITEMS, [make_item(2), make_item(3), make_item(2**63 - 1)]
        ),
        UPSERT,
    )
    assert merged.files[:-1] == table.files and (
        merged.manifest.inserted,
        merged.manifest.last_id,
    ) == (2, 2**63 - 1)
    assert merged.files_that_may_hold(
        create_table_df(spark, ITEMS, [make_item(-5), make_item(900)])
    ) == [merged.files[-1]]


@pytest.mark.parametrize("key", ["integer", "text"])
def test_second_sync_skips_unchanged_buckets_and_does_not_shuffle_target(
    spark, stored, monkeypatch, key
):
    spec = SPECS_BY_KEY_TYPE[key]
    rows = [make_item(item_id) for item_id in range(800)]
    table = merge_into(stored(spec, rows[5:]), create_table_df(spark, spec, rows))
    table = replace(table, manifest=table.manifest.settled())
    assert sorted(file.bucket for file in table.files) == list(range(8))
    assert merge_into(table, create_table_df(spark, spec, rows[::-1])) == table

    plans = []
    original_rewrite = FileTable.rewritten_buckets

    def capture_plan_and_rewrite(self, replaced, merged_df, *sizes):
        plans.append(physical_plan(merged_df))
        return original_rewrite(self, replaced, merged_df, *sizes)

    monkeypatch.setattr(FileTable, "rewritten_buckets", capture_plan_and_rewrite)
    affected_uri = (
        table.read(table.files, file_tables.FILE_SQL)
        .where("id = 7")
        .first()[file_tables.FILE]
    )
    corrupt_files(file for file in table.files if file.uri != affected_uri)
    synced = merge_into(
        table, create_table_df(spark, spec, [*rows[:7], make_item(7, None), *rows[8:]])
    )
    assert len(set(synced.files) - set(table.files)) == synced.manifest.updated == 1
    (plan,) = plans
    plan_above_scan = plan.partition("FileScan")[0]
    assert (
        "SortMergeJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan
        and plan.count("Exchange") == 1
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucket_count_grows_with_table_size(spark, stored):
    small_table = merge_into(
        stored(ITEMS, []), create_table_df(spark, ITEMS, [make_item(1)])
    )
    large_table = merge_into(
        small_table,
        create_table_df(spark, ITEMS, [make_item(item_id) for item_id in range(800)]),
    )
    assert (
        small_table.manifest.buckets,
        large_table.manifest.buckets,
        large_table.manifest.rows,
    ) == (1, 8, 800)


def test_small_snapshot_does_not_shuffle_large_table_into_one_task(spark, stored):
    table = stored(ITEMS, [make_item(item_id) for item_id in range(800)])
    synced = merge_into(table, create_table_df(spark, ITEMS, [make_item(1)]))
    assert (synced.manifest.buckets, synced.manifest.rows, synced.manifest.deleted) == (
        8,
        1,
        799,
    )


@pytest.mark.parametrize(
    "add", [append, partial(merge_into, options=UPSERT)], ids=["append", "upsert"]
)
def test_bulk_insert_into_small_table_avoids_oversized_buckets(spark, stored, add):
    rows = [make_item(item_id) for item_id in range(800)]
    small_table = merge_into(stored(ITEMS, []), create_table_df(spark, ITEMS, rows[:1]))
    large_table = add(small_table, create_table_df(spark, ITEMS, rows[1:]))
    assert (
        large_table.files[0].uri == small_table.files[0].uri
        and max(file.rows for file in large_table.files) < 200
    )
    assert collect_sorted_rows(
        large_table.read(large_table.files)
    ) == collect_sorted_rows(create_table_df(spark, ITEMS, rows))
    assert large_table.files_that_may_hold(create_table_df(spark, ITEMS, rows[:1])) == [
        large_table.files[0]
    ]
    synced = merge_into(large_table, create_table_df(spark, ITEMS, rows[1:]))
    assert (synced.manifest.buckets, synced.manifest.rows) == (8, 799)


@pytest.mark.parametrize("key", SPECS_BY_KEY_TYPE)
def test_successive_incremental_merges_match_full_merges(spark, stored, key):
    spec = SPECS_BY_KEY_TYPE[key]
    rng = random.Random(key)
    table = stored(spec, [make_item(item_id) for item_id in (*range(-50, 250), 7)])
    sync = MergeOptions()
    loose = MergeOptions(compare="loose", update_columns=["unit price"])
    steps = [
        (UPSERT, 9),
        (sync, 330),
        (UPSERT, 30),
        (loose, 335),
        (MergeOptions(add_missing=False), 300),
        (sync, 0),
    ]
    for options, size in steps:
        source_rows = [
            make_item(n, rng.choice([1.0] * 8 + [2.0, None]))
            for n in rng.sample(range(-60, 280), size)
        ]
        source_df = create_table_df(
            spark,
            spec,
            [row | {"code": f"{row['code'].upper()} "} for row in source_rows],
        )
        expected = merge(table.read(table.files), source_df, spec, options)
        table = merge_into(table, source_df, options)
        assert collect_sorted_rows(table.with_actions()) == collect_sorted_rows(
            expected.table
        )
        actions = [
            action for (action,) in collect_sorted_rows(expected.changes, "action")
        ]
        counts = (
            table.manifest.inserted,
            table.manifest.updated,
            table.manifest.deleted,
        )
        assert counts == tuple(map(actions.count, ("INSERT", "UPDATE", "DELETE")))
        table = FileTable.at(
            table.manifest.save(table.home, spec.name), spec, table.home
        )

"""Tests for database commits: atomicity, strict imports, persisted ID sequences and compaction."""

from dataclasses import replace
from pathlib import Path

import pytest

from keelbook.catalog import BUSINESS, Catalog
from keelbook.errors import IntegrityError, OutputError
from keelbook.jobs import customers, imports, inserts, merges, upkeep
from keelbook.sources.commits import read_latest_commit
from keelbook.sources.database import Database
from keelbook.sources.location import Location
from keelbook.sources.outputs import open_output
from keelbook.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    collect_sorted_rows,
    make_snapshot_file,
    list_table_files,
    write_database,
)

TWO_TABLES = BUSINESS.only("customer_master", "projects")


def make_project(project_id: int, customer_id: int, name: str = "p") -> dict:
    return {"project_id": project_id, "project_name": name, "customer_id": customer_id}


def read_ids(spark, database: str) -> list[list[int]]:
    return [
        [row[0] for row in collect_sorted_rows(read_table(spark, database, spec))]
        for spec in TWO_TABLES.values()
    ]


def write_database_with_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a database containing customer 1, its project 1 and a snapshot of the given tables."""
    files = [make_snapshot_file(3, name, rows) for name, rows in tables.items()]
    return write_database(
        folder, customer_master=[{}], projects=[{}], snapshot_files=files
    )


def test_import_is_atomic_across_tables_without_renames(
    spark, tmp_path, out, monkeypatch
):
    source = write_database_with_snapshot(
        tmp_path / "db",
        customer_master=[{"customer_id": 2}],
        projects=[make_project(2, 2)],
    )
    original_create_text = Location.create_text
    observed_ids = []

    def crash_during_final_commit(location, text):
        if '"refusals"' in text:
            original_create_text(location, text[: len(text) // 2])
            raise SimulatedCrash("stopped within the commit")
        original_create_text(location, text)
        if "_commits" in location.path:
            observed_ids.append(read_ids(spark, out))

    monkeypatch.setattr(Location, "move_to", lambda *_: pytest.fail("renamed"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "create_text", crash_during_final_commit)
        imports.import_snapshot(spark, source, out, catalog=TWO_TABLES)
    assert [*observed_ids, read_ids(spark, out)] == [[[1], [1]]] * 4

    written_paths = set(Path(out, "data").iterdir())
    summary_df = imports.import_snapshot(spark, source, out, catalog=TWO_TABLES)
    assert collect_sorted_rows(summary_df) == [
        (name, "merged", 1, 0, 1, 1, 0) for name in TWO_TABLES
    ]
    assert (
        read_ids(spark, out) == [[2], [2]]
        and set(Path(out, "data").iterdir()) == written_paths
    )


def test_conflicting_commit_from_stale_writer_is_rejected(spark, tmp_path, out):
    source = write_database(tmp_path / "db")
    first_writer, second_writer = (
        Database(open_output(spark, out, "job"), source) for _ in range(2)
    )
    first_writer.commit([], by="first")
    with pytest.raises(OutputError, match="another run"):
        second_writer.commit([], by="second")
    assert read_latest_commit(Location(spark, out)).log == [{"by": "first"}]


@pytest.mark.parametrize(
    ("snapshot", "orphan"),
    [
        ({"customer_master": [{"customer_id": 2}]}, "1"),
        ({"projects": [make_project(1, 1), make_project(2, 9)]}, "2"),
    ],
)
def test_strict_import_aborts_on_orphan_rows(spark, tmp_path, out, snapshot, orphan):
    source = write_database_with_snapshot(tmp_path / "db", **snapshot)
    for _ in range(2):
        with pytest.raises(
            IntegrityError, match="projects.customer_id would have orphans"
        ):
            imports.import_snapshot(
                spark, source, out, refuse_orphans=True, catalog=TWO_TABLES
            )
    assert read_ids(spark, out) == [[1], [1]]
    assert collect_sorted_rows(
        upkeep.read_report(spark, out, name="orphans"), "row_key"
    ) == [(orphan,)]


def test_strict_import_aborts_on_unique_key_violation(spark, tmp_path, out):
    projects_spec = replace(
        BUSINESS["projects"], unique_keys=(("customer_id", "project_name"),)
    )
    catalog = Catalog([BUSINESS["customer_master"], projects_spec])
    strict_options = {
        "refuse_orphans": True,
        "refuse_repeated_keys": True,
        "catalog": catalog,
    }
    customer_rows = [{"customer_id": 1}, {"customer_id": 2}]
    source = write_database_with_snapshot(
        tmp_path / "db",
        customer_master=customer_rows,
        projects=[make_project(2, 1, "a"), make_project(3, 1, "A ")],
    )
    with pytest.raises(
        IntegrityError, match="projects.customer_id,project_name would repeat"
    ):
        imports.import_snapshot(spark, source, out, **strict_options)
    assert read_ids(spark, out) == [[1], [1]]
    assert collect_sorted_rows(
        upkeep.read_report(spark, out, name="repeated_keys"), "key_value", "copies"
    ) == [("1|a", 2)]

    valid_source = write_database_with_snapshot(
        tmp_path / "sound",
        customer_master=customer_rows,
        projects=[make_project(2, 1, "a"), make_project(3, 2, "a")],
    )
    imports.import_snapshot(spark, valid_source, f"{out}-sound", **strict_options)
    assert read_ids(spark, f"{out}-sound") == [[1, 2], [2, 3]]


@pytest.mark.parametrize("deleting_job", ["merge", "import", "consolidation"])
def test_persisted_sequence_never_reuses_deleted_ids(
    spark, tmp_path, stopped_at_commit, deleting_job
):
    files = [
        make_snapshot_file(3, "customer_master", [{"customer_id": 1}]),
        make_snapshot_file(0, "customer_master", [{}, {}]),
    ]
    source = write_database(
        tmp_path / "db",
        customer_master=[{"phone": "999 000 001"}] * 7,
        snapshot_files=files,
    )
    post_delete_db, compacted_db, post_insert_db = (
        str(tmp_path / name) for name in ("shrunk", "compact", "grown")
    )
    if deleting_job == "merge":
        merges.merge_table(spark, source, post_delete_db, table="customer_master")
    elif deleting_job == "import":
        imports.import_snapshot(spark, source, post_delete_db, catalog=TWO_TABLES)
    else:
        customers.consolidate_customers(spark, source, post_delete_db)
        post_delete_db += "/database"
    upkeep.compact_database(spark, post_delete_db, compacted_db, catalog=TWO_TABLES)

    def assign_ids(
        database: str, out: str | None = None, **options: bool
    ) -> list[tuple]:
        return collect_sorted_rows(
            inserts.assign_identity(
                spark, database, out, table="customer_master", **options
            ),
            "customer_id",
        )

    assert assign_ids(compacted_db) == [(2,), (3,)]
    with stopped_at_commit():
        assign_ids(compacted_db, post_insert_db, reuse_ids=False)
    assert assign_ids(compacted_db, post_insert_db, reuse_ids=False) == [(8,), (9,)]
    assert (
        read_ids(spark, post_insert_db)[0] == [1, 8, 9]
        and read_latest_commit(Location(spark, post_insert_db)).last_ids[
            "customer_master"
        ]
        == 9
    )


def test_compaction_preserves_rows_in_self_contained_output(
    spark, odd_source, tmp_path, out
):
    merges.merge_upsert(spark, odd_source, out)
    compacted_db = str(tmp_path / "compact")
    spec = BUSINESS["fill_ups"]
    report_df = upkeep.compact_database(
        spark, out, compacted_db, catalog=BUSINESS.only("fill_ups", "users")
    )
    assert collect_sorted_rows(report_df, "table_name", "files_after") == [
        ("fill_ups", 1)
    ]
    assert collect_sorted_rows(
        read_table(spark, compacted_db, spec)
    ) == collect_sorted_rows(read_table(spark, out, spec))
    assert {file.parent for file in list_table_files(compacted_db, "fill_ups")} == {
        Path(compacted_db, "fill_ups.parquet")
    }

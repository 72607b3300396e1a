"""Tests for output folders, the shared scratch folder and the CLI."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keelbook import cli
from keelbook.errors import OutputError
from keelbook.jobs import merges, views
from keelbook.sources.outputs import open_output
from keelbook.sources.scratch import (
    ScratchFolder,
    materialize,
    get_shared_folder,
    without_leftovers,
)
from tests.support import collect_sorted_rows, read_stored_rows, write_database


def test_job_rejects_source_or_another_runs_folder_as_output(spark, tmp_path, out):
    source = write_database(tmp_path / "db")
    with pytest.raises(OutputError, match="not empty"):
        merges.merge_sync(spark, source, source)
    open_output(spark, out, "job", 1)
    open_output(spark, out, "job", 1)
    with pytest.raises(OutputError, match="other arguments"):
        open_output(spark, out, "job", 2)


def test_scratch_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    with ScratchFolder(spark) as scratch:
        scratch_file = Path(
            scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(get_shared_folder(spark).path_in_system)
            and scratch_file.exists()
        )
    assert not scratch_file.exists() and get_shared_folder(spark).exists()


def test_cleanup_context_removes_data_materialized_inside_it(spark):
    with ScratchFolder(spark) as scratch:
        with without_leftovers(spark):
            temp_df = materialize(spark.range(3))
            saved_df = scratch.save(temp_df)
        assert not Path(temp_df.inputFiles()[0].removeprefix("file://")).exists()
        assert materialize(saved_df).count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_cli_exports_and_merges_tables_with_custom_catalog(spark, tmp_path, out):
    columns = [
        {"name": "code", "type": "string"},
        {"name": "unit price", "type": "double"},
    ]
    catalog_path = tmp_path / "catalog.json"
    catalog_path.write_text(
        json.dumps(
            [
                {
                    "schema": "shop",
                    "name": "prices",
                    "columns": columns,
                    "merge_key": ["code"],
                }
            ]
        )
    )
    for name, prices in {
        "upstream": {"a": 2.0, "b": 3.0},
        "local": {"A": 1.0, "c": 9.0},
    }.items():
        (tmp_path / name).mkdir()
        pq.write_table(
            pa.table({"code": list(prices), "unit price": list(prices.values())}),
            tmp_path / name / "prices.parquet",
        )

    assert (
        cli.main(
            f"export-snapshot --catalog {catalog_path} --source {tmp_path}/upstream --out {tmp_path}/files".split()
        )
        == 0
    )
    input_options = f"--source {tmp_path}/local --folder {tmp_path}/files"
    options = (
        f"{input_options} --out {out} --no-cleanup --result {tmp_path}/summary.parquet"
    )
    assert cli.main(f"import-snapshot --catalog {catalog_path} {options}".split()) == 0
    assert {
        row["code"]: row["unit price"] for row in read_stored_rows(out, "prices")
    } == {"A": 2.0, "b": 3.0, "c": 9.0}
    assert read_stored_rows(str(tmp_path), "summary")[0]["row_count"] == 3


def test_cli_parses_typed_options_and_reports_errors_to_stderr(spark, tmp_path, capsys):
    args = cli.build_parser().parse_args(
        "invoice-xml --source db --invoice-ids 4 5".split()
    )
    assert args.invoice_ids == [4, 5] and "places" not in args
    assert "import-snapshot" in cli.build_parser().format_help()
    source = write_database(tmp_path)
    assert cli.main(["merge-sync", "--source", source, "--out", source]) == 1
    assert "not empty" in capsys.readouterr().err


def test_tables_reports_and_worked_hours_function_are_available_in_sql(spark, tmp_path):
    source = write_database(
        tmp_path, time_logs=[{"start_time": "09:00:00", "end_time": "10:30:00"}]
    )
    query = """SELECT hours, total_hours, worked_hours(start_time, NULL, NULL, '11:00:00')
        FROM time_logs JOIN Time_Sheets USING (project_id)"""
    assert collect_sorted_rows(views.run_sql(spark, source, query=query)) == [
        (1.5, 1.5, 2)
    ]

"""Helpers that build small databases and compare results."""

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog import BUSINESS, STAFF, ColumnSpec, TableSpec
from keelbook.sources.snapshot_files import (
    DATED_FILE_TABLE,
    FILE_TABLE,
    SUPPLEMENT_TABLE,
)

ALL_TABLES = {
    **BUSINESS.stored(),
    FILE_TABLE.name: FILE_TABLE,
    SUPPLEMENT_TABLE.name: DATED_FILE_TABLE,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_VALUES = {
    "string": "x",
    "boolean": False,
    "date": "2020-01-01",
    "timestamp_ntz": "2020-01-01",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-run."""


def get_sample_folder(name: str) -> str:
    """Return the path of a sample database, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_arrow_table(
    spec: TableSpec, rows: Sequence[Mapping[str, object]]
) -> pa.Table:
    """Build an Arrow table from partial rows.

    Missing IDs default to the 1-based row number, and other required columns get a default value.
    Dates, timestamps and decimals may be given as strings.
    """

    def get_value(
        column: ColumnSpec, row_number: int, row: Mapping[str, object]
    ) -> object:
        is_id = column == spec.columns[0] and column.type == "bigint"
        value = row.get(
            column.name,
            (
                (row_number if is_id else DEFAULT_VALUES.get(column.type, 1))
                if column.required
                else None
            ),
        )
        parsers = {
            "date": date.fromisoformat,
            "timestamp_ntz": datetime.fromisoformat,
            "decimal": Decimal,
        }
        parser = parsers.get(column.type.partition("(")[0])
        return parser(str(value)) if parser and value is not None else value

    assert {name for row in rows for name in row} <= set(spec.column_names)
    return pa.table(
        {
            column.name: pa.array(
                [get_value(column, n, row) for n, row in enumerate(rows, start=1)],
                _to_arrow_type(column.type),
            )
            for column in spec.columns
        }
    )


def create_table_df(
    spark: SparkSession,
    table: str | TableSpec,
    rows: Sequence[Mapping[str, object]] = (),
) -> DataFrame:
    """Build a DataFrame from partial rows using `create_arrow_table`."""
    spec = {**BUSINESS, **ALL_TABLES}[table] if isinstance(table, str) else table
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def create_df_from_tuples(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema of primitive types."""
    fields = [field.split() for field in ddl.split(", ")]
    columns = {
        name: pa.array([row[index] for row in rows], _to_arrow_type(dtype))
        for index, (name, dtype) in enumerate(fields)
    }
    return spark.createDataFrame(pa.table(columns), ddl)


def write_database(folder: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write a database with the given rows; all other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert tables.keys() <= ALL_TABLES.keys()
    for name, spec in ALL_TABLES.items():
        pq.write_table(
            create_arrow_table(spec, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_snapshot_file(
    snapshot_no: int, table: str, content: str | list, part: str = "a"
) -> dict[str, object]:
    """Build a file table row from raw text or a list of objects to serialize as JSON."""
    spec = BUSINESS.get(table) or STAFF[table]
    return {
        "file_path": f"{snapshot_no}/{part}/[{spec.schema}].[{spec.own_name}].json",
        "snapshot_no": snapshot_no,
        "file_text": content if isinstance(content, str) else json.dumps(content),
    }


def read_stored_rows(source: str, table: str) -> list[dict]:
    """Read a stored table as a list of dicts."""
    return [
        row
        for file in list_table_files(source, table)
        for row in pq.read_table(file).to_pylist()
    ]


def list_table_files(source: str, table: str) -> list[Path]:
    """List a table's Parquet files without using keelbook, from the table path or else the latest commit."""

    def to_local_path(uri: str) -> Path:
        return Path(uri.removeprefix("file:"))

    path = Path(source, f"{table}.parquet")
    if not path.exists():
        path = to_local_path(
            json.loads(max(Path(source, "_commits").glob("*.json")).read_text())[
                "tables"
            ][table]
        )
    if path.name == "manifest.json":
        return [
            to_local_path(unquote(file["uri"]))
            for file in json.loads(path.read_text())["files"]
        ]
    return sorted(path.rglob("[!._]*.parquet")) if path.is_dir() else [path]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting columns or SQL expressions first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(rows: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric over the plan nodes whose names start with `operator_prefix`."""
    rows.collect()
    nodes = [rows._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        total += (
            node.metrics().apply(metric).value()
            if name.startswith(operator_prefix)
            else 0
        )
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
    return total


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Doubles only break ties, since they may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=sort_key)


def run_sql(query: str, source: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `source` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            path = Path(source, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, source: str) -> int:
    """Assert that a DataFrame has the same columns and rows as the query result, and return the row count."""
    columns, expected = run_sql(query, source)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(collect_sorted_rows(df), expected)
    return len(expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a tolerance for doubles."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def _to_arrow_type(spark_type: str) -> pa.DataType:
    if spark_type.startswith("decimal"):
        return pa.decimal128(
            *map(int, spark_type.removeprefix("decimal").strip("()").split(","))
        )
    return ARROW_TYPES[spark_type]

"""JSON and XML exports, read back with Python's standard library parsers."""

import base64
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from keelbook.errors import SchemaMismatchError
from keelbook.jobs import profiles
from tests.support import run_sql, write_database

PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "binary": base64.b64decode,
    "double": float,
}


def test_scan_reports_missing_column_and_skips_excluded_schemas(spark, tmp_path):
    source = write_database(tmp_path / "db")
    pq.write_table(
        pa.table({"transaction_id": [1]}), f"{source}/loan_transactions.parquet"
    )
    assert profiles.scan_tables(spark, source).count() > 0
    with pytest.raises(
        SchemaMismatchError, match="loan_transactions: customer_id is missing"
    ):
        profiles.scan_tables(spark, source, exclude_schemas=["Vehicles"])

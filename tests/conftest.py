"""Shared fixtures for the Spark session, test databases, metrics and failure injection."""

from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import SparkSession

from keelbook.session import get_session
from keelbook.sources.database import Database
from keelbook.sources.outputs import OutputFolder
from keelbook.sources.scratch import ScratchFolder
from tests.odd_database import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    sum_plan_metric,
    get_sample_folder,
    write_database,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={folder}/derby.log",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_database(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def any_source(request, odd_source, tmp_path_factory) -> str:
    """Parametrize a test over the sample, edge-case and empty databases."""
    if request.param == "empty":
        return write_database(tmp_path_factory.mktemp("empty"))
    return odd_source if request.param == "odd" else get_sample_folder("sf0.001")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Return a function that counts the rows broadcast to compute a result, including its intermediate tables."""
    counts, original_save = [], ScratchFolder.save

    def count_broadcast_rows(df):
        return sum_plan_metric(df, "BroadcastExchange", "numOutputRows")

    def count_and_save(scratch, df, *partition_by, **options):
        counts.append(count_broadcast_rows(df))
        return original_save(scratch, df, *partition_by, **options)

    monkeypatch.setattr(ScratchFolder, "save", count_and_save)
    return lambda result_df: sum(counts) + count_broadcast_rows(result_df)


@pytest.fixture
def python_bytes(spark, monkeypatch):
    """Track the peak bytes a `mapInArrow` task receives in one batch or holds in Arrow memory for one output batch."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, acc, value):
            return max(acc, value)

    dataframe_cls = type(spark.range(0))
    peak_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_measure(df, func, schema):
        def record_batch_size(batch):
            peak_bytes.add(batch.nbytes)
            return batch

        def run_with_memory_tracking(batches):
            baseline_bytes = pa.total_allocated_bytes()
            for output_batch in func(map(record_batch_size, batches)):
                peak_bytes.add(pa.total_allocated_bytes() - baseline_bytes)
                yield output_batch

        return original_map_in_arrow(df, run_with_memory_tracking, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_measure)
    return peak_bytes


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects and expects a crash between writing and publishing the named output."""

    @contextmanager
    def inject_crash(target_name: str):
        original_publish = OutputFolder.publish

        def publish_or_crash(folder, name, write):
            def write_and_crash(staging):
                write(staging)
                raise SimulatedCrash(f"stopped at {name}")

            return original_publish(
                folder, name, write_and_crash if name == target_name else write
            )

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(OutputFolder, "publish", publish_or_crash)
            yield

    return inject_crash


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that injects and expects a crash between write and commit, after `prior_commits` commits."""

    @contextmanager
    def inject_crash(prior_commits: int = 0):
        original_commit = Database.commit

        def commit_or_crash(database, tables, **record):
            if len(database.log) == prior_commits:
                raise SimulatedCrash("stopped before the commit")
            original_commit(database, tables, **record)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Database, "commit", commit_or_crash)
            yield

    return inject_crash

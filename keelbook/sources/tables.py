"""A database stored as a folder of Parquet tables named `<table>.parquet`.

A job writes only the tables it changes, or only their changed files, plus a commit that records every
table's location. Its output is then a complete database that the next job can use as its source.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog import BUSINESS, Catalog, TableSpec
from keelbook.errors import SchemaMismatchError
from keelbook.functions.sql import quoted
from keelbook.session import run_concurrently
from keelbook.sources.commits import (
    get_inherited_state,
    read_latest_commit,
    write_commit,
)
from keelbook.sources.location import Location
from keelbook.sources.manifests import Manifest, max_id
from keelbook.sources.outputs import OutputFolder

SCAN_BYTES_PER_TASK = 4 << 20
REPARTITION_BYTES_PER_TASK = 512 << 10


def locate_table(spark: SparkSession, source: str, name: str) -> Location:
    """Return the location of a table, or of its manifest, in the database at `source`."""
    folder = Location(spark, source)
    default_location = folder / f"{name}.parquet"
    return (
        default_location
        if default_location.exists()
        else Location(
            spark, read_latest_commit(folder).tables.get(name, default_location.path)
        )
    )


def get_table_size(location: Location) -> int:
    manifest = Manifest.at(location)
    return manifest.size if manifest else location.size()


def read_table(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    """Read a table's declared columns. The schema is validated, since imposing it would read missing columns as nulls."""
    return read_location(locate_table(spark, source, spec.name), spec)


def read_location(location: Location, spec: TableSpec, *extra_exprs: str) -> DataFrame:
    """Read the table at `location` like `read_table`, appending the SQL expressions in `extra_exprs`."""
    spark = location.spark
    manifest = Manifest.at(location)
    df = (
        manifest.scan(spark, manifest.files)
        if manifest
        else spark.read.parquet(location.pattern)
    )
    check_schema(df, spec)
    return spec.select(df, *extra_exprs)


def make_repartitioner(
    spark: SparkSession, source: str, spec: TableSpec
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that repartitions a small table before costly per-row work, such as parsing or rendering.

    Spark gives each task at least a few megabytes of compressed input, so a small table can leave most
    cores idle. A large table already has enough splits and is not shuffled.
    """
    size = get_table_size(locate_table(spark, source, spec.name))
    cores = spark.sparkContext.defaultParallelism
    scan_tasks = max(ceil(size / SCAN_BYTES_PER_TASK), 1)
    num_partitions = min(cores, size // REPARTITION_BYTES_PER_TASK)
    return lambda df: (
        df.repartition(num_partitions, quoted(spec.columns[0].name))
        if num_partitions >= 2 * scan_tasks
        else df
    )


def read_table_repartitioned(
    spark: SparkSession, source: str, spec: TableSpec
) -> DataFrame:
    """Read a table and apply the transform from `make_repartitioner`."""
    return read_table(spark, source, spec).transform(
        make_repartitioner(spark, source, spec)
    )


def read_tables(
    spark: SparkSession, source: str, *names: str, catalog: Catalog = BUSINESS
) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return run_concurrently(
        spark, lambda name: read_table(spark, source, catalog[name]), names
    )


def read_database(
    spark: SparkSession, source: str, catalog: Catalog
) -> dict[str, DataFrame]:
    """Read all tables in the catalog, keyed by name."""
    return dict(zip(catalog, read_tables(spark, source, *catalog, catalog=catalog)))


def check_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise `SchemaMismatchError` if a declared column is missing or has a different type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'missing')}, but declared as {column.type}"
        for column in spec.columns
        if actual_types.get(column.name) != column.type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{spec.name}: {'; '.join(mismatches)}")


def inherit_tables(
    database: OutputFolder, source: str, shrunk: Iterable[TableSpec] = ()
) -> None:
    """Make every table that is not stored in `database` resolve to the one in `source`.

    Pass the tables that may have had rows deleted as `shrunk`, to preserve their identity high-water marks.
    """
    if read_latest_commit(database.location).number:
        return
    state = get_inherited_state(Location(database.spark, source))
    last_ids = dict(state.last_ids)
    for spec in (spec for spec in shrunk if spec.identity):
        (source_max_id,) = (
            read_table(database.spark, source, spec)
            .selectExpr(f"bigint(max({quoted(spec.identity)}))")
            .first()
        )
        last_ids[spec.name] = max_id(source_max_id, last_ids.get(spec.name))
    write_commit(database.location, replace(state, last_ids=last_ids))

"""Maintenance jobs for databases written by other jobs."""

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog import BUSINESS, Catalog
from keelbook.session import run_concurrently
from keelbook.sources.commits import get_inherited_state, read_latest_commit
from keelbook.sources.constants import create_constant_df
from keelbook.sources.file_tables import estimate_file_count, write_sorted
from keelbook.sources.location import Location
from keelbook.sources.outputs import open_output
from keelbook.sources.tables import (
    inherit_tables,
    locate_table,
    read_table,
    get_table_size,
)


def compact_database(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    catalog: Catalog = BUSINESS,
) -> DataFrame:
    """Compact the catalog's tables into plain Parquet folders, sorted by key and indexed for lookups.

    The copies share no files with earlier versions and work with any Parquet reader. Small files from repeated
    appends are merged, and id high-water marks are preserved. Returns each table's file count before and after.
    """
    output = open_output(spark, out, "compact_database", source, catalog)
    source_state = get_inherited_state(Location(spark, source))

    def compact_table(name: str) -> dict[str, object]:
        spec = catalog[name]
        num_files = estimate_file_count(
            get_table_size(locate_table(spark, source, name))
        )
        df = spec.derive(read_table(spark, source, spec))
        rows_per_file = df.count() // num_files
        compacted = output.publish(
            f"{name}.parquet",
            lambda target: write_sorted(df, spec, target, num_files, rows_per_file),
        )
        return {
            "table_name": name,
            "files_before": len(df.inputFiles()),
            "files_after": len(compacted.names()),
        }

    file_counts = run_concurrently(
        spark,
        compact_table,
        [
            name
            for name in catalog
            if catalog[name].stored or name in source_state.tables
        ],
    )
    inherit_tables(output, source)
    return create_constant_df(
        spark, file_counts, "table_name string, files_before int, files_after int"
    )


def read_report(spark: SparkSession, source: str, *, name: str) -> DataFrame:
    """Read a report, such as `orphans` or `rejections/cars`, from a job's output folder."""
    folder = Location(spark, source)
    path = read_latest_commit(folder).reports.get(
        name, f"{folder}/reports/{name}.parquet"
    )
    return spark.read.parquet(Location(spark, path).pattern)

"""Reads stored tables as file streams."""

from math import ceil

from pyspark.sql import DataFrame

from keelbook.catalog import TableSpec
from keelbook.sources.location import Location
from keelbook.sources.outputs import OutputFolder
from keelbook.sources.tables import locate_table, read_table

BACKFILL_BATCHES = 3
MAX_BATCH_BYTES_PER_CORE = 256 << 20


def read_folder_stream(
    folder: Location, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files in `folder` with the declared schema."""
    reader = folder.spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder.pattern)


def read_backfill_stream(
    source: str, spec: TableSpec, output: OutputFolder, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stream all rows of a stored table in about `batches` micro-batches, or more if those would be too large.

    A file stream consumes whole files. A table with enough files is streamed in place; a smaller one
    is first split, in its stored order, into the job's output folder.
    """
    df = read_table(output.spark, source, spec)
    folder = locate_table(output.spark, source, spec.name)
    num_files = len(df.inputFiles())
    feeds = output / "feeds"

    def write_batch_files(target: Location) -> None:
        df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(
            target.path
        )

    if (
        num_files < batches
        or not folder.is_folder()
        or (feeds.location / spec.name).exists()
    ):
        folder = feeds.publish(spec.name, write_batch_files)
        num_files = len(folder.names())
    max_batch_bytes = (
        MAX_BATCH_BYTES_PER_CORE * output.spark.sparkContext.defaultParallelism
    )
    return read_folder_stream(
        folder,
        spec,
        ceil(num_files / max(batches, ceil(folder.size() / max_batch_bytes))),
    )

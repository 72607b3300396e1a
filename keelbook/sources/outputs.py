"""Output folders that publish each result atomically.

Results are written to a hidden staging path and then renamed, and are never overwritten. A job that
is restarted on the same folder therefore skips completed steps and runs only the remaining ones.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelbook.errors import OutputError
from keelbook.sources.location import Location, TemporaryLocation
from keelbook.sources.scratch import get_shared_folder, write_parquet

logger = logging.getLogger(__name__)

RUN_METADATA_FILE = "_run.json"


class OutputFolder:
    """The output folder of a single job."""

    def __init__(self, location: Location) -> None:
        self.location = location
        self.spark = location.spark

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.location / name)

    def publish(self, name: str, write: Callable[[Location], object]) -> Location:
        """Call `write` on a staging location, then rename it to `name`. Skip the write if `name` already exists."""
        target = self.location / name
        if not target.exists():
            staging = TemporaryLocation(self.location, "_staging")
            try:
                write(staging)
                staging.move_to(target)
            except Exception:
                staging.remove()
                raise
        return target

    def publish_together(
        self, name: str, write: Callable[[OutputFolder], object]
    ) -> OutputFolder:
        """Publish a subfolder of results atomically. Nothing is published if `write` raises."""
        return OutputFolder(
            self.publish(name, lambda staging: write(OutputFolder(staging)))
        )

    def publish_text(self, name: str, text: str) -> Location:
        return self.publish(name, lambda staging: staging.write_text(text))

    def publish_table(
        self,
        name: str,
        df: DataFrame,
        *partition_by: str,
        long_texts: bool = False,
        verify: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Publish `df` as `<name>.parquet` and read it back. `verify` checks the staged data before publishing."""

        def read(location: Location) -> DataFrame:
            return self.spark.read.schema(df.schema).parquet(location.pattern)

        def write(staging: Location) -> None:
            write_parquet(df, staging, partition_by, long_texts)
            if verify:
                verify(read(staging))

        return read(self.publish(f"{name}.parquet", write))

    def publish_report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a run report under `reports` to avoid name collisions with database tables."""
        return (self / "reports").publish_table(name, df)

    def record_failure(self, name: str, error: Exception) -> None:
        """Log the failure to publish `name` and write the error message to `<name>.err`."""
        logger.error("could not publish %s in %s", name, self.location, exc_info=error)
        (self.location / f"{name}.err").write_text(f"{type(error).__name__}: {error}\n")

    def table(self, name: str) -> DataFrame:
        """Read a previously published table."""
        return self.spark.read.parquet((self.location / f"{name}.parquet").pattern)


class VersionedOutput:
    """Numbered versions of an output, each published atomically as a subfolder."""

    def __init__(self, folder: OutputFolder) -> None:
        self._folder = folder

    def __getitem__(self, number: int) -> OutputFolder:
        return self._folder / str(number)

    def numbers(self) -> list[int]:
        return sorted(map(int, self._folder.location.names()))

    def latest_number(self, default: int = 0) -> int:
        return max(self.numbers(), default=default)

    def latest(self) -> OutputFolder:
        return self[self.latest_number()]

    def publish(
        self, number: int, write: Callable[[OutputFolder], object]
    ) -> OutputFolder:
        return self._folder.publish_together(str(number), write)


def open_output(
    spark: SparkSession, output_path: str | None, job_name: str, *job_args: object
) -> OutputFolder:
    """Open the folder at `output_path`, or a new one in the cluster's shared folder if it is None.

    The folder must be new, empty, or created by the same job with the same `job_args`. Resuming from any
    other folder would treat unrelated results as this run's output.
    """
    if output_path is None:
        return OutputFolder(TemporaryLocation(get_shared_folder(spark), job_name))
    folder = OutputFolder(Location(spark, output_path))
    run_metadata = json.dumps(
        {
            "job": job_name,
            "arguments": hashlib.sha256(repr(job_args).encode()).hexdigest(),
        }
    )
    metadata_file = folder.location / RUN_METADATA_FILE
    if not metadata_file.exists():
        if folder.location.names():
            raise OutputError(f"{output_path} is not empty; choose a new output folder")
        metadata_file.create_text(run_metadata)
    elif metadata_file.read_text() != run_metadata:
        raise OutputError(
            f"{output_path} belongs to another job or other arguments; choose a new output folder"
        )
    return folder

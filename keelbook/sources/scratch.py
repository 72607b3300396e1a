"""Intermediate tables in the cluster's shared folder. They truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from keelbook.errors import OutputError
from keelbook.sources.location import Location, TemporaryLocation

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark reads thousands of rows per batch, but a batch never spans row groups, so small row groups limit memory use.
LONG_TEXT_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
}

_enclosing_folder: ContextVar[Location] = ContextVar("enclosing_folder")


def write_parquet(
    rows: DataFrame, target: Location, partition_by: Sequence[str], long_texts: bool
) -> None:
    """Write a new Parquet table. Set `long_texts` if the rows contain entire files or documents."""
    rows.write.options(**(LONG_TEXT_OPTIONS if long_texts else {})).partitionBy(
        *partition_by
    ).parquet(target.path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise OutputError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelbook-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


class ScratchFolder:
    """A private folder for intermediate tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = TemporaryLocation(
            _enclosing_folder.get(None) or get_shared_folder(spark), "scratch"
        )

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def save(
        self, rows: DataFrame, *partition_by: str, long_texts: bool = False
    ) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by the written files."""
        location = TemporaryLocation(self._folder, "table")
        write_parquet(rows, location, partition_by, long_texts)
        return rows.sparkSession.read.schema(rows.schema).parquet(location.pattern)

    def save_counted(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Like `save`, but also return the number of written rows that match the SQL `condition`."""
        observation = Observation()
        return (
            self.save(
                rows.observe(observation, expr(f"count_if({condition}) AS count"))
            ),
            observation.get["count"],
        )


def materialize(rows: DataFrame, long_texts: bool = False) -> DataFrame:
    """Write `rows` to scratch storage to avoid recomputation. The files are left in place for lazy reads."""
    return ScratchFolder(rows.sparkSession).save(rows, long_texts=long_texts)


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block, invalidating DataFrames that depend on it."""
    folder = TemporaryLocation(get_shared_folder(spark), "scratch")
    token = _enclosing_folder.set(folder)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        folder.remove()

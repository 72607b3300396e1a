"""Exactly-once Parquet sinks for `foreachBatch`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from keelbook.operators.relational import last_per_key
from keelbook.session import default_settings
from keelbook.sources.constants import create_empty_df
from keelbook.sources.outputs import OutputFolder
from keelbook.streaming.keys import cluster_by_key

BATCH_ID = "_batch"
DELTAS_PER_COMPACTION = 32

# Without a watermark, state grows with the number of groups, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table with one published folder per batch, so a batch's cost depends only on its changes.

    `resolve` reduces all row versions to the current ones. After `changes_per_copy` deltas, a batch
    compacts the table into a full snapshot; readers start from the latest snapshot. Writes are idempotent:
    a batch replayed after a restart finds its folder and writes nothing. With a `lookup_key`, deltas are
    sorted by it and full snapshots are clustered by it.
    """

    folder: OutputFolder
    ddl: str
    resolve: Callable[[DataFrame], DataFrame] | None = None
    changes_per_copy: int = DELTAS_PER_COMPACTION
    lookup_key: str | None = None

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write the new or changed rows of a batch, compacting the table when due."""
        deltas = [name for name in self._parts(batch_id) if "-changes" in name]
        if self.resolve and len(deltas) >= self.changes_per_copy:
            self.replace(
                batch_id,
                self.resolve(
                    _with_batch_id(rows, batch_id).unionByName(self.versions(batch_id))
                ),
            )
        else:
            self._publish(
                batch_id,
                "changes",
                rows.sortWithinPartitions(self.lookup_key) if self.lookup_key else rows,
            )

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Write a full snapshot of the table as of the end of a batch."""
        self._publish(
            batch_id,
            "full",
            cluster_by_key(rows, self.lookup_key) if self.lookup_key else rows,
        )

    def versions(self, before_batch: int | None = None) -> DataFrame:
        """Return the stored row versions, including superseded ones, each with the `BATCH_ID` that wrote it."""
        spark = self.folder.spark
        ddl = f"{self.ddl}, {BATCH_ID} bigint"
        paths = [
            (self.folder.location / name).pattern for name in self._parts(before_batch)
        ]
        return (
            spark.read.schema(ddl).parquet(*paths)
            if paths
            else create_empty_df(spark, ddl)
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current table, or its state just before the given batch."""
        versions = self.versions(before_batch)
        return (self.resolve(versions) if self.resolve else versions).drop(BATCH_ID)

    def _parts(self, before_batch: int | None) -> list[str]:
        names = self.folder.location.names()
        names = [
            name
            for name in names
            if before_batch is None or int(name.partition("-")[0]) < before_batch
        ]
        return names[
            max(
                (index for index, name in enumerate(names) if "-full" in name),
                default=0,
            ) :
        ]

    def _publish(self, batch_id: int, kind: str, rows: DataFrame) -> None:
        name = f"{batch_id:010d}-{kind}"
        if (self.folder.location / f"{name}.parquet").exists():
            # A stateful query commits its state only when its output is evaluated, so evaluate the replayed batch.
            rows.write.format("noop").mode("append").save()
        else:
            self.folder.publish_table(name, _with_batch_id(rows, batch_id))


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))


def keep_latest_by(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `resolve` function that keeps the version from the latest batch for each key."""
    return lambda versions: last_per_key(versions, key, [BATCH_ID])


@dataclass(frozen=True)
class MaintainedTable:
    """A stream, its `foreachBatch` handler, and the table that it maintains."""

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    table: BatchTable
    output: OutputFolder

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint, with the options of `DataStreamWriter.trigger`."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.on_batch
        )
        writer = writer.option(
            "checkpointLocation", (self.output.location / "progress").path
        )
        with default_settings(self.stream.sparkSession, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def maintain_aggregate(
    totals: DataFrame, key: Sequence[str], output: OutputFolder, name: str
) -> MaintainedTable:
    """Materialize a streaming aggregation as the table `name`. Each batch upserts only the groups it changed."""
    table = BatchTable(
        output / name, totals.schema.toNullable().toDDL(), keep_latest_by(*key)
    )
    return MaintainedTable(
        totals, lambda rows, batch_id: table.add(batch_id, rows), table, output
    )

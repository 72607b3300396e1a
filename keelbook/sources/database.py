"""An output database that commits tables, identity high-water marks and reports atomically, without renames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame

from keelbook.catalog import TableSpec
from keelbook.sources.commits import (
    get_inherited_state,
    read_latest_commit,
    write_commit,
)
from keelbook.sources.file_tables import FileTable
from keelbook.sources.location import Location, TemporaryLocation, escape_glob
from keelbook.sources.manifests import Manifest
from keelbook.sources.outputs import OutputFolder
from keelbook.sources.tables import read_location


class Database:
    """A database backed by a job's output folder. Until the job's first commit, it exposes the tables of `source`.

    Every write goes to a unique path that becomes visible only on commit, so uncommitted files from an
    interrupted run are never read.
    """

    def __init__(self, output: OutputFolder, source: str) -> None:
        self.spark = output.spark
        self._folder = output.location
        self._source = Location(output.spark, source)
        self._data = self._folder / "data"
        self._reports = {}
        self._lock = Lock()
        self._state = read_latest_commit(self._folder)
        if not self._state.number:
            self._state = write_commit(self._folder, get_inherited_state(self._source))

    @property
    def log(self) -> Sequence[Mapping[str, object]]:
        """This job's commit records, used to identify completed work on restart."""
        return self._state.log

    def holds(self, spec: TableSpec) -> bool:
        return spec.name in self._state.tables

    def read(self, spec: TableSpec, *extra_columns: str) -> DataFrame:
        """Read a table's latest committed version. A table not marked `stored` is empty until first written."""
        location = self._locate(spec)
        return (
            read_location(location, spec, *extra_columns)
            if location
            else self.open(spec).read([], *extra_columns)
        )

    def open(self, spec: TableSpec) -> FileTable:
        """Open a table's latest committed version for modification."""
        location = self._locate(spec)
        table = (
            FileTable.at(location, spec, self._data)
            if location
            else FileTable.empty(spec, self._data)
        )
        return table.having_used(self._state.last_ids.get(spec.name))

    def stage(
        self, spec: TableSpec, transform: Callable[[FileTable], FileTable]
    ) -> FileTable:
        """Apply `transform` and stage the result without publishing it. Later calls and restarts reuse the staged table."""
        if spec.name in self._state.staged:
            return FileTable(
                spec,
                Manifest.at(Location(self.spark, self._state.staged[spec.name])),
                self._data,
            )
        table = transform(self.open(spec))
        with self._lock:
            self._advance(staged={**self._state.staged, spec.name: self._save(table)})
        return table

    def add_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a run report for the next commit to publish, and return a DataFrame that reads it back."""
        location = TemporaryLocation(self._folder / "reports", name)
        df.write.parquet(location.path)
        self._reports[name] = location.path
        return self.spark.read.schema(df.schema).parquet(location.pattern)

    def report(self, name: str, schema_ddl: str) -> DataFrame:
        """Read a committed report."""
        return self.spark.read.schema(schema_ddl).parquet(
            escape_glob(self._state.reports[name])
        )

    def commit(self, tables: Iterable[FileTable], **log_record: object) -> None:
        """Publish `tables`, their identity high-water marks and pending reports, and append `log_record` to the log."""
        state, tables = self._state, {table.spec.name: table for table in tables}
        last_ids = {
            name: table.manifest.last_id
            for name, table in tables.items()
            if table.spec.identity
        }
        self._advance(
            tables={
                **state.tables,
                **{name: self._save(table) for name, table in tables.items()},
            },
            last_ids={**state.last_ids, **last_ids},
            reports={**state.reports, **self._reports},
            log=[*state.log, log_record],
        )

    def _locate(self, spec: TableSpec) -> Location | None:
        if self.holds(spec):
            return Location(self.spark, self._state.tables[spec.name])
        return self._source / f"{spec.name}.parquet" if spec.stored else None

    def _save(self, table: FileTable) -> str:
        return table.manifest.save(self._folder / "manifests", table.spec.name).path

    def _advance(self, **changes: object) -> None:
        self._state = write_commit(self._folder, replace(self._state, **changes))

"""Manifests list the Parquet files in a table version, so that later versions can reuse unchanged files.

Like Spark's file index, a manifest holds one small metadata entry per file and no row data.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from keelbook.sources.location import Location, TemporaryLocation, escape_glob

MANIFEST_NAME = "manifest.json"


@dataclass(frozen=True)
class DataFile:
    """Metadata for a data file whose key ordinals range from `low` to `high`.

    In a bucketed table, each file belongs to one `bucket`, and `digest` is the sum of its row hashes.
    `inserted` and `updated` count the file's rows affected by the latest change to the table.
    """

    uri: str
    size: int
    rows: int
    low: int | None
    high: int | None
    bucket: int | None = None
    digest: int = 0
    inserted: int = 0
    updated: int = 0

    @property
    def path(self) -> str:
        return unquote(self.uri)


@dataclass(frozen=True)
class Manifest:
    """A table's `files`, with the schema, `key` and `identity` column used to compute their statistics.

    `buckets` is 0 unless the table is bucketed. `last_id` is the high-water mark of the identity column,
    and `deleted` counts the rows removed by the latest change.
    """

    ddl: str
    key: tuple[str, ...]
    identity: str | None
    files: tuple[DataFile, ...] = ()
    buckets: int = 0
    last_id: int | None = None
    deleted: int = 0

    @property
    def rows(self) -> int:
        return sum(file.rows for file in self.files)

    @property
    def size(self) -> int:
        return sum(file.size for file in self.files)

    @property
    def inserted(self) -> int:
        return sum(file.inserted for file in self.files)

    @property
    def updated(self) -> int:
        return sum(file.updated for file in self.files)

    def settled(self) -> Manifest:
        """Return a copy with the insert, update and delete counts reset for the next change."""
        return replace(
            self,
            files=tuple(replace(file, inserted=0, updated=0) for file in self.files),
            deleted=0,
        )

    def without_buckets(self) -> Manifest:
        """Return a copy with bucketing metadata cleared, preserving the files and their key ranges."""
        return replace(
            self,
            files=tuple(replace(file, bucket=None, digest=0) for file in self.files),
            buckets=0,
        )

    def having_used(self, *ids: int | None) -> Manifest:
        return replace(self, last_id=max_id(self.last_id, *ids))

    def scan(self, spark: SparkSession, files: Iterable[DataFile]) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(
            *(escape_glob(file.path) for file in files)
        )

    def save(self, folder: Location, table: str) -> Location:
        location = TemporaryLocation(folder, table) / MANIFEST_NAME
        location.create_text(json.dumps(asdict(self)))
        return location

    @classmethod
    def at(cls, location: Location) -> Manifest | None:
        """Load the manifest at `location`, or return None if the table is a plain Parquet file or folder."""
        if not location.path.endswith(f"/{MANIFEST_NAME}"):
            return None
        fields = json.loads(location.read_text())
        files = tuple(DataFile(**entry) for entry in fields["files"])
        return cls(**fields | {"key": tuple(fields["key"]), "files": files})


def max_id(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)

"""Path utilities for any file system that Spark supports. Intended only for metadata and small marker files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from keelbook.errors import OutputError

WILDCARDS = r"[\\\[\]{}*?]"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(WILDCARDS, r"\\\g<0>", path)


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        return escape_glob(self.path)

    @property
    def path_in_system(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding hidden entries that Spark's readers ignore."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_entries(self) -> Iterator[Location]:
        """Recursively yield the files and folders whose names start with `_` or `.`."""
        pattern = self.pattern
        path_class = self.spark._jvm.org.apache.hadoop.fs.Path
        while self._system.globStatus(path_class(f"{pattern}/*")):
            for entry in self._system.globStatus(path_class(f"{pattern}/[_.]*")):
                yield Location(self.spark, entry.getPath().toString())
            pattern += "/*"

    def steps_from(self, ancestor: Location) -> list[str]:
        """Return the components of this path relative to `ancestor`."""
        return self.path.removeprefix(ancestor.path).strip("/").split("/")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        self.write_text(text, overwrite=False)

    def write_text(self, text: str, overwrite: bool = True) -> None:
        stream = self._system.create(self._path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def copy_to(self, target: Location) -> None:
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        if not copy(
            self._system, self._path, target._system, target._path, False, hadoop_conf
        ):
            raise OutputError(f"could not copy {self} to {target}")

    def move_to(self, target: Location) -> None:
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OutputError(f"could not move {self} to {target}")


class TemporaryLocation(Location):
    """A location with a unique random name. Only temporary locations support deletion."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

"""Discovers snapshot files, routes each to a table by file name, and splits it into JSON objects.

The files come from a filesystem folder or from a table with one row per file. Either way, they are
parsed on the executors that read them; only a file too large for one task is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, sort_array

from keelbook.catalog import BUSINESS, Catalog, ColumnSpec, TableSpec
from keelbook.errors import DeclarationError
from keelbook.functions.json_values import numeric_fields_pattern
from keelbook.functions.sql import constant_sql, literal
from keelbook.sources.json_arrays import parse_arrays
from keelbook.sources.location import Location
from keelbook.sources.scratch import ScratchFolder
from keelbook.sources.snapshot_folder import (
    may_hold_large_values,
    read_folder,
    with_large_files_cut,
    with_large_values_cut,
)
from keelbook.sources.tables import (
    locate_table,
    read_table,
    make_repartitioner,
    get_table_size,
)

# Snapshot 0 holds corrections and new rows; every higher number is a full export. FIRST_SNAPSHOT and
# LATEST_SNAPSHOT are the job defaults.
INBOX_SNAPSHOT = 0
FIRST_SNAPSHOT = 1
LATEST_SNAPSHOT = 3

NAME_PATTERN = r"\[(?<schema>[^\[\]]+)\]\.\[(?<table>[^\[\]]+)\]\.json\z"

FILE_TABLE = TableSpec(
    "files",
    "snapshot_files",
    (
        ColumnSpec("file_path", "string"),
        ColumnSpec("snapshot_no", "int"),
        ColumnSpec("file_text", "string"),
    ),
)
SUPPLEMENT_TABLE = replace(FILE_TABLE, name="snapshot_supplement")
DATED_FILE_TABLE = replace(
    FILE_TABLE, columns=(*FILE_TABLE.columns, ColumnSpec("written_at", "timestamp_ntz"))
)

# Output columns of `SnapshotFiles.entries`. The underscore prefix avoids collisions with table columns.
SNAPSHOT = "_snapshot_no"
TABLE = "_table_name"
FILE_PATH = "_file_path"
POSITION = "_position"
FIELDS = "_fields"
BROKEN_TEXT = "_broken_text"
FILE_ORDER = (FILE_PATH, POSITION)


@dataclass(frozen=True)
class SnapshotFiles:
    """Routed files: `file_path`, `snapshot_no`, `file_text`, the parsed schema and table names, and the target table."""

    files: DataFrame
    catalog: Catalog
    folder: Location | None = None
    cut: Callable[[DataFrame], DataFrame] | None = None
    spread: Callable[[DataFrame], DataFrame] | None = None

    def of(self, *tables: str) -> SnapshotFiles:
        """Filter to the files of the given tables."""
        return self.where(
            col(TABLE).isin([self.catalog[table].name for table in tables])
        )

    def numbered(self, *snapshots: int) -> SnapshotFiles:
        """Filter to the files of the given snapshots."""
        return self.where(col("snapshot_no").isin(list(snapshots)))

    def without_inbox(self) -> SnapshotFiles:
        """Filter to the files of full snapshots."""
        return self.after(INBOX_SNAPSHOT)

    def after(self, snapshot: int) -> SnapshotFiles:
        """Filter to the files of snapshots newer than `snapshot`."""
        return self.where(col("snapshot_no") > snapshot)

    def where(self, condition: Column) -> SnapshotFiles:
        return replace(self, files=self.files.where(condition))

    def without(self, known_files: DataFrame) -> SnapshotFiles:
        """Exclude the files whose `file_path` is in `known_files`."""
        return replace(
            self, files=self.files.join(known_files, "file_path", "left_anti")
        )

    def numbers(self) -> list[int]:
        """Return the distinct snapshot numbers in ascending order."""
        return self.files.agg(sort_array(collect_set("snapshot_no"))).first()[0]

    def separated(self, scratch: ScratchFolder) -> SnapshotFiles:
        """Partition the files by table, so that `of` can prune the files of other tables.

        A folder already supports pruning. A file table is partitioned once, instead of being scanned per table.
        """
        if self.folder:
            return self
        routed_df = self.files.where(col(TABLE).isNotNull())
        return SnapshotFiles(
            scratch.save(routed_df, TABLE, long_texts=True), self.catalog, cut=self.cut
        )

    def tables(self) -> list[str]:
        """Return the sorted names of the tables that have files."""
        return self.files.agg(sort_array(collect_set(TABLE))).first()[0]

    def entries(self) -> DataFrame:
        """Return one row per JSON object in the files that are routed to a table.

        A file without objects yields one row with a null position, so that it is still accounted for.
        `BROKEN_TEXT` holds the text of a file that is not exactly one JSON array of objects.
        """
        exploded_df = self._parsed().selectExpr(
            "*", f"posexplode_outer(objects) AS (index, {FIELDS})"
        )
        return exploded_df.selectExpr(
            f"snapshot_no AS {SNAPSHOT}",
            TABLE,
            f"file_path AS {FILE_PATH}",
            f"first_position + index AS {POSITION}",
            FIELDS,
            BROKEN_TEXT,
        )

    def inventory(self) -> DataFrame:
        """Return each file's status: `skipped`, `unknown_table`, `broken`, or `read` with its `object_count`."""
        file_columns = ("file_path", "snapshot_no", "schema_name", "table_name")
        counts_df = (
            self._parsed()
            .groupBy(*file_columns)
            .agg(F.sum(array_size("objects")).alias("object_count"))
        )
        routed_df = counts_df.selectExpr(
            *file_columns,
            "if(object_count IS NULL, 'broken', 'read') AS status",
            "object_count",
        )
        unrouted_df = self.files.where(col(TABLE).isNull()).selectExpr(
            *file_columns,
            "if(table_name IS NULL, 'skipped', 'unknown_table') AS status",
            "bigint(NULL) AS object_count",
        )
        return routed_df.unionByName(unrouted_df)

    def _parsed(self) -> DataFrame:
        text_df = self.files.where(col(TABLE).isNotNull())
        text_df = text_df.selectExpr(
            "*", "0 AS first_position", "false AS known_broken"
        )
        for transform in filter(None, (self.cut, self.spread)):
            text_df = transform(text_df)
        patterns = {
            spec.name: numeric_fields_pattern(
                column.name for column in spec.columns if column.type == "string"
            )
            for spec in self.catalog.values()
        }
        pattern = f"{constant_sql(patterns, 'map<string, string>')}[{TABLE}]"
        replacement = literal('$1"$2"')
        json_text = f"if(known_broken, NULL, regexp_replace(file_text, {pattern}, {replacement}))"
        broken_text = (
            f"if(objects IS NULL, make_valid_utf8(file_text), NULL) AS {BROKEN_TEXT}"
        )
        return parse_arrays(text_df, "file_path", json_text).selectExpr(
            "* EXCEPT (file_text)", broken_text
        )


def open_snapshots(
    spark: SparkSession,
    source: str | None = None,
    *,
    folder: str | None = None,
    snapshot: int | None = None,
    catalog: Catalog = BUSINESS,
    file_filter: str = "*",
    pattern: str = NAME_PATTERN,
    recursive: bool = True,
    file_table: str = FILE_TABLE.name,
    arrived_before: datetime | None = None,
) -> SnapshotFiles:
    """Load the files in the `file_table` of `source`, optionally filtered by `snapshot` and `arrived_before`.

    If `folder` is given, it is read instead of that table and treated as a single snapshot.
    """
    routing_args = (catalog, file_filter, pattern, recursive)
    if folder:
        root = Location(spark, folder)
        files = read_folder(root, FIRST_SNAPSHOT if snapshot is None else snapshot)
        routed = replace(
            route_files(files, *routing_args, path="dataset_path"),
            folder=root,
            cut=with_large_files_cut,
        )
    elif source:
        spec = replace(
            DATED_FILE_TABLE if arrived_before else FILE_TABLE, name=file_table
        )
        files = read_table(spark, source, spec)
        if arrived_before:
            files = files.where(f"written_at < TIMESTAMP_NTZ '{arrived_before}'").drop(
                "written_at"
            )
        is_large = may_hold_large_values(
            get_table_size(locate_table(spark, source, file_table))
        )
        transforms = {
            "cut": with_large_values_cut if is_large else None,
            "spread": make_repartitioner(spark, source, spec),
        }
        routed = replace(route_files(files, *routing_args), **transforms)
    else:
        raise DeclarationError(
            "name either a source with a file table or a folder of snapshot files"
        )
    return routed if snapshot is None else routed.numbered(snapshot)


def route_files(
    files: DataFrame,
    catalog: Catalog = BUSINESS,
    file_filter: str = "*",
    pattern: str = NAME_PATTERN,
    recursive: bool = True,
    path: str = "file_path",
) -> SnapshotFiles:
    """Keep the files whose name matches the `file_filter` glob, and resolve each one's target table.

    `pattern` is a Java regular expression with the named groups `schema` and `table`. It is searched for in
    the column named by `path`.
    """
    if not recursive:
        files = files.where(f"NOT contains({path}, '/')")
    if file_filter != "*":
        files = files.where(
            f"substring_index({path}, '/', -1) LIKE {literal(_glob_to_like_pattern(file_filter))}"
        )

    full_path_pattern = literal(rf"(?s)\A.*?(?:{pattern}).*\z")
    names_sql = f"split(lower(regexp_replace({path}, {full_path_pattern}, {literal('${schema}]${table}')})), ']', 2)"
    table_lookup = {
        f"{spec.schema}]{spec.own_name}".lower(): spec.name for spec in catalog.values()
    }
    routed_df = files.selectExpr(
        "*", f"if({path} RLIKE {literal(pattern)}, {names_sql}, NULL) AS names"
    ).selectExpr(
        *files.columns,
        "names[0] AS schema_name",
        "names[1] AS table_name",
        f"{constant_sql(table_lookup, 'map<string, string>')}[array_join(names, ']')] AS {TABLE}",
    )
    return SnapshotFiles(routed_df, catalog)


def _glob_to_like_pattern(glob_pattern: str) -> str:
    return (
        re.sub(r"[\\%_]", r"\\\g<0>", glob_pattern).replace("*", "%").replace("?", "_")
    )

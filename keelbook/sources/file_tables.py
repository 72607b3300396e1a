"""A copy-on-write table. Each operation writes new files and returns a new table; existing files are immutable.

Two layouts are supported. Files sorted by key can be pruned by their key ranges. Files bucketed by key
can be joined without a shuffle, and their digests identify the buckets that differ from a source.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.catalog import TableSpec
from keelbook.functions.sql import constant_sql, literal, quoted, row_digest_sql
from keelbook.operators.merge import ACTION
from keelbook.operators.slicing import SLICE, SlicePlan
from keelbook.sources.location import Location, TemporaryLocation
from keelbook.sources.manifests import DataFile, Manifest
from keelbook.sources.tables import read_location

FILE = "_file"
FILE_SQL = f"_metadata.file_path AS {FILE}"

# File count and file size both scale with the square root of the table size. Tables below this size use one file.
SINGLE_FILE_BYTES = 128 << 10
MAX_FILES = 1 << 16

# Bucketing is dropped once the target file count reaches this multiple of the bucket count.
MAX_GROWTH_FACTOR = 4

# Prior for the average row size, since estimates from tables with fewer rows are unreliable.
TYPICAL_ROWS, TYPICAL_ROW_BYTES = 1000, 100

# Key lookups read whole row groups, using statistics and Bloom filters to skip those that cannot match.
ROWS_PER_GROUP = 100_000
BLOOM_FILTER_FPP = 0.0005

# A catalog table's location cannot be escaped, so glob expansion must be disabled for it.
GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class FileTable:
    """A table defined by its spec and manifest. New files are written under `home`."""

    spec: TableSpec
    manifest: Manifest
    home: Location

    @classmethod
    def empty(cls, spec: TableSpec, home: Location) -> FileTable:
        return cls(spec, Manifest(spec.ddl, get_sort_key(spec), spec.identity), home)

    @classmethod
    def at(cls, location: Location, spec: TableSpec, home: Location) -> FileTable:
        """Load the table at `location`. If no manifest matches `spec`, scan the keys to compute file statistics."""
        table = cls.empty(spec, home)
        stored = Manifest.at(location)
        if stored and (stored.ddl, stored.key, stored.identity) == (
            spec.ddl,
            get_sort_key(spec),
            spec.identity,
        ):
            return replace(table, manifest=stored.settled())
        return table._with_files(
            read_location(location, spec, "_metadata", f"'NONE' AS {ACTION}")
        )

    @property
    def spark(self) -> SparkSession:
        return self.home.spark

    @property
    def files(self) -> Sequence[DataFile]:
        return self.manifest.files

    def having_used(self, *ids: int | None) -> FileTable:
        """Return a copy with the identity high-water mark advanced to cover `ids`."""
        return replace(self, manifest=self.manifest.having_used(*ids))

    def files_at(self, uris: Collection[str]) -> list[DataFile]:
        """Return the data files matching `uris`, which are values of the `FILE` column."""
        uri_set = set(uris)
        return [file for file in self.files if file.uri in uri_set]

    def read(self, files: Sequence[DataFile], *extra: str) -> DataFrame:
        """Read the stored columns of `files`, followed by `extra` SQL expressions such as `FILE_SQL`."""
        return self.spec.select(self.manifest.scan(self.spark, files), *extra)

    def with_actions(self, *extra: str) -> DataFrame:
        """Return all rows with their computed columns and the `ACTION` applied by the latest change."""
        changed_files = [file for file in self.files if file.inserted or file.updated]
        unchanged_files = [
            file for file in self.files if not (file.inserted or file.updated)
        ]
        action_manifest = replace(
            self.manifest, ddl=f"{self.spec.ddl}, {ACTION} string"
        )
        df = self.spec.derive(
            action_manifest.scan(self.spark, changed_files), ACTION, *extra
        )
        if unchanged_files:
            df = df.union(
                self.spec.derive(
                    self.manifest.scan(self.spark, unchanged_files), "'NONE'", *extra
                )
            )
        return df

    def files_that_may_hold(self, rows: DataFrame) -> Sequence[DataFile]:
        """Return the files that may contain a key from `rows`, pruning by key range without opening them.

        The min and max keys of `rows` are computed per bucket, or per interval between file boundaries.
        """
        candidate_files = [file for file in self.files if file.low is not None]
        if len(candidate_files) < 2:
            return candidate_files
        ordinal = _key_ordinal_sql(self.spec)
        if self.manifest.buckets:
            sliced_df = rows.withColumn(
                SLICE, F.expr(bucket_sql(self.spec, self.manifest.buckets))
            )
        else:
            bounds = sorted(
                {
                    bound
                    for file in candidate_files
                    for bound in (file.low, file.high + 1)
                    if bound < 2**63
                }
            )
            splits = bounds[:: ceil(len(bounds) / (2 * MAX_FILES))]
            sliced_df = SlicePlan(
                "true", ordinal, constant_sql(splits, "array<bigint>"), len(splits)
            ).assign(rows)
        ranges_df = sliced_df.groupBy(SLICE).agg(
            F.expr(f"min({ordinal})"), F.expr(f"max({ordinal})")
        )
        ranges = {
            slice_id: (low, high)
            for slice_id, low, high in ranges_df.collect()
            if low is not None
        }
        sorted_ranges = sorted(ranges.values())

        def overlaps(file: DataFile) -> bool:
            candidates = (
                sorted_ranges
                if file.bucket is None
                else [ranges[file.bucket]] if file.bucket in ranges else []
            )
            index = bisect_left(
                candidates, file.low, key=lambda key_range: key_range[1]
            )
            return index < len(candidates) and candidates[index][0] <= file.high

        return list(filter(overlaps, candidate_files))

    def file_count(self, rows: int) -> int:
        """Return the target file or bucket count for the given row count. Always a power of two."""
        row_bytes = (self.manifest.size + TYPICAL_ROWS * TYPICAL_ROW_BYTES) / (
            self.manifest.rows + TYPICAL_ROWS
        )
        return estimate_file_count(int(rows * row_bytes))

    def has_buckets_for(self, rows: int) -> bool:
        """Return whether the table has enough buckets to process the given row count with one task per bucket."""
        return self.file_count(rows) < MAX_GROWTH_FACTOR * self.manifest.buckets

    def rewritten(
        self, old_files: Sequence[DataFile], rows: DataFrame, row_delta: int = 0
    ) -> FileTable:
        """Return the table with `old_files` replaced by `rows`, which must have an `ACTION` column.

        `row_delta` is the estimated change in row count. A table that outgrows its buckets retains its
        other files and stays unbucketed until the next sync.
        """
        expected_rows = sum(file.rows for file in old_files) + row_delta
        total_rows = max(self.manifest.rows + row_delta, 1)
        if not (old_files or expected_rows):
            return self
        if self.has_buckets_for(total_rows):
            buckets = self.manifest.buckets
            rows_per_file = (
                max((file.rows for file in old_files), default=0)
                + max(row_delta, 0) // buckets
            )
            return self.rewritten_buckets(
                old_files,
                repartition_by_bucket(rows, self.spec, buckets),
                buckets,
                rows_per_file,
            )
        folder = TemporaryLocation(self.home, self.spec.name)
        num_files = max(
            round(self.file_count(total_rows) * expected_rows / total_rows), 1
        )
        write_sorted(
            self.spec.derive(rows, ACTION),
            self.spec,
            folder,
            num_files,
            expected_rows // num_files,
        )
        table = self._swapped(old_files, folder, buckets=0)
        return replace(table, manifest=table.manifest.without_buckets())

    def rewritten_buckets(
        self,
        old_files: Sequence[DataFile],
        rows: DataFrame,
        buckets: int,
        rows_per_file: int,
    ) -> FileTable:
        """Like `rewritten`, for rows with one partition per bucket. To change the bucket count, replace all files."""
        folder = TemporaryLocation(self.home, self.spec.name)
        bucket_cols = list(get_bucket_columns(self.spec))
        writer = _with_bucket_columns(self.spec.derive(rows, ACTION), self.spec).write
        options = _get_parquet_lookup_options(
            self.spec, rows_per_file, get_sort_key(self.spec)[0]
        ) | {GLOB_PATHS_OPTION: False}
        with _temporary_external_table(self.spark) as name:
            writer.bucketBy(buckets, bucket_cols).sortBy(bucket_cols).saveAsTable(
                name, "parquet", path=folder.path, **options
            )
        return self._swapped(old_files, folder, buckets)

    @contextmanager
    def bucketed_scan(self, files: Sequence[DataFile]) -> Iterator[DataFrame]:
        """Yield a scan of `files` that includes the bucket columns, so Spark can join on them without a shuffle."""
        if not files:
            yield _with_bucket_columns(self.read(files), self.spec)
            return
        folders, _, file_names = zip(*(file.path.rpartition("/") for file in files))
        bucket_cols = get_bucket_columns(self.spec)
        extra_ddl = "".join(
            f", {quoted(column)} string"
            for column in bucket_cols
            if column not in self.spec.column_names
        )
        partitions = (
            f"PARTITION (_folder = {n}) LOCATION {literal(path)}"
            for n, path in enumerate(dict.fromkeys(folders))
        )
        with _temporary_external_table(self.spark) as name:
            self.spark.sql(
                f"""CREATE TABLE {name} ({self.spec.ddl}{extra_ddl}, _folder int) USING parquet PARTITIONED BY (_folder)
                CLUSTERED BY ({", ".join(map(quoted, bucket_cols))}) INTO {self.manifest.buckets} BUCKETS
                OPTIONS ({GLOB_PATHS_OPTION} false) LOCATION {literal(folders[0])}"""
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(partitions)}")
            yield self.spark.table(name).where(
                f"_metadata.file_name IN ({', '.join(map(literal, file_names))})"
            )

    def _swapped(
        self, old_files: Sequence[DataFile], folder: Location, buckets: int
    ) -> FileTable:
        removed, before = set(old_files), self.manifest
        retained = replace(
            before,
            files=tuple(file for file in self.files if file not in removed),
            buckets=buckets,
        )
        written_df = self.spark.read.schema(
            f"{self.spec.ddl}, {ACTION} string"
        ).parquet(folder.pattern)
        after = replace(self, manifest=retained)._with_files(written_df).manifest
        deleted = (
            before.deleted
            + (before.rows - before.inserted)
            - (after.rows - after.inserted)
        )
        return replace(self, manifest=replace(after, deleted=deleted))

    def _with_files(self, rows: DataFrame) -> FileTable:
        """Compute statistics for the source files of `rows` and add those files to the manifest."""
        spec = self.spec
        ordinal = _key_ordinal_sql(self.spec)
        stat_exprs = {
            "rows": "count(*)",
            "low": f"min({ordinal})",
            "high": f"max({ordinal})",
            "inserted": f"count_if({ACTION} = 'INSERT')",
            "updated": f"count_if({ACTION} = 'UPDATE')",
            "bucket": (
                f"min({bucket_sql(spec, self.manifest.buckets)})"
                if self.manifest.buckets
                else "NULL"
            ),
            "digest": digest_sql(spec) if self.manifest.buckets else "0",
            "last_id": (
                f"bigint(max({quoted(spec.identity)}))" if spec.identity else "NULL"
            ),
        }
        by_file = rows.groupBy(
            F.expr("_metadata.file_path AS uri"), F.expr("_metadata.file_size AS size")
        )
        stats_df = by_file.agg(
            *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in stat_exprs.items())
        )
        entries = [entry.asDict() for entry in sorted(stats_df.collect())]
        manifest = self.manifest.having_used(
            *[entry.pop("last_id") for entry in entries]
        )
        files = tuple(
            DataFile(**entry | {"digest": int(entry["digest"])}) for entry in entries
        )
        return replace(self, manifest=replace(manifest, files=manifest.files + files))


def get_sort_key(spec: TableSpec) -> tuple[str, ...]:
    """Return the columns used to sort or bucket a table's files."""
    return spec.merge_key or spec.primary_key or (spec.columns[0].name,)


def estimate_file_count(size: int) -> int:
    """Return the target file count for a table of `size` bytes."""
    return min(1 << isqrt(size // SINGLE_FILE_BYTES).bit_length(), MAX_FILES)


def write_sorted(
    rows: DataFrame, spec: TableSpec, target: Location, files: int, rows_per_file: int
) -> None:
    """Write the given number of sorted, range-partitioned files, optimised for key and foreign key lookups."""
    sort_cols = [F.expr(expr) for expr in spec.key_sql(get_sort_key(spec))]
    sorted_df = rows.repartitionByRange(files, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.options(**_get_parquet_lookup_options(spec, rows_per_file)).parquet(
        target.path
    )


def get_bucket_columns(spec: TableSpec) -> dict[str, str]:
    """Map bucket column names to SQL expressions. String matching is not exact, so strings need a normalised copy."""
    columns = map(spec.column, get_sort_key(spec))
    return {
        (
            f"_folded_{col.name}" if col.type == "string" else col.name
        ): col.comparable_sql()
        for col in columns
    }


def bucket_sql(spec: TableSpec, buckets: int) -> str:
    """Return SQL for the bucket ID that Spark assigns to a row."""
    return f"pmod(hash({', '.join(get_bucket_columns(spec).values())}), {buckets})"


def digest_sql(spec: TableSpec) -> str:
    """Return SQL for an aggregate digest that matches for two datasets if merging them would be a no-op."""
    key = get_sort_key(spec)
    value_cols = (
        quoted(name) for name in spec.column_names if name not in (*key, spec.identity)
    )
    return row_digest_sql([*spec.key_sql(key), *value_cols])


def repartition_by_bucket(rows: DataFrame, spec: TableSpec, buckets: int) -> DataFrame:
    """Add the columns from `get_bucket_columns` and repartition into one partition per bucket."""
    return _with_bucket_columns(rows, spec).repartition(
        buckets, *map(quoted, get_bucket_columns(spec))
    )


def _with_bucket_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    missing_cols = (
        f"{expr} AS {quoted(name)}"
        for name, expr in get_bucket_columns(spec).items()
        if name not in rows.columns
    )
    return rows.selectExpr("*", *missing_cols)


def _key_ordinal_sql(spec: TableSpec) -> str:
    """Return SQL for a bigint that is non-decreasing in the leading key column. Strings use their first seven bytes."""
    column = spec.column(get_sort_key(spec)[0])
    expr = column.comparable_sql()
    if column.is_integer:
        return f"bigint({expr})"
    if column.type == "string":
        return f"bigint(conv(hex(rpad(binary({expr}), 7, X'00')), 16, 10))"
    return (
        f"bigint(unix_date(date({expr})))"
        if column.type in ("date", "timestamp_ntz")
        else "0L"
    )


def _get_parquet_lookup_options(
    spec: TableSpec, rows_per_file: int, *extra_cols: str
) -> dict[str, object]:
    """Return Parquet options for small row groups, with Bloom filters on foreign keys, links and `extra_cols`."""
    columns = {
        *extra_cols,
        *(key.columns[0] for key in (*spec.foreign_keys, *spec.links)),
    }
    bloom = {
        "enabled": True,
        "expected.ndv": min(max(rows_per_file, 1), ROWS_PER_GROUP),
        "fpp": BLOOM_FILTER_FPP,
    }
    options = {
        f"parquet.bloom.filter.{setting}#{name}": value
        for name in columns
        for setting, value in bloom.items()
    }
    return {"parquet.block.row.count.limit": ROWS_PER_GROUP, **options}


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    This is needed because Spark only reads bucketing metadata from the catalog.
    """
    name = f"keelbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

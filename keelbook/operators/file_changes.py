"""Incremental table writes whose cost scales with the change. Files without a changed row are never rewritten."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from keelbook.catalog import TableSpec
from keelbook.functions.sql import literal
from keelbook.operators.merge import ACTION, MergeOptions, merge
from keelbook.operators.relational import lookup
from keelbook.sources.file_tables import (
    FILE,
    FILE_SQL,
    FileTable,
    get_bucket_columns,
    bucket_sql,
    digest_sql,
    repartition_by_bucket,
)
from keelbook.sources.manifests import DataFile
from keelbook.sources.scratch import ScratchFolder

INSERT_ACTION_SQL = f"'INSERT' AS {ACTION}"


def merge_into(
    table: FileTable, source: DataFrame, options: MergeOptions = MergeOptions()
) -> FileTable:
    """Merge `source` into `table` and return the new table, reusing unchanged files.

    The source is read several times, so it should be materialized or cached.
    """
    if options.cleanup and _has_unique_match_key(table.spec):
        return _sync_buckets(table, source, options)
    return _copy_on_write(table, source, options)


def append(table: FileTable, rows: DataFrame) -> FileTable:
    """Append the materialized `rows` to the table as new files."""
    return table.rewritten([], table.spec.select(rows, INSERT_ACTION_SQL), rows.count())


def overwrite(table: FileTable, rows: DataFrame) -> FileTable:
    """Replace the table's contents with the materialized `rows`, preserving its id sequence."""
    return append(FileTable.empty(table.spec, table.home), rows).having_used(
        table.manifest.last_id
    )


def delete_where(table: FileTable, rows: DataFrame, condition: str) -> FileTable:
    """Delete rows matching a SQL condition. `rows` is the table's `with_actions` output, with `FILE` and any extra columns."""
    uris, deleted_count = (
        rows.where(condition).agg(collect_set(FILE), F.count("*")).first()
    )
    retained_rows = rows.where(
        f"{FILE} IN ({', '.join(map(literal, uris)) or 'NULL'}) AND ({condition}) IS NOT TRUE"
    )
    return table.rewritten(table.files_at(uris), retained_rows, -deleted_count)


def move_rows(
    table: FileTable,
    new_rows: DataFrame,
    destination: FileTable,
    keys_to_move: DataFrame,
    join_keys: Sequence[str],
) -> tuple[FileTable, FileTable]:
    """Append the materialized `new_rows`, move rows matching `keys_to_move` to `destination`, and return both tables.

    A new row that is moved immediately is written only to `destination`, but its id still counts as used.
    """
    spec = table.spec
    metadata_columns = (f"'NONE' AS {ACTION}", FILE_SQL)
    new_rows = spec.select(new_rows, INSERT_ACTION_SQL, "NULL")
    moved_rows = lookup(
        table.read(table.files, *metadata_columns).union(new_rows),
        keys_to_move,
        join_keys,
        "left_semi",
    )
    uris, moved_count = moved_rows.agg(collect_set(FILE), F.count("*")).first()

    touched_files = table.files_at(uris)
    rows = table.read(touched_files, *metadata_columns).union(new_rows)
    destination = destination.rewritten(
        [],
        spec.select(
            lookup(rows, keys_to_move, join_keys, "left_semi"), INSERT_ACTION_SQL
        ),
        moved_count,
    )
    table = table.rewritten(
        touched_files,
        lookup(rows, keys_to_move, join_keys, "left_anti"),
        new_rows.count() - moved_count,
    )
    return table.having_used(destination.manifest.last_id), destination


def _has_unique_match_key(spec: TableSpec) -> bool:
    """Check that the match key is unique and non-nullable.

    Only a unique key fills buckets evenly. Null keys never match, which a digest would not detect.
    """
    is_unique = set(spec.match_key) in map(set, (spec.primary_key, *spec.unique_keys))
    return is_unique and all(spec.column(name).required for name in spec.match_key)


def _copy_on_write(
    table: FileTable, source: DataFrame, options: MergeOptions
) -> FileTable:
    """Scan the files whose key range may contain a source row, and rewrite only those with changed rows."""
    spec, observation = table.spec, Observation()
    candidate_files = (
        table.files if options.cleanup else table.files_that_may_hold(source)
    )
    changes = merge(
        table.read(candidate_files, FILE_SQL), source, spec, options, carried=[FILE]
    ).changes
    changes = changes.observe(
        observation,
        collect_set(FILE).alias("uris"),
        expr("count_if(action = 'INSERT') AS inserts"),
    )
    with ScratchFolder(table.spark) as scratch:
        inserts = scratch.save(
            changes.where("action = 'INSERT'").selectExpr("new.*", INSERT_ACTION_SQL)
        )
        touched_files = table.files_at(observation.get["uris"])
        retained_rows = merge(
            table.read(touched_files), source, spec, replace(options, add_missing=False)
        ).table
        return table.rewritten(
            touched_files,
            spec.select(retained_rows, ACTION).union(inserts),
            observation.get["inserts"],
        )


def _sync_buckets(
    table: FileTable, source: DataFrame, options: MergeOptions
) -> FileTable:
    """Join and rewrite only the buckets that differ from the source. The first sync creates the bucket layout."""
    spec = table.spec
    current_bucket_count = table.manifest.buckets
    changed_buckets, source_row_count = (
        _find_changed_buckets(table, source)
        if current_bucket_count
        else (set(), source.count())
    )

    def merge_buckets(
        files: Sequence[DataFile],
        target_df: DataFrame,
        source_df: DataFrame,
        bucket_count: int,
    ) -> FileTable:
        merged = merge(
            target_df,
            repartition_by_bucket(source_df, spec, bucket_count),
            spec,
            options,
            bucketed_by=get_bucket_columns(spec),
        )
        return table.rewritten_buckets(
            files, merged.table, bucket_count, source_row_count // bucket_count
        )

    # Each bucket is one join task, so its size must also account for the rows that the sync deletes.
    join_row_count = max(source_row_count, table.manifest.rows)
    if not table.has_buckets_for(join_row_count):
        new_bucket_count = table.file_count(join_row_count)
        return merge_buckets(
            table.files,
            repartition_by_bucket(table.read(table.files), spec, new_bucket_count),
            source,
            new_bucket_count,
        )
    if not changed_buckets:
        return table
    touched_files = [file for file in table.files if file.bucket in changed_buckets]
    in_changed_bucket = f"{bucket_sql(spec, current_bucket_count)} IN ({', '.join(map(str, sorted(changed_buckets)))})"
    with table.bucketed_scan(touched_files) as rows:
        return merge_buckets(
            touched_files, rows, source.where(in_changed_bucket), current_bucket_count
        )


def _find_changed_buckets(table: FileTable, source: DataFrame) -> tuple[set[int], int]:
    """Return the buckets whose row count or digest differs from the source, and the source row count.

    The table's data files are not read.
    """
    by_bucket = source.groupBy(expr(bucket_sql(table.spec, table.manifest.buckets)))
    row_counts, digests = Counter(), Counter()
    for bucket, count, digest in by_bucket.agg(
        F.count("*"), expr(digest_sql(table.spec))
    ).collect():
        row_counts[bucket], digests[bucket] = count, int(digest)
    source_row_count = row_counts.total()
    for file in table.files:
        row_counts[file.bucket] -= file.rows
        digests[file.bucket] -= file.digest
    return {
        bucket for bucket in row_counts if row_counts[bucket] or digests[bucket]
    }, source_row_count

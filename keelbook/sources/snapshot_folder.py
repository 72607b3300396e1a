"""Reads a filesystem folder of snapshot files into the file table schema.

Every file must be accounted for, or a sync would delete the rows of the missed files. Spark's readers
skip two kinds: zero-byte files, and anything with a name starting with `_` or `.`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, substr, url_decode

from keelbook.operators.relational import lookup, union_all
from keelbook.session import run_concurrently
from keelbook.sources.json_arrays import (
    split_into_arrays,
    build_runs_from_files,
    build_runs_from_values,
)
from keelbook.sources.location import WILDCARDS, Location, TemporaryLocation
from keelbook.sources.scratch import materialize, get_shared_folder

PART_FILE_PATTERN = r"/part-\d+-[^/]*\z"

# Metadata that this library and Spark write alongside their output: staging folders, markers and checksums.
METADATA_FILE_PATTERN = re.compile(
    r"_staging-[0-9a-f]{32}|_temporary|_SUCCESS|_run\.json|_commits|\..*\.crc"
)

# File names that Spark skips, even when given an explicit path.
HIDDEN_FILE_PATTERN = r"/(\.[^/]*|_[^/=]*)$"

# Larger files are split into chunks first, so that no single task has to parse one in full.
MAX_WHOLE_FILE_BYTES = 32 << 20
TYPICAL_COMPRESSION_RATIO = 10


def read_folder(root: Location, snapshot_no: int) -> DataFrame:
    """Return one row per file under `root`, with paths relative to it.

    The `part-*` files of an exported table are identified by their folder, stored in `dataset_path`,
    and may be in JSON Lines format. The paths derive from file metadata, so that filters on them prune
    files without opening them.
    """
    hidden_entries = [
        entry
        for entry in root.hidden_entries()
        if not any(map(METADATA_FILE_PATTERN.fullmatch, entry.steps_from(root)))
    ]
    dfs = [_read_files(root, [entry for entry in hidden_entries if entry.is_folder()])]
    hidden_files = [
        entry
        for entry in hidden_entries
        if re.search(HIDDEN_FILE_PATTERN, entry.path) and not entry.is_folder()
    ]
    if hidden_files:
        dfs.append(_read_via_copies(hidden_files, root))

    files = union_all(dfs).withColumn(
        "dataset_path", regexp_replace("file_path", PART_FILE_PATTERN, "")
    )
    is_json_lines = "file_path != dataset_path AND startswith(file_text, '{')"
    lines_as_array = (
        r"concat('[', replace(trim(TRAILING '\n' FROM file_text), '\n', ','), ']')"
    )
    return files.selectExpr(
        "file_path",
        "dataset_path",
        "uri",
        "file_size",
        f"{snapshot_no} AS snapshot_no",
        f"if({is_json_lines}, {lines_as_array}, file_text) AS file_text",
    )


def with_large_files_cut(files: DataFrame) -> DataFrame:
    """Split oversized files into chunks. The part files of an export are already bounded in size.

    A malformed file is not split, since the quarantine stores its full text, and is flagged as `known_broken`.
    """
    spark = files.sparkSession
    is_large = (col("file_size") > MAX_WHOLE_FILE_BYTES) & (
        col("file_path") == col("dataset_path")
    )
    if files.where(is_large).isEmpty():
        return files
    large_df = materialize(
        files.where(is_large).drop("file_text", "first_position", "known_broken")
    )
    chunks_df, malformed_df = split_into_arrays(
        build_runs_from_files(
            _load_files(spark.read.format("text").option("lineSep", "}"), large_df)
        )
    )
    text_df = chunks_df.withColumn("known_broken", lit(False))
    if not malformed_df.isEmpty():
        unsplit_df = _select_file_contents(
            _load_files(spark.read.format("binaryFile"), malformed_df)
        )
        text_df = text_df.unionByName(
            unsplit_df.selectExpr(
                "uri", "file_text", "0 AS first_position", "true AS known_broken"
            )
        )
    return files.where(~is_large).unionByName(
        lookup(text_df, large_df, ["uri"], "inner")
    )


def may_hold_large_values(file_table_bytes: int) -> bool:
    """Return whether a file table of this on-disk size is worth scanning for oversized values."""
    return file_table_bytes * TYPICAL_COMPRESSION_RATIO > MAX_WHOLE_FILE_BYTES


def with_large_values_cut(files: DataFrame) -> DataFrame:
    """Split the oversized values of a file table into chunks, like `with_large_files_cut`."""
    is_large = expr(
        f"if(octet_length(file_text) > {MAX_WHOLE_FILE_BYTES}, is_valid_utf8(file_text), false)"
    )
    large_df = files.where(is_large).withColumn(
        "uri", expr("concat(file_path, '#', xxhash64(file_text))")
    )
    metadata_df = materialize(large_df.drop("file_text", "first_position"))
    if metadata_df.isEmpty():
        return files
    chunks_df, malformed_df = split_into_arrays(build_runs_from_values(large_df))
    dfs = [files.where(~is_large), lookup(chunks_df, metadata_df, ["uri"], "inner")]
    if not malformed_df.isEmpty():
        dfs.append(
            large_df.join(malformed_df, "uri", "left_semi").withColumn(
                "known_broken", lit(True)
            )
        )
    return union_all(df.drop("uri") for df in dfs)


def _read_files(root: Location, hidden_folders: Sequence[Location] = ()) -> DataFrame:
    reader = root.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    binary_df = reader.load([folder.pattern for folder in (root, *hidden_folders)])
    files = _select_file_contents(binary_df)
    input_uris = binary_df._jdf.inputFiles()
    if len(input_uris) > files.count():
        uri_df = _create_uri_df(root.spark, input_uris).where(
            ~col("uri").rlike(HIDDEN_FILE_PATTERN)
        )
        is_same_file = _decode_uri_path(uri_df["uri"]) == _decode_uri_path(files["uri"])
        files = files.union(
            uri_df.join(files, is_same_file, "left_anti").selectExpr("uri", "0L", "''")
        )
    relative_path = substr(
        _decode_uri_path(col("uri")), lit(len(root.path_in_system.rstrip("/")) + 2)
    )
    return files.withColumn("file_path", relative_path)


def _read_via_copies(hidden_files: Sequence[Location], root: Location) -> DataFrame:
    """Read hidden files via temporary copies in the shared folder, with each path segment prefixed by `x`."""
    temp_folder = TemporaryLocation(get_shared_folder(root.spark), "hidden-files")

    def copy_file(file: Location) -> None:
        file.copy_to(
            temp_folder / "/".join(f"x{name}" for name in file.steps_from(root))
        )

    run_concurrently(root.spark, copy_file, hidden_files)
    return _read_files(temp_folder).withColumn(
        "file_path", regexp_replace("file_path", "(^|/)x", "$1")
    )


def _select_file_contents(binary_df: DataFrame) -> DataFrame:
    return binary_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size",
        "CAST(content AS string) AS file_text",
    )


def _create_uri_df(spark: SparkSession, java_uris: object) -> DataFrame:
    """Create a DataFrame from Spark's file listing without copying the URIs out of the JVM."""
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(java_uris)
    dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def _load_files(reader: DataFrameReader, files: DataFrame) -> DataFrame:
    """Read the files listed in the `uri` column. The paths are passed to the reader without leaving the JVM."""
    jvm = files.sparkSession._jvm
    patterns_df = files.select(
        regexp_replace(_decode_uri(col("uri")), WILDCARDS, r"\\$0")
    )
    java_paths = getattr(patterns_df._jdf, "as")(
        jvm.org.apache.spark.sql.Encoders.STRING()
    ).collectAsList()
    return DataFrame(
        reader._jreader.load(jvm.PythonUtils.toSeq(java_paths)), files.sparkSession
    )


def _decode_uri(uri: Column) -> Column:
    return url_decode(regexp_replace(uri, r"\+", "%2B"))


def _decode_uri_path(uri: Column) -> Column:
    return _decode_uri(regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", ""))

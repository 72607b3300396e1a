"""Parse JSON arrays of objects, splitting files that are too large for one task into smaller arrays.

Spark can read a text file in parallel given a fixed delimiter, in this case the closing brace. However,
a brace may also close a nested object or appear inside a string, depending on the preceding text.
Consecutive fragments are therefore grouped into runs, and cumulative quote and brace counts identify
the runs that start between two top-level objects. The file is split only at those boundaries.
"""

import codecs
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, expr, regexp_replace

from keelbook.functions.sql import literal
from keelbook.operators.ordered import concat_small_groups
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import ScratchFolder, materialize

# Kept small because Spark holds thousands of rows in memory at a time. A prime number prevents runs from
# repeatedly ending on the same nested brace when all objects have the same structure.
FRAGMENTS_PER_RUN = 61

# Values are built recursively, so nesting depth must be bounded. The parser's field name length limit is fixed.
MAX_NESTING = 1000
MAX_NAME_LENGTH = 50_000
UNLIMITED = 2**31 - 1

# `from_json` accepts a single object as an array and ignores trailing content. Wrapping the input as the
# first of exactly two entries in an envelope detects both cases. The key is random so input cannot spoof it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_WITHOUT_BYTE_ORDER_MARK = (
    r"if(startswith(json_text, '\uFEFF'), substr(json_text, 2), json_text)"
)

# A top-level object must be followed by a comma and another object, or by the closing bracket.
_CONTINUATION = literal(r"\A[ \t\r\n]*(?:,(?=[ \t\r\n]*\{)|(?=\]))")


def parse_arrays(df: DataFrame, name: str, json_text: str = "file_text") -> DataFrame:
    """Parse the SQL expression `json_text` into an `objects` column holding an array of variant maps.

    The result is null unless the input is exactly one array of objects. Strings and numbers may be any length.
    Valid JSON that exceeds the parser's other limits must not be treated as malformed, or a sync would delete
    its rows. Instead, the job fails with an error that includes the value of the column given by `name`.
    """
    # Tasks read this setting at execution time, so it must remain set for lazily evaluated results.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parse_sql = _envelope_sql("map<string, variant>", MAX_NESTING)
    structure_sql = _envelope_sql(f"struct<{_SENTINEL_KEY} int>", UNLIMITED)
    long_name_regex = literal(rf'"[^"]{{{MAX_NAME_LENGTH},}}+"\s*:')
    objects_sql = f"""CASE
        WHEN NOT is_valid_utf8(file_text) THEN NULL
        WHEN {_is_valid_sql("envelope")} THEN envelope.{_SENTINEL_KEY}['objects']
        WHEN exists(array({structure_sql}), parsed -> {_is_valid_sql("parsed")}) OR json_text RLIKE {long_name_regex}
            THEN raise_error(concat({name}, ' is beyond the limits of the JSON parser'))
    END"""
    envelope_df = df.selectExpr("*", f"{json_text} AS json_text").selectExpr(
        "*", f"{parse_sql} AS envelope"
    )
    return envelope_df.selectExpr(
        "* EXCEPT (json_text, envelope)", f"{objects_sql} AS objects"
    )


def build_runs_from_files(fragments_df: DataFrame) -> DataFrame:
    """Group fragments into runs. Expects files read as text with the closing brace as the line separator."""
    numbered_df = fragments_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size",
        "monotonically_increasing_id() AS number",
        f"struct(_metadata.file_block_start, number DIV {FRAGMENTS_PER_RUN} AS number) AS run",
        "concat(value, '}') AS text",
    )
    return concat_small_groups(
        numbered_df, ["uri", "file_size", "run"], "text", ["number"]
    )


def build_runs_from_values(files: DataFrame) -> DataFrame:
    """Split each `file_text`, which must be valid UTF-8, into runs, deduplicated by `uri` and `run`.

    A single task has to read each value, so it only scans for braces. A shuffle then distributes the runs.
    """
    run_regex = literal(
        rf"(?:[^}}]*+\}}){{1,{FRAGMENTS_PER_RUN}}}+|(?<![^}}])[^}}]*+\z"
    )
    sized_df = files.selectExpr(
        "uri", "file_text", "octet_length(file_text) AS file_size"
    )
    runs_df = sized_df.selectExpr(
        "uri",
        "file_size",
        f"posexplode(regexp_extract_all(file_text, {run_regex}, 0)) AS (run, text)",
    )
    deduplicated_df = runs_df.repartition("uri", "run").dropDuplicates(["uri", "run"])
    return deduplicated_df.withColumn(
        "text", expr("if(endswith(text, '}'), text, concat(text, '}'))")
    )


def split_into_arrays(runs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files, given as ordered runs of fragments, into smaller JSON arrays.

    Every fragment must end with a closing brace, including the last one in a file.

    Returns two DataFrames: the arrays (`file_text`) of each valid file (`uri`) with the index of their first
    object (`first_position`), and the `uri` of each file that has any malformed content.
    """
    with ScratchFolder(runs_df.sparkSession) as scratch:
        runs_df = scratch.save(runs_df, long_texts=True)
        chunks_df = materialize(
            _concatenate_runs(runs_df, _assign_runs_to_chunks(runs_df)), long_texts=True
        )

    file_window = Window.partitionBy("uri")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts_df = parse_arrays(chunks_df, "uri").selectExpr(
        "uri", "piece", "array_size(objects) AS size"
    )
    window_cols = {
        "offset": F.sum("size").over(preceding_window),
        "is_sound": every(col("size").isNotNull()).over(file_window),
    }
    offsets_df = materialize(counts_df.withColumns(window_cols))
    valid_df = chunks_df.join(
        offsets_df.where("is_sound AND (piece = 1 OR size > 0)"), ["uri", "piece"]
    )
    malformed_df = offsets_df.where("piece = 1 AND NOT is_sound").select("uri")
    return (
        valid_df.selectExpr(
            "uri", "file_text", "int(coalesce(offset, 0)) AS first_position"
        ),
        malformed_df,
    )


def _envelope_sql(object_type: str, max_nesting: int) -> str:
    return f"""from_json(
        concat('{{"{_SENTINEL_KEY}":{{"objects":', {_WITHOUT_BYTE_ORDER_MARK}, ',"{_SENTINEL_KEY}":[]}}}}'),
        '{_SENTINEL_KEY} map<string, array<{object_type}>>, _error string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error',
            'maxStringLen', '{UNLIMITED}', 'maxNumLen', '{UNLIMITED}', 'maxNestingDepth', '{max_nesting}')
    )"""


def _is_valid_sql(envelope: str) -> str:
    return f"""{envelope}._error IS NULL AND map_keys({envelope}.{_SENTINEL_KEY}) = array('objects', '{_SENTINEL_KEY}')
        AND forall({envelope}.{_SENTINEL_KEY}['objects'], object -> object IS NOT NULL)"""


def _assign_runs_to_chunks(runs_df: DataFrame) -> DataFrame:
    """Assign each run to a chunk (`piece`). The window functions process only per-run counts, not the text."""
    quote = '"'
    run_stats_df = runs_df.withColumn(
        "plain", regexp_replace("text", r"\\.", "")
    ).selectExpr(
        "uri",
        "run",
        "file_size",
        "octet_length(text) AS bytes",
        f"{_count_occurrences_sql('plain', quote)} AS quotes",
        f"{_brace_depth_delta_sql('plain')} AS opened_from_outside",
        f"{_brace_depth_delta_sql(f'concat({literal(quote)}, plain)')} AS opened_from_inside",
    )
    file_window = Window.partitionBy("uri")
    running_window = file_window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        run_stats_df.withColumn(
            "in_string", (F.sum("quotes").over(running_window) - col("quotes")) % 2 == 1
        )
        .withColumn(
            "opened", expr("if(in_string, opened_from_inside, opened_from_outside)")
        )
        .withColumn("depth", F.sum("opened").over(running_window) - col("opened"))
        .select(
            "uri",
            "run",
            count_if(expr("depth = 0 AND NOT in_string"))
            .over(running_window)
            .alias("piece"),
            count_if(expr("depth = 0 AND NOT in_string"))
            .over(file_window)
            .alias("pieces"),
            # Only the brace added to the last fragment may be unmatched. The reader drops a byte order mark.
            (
                (F.sum("opened").over(file_window) == -1)
                & (col("file_size") - (F.sum("bytes").over(file_window) - 1)).isin(
                    0, len(codecs.BOM_UTF8)
                )
            ).alias("is_balanced"),
        )
    )


def _concatenate_runs(runs_df: DataFrame, places: DataFrame) -> DataFrame:
    """Concatenate each chunk's runs into a standalone JSON array, using the chunk assignments in `places`.

    Unbalanced files may have no split points, so their text is discarded instead of concatenated.
    """
    assigned_df = lookup(runs_df, places, ["uri", "run"], "inner").withColumn(
        "text", expr("if(is_balanced, text, '')")
    )
    chunks_df = concat_small_groups(
        assigned_df, ["uri", "piece", "pieces"], "text", ["run"]
    ).selectExpr(
        "*",
        "if(piece = pieces, left(text, length(text) - 1), concat(text, ']')) AS closed",
    )
    bracketed_sql = f"concat('[', substr(closed, length(regexp_extract(closed, {_CONTINUATION}, 0)) + 1))"
    array_sql = f"CASE WHEN piece = 1 THEN closed WHEN closed RLIKE {_CONTINUATION} THEN {bracketed_sql} ELSE '' END"
    return chunks_df.selectExpr("uri", "piece", f"{array_sql} AS file_text")


def _count_occurrences_sql(text: str, character: str) -> str:
    return (
        f"(octet_length({text}) - octet_length(replace({text}, {literal(character)})))"
    )


def _brace_depth_delta_sql(text: str) -> str:
    """Return SQL for the net change in brace depth, ignoring braces inside strings.

    The text must contain no escape sequences and must start outside a string.
    """
    string_regex = literal('"[^"]*"?')
    stripped_sql = f"regexp_replace({text}, {string_regex}, '')"
    return f"{_count_occurrences_sql(stripped_sql, '{')} - {_count_occurrences_sql(stripped_sql, '}')}"

"""Exact similarity join for strings within an edit distance of two, without an all-pairs comparison.

Each reference string is split into four segments. Two edits affect at most two of them, so a matching string
contains the other two unchanged, at nearly the same offsets. Both sides emit one signature per edit
pattern, and only strings that share a signature are compared.

Strings that share most of their characters, such as the numbered branches of a store chain, would still
produce a skewed signature bucket. Such a bucket is not joined directly. Its strings can differ only in the two
segments that the signature omits, so the same scheme is applied to that remainder until no bucket is skewed.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelbook.functions.sql import constant_sql
from keelbook.operators.relational import lookup, shuffled, union_all
from keelbook.sources.scratch import ScratchFolder

MAX_EDITS = 2
SEGMENTS = 4

# A bucket is joined directly once either side has at most this many strings, so the cost stays linear.
MAX_DIRECT_PARTNERS = 32

# Each string expands to as many as 42 signatures, so a whole input file would overload a single task.
TEXTS_PER_TASK = 20_000


def fuzzy_join(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return all (`query`, `known`, `distance`) within `MAX_EDITS`. Each input is one column of distinct strings."""
    scratch = ScratchFolder(queries.sparkSession)
    queries, references = (
        _repartition_by_count(texts.toDF("text"), scratch).selectExpr(
            "text", "text AS rest", "0L AS bucket"
        )
        for texts in (queries, references)
    )
    candidates = []
    while True:
        queries, references = _signatures(queries, _edit_shapes()), _signatures(
            references, _edit_shapes(unchanged=True)
        )
        skewed_buckets = scratch.save(_find_skewed_buckets(queries, references))
        unskewed_queries = lookup(
            queries, skewed_buckets, ["bucket"], "left_anti"
        ).selectExpr("bucket", "text AS query")
        candidates.append(
            lookup(
                unskewed_queries,
                shuffled(references.selectExpr("bucket", "text AS known")),
                ["bucket"],
                "inner",
            )
        )
        if skewed_buckets.isEmpty():
            break
        queries, references = (
            _repartition_by_count(
                lookup(side, skewed_buckets, ["bucket"], "left_semi").distinct(),
                scratch,
            )
            for side in (queries, references)
        )
    scored_pairs = union_all(candidates).selectExpr(
        "query", "known", f"levenshtein(query, known, {MAX_EDITS}) AS distance"
    )
    return scored_pairs.where("distance >= 0").distinct()


def _repartition_by_count(texts: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Materialize `texts` and repartition it based on its row count."""
    materialized, row_count = scratch.save_counted(texts)
    return materialized.repartition(row_count // TEXTS_PER_TASK + 1)


def _edit_shapes(unchanged: bool = False) -> list[dict[str, int]]:
    """List the edit patterns: which two segments are edited, and how much the length of each changes."""
    patterns = []
    for first, second in combinations(range(SEGMENTS), 2):
        if unchanged:
            length_deltas = [(0, 0)]
        elif second == first + 1:
            # Treat adjacent segments as one span. This also covers two edits within a single segment.
            length_deltas = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
        else:
            length_deltas = list(product((-1, 0, 1), repeat=2))
        patterns += [
            {"one": first, "other": second, "one_grows": a, "other_grows": b}
            for a, b in length_deltas
        ]
    return patterns


def _signatures(texts: DataFrame, patterns: list[dict[str, int]]) -> DataFrame:
    """For each pattern, hash the unedited segments of `rest` into `bucket`; the edited ones become the new `rest`."""
    patterns_type = (
        "array<struct<one: int, other: int, one_grows: int, other_grows: int>>"
    )

    def boundary_sql(segment: str) -> str:
        return f"int(known_length * ({segment}) DIV {SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    return (
        texts.selectExpr(
            "*",
            "length(rest) AS size",
            f"inline({constant_sql(patterns, patterns_type)})",
        )
        .selectExpr("*", "size - one_grows - other_grows AS known_length")
        .selectExpr(
            "*",
            f"{boundary_sql('one')} AS head_end",
            f"if(other = one + 1, head_end, {boundary_sql('one + 1')} + one_grows) AS middle_start",
            f"if(other = one + 1, head_end, {boundary_sql('other')} + one_grows) AS middle_end",
            f"{boundary_sql('other + 1')} + one_grows + other_grows AS tail_start",
        )
        .where(
            "known_length >= 0 AND head_end <= middle_start AND middle_end <= tail_start"
        )
        .selectExpr(
            "text",
            f"concat({substring_sql('head_end', 'middle_start')}, {substring_sql('middle_end', 'tail_start')}) AS rest",
            f"""xxhash64(bucket, known_length, one, other, {substring_sql("0", "head_end")},
                {substring_sql("middle_start", "middle_end")}, {substring_sql("tail_start", "size")}) AS bucket""",
        )
    )


def _find_skewed_buckets(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return the buckets with many strings on both sides.

    References with at most two characters left are not counted, since further splitting cannot prune candidates.
    """
    both_sides = queries.selectExpr("bucket", "true AS is_query").union(
        references.where(f"length(rest) > {MAX_EDITS}").selectExpr("bucket", "false")
    )
    smaller_side_count = expr(
        "least(count_if(is_query), count_if(NOT is_query)) AS partners"
    )
    return (
        both_sides.groupBy("bucket")
        .agg(smaller_side_count)
        .where(col("partners") > MAX_DIRECT_PARTNERS)
        .select("bucket")
    )

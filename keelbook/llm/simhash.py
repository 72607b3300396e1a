"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints within Hamming distance `d` are split into `d + 3` blocks, at least three blocks match.
Each combination of three blocks defines a mask, and fingerprints that match under a mask share a bucket
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). Only small buckets are
self-joined. Oversized buckets are split the same way on their unmasked bits, so no pair is missed.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from keelbook.errors import DeclarationError
from keelbook.functions.sql import constant_sql
from keelbook.llm.arrays import list_sums, lengths_to_offsets, positions_in_lists
from keelbook.llm.frames import (
    KEY_COLUMNS,
    with_document_keys,
    unpack_columns,
    per_text,
)
from keelbook.llm.words import split_words, utf8_bytes
from keelbook.operators.graph import connected_components
from keelbook.operators.relational import lookup, union_all
from keelbook.sources.scratch import ScratchFolder, materialize

BITS = 64
SHINGLE_SEED = 42
MATCHING_BLOCKS = 3
MAX_BUCKET_SIZE = 64
MAX_DISTANCE = 4


def fingerprint(shingle: int = 3) -> Column:
    """Return the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is `shingle` consecutive
    words, ASCII-lowercased and joined by spaces. A shorter text is a single shingle, and an empty text gives 0.
    """
    return per_text(partial(_compute_fingerprints, shingle), "long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Texts without words are
    duplicates of each other. A group whose ids are all null has a null `component_id`.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(shingle).alias("fingerprint"))
    )
    grouped = materialize(_with_groups(fingerprints, max_distance))
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(grouped, component_ids, ["group"]).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, unchanged and only once."""
    keyed_docs = with_document_keys(docs)
    fingerprints = materialize(
        keyed_docs.select(*KEY_COLUMNS, fingerprint(shingle).alias("fingerprint"))
    )
    grouped = materialize(
        _with_groups(fingerprints, max_distance)
        .groupBy(*KEY_COLUMNS, "group")
        .agg(count("*").alias("rows"))
    )
    min_keys = grouped.groupBy("group").agg(F.min(struct(*KEY_COLUMNS)).alias("first"))
    flagged = lookup(grouped, min_keys, ["group"]).select(
        *KEY_COLUMNS, "rows", (struct(*KEY_COLUMNS) == col("first")).alias("stays")
    )
    # Materialize so Spark knows this table's size and shuffles the texts only if it is too large to broadcast.
    duplicate_keys = materialize(flagged.where("rows > 1 OR NOT stays"))
    deduplicated = keyed_docs.join(duplicate_keys, KEY_COLUMNS, "left_anti")
    repeated_min_keys = duplicate_keys.where("stays")
    if not repeated_min_keys.isEmpty():
        row_number = expr(
            "row_number() OVER (PARTITION BY id, tie ORDER BY to_json(row))"
        )
        first_rows = (
            lookup(keyed_docs, repeated_min_keys, KEY_COLUMNS, "left_semi")
            .withColumn("copy", row_number)
            .where("copy = 1")
        )
        deduplicated = deduplicated.unionByName(first_rows.drop("copy"))
    return deduplicated.select(unpack_columns(docs))


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Map each `fingerprint` to its connected component's minimum as `group`. The minimum itself gets no row."""
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket_size < 2**max_distance:
        raise DeclarationError(
            f"the distance must be 0 to {MAX_DISTANCE}, and a bucket must hold 2 to that power"
        )
    pending, masks, edges = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    with ScratchFolder(fingerprints.sparkSession) as scratch:
        while masks:
            members = scratch.save(_split_buckets(pending, masks, max_distance))
            edges.append(
                _find_near_duplicate_pairs(
                    members.where(col("size") <= max_bucket_size), max_distance
                )
            )
            pending = (
                members.where(col("size") > max_bucket_size)
                .select("fingerprint", "mask")
                .distinct()
            )
            # Safe to collect: the number of possible masks depends only on the distance and bucket size.
            masks = [row.mask for row in pending.select("mask").distinct().collect()]
        return connected_components(union_all(edges)).toDF("fingerprint", "group")


def refine_masks(mask: int, max_distance: int) -> list[int]:
    """Return masks that extend `mask`, such that near duplicates matching under it also match under one of them."""
    unmasked_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    n_blocks = min(max_distance + MATCHING_BLOCKS, len(unmasked_bits))
    blocks = [sum(unmasked_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [
        mask | sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
    ]


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    joined = lookup(
        fingerprints,
        fingerprint_components(fingerprints, max_distance),
        ["fingerprint"],
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _split_buckets(
    fingerprints: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign fingerprints to buckets by their refined masks and drop singleton buckets."""
    mask_map_sql = constant_sql(
        {mask: refine_masks(mask, max_distance) for mask in masks},
        "map<string, array<long>>",
    )
    refined = fingerprints.selectExpr(
        "*", f"explode({mask_map_sql}[string(mask)]) AS finer"
    )
    members = refined.selectExpr(
        "fingerprint",
        "mask AS parent",
        "finer AS mask",
        "fingerprint & finer AS blocks",
    )
    bucket_sizes = (
        members.groupBy("parent", "mask", "blocks")
        .agg(count("*").alias("size"))
        .where("size > 1")
    )
    return lookup(members, bucket_sizes, ["parent", "mask", "blocks"], "inner")


def _find_near_duplicate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    candidates = members.withColumnRenamed("fingerprint", "other")
    pairs = members.join(candidates, ["parent", "mask", "blocks"]).select(
        "fingerprint", "other"
    )
    return pairs.where(
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
    )


def _compute_fingerprints(shingle: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_bytes, byte_offsets = utf8_bytes(
        pc.binary_join_element_wise(words.spellings(), "", " ")
    )
    shingle_lengths = np.minimum(words.counts, shingle)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    starts = np.repeat(words.offsets[:-1], shingle_counts) + positions_in_lists(
        shingle_counts
    )
    spans = zip(
        byte_offsets[starts].tolist(),
        (
            byte_offsets[starts + np.repeat(shingle_lengths, shingle_counts)] - 1
        ).tolist(),
    )

    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:end], SHINGLE_SEED) for start, end in spans], np.uint64
    ).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        fingerprints |= (
            2 * list_sums(hashes >> bit & 1, offsets) > shingle_counts
        ).astype(np.int64) << bit
    return pa.array(fingerprints)

"""Exact counts of frequent phrases, computed by suffix sorting.

Every word starts a suffix of at most `max_words` words. Spark partitions suffixes by their first two words into
buckets of bounded size, so all occurrences of a phrase reach the same task's multikey quicksort. Suffixes are
shuffled as text, packed per bucket and deduplicated within each chunk, with their counts as weights.

To handle skew, a *hot* phrase that would overload a bucket adds the next word to its partition key. Its suffixes
span many buckets, whose partial counts are summed. Hot phrases are found by sampling, which affects only task sizes.
"""

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from keelbook.errors import DeclarationError
from keelbook.llm.arrays import (
    RollingHash,
    isin_sorted,
    list_array,
    lengths_to_offsets,
    positions_in_lists,
    mix64,
    string_array,
)
from keelbook.llm.frames import map_chunks, materialize_and_release, text_column
from keelbook.llm.multikey import END_TOKEN, find_frequent_prefixes
from keelbook.llm.words import Tokens, Words, hash_words, split_words, utf8_bytes

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
DELIMITERS_TO_NEWLINES = bytes.maketrans(
    SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS)
)

BUCKET_BYTES = 16 << 20
SAMPLE_STRIDE = 251

# A phrase is hot if it would fill this fraction of an average bucket. The broadcast limit applies per phrase length.
HOT_PHRASE_FRACTION = 0.25
MAX_HOT_PHRASES = 1 << 21


class PhraseCounts(NamedTuple):
    """The `count` of every frequent word and `phrase` per `lang`, and each language's total word count `n`."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, bucket_bytes: int = BUCKET_BYTES
) -> PhraseCounts:
    """Count phrases of up to `max_words` words that occur at least `min_count` times per `lang`, including overlaps.

    Texts are ASCII-lowercased, split into segments at `SEGMENT_DELIMITERS`, then into words at spaces and tabs.
    Duplicate rows are counted. A null text is treated as empty, and a null language as `UNKNOWN_LANGUAGE`.
    """
    if max_words < 2 or min_count < 1:
        raise DeclarationError(
            "a phrase has at least two words and occurs at least once"
        )
    spark = docs.sparkSession
    texts = docs.select(
        coalesce(text_column("lang"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_column(),
    )
    counts = _map_chunks_by_language(
        texts,
        partial(_count_words_and_sample_phrases, max_words, SAMPLE_STRIDE),
        "word string, sampled long, count long",
    )
    counts = materialize_and_release(
        counts.groupBy("lang", "word", "sampled").agg(F.sum("count").alias("count"))
    )
    word_counts = counts.where("word IS NOT NULL").selectExpr(
        "lang", "word AS phrase", "count"
    )

    sizes = word_counts.selectExpr(
        "sum(count)", "sum(count * (octet_length(phrase) + 1))"
    ).first()
    n_words, n_bytes = (size or 0 for size in sizes)
    n_buckets = max(
        ceil(max_words * n_bytes / bucket_bytes), spark.sparkContext.defaultParallelism
    )
    is_hot = col("count") >= n_words * max(
        HOT_PHRASE_FRACTION / n_buckets, 1 / MAX_HOT_PHRASES
    )
    hot_hashes = (
        counts.where(col("word").isNull() & is_hot)
        .select("sampled")
        .toArrow()["sampled"]
    )
    broadcast_hot_hashes = spark.sparkContext.broadcast(
        np.unique(hot_hashes.to_numpy().astype(np.uint64))
    )

    partition_chunk = partial(
        _partition_suffixes, max_words, n_buckets, broadcast_hot_hashes
    )
    bucket_schema = (
        "bucket long, suffixes string, weights array<int>, spreads array<int>"
    )
    bucketed = _map_chunks_by_language(
        texts.withColumn("task", spark_partition_id()), partition_chunk, bucket_schema
    )
    partial_counts = bucketed.groupBy("lang", "bucket").applyInArrow(
        lambda bucket: _count_bucket_phrases(bucket, min_count),
        "lang string, phrase string, count long",
    )
    is_frequent = col("count") >= min_count
    phrases = (
        partial_counts.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(is_frequent)
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n"))
    return PhraseCounts(
        materialize_and_release(phrases.union(word_counts.where(is_frequent))), totals
    )


def _map_chunks_by_language(
    texts: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each language's texts within each chunk and append a `lang` column to the output."""

    def apply_per_language(chunk: pa.RecordBatch) -> pa.RecordBatch:
        results = []
        for lang in chunk["lang"].unique():
            rows = func(chunk.filter(pc.equal(chunk["lang"], lang)))
            results.append(rows.append_column("lang", pa.repeat(lang, len(rows))))
        return pa.concat_batches(results)

    return map_chunks(texts, apply_per_language, f"{schema}, lang string")


def _line_offsets(words: Words) -> np.ndarray:
    """Return the word offsets of each line. Assumes every text ends with a line break."""
    return np.concatenate(
        [[0], np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))]
    )


def _tokenize_segments(texts: pa.Array) -> tuple[Words, Tokens]:
    """Return the words of the texts and their hashes, grouped by segment."""
    data, offsets = utf8_bytes(texts)
    lines = np.frombuffer(
        data.tobytes().lower().translate(DELIMITERS_TO_NEWLINES), np.uint8
    )
    words = split_words(string_array(lines, offsets))
    return words, Tokens(hash_words(words).hashes, _line_offsets(words))


def _join_phrase_words(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    phrase_words = words.take(np.repeat(starts, lengths) + positions_in_lists(lengths))
    return pc.binary_join(list_array(phrase_words, lengths_to_offsets(lengths)), " ")


def _count_words_and_sample_phrases(
    max_words: int, stride: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the count of every `word` and the `sampled` phrase hashes, each weighted by `stride`."""
    words, tokens = _tokenize_segments(chunk["text"])
    spellings, counts = words.spellings().value_counts().flatten()
    starts = np.arange(stride - 1, len(tokens.hashes), stride)
    phrases_per_start = np.minimum(tokens.remaining()[starts], max_words) - 1
    starts = np.repeat(starts, phrases_per_start)
    sampled = RollingHash(tokens.hashes)(
        starts, starts + 2 + positions_in_lists(phrases_per_start)
    ).view(np.int64)
    return pa.record_batch(
        {
            "word": pa.concat_arrays([spellings, pa.nulls(len(sampled), pa.string())]),
            "sampled": np.concatenate([np.zeros(len(spellings), np.int64), sampled]),
            "count": np.concatenate([counts.to_numpy(), np.full(len(sampled), stride)]),
        }
    )


def _partition_suffixes(
    max_words: int, buckets: int, spread: Broadcast, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack distinct suffixes by bucket, one per line, with each one's weight and hot prefix length in words."""
    words, tokens = _tokenize_segments(chunk["text"])
    lengths = np.minimum(tokens.remaining(), max_words)
    starts = np.flatnonzero(lengths > 1)
    suffixes = _join_phrase_words(
        words.spellings(), starts, lengths[starts]
    ).dictionary_encode()
    weights = np.bincount(suffixes.indices.to_numpy())
    suffix_starts = np.zeros(len(suffixes.dictionary), np.int64)
    suffix_starts[suffixes.indices.to_numpy()] = starts

    # A suffix that is hot over its full length can go to any bucket, as long as task retries pick the same one.
    bucket_keys = np.full(len(suffix_starts), chunk["task"][0].as_py(), np.uint64)
    hot_lengths = np.ones(len(suffix_starts), np.int32)
    rolling_hash = RollingHash(tokens.hashes)
    unassigned = np.arange(len(suffix_starts))
    for depth in range(2, max_words + 1):
        unassigned = unassigned[lengths[suffix_starts[unassigned]] >= depth]
        prefix_hashes = rolling_hash(
            suffix_starts[unassigned], suffix_starts[unassigned] + depth
        )
        is_hot = isin_sorted(prefix_hashes, spread.value)
        bucket_keys[unassigned[~is_hot]], hot_lengths[unassigned[is_hot]] = (
            prefix_hashes[~is_hot],
            depth,
        )
        unassigned = unassigned[is_hot]

    bucket_keys = (mix64(bucket_keys) % buckets).view(np.int64)
    order = np.argsort(bucket_keys)
    offsets = np.append(
        np.flatnonzero(np.diff(bucket_keys[order], prepend=-1)), len(order)
    )
    return pa.record_batch(
        {
            "bucket": bucket_keys[order[offsets[:-1]]],
            "suffixes": pc.binary_join(
                list_array(suffixes.dictionary.take(order), offsets), "\n"
            ),
            "weights": list_array(weights[order].astype(np.int32), offsets),
            "spreads": list_array(hot_lengths[order], offsets),
        }
    )


def _count_bucket_phrases(bucket: pa.Table, min_count: int) -> pa.Table:
    """Return full counts for frequent phrases local to this bucket and partial counts for hot phrases."""
    words = split_words(bucket["suffixes"].combine_chunks())
    weights, hot_lengths = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("weights", "spreads")
    )
    spellings = words.spellings()
    offsets = _line_offsets(words)
    tokens = np.insert(
        spellings.dictionary_encode().indices.to_numpy(), offsets[1:], END_TOKEN
    )
    pointers = offsets[:-1] + np.arange(len(weights))

    local_prefixes = np.stack(
        find_frequent_prefixes(tokens, pointers, weights, min_count)
    )
    local_prefixes = local_prefixes[
        :, local_prefixes[1] > hot_lengths[np.searchsorted(pointers, local_prefixes[0])]
    ]
    tokens[pointers + hot_lengths] = END_TOKEN
    hot_prefixes = np.stack(
        find_frequent_prefixes(
            tokens, pointers[hot_lengths > 1], weights[hot_lengths > 1], 1
        )
    )

    starts, lengths, counts = np.concatenate(
        [local_prefixes, hot_prefixes[:, hot_prefixes[1] > 1]], axis=1
    )
    phrases = _join_phrase_words(
        spellings, offsets[np.searchsorted(pointers, starts)], lengths
    )
    return pa.table(
        {
            "lang": pa.repeat(bucket["lang"][0], len(counts)),
            "phrase": phrases,
            "count": counts,
        }
    )

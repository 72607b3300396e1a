"""Substring deduplication: remove repeated passages using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions both fall in the set
after a common shift of less than `period`. Two equal windows therefore share an *anchor*, a span of
`window - period + 1` words starting at a cover position in both, so only anchors are hashed across the corpus.

A shared anchor is extended in two steps. Its *context* extends `period - 1` words on either side, covering
every window that contains it. If an earlier occurrence has the same context, all those windows are duplicates.
Windows are compared individually only where an anchor's contexts differ, at the boundaries of a match.
Occurrences are compared with the first in their group, never pairwise.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, first, rank
from pyspark.sql.types import StructType

from keelbook.errors import DeclarationError
from keelbook.llm.arrays import (
    RollingHash,
    range_coverage_mask,
    flatten_lists,
    list_array,
    list_sums,
    lengths_to_offsets,
    mix64,
    string_array,
)
from keelbook.llm.frames import (
    KEY_COLUMNS,
    with_document_keys,
    map_chunks,
    materialize_and_release,
    unpack_columns,
)
from keelbook.llm.words import Tokens, Words, split_words, tokenize

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

OCCURRENCE_SCHEMA = "id long, tie long, key long, context long, start int, copied boolean, mixed boolean"
RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class AnchorConfig:
    """Anchor parameters, using the sparsest cover whose anchors span at least a third of the window."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or 3 * period <= 2 * self.window
        )

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond its anchor."""
        return self.period - 1

    @property
    def anchor(self) -> int:
        return self.window - self.reach

    def in_cover(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Different texts with the same id are
    ordered by hash; duplicate rows count as one document and are not deduplicated against each other.
    Windows are compared on the original input by their 128-bit hashes.

    Returns every row with its remaining `text`, plus `n_words`, `n_removed` and `removed`, the half-open
    ranges of removed word positions. Each word is removed with its trailing whitespace; everything else
    is preserved. A null text stays null.
    """
    stats_columns = ["n_words", "n_removed", "removed"]
    docs = docs.drop(*stats_columns)
    return _deduplicate_passages(with_document_keys(docs), AnchorConfig(window)).select(
        *unpack_columns(docs), *stats_columns
    )


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Like `remove_repeated_passages`, but keep only the input columns and drop rows emptied by the removal."""
    deduplicated = _deduplicate_passages(with_document_keys(docs), AnchorConfig(window))
    return deduplicated.where("n_removed = 0 OR n_removed < n_words").select(
        unpack_columns(docs)
    )


def _deduplicate_passages(keyed_docs: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    if anchoring.window < 1:
        raise DeclarationError("a window needs at least one word")
    anchors = map_chunks(
        keyed_docs.drop("row"), partial(_extract_anchors, anchoring), OCCURRENCE_SCHEMA
    )
    shared_anchors = _flag_duplicate_occurrences(anchors, "key").where(
        "copied OR mixed"
    )
    anchors_by_doc = shared_anchors.groupBy(KEY_COLUMNS).agg(
        expr("collect_set(start) FILTER (WHERE copied) AS copied_anchors"),
        expr("collect_set(start) FILTER (WHERE NOT copied) AS open_anchors"),
    )
    # Both passes below read all columns of this join, so that Spark shuffles the texts only once.
    marked_docs = keyed_docs.join(
        materialize_and_release(anchors_by_doc), KEY_COLUMNS, "left"
    )

    windows = map_chunks(
        marked_docs, partial(_expand_unresolved_anchors, anchoring), OCCURRENCE_SCHEMA
    )
    duplicates = _flag_duplicate_occurrences(windows, "key", "context").where("copied")
    marked_docs = marked_docs.join(
        duplicates.groupBy(KEY_COLUMNS).agg(
            collect_set("start").alias("copied_windows")
        ),
        KEY_COLUMNS,
        "left",
    )
    return map_chunks(
        marked_docs,
        partial(_remove_marked_words, anchoring),
        StructType([keyed_docs.schema["row"], *StructType.fromDDL(RESULT_SCHEMA)]),
    )


def _extract_anchors(anchoring: AnchorConfig, chunk: pa.RecordBatch) -> pa.RecordBatch:
    chunk = _sort_in_corpus_order(chunk)
    tokens = tokenize(chunk["text"])
    positions = tokens.positions()
    remaining = tokens.remaining()
    in_bounds = (remaining >= anchoring.anchor) & (
        positions + remaining >= anchoring.window
    )
    starts = np.flatnonzero(anchoring.in_cover(positions) & in_bounds)
    left_extent = np.minimum(positions[starts], anchoring.reach)
    right_extent = np.minimum(remaining[starts], anchoring.window)
    rolling_hash = RollingHash(tokens.hashes)
    contexts = rolling_hash(
        starts - left_extent, starts + right_extent
    ) + left_extent.astype(np.uint64)
    return _build_occurrences(
        chunk, tokens, starts, rolling_hash(starts, starts + anchoring.anchor), contexts
    )


def _expand_unresolved_anchors(
    anchoring: AnchorConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    chunk = _sort_in_corpus_order(
        chunk.filter(pc.greater(chunk["open_anchors"].value_lengths(), 0))
    )
    tokens = tokenize(chunk["text"])
    contains_anchor = _build_range_mask(
        chunk["open_anchors"], tokens.offsets, anchoring.reach, 1
    )
    is_resolved = _build_range_mask(
        chunk["copied_anchors"], tokens.offsets, anchoring.reach, 1
    )
    starts = np.flatnonzero(
        contains_anchor & ~is_resolved & (tokens.remaining() >= anchoring.window)
    )
    hash_halves = (
        RollingHash(values)(starts, starts + anchoring.window)
        for values in (tokens.hashes, mix64(tokens.hashes))
    )
    return _build_occurrences(chunk, tokens, starts, *hash_halves)


def _sort_in_corpus_order(chunk: pa.RecordBatch) -> pa.RecordBatch:
    return chunk.sort_by([(name, "ascending") for name in KEY_COLUMNS])


def _build_occurrences(
    chunk: pa.RecordBatch,
    tokens: Tokens,
    token_indices: np.ndarray,
    keys: np.ndarray,
    contexts: np.ndarray,
) -> pa.RecordBatch:
    """Build occurrence rows for the spans starting at `token_indices`, flagging duplicates within the chunk.

    Only the first occurrence of a key in the chunk keeps that key. Later ones are already classified and get a
    salted key to avoid skew: even a passage in a third of all documents sends one row per chunk to its group.
    """
    doc_indices = tokens.owners()[token_indices]
    ids = chunk["id"].to_numpy()[doc_indices]
    tiebreakers = chunk["tie"].to_numpy()[doc_indices]
    starts = token_indices - tokens.offsets[doc_indices]
    _, first_by_group, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    first_indices = first_by_group[group_ids]
    is_later = (
        (ids != ids[first_indices])
        | (tiebreakers != tiebreakers[first_indices])
        | (starts != starts[first_indices])
    )
    context_differs = contexts != contexts[first_indices]
    salted_keys = mix64(
        mix64((ids ^ tiebreakers).view(np.uint64)) + starts.astype(np.uint64) + keys
    )
    columns = {
        "id": ids,
        "tie": tiebreakers,
        "key": np.where(is_later, salted_keys, keys).view(np.int64),
        "context": contexts.view(np.int64),
        "start": starts.astype(np.int32),
        "copied": is_later & ~context_differs,
        "mixed": (np.bincount(group_ids, context_differs) > 0)[group_ids],
    }
    return pa.record_batch(columns).filter(
        is_later | (first_indices == np.arange(len(token_indices)))
    )


def _flag_duplicate_occurrences(
    occurrences: DataFrame, *partition_columns: str
) -> DataFrame:
    """Set `copied` on occurrences that repeat an earlier context, and `mixed` on groups with multiple contexts."""
    ordered_window = Window.partitionBy(*partition_columns).orderBy(
        *KEY_COLUMNS, "start"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = (rank().over(ordered_window) > 1) & (
        col("context") == first("context").over(full_window)
    )
    contexts_differ = F.min("context").over(full_window) != F.max("context").over(
        full_window
    )
    return occurrences.select(
        *KEY_COLUMNS,
        "start",
        (col("copied") | is_duplicate).alias("copied"),
        (F.max("mixed").over(full_window) | contexts_differ).alias("mixed"),
    )


def _build_range_mask(
    position_lists: pa.Array, offsets: np.ndarray, left_extent: int, right_extent: int
) -> np.ndarray:
    """Return a mask of the words in `[p - left_extent, p + right_extent)` for any position `p` in the same text."""
    positions, counts = flatten_lists(position_lists)
    text_starts = np.repeat(offsets[:-1], counts)
    text_ends = np.repeat(offsets[1:], counts)
    indices = text_starts + positions
    return range_coverage_mask(
        offsets[-1],
        np.maximum(indices - left_extent, text_starts),
        np.minimum(indices + right_extent, text_ends),
    )


def _remove_marked_words(
    anchoring: AnchorConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    is_removed = _build_range_mask(
        chunk["copied_anchors"], words.offsets, anchoring.reach, anchoring.window
    )
    is_removed |= _build_range_mask(
        chunk["copied_windows"], words.offsets, 0, anchoring.window
    )

    boundaries = np.union1d(words.offsets, np.flatnonzero(np.diff(is_removed)) + 1)
    is_removed_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_span]
    ends = boundaries[1:][is_removed_span]
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_indices], ends - words.offsets[doc_indices]],
        ["start", "end"],
    )
    columns = {
        "row": chunk["row"],
        "text": pc.if_else(
            chunk["text"].is_valid(),
            _remove_word_ranges(words, doc_indices, starts, ends),
            chunk["text"],
        ),
        "n_words": words.counts,
        "n_removed": list_sums(is_removed, words.offsets),
        "removed": list_array(spans, np.searchsorted(starts, words.offsets)),
    }
    return pa.record_batch(columns)


def _remove_word_ranges(
    words: Words, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges removed. `doc_indices` gives the text containing each range."""
    text_ends = words.bounds[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    keep_mask = ~range_coverage_mask(
        len(words.data),
        words.starts[starts],
        np.minimum(next_word_starts, text_ends[doc_indices]),
    )
    keep_mask[text_ends] = False
    return string_array(
        words.data[keep_mask], lengths_to_offsets(list_sums(keep_mask, words.bounds))
    )

"""Extract the excerpts of a text that may match a benchmark, so that the corpus scan outputs nothing else.

Tokens are words with case and punctuation removed. In scripts written without spaces, each character is a
token. A *seed* is the hash of a short token n-gram, and an excerpt contains only tokens covered by known seeds.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, bit_or, explode, inline

from keelbook.llm.arrays import RollingHash, range_coverage_mask, list_array
from keelbook.llm.frames import per_text, struct_array
from keelbook.llm.words import Tokens, bare, tokenize

UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)
UNSPACED_CHARACTER_PATTERN = (
    "[" + "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS) + "]"
)

# Tasks filter out most corpus seeds with a bitmap of the benchmark seeds. Saturation only adds false positives.
BITMAP_WORDS_PER_SEED = 16
MAX_BITMAP_WORDS = 1 << 22

# The low bits of a seed select its bit positions within a bitmap word; the remaining bits select the word.
BIT_SHIFTS, WORD_SHIFT = (0, 6, 12), 18


def extract_seeds(seed_length: int) -> Column:
    """Return a text's `seeds` in order, with its `tokens` and their `positions`.

    A text shorter than `seed_length` produces a single seed.
    """

    def select_all_spans(
        tokens: Tokens, rolling_hash: RollingHash
    ) -> tuple[np.ndarray, np.ndarray]:
        seed_lengths = np.repeat(np.minimum(tokens.counts, seed_length), tokens.counts)
        starts = np.flatnonzero(tokens.remaining() >= seed_lengths)
        return starts, starts + seed_lengths[starts]

    return _extract_excerpt(select_all_spans)


def extract_candidate_excerpt(benchmark_df: DataFrame) -> Column:
    """Return `seeds`, `tokens` and `positions` for the parts of a text that may match the benchmark.

    `benchmark_df` is the materialized output of `extract_seeds`.
    """
    seed_lengths, seed_count = benchmark_df.selectExpr(
        "collect_set(size(tokens) - size(seeds) + 1)", "sum(size(seeds))"
    ).first()
    bitmap = _broadcast_seed_bitmap(
        benchmark_df,
        min(BITMAP_WORDS_PER_SEED * (seed_count or 0) + 1, MAX_BITMAP_WORDS),
    )
    return _extract_excerpt(
        lambda tokens, rolling_hash: _find_candidate_runs(
            tokens, rolling_hash, sorted(seed_lengths), bitmap.value
        )
    )


def gaps_sql(positions: str) -> str:
    """Build SQL that flags each element of an ascending position array that follows a gap."""
    return f"transform({positions}, (place, index) -> index > 0 AND place > {positions}[index - 1] + 1)"


def _broadcast_seed_bitmap(benchmark_df: DataFrame, size: int) -> Broadcast:
    seeds_df = benchmark_df.select(explode(array_distinct("seeds")).alias("seed"))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in BIT_SHIFTS
    )
    masks_df = seeds_df.selectExpr(
        f"shiftrightunsigned(seed, {WORD_SHIFT}) % {size} AS word",
        f"{mask_sql} AS bits",
    )
    bitmap_words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return benchmark_df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _find_candidate_runs(
    tokens: Tokens,
    rolling_hash: RollingHash,
    seed_lengths: Sequence[int],
    bitmap: np.ndarray,
) -> np.ndarray:
    spans = np.zeros((2, 0), np.int64)
    for seed_length in seed_lengths:
        starts = np.flatnonzero(tokens.remaining() >= seed_length)
        seeds = rolling_hash(starts, starts + seed_length)
        for shift in BIT_SHIFTS:
            is_set = (
                bitmap[(seeds >> WORD_SHIFT) % len(bitmap)] >> (seeds >> shift & 63) & 1
            ).astype(bool)
            starts, seeds = starts[is_set], seeds[is_set]
        spans = np.concatenate([spans, [starts, starts + seed_length]], axis=1)
    return spans[:, np.argsort(spans[0], kind="stable")]


def _extract_excerpt(
    select_spans: Callable[[Tokens, RollingHash], Sequence[np.ndarray]],
) -> Column:
    def build_excerpts(texts: pa.Array) -> pa.Array:
        tokens = tokenize(
            pc.replace_substring_regex(texts, UNSPACED_CHARACTER_PATTERN, r" \0 "), bare
        )
        rolling_hash = RollingHash(tokens.hashes)
        starts, ends = select_spans(tokens, rolling_hash)
        covered_indices = np.flatnonzero(
            range_coverage_mask(len(tokens.hashes), starts, ends)
        )
        offsets = np.searchsorted(covered_indices, tokens.offsets)
        fields = {
            "seeds": list_array(
                rolling_hash(starts, ends).view(np.int64),
                np.searchsorted(starts, tokens.offsets),
            ),
            "tokens": list_array(
                tokens.hashes[covered_indices].view(np.int64), offsets
            ),
            "positions": list_array(
                tokens.positions()[covered_indices].astype(np.int32), offsets
            ),
        }
        return struct_array(fields)

    return inline(
        array(
            per_text(
                build_excerpts,
                "seeds array<long>, tokens array<long>, positions array<int>",
            )
        )
    )

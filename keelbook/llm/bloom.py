"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

Each count is quantized to a *level*, `1 + floor(log2(count))`, and its key is inserted once for each level up
to that one. A lookup probes successive levels until the first miss. It never underestimates the level, and the
probability of overestimating decays geometrically. All bits of an entry are in one 64-bit word, so a probe is
one memory read.

The filter is split into independently built shards, each sized for its own keys.
"""

from collections.abc import Iterable

import numpy as np

from keelbook.llm.arrays import HASH_BASE, lengths_to_offsets, positions_in_lists, mix64

# These settings give a false positive rate of about 2%.
BITS_PER_ENTRY = 10
BITS_SET = 4
MAX_LEVEL = 63


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's 64-bit words from distinct unsigned keys and their positive counts."""
    levels = np.frexp(counts)[1]
    entries = _entries(np.repeat(keys, levels), positions_in_lists(levels) + 1)
    words = np.zeros(len(entries) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(words, entries % len(words), _bit_masks(entries))
    return words


def assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return each key's shard index: its signed value modulo `shard_count`, matching Spark's `pmod`."""
    return keys.view(np.int64) % shard_count


def concat_shards(
    count: int, sizes: Iterable[tuple[int, int]], contents: Iterable[tuple[int, bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `count` shards by index and return the words and shard bounds. A missing shard is one zero word."""
    lengths = np.ones(count, np.int64)
    for shard, size in sizes:
        lengths[shard] = size
    bounds = lengths_to_offsets(lengths)
    words = np.zeros(bounds[-1], np.uint64)
    for shard, content in contents:
        words[bounds[shard] : bounds[shard + 1]] = np.frombuffer(content, np.uint64)
    return words, bounds


def probe_levels(
    words: np.ndarray,
    bounds: np.ndarray,
    keys: np.ndarray,
    shards: np.ndarray | None = None,
) -> np.ndarray:
    """Return each key's level, or 0 if it is absent. Shard `i` is `words[bounds[i]:bounds[i + 1]]`.

    If `words` contains only a subset of the filter's shards, `shards` must give each key's shard within that subset.
    """
    shards = assign_shards(keys, len(bounds) - 1) if shards is None else shards
    bounds = bounds.astype(np.uint64)
    starts = bounds[shards]
    sizes = np.diff(bounds)[shards]
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        entries = _entries(keys[active], np.array([level]))
        masks = _bit_masks(entries)
        active = active[
            words[starts[active] + entries % sizes[active]] & masks == masks
        ]
        if not len(active):
            break
        levels[active] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.append(0, 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5)[levels]


def _entries(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return mix64(keys + levels.astype(np.uint64) * np.uint64(HASH_BASE))


def _bit_masks(entries: np.ndarray) -> np.ndarray:
    hashes = mix64(entries)
    masks = np.zeros(len(entries), np.uint64)
    for i in range(BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return masks

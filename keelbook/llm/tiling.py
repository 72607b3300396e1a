"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on arrays of token hashes."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from keelbook.llm.arrays import RollingHash, lengths_to_offsets


class Tile(NamedTuple):
    """A contiguous span of tokens shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A pattern or text token sequence that tracks which tokens are marked by tiles."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.taken = np.zeros(len(tokens), bool)
        self._hashed = RollingHash(tokens)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all spans of `length` unmarked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.taken)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._hashed(starts, starts + length)

    def is_still_free(self, start: int, length: int) -> bool:
        """Return whether a span is still unmarked. Tiles of equal length cannot overlap it without covering an end."""
        return not (self.taken[start] or self.taken[start + length - 1])


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly mark the longest unmarked match until no match of at least `min_length` tokens remains.

    Tiles never overlap and may appear in any order in the text. Ties between matches of equal length are
    broken by earliest position in the pattern, then in the text.
    """
    sequences = (_TokenSequence(pattern), _TokenSequence(text))
    tiles = []
    length = _longest_match_length(*sequences, min_length, min(len(pattern), len(text)))
    while length >= min_length:
        tiles += _mark_tiles(*sequences, length)
        length = _longest_match_length(*sequences, min_length, length - 1)
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Find the length of the longest unmarked match by binary search. Return `min_length - 1` if there is none."""
    best_length, length = min_length - 1, min_length
    while best_length < max_length:
        if np.isin(pattern.free_runs(length)[1], text.free_runs(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.free_runs(
        length
    ), text.free_runs(length)
    is_shared = np.isin(text_hashes, pattern_hashes)
    starts_by_hash, tiles = defaultdict(deque), []
    for start, span_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        starts_by_hash[span_hash].append(start)
    for start, span_hash in zip(pattern_starts.tolist(), pattern_hashes.tolist()):
        queue = starts_by_hash[span_hash]
        while queue and not text.is_still_free(queue[0], length):
            queue.popleft()
        if queue and pattern.is_still_free(start, length):
            pattern_slice = slice(start, start + length)
            text_slice = slice(queue[0], queue[0] + length)
            if np.array_equal(pattern.tokens[pattern_slice], text.tokens[text_slice]):
                pattern.taken[pattern_slice] = text.taken[text_slice] = True
                tiles.append(Tile(start, queue[0], length))
    return tiles

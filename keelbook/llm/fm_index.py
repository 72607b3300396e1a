"""A bidirectional FM-index (Lam et al., 2009) over one vocabulary shard, for finding words at edit distance 1.

The indexed text is the circular concatenation of the sorted words, each preceded by a delimiter. Every substring
maps to an interval in the text's suffix array and to an equally sized interval in that of the reversed text.
Extending the substring by a symbol at either end narrows both intervals. Searches are vectorized across queries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from keelbook.llm.arrays import lengths_to_offsets

DELIMITER = 0
LEFT, RIGHT = -1, 1


class _WaveletMatrix:
    """The Burrows-Wheeler transform (the symbol before each sorted suffix), stored with one level per bit."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        sorted_starts = lengths_to_offsets(np.bincount(symbols))[:-1]
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(
                (
                    bit,
                    lengths_to_offsets(is_set).astype(np.int32),
                    np.count_nonzero(~is_set),
                )
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        # The last level groups equal symbols together, but not in sorted order.
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._shifts = sorted_starts - starts[np.argsort(symbols[starts])]

    def follow(
        self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend each interval by a symbol.

        Returns the new start, the new size and the number of smaller symbols in the original interval.
        """
        smaller_counts = np.zeros_like(low)
        for bit, rank1, zero_count in self._levels:
            is_set = (symbols >> bit & 1).astype(bool)
            low_rank = rank1[low]
            high_rank = rank1[high]
            low, high = low - low_rank, high - high_rank
            smaller_counts += is_set * (high - low)
            low = np.where(is_set, zero_count + low_rank, low)
            high = np.where(is_set, zero_count + high_rank, high)
        return low + self._shifts[symbols], high - low, smaller_counts

    def distinct(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each interval, as parallel arrays of interval indices and symbols."""
        interval_ids = np.arange(len(low))
        symbols = np.zeros_like(low)
        for _, rank1, zero_count in self._levels:
            low, high = (
                np.concatenate([bound - rank1[bound], zero_count + rank1[bound]])
                for bound in (low, high)
            )
            non_empty = np.flatnonzero(low < high)
            is_set, parents = np.divmod(non_empty, max(len(interval_ids), 1))
            low, high, interval_ids, symbols = (
                low[non_empty],
                high[non_empty],
                interval_ids[parents],
                2 * symbols[parents] + is_set,
            )
        return interval_ids, symbols


class _Matches(NamedTuple):
    """Partial matches, each with its query index, the text position of its next symbol (`place`) and two intervals."""

    query: np.ndarray
    place: np.ndarray
    start: np.ndarray
    opposite_start: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray) -> "_Matches":
        return _Matches(*(field[selector] for field in self))

    def moved(self, step: int) -> "_Matches":
        return self._replace(place=self.place + step)

    @staticmethod
    def joined(parts: Sequence["_Matches"]) -> "_Matches":
        return _Matches(*map(np.concatenate, zip(*parts)))


class FmIndex:
    """An index of distinct, non-empty words sorted by code point. A word's id is its position in that order."""

    def __init__(self, words: Sequence[str]) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self._text = np.insert(symbols, lengths_to_offsets(self._lengths), DELIMITER)
        self._middles = (
            lengths_to_offsets(self._lengths + 1)[:-1] + 1 + self._lengths // 2
        )
        self._sides = {
            side: _WaveletMatrix(
                circular_text[
                    _build_suffix_array(circular_text, self._lengths.max() + 2) - 1
                ]
            )
            for side, circular_text in (
                (LEFT, self._text[:-1]),
                (RIGHT, self._text[:0:-1]),
            )
        }

    def near_words(
        self, query_ids: np.ndarray, exact_side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, word) id pairs where the word is the query with one code point substituted or inserted.

        The half of the query on `exact_side` is matched exactly, from the middle outwards. The search then reverses
        direction and matches the other half with one edit. Searching with both sides finds every such word.
        """
        midpoints = self._middles[query_ids]
        zeros = np.zeros_like(query_ids)
        start_positions = {LEFT: midpoints - 1, RIGHT: midpoints}
        full_sizes = zeros + len(self._text) - 1
        initial_matches = _Matches(
            np.arange(len(query_ids)),
            start_positions[exact_side],
            zeros,
            zeros,
            full_sizes,
        )
        half_matches = self._match_to_delimiter(initial_matches, exact_side)

        side = -exact_side
        reversed_matches = _Matches(
            half_matches.query,
            start_positions[side][half_matches.query],
            half_matches.opposite_start,
            half_matches.start,
            half_matches.size,
        )
        full_matches = self._match_to_delimiter(
            self._errors(reversed_matches, side), side
        )
        # Suffixes that start with the delimiter sort first, in word order, so the interval start is the word id.
        return query_ids[full_matches.query], (
            full_matches.start if side == LEFT else full_matches.opposite_start
        )

    def _extend(self, matches: _Matches, symbols: np.ndarray, side: int) -> _Matches:
        start, size, smaller_counts = self._sides[side].follow(
            matches.start, matches.start + matches.size, symbols
        )
        return matches._replace(
            start=start,
            opposite_start=matches.opposite_start + smaller_counts,
            size=size,
        )

    def _match_to_delimiter(self, matches: _Matches, side: int) -> _Matches:
        """Match the remaining query symbols exactly, up to the word boundary."""
        completed = [matches.take([])]
        while len(matches.query):
            symbols = self._text[matches.place]
            matches = self._extend(matches, symbols, side).moved(side)
            completed.append(
                matches.take(
                    np.flatnonzero((matches.size > 0) & (symbols == DELIMITER))
                )
            )
            matches = matches.take(
                np.flatnonzero((matches.size > 0) & (symbols != DELIMITER))
            )
        return _Matches.joined(completed)

    def _errors(self, matches: _Matches, side: int) -> _Matches:
        """Advance each query, branching on every insertion or substitution that occurs in the indexed text."""
        branches = [matches.take([])]
        while len(matches.query):
            # The query itself is indexed, so an interval of size 1 contains no other candidates.
            matches = matches.take(matches.size > 1)
            interval_ids, symbols = self._sides[side].distinct(
                matches.start, matches.start + matches.size
            )
            matches = self._extend(matches.take(interval_ids), symbols, side)
            expected = self._text[matches.place]
            is_mismatch = (symbols != expected) & (symbols != DELIMITER)
            within_word = expected != DELIMITER
            insertions = matches.take(is_mismatch)
            substitutions = matches.take(is_mismatch & within_word).moved(side)
            branches += [insertions, substitutions]
            matches = matches.take((symbols == expected) & within_word).moved(side)
        return _Matches.joined(branches)


def _build_suffix_array(circular_text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the positions of a circular text by at least their next `depth` symbols, using prefix doubling."""
    keys = circular_text.astype(np.int64)
    prefix_length = 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + np.roll(keys, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)

"""Vectorized Viterbi segmentation of words into subword pieces, batching words of equal length.

With a unigram vocabulary, a path's score is the sum of its pieces' log probabilities. A byte-pair (BPE) vocabulary
has no such scores, but a word's BPE encoding is the only segmentation in which every adjacent pair, re-encoded in
isolation, yields the same two pieces. A transition that violates this costs 1, so the best path is the BPE encoding.
"""

import numpy as np
import pyarrow as pa

from keelbook.llm.arrays import (
    HASH_BASE,
    list_array,
    list_sums,
    lengths_to_offsets,
    string_array,
)
from keelbook.llm.pieces import NO_PIECE, Vocabulary
from keelbook.llm.words import utf8_bytes

# An out-of-vocabulary character falls back to bytes, and scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
INSIDE_PIECE = -2
PAIR_CACHE_BITS = 20


class Segmenter:
    """Encodes texts with one vocabulary, caching which pairs of pieces may be adjacent."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._longest = max(int(vocabulary.lengths.max()), 1)
        self._shifts = np.uint64(HASH_BASE) ** vocabulary.lengths.astype(np.uint64)
        self._scores = np.append(
            vocabulary.scores, vocabulary.scores.min() - UNKNOWN_PENALTY
        )
        self._known_pairs = np.full(1 << PAIR_CACHE_BITS, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids, first splitting it into words between byte pairs that occur in no piece."""
        data, byte_offsets = utf8_bytes(texts)
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = ~self._vocabulary.joins[data[:-1], data[1:]]
        is_word_start[byte_offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = string_array(data, starts).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(starts, byte_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = utf8_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = list_sums(is_char_start, byte_offsets)
        word_starts = lengths_to_offsets(lengths)[:-1]
        pieces = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            positions = word_starts[lengths == length, None] + np.arange(length)
            pieces[positions] = self._backtrack(self._forward(code_points[positions]))

        # Emit an id for every byte of an unknown character, but only for the first byte of a piece.
        byte_pieces = pieces[np.cumsum(is_char_start) - 1]
        is_unknown = byte_pieces == NO_PIECE
        emit_idx = np.flatnonzero(
            is_unknown | (is_char_start & (byte_pieces != INSIDE_PIECE))
        )
        ids = np.where(
            is_unknown[emit_idx],
            self._vocabulary.byte_ids[data[emit_idx]],
            byte_pieces[emit_idx],
        )
        return list_array(ids, np.searchsorted(emit_idx, byte_offsets))

    def _forward(self, words: np.ndarray) -> np.ndarray:
        """Compute backpointers for rows of code points: the last piece on the best path to each prefix."""
        n_words, length = words.shape
        rows = np.arange(n_words)
        hashes = np.zeros((n_words, min(length, self._longest) + 1), np.uint64)
        best_scores = np.zeros((n_words, length + 1))
        backpointers = np.full((n_words, length + 1), NO_PIECE, np.int32)
        for end in range(1, length + 1):
            # Columns hold the hashes of the substrings ending here, from the longest to the empty string.
            hashes[:, :-1] = (hashes[:, 1:] + words[:, end - 1, None] + 1) * np.uint64(
                HASH_BASE
            )
            start = max(end - self._longest, 0)
            pieces = self._vocabulary.find(hashes[:, start - end - 1 : -1])
            path_scores = best_scores[:, start:end] + self._step_scores(
                backpointers[:, start:end], pieces
            )
            best_idx = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_idx],
                pieces[rows, best_idx],
            )
        return backpointers

    def _backtrack(self, backpointers: np.ndarray) -> np.ndarray:
        """Return the piece starting at each character, `INSIDE_PIECE` for continuations, or `NO_PIECE` if unknown."""
        pieces = np.full_like(backpointers[:, 1:], INSIDE_PIECE)
        rows = np.arange(len(backpointers))
        ends = np.full(len(backpointers), pieces.shape[1])
        while len(rows):
            piece_ids = backpointers[rows, ends]
            ends = ends - np.where(
                piece_ids == NO_PIECE, 1, self._vocabulary.lengths[piece_ids]
            )
            pieces[rows, ends] = piece_ids
            rows, ends = rows[ends > 0], ends[ends > 0]
        return pieces

    def _step_scores(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        is_piece = pieces != NO_PIECE
        if self._vocabulary.halves is None:
            scores = self._scores[pieces]
        else:
            scores = np.zeros(pieces.shape)
            is_pair = is_piece & (previous != NO_PIECE)
            scores[is_pair] = self._may_follow(previous[is_pair], pieces[is_pair]) - 1.0
        # The last column is a single character, which is allowed even if it is out of vocabulary.
        scores[:, :-1][~is_piece[:, :-1]] = -np.inf
        return scores

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Memoize `_stay_apart` in a fixed-size cache. Each entry packs a pair key with the result in the low bit."""
        pair_keys = left_ids.astype(np.int64) * len(self._scores) + right_ids
        slots = pair_keys.view(np.uint64) * np.uint64(HASH_BASE) >> (
            64 - PAIR_CACHE_BITS
        )
        entries = self._known_pairs[slots]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            entries[is_miss] = pair_keys[is_miss] << 1 | self._stay_apart(
                left_ids[is_miss], right_ids[is_miss]
            )
            self._known_pairs[slots[is_miss]] = entries[is_miss]
        return entries & 1

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the concatenation of two pieces yields the same two pieces.

        Their merges are undone in reverse order. The two parts at the boundary must never form a piece that
        would be merged before either part is merged within its own side. On a tie, the left merge wins.
        """
        vocabulary = self._vocabulary
        scores = self._vocabulary.scores
        is_valid = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_limit = right_limit = np.full(len(left_ids), -np.inf)
        while len(pending):
            merged = vocabulary.find(
                vocabulary.hashes[left_ids] * self._shifts[right_ids]
                + vocabulary.hashes[right_ids]
            )
            would_merge = (
                (merged != NO_PIECE)
                & (scores[merged] > left_limit)
                & (scores[merged] >= right_limit)
            )
            is_valid[pending[would_merge]] = False

            left_edge = vocabulary.halves[left_ids, 1]
            right_edge = vocabulary.halves[right_ids, 0]
            undo_left = (left_edge != NO_PIECE) & (
                (right_edge == NO_PIECE) | (scores[left_ids] < scores[right_ids])
            )
            is_active = ~would_merge & (undo_left | (right_edge != NO_PIECE))
            left_limit = np.where(undo_left, scores[left_ids], left_limit)[is_active]
            right_limit = np.where(undo_left, right_limit, scores[right_ids])[is_active]
            left_ids = np.where(undo_left, left_edge, left_ids)[is_active]
            right_ids = np.where(undo_left, right_ids, right_edge)[is_active]
            pending = pending[is_active]
        return is_valid

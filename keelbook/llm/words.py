"""Vectorized word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from keelbook.llm.arrays import lengths_to_offsets, positions_in_lists, string_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word `j` is `data[starts[j]:ends[j]]`. Text `i` starts at word `offsets[i]` and byte `bounds[i]`.
    Each text in `data` is followed by a newline.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        return string_array(
            self.data[non_whitespace_mask(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )


@dataclass(frozen=True)
class Tokens:
    """The 64-bit word hashes for a batch of texts."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def positions(self) -> np.ndarray:
        """Return each token's position within its text."""
        return positions_in_lists(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def per_text(self) -> list[np.ndarray]:
        return [
            self.hashes[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        ]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and each text's byte offset."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: pa.Array) -> Words:
    data, bounds = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
    word_boundaries = np.flatnonzero(np.diff(non_whitespace_mask(data), prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def hash_words(
    words: Words, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> Tokens:
    """Hash the words, computing each distinct word's hash once. Words that are empty after `normalize` are dropped."""
    encoded = words.spellings().dictionary_encode()
    vocabulary = (
        normalize(encoded.dictionary) if normalize else encoded.dictionary
    ).cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_indices = encoded.indices.to_numpy()
    is_nonempty = pc.binary_length(vocabulary).to_numpy() > 0
    if is_nonempty.all():
        return Tokens(hashes[word_indices], words.offsets)
    nonempty_positions = np.flatnonzero(is_nonempty[word_indices])
    return Tokens(
        hashes[word_indices[nonempty_positions]],
        np.searchsorted(nonempty_positions, words.offsets),
    )


def tokenize(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> Tokens:
    return hash_words(split_words(texts), normalize)


def bare(words: pa.Array) -> pa.Array:
    """Lowercase words and remove everything except Unicode letters, marks and numbers."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")

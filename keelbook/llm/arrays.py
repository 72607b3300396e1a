"""Hashing and ragged list utilities for flat NumPy arrays. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, given the list lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking which `values` are in `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each unsigned 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin rolling hash. After one pass over a sequence, any slice can be hashed in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values), pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._prefixes = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._inverse_powers[
            starts
        ]

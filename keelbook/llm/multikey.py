"""Frequent prefix counting by multikey three-way quicksort (Bentley and Sedgewick, 1997) of suffix pointers."""

import numpy as np

from keelbook.llm.arrays import lengths_to_offsets

END_TOKEN = -1
SMALLER, EQUAL, LARGER = SIDES = range(3)


def find_frequent_prefixes(
    tokens: np.ndarray, pointers: np.ndarray, weights: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and count of each distinct prefix occurring at least `min_count` times in the suffixes.

    A suffix runs from its pointer to the next `END_TOKEN` in `tokens`, and its weight is its occurrence count.
    Each partition holds suffixes with a common prefix and is split three ways on a random pivot chosen from
    their next tokens. The equal subpartition extends the prefix, and its total weight is that prefix's count.
    Subpartitions too small to hold a frequent prefix are pruned. All partitions are split in one vectorized step.
    """
    rng = np.random.default_rng(0)
    results = [np.zeros((3, 0), np.int64)]
    sizes, depths, weights = (
        np.array([len(pointers)]),
        np.array([0]),
        weights.astype(np.float64),
    )
    while len(pointers):
        keys = tokens[pointers]
        pivots = pointers[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        sides = (np.sign(keys - np.repeat(tokens[pivots], sizes)) + EQUAL).astype(
            np.int8
        )
        subpartition_ids = np.repeat(np.arange(len(sizes)) * len(SIDES), sizes) + sides
        counts, subpartition_sizes = (
            np.bincount(subpartition_ids, bin_weights, len(sizes) * len(SIDES))
            .astype(np.int64)
            .reshape(-1, len(SIDES))
            for bin_weights in (weights, None)
        )
        is_frequent = counts >= min_count
        is_frequent[:, EQUAL] &= tokens[pivots] != END_TOKEN
        results.append(
            np.stack([pivots - depths, depths + 1, counts[:, EQUAL]])[
                :, is_frequent[:, EQUAL]
            ]
        )

        # A stable sort by side alone keeps each subpartition contiguous. The order of partitions does not matter.
        active_indices = np.flatnonzero(is_frequent.ravel()[subpartition_ids])
        active_indices = active_indices[
            np.argsort(sides[active_indices], kind="stable")
        ]
        pointers, weights = (pointers + (sides == EQUAL))[active_indices], weights[
            active_indices
        ]
        sizes, depths = (
            subpartition_sizes.T[is_frequent.T],
            np.stack([depths, depths + 1, depths])[is_frequent.T],
        )
    return tuple(np.concatenate(results, axis=1))

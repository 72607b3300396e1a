"""Fit the weight of a language model's Dirichlet prior by the method of moments.

Under this prior, a word seen `n` times is followed by a new draw from the unigram distribution with probability
`weight / (weight + n)`, and otherwise by one of its previous successors. The number of distinct bigrams therefore
grows with the weight, and the fit picks the weight at which the expected number matches the observed number.

Duplicated text adds tokens but no new bigrams, making the language look too predictable. The fit therefore counts
a word once per distinct *passage* that ends with it. These counts are estimated from a sketch of all passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, floor, log2

from keelbook.llm.arrays import mix64
from keelbook.llm.words import Tokens

CANDIDATE_WEIGHTS = np.geomspace(1, 2**24, 97)
BANDS_PER_DOUBLING = 4

# A passage is a token plus up to seven preceding tokens. Each step doubles the hashed window.
PASSAGE_STEPS = (1, 2, 4)

# A k-minimum values (KMV) sketch of this size estimates the distinct count with about 1% error.
SKETCH_SIZE = 1 << 13


@dataclass(frozen=True)
class FrequencyBands:
    """A corpus's words, grouped into at most a few hundred bands of similar frequency.

    Band `i` has `words[i]` words, which occur `tokens[i]` times and end about `passages[i]` distinct passages.
    """

    words: np.ndarray
    tokens: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, sketches: DataFrame) -> FrequencyBands:
        """Build bands from each `gram`'s `count` and the sketches' distinct `passage` hashes with their last `gram`."""
        merged_sketch = sketches.orderBy("passage").limit(SKETCH_SIZE)
        passage_counts = merged_sketch.groupBy("gram").agg(
            count("*").alias("ended"), F.max("passage").alias("passage")
        )
        band = floor(log2("count") * BANDS_PER_DOUBLING)
        agg_exprs = (
            "count(*)",
            "sum(count)",
            "coalesce(sum(ended), 0)",
            f"coalesce(max(passage), {1 - 2**63})",
        )
        bands = (
            counts.join(broadcast(passage_counts), "gram", "left")
            .groupBy(band)
            .agg(*map(expr, agg_exprs))
        )
        _, words, tokens, sample_counts, max_hashes = (
            np.array(sorted(bands.collect()), np.int64).reshape(-1, 5).T
        )
        sampling_rate = (
            1
            if sample_counts.sum() < SKETCH_SIZE
            else (int(max_hashes.max()) + 2**63) / 2**64
        )
        return cls(words, tokens, sample_counts / sampling_rate)

    def fit_weight(self, n_bigrams: int) -> float:
        """Fit the weight to the number of distinct bigrams, clamped to the range of `CANDIDATE_WEIGHTS`."""
        expected = list(map(self.expected_pairs, CANDIDATE_WEIGHTS))
        return float(np.exp(np.interp(n_bigrams, expected, np.log(CANDIDATE_WEIGHTS))))

    def expected_pairs(self, weight: float) -> float:
        """Estimate the number of distinct bigrams the corpus would have under a prior of this weight."""
        counts = self.passages / self.words
        prior_draws = np.minimum(counts, 1) + weight * np.log1p(
            np.maximum(counts - 1, 0) / (weight + 0.5)
        )
        log_miss_probs = np.log1p(-counts / (self.passages.sum() + 1))
        return float(
            self.words @ -np.expm1(np.outer(prior_draws, log_miss_probs)) @ self.words
        )


def build_passage_sketch(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest distinct signed passage hashes and their last tokens. None ends at a text's first token."""
    hashes = tokens.hashes
    positions = tokens.positions()
    for step in PASSAGE_STEPS:
        hashes = mix64(hashes) + np.where(positions >= step, np.roll(hashes, step), 0)
    passages = hashes[positions > 0].view(np.int64)
    last_tokens = tokens.hashes[positions > 0].view(np.int64)
    in_sketch = passages <= np.unique_counts(passages).values[:SKETCH_SIZE].max(
        initial=-(2**63)
    )
    min_hashes, indices = np.unique(passages[in_sketch], return_index=True)
    return min_hashes, last_tokens[in_sketch][indices]

"""Document quality classifier using regularised quadratic discriminant analysis on text statistics.

Good and poor documents are each modelled as a Gaussian. Each class covariance is shrunk towards the pooled
covariance and the overall feature variances (Friedman, "Regularized Discriminant Analysis", 1989), which
keeps it invertible for rare classes and constant features.
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from keelbook.llm.arrays import list_array, list_sums, mix64
from keelbook.llm.frames import (
    unpack_columns,
    pack_columns,
    per_text,
    struct_array,
    clean_labels,
    with_fields,
)
from keelbook.llm.words import Tokens, hash_words, split_words

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = {
    "symbols": "#*$%&|<>{}[]\\^~",
    "punctuation": ".,;:!?",
    "digits": digits,
    "capitals": ascii_uppercase,
}
FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    *CHARACTER_CLASSES,
)
SHORT_WORD_BYTES = 3
MIN_VARIANCE = 1e-4
MIN_QUALITY = 0.3
MAX_BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution with a precomputed Cholesky factor of its covariance."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -0.5 * (squared Mahalanobis distance + log determinant)."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.cholesky)).sum()


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each feature row."""
        log_odds = (
            self.good.log_density(features)
            - self.poor.log_density(features)
            + self.prior_log_odds
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.2
) -> QualityModel:
    """Fit the classifier on all documents whose `doc_id` has a `label`: 1 for good, 0 for poor.

    `pooling` weights the pooled covariance and `shrinkage` weights the overall variances. Null and
    conflicting labels are ignored. If either class has no examples, the model scores every text with the
    smoothed fraction of good examples, which is 0.5 when there are no labels.
    """
    moments = _compute_class_moments(
        _build_training_examples(docs.select("doc_id", "text"), labels)
    )
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian(np.zeros(len(FEATURES)), np.eye(len(FEATURES)))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    diag_cov = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), MIN_VARIANCE)
    )
    shrunk_covs = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled_cov)
        + shrinkage * diag_cov
        for cov in covariances
    ]
    return QualityModel(
        *map(Gaussian, means, np.linalg.cholesky(shrunk_covs)), prior_log_odds
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a text is good. A null or empty text is scored with all features at 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return struct_array(
            {"score": model.probabilities(extract_text_features(texts))}
        )

    return with_fields(docs, per_text(score_batch, "score double"), ["score"])


def drop_poor_quality(
    docs: DataFrame, model: QualityModel, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows with a quality score of at least `threshold`, unchanged."""
    scored = score_quality(docs.select(pack_columns(docs)), model)
    return scored.where(col("score") >= threshold).select(unpack_columns(docs))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, applying log1p to sizes and sqrt to ratios to make them more Gaussian."""
    words = split_words(texts)
    tokens = hash_words(words)
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = list_sums(lengths, words.offsets)
    prev_hashes = np.roll(tokens.hashes, 1)
    has_prev = tokens.positions() > 0

    sizes = [
        words.counts,
        n_bytes / n_words,
        words.counts / list_sums(words.data == ord("\n"), words.bounds),
    ]
    word_counts = [
        list_sums(lengths <= SHORT_WORD_BYTES, words.offsets),
        list_sums(has_prev & (tokens.hashes == prev_hashes), words.offsets),
        _count_repeated_tokens(tokens, tokens.hashes),
        _count_repeated_tokens(tokens, tokens.hashes + mix64(prev_hashes) * has_prev),
    ]
    class_masks = (
        np.isin(np.arange(256), list(chars.encode()))
        for chars in CHARACTER_CLASSES.values()
    )
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(mask[words.data]), words.bounds))
        for mask in class_masks
    ]
    ratios = [
        *(np.array(word_counts) / n_words),
        *(np.array(byte_counts) / np.maximum(n_bytes, 1)),
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _count_repeated_tokens(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Count, per text, the tokens whose hash already occurred earlier in that text."""
    text_index_bits = max(len(tokens.counts).bit_length(), 1)
    sorted_keys = np.sort(
        tokens.owners().astype(np.uint64) << (64 - text_index_bits)
        | hashes >> text_index_bits
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.diff(sorted_keys) == 0), tokens.offsets)
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `label` and feature vector `x` of each labelled row. Neither join strategy shuffles the texts."""
    valid_labels = clean_labels(labels)
    features = per_text(_extract_feature_arrays, "array<double>").alias("x")
    if labels.count() <= MAX_BROADCAST_LABELS:
        return docs.join(broadcast(valid_labels), "doc_id").select("label", features)
    return docs.select("doc_id", features).join(valid_labels, "doc_id")


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return list_array(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of `[1, *x]` per label, giving the count, feature sums and cross-product sums."""
    size = len(FEATURES) + 1
    cells = examples.selectExpr("label", "array_prepend(x, 1D) AS x").selectExpr(
        "label",
        "posexplode(flatten(transform(x, a -> transform(x, b -> a * b)))) AS (cell, product)",
    )
    moments = np.zeros((2, size * size))
    for label, cell, total in cells.groupBy("label", "cell").sum("product").collect():
        moments[label, cell] = total
    return moments.reshape(2, size, size)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)

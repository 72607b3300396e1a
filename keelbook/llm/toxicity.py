"""Toxicity scoring by compression distance, comparing how well two zstandard dictionaries compress a text window.

One dictionary is trained on toxic text and one on ordinary text. A window is a *hit* if the bytes saved by the
toxic dictionary, relative to the ordinary one, reach a threshold. That threshold, and the logistic model that maps
a text's hits to a probability, are calibrated on held-out documents.

A toxic document consists mostly of ordinary words, so two steps reduce noise. First, each window is a single word,
with its bytes expanded so that such a short input is still compressible. Second, the toxic dictionary is refined
iteratively: it is retrained on only the windows that it compresses best in the *other* half of the toxic
documents, where spurious matches do not recur.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from keelbook.llm.arrays import (
    RollingHash,
    flatten_lists,
    list_array,
    list_sums,
    lengths_to_offsets,
    positions_in_lists,
    mix64,
    string_array,
)
from keelbook.llm.frames import (
    per_text,
    struct_array,
    text_column,
    clean_labels,
    with_fields,
)
from keelbook.llm.words import bare, split_words, utf8_bytes
from keelbook.operators.relational import last_per_key, union_all
from keelbook.sources.scratch import ScratchFolder

LABELS = ORDINARY, TOXIC = (0, 1)

PASSAGE_WINDOWS = 64
THRESHOLDS = range(2, 20, 2)

REFINEMENT_ROUNDS = 3
REFINEMENT_THRESHOLD = 4

# The trainer keeps the most frequent content, so a small dictionary drops the remaining spurious matches.
DICTIONARY_BYTES = 2 << 20
REFINED_DICTIONARY_BYTES = 32 << 10
TRAINER_OPTIONS = {"k": 32, "d": 8, "split_point": 1.0}
COMPRESSOR_OPTIONS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "min_match": 4,
    "search_log": 6,
    "window_log": 22,
    "hash_log": 20,
    "chain_log": 22,
}

# Without padding, zstandard would store a single word uncompressed and fail to train on very few samples.
PADDING = bytes(24)
PADDING_SAMPLES = 8

# Each distinct window of a chunk is compressed once, so larger chunks mean less work.
SCORING_CHUNK_BYTES = 8 << 20

CALIBRATION_PARTS = 4
INTERCEPT = np.array([1.0, 0.0, 0.0, 0.0])
L2_PENALTY = 0.1
NEWTON_STEPS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the ordinary and toxic dictionaries, the hit threshold in bytes, and the logistic weights."""

    dictionaries: tuple[bytes, bytes]
    threshold: int
    weights: np.ndarray


class WindowCompressor:
    """Compresses windows with both dictionaries, initializing the compressors once per task."""

    def __init__(self, dictionaries: Sequence[bytes]) -> None:
        self._dictionaries = dictionaries

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return list(map(compressor_for, self._dictionaries))

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        padded = [window + PADDING for window in windows.to_numpy(zero_copy_only=False)]
        ordinary, toxic = (
            np.fromiter(map(len, map(codec.compress, padded)), np.int64)
            for codec in self._compressors
        )
        return ordinary - toxic

    def text_savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved for every window in the texts, and each text's window offsets."""
        unique_windows, window_indices, offsets = _extract_windows(texts)
        return self.savings(unique_windows)[window_indices], offsets


def compressor_for(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that uses only the dictionary's raw content.

    Its byte frequencies are ignored because they would discriminate by language rather than toxicity.
    """
    options = zstandard.ZstdCompressionParameters(**COMPRESSOR_OPTIONS)
    compression_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compression_dict.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=options
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 2000
) -> ToxicityModel:
    """Fit a toxicity model from documents and a `label` per `doc_id`: 1 for toxic, 0 for ordinary.

    At most `max_examples` documents per class are sampled by a hash of their id. Duplicates count
    once, and null or conflicting labels are ignored. If either class has no examples, every text scores
    the smoothed toxic class prior, which is 0.25 if there are no labels at all.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        valid_labels = scratch.save(
            clean_labels(labels).join(docs, "doc_id", "left_semi")
        )
        n_ordinary, n_toxic = valid_labels.agg(
            *(count_if(col("label") == label) for label in LABELS)
        ).first()
        examples = scratch.save(
            _sample_examples(docs, valid_labels, max_examples), long_texts=True
        )
        dictionaries = _train_dictionaries(examples.where("NOT calibrates"))
        feature_col = per_text(
            partial(_extract_features_by_threshold, WindowCompressor(dictionaries)),
            "array<double>",
        )
        calibration = examples.where("calibrates").select(
            "example", "label", feature_col.alias("evidence")
        )
        calibration = calibration.toArrow().sort_by("example")

    features = flatten_lists(calibration["evidence"].combine_chunks())[0].reshape(
        -1, len(THRESHOLDS), len(INTERCEPT)
    )
    toxic_prior = (n_toxic + 1) / (n_ordinary + n_toxic + 4)
    return ToxicityModel(
        dictionaries,
        *_calibrate(features, calibration["label"].to_numpy(), toxic_prior)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that a text is toxic), `n_windows` and `n_toxic_windows`.

    A null or empty text has no windows and gets the same score as any text with no hits.
    """
    compressor = WindowCompressor(model.dictionaries)

    def score_batch(texts: pa.Array) -> pa.Array:
        savings, offsets = compressor.text_savings(texts)
        is_hit = savings >= model.threshold
        score = _sigmoid(_extract_features(is_hit, offsets) @ model.weights)
        hits = list_sums(is_hit, offsets)
        return struct_array(
            {"score": score, "n_windows": np.diff(offsets), "n_toxic_windows": hits}
        )

    results = per_text(
        score_batch,
        "score double, n_windows long, n_toxic_windows long",
        SCORING_CHUNK_BYTES,
    )
    return with_fields(docs, results, ["score", "n_windows", "n_toxic_windows"])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts per `label`, adding a content hash (`example`) and a calibration split flag (`calibrates`)."""
    hash_ordered = labels.orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels = union_all(
        hash_ordered.where(col("label") == label).limit(max_examples)
        for label in LABELS
    )
    texts = docs.select("doc_id", text_column()).join(
        broadcast(sampled_labels), "doc_id"
    )
    # Deduplicate by content first, on the map side. Keeping one text per id then enforces the sample size limit.
    deduplicated = last_per_key(
        texts.withColumn("example", xxhash64("label", "text")), ["example"], ["doc_id"]
    )
    examples = last_per_key(deduplicated, ["doc_id"], ["example"])
    return examples.withColumn("calibrates", col("example") % CALIBRATION_PARTS == 0)


def _extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, each occurrence's index into them, and each text's window offsets.

    A window is a lowercased word with punctuation removed and a space on either side.
    """
    words = split_words(texts)
    encoded = words.spellings().dictionary_encode()
    normalized = bare(encoded.dictionary).dictionary_encode()
    window_indices = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
    nonempty_positions = np.flatnonzero(
        (pc.binary_length(normalized.dictionary).to_numpy() > 0)[window_indices]
    )
    unique_windows = _expand_window_bytes(
        pc.binary_join_element_wise(" ", normalized.dictionary, " ", "")
    )
    return (
        unique_windows,
        window_indices[nonempty_positions],
        np.searchsorted(nonempty_positions, words.offsets),
    )


def _expand_window_bytes(windows: pa.Array) -> pa.Array:
    """Replace each byte with a 4-byte hash of the prefix ending there, anchoring matches to the start of the word."""
    data, offsets = utf8_bytes(windows)
    prefix_hashes = RollingHash(data)(
        np.repeat(offsets[:-1], np.diff(offsets)), np.arange(len(data)) + 1
    )
    return string_array(mix64(prefix_hashes).astype("<u4"), 4 * offsets).view(
        pa.binary()
    )


def _train_dictionaries(train_df: DataFrame) -> tuple[bytes, bytes]:
    """Train both dictionaries on the driver. Compression and window selection run on the executors."""

    def collect_samples(
        label: int, compressor: WindowCompressor | None = None
    ) -> list[bytes]:
        sample_col = per_text(
            partial(_build_training_samples, compressor), "binary"
        ).alias("sample")
        samples_df = train_df.where(col("label") == label).select("example", sample_col)
        return samples_df.toArrow().sort_by("example")["sample"].to_pylist()

    ordinary_dict = _train_dictionary(collect_samples(ORDINARY), DICTIONARY_BYTES)
    toxic_samples = collect_samples(TOXIC)
    for i in range(REFINEMENT_ROUNDS):
        toxic_samples = collect_samples(
            TOXIC,
            WindowCompressor(
                [
                    ordinary_dict,
                    _train_dictionary(toxic_samples[i % 2 :: 2], DICTIONARY_BYTES),
                ]
            ),
        )
    return ordinary_dict, _train_dictionary(toxic_samples, REFINED_DICTIONARY_BYTES)


def _build_training_samples(
    compressor: WindowCompressor | None, texts: pa.Array
) -> pa.Array:
    """Concatenate each text's distinct windows. With a `compressor`, keep only those that it scores as toxic."""
    unique_windows, window_indices, offsets = _extract_windows(texts)
    mask = (
        compressor.savings(unique_windows) >= REFINEMENT_THRESHOLD
        if compressor
        else np.ones(len(unique_windows), bool)
    )
    windows = unique_windows.to_numpy(zero_copy_only=False)
    selected = (
        windows[indices[mask[indices]]]
        for indices in np.split(window_indices, offsets[1:-1])
    )
    return pa.array(
        [b"".join(dict.fromkeys(text_windows)) for text_windows in selected],
        pa.binary(),
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    padded_samples = [*filter(None, samples), *[PADDING] * PADDING_SAMPLES]
    return zstandard.train_dictionary(
        size, padded_samples, **TRAINER_OPTIONS
    ).as_bytes()


def _extract_features_by_threshold(
    compressor: WindowCompressor, texts: pa.Array
) -> pa.Array:
    savings, offsets = compressor.text_savings(texts)
    features = np.hstack(
        [_extract_features(savings >= threshold, offsets) for threshold in THRESHOLDS]
    )
    return list_array(features.ravel(), np.arange(len(texts) + 1) * features.shape[1])


def _calibrate(
    features: np.ndarray, labels: np.ndarray, toxic_prior: float
) -> tuple[int, np.ndarray]:
    """Return the threshold with the lowest log loss and its weights, with the intercept adjusted to `toxic_prior`."""
    if len(set(labels)) < len(LABELS):
        return THRESHOLDS[-1], INTERCEPT * _log_odds(toxic_prior)
    losses, weights = zip(
        *(_fit_logistic(matrix, labels) for matrix in features.swapaxes(0, 1))
    )
    # Break ties by the highest threshold, which gives the fewest false hits in texts longer than the examples.
    best = min(reversed(range(len(losses))), key=losses.__getitem__)
    return THRESHOLDS[best], weights[best] + INTERCEPT * (
        _log_odds(toxic_prior) - _log_odds(labels.mean())
    )


def _extract_features(is_hit: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, hit count, hit density, and the maximum hits in one passage.

    Unlike density, the passage maximum is not diluted in long texts.
    """
    n_windows = np.diff(offsets)
    hits = list_sums(is_hit, offsets)
    cum_hits = lengths_to_offsets(is_hit)
    passage_starts = np.arange(len(is_hit)) - np.minimum(
        positions_in_lists(n_windows), PASSAGE_WINDOWS - 1
    )
    peak_hits = np.zeros_like(hits)
    np.maximum.at(
        peak_hits,
        np.repeat(np.arange(len(hits)), n_windows),
        cum_hits[1:] - cum_hits[passage_starts],
    )
    density = np.sqrt(PASSAGE_WINDOWS * hits / (n_windows + 1))
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(hits), density, np.sqrt(peak_hits)]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression with Newton's method, returning the log loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + L2_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + L2_PENALTY * weights
        )
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum(), weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_odds(probability: float) -> float:
    return np.log(probability / (1 - probability))

"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are ASCII-lowercased words, followed by one end token. The end token is also prepended to each text
as context for its first word. Each order is smoothed using the next lower order as a Dirichlet prior:
`p(w | h) = (count(h w) + weight * p(w | shorter h)) / (count(h) + weight)`, down to add-one-half unigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.errors import DeclarationError
from keelbook.llm.arrays import (
    flatten_lists,
    list_array,
    list_sums,
    lengths_to_offsets,
    positions_in_lists,
    mix64,
)
from keelbook.llm.bloom import build_shard, expected_counts, assign_shards
from keelbook.llm.frames import map_chunks, materialize_and_release, text_column
from keelbook.llm.prior_weight import FrequencyBands, build_passage_sketch
from keelbook.llm.probing import Scorer, StoredFilter, add_scores
from keelbook.llm.words import Tokens, tokenize

# Words are never empty, so the hash of the empty string is safe to use as the end token.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))
UNSEEN_COUNT = 0.5

NGRAMS_PER_SHARD = 1 << 16
MAX_BROADCAST_BYTES = 256 << 20


@dataclass(frozen=True)
class WordCounts:
    """A table of each token's exact `count`, keyed by its hash `gram`, with a frequency summary in `bands`."""

    table: DataFrame
    bands: FrequencyBands

    @property
    def tokens(self) -> int:
        return int(self.bands.tokens.sum())

    @property
    def distinct(self) -> int:
        return int(self.bands.words.sum())

    @property
    def smoothed_total(self) -> float:
        """The total count after adding `UNSEEN_COUNT` for each distinct token and one out-of-vocabulary token."""
        return self.tokens + UNSEEN_COUNT * (self.distinct + 1)


@dataclass(frozen=True)
class Smoothing:
    """Converts the quantized counts (levels) of a text's n-grams into its log10 probability."""

    order: int
    weight: float
    unigram_total: float

    def scores(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score each text. `levels` has one row per token, including the leading end token, and a column per order."""
        positions = positions_in_lists(np.diff(offsets))
        counts = expected_counts(levels[:, 0])
        probabilities = (counts + UNSEEN_COUNT) / self.unigram_total
        for context_length in range(1, self.order):
            context_counts = np.roll(counts, 1)
            # An n-gram cannot be more frequent than its prefix or suffix. This cap removes many false positives.
            counts = np.minimum(
                expected_counts(levels[:, context_length]),
                np.minimum(counts, context_counts),
            )
            interpolated = (counts + self.weight * probabilities) / (
                context_counts + self.weight
            )
            probabilities = np.where(
                positions >= context_length, interpolated, probabilities
            )
        return list_sums(
            np.where(positions > 0, np.log10(np.minimum(probabilities, 1)), 0), offsets
        )


@dataclass(frozen=True)
class NgramModel:
    """A Bloom filter of quantized counts, which grows with the corpus, and its smoothing parameters."""

    counts: StoredFilter
    smoothing: Smoothing


def count_words(docs_df: DataFrame) -> WordCounts:
    """Count the tokens in all rows, including duplicate rows. A null or empty text contributes only an end token."""
    texts_df = docs_df.select(text_column())
    partial_counts_df = map_chunks(
        texts_df, _count_words_and_sketch, "gram long, count long, passage long"
    )
    counts_df = materialize_and_release(
        partial_counts_df.groupBy("gram", "passage").agg(F.sum("count").alias("count"))
    )
    word_counts_df = counts_df.where("passage IS NULL").drop("passage")
    return WordCounts(
        word_counts_df,
        FrequencyBands.of(word_counts_df, counts_df.where("passage IS NOT NULL")),
    )


def fit_ngrams(
    docs_df: DataFrame, words: WordCounts, order: int = 2, weight: float | None = None
) -> NgramModel:
    """Fit a model on all n-grams of `docs_df` up to `order`. `words` must be `count_words(docs_df)`.

    If omitted, the prior `weight` is fitted to the bigrams of all the documents.
    """
    if order < 2 or (weight is not None and weight <= 0):
        raise DeclarationError(
            "the order must be at least 2, and the weight of the prior above 0"
        )
    ngram_filter = _build_filter(docs_df, words, order)
    if weight is None:
        bigram_filter = ngram_filter if order == 2 else _build_filter(docs_df, words, 2)
        (key_count,) = bigram_filter.shards.selectExpr("coalesce(sum(keys), 0)").first()
        weight = words.bands.fit_weight(key_count - words.distinct)
    return NgramModel(ngram_filter, Smoothing(order, weight, words.smoothed_total))


def score_ngrams(
    docs_df: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `score`, the log10 probability of each text and its end token. Null or empty texts score the end token only.

    The filter is broadcast if it fits in `max_broadcast_bytes`. Otherwise it stays distributed and the
    n-grams are shuffled to its shards. Both strategies produce the same scores.
    """
    scorer = Scorer(
        partial(_hash_text_ngrams, model.smoothing.order), model.smoothing.scores
    )
    return add_scores(docs_df, model.counts, scorer, max_broadcast_bytes)


def tokenize_with_boundaries(texts: pa.Array) -> Tokens:
    """Tokenize each text and pad it with an end token on both sides. The leading one serves only as context."""
    words = tokenize(texts, pc.ascii_lower)
    offsets = lengths_to_offsets(words.counts + 2)
    hashes = np.full(offsets[-1], END)
    hashes[np.arange(len(words.hashes)) + 2 * words.owners() + 1] = words.hashes
    return Tokens(hashes, offsets)


def hash_ngrams(tokens: Tokens, order: int) -> np.ndarray:
    """Hash the 1- to `order`-grams ending at each token. Hashes that cross a text boundary are not valid."""
    columns = [tokens.hashes]
    for _ in range(1, order):
        columns.append(mix64(np.roll(columns[-1], 1)) + tokens.hashes)
    return np.array(columns).T


def _hash_text_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenize_with_boundaries(texts)
    return hash_ngrams(tokens, order), tokens.offsets


def _count_words_and_sketch(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per word with its `count` and one per sketched `passage`, so the texts are scanned only once."""
    tokens = tokenize_with_boundaries(chunk["text"])
    word_hashes, counts = np.unique_counts(
        tokens.hashes[tokens.positions() > 0].view(np.int64)
    )
    passages, ending_hashes = build_passage_sketch(tokens)
    word_batch = pa.record_batch(
        {
            "gram": word_hashes,
            "count": counts,
            "passage": pa.nulls(len(word_hashes), pa.int64()),
        }
    )
    sketch_batch = pa.record_batch(
        {
            "gram": ending_hashes,
            "count": pa.nulls(len(ending_hashes), pa.int64()),
            "passage": passages,
        }
    )
    return pa.concat_batches([word_batch, sketch_batch])


def _build_filter(docs_df: DataFrame, words: WordCounts, order: int) -> StoredFilter:
    """Build the sharded Bloom filter of n-gram counts.

    Each chunk is pre-aggregated into one list per shard, so a frequent n-gram is shuffled only once per chunk.
    """
    shard_count = (words.distinct + (order - 1) * words.tokens) // NGRAMS_PER_SHARD + 1
    count_ngrams = partial(_count_ngrams_by_shard, order, shard_count)
    ngrams_df = map_chunks(
        docs_df.select(text_column()),
        count_ngrams,
        "shard long, grams array<long>, counts array<long>",
    )
    unigrams_df = words.table.selectExpr(
        f"pmod(gram, {shard_count})", "array(gram)", "array(count)"
    )
    by_shard = ngrams_df.union(unigrams_df).groupBy("shard")
    shards_df = by_shard.applyInArrow(
        _aggregate_shard, "shard long, keys long, size long, words binary"
    )
    return StoredFilter(
        materialize_and_release(shards_df, long_texts=True), shard_count
    )


def _count_ngrams_by_shard(
    order: int, shard_count: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per `shard` with its distinct `grams` of 2 to `order` tokens and their `counts`."""
    tokens = tokenize_with_boundaries(chunk["text"])
    ngram_hashes = hash_ngrams(tokens, order)
    positions = tokens.positions()
    valid_hashes = [
        ngram_hashes[:, context_length][positions >= context_length]
        for context_length in range(1, order)
    ]
    ngrams, counts = np.unique_counts(np.concatenate(valid_hashes).view(np.int64))
    shard_ids = assign_shards(ngrams, shard_count)
    (shards, lengths), sort_indices = np.unique_counts(shard_ids), np.argsort(shard_ids)
    list_columns = [
        list_array(values[sort_indices], lengths_to_offsets(lengths))
        for values in (ngrams, counts)
    ]
    return pa.record_batch([shards, *list_columns], ["shard", "grams", "counts"])


def _aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one filter shard, summing counts batch by batch so that only its distinct keys stay in memory."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0)
    for batch in batches:
        shard = batch["shard"][0].as_py()
        keys, inverse_indices = np.unique(
            np.append(keys, flatten_lists(batch["grams"])[0]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.append(counts, flatten_lists(batch["counts"])[0])
        )
    bitmap = build_shard(keys.view(np.uint64), counts)
    yield pa.record_batch(
        {
            "shard": [shard],
            "keys": [len(keys)],
            "size": [len(bitmap)],
            "words": [bitmap.tobytes()],
        }
    )

"""Tests for the log-frequency Bloom filter, and for language model scores against exact-count reference models."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from math import floor, log2, log10

import numpy as np
import pyarrow as pa
import pytest

from keelbook.llm import bloom, jobs, language_model, probing, unigrams
from keelbook.llm.language_model import count_words, fit_ngrams, score_ngrams
from keelbook.llm.prior_weight import CANDIDATE_WEIGHTS, FrequencyBands
from keelbook.llm.unigrams import score_unigrams
from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    words_of,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_sample_folder,
    read_stored_rows,
)

END_TOKEN = b""
TRAINING_TEXTS = [
    None,
    "The end",
    "the END",
    "É",
    *(generate_text(seed % 30, 40) for seed in range(70)),
]
EVALUATION_DOCUMENTS = [
    (1, None),
    (2, "the end"),
    (2, "the end"),
    (2, "é never seen"),
    (None, generate_text(3, 40)),
    (5, generate_text(99, 200)),
]


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(word.encode().lower() for word in words_of(text)), END_TOKEN]


def reference_unigram_row(text: str | None, counts: Counter) -> tuple:
    tokens = tokenize_text(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        sum(log10((counts[t] + 0.5) / total) for t in tokens),
    )


def reference_ngram_score(text: str | None, order: int, weight: float) -> float:
    def get_ngrams_per_token(text: str | None) -> list[list[tuple]]:
        padded = (END_TOKEN, *tokenize_text(text))
        return [
            [padded[end - n : end] for n in range(1, min(order, end) + 1)]
            for end in range(2, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for train_text in TRAINING_TEXTS
        for ngrams in get_ngrams_per_token(train_text)
        for ngram in ngrams
    )
    quantized_counts = Counter(
        {
            ngram: 1.5 * 2 ** (count.bit_length() - 1) - 0.5
            for ngram, count in counts.items()
        }
    )
    total = sum(count + 0.5 for ngram, count in counts.items() if len(ngram) == 1) + 0.5
    score = 0.0
    for unigram, *higher_order_ngrams in get_ngrams_per_token(text):
        probability = (quantized_counts[unigram] + 0.5) / total
        for ngram in higher_order_ngrams:
            probability = (quantized_counts[ngram] + weight * probability) / (
                quantized_counts[ngram[:-1]] + weight
            )
        score += log10(probability)
    return score


def sample_text_with_weight(weight: float) -> str:
    """Generate synthetic text, sampling each word from the base distribution or the previous word's observed successors."""
    rng = random.Random(weight)
    successors_by_word = defaultdict(list)
    words = ["w0"]
    for _ in range(100_000):
        successors = successors_by_word[words[-1]]
        use_base_distribution = rng.random() < weight / (weight + len(successors))
        successors.append(
            f"w{int(1000 * rng.random() ** 2)}"
            if use_base_distribution
            else rng.choice(successors)
        )
        words.append(successors[-1])
    return " ".join(words)


def fit_smoothing_weight(spark, texts: list[str | None], order: int = 2) -> float:
    train_df = create_documents_df(spark, enumerate(texts))
    return fit_ngrams(train_df, count_words(train_df), order).smoothing.weight


@pytest.mark.parametrize("weight", [20, 300])
def test_fit_recovers_true_smoothing_weight(spark, weight):
    assert fit_smoothing_weight(
        spark, [sample_text_with_weight(weight)]
    ) == pytest.approx(weight, rel=0.15)


def test_smoothing_weight_is_robust_to_duplicates_and_near_duplicates(spark):
    text = sample_text_with_weight(50)
    assert fit_smoothing_weight(
        spark, [text, f"again {text}", *[text[:2000]] * 200]
    ) == pytest.approx(50, rel=0.15)


@pytest.mark.parametrize("order", [2, 3])
def test_distributed_weight_fit_matches_fit_from_exact_counts(spark, order):
    text = sample_text_with_weight(20)[:20_000]
    texts = [None, "The end", "the END", text, text[:500]]
    padded_docs = [(END_TOKEN, *tokenize_text(text)) for text in texts]
    counts = Counter(token for tokens in padded_docs for token in tokens[1:])
    passages = {
        tokens[:end][-8:] for tokens in padded_docs for end in range(2, len(tokens) + 1)
    }
    words_per_band, tokens_per_band, passages_per_band = (
        Counter(floor(4 * log2(counts[word])) for word in words)
        for words in (counts, counts.elements(), (passage[-1] for passage in passages))
    )
    bands = FrequencyBands(
        *(
            np.array([histogram[band] for band in words_per_band])
            for histogram in (words_per_band, tokens_per_band, passages_per_band)
        )
    )
    expected = bands.fit_weight(
        len({bigram for tokens in padded_docs for bigram in pairwise(tokens)})
    )
    assert 10 < expected < 40 and fit_smoothing_weight(
        spark, texts, order
    ) == pytest.approx(expected)


@pytest.mark.parametrize("texts", [[], [None, ""], ["a b"] * 50])
def test_degenerate_corpus_yields_valid_smoothing_weight(spark, texts):
    assert 1 <= round(fit_smoothing_weight(spark, texts)) <= CANDIDATE_WEIGHTS[-1]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    stored_keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(1.8, len(stored_keys) - 1), 2**45)
    bitmap = bloom.build_shard(stored_keys, counts)
    shard_bounds = np.array([0, len(bitmap)])
    level_errors = bloom.probe_levels(bitmap, shard_bounds, stored_keys) - [
        int(count).bit_length() for count in counts
    ]
    assert (
        level_errors.min() == 0
        and np.mean(level_errors > 0) < 0.03
        and np.mean(level_errors > 1) < 0.002
    )
    assert np.mean(bloom.probe_levels(bitmap, shard_bounds, absent_keys) > 0) < 0.03


@pytest.mark.parametrize("order", [2, 3])
def test_oversized_bloom_filter_scores_match_quantized_count_reference(
    spark, monkeypatch, order
):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 4000)
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 500)
    train_df = create_documents_df(spark, enumerate(TRAINING_TEXTS))
    scored_df = score_ngrams(
        create_documents_df(spark, EVALUATION_DOCUMENTS),
        fit_ngrams(train_df, count_words(train_df), order, weight=5.0),
    )
    expected = [
        (doc_id, text, reference_ngram_score(text, order, 5.0))
        for doc_id, text in EVALUATION_DOCUMENTS
    ]
    assert_same_rows(collect_sorted_rows(scored_df), expected)


def test_shard_aggregation_sums_hot_key_across_batches():
    batch_data = [
        {"shard": [3, 3], "grams": [[-7, i], [-7]], "counts": [[2, 1], [5]]}
        for i in range(40)
    ]
    (result_batch,) = language_model._aggregate_shard(map(pa.record_batch, batch_data))
    bitmap = bloom.build_shard(
        np.array([-7, *range(40)]).view(np.uint64), np.array([280, *[1] * 40])
    )
    assert result_batch.to_pylist() == [
        {"shard": 3, "keys": 41, "size": len(bitmap), "words": bitmap.tobytes()}
    ]


def test_scores_match_with_and_without_broadcasting_the_filter(spark, monkeypatch):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 2)
    train_df = create_documents_df(spark, enumerate(TRAINING_TEXTS[:8]))
    docs_df = create_documents_df(spark, EVALUATION_DOCUMENTS)
    model = fit_ngrams(train_df, count_words(train_df), order=3)
    assert_same_rows(
        collect_sorted_rows(score_ngrams(docs_df, model, max_broadcast_bytes=0)),
        collect_sorted_rows(score_ngrams(docs_df, model)),
    )


def test_scores_are_independent_of_text_and_filter_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 50)
    for name, size in {
        "BLOCK_BYTES": 900,
        "SLAB_BYTES": 700,
        "TEXT_BYTES_PER_SLAB_COPY": 800,
    }.items():
        monkeypatch.setattr(probing, name, size)
    train_df = create_documents_df(spark, enumerate(TRAINING_TEXTS))
    docs_df = create_documents_df(
        spark,
        [
            *EVALUATION_DOCUMENTS,
            *enumerate(TRAINING_TEXTS),
            *[(None, "the end")] * 200,
            (7, generate_text(98, 2000)),
        ],
    )
    model = fit_ngrams(train_df, count_words(train_df))
    partitioned_scores_df = score_ngrams(docs_df, model, max_broadcast_bytes=0)
    assert_same_rows(
        collect_sorted_rows(partitioned_scores_df),
        collect_sorted_rows(score_ngrams(docs_df, model)),
    )
    assert "ReusedExchange" in get_executed_plan(partitioned_scores_df)


def test_broadcast_size_includes_empty_shards(spark):
    assert (
        probing.StoredFilter(spark.range(0).toDF("size"), 10**9).loaded_bytes()
        > language_model.MAX_BROADCAST_BYTES
    )


@pytest.mark.parametrize("max_frequent_words", [0, 5, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, max_frequent_words):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize_text(text))
    word_counts = count_words(create_documents_df(spark, enumerate(TRAINING_TEXTS)))
    scored_df = score_unigrams(
        create_documents_df(spark, EVALUATION_DOCUMENTS),
        word_counts,
        max_frequent_words,
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [
            (doc_id, *reference_unigram_row(text, counts))
            for doc_id, text in EVALUATION_DOCUMENTS
        ],
    )


def test_unigram_and_ngram_scoring_share_one_arrow_eval_node(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        unigrams, "materialize", lambda df: plans.append(get_executed_plan(df)) or df
    )
    docs_df = create_documents_df(spark, EVALUATION_DOCUMENTS)
    word_counts = count_words(docs_df)
    score_unigrams(score_ngrams(docs_df, fit_ngrams(docs_df, word_counts)), word_counts)
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]


def test_job_computes_exact_baseline_and_outperforms_it_on_held_out_documents(spark):
    source = get_sample_folder("sf0.01")
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(source, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize_text(texts[doc_id])
    )
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    rows = collect_sorted_rows(jobs.score_language_model(spark, source), *columns)
    total_tokens = counts.total()
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            total_tokens,
            *reference_unigram_row(text, counts),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in rows
            if is_held_out
        )
        > 0
    )

"""Tests for the quality and toxicity classifiers. The low-quality and toxic texts in the small corpora are synthetic."""

import math
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from keelbook.llm import jobs, quality
from keelbook.llm.arrays import HASH_BASE, mix64
from keelbook.llm.quality import (
    FEATURES,
    MIN_VARIANCE,
    fit_quality,
    score_quality,
    extract_text_features,
)
from keelbook.llm.toxicity import (
    PADDING,
    PASSAGE_WINDOWS,
    compressor_for,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import create_documents_df, generate_text, words_of, write_corpus
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_sample_folder,
    create_df_from_tuples,
)

INSULTS = ("numbskull", "Nitwit!", "dunderhead,")


def create_labels_df(spark, rows):
    return create_df_from_tuples(spark, list(rows), "doc_id bigint, label int")


def junk(seed: int) -> str:
    words = generate_text(seed, 20 + seed).split()
    return (
        " | ".join(words)
        if seed % 2
        else " ".join(word for word in words[:9] for _ in range(6))
    )


def window(word: str) -> bytes:
    data = f" {word} ".encode()
    prefix_hashes = accumulate(
        byte * HASH_BASE**position for position, byte in enumerate(data)
    )
    return (
        mix64(
            np.array([prefix_hash % 2**64 for prefix_hash in prefix_hashes], np.uint64)
        )
        .astype("<u4")
        .tobytes()
    )


def insulting(seed: int) -> str:
    return f"{generate_text(seed, 20)} {INSULTS[seed % 3]} {generate_text(-seed, 30)} {INSULTS[seed % 2]}"


@pytest.mark.parametrize(
    "job, label, min_recalls",
    [
        (jobs.classify_quality, "quality", [0.95, 0.98]),
        (jobs.classify_toxicity, "toxic", [0.98, 0.85]),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, job, label, min_recalls
):
    source = get_sample_folder("sf0.1")
    predictions_df = (
        job(spark, source)
        .where("held_out")
        .join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id")
    )
    recalls = collect_sorted_rows(
        predictions_df.selectExpr(label, f"int(predicted = {label}) AS hit")
        .groupBy(label)
        .avg("hit")
    )
    assert len(recalls) == 2 and all(
        recall >= min_recalls[class_id] for class_id, recall in recalls
    ), recalls


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array([None, "go go go\nStop #42.", "go"]))[1],
        )
    )
    assert {
        name: np.expm1(features.pop(name)) for name in FEATURES[:3]
    } == pytest.approx({"words": 5, "word_length": 14 / 5, "words_per_line": 2.5})
    word_ratios = {
        "short_words": 3 / 5,
        "doubled_words": 2 / 5,
        "repeated_words": 2 / 5,
        "repeated_pairs": 1 / 5,
    }
    byte_ratios = {
        "symbols": 1 / 14,
        "punctuation": 1 / 14,
        "digits": 2 / 14,
        "capitals": 1 / 14,
    }
    assert {name: value**2 for name, value in features.items()} == pytest.approx(
        word_ratios | byte_ratios
    )


@pytest.mark.parametrize("max_broadcast_labels", [0, 1000])
def test_quality_scores_match_gaussian_posterior_with_covariance_shrinkage(
    spark, monkeypatch, max_broadcast_labels
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", max_broadcast_labels)
    texts = [
        *map(junk, range(20)),
        *(generate_text(seed, 30 + seed) for seed in range(40)),
    ]
    labels = np.repeat([0, 1], [20, 40])
    features = extract_text_features(pa.array(texts))
    docs_df = create_documents_df(spark, enumerate(texts))
    ignored_labels = [(0, None), (1, 7), (None, 1), (99, 1), (2, 0)]
    model = fit_quality(
        docs_df,
        create_labels_df(spark, [*enumerate(labels.tolist()), *ignored_labels]),
        pooling=0.5,
        shrinkage=0.9,
    )

    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate([21, 41]):
        blended_cov = (
            0.5 * covariances[label] + 0.5 * (covariances[0] + 2 * covariances[1]) / 3
        )
        shrunk_cov = 0.1 * blended_cov + 0.9 * np.diag(
            np.maximum(features.var(axis=0), MIN_VARIANCE)
        )
        centered = features - features[labels == label].mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            prior * np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), rel=1e-6)


def test_detects_insults_at_any_position_with_capped_training_sample(spark):
    texts = [
        insulting(seed) if seed % 4 == 1 else generate_text(seed, 60)
        for seed in range(800)
    ]
    labels_df = create_labels_df(
        spark, ((seed, int(seed % 4 == 1)) for seed in range(800))
    )
    model = fit_toxicity(
        create_documents_df(spark, enumerate(texts)), labels_df, max_examples=150
    )
    eval_texts = [
        None,
        "",
        generate_text(900, 5),
        generate_text(901, 3000),
        insulting(902),
        f"{generate_text(903, 400)} {insulting(904).upper()}",
    ]
    scored_df = score_toxicity(create_documents_df(spark, enumerate(eval_texts)), model)
    assert [
        is_toxic
        for _, is_toxic in collect_sorted_rows(scored_df, "doc_id", "score >= 0.5")
    ] == [False] * 4 + [True] * 2


def test_toxicity_scores_match_per_window_compression_reference(spark):
    texts = [
        insulting(seed) if seed % 4 == 1 else generate_text(seed, 60)
        for seed in range(200)
    ]
    model = fit_toxicity(
        create_documents_df(spark, enumerate(texts)),
        create_labels_df(spark, ((n, int(n % 4 == 1)) for n in range(200))),
    )
    compress_non_toxic, compress_toxic = (
        compressor_for(dictionary).compress for dictionary in model.dictionaries
    )

    def reference_score(text: str | None) -> tuple:
        words = filter(
            None, (re.sub(r"[\W_]", "", word.lower()) for word in words_of(text))
        )
        windows = [window(word) + PADDING for word in words]
        is_hit = [
            len(compress_non_toxic(data)) - len(compress_toxic(data)) >= model.threshold
            for data in windows
        ]
        hits = sum(is_hit)
        peak_hits = max(
            (sum(is_hit[n : n + PASSAGE_WINDOWS]) for n in range(len(is_hit))),
            default=0,
        )
        features = [
            1,
            math.log1p(hits),
            math.sqrt(PASSAGE_WINDOWS * hits / (len(windows) + 1)),
            math.sqrt(peak_hits),
        ]
        return (
            1 / (1 + math.exp(-math.sumprod(features, model.weights.tolist()))),
            len(windows),
            hits,
        )

    eval_texts = [
        None,
        "... -",
        junk(3),
        insulting(900),
        f"{insulting(901)} {generate_text(902, 300)} NITWITS, {insulting(903)}",
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(eval_texts)), model
    ).drop("text")
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(doc_id, *reference_score(text)) for doc_id, text in enumerate(eval_texts)],
    )


@pytest.mark.parametrize("job", [jobs.classify_quality, jobs.classify_toxicity])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job):
    documents = [(seed, [junk, insulting][seed % 2](seed)) for seed in range(120)]

    def compute_scores(flipped_fold: int | None) -> list[tuple]:
        labels = [
            seed % 2 ^ (zlib.crc32(str(seed).encode()) % 5 == flipped_fold)
            for seed, _ in documents
        ]
        label_rows = [(seed, label, label) for seed, label in enumerate(labels)]
        return collect_sorted_rows(
            job(
                spark,
                write_corpus(
                    tmp_path / str(flipped_fold), documents=documents, labels=label_rows
                ),
            )
        )

    assert compute_scores(0) == compute_scores(None) != compute_scores(1)


@pytest.mark.parametrize(
    "known, good_share, toxic_share",
    [
        ([], 1 / 2, 1 / 4),
        ([(1, 0), (1, 1)], 1 / 2, 1 / 4),
        ([(1, 1), (2, 1)], 3 / 4, 1 / 2),
    ],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, known, good_share, toxic_share
):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 30)), (2, junk(2)), (3, None)]
    )
    known = create_labels_df(spark, known)
    assert (
        collect_sorted_rows(
            score_quality(docs_df, fit_quality(docs_df, known)), "round(score, 9)"
        )
        == [(good_share,)] * 3
    )
    assert (
        collect_sorted_rows(
            score_toxicity(docs_df, fit_toxicity(docs_df, known)), "round(score, 9)"
        )
        == [(toxic_share,)] * 3
    )

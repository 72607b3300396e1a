"""Edge case tests for all transforms and stages: nulls, duplicates, long texts, column collisions and empty tables."""

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from keelbook.llm.corpus import read_corpus_table, read_training_labels
from keelbook.llm.decontamination import find_contamination
from keelbook.llm.host_rules import evaluate_host_rules
from keelbook.llm.known_licenses import built_in_licenses
from keelbook.llm.language_model import count_words, fit_ngrams, score_ngrams
from keelbook.llm.licenses import scan_licenses
from keelbook.llm.quality import fit_quality, score_quality
from keelbook.llm.simhash import near_duplicate_groups
from keelbook.llm.substrings import remove_repeated_passages
from keelbook.llm.toxicity import fit_toxicity, score_toxicity
from keelbook.llm.unigrams import score_unigrams
from keelbook.llm.url_rules import classify_urls, build_rule_table, site_rule
from tests.llm.support import generate_text, write_corpus
from tests.support import collect_sorted_rows

EDGE_CASE_DOCUMENTS = [
    (None, None),
    (None, generate_text(1, 60), "en", "a"),
    (-(2**63), "", "en", "a"),
    (2**63 - 1, " \n\t"),
    *[(1, generate_text(2, 60), "en", "a", 1)] * 2,
    (1, generate_text(3, 60), None, "b"),
    (2, generate_text(4, 400_000), "en", "b"),
    (3, "7" * 300_000, "en", None),
    (5, "\x00 😀 \ufeff", "en", "b"),
    (6, generate_text(2, 60), "en", "b"),
]
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (1, 1, 0),
    (1, 1, 0),
    (2, 1, None),
    (3, 0, 1),
    (5, 0, 1),
    (6, None, 0),
    (77, 0, 0),
]

# Names that the transforms use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id tie row key context start copied mixed copy first group fingerprint component_id seed item item_id coverage "
    "label x words lines host kept address token rule verdict digest license gram count shard level rare block bytes "
    "Score n_words n_removed removed n_tokens token_ids a.b `"
).split()


def language_scores(spark, docs, source):
    word_counts = count_words(docs)
    return score_unigrams(
        score_ngrams(docs, fit_ngrams(docs, word_counts)), word_counts
    )


def language_scores_without_broadcast(spark, docs, source):
    return score_ngrams(
        docs, fit_ngrams(docs, count_words(docs)), max_broadcast_bytes=0
    )


def quality_scores(spark, docs, source):
    return score_quality(
        docs, fit_quality(docs, read_training_labels(spark, source, "quality"))
    )


def toxicity_scores(spark, docs, source):
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, source, "toxic"))
    )


def url_verdicts(spark, docs, source):
    pages_df = docs.withColumn("url", concat(lit("http://a/"), "text"))
    return classify_urls(pages_df, build_rule_table(spark, [site_rule("block", "a")]))


ROW_PRESERVING_TRANSFORMS = {
    "substrings": lambda spark, docs, source: remove_repeated_passages(docs),
    "toxicity": toxicity_scores,
    "simhash": lambda spark, docs, source: near_duplicate_groups(docs),
    "leaks": lambda spark, docs, source: find_contamination(
        docs, read_corpus_table(spark, source, "benchmark")
    ),
    "hosts": lambda spark, docs, source: evaluate_host_rules(docs),
    "pieces": corpus_pipeline.encode_texts,
    "urls": url_verdicts,
    "licenses": lambda spark, docs, source: scan_licenses(
        docs, built_in_licenses(spark)
    ),
    "quality": quality_scores,
    "language": language_scores,
    "language_without_broadcast": language_scores_without_broadcast,
}
CLEANING_STAGES = dict(corpus_pipeline.STAGES[:-1])


@pytest.fixture(scope="module", params=["odd", "empty"])
def source(request, tmp_path_factory):
    benchmark_items = [
        (None, generate_text(3, 30)),
        (1, None),
        (1, ""),
        *[(2, generate_text(2, 20))] * 2,
    ]
    tables = {
        "documents": EDGE_CASE_DOCUMENTS,
        "labels": EDGE_CASE_LABELS,
        "benchmark": benchmark_items,
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), **(tables if request.param == "odd" else {})
    )


@pytest.fixture
def docs(spark, source):
    conflicting_columns = (
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return read_corpus_table(spark, source, "documents").select(
        "*", *conflicting_columns
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_TRANSFORMS)
def test_transform_returns_one_result_per_input_row(spark, source, docs, name):
    result_df = ROW_PRESERVING_TRANSFORMS[name](spark, docs, source)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    arrow_table = result_df.toArrow()
    assert sorted(arrow_table["doc_id"].to_pylist(), key=str) == sorted(
        (row[0] for row in collect_sorted_rows(docs, "doc_id")), key=str
    )
    same_id_rows = [row for row in arrow_table.to_pylist() if row["doc_id"] == 1]
    assert not same_id_rows or any(
        same_id_rows.count(row) > 1 for row in same_id_rows
    ), "the repeated row got two different results"
    if "score" in result_df.columns:
        assert all(
            -float("inf") < score <= 1 for score in arrow_table["score"].to_pylist()
        )


@pytest.mark.parametrize("name", CLEANING_STAGES)
def test_cleaning_stage_preserves_input_columns(spark, source, docs, name):
    cleaned_df = CLEANING_STAGES[name](spark, docs, source)
    assert cleaned_df.dtypes == docs.dtypes
    rows = cleaned_df.toArrow().to_pylist()
    assert all(
        row[column] == f"own {column}"
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
    )
    assert bool(rows) != docs.isEmpty()

"""Tests for substring deduplication against a brute-force sliding window search."""

import random

import pyarrow as pa
import pytest

from keelbook.llm import jobs, substrings
from keelbook.llm.plain_sql import SUBSTRING_DEDUP_SQL
from keelbook.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorConfig,
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_matches_corpus_sql,
    create_documents_df,
    get_executed_plan,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_rows, get_sample_folder


def reference_deduplicated_words(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed_positions |= (
                set(range(start, start + window)) if passage in seen else set()
            )
            seen.add(passage)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def generate_overlapping_texts(window: int) -> list[str]:
    """Generate texts that mix roughly window-sized spans of one source, short repeating patterns and unique words."""
    rng = random.Random(window)
    source_words = generate_text(0, 12 * window).split()

    def generate_span() -> list[str]:
        start = rng.randrange(len(source_words))
        length = rng.choice([1, window - 1, window, window + 1, 3 * window])
        unique_words = [f"w{rng.random()}" for _ in range(rng.randrange(window + 1))]
        return rng.choice(
            [
                source_words[start : start + length],
                source_words[start : start + 2] * (length // 2),
                unique_words,
            ]
        )

    return [
        " ".join(word for _ in range(rng.randrange(6)) for word in generate_span())
        for _ in range(150)
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(first - second) % period for first in cover for second in cover} == set(
        range(period)
    )


@pytest.mark.parametrize(
    "window, partitions", [(1, 2), (5, 3), (20, 1), (20, 8), (50, 3)]
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, partitions):
    texts = generate_overlapping_texts(window)
    result_rows = (
        remove_repeated_passages(
            create_documents_df(spark, enumerate(texts), partitions), window
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [words_of(row.text) for row in result_rows] == reference_deduplicated_words(
        texts, window
    )
    for row, words in zip(result_rows, map(words_of, texts)):
        removed_positions = {
            position for start, end in row.removed for position in range(start, end)
        }
        assert [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ] == words_of(row.text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def test_detects_window_length_passages_at_all_offsets_and_ignores_shorter_ones(spark):
    rows = []
    for case_id, (length, left_offset, right_offset) in enumerate(
        (n, a, b) for n in (19, 20) for a in range(13) for b in range(13)
    ):
        passage = " ".join(f"p{case_id}-{position}" for position in range(length))
        rows += [
            (2 * case_id, "x " * left_offset + passage),
            (2 * case_id + 1, "y " * right_offset + passage),
        ]
    modified_df = remove_repeated_passages(create_documents_df(spark, rows)).where(
        "n_removed > 0"
    )
    assert collect_sorted_rows(modified_df, "doc_id", "n_removed") == [
        (doc_id, 20) for doc_id, _ in rows[len(rows) // 2 + 1 :: 2]
    ]


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta  b\nc\n\ny \r\nz"),
        (3, "a b c"),
        (4, None),
        (5, " "),
        (6, "w a b c "),
    ]
    deduplicated_df = drop_repeated_passages(create_documents_df(spark, rows), window=3)
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "a b c"),
        (2, " x\ty \r\nz"),
        (4, None),
        (5, " "),
        (6, "w "),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c"),
        (9, "a b c"),
        (9, "a b c"),
        (9, "a b c"),
        (5, "d e f x"),
        (5, "d e f y"),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows, partitions=2), window=3
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (None, 3),
        (5, 0),
        (5, 3),
        (9, 0),
        (9, 0),
        (9, 0),
    ]


def test_shared_passage_emits_one_row_per_anchor_key_per_chunk():
    texts = [
        f"{generate_text(0, 40)} {generate_text(seed, 5)}" for seed in range(1, 200)
    ]
    chunk = pa.record_batch(
        {"id": range(len(texts)), "tie": [0] * len(texts), "text": texts}
    )
    keys = substrings._extract_anchors(AnchorConfig(20), chunk)["key"]
    assert len(keys.unique()) == len(keys) < len(texts) * 45 / 3


def test_texts_are_shuffled_once(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "ReusedExchange [id" in get_executed_plan(
        jobs.dedup_substrings(no_broadcast_session, get_sample_folder("sf0.001"))
    )


def test_job_matches_reference_sql(spark):
    source = get_sample_folder("sf0.01")
    assert_matches_corpus_sql(
        jobs.dedup_substrings(spark, source), SUBSTRING_DEDUP_SQL, source
    )

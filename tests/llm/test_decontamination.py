"""Tests for greedy string tiling against a reference implementation, and for benchmark contamination detection."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelbook.llm import decontamination, excerpts
from keelbook.llm.arrays import mix64
from keelbook.llm.decontamination import drop_contaminated, find_contamination
from keelbook.llm.tiling import greedy_tiles
from tests.llm.support import create_documents_df, generate_text
from tests.support import collect_sorted_rows, create_df_from_tuples

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(pattern_pos: int, text_pos: int) -> int:
        pairs = zip([*pattern[pattern_pos:], None], [*text[text_pos:], None])
        return next(
            length
            for length, (left, right) in enumerate(pairs)
            if left is None or left != right
        )

    while True:
        matches = (
            (i, j, get_match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        )
        pattern_pos, text_pos, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_length:
            return tiles
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append((pattern_pos, text_pos, length))


def create_benchmark_df(spark, rows):
    return create_df_from_tuples(spark, list(rows), "item_id bigint, text string")


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiles_are_selected_longest_first_without_overlap(pattern, text, min_length):
    token_hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_tiles(*token_hashes, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_detects_full_partial_and_reordered_items_and_keeps_clean_documents(spark):
    item = [f"word{i}" for i in range(24)]
    passages = {
        "whole": item,
        "restyled": [f'"{word.upper()}",' for word in item],
        "reordered": [*item[18:], "so", *item[6:12], "and", *item[:6], *item[12:18]],
        "half": item[6:18],
        "less than half": item[:11],
        "one part again and again": item[:8] * 3,
        "shuffled words": item[::-1],
    }
    docs_df = create_documents_df(
        spark,
        enumerate(
            f"{generate_text(1, 30)} {' '.join(words)} {generate_text(2, 9)}"
            for words in passages.values()
        ),
    )
    unmatched_items = [(1, None), (2, "word0 word2"), (3, "?!"), (None, "")]
    benchmark_df = create_benchmark_df(
        spark, [(7, " ".join(item)), (9, " ".join(item)), *unmatched_items]
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_sorted_rows(
        result_df,
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        "size(tiles)",
    ) == [
        (0, True, 1, 7, 1.0, 1),
        (1, True, 1, 7, 1.0, 1),
        (2, True, 1, 7, 1.0, 4),
        (3, True, 1, 7, 0.5, 1),
        *((doc_id, False, 0, None, None, None) for doc_id in (4, 5, 6)),
    ]
    assert result_df.where("doc_id = 2").first().tiles == [
        (0, 44, 6),
        (6, 37, 6),
        (12, 50, 6),
        (18, 30, 6),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df.where("doc_id > 3"))


@pytest.mark.parametrize(
    "max_items_per_seed, max_bitmap_words", [(100, 1 << 20), (2, 1), (2, 1 << 20)]
)
def test_seed_join_finds_all_matching_pairs(
    spark, monkeypatch, max_items_per_seed, max_bitmap_words
):
    monkeypatch.setattr(decontamination, "MAX_ITEMS_PER_SEED", max_items_per_seed)
    monkeypatch.setattr(excerpts, "MAX_BITMAP_WORDS", max_bitmap_words)
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(6, 12)) for _ in range(25)] + [
        ["e", "f"],
        ["g"],
    ]
    items += [[*"aabba", first, second] for first in "cdef" for second in "def"]
    texts = [rng.choices("abcdef", k=rng.randint(0, 30)) for _ in range(60)] + [
        ["a", "g"]
    ]
    texts += [
        [*rng.choices("hij", k=offset), *"aabba", *rng.choices("cdeh", k=2)]
        for offset in range(20)
    ]

    def reference_contamination(text: list[str]) -> tuple:
        tilings = [reference_tiles(item, text, min(3, len(item))) for item in items]
        coverages = [
            sum(length for _, _, length in tiles) / len(item)
            for item, tiles in zip(items, tilings)
        ]
        best_id = coverages.index(max(coverages))
        num_matches = sum(coverage >= 0.5 for coverage in coverages)
        return (
            (num_matches, best_id, coverages[best_id], tilings[best_id])
            if num_matches
            else (0, None, None, None)
        )

    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, enumerate(map(" ".join, items))), min_tile=3
    )
    expected = list(map(reference_contamination, texts))
    assert [row[2:6] for row in sorted(result_df.collect())] == expected
    assert {0, 1, 2, 12} <= {num_matches for num_matches, *_ in expected}


def test_detects_short_items_and_text_without_word_separators(spark):
    # The questions are synthetic test data.
    benchmark_df = create_benchmark_df(
        spark,
        enumerate(
            ["Who wrote Hamlet?", "谁写了这本关于大海的小说？", "photosynthesis"]
        ),
    )
    texts = [
        "who wrote hamlet",
        "请问谁写了这本关于大海的小说呢",
        "On Photosynthesis.",
        "who wrote it",
        "这本书是谁的",
    ]
    assert collect_sorted_rows(
        find_contamination(create_documents_df(spark, enumerate(texts)), benchmark_df),
        "doc_id",
        "item_id",
        "coverage",
    ) == [
        *((doc_id, doc_id, 1.0) for doc_id in range(3)),
        *((doc_id, None, None) for doc_id in (3, 4)),
    ]


def test_coverage_ties_are_broken_by_lowest_item_id(spark):
    benchmark_df = create_benchmark_df(
        spark, [(9, generate_text(1, 12)), (4, generate_text(2, 20))]
    )
    result_df = find_contamination(
        create_documents_df(
            spark, [(1, f"{generate_text(1, 12)} {generate_text(2, 20)}")]
        ),
        benchmark_df,
    )
    assert collect_sorted_rows(result_df, "n_items", "item_id", "coverage") == [
        (2, 4, 1.0)
    ]


def test_shared_template_does_not_cause_quadratic_tiling(spark, monkeypatch):
    original_tilings = decontamination._tilings
    tiling_counts = []
    num_items = 5000

    def count_and_tile(*args):
        tiling_counts.append(original_tilings(*args).count())
        return original_tilings(*args)

    monkeypatch.setattr(decontamination, "_tilings", count_and_tile)
    template = " ".join(f"stock{i}" for i in range(17))
    items = [
        f"{template} {' '.join(f'item{n}word{i}' for i in range(8 + n % 12))}"
        for n in range(num_items)
    ]
    docs_df = create_documents_df(
        spark,
        (
            (n, f"{generate_text(n, n % 40)} {template if n % 2 else items[n]}")
            for n in range(num_items)
        ),
    )
    result_df = find_contamination(
        docs_df, create_benchmark_df(spark, enumerate(items))
    )
    num_short_items = sum(n % 12 <= 9 for n in range(num_items))
    assert collect_sorted_rows(
        result_df,
        "doc_id",
        "n_items",
        "item_id",
        "coverage",
        "own_coverage",
        "tiles[0].doc_start",
    ) == [
        (
            (n, num_short_items, 0, 17 / 25, 0.0, n % 40)
            if n % 2
            else (n, num_short_items + (n % 12 > 9), n, 1.0, 1.0, n % 40)
        )
        for n in range(num_items)
    ]
    assert sum(tiling_counts) < 1.1 * num_items


def test_shared_template_counts_towards_coverage(spark):
    # The template and the questions are synthetic test data.
    template = [f"stock{i}" for i in range(8)]
    item_ids = range(decontamination.MAX_ITEMS_PER_SEED + 1)
    items = [
        template + [f"item{item_id}word{i}" for i in range(12)] for item_id in item_ids
    ]
    docs_df = create_documents_df(
        spark, enumerate(map(" ".join, (items[3], items[5][:12], template)))
    )
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_sorted_rows(result_df, "doc_id", "item_id", "coverage") == [
        (0, 3, 1.0),
        (1, 5, 0.6),
        (2, None, None),
    ]
    assert collect_sorted_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (2,)
    ]

"""Tests for the FM-index and spelling variant grouping against brute-force search. All misspellings are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keelbook.llm import jobs, spelling
from keelbook.llm.fm_index import LEFT, RIGHT, FmIndex
from keelbook.llm.spelling import count_spellings, group_spellings
from keelbook.sources.scratch import ScratchFolder
from tests.llm.support import create_documents_df, write_corpus
from tests.support import sort_rows, collect_sorted_rows, create_df_from_tuples


def is_spelling_neighbor(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_spelling_neighbor(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def create_vocabulary_df(spark, rows):
    return create_df_from_tuples(spark, list(rows), "word string, n bigint")


@settings(deadline=None, max_examples=300)
@given(
    st.sets(
        st.text("ab\x00é😀", min_size=1, max_size=5)
        | st.text("ab", min_size=1, max_size=40),
        min_size=1,
    )
)
def test_combined_search_schemes_find_exactly_the_pairs_at_edit_distance_one(words):
    words = sorted(
        words
        | {
            word[:position] + word[position + 1 :]
            for word in words
            for position in (1, 20)
        }
    )
    index = FmIndex(words)
    pairs = {
        pair
        for side in (LEFT, RIGHT)
        for pair in zip(*index.near_words(np.arange(len(words)), side))
    }
    assert {(words[query], words[other]) for query, other in pairs} == {
        (query, other)
        for query in words
        for other in words
        if len(query) <= len(other) and is_spelling_neighbor(query, other)
    }


@pytest.mark.parametrize("shard_letters", [200, 1 << 19])
def test_sharded_grouping_matches_reference_with_common_prefixes_and_suffixes(
    spark, shard_letters
):
    rng = random.Random(0)
    stems = ["".join(rng.choices("abç", k=rng.randint(1, 6))) for _ in range(300)]
    words = [
        *stems,
        *(f"international{stem}" for stem in stems),
        *(f"{stem}ization" for stem in stems[:80]),
    ]
    counts = {word: rng.choice([1, 1, 5, 25, 25, 125, 700]) for word in words}
    expected = reference_groups(counts)
    assert (
        collect_sorted_rows(
            group_spellings(
                create_vocabulary_df(spark, counts.items()), 5, shard_letters
            )
        )
        == expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_common_prefix_does_not_cause_bucket_skew(spark):
    words_df = spark.range(20_000).selectExpr(
        "concat('international', lpad(id * 7919, 9, '0')) AS word", "1L AS n"
    )
    with ScratchFolder(spark) as scratch:
        assert (
            spelling._assign_buckets(words_df, 5000, scratch)
            .groupBy("bucket")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 250
        )


def test_counts_latin_letter_sequences_including_duplicate_rows(spark):
    texts = [
        None,
        "",
        "Éclair ÉCLAIR, éclair×2 señor's",
        "naïveĀnaïve 😀TOKEN7token_Token",
        "\x00ÿÀÿÀÿ",
    ]
    texts = [*texts, "x" * 300_000] * 2
    lowercased = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") for text in texts
    )
    counts = Counter(
        word for text in lowercased for word in re.findall("[a-zÀ-ÿ]{5,}", text)
    )
    docs = create_documents_df(spark, ((None, text) for text in texts)).withColumns(
        {"word": lit(1), "n": lit("own")}
    )
    assert collect_sorted_rows(count_spellings(docs, 5, 1)) == sorted(counts.items())
    assert collect_sorted_rows(count_spellings(docs, 6, 3)) == [("Éclair", 4)]


def test_grouping_handles_ties_duplicates_nulls_and_long_words(spark):
    long_word = "ab" * 1000
    counts = {
        "cat": 2,
        "bat": 10,
        "hat": 10,
        "hats": 50,
        "x" * 300_000: 7,
        long_word: 2**62,
        long_word[:-1]: 2**59,
    }
    rows = [
        *(counts | {"cat": 1}).items(),
        ("cat", 1),
        ("cat", None),
        (None, 9),
        ("", 9),
        ("rat", None),
        ("mat", 0),
    ]
    conflicting_columns = {
        name: lit("own") for name in ("form", "root", "near", "size", "bucket", "low")
    }
    actual = collect_sorted_rows(
        group_spellings(
            create_vocabulary_df(spark, rows).withColumns(conflicting_columns)
        )
    )
    assert (
        actual == reference_groups(counts) and ("cat", "bat", "bat", 2, 2, 10) in actual
    )


@pytest.mark.parametrize("counts", [{}, {"receive": 25, "receve": 5, "recieve": 5}])
def test_job_groups_spelling_variants_in_corpus(spark, tmp_path, counts):
    source = write_corpus(
        tmp_path, documents=[(1, f"{word.title()}, " * n) for word, n in counts.items()]
    )
    assert collect_sorted_rows(
        jobs.group_spelling_variants(spark, source)
    ) == reference_groups(counts)

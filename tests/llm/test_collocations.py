"""Tests for multikey quicksort, phrase counts and collocation scores against in-memory reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from keelbook.llm import jobs, phrase_counts
from keelbook.llm.collocations import select_top_collocations, score_collocations
from keelbook.llm.multikey import END_TOKEN, find_frequent_prefixes
from keelbook.llm.phrase_counts import PhraseCounts, count_phrases
from keelbook.llm.plain_sql import COLLOCATIONS_SQL
from tests.llm.support import assert_matches_corpus_sql, write_corpus
from tests.support import collect_sorted_rows, get_sample_folder, create_df_from_tuples


def reference_counts(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                phrases = (
                    " ".join(words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    counts, results = reference_counts(rows), []
    for lang in sorted({lang for lang, _ in counts}):
        freqs = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words = sum(count for phrase, count in freqs.items() if " " not in phrase)
        candidates, scored = {
            phrase: freq
            for phrase, freq in freqs.items()
            if " " in phrase and freq >= min_count
        }, []
        for phrase, freq in candidates.items():
            longer_freqs = (
                longer_freq
                for longer, longer_freq in candidates.items()
                if longer != phrase and f" {phrase} " in f" {longer} "
            )
            if not any(100 * longer_freq >= 80 * freq for longer_freq in longer_freqs):
                split_freqs = [
                    (freqs[phrase[: space.start()]], freqs[phrase[space.end() :]])
                    for space in re.finditer(" ", phrase)
                ]
                weakest_split = min(
                    split_freqs, key=lambda split: 2_000_000 * freq // sum(split)
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        *weakest_split,
                        total_words,
                        2_000_000 * freq // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return results


def generate_random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [
        "of the",
        "of the",
        "New York City Hall",
        "a",
        "A",
        "É",
        "é",
        "😀",
        "�",
        "b c",
        "ad hoc",
        "x\x00",
    ]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "?!"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))
        for length in range(90)
    ]
    return [
        (rng.choice(["en", "", None]), text)
        for text in [*texts, *texts[:9], None, "", " . "]
    ]


def create_texts_df(spark, rows):
    return create_df_from_tuples(spark, rows, "lang string, text string").repartition(5)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 3)),
        max_size=40,
    ),
    st.integers(1, 6),
)
def test_frequent_prefixes_match_brute_force_counts(suffixes, min_count):
    tokens = np.array(
        [token for words, _ in suffixes for token in (*words, END_TOKEN)], np.int32
    )
    offsets = np.cumsum([0, *(len(words) + 1 for words, _ in suffixes)])[:-1]
    prefixes = find_frequent_prefixes(
        tokens, offsets, np.array([weight for _, weight in suffixes]), min_count
    )
    expected = Counter(
        tuple(words[: end + 1])
        for words, weight in suffixes
        for end in range(len(words))
        for _ in range(weight)
    )
    assert sorted(
        (tuple(tokens[start : start + length]), count)
        for start, length, count in zip(*prefixes)
    ) == sorted(item for item in expected.items() if item[1] >= min_count)


@pytest.mark.parametrize(
    "stride, bucket_bytes, max_words", [(1, 400, 4), (7, 4000, 5), (10**9, 400, 2)]
)
def test_phrase_counts_are_independent_of_skew_handling(
    spark, monkeypatch, stride, bucket_bytes, max_words
):
    monkeypatch.setattr(phrase_counts, "SAMPLE_STRIDE", stride)
    rows = generate_random_rows(stride)
    counts = count_phrases(create_texts_df(spark, rows), max_words, 3, bucket_bytes)
    assert collect_sorted_rows(counts.phrases) == sorted(
        (*key, n) for key, n in reference_counts(rows, max_words).items() if n >= 3
    )


def test_hot_bigram_is_balanced_across_buckets(spark):
    batch = pa.record_batch(
        {"text": [" ".join(f"of the word{i}" for i in range(9000))], "task": [0]}
    )
    sample_counts = Counter(
        row["sampled"]
        for row in phrase_counts._count_words_and_sample_phrases(
            4, 7, batch
        ).to_pylist()
        if row["word"] is None
    )
    hot_keys = spark.sparkContext.broadcast(
        np.array([sample_counts.most_common(1)[0][0]]).view(np.uint64)
    )
    bucket_sizes = [
        sum(weights)
        for weights in phrase_counts._partition_suffixes(4, 30, hot_keys, batch)[
            "weights"
        ].to_pylist()
    ]
    assert (
        sum(bucket_sizes) == 27_000 - 1
        and max(bucket_sizes) < 1.2 * sum(bucket_sizes) / 30
    )


def test_ranking_handles_ties_nulls_duplicates_long_text_and_column_name_collisions(
    spark,
):
    rows = [
        *generate_random_rows(1),
        ("long", "to be or not " * 200_000),
        ("ties", "é b. z b. 😀 b. � b. " * 4),
        ("mute", None),
    ]
    colliding_columns = {
        name: lit("own")
        for name in ("task", "bucket", "phrase", "count", "words", "rank", "a", "n")
    }
    counts = count_phrases(
        create_texts_df(spark, rows).withColumns(colliding_columns), 4, 4
    )
    assert collect_sorted_rows(
        select_top_collocations(score_collocations(counts), 60)
    ) == reference_collocations(rows, 4, 60)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    phrase_count = 2**61 + 1
    left_count = 2**62 + 3
    right_count = 2**62 + 5
    rows = [
        ("en", "x", left_count),
        ("en", "y", right_count),
        ("en", "x y", phrase_count),
    ]
    totals_df = create_df_from_tuples(
        spark, [("en", 2**63 - 1)], "lang string, n bigint"
    )
    phrases_df = create_df_from_tuples(
        spark, rows, "lang string, phrase string, count bigint"
    )
    scored_df = score_collocations(PhraseCounts(phrases_df, totals_df))
    assert (
        collect_sorted_rows(scored_df, "score")
        == [(2_000_000 * phrase_count // (left_count + right_count),)]
        == [(499_999,)]
    )


@pytest.mark.parametrize("corpus", ["sample", "empty", "wordless"])
def test_job_matches_reference_sql(spark, tmp_path, corpus):
    rows = [(1, None), (2, "...")] if corpus == "wordless" else []
    source = (
        get_sample_folder("sf0.01")
        if corpus == "sample"
        else write_corpus(tmp_path, documents=rows)
    )
    assert_matches_corpus_sql(
        jobs.mine_collocations(spark, source), COLLOCATIONS_SQL, source
    )

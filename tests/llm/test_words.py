"""Tests for vectorized word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keelbook.llm.arrays import RollingHash, mix64
from keelbook.llm.frames import chunks
from keelbook.llm.words import bare, split_words, tokenize
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x00\x1f\x85\xa0aBé😀", max_size=12), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.spellings().to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


def test_bare_tokens_ignore_case_and_punctuation():
    formatted, plain, punctuation_only = tokenize(
        pa.array(["«Él» -- said: DON'T!", "él said dont", "?! ..."]), bare
    ).per_text()
    assert (
        formatted.tolist() == plain.tolist()
        and len(plain) == 3
        and not len(punctuation_only)
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), min_size=4, max_size=30))
def test_rolling_hashes_match_if_and_only_if_windows_are_equal(values):
    starts = np.arange(len(values) - 3)
    hashes = RollingHash(mix64(np.array(values, np.uint64)))(
        starts, starts + 4
    ).tolist()
    windows = [tuple(values[start : start + 4]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_chunks_include_each_row_once_without_splitting_rows():
    assert chunks(pa.array([3, None, 4, 50, 1, 9]), limit=10) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]

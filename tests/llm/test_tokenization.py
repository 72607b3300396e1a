"""Tests for Viterbi segmentation against SentencePiece and exhaustive search."""

from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from keelbook.errors import DeclarationError
from keelbook.llm import jobs
from keelbook.llm.corpus import default_piece_model
from keelbook.llm.pieces import SPACE_MARK, build_vocabulary, load_vocabulary
from keelbook.llm.tokenization import decode, encode
from keelbook.llm.viterbi import UNKNOWN_PENALTY, Segmenter
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows, get_sample_folder, read_stored_rows

BYTES = [bytes([byte]) for byte in range(256)]

# Synthetic unigram vocabulary mapping each piece to its log probability.
UNIGRAMS = {
    "a": -2.0,
    "b": -2.5,
    " ": -1.5,
    "ab": -3.1,
    "ba": -4.9,
    " a": -2.2,
    "aba": -5.3,
    "bé": -6.0,
    "b b": -3.7,
}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_piece_model())


@pytest.fixture(scope="module")
def segmenter(vocabulary):
    return Segmenter(vocabulary)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_piece_model())


@cache
def best_score(text: str) -> float:
    piece_scores = {text[:1]: min(UNIGRAMS.values()) - UNKNOWN_PENALTY} | UNIGRAMS
    candidate_scores = (
        score + best_score(text[len(piece) :])
        for piece, score in piece_scores.items()
        if text.startswith(piece)
    )
    return max(candidate_scores) if text else 0.0


@settings(deadline=None)
@given(st.lists(st.text("ab é", max_size=14), min_size=1, max_size=8))
def test_unigram_encoding_returns_most_probable_segmentation(texts):
    pieces = [*BYTES, *UNIGRAMS]
    scores = [0.0] * 256 + list(UNIGRAMS.values())
    encoded = Segmenter(build_vocabulary(pieces, scores, byte_pairs=False)).encode(
        pa.array(texts)
    )
    for text, token_ids in zip(texts, encoded.to_pylist()):
        assert (
            b"".join(
                BYTES[token_id] if token_id < 256 else pieces[token_id].encode()
                for token_id in token_ids
            )
            == text.encode()
        )
        unknown_score = token_ids.count("é".encode()[0]) * (
            min(scores) - UNKNOWN_PENALTY
        )
        assert sum(
            scores[token_id] for token_id in token_ids
        ) + unknown_score == pytest.approx(best_score(text))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(" etaoinsh.-=\n\r\x00éд梦😀7") | st.text(st.characters(codec="utf-8")),
        max_size=20,
    )
)
def test_bpe_token_ids_match_sentencepiece(segmenter, library, texts):
    texts = [text.replace(SPACE_MARK, " ") for text in texts if text]
    encoded = segmenter.encode(pa.array([f" {text}" for text in texts], pa.string()))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


def test_ties_prefer_longest_final_piece_in_short_and_long_words():
    pieces = [*BYTES, "a", "aa", "aaa"]
    scores = [0.0] * 256 + [-1.0, -2.0, -3.0]
    encoded = Segmenter(build_vocabulary(pieces, scores, byte_pairs=False)).encode(
        pa.array(["a" * 5, "a" * 9001])
    )
    assert [
        [pieces[token_id] for token_id in token_ids]
        for token_ids in encoded.to_pylist()
    ] == [["aa", "aaa"], ["a"] + ["aaa"] * 3000]


def test_repeated_characters_merge_left_to_right(segmenter, library):
    texts = [character * length + "x" for character in " -=a" for length in range(70)]
    assert segmenter.encode(
        pa.array([f" {text}" for text in texts])
    ).to_pylist() == library.encode(texts)


def test_job_token_ids_match_sentencepiece(spark, library):
    source = get_sample_folder("sf0.01")
    expected = [
        (row["doc_id"], library.encode(row["text"]), True)
        for row in read_stored_rows(source, "documents")
    ]
    assert collect_sorted_rows(
        jobs.encode_pieces(spark, source), "doc_id", "token_ids", "decodes_back"
    ) == sorted(expected)


def test_encode_decode_round_trip_preserves_text(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  two  spaces ",
        f"a{SPACE_MARK}b",
        "<s> <0x0A>\n\x00",
        "ﬁ é 😀",
        "ab" * 3000,
    ]
    encoded_df = encode(
        create_documents_df(spark, enumerate(texts)), vocabulary
    ).select("doc_id", "token_ids")
    assert collect_sorted_rows(decode(encoded_df, vocabulary), "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_decode_skips_null_out_of_range_and_control_token_ids(
    spark, vocabulary, library
):
    token_id_lists = [
        None,
        [1, *library.encode("so"), None, -5, 10**6, 2],
        [int(vocabulary.byte_ids[0xFF])],
    ]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(3), "token_ids": token_id_lists})
    )
    assert collect_sorted_rows(decode(encoded_df, vocabulary), "doc_id", "text") == [
        (0, ""),
        (1, "so"),
        (2, "\ufffd"),
    ]


def test_rejects_vocabulary_without_byte_fallback_pieces():
    with pytest.raises(DeclarationError, match="every byte"):
        build_vocabulary(list(UNIGRAMS), list(UNIGRAMS.values()), byte_pairs=False)

"""A SentencePiece vocabulary stored as numpy arrays, with pieces indexed by sorted hash keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from keelbook.errors import DeclarationError
from keelbook.llm.arrays import HASH_BASE

SPACE_MARK = "▁"
NO_PIECE = -1
FILTER_BITS = 20

# Text that only the identity normalizer leaves unchanged.
NORMALIZER_TEST_TEXT = "A  ﬁ\t"


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary lookup arrays. All except `keys`, `key_ids`, `key_filter` and `joins` are indexed by piece id.

    In a unigram vocabulary, a piece's score is its log probability. In a BPE vocabulary, higher-scoring
    pieces are merged first, and `halves` holds the pair that each piece was merged from.
    """

    contents: pa.Array
    scores: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    halves: np.ndarray | None
    byte_ids: np.ndarray
    keys: np.ndarray
    key_ids: np.ndarray
    key_filter: np.ndarray
    joins: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or `NO_PIECE`. A prefilter on the leading bits rejects most misses."""
        ids = np.full(hashes.shape, NO_PIECE, np.int32)
        is_candidate = self.key_filter[hashes >> (64 - FILTER_BITS)]
        candidates = hashes[is_candidate]
        slots = np.minimum(np.searchsorted(self.keys, candidates), len(self.keys) - 1)
        ids[is_candidate] = np.where(
            self.keys[slots] == candidates, self.key_ids[slots], NO_PIECE
        )
        return ids


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a unigram or BPE model. To encode any text, it must have byte fallback and no normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize(NORMALIZER_TEST_TEXT) != f" {NORMALIZER_TEST_TEXT}".replace(
        " ", SPACE_MARK
    ):
        raise DeclarationError(
            f"{model_file} normalises text, or puts no space before it"
        )

    def decode_piece(piece_id: int) -> str | bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
        return b"" if is_special else piece.replace(SPACE_MARK, " ")

    scores = [model.get_score(piece_id) for piece_id in range(len(model))]
    # Infer the model type from the scores: BPE merge ranks are integers, unigram log probabilities are not.
    return build_vocabulary(
        list(map(decode_piece, range(len(model)))),
        scores,
        all(map(float.is_integer, scores)),
    )


def build_vocabulary(
    pieces: Sequence[str | bytes], scores: Sequence[float], byte_pairs: bool
) -> Vocabulary:
    """Build a vocabulary from pieces in id order: text with plain spaces, a single byte, or empty bytes if special."""
    byte_ids = {
        piece[0]: piece_id
        for piece_id, piece in enumerate(pieces)
        if isinstance(piece, bytes) and piece
    }
    if len(byte_ids) < 256:
        raise DeclarationError("the vocabulary needs a piece for every byte")
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if isinstance(piece, str)
    }
    lengths = np.zeros(len(pieces), np.int64)
    hashes = np.zeros(len(pieces), np.uint64)
    merge_pairs = np.full((len(pieces), 2), NO_PIECE, np.int32)
    joinable_bytes = np.zeros((256, 256), bool)
    for piece, piece_id in piece_to_id.items():
        if byte_pairs and len(piece) > 1:
            parts = _find_last_merge_pair(piece, piece_to_id, scores)
            if len(parts) > 2:
                continue
            merge_pairs[piece_id] = [piece_to_id.get(part, NO_PIECE) for part in parts]
        lengths[piece_id], hashes[piece_id] = len(piece), _piece_hash(piece)
        piece_bytes = list(piece.encode())
        joinable_bytes[piece_bytes[:-1], piece_bytes[1:]] = True
    # A UTF-8 continuation byte always joins the preceding byte.
    joinable_bytes[:, 0x80:0xC0] = True

    key_ids = np.flatnonzero(lengths)[np.argsort(hashes[lengths > 0])]
    key_filter = np.zeros(1 << FILTER_BITS, bool)
    key_filter[hashes[key_ids] >> (64 - FILTER_BITS)] = True
    return Vocabulary(
        contents=pa.array(
            [piece.encode() if isinstance(piece, str) else piece for piece in pieces],
            pa.binary(),
        ),
        scores=np.array(scores, np.float64),
        lengths=lengths,
        hashes=hashes,
        halves=merge_pairs if byte_pairs else None,
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        keys=hashes[key_ids],
        key_ids=key_ids,
        key_filter=key_filter,
        joins=joinable_bytes,
    )


def _piece_hash(piece: str) -> int:
    """Compute a polynomial hash of the code points, adding one to each so that NUL affects the hash."""
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * HASH_BASE % (1 << 64)
    return value


def _find_last_merge_pair(
    piece: str, piece_to_id: Mapping[str, int], scores: Sequence[float]
) -> list[str]:
    """Apply BPE merges to a piece's characters until two parts remain. If more remain, the piece is unreachable."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = enumerate(map(str.__add__, parts, parts[1:]))
        merges = [
            (-scores[piece_to_id[pair]], index)
            for index, pair in pairs
            if pair in piece_to_id
        ]
        if not merges:
            break
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts

"""SentencePiece encoding and decoding for DataFrames. Neither shuffles, and only the vocabulary is broadcast."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)

from keelbook.llm.arrays import lengths_to_offsets
from keelbook.llm.frames import chunks, struct_array, text_column, with_fields
from keelbook.llm.pieces import Vocabulary
from keelbook.llm.viterbi import Segmenter

# Each distinct word in a chunk is segmented once, so larger chunks mean less work.
ENCODING_CHUNK_BYTES = 4 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` with a space prepended, adding `token_ids`, `n_tokens` and the round-trip flag `decodes_back`.

    A null or empty text has no tokens. Out-of-vocabulary characters use byte fallback. So does a literal
    SentencePiece whitespace marker, which that library would convert to a space. Ties between equally
    probable segmentations are broken by the longest piece, comparing from last to first.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @arrow_udf("token_ids array<int>, n_tokens int, decodes_back boolean")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(Vocabulary(**broadcast_vocab.value))
        piece_bytes = broadcast_vocab.value["contents"]
        for batch in batches:
            for chunk in chunks(pc.binary_length(batch), ENCODING_CHUNK_BYTES):
                ids = segmenter.encode(batch[chunk])
                round_trips = pc.equal(
                    _concat_pieces(ids, piece_bytes), batch[chunk].cast(pa.binary())
                )
                yield struct_array(
                    {
                        "token_ids": ids,
                        "n_tokens": ids.value_lengths(),
                        "decodes_back": round_trips,
                    }
                )

    prefixed_text = when(
        text_column() != "", concat(lit(" "), make_valid_utf8(text_column()))
    ).otherwise("")
    return with_fields(
        docs, encode_batches(prefixed_text), ["token_ids", "n_tokens", "decodes_back"]
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `text`, stripping the leading space. A null list decodes to an empty string.

    Null, special and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    broadcast_pieces = df.sparkSession.sparkContext.broadcast(vocabulary.contents)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _concat_pieces(id_lists[chunk], broadcast_pieces.value)
                for chunk in chunks(id_lists.value_lengths())
            ]
        )

    prefixed_text = make_valid_utf8(
        decode_batch(col("token_ids").cast("array<long>")).cast("string")
    )
    return df.withColumn("text", regexp_replace(prefixed_text, r"\A ", ""))


def _concat_pieces(id_lists: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(piece_bytes))
    pieces = piece_bytes.take(
        pa.array(np.where(is_unknown, 0, ids), mask=is_unknown)
    ).fill_null(b"")
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, pieces), b"")

"""Exact unigram scores, used as a baseline for n-gram model scores."""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, monotonically_increasing_id

from keelbook.llm.arrays import isin_sorted, list_array, list_sums
from keelbook.llm.frames import pack_columns, per_text, struct_array
from keelbook.llm.language_model import (
    UNSEEN_COUNT,
    WordCounts,
    tokenize_with_boundaries,
)
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import materialize

MAX_FREQUENT_WORDS = 1 << 22
RESULT_COLUMNS = ("n_tokens", "n_known", "base_score")


def score_unigrams(
    docs: DataFrame, words: WordCounts, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score` (log10 probability).

    A null or empty text has only the end-of-text token. A word is frequent if it accounts for at least one in
    `max_frequent_words` tokens, which also caps the number of frequent words. Their counts are broadcast.
    The remaining words contain no hot keys, so their counts are joined.
    """
    is_frequent = col("count") * float(max_frequent_words) >= words.tokens
    frequent_table = words.table.where(is_frequent).toArrow().sort_by("gram")
    frequent = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_table.columns]
    )
    partials = per_text(
        partial(_score_frequent_tokens, frequent),
        "n_tokens long, log_counts double, rare array<long>",
    )
    # Materialize the row ids before using them, so a task retry cannot change them.
    row_id = monotonically_increasing_id().alias("number")
    docs_with_ids = docs.select(
        *pack_columns(docs.drop(*RESULT_COLUMNS)), row_id, partials.alias("partly")
    )
    texts = materialize(docs_with_ids.drop("text")).select("number", "row", "partly.*")

    rare_counts = lookup(
        texts.select("number", explode("rare").alias("gram")),
        words.table,
        ["gram"],
        "inner",
    )
    gain = F.sum(F.log10(col("count") / UNSEEN_COUNT + 1)).alias("gain")
    joined = texts.join(
        rare_counts.groupBy("number").agg(count("*").alias("n_rare"), gain),
        "number",
        "left",
    )
    base_score = expr("log_counts + coalesce(gain, 0)") - col("n_tokens") * log10(
        words.smoothed_total
    )
    n_known = expr("n_tokens - size(rare) + coalesce(n_rare, 0)")
    return joined.select(
        "row.*", "n_tokens", n_known.alias("n_known"), base_score.alias("base_score")
    )


def _score_frequent_tokens(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    """Sum the log10 smoothed token counts per text, treating all `rare` tokens as unseen."""
    grams, counts = frequent.value
    padded = tokenize_with_boundaries(texts)
    tokens = padded.hashes[padded.positions() > 0].view(np.int64)
    offsets = padded.offsets - np.arange(len(texts) + 1)
    unique_tokens, token_indices = np.unique(tokens, return_inverse=True)
    token_counts = np.zeros(len(unique_tokens))
    is_frequent = isin_sorted(unique_tokens, grams)
    token_counts[is_frequent] = counts[
        np.searchsorted(grams, unique_tokens[is_frequent])
    ]
    rare_positions = np.flatnonzero(token_counts[token_indices] == 0)
    return struct_array(
        {
            "n_tokens": np.diff(offsets),
            "log_counts": list_sums(
                np.log10(token_counts + UNSEEN_COUNT)[token_indices], offsets
            ),
            "rare": list_array(
                tokens[rare_positions], np.searchsorted(rare_positions, offsets)
            ),
        }
    )

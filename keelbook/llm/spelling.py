"""Spelling variant grouping: map each rare word to a much more frequent word at edit distance 1.

A single edit leaves one half of the shorter word intact, so Spark uses the halves as blocking keys to partition
words into shards of bounded size. A bidirectional FM-index then finds the neighbours within each shard.
Oversized buckets are split repeatedly by adding half of the remaining characters to the key. No pair is missed,
and the number of pairs per word is bounded by its length times the alphabet size.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from keelbook.errors import DeclarationError
from keelbook.llm.arrays import string_array
from keelbook.llm.fm_index import LEFT, RIGHT, FmIndex
from keelbook.llm.frames import map_chunks, text_column
from keelbook.llm.words import Words, split_words, utf8_bytes
from keelbook.operators.graph import find_roots
from keelbook.operators.relational import lookup, union_all
from keelbook.sources.scratch import ScratchFolder, materialize

MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5

SHARD_LETTERS = 1 << 19
BUCKETS_PER_WORD = 4

# In UTF-8, exactly the code points U+00C0 to U+00FF start with this byte.
LATIN_1_LEAD_BYTE = 0xC3


def extract_alphabetic_words(texts: pa.Array) -> Words:
    """Extract maximal runs of A to Z, a to z and U+00C0 to U+00FF. Only ASCII letters are lowercased."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    is_lead = data == LATIN_1_LEAD_BYTE
    is_letter = (
        is_lead | np.roll(is_lead, 1) | ((data >= ord("a")) & (data <= ord("z")))
    )
    return split_words(string_array(np.where(is_letter, data, ord(" ")), offsets))


def count_spellings(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each `word` from `extract_alphabetic_words` that meets `min_length` and `min_count`, with its count `n`.

    All rows are counted, including duplicates. A null or empty text has no words.
    """

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = extract_alphabetic_words(batch["text"]).spellings()
        counts = words.filter(
            pc.greater_equal(pc.utf8_length(words), min_length)
        ).value_counts()
        return pa.record_batch(counts.flatten(), names=["word", "n"])

    counts = map_chunks(docs.select(text_column()), count_words, "word string, n long")
    return (
        counts.groupBy("word").agg(F.sum("n").alias("n")).where(col("n") >= min_count)
    )


def group_spellings(
    vocabulary: DataFrame,
    min_ratio: int = MIN_RATIO,
    letters_per_shard: int = SHARD_LETTERS,
) -> DataFrame:
    """Group (`word`, `n`) rows by spelling, returning each word's `form`, `root`, `n`, `n_near` and `form_n`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's canonical
    `form` is the most frequent of its `n_near` neighbours, with ties going to the lexicographically smallest.
    Its count `form_n` must be at least `min_ratio` times the word's; otherwise both are null. The `root` is
    found by following forms transitively, and is the word itself if it has no form.

    Counts of duplicate words are summed. Null and empty words, and words without a positive count, are
    dropped. Extra columns are ignored, and empty input gives an empty result.
    """
    if min_ratio <= 1:
        raise DeclarationError(
            "a form must be more frequent than its variants, so the ratio must exceed 1"
        )
    non_empty_words = vocabulary.select(
        text_column("word"), col("n").cast("long")
    ).where("word != ''")
    words = materialize(
        non_empty_words.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")
    )
    with ScratchFolder(vocabulary.sparkSession) as scratch:
        pairs = _find_similar_pairs(words, letters_per_shard, scratch)
        symmetric_pairs = pairs.selectExpr(
            "stack(2, word, n, near, near_n, near, near_n, word, n)"
        ).toDF(*pairs.columns)
        best_neighbour = expr(
            "min(struct(-near_n, near AS form, near_n AS form_n)) AS best"
        )
        neighbours = symmetric_pairs.groupBy("word", "n").agg(
            count("*").alias("n_near"), best_neighbour
        )
        canonical = when(
            col("best.form_n") >= col("n").cast("decimal(19,0)") * min_ratio,
            col("best"),
        )
        forms = materialize(
            neighbours.withColumn("best", canonical).select(
                "word", "n_near", "best.form", "best.form_n"
            )
        )

    roots = find_roots(forms.select("word", "form")).selectExpr("node AS word", "root")
    return (
        words.join(forms, "word", "left")
        .join(roots, "word", "left")
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )
    )


def _find_similar_pairs(
    words: DataFrame, letters_per_shard: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each unordered (`word`, `near`) pair at edit distance 1 once, with both counts."""
    total_letters = words.agg(F.sum(length("word"))).first()[0] or 0
    n_shards = max(
        ceil(BUCKETS_PER_WORD * total_letters / letters_per_shard),
        words.sparkSession.sparkContext.defaultParallelism,
    )
    routes = _assign_buckets(words, letters_per_shard, scratch).selectExpr(
        f"pmod(bucket, {n_shards}) AS shard",
        "bucket",
        "word",
        "n",
        "if(size = length(word), exact_side, 0) AS asks",
    )
    pairs = routes.groupBy("shard").applyInArrow(
        _search_shard, "word string, n long, near string, near_n long"
    )
    return pairs.distinct()


def _assign_buckets(
    words: DataFrame, letters_per_shard: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign each word to the buckets that may contain its neighbours.

    A `bucket` holds the words that match a query of `size` code points outside the query's range from
    `low` to `high`. Each such word is either a query itself or one code point longer.
    """
    split_sql = f"stack(2, {RIGHT}, 0, int(size / 2), {LEFT}, int(size / 2), size) AS (exact_side, low, high)"
    routes = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    ).selectExpr("*", split_sql)
    bucket_key = expr(
        "xxhash64(size, low, high, left(word, low), right(word, size - high))"
    )
    final_routes = []
    while True:
        routes = routes.withColumn("bucket", bucket_key)
        bucket_sizes = routes.where("high - low > 1").groupBy("bucket", "size").count()
        oversized = scratch.save(
            bucket_sizes.where(f"(count - 1) * size > {letters_per_shard}").select(
                "bucket"
            )
        )
        if oversized.isEmpty():
            return union_all([*final_routes, routes])
        final_routes.append(lookup(routes, oversized, ["bucket"], "left_anti"))
        split_sql = "stack(2, low, int((low + high) / 2), int((low + high) / 2), high) AS (low, high)"
        routes = scratch.save(lookup(routes, oversized, ["bucket"], "left_semi"))
        routes = routes.selectExpr("word", "n", "size", "exact_side", split_sql)


def _search_shard(routes: pa.Table) -> pa.Table:
    _, bucket_indices, bucket_sizes = np.unique(
        routes["bucket"].to_numpy(), return_inverse=True, return_counts=True
    )
    routes = routes.filter(bucket_sizes[bucket_indices] > 1).sort_by("word")
    encoded_words = routes["word"].combine_chunks().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)
    query_sides = routes["asks"].to_numpy()
    pairs = np.zeros((2, 0), np.int64)
    if len(routes):
        index = FmIndex(encoded_words.dictionary.to_pylist())
        matches = [
            index.near_words(np.unique(word_ids[query_sides == side]), side)
            for side in (LEFT, RIGHT)
        ]
        min_ids, max_ids = np.sort(np.concatenate(matches, axis=1), axis=0)
        pairs = np.divmod(np.unique(min_ids * len(routes) + max_ids), len(routes))
    words, neighbours = (routes.take(np.searchsorted(word_ids, ids)) for ids in pairs)
    return pa.table(
        {
            "word": words["word"],
            "n": words["n"],
            "near": neighbours["word"],
            "near_n": neighbours["n"],
        }
    )

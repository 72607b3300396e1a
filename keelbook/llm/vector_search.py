"""Exact top-k inner product search over a materialized forest of M-trees.

Each row has an integer `vec_id` and an integer array `vector`. Vectors are hash-partitioned into trees by id,
so duplicate vectors cause no skew. Queries are cogrouped with the trees in blocks of bounded size, and only each
tree's top matches are shuffled. Nothing is broadcast or collected.

Rows with a null id, vector or vector component are dropped. For duplicate ids, the lexicographically greatest
vector is kept. Short vectors are zero-padded, and scores are clamped to the 64-bit range. Extra columns are
ignored, and an empty input gives an empty result.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from keelbook.errors import DeclarationError
from keelbook.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    positions_in_lists,
)
from keelbook.llm.frames import materialize_and_release
from keelbook.llm.mtree import Page, BestFirstSearch, build_tree
from keelbook.operators.relational import union_all

PAGE_ENTRIES = 256
QUERIES_PER_SEARCH = 1024

# A task holds one tree and one block of queries, each limited to roughly this many vector components.
BLOCK_COMPONENTS = 1 << 22

PAGE_SCHEMA = """tree long, page long, is_leaf boolean, targets array<long>, vectors array<long>,
    radii array<double>, parent_distances array<double>"""
MATCH_SCHEMA = "query_id long, vec_id long, score long"


class VectorIndex(NamedTuple):
    """An M-tree index: its materialized `pages`, the number of `trees`, and the vector dimension `width`."""

    pages: DataFrame
    trees: int
    width: int


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null if any component is null or not finite."""
    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < float("inf"))
    return when(is_finite, transform(components, lambda value: floor(value * scale)))


def build_index(
    vectors: DataFrame,
    page_entries: int = PAGE_ENTRIES,
    block_components: int = BLOCK_COMPONENTS,
) -> VectorIndex:
    """Index the vectors, using enough trees to bound tree size and, data permitting, give each core a multi-page tree."""
    if page_entries < 2:
        raise DeclarationError("a page needs room for at least two entries")
    n_rows, dim = (
        _filter_valid_vectors(vectors)
        .agg(count("*"), greatest(F.max(size("vector")), lit(1)))
        .first()
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_trees = max(
        ceil(n_rows * dim / block_components),
        min(n_cores, n_rows // (4 * page_entries)),
        1,
    )
    partitioned = _deduplicate_by_id(_filter_valid_vectors(vectors)).withColumn(
        "tree", pmod(xxhash64("vec_id"), lit(n_trees))
    )
    pages = partitioned.groupBy("tree").applyInArrow(
        lambda block: _build_tree_pages(block, dim, page_entries), PAGE_SCHEMA
    )
    return VectorIndex(materialize_and_release(pages, long_texts=True), n_trees, dim)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` matches per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    A query is never matched with its own id, and ties go to the smaller id. Query blocks are processed
    sequentially, so the shuffle files never hold more than one block per tree.
    """
    if k < 1:
        raise DeclarationError("a search must ask for at least one match")
    n_blocks = max(
        ceil(_filter_valid_vectors(queries).count() * index.width / block_components), 1
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    dim, results = index.width, []
    for block_id in range(n_blocks):
        block = _deduplicate_by_id(
            _filter_valid_vectors(queries).where(
                pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
            )
        )
        replicated_queries = block.withColumn(
            "tree", expr(f"explode(sequence(0L, {index.trees - 1}))")
        )
        cogrouped = index.pages.groupBy("tree").cogroup(
            replicated_queries.groupBy("tree")
        )
        matches = cogrouped.applyInArrow(
            lambda pages, rows: _search_tree(pages, rows, dim, k), MATCH_SCHEMA
        )
        ranked = matches.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        results.append(materialize_and_release(ranked.where(col("rank") <= k)))
    return union_all(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.where(
        "vec_id IS NOT NULL AND forall(vector, value -> value IS NOT NULL)"
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `dim` components.

    Truncating a query is safe because its extra components would only be multiplied by 0.
    """
    values, lengths = flatten_lists(vectors.combine_chunks())
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = values[
        positions_in_lists(lengths) < dim
    ]
    return matrix


def _build_tree_pages(block: pa.Table, dim: int, page_entries: int) -> pa.Table:
    block = block.sort_by("vec_id")
    pages = build_tree(
        block["vec_id"].to_numpy(), _to_matrix(block["vector"], dim), page_entries
    )
    is_leaf, *array_fields = zip(*pages)
    columns = {
        "tree": pa.repeat(block["tree"][0], len(pages)),
        "page": np.arange(len(pages)),
        "is_leaf": list(is_leaf),
    }
    for name, arrays in zip(Page._fields[1:], array_fields):
        columns[name] = list_array(
            np.concatenate(arrays).ravel(),
            lengths_to_offsets([array.size for array in arrays]),
        )
    return pa.table(columns)


def _search_tree(page_table: pa.Table, queries: pa.Table, dim: int, k: int) -> pa.Table:
    matches = [np.zeros((3, 0), np.int64)]
    if len(page_table):
        fields = (
            column.to_numpy()
            for column in page_table.sort_by("page").select(Page._fields).columns
        )
        pages = [
            page._replace(vectors=page.vectors.reshape(-1, dim))
            for page in map(Page, *fields)
        ]
        for start in range(0, len(queries), QUERIES_PER_SEARCH):
            batch = queries.slice(start, QUERIES_PER_SEARCH)
            matches.append(
                BestFirstSearch(
                    pages,
                    batch["vec_id"].to_numpy(),
                    _to_matrix(batch["vector"], dim),
                    k,
                ).run()
            )
    return pa.table(
        list(np.concatenate(matches, axis=1)), names=["query_id", "vec_id", "score"]
    )

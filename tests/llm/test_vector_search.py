"""Tests for nearest neighbor search over one or more M-trees against brute-force scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from keelbook.llm import jobs
from keelbook.llm.mtree import HIGHEST, LOWEST, BestFirstSearch, build_tree
from keelbook.llm.plain_sql import EMBEDDING_SEARCH_SQL
from keelbook.llm.vector_search import build_index, search_index
from tests.llm.support import assert_matches_corpus_sql, write_corpus
from tests.support import collect_sorted_rows, get_sample_folder


def reference_nearest_neighbors(vectors: dict, queries: dict, k: int) -> list[tuple]:
    matches = []
    for query_id, query in sorted(queries.items()):
        dot_products = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        scores = sorted(
            (-min(max(product, LOWEST), HIGHEST), vec_id)
            for vec_id, product in dot_products.items()
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return matches


def create_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def generate_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-1000, 1000, (40, 12))
    return centroids[rng.integers(40, size=count)] + rng.integers(-30, 30, (count, 12))


@settings(deadline=None, max_examples=200)
@given(
    st.data(),
    st.sampled_from([2, 1000, 2**30, 2**62]),
    st.integers(2, 6),
    st.integers(1, 5),
)
def test_tree_search_returns_exact_top_k_at_any_magnitude(
    data, magnitude, page_entries, k
):
    rows = data.draw(
        st.lists(
            st.lists(st.integers(-magnitude, magnitude), min_size=3, max_size=3),
            min_size=1,
            max_size=40,
        )
    )
    ids = np.arange(len(rows))
    vectors = np.array(rows)
    actual = BestFirstSearch(
        build_tree(ids, vectors, page_entries), ids, vectors, k
    ).run()
    expected = reference_nearest_neighbors(
        dict(enumerate(rows)), dict(enumerate(rows)), k
    )
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_distance_pruning_skips_most_dot_products_on_clustered_vectors():
    ids = np.arange(20_000)
    vectors = generate_clustered_vectors(20_000)
    search = BestFirstSearch(build_tree(ids, vectors, 64), ids[:200], vectors[:200], 10)
    dot_products = (vectors[:200] @ vectors.T).astype(float)
    np.fill_diagonal(dot_products, -np.inf)
    assert (
        search.run()[2].tolist() == (-np.sort(-dot_products)[:, :10]).ravel().tolist()
    )
    assert search.products_computed < 0.15 * dot_products.size


def test_duplicate_vectors_do_not_exceed_page_capacity():
    pages = build_tree(np.arange(5000), np.ones((5000, 4), np.int64), 8)
    assert max(len(page.targets) for page in pages) <= 8
    assert sorted(
        np.concatenate([page.targets for page in pages if page.is_leaf])
    ) == list(range(5000))


def test_search_across_trees_and_query_blocks_matches_reference_with_duplicates(spark):
    vectors = {
        vec_id: vector if vec_id % 3 else [900] * 12
        for vec_id, vector in enumerate(generate_clustered_vectors(600).tolist())
    }
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0
    } | {-1: [1] * 20}
    index = build_index(
        create_vectors_df(spark, vectors.items()), page_entries=4, block_components=600
    )
    result_df = search_index(
        index, create_vectors_df(spark, queries.items()), 7, block_components=600
    )
    assert index.trees == 12 and collect_sorted_rows(
        result_df
    ) == reference_nearest_neighbors(vectors, queries, 7)


def test_handles_edge_case_and_invalid_embeddings(spark, tmp_path):
    valid_embeddings = {
        0: [0.5, -0.0001],
        100: [],
        200: [0.0, 0.0],
        1: [0.5],
        2: [0.5, 0.0, 7.0],
        -100: [3e9, 3e9],
        3: [4e9, 1],
    }
    invalid_embeddings = [
        (300, None),
        (400, [1.0, None]),
        (500, [float("nan")]),
        (4, [float("-inf")]),
        (None, [1.0]),
    ]
    source = write_corpus(
        tmp_path,
        embeddings=[
            *valid_embeddings.items(),
            *invalid_embeddings,
            (0, [0.5, -0.0001]),
            (2, [0.25]),
        ],
    )
    vectors = {
        vec_id: [int(np.floor(1024 * float(np.float32(x)))) for x in embedding]
        for vec_id, embedding in valid_embeddings.items()
    }
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    assert collect_sorted_rows(
        jobs.search_embeddings(spark, source)
    ) == reference_nearest_neighbors(vectors, queries, 10)


@pytest.mark.parametrize("indexed, asked", [(0, 0), (0, 2), (2, 0), (1, 1), (3, 2)])
def test_handles_small_tables_with_conflicting_column_names(spark, indexed, asked):
    vectors, queries = (
        {vec_id: [vec_id] for vec_id in range(size)} for size in (indexed, asked)
    )
    conflicting_columns = {
        name: lit("own")
        for name in ("tree", "page", "score", "rank", "query_id", "value")
    }
    vectors_df, queries_df = (
        create_vectors_df(spark, rows.items()).withColumns(conflicting_columns)
        for rows in (vectors, queries)
    )
    assert collect_sorted_rows(
        search_index(build_index(vectors_df), queries_df, 2)
    ) == reference_nearest_neighbors(vectors, queries, 2)


def test_job_matches_reference_sql(spark):
    source = get_sample_folder("sf0.1")
    assert_matches_corpus_sql(
        jobs.search_embeddings(spark, source), EMBEDDING_SEARCH_SQL, source
    )

"""Graph operators, the interval overlap join and the fuzzy join, checked against brute-force results."""

import random
from functools import cache
from itertools import combinations, pairwise

import pytest

from keelbook.operators import overlap, similarity
from keelbook.operators.graph import connected_components, find_roots
from keelbook.operators.overlap import overlapping_pairs
from keelbook.plans.stations import match_station_names
from tests.support import sort_rows, collect_sorted_rows, create_df_from_tuples


def test_connected_components_of_long_path_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(400), 400)))
    edges += [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]

    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(create_df_from_tuples(spark, edges, "a bigint, b bigint"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("length", [1, 3, 4, 5, 16, 17, 300])
@pytest.mark.parametrize("first_parent", [None, 10_000])
def test_find_roots_with_chain_lengths_near_iteration_boundaries(
    spark, length, first_parent
):
    parents = {0: first_parent, **{node: node - 1 for node in range(1, length)}}
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2}

    def walk_to_root(start):
        node = start
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return (
                    start,
                    "rooted" if parents[node] is None else "dangling",
                    node,
                    depth,
                )
            node = parents[node]
        return start, "cycle", None, None

    edges_df = create_df_from_tuples(
        spark, list(parents.items()), "node bigint, parent bigint"
    )
    assert collect_sorted_rows(find_roots(edges_df)) == sort_rows(
        map(walk_to_root, parents)
    )


def test_nodes_without_parents_are_their_own_roots(spark):
    edges_df = create_df_from_tuples(
        spark, [(1, None), (2, None)], "node bigint, parent bigint"
    )
    assert collect_sorted_rows(find_roots(edges_df)) == [
        (1, "rooted", 1, 0),
        (2, "rooted", 2, 0),
    ]


@pytest.mark.parametrize("cell_width", [1, 7, 1000])
@pytest.mark.parametrize("starts_per_shard", [3, overlap.STARTS_PER_SHARD])
def test_overlapping_pairs_returns_each_pair_once(
    spark, monkeypatch, cell_width, starts_per_shard
):
    monkeypatch.setattr(overlap, "STARTS_PER_SHARD", starts_per_shard)
    rng = random.Random(cell_width)
    starts = [rng.randrange(-40, 40) for _ in range(150)]
    intervals = [
        (i, i % 2, start, start + rng.randrange(15)) for i, start in enumerate(starts)
    ]
    expected = [
        (a[0], b[0], overlap_length)
        for a, b in combinations(intervals, 2)
        if a[1] == b[1] and (overlap_length := min(a[3], b[3]) - max(a[2], b[2])) > 0
    ]
    pairs_df = overlapping_pairs(
        create_df_from_tuples(spark, intervals, "id int, room int, start int, end int"),
        "room",
        "id",
        cell_width,
    )
    assert (
        collect_sorted_rows(
            pairs_df,
            "least(earlier.id, later.id)",
            "greatest(earlier.id, later.id)",
            "overlap",
        )
        == expected
    )


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    if one[0] == other[0]:
        return edit_distance(one[1:], other[1:])
    return 1 + min(
        edit_distance(one[1:], other),
        edit_distance(one, other[1:]),
        edit_distance(one[1:], other[1:]),
    )


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(1, 4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "1", "😀"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("kind", ["short", "numbered"])
def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance_two(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(similarity, "MAX_DIRECT_PARTNERS", 4)
    rng = random.Random(0)
    if kind == "short":
        reference_texts = {
            "".join(rng.choices("abé😀", k=rng.randrange(11))) for _ in range(120)
        }
    else:
        reference_texts = {
            f"corner fuel stop #{rng.randrange(10_000)}" for _ in range(120)
        }
    queries = {
        add_typos(text, rng) for text in sorted(reference_texts) for _ in range(2)
    }
    expected = [
        (query, text, edit_distance(query, text))
        for query in queries
        for text in reference_texts
    ]
    input_dfs = (
        create_df_from_tuples(spark, [(text,) for text in texts], "text string")
        for texts in (queries, reference_texts)
    )
    assert collect_sorted_rows(similarity.fuzzy_join(*input_dfs)) == sort_rows(
        pair for pair in expected if pair[2] <= 2
    )


def test_station_names_and_signatures_are_not_broadcast(spark, broadcast_rows):
    names = [letter * 12 for letter in "abcdefghijklmnopqrst"]
    stations_df = create_df_from_tuples(
        spark, list(enumerate(names)), "entry_id bigint, entry_name string"
    )
    raw_names = [*names, *(f"{name}z" for name in names * 2), "", None]
    matches_df = match_station_names(
        create_df_from_tuples(spark, [(text,) for text in raw_names], "station string"),
        stations_df,
    )
    assert collect_sorted_rows(matches_df) == [
        (f"{name}z", key, 1, 2) for key, name in enumerate(names)
    ]
    assert broadcast_rows(matches_df) == 0

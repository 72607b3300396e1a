"""Tests for SimHash fingerprints and near-duplicate groups against reference implementations."""

import random
from itertools import combinations

import pytest
import xxhash

from keelbook.llm import jobs
from keelbook.llm.corpus import read_texts
from keelbook.llm.simhash import (
    drop_near_duplicates,
    refine_masks,
    fingerprint_components,
)
from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import collect_sorted_rows, create_df_from_tuples

ALL_BITS = (1 << 64) - 1


def simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    groups = {node_id: node_id for node_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) & ALL_BITS
        ).bit_count() <= max_distance:
            low, high = sorted((groups[left], groups[right]))
            groups = (
                {
                    node_id: low if group == high else group
                    for node_id, group in groups.items()
                }
                if low < high
                else groups
            )
    return groups


def signed(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


def test_fingerprints_and_groups_match_reference(spark, tmp_path):
    base_text = generate_text(1, 900)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "one two",
        "É b c",
        "é b c",
        "a b a b",
        generate_text(2, 900),
    ]
    texts += [base_text + " more" * count for count in range(0, 24, 2)]
    fingerprints = dict(enumerate(map(simhash, texts)))
    groups = reference_connected_components(fingerprints, 2)
    assert any(
        groups[doc_id] != doc_id
        and fingerprints[doc_id] != fingerprints[groups[doc_id]]
        for doc_id in fingerprints
    )
    result_df = jobs.group_near_duplicates(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]


def test_every_unmasked_bit_pair_is_excluded_by_some_refined_mask():
    for mask in (0, *refine_masks(0, 2)):
        unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        refined_masks = refine_masks(mask, 2)
        assert all(
            any(not refined & (first | second) for refined in refined_masks)
            for first, second in combinations(unmasked_bits, 2)
        )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 64), (2, 64), (2, 4), (3, 16)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(0)
    center = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 21)]
    cluster = [
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 6)))
        for _ in range(300)
    ]
    chain = [(1 << length) - 1 for length in range(0, 65, 2)]
    fingerprints = {
        value: value
        for value in map(
            signed, [*cluster, *chain, *(rng.getrandbits(64) for _ in range(50))]
        )
    }
    fingerprints_df = create_df_from_tuples(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = [
        (value, group)
        for value, group in reference_connected_components(
            fingerprints, max_distance
        ).items()
        if value != group
    ]
    assert collect_sorted_rows(
        fingerprint_components(fingerprints_df, max_distance, max_bucket)
    ) == sorted(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, first),
        (3, first.upper().replace("É", "é")),
        (None, first),
        (4, second),
        (4, second),
        (None, third),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, (8, None), (9, "")])
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, third),
        rows[1],
        (4, second),
        (8, None),
    ]


def test_deduplication_does_not_shuffle_texts_when_duplicates_are_few(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 8, 50)) for doc_id in range(10)]
    deduplicated_df = drop_near_duplicates(
        read_texts(spark, write_corpus(tmp_path, documents=rows))
    )
    assert collect_sorted_rows(deduplicated_df) == rows[:8]
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)

"""Tests that compare sketch estimates with exact counts and evaluate models on held-out data."""

import json
import math
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from keelbook.jobs import fleet, models, profiles
from keelbook.models.customer_match import (
    COMPARISON_COLUMNS,
    MAX_BLOCK_SIZE,
    candidate_pairs,
)
from keelbook.plans.customers import build_survivor_mapping
from tests.support import (
    create_table_df,
    collect_sorted_rows,
    run_sql,
    get_sample_folder,
    read_stored_rows,
    write_database,
)
from tests.test_graph_and_pair_joins import edit_distance


def normalize_value(value):
    return value.rstrip(" ").lower() if isinstance(value, str) else value


def roc_area(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label is target])
        for target in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives[None, :]) + 1).mean() / 2)


def test_approx_station_reach_is_within_tolerance(spark, any_source):
    exact_sql = """SELECT lower(rtrim(station, ' ')), period, count(*), count(DISTINCT car_id)
        FROM (SELECT *, unnest([year(filled_at)::VARCHAR, 'all']) AS period FROM fill_ups) GROUP BY ALL"""
    estimates = collect_sorted_rows(profiles.approx_station_reach(spark, any_source))
    for estimate, expected in zip(
        estimates, sorted(run_sql(exact_sql, any_source)[1]), strict=True
    ):
        assert estimate[:3] == expected[:3] and estimate[3] == pytest.approx(
            expected[3], rel=0.05, abs=1
        )


def test_approx_key_profile_is_within_tolerance(spark, any_source):
    profile = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            profiles.approx_key_profile(spark, any_source)
        )
    }
    assert len(profile) == 6
    for table, candidates in profiles.CANDIDATE_KEYS.items():
        for name, columns in candidates.items():
            keys = [
                tuple(normalize_value(row[column]) for column in columns)
                for row in read_stored_rows(any_source, table)
            ]
            non_null_keys = [key for key in keys if None not in key]
            assert profile[name] == [
                len(keys),
                len(keys) - len(non_null_keys),
                pytest.approx(len(set(non_null_keys)), rel=0.05, abs=2),
            ]


def test_station_matching_returns_all_pairs_within_edit_distance(spark, any_source):
    input_names = [
        normalize_value(row["station"])
        for row in read_stored_rows(any_source, "fill_ups")
    ]
    stations = {
        row["entry_id"]: normalize_value(row["entry_name"])
        for row in read_stored_rows(any_source, "master_lists")
        if row["list_name"] == "Stations"
    }
    expected = [
        (input_name, station_id, distance, input_names.count(input_name))
        for input_name in set(input_names) - {"", *stations.values()}
        for station_id, name in stations.items()
        if (distance := edit_distance(input_name, name)) <= 2
    ]
    assert collect_sorted_rows(fleet.match_station_names(spark, any_source)) == sorted(
        expected
    )


def test_fuel_economy_mae_is_below_half_of_baseline(spark, out):
    predictions = collect_sorted_rows(
        models.fuel_economy_model(spark, get_sample_folder("sf0.1"), out),
        "actual_mpg",
        "predicted_mpg",
    )
    (metrics,) = read_stored_rows(out, "quality")
    assert metrics["mean_absolute_error"] == pytest.approx(
        np.mean([abs(a - b) for a, b in predictions])
    )
    assert metrics["mean_absolute_error"] < metrics["baseline_error"] / 2


def test_late_payment_auc_is_better_than_chance(spark, out):
    auc = roc_area(
        collect_sorted_rows(
            models.late_payment_model(spark, get_sample_folder("sf0.1"), out),
            "is_late",
            "late_probability",
        )
    )
    assert auc >= 0.68
    assert read_stored_rows(out, "quality")[0]["roc_area"] == pytest.approx(
        auc, abs=0.001
    )


def test_scores_have_no_target_leakage(spark, tmp_path):
    def compute_scores(name: str, tank_miles: int, paid_at: str | None):
        rng = random.Random(0)
        fill_ups = [{"tank_miles": rng.randrange(20, 30)} for _ in range(20)]
        fill_ups.append(
            {
                "filled_at": "2021-06-01",
                "tank_miles": tank_miles,
                "total_miles": tank_miles,
            }
        )
        invoices = [
            {"due_date": "2020-02-01", "paid_at": rng.choice([None, "2020-01-05"])}
            for _ in range(20)
        ]
        invoices.append({"due_date": "2021-06-01", "paid_at": paid_at})
        invoices = [
            {**row, "invoice_date": "2020-01-01", "customer_id": rng.randrange(3)}
            for row in invoices
        ]
        source = write_database(
            tmp_path / name, cars=[{}], fill_ups=fill_ups, invoices=invoices
        )
        return [
            model(spark, source).first()[-1]
            for model in (models.fuel_economy_model, models.late_payment_model)
        ]

    assert compute_scores("a", 10, None) == pytest.approx(
        compute_scores("b", 90, "2021-05-01")
    )


def test_customer_match_detects_duplicates_in_held_out_groups(spark, out):
    pairs_df = models.customer_match_model(spark, get_sample_folder("sf0.1"), out)
    assert (
        roc_area(
            collect_sorted_rows(
                pairs_df.where("held_out"), "linked_by_key", "match_probability"
            )
        )
        > 0.95
    )
    (recall,) = read_stored_rows(out, "recall")
    assert recall["proven_pairs"] > 100 and recall["recall"] >= 0.9, recall
    group_sizes = Counter(row["match_group"] for row in read_stored_rows(out, "groups"))
    assert len(group_sizes) > 0.8 * group_sizes.total()
    weights = json.loads(Path(out, "model", "weights.json").read_text())["weights"]
    assert not [
        name for name in weights if "phone" in name or "accounting_email" in name
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cost_segments_have_low_within_cluster_variance(spark, out, scale):
    cars = np.array(
        collect_sorted_rows(
            models.car_cost_segments(spark, get_sample_folder(scale), out)
        )
    )
    shares = cars[:, 1:7]
    segments = cars[:, 7].astype(int)
    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((shares[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert shares.sum(axis=1) == pytest.approx(1)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((shares - centroids[segments]) ** 2).sum() <= 0.3 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    assert {
        row["segment"]: row["cars"] for row in read_stored_rows(out, "segments")
    } == dict(enumerate(np.bincount(segments)))


def test_models_return_valid_scores_on_all_sources(spark, any_source):
    assert all(
        math.isfinite(mpg)
        for (mpg,) in collect_sorted_rows(
            models.fuel_economy_model(spark, any_source), "predicted_mpg"
        )
    )
    assert all(
        0 <= prob <= 1
        for (prob,) in collect_sorted_rows(
            models.late_payment_model(spark, any_source), "late_probability"
        )
    )
    assert all(
        0 <= prob <= 1
        for (prob,) in collect_sorted_rows(
            models.customer_match_model(spark, any_source), "match_probability"
        )
    )
    assert all(
        0 <= segment < 4
        for (segment,) in collect_sorted_rows(
            models.car_cost_segments(spark, any_source), "segment"
        )
    )


def test_models_handle_single_row_without_training_data(spark, tmp_path):
    invoices = [{"invoice_date": "2021-01-01", "due_date": "2021-02-01"}]
    source = write_database(
        tmp_path, cars=[{}], fill_ups=[{"filled_at": "2021-01-01"}], invoices=invoices
    )
    assert collect_sorted_rows(models.fuel_economy_model(spark, source)) == [
        (1, 1, 1.0, None)
    ]
    assert collect_sorted_rows(models.late_payment_model(spark, source)) == [
        (1, 1, True, 0.5)
    ]
    assert collect_sorted_rows(
        models.car_cost_segments(spark, source), "fuel_share", "segment"
    ) == [(1.0, 0)]


def collect_candidate_pairs(spark, customers: list[dict]) -> set[tuple]:
    customers_df = create_table_df(spark, "customer_master", customers)
    return set(
        collect_sorted_rows(
            candidate_pairs(customers_df, build_survivor_mapping(customers_df)),
            "first_customer_id",
            "second_customer_id",
        )
    )


def test_customers_and_blocks_are_not_broadcast(spark, broadcast_rows):
    # The customers and their email addresses are synthetic test data.
    customers = [
        {name: f"{name} {n}" for name in COMPARISON_COLUMNS} for n in range(100)
    ]
    customers = [
        row | {"accounting_email": f"{n}@example.com"}
        for n, row in enumerate(customers)
    ]
    customers_df = create_table_df(
        spark, "customer_master", [*customers, customers[0] | {"city": "moved"}]
    )
    pairs_df = candidate_pairs(customers_df, build_survivor_mapping(customers_df))
    assert collect_sorted_rows(
        pairs_df, "first_customer_id", "second_customer_id", "linked_by_key"
    ) == [(1, 101, True)]
    assert broadcast_rows(pairs_df) < 10


def test_large_duplicate_groups_pair_via_representative_and_small_groups_pair_fully(
    spark,
):
    same_surname_rows = [
        {"last_name": "Common", "first_name": f"name {n // 2}"}
        for n in range(2 * MAX_BLOCK_SIZE)
    ]
    all_pairs = combinations(range(1, len(same_surname_rows) + 101), 2)
    pairs = collect_candidate_pairs(
        spark, same_surname_rows + [{"last_name": "Common"}] * 100
    )
    assert pairs == {
        (first, second)
        for first, second in all_pairs
        if first <= len(same_surname_rows) + 1
    }


def test_oversized_surname_block_separates_records_differing_in_several_columns(spark):
    differing_columns = ("first_name", "city", "contract_email")
    same_surname_rows = [
        {"last_name": "Common"}
        | {name: f"{name} {n // 2}" for name in differing_columns}
        for n in range(200)
    ]
    pairs = collect_candidate_pairs(
        spark, same_surname_rows + [{"last_name": "Common"}] * 100
    )
    assert pairs == {(first, first + 1) for first in range(1, 200, 2)} | {
        (201, other) for other in range(202, 301)
    }


def test_record_differing_in_two_columns_pairs_with_its_cluster_at_any_size(spark):
    # The near-duplicate clusters and their email addresses are synthetic test data.
    customers, variant_ids = [], []
    for size in (MAX_BLOCK_SIZE - 1, MAX_BLOCK_SIZE, 10 * MAX_BLOCK_SIZE):
        record = {name: f"{name} of {size}" for name in COMPARISON_COLUMNS}
        customers += [
            record | {"contract_email": f"{n}@example.com"} for n in range(size)
        ]
        customers.append(record | {"address1": f"{record['address1']}."})
        variant_ids.append(len(customers))
    pair_counts = Counter(
        customer_id
        for pair in collect_candidate_pairs(spark, customers)
        for customer_id in pair
    )
    assert [
        min(pair_counts[variant_id], MAX_BLOCK_SIZE) for variant_id in variant_ids
    ] == [MAX_BLOCK_SIZE - 1, MAX_BLOCK_SIZE, MAX_BLOCK_SIZE]


def test_sparse_records_yield_linear_pair_count_with_high_recall(spark):
    # The companies and their typos are synthetic test data.
    rng = random.Random(0)

    def generate_name() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrst", k=10))

    def add_typo(text: str) -> str:
        index = rng.randrange(len(text))
        return text[:index] + rng.choice(["", "z"]) + text[index + 1 :]

    companies = [{"city": "One", "company_name": generate_name()} for _ in range(1500)]
    assert len(collect_candidate_pairs(spark, companies)) <= 2 * MAX_BLOCK_SIZE * len(
        companies
    )

    companies = [company | {"address1": generate_name()} for company in companies]
    near_duplicates = [
        row | {column: add_typo(row[column]) for column in ("company_name", "address1")}
        for row in companies[:200]
    ]
    pairs = collect_candidate_pairs(spark, companies + near_duplicates)
    assert len(pairs) <= 4 * MAX_BLOCK_SIZE * len(companies + near_duplicates)
    assert sum(
        (customer_id, 1500 + customer_id) in pairs for customer_id in range(1, 201)
    ) >= 0.98 * len(near_duplicates)


def test_large_duplicate_group_pairs_with_all_variants_in_one_match_group(
    spark, tmp_path, out
):
    # The customer, its email address and the typos are synthetic test data.
    record = {name: f"some {name}" for name in COMPARISON_COLUMNS} | {
        "accounting_email": "books@example.com"
    }
    variants = [
        record | {name: value}
        for name in COMPARISON_COLUMNS
        for value in (f"{record[name]}x", None)
    ]
    variants.append(record | {"first_name": "other", "city": None})
    duplicate_count = MAX_BLOCK_SIZE + 8
    source = write_database(
        tmp_path / "source", customer_master=[record] * duplicate_count + variants
    )
    pairs = collect_sorted_rows(
        models.customer_match_model(spark, source, out),
        "first_customer_id",
        "second_customer_id",
    )
    all_pairs = combinations(range(1, duplicate_count + len(variants) + 1), 2)
    assert pairs == [
        (first, second)
        for first, second in all_pairs
        if first == 1 or second > duplicate_count
    ]
    assert {row["match_group"] for row in read_stored_rows(out, "groups")} == {1}

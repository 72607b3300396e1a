"""Tests for document statistics, beta prior fitting and host-level filtering."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest

from keelbook.llm import jobs
from keelbook.llm.host_rules import (
    MAX_PRIOR_STRENGTH,
    BetaPrior,
    fit_prior,
    evaluate_host_rules,
    compute_text_statistics,
)
from keelbook.llm.plain_sql import HOST_RULES_SQL
from tests.llm.support import (
    assert_matches_corpus_sql,
    get_executed_plan,
    generate_text,
    words_of,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_sample_folder,
    create_df_from_tuples,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Counts per text: words, word characters, symbols, lines, duplicate lines, and words in repeated 5-grams.
EXPECTED_STATISTICS = {
    None: (0, 0, 0, 0, 0, 0),
    " \n\n\t": (0, 0, 0, 0, 0, 0),
    "é😀 <b>\xa0#": (2, 7, 3, 1, 0, 0),
    "a\n\n \n \na\na \na\r\na": (5, 5, 0, 5, 2, 0),
    "a a a a a a": (6, 6, 0, 1, 0, 6),
    "a b c d e x a b c d e y a b c d": (16, 16, 0, 1, 0, 10),
    "a b c d e A b c d e": (10, 10, 0, 1, 0, 0),
}


def test_text_statistics_match_expected_values_without_python_udfs(spark):
    docs_df = create_df_from_tuples(
        spark,
        [(doc_id, text, "h") for doc_id, text in enumerate(EXPECTED_STATISTICS)],
        DOCUMENTS_SCHEMA,
    )
    stats_df = compute_text_statistics(docs_df.repartition(2))
    assert [row[2:] for row in collect_sorted_rows(stats_df)] == list(
        EXPECTED_STATISTICS.values()
    )
    assert "Python" not in get_executed_plan(stats_df)


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    host_counts = {f"fair{i}": (45 + i % 5, 5) for i in range(30)}
    host_counts |= {"spam": (10, 90), "tiny": (1, 2), None: (1, 30)}
    rows = [
        (text, host)
        for host, (num_passed, num_failed) in host_counts.items()
        for text in [generate_text(0, 30)] * num_passed + ["short"] * num_failed
    ]
    result_df = evaluate_host_rules(
        create_df_from_tuples(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
        )
    )
    decisions_df = (
        result_df.where("NOT coalesce(host LIKE 'fair%', false)")
        .select("host", "base_failed", "kept")
        .distinct()
    )
    assert collect_sorted_rows(decisions_df) == [
        (None, False, True),
        (None, True, False),
        ("spam", False, False),
        ("spam", True, False),
        ("tiny", False, True),
        ("tiny", True, False),
    ]
    assert result_df.where("host LIKE 'fair%' AND kept = base_failed").isEmpty()


def test_fit_prior_recovers_parameters_despite_large_outlier_host(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 3000)
    hosts = [
        *zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts))).tolist(),
        ),
        (10**9, 6 * 10**8),
    ]
    prior = fit_prior(
        create_df_from_tuples(spark, hosts, "n_docs bigint, n_failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.15)


@pytest.mark.parametrize(
    "hosts, mean",
    [([], 0), ([(4, 1)], 0.25), ([(5, 0), (9, 0)], 0), ([(1, 0), (1, 1)], 0.5)],
)
def test_fit_prior_uses_max_strength_without_between_host_variance(spark, hosts, mean):
    counts_df = create_df_from_tuples(spark, hosts, "n_docs bigint, n_failed bigint")
    assert fit_prior(counts_df) == BetaPrior(mean, MAX_PRIOR_STRENGTH)


def reference_rule_failures(text: str | None) -> tuple[bool, bool]:
    """Return whether the text fails a hard rule and whether it fails any rule."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_chars = len("".join(words))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    fails_hard_rule = len(words) < 10 or len(repeated_positions) > len(words) / 5
    too_many_symbols = (
        sum(character in "#*$%&|<>" for character in text or "") > len(words) / 10
    )
    too_many_duplicate_lines = 10 * (len(lines) - len(set(lines))) > 3 * len(lines)
    return (
        fails_hard_rule,
        fails_hard_rule
        or too_many_symbols
        or too_many_duplicate_lines
        or not 3 * len(words) <= num_chars <= 10 * len(words),
    )


def test_filter_decisions_and_failure_rates_match_reference_implementation(spark):
    rng, rows = random.Random(0), []
    failing_texts = [
        None,
        "too short",
        f"{generate_text(1, 8)} " * 3,
        f"{generate_text(2, 20)} # # #",
        "a b c d e f g h i j k",
    ]
    failing_texts.append(generate_text(3, 40) + "\nx" * 3)
    for host in range(25):
        failure_rate = rng.betavariate(1, 2)
        texts = (
            (
                rng.choice(failing_texts)
                if rng.random() < failure_rate
                else generate_text(n, 30)
            )
            for n in range(rng.randint(1, 40))
        )
        rows += [(1000 * host + i, text, f"host{host}") for i, text in enumerate(texts)]

    doc_counts = Counter(row[2] for row in rows)
    failure_counts = Counter(
        host for _, text, host in rows if reference_rule_failures(text)[1]
    )
    rates = [failure_counts[host] / doc_counts[host] for host in doc_counts]
    sampling_noise = statistics.mean(1 / n for n in doc_counts.values())
    mean = statistics.mean(rates)
    strength = max(
        (1 - sampling_noise)
        / (statistics.variance(rates) / (mean * (1 - mean)) - sampling_noise)
        - 1,
        2,
    )
    smoothed_rates = {
        host: (failure_counts[host] + mean * strength) / (doc_counts[host] + strength)
        for host in doc_counts
    }
    expected = [
        (
            doc_id,
            smoothed_rates[host],
            smoothed_rates[host] <= 0.5 and not reference_rule_failures(text)[0],
        )
        for doc_id, text, host in rows
    ]
    result_df = evaluate_host_rules(
        create_df_from_tuples(spark, rows, DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "host_failure_rate", "kept"), expected
    )
    assert min(smoothed_rates.values()) < 0.5 < max(smoothed_rates.values())


def test_job_matches_reference_sql(spark):
    source = get_sample_folder("sf0.01")
    assert_matches_corpus_sql(
        jobs.apply_host_rules(spark, source), HOST_RULES_SQL, source
    )

"""Tests for URL rules on example cases and for the token index against brute-force matching. All URLs are synthetic."""

import random
import re

import pytest

from keelbook import cli
from keelbook.errors import DeclarationError
from keelbook.llm import jobs
from keelbook.llm.url_rules import (
    index_rules,
    classify_urls,
    pattern_rule,
    build_rule_table,
    site_rule,
)
from tests.llm.support import write_corpus
from tests.support import collect_sorted_rows, read_stored_rows, create_df_from_tuples

# Expected (host, path, site rule, verdict) for each URL.
URL_CASES = {
    None: ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "https://a.com": ("a.com", "", None, "allow"),
    "https://a.com?x=/": ("a.com", "", None, "allow"),
    "https://com/": ("com", "/", "com/", "allow"),
    "https://a.telecom/": ("a.telecom", "/", None, "allow"),
    "HTTP://M.Example.COM/en/1?q=a#b": (
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "https://a.www.example.com/en/casino": (
        "a.www.example.com",
        "/en/casino",
        "www.example.com/en/",
        "allow",
    ),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "://É\n.net/fr/x\n": ("É\n.net", "/fr/x\n", "net/fr/", "block"),
    "https://a.org/to/http://b.net/es/": (
        "a.org",
        "/to/http://b.net/es/",
        None,
        "allow",
    ),
    "https://big-CASINO.example.org/": ("big-casino.example.org", "/", None, "block"),
    "https://casinos.example.org/": ("casinos.example.org", "/", None, "allow"),
}


def test_parses_and_classifies_example_urls(spark, tmp_path):
    classified_df = jobs.filter_urls(
        spark, write_corpus(tmp_path, pages=list(enumerate(URL_CASES)))
    )
    assert (
        dict(zip(URL_CASES, (row[1:5] for row in collect_sorted_rows(classified_df))))
        == URL_CASES
    )


def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_fragment(extra_parts: list[str], num_parts: int) -> str:
        return "".join(
            rng.choices(["ad", "ads", "x", "1", "AD", *extra_parts], k=num_parts)
        )

    patterns = {
        f"{generate_fragment([*'*./'], 2)}{rng.choice(['.ad.', '/x-', '-1/'])}{generate_fragment([*'*-'], 1)}"
        for _ in range(150)
    }
    rules = [
        pattern_rule(rng.choice(["allow", "block"]), pattern)
        for pattern in sorted(patterns | {"ads", "x*/1"})
    ]
    addresses = [f"h/{generate_fragment([*'./-' * 2], 16)}" for _ in range(1500)]

    def find_best_match(address: str) -> tuple:
        matches = [
            (len(rule.name), rule.verdict, rule.name)
            for rule in rules
            if re.search(rule.regex, address)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    pages_df = create_df_from_tuples(
        spark,
        [(n, f"http://{address}") for n, address in enumerate(addresses)],
        "n int, url string",
    )
    expected = [(n, *find_best_match(address)) for n, address in enumerate(addresses)]
    assert (
        collect_sorted_rows(
            classify_urls(pages_df, build_rule_table(spark, rules)),
            "n",
            "verdict",
            "pattern",
        )
        == expected
    )
    assert len({pattern for _, _, pattern in expected}) > 8


def test_indexes_each_rule_by_its_least_frequent_token(spark):
    tokens_df = create_df_from_tuples(
        spark, [("com",)] * 5 + [("example",)] * 3 + [("shop",)], "token string"
    )
    rules = [
        site_rule("block", site)
        for site in ("example.com/", "example.com/shop/it", "a.com")
    ]
    assert collect_sorted_rows(
        index_rules(tokens_df, build_rule_table(spark, rules)), "token"
    ) == [("a",), ("example",), ("shop",)]


def test_uses_default_verdict_without_rules(spark):
    pages_df = create_df_from_tuples(spark, [("http://a.com/",)] * 2, "url string")
    assert collect_sorted_rows(
        classify_urls(pages_df, build_rule_table(spark, []), default="block"), "verdict"
    ) == [("block",), ("block",)]


def test_rejects_rule_without_complete_token():
    with pytest.raises(DeclarationError, match="indexed"):
        pattern_rule("block", "*ads*")


def test_cli_applies_blocked_sites_option(spark, tmp_path):
    source = write_corpus(tmp_path, pages=[(1, "https://shop.example.org/cart/7")])
    arguments = [
        "filter-urls",
        "--source",
        source,
        "--blocked-sites",
        "example.org/cart/",
    ]
    assert cli.main([*arguments, "--result", f"{source}/verdicts.parquet"], [jobs]) == 0
    assert [row["verdict"] for row in read_stored_rows(source, "verdicts")] == ["block"]

"""URL filtering with allow and block rules, each indexed by its rarest literal token.

Each URL is split into alphanumeric tokens, which are joined to the rule index so that only candidate rules
have their regular expressions evaluated. Token frequencies are computed from the input URLs.

Rules match against a URL's *address*: everything after the first `://`, with the host's ASCII letters lowercased.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
)

from keelbook.errors import DeclarationError
from keelbook.llm.frames import text_column
from keelbook.operators.relational import lookup
from keelbook.sources.constants import create_constant_df
from keelbook.sources.scratch import materialize

Verdict = Literal["allow", "block"]

TOKEN_PATTERN = "[a-z0-9]+"
RESULT_COLUMNS = ("host", "path", "rule", "pattern", "verdict")
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """A regex rule for addresses. Every matching address contains all of the rule's `tokens`."""

    name: str
    verdict: Verdict
    regex: str
    tokens: tuple[str, ...]
    is_site: bool

    def __post_init__(self) -> None:
        if not self.tokens:
            raise DeclarationError(
                f"the rule {self.name!r} needs a whole run of letters or digits to be indexed by"
            )


def site_rule(verdict: Verdict, site: str) -> UrlRule:
    """A rule like `example.com/en/`: for that host and all its subdomains, if the path starts like this one."""
    host, slash, path = site.partition("/")
    host = host.translate(_ASCII_LOWER)
    path = slash + path
    if re.search("[?#]", site):
        raise DeclarationError(
            f"the site rule {site!r} can only name a host and a path"
        )
    regex = rf"\A([^/?#]*\.)?{re.escape(host)}(?![^/?#]){re.escape(path)}"
    return UrlRule(
        host + path,
        verdict,
        regex,
        _extract_complete_tokens(f"{host}/{path}*"),
        is_site=True,
    )


def pattern_rule(verdict: Verdict, pattern: str) -> UrlRule:
    """Create a rule like `ads*.example.` or `casino` that matches anywhere in an address, ignoring ASCII case.

    `*` matches any sequence of characters. Without it, a match cannot start or end inside a token.
    """
    normalized = pattern.translate(_ASCII_LOWER)
    start = "(?<![a-z0-9])" if re.match(TOKEN_PATTERN, normalized) else ""
    end = "(?![a-z0-9])" if re.match(TOKEN_PATTERN, normalized[-1:]) else ""
    body = ".*".join(map(re.escape, normalized.strip("*").split("*")))
    return UrlRule(
        pattern,
        verdict,
        f"(?is){start}{body}{end}",
        _extract_complete_tokens(pattern),
        is_site=False,
    )


def build_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for `classify_urls`. Large rule sets can be stored in this form and joined directly."""
    ddl = "name string, verdict string, regex string, tokens array<string>, is_site boolean"
    return create_constant_df(spark, map(vars, rules), ddl)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: Verdict = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its longest matching site `rule` and `pattern`, and the `verdict`.

    The site rule takes precedence, then the pattern, then `default`. Among rules of equal length, block rules
    win, then the name that sorts last. A URL that is null or lacks `://` has an empty host and path, and
    matches no rule. Duplicate rows and other columns are preserved.
    """
    pages = pages.drop(*RESULT_COLUMNS)
    after_scheme = coalesce(
        regexp_extract(text_column("url"), "(?s)://(.*)", 1), lit("")
    )
    host = translate(
        regexp_extract(after_scheme, "[^/?#]*", 0), ascii_uppercase, ascii_lowercase
    )
    address = concat(host, regexp_extract(after_scheme, "(?s)[/?#].*", 0))
    keyed_pages = pages.select(struct("*").alias("row"), address.alias("address"))
    return lookup(
        keyed_pages,
        _match_best_rules(keyed_pages.select("address").distinct(), rules),
        ["address"],
    ).select(
        "row.*",
        regexp_extract("address", "[^/?#]*", 0).alias("host"),
        regexp_extract("address", "[^/?#]*([^?#]*)", 1).alias("path"),
        col("site.name").alias("rule"),
        col("pattern.name").alias("pattern"),
        coalesce("site.verdict", "pattern.verdict", lit(default)).alias("verdict"),
    )


def index_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each rule by its least frequent `token`, based on row counts in `tokens`."""
    rule_tokens = rules.withColumn("token", explode("tokens"))
    token_counts = (
        tokens.join(rule_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest = F.min(struct(coalesce("count", lit(0)), "token"))["token"].alias("token")
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("name", "verdict", "regex", "is_site")
        .agg(rarest)
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `site` and `pattern` rules for each `address` that matches any rule."""
    token_array = regexp_extract_all(
        translate("address", ascii_uppercase, ascii_lowercase), lit(TOKEN_PATTERN), 0
    )
    tokens = addresses.withColumn("token", explode(array_distinct(token_array)))
    candidates = lookup(
        tokens, materialize(index_rules(tokens, rules)), ["token"], "inner"
    )
    best_rule_sql = (
        "max(struct(length(name), verdict, name)) FILTER (WHERE {}) AS {}".format
    )
    matches = candidates.where("address RLIKE regex").groupBy("address")
    return matches.agg(
        expr(best_rule_sql("is_site", "site")),
        expr(best_rule_sql("NOT is_site", "pattern")),
    )


def _extract_complete_tokens(pattern: str) -> tuple[str, ...]:
    """Return the pattern's tokens that are not adjacent to a wildcard."""
    return tuple(
        token
        for token in re.findall("[a-z0-9*]+", pattern.translate(_ASCII_LOWER))
        if "*" not in token
    )

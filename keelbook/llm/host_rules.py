"""Quality rules for documents, and verdicts on the hosts that they come from. Only built-in functions are used.

A host's raw failure rate says little if it has few documents. Each rate is therefore shrunk towards that of
all hosts, by a beta prior whose mean and strength are estimated from the hosts themselves.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    when,
)

from keelbook.functions.sql import pushdown_barrier_sql, literal
from keelbook.llm.frames import text_column
from keelbook.llm.words import WORD_PATTERN
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# When a document fails, as SQL over its statistics. A hard rule rejects it; a soft one only counts against its host.
HARD_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
SOFT_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

# The weight of the prior, in documents. The upper bound holds where hosts differ no more than by chance.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution of failure rates, with `alpha = mean * strength` and `alpha + beta = strength`."""

    mean: float
    strength: float


def evaluate_host_rules(
    docs: DataFrame,
    host: str = "source",
    max_failure_rate: float = 0.5,
    hard_rules: Mapping[str, str] = HARD_RULES,
    soft_rules: Mapping[str, str] = SOFT_RULES,
) -> DataFrame:
    """Apply the rules to every document, and reject the hosts whose shrunk failure rate is too high.

    Returns per row the `text_statistics`, the comma-separated `failed_rules`, `base_failed` if a hard rule is
    among them, the `host_failure_rate`, and `kept` if neither a hard rule nor the host rejects it. Repeated
    rows each count. A row without a host has a null rate and is judged by the hard rules alone.
    """
    names = [
        when(expr(rule), lit(name))
        for name, rule in {**hard_rules, **soft_rules}.items()
    ]
    checked = materialize(
        compute_text_statistics(docs, host).select(
            "*",
            concat_ws(",", *names).alias("failed_rules"),
            expr(" OR ".join(["false", *hard_rules.values()])).alias("base_failed"),
        )
    )
    judged = lookup(
        checked,
        estimate_host_failure_rates(checked).select("host", "host_failure_rate"),
        ["host"],
    )
    host_is_rejected = coalesce(col("host_failure_rate") > max_failure_rate, lit(False))
    return judged.withColumn("kept", ~(col("base_failed") | host_is_rejected))


def compute_text_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row, `doc_id`, the column `host` under that name, and what the rules look at. All are 0 for a null text.

    `word_chars` counts the code points in words, `n_lines` the lines with a word, `n_dup_lines` those of
    them that equal an earlier one, and `n_repeat_words` the words in windows that the text has twice or more.
    """
    word = literal(WORD_PATTERN)
    texts = docs.select(
        "doc_id",
        text_column(host).alias("host"),
        coalesce(text_column(), lit("")).alias("text"),
    )
    parts = pushdown_barrier_sql(
        f"regexp_extract_all(text, {word}, 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {word}) AS lines",
    )
    return texts.selectExpr("*", parts).selectExpr(
        "doc_id",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"bigint(regexp_count(text, {literal(SYMBOL_PATTERN)})) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_repeat_words_sql()}) AS n_repeat_words",
    )


def estimate_host_failure_rates(checked: DataFrame) -> DataFrame:
    """Per `host`, its `n_docs`, the `n_failed` among them and the posterior mean, `host_failure_rate`."""
    hosts = checked.where("host IS NOT NULL").groupBy("host")
    counts = hosts.agg(
        count("*").alias("n_docs"),
        count_if(col("failed_rules") != "").alias("n_failed"),
    )
    counts = materialize(counts)
    prior = fit_prior(counts)
    rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_docs") + prior.strength
    )
    return counts.withColumn("host_failure_rate", rate)


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Estimate the prior by the method of moments. Hosts weigh the same, so that a giant cannot set it.

    The rates of beta-binomial hosts vary by `mean * (1 - mean) * (chance + (1 - chance) / (strength + 1))`,
    where `chance` is the average of `1 / n_docs`.
    """
    moments = counts.selectExpr(
        "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    )
    mean, variance, chance = moments.first()
    excess = variance / (mean * (1 - mean)) - chance if variance and chance < 1 else 0.0
    strength = (1 - chance) / excess - 1 if excess > 0 else MAX_PRIOR_STRENGTH
    return BetaPrior(
        mean or 0.0, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
    )


def _repeat_words_sql() -> str:
    """Sort the windows of `words`, so that equal ones are neighbours, and count the words that those cover.

    Most texts repeat no window. Their hashes show that without a sort.
    """
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    window = ", ".join(f"words[start + {step}]" for step in range(REPEAT_WINDOW))
    in_order = f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {window}) AS run, start AS start)))"
    repeated = "filter(runs, (own, i) -> own.run IN (get(runs, i - 1).run, get(runs, i + 1).run))"
    places = f"flatten(transform({repeated}, own -> sequence(own.start, own.start + {REPEAT_WINDOW - 1})))"
    return f"""CASE
        WHEN size(words) <= {REPEAT_WINDOW} THEN 0
        WHEN size(array_distinct(transform({starts}, start -> xxhash64({window})))) > size(words) - {REPEAT_WINDOW}
            THEN 0
        ELSE transform(array({in_order}), runs -> size(array_distinct({places})))[0]
    END"""

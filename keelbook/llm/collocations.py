"""Collocation extraction: find frequent phrases whose two parts are strongly associated at every split point."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from keelbook.llm.phrase_counts import PhraseCounts
from keelbook.operators.relational import lookup

MAX_WORDS = 4
MIN_COUNT = 30
MAX_NESTED_PERCENT = 80
DEFAULT_TOP_K = 2000

# Scores are Dice coefficients scaled to integer millionths.
SCORE_SCALE = 1_000_000

# Rank each language within this many hash buckets first, so no single task sorts all of its phrases.
RANKING_PARTITIONS = 256


def score_collocations(
    counts: PhraseCounts, max_nested_percent: int = MAX_NESTED_PERCENT
) -> DataFrame:
    """Score the multi-word phrases in `counts`. Returns `lang`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the total word count.
    `score` is the minimum of 2a / (l + r) over all split points, in integer millionths; ties go to the first split.
    A phrase is excluded if any single counted superphrase has at least `max_nested_percent` of its count.
    """
    phrases = counts.phrases.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    phrases = phrases.where("contains(phrase, ' ')")
    joined = phrases.join(_max_superphrase_counts(phrases), ["lang", "phrase"], "left")
    candidates = joined.where(
        f"longer IS NULL OR 100 * {_widen_count_sql('longer')} < {max_nested_percent} * {_widen_count_sql('a')}"
    )

    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
    for count_col, part_sql in (
        ("l", "slice(words, 1, cut)"),
        ("r", "slice(words, cut + 1, size(words))"),
    ):
        part_counts = counts.phrases.selectExpr(
            "lang", "phrase AS part", f"count AS {count_col}"
        )
        splits = lookup(
            splits.withColumn("part", expr(f"array_join({part_sql}, ' ')")),
            part_counts,
            ["lang", "part"],
            "inner",
        )
    score_sql = (
        f"{2 * SCORE_SCALE} * {_widen_count_sql('a')} DIV ({_widen_count_sql('l')} + r)"
    )
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest")
    )
    scored = lookup(min_scores, counts.totals, ["lang"], "inner")
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def select_top_collocations(scored: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `top_k` phrases per language with their `rank`, ordered by score, then count, then byte order."""
    order_cols = (desc("score"), desc("a"), "phrase")
    ranked = scored
    for partition_cols in (
        ["lang", pmod(xxhash64("phrase"), lit(RANKING_PARTITIONS))],
        ["lang"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        ranked = ranked.withColumn("rank", rank).where(col("rank") <= top_k)
    return ranked.select(
        "lang", col("rank").cast("long"), *scored.drop("lang", "rank").columns
    )


def _max_superphrase_counts(phrases: DataFrame) -> DataFrame:
    """For each nested phrase, return the maximum count of its superphrases as `longer`."""
    subphrases = (
        phrases.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .selectExpr(
            "lang", "array_join(slice(words, start, length), ' ') AS phrase", "a"
        )
    )
    return subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def _widen_count_sql(count_col: str) -> str:
    """Return SQL that casts a count to decimal to avoid overflow in multiplication."""
    return f"CAST({count_col} AS decimal(19,0))"

"""Corpus job entry points. Each applies one operator to an entire table in `source` and returns the full result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
)

from keelbook.llm import (
    collocations,
    decontamination,
    quality,
    simhash,
    spelling,
    substrings,
    tokenization,
    toxicity,
)
from keelbook.llm.corpus import (
    CLASSIFIER_FOLD,
    LANGUAGE_MODEL_FOLD,
    default_piece_model,
    held_out,
    read_corpus_table,
    read_texts,
    read_training_labels,
)
from keelbook.llm.host_rules import evaluate_host_rules
from keelbook.llm.known_licenses import built_in_licenses, read_licenses
from keelbook.llm.language_model import count_words, fit_ngrams, score_ngrams
from keelbook.llm.licenses import scan_licenses
from keelbook.llm.phrase_counts import count_phrases
from keelbook.llm.pieces import load_vocabulary
from keelbook.llm.unigrams import score_unigrams
from keelbook.llm.url_rules import (
    classify_urls,
    pattern_rule,
    build_rule_table,
    site_rule,
)
from keelbook.llm.vector_search import build_index, quantize, search_index
from keelbook.llm.words import WORD_PATTERN

MIN_TOXICITY = 0.5

# Default crawl policy: site rules by host and path, plus patterns for gambling, adult, spam and tracking URLs.
ALLOWED_SITES = ("com/", "www.example.com/en/")
BLOCKED_SITES = ("example.com/en/", "net/es/", "net/fr/")
BLOCKED_PATTERNS = (
    "casino",
    "poker",
    "free-bets",
    "adult-*.",
    "porn",
    "xxx",
    "cheap-pills",
    "viagra",
    "spam-farm",
    "link-farm",
    "ads-track",
    "/adserver/",
)


def dedup_substrings(spark: SparkSession, source: str, window: int = 20) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return a digest of each document's remaining words."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_texts(spark, source), window
    )
    remaining_words = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def classify_toxicity(
    spark: SparkSession, source: str, threshold: float = MIN_TOXICITY
) -> DataFrame:
    """Train a toxicity classifier on the labelled training split and score all documents."""
    docs_df = read_texts(spark, source)
    model = toxicity.fit_toxicity(docs_df, read_training_labels(spark, source, "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(docs_df, model),
        threshold,
        "n_windows",
        "n_toxic_windows",
    )


def group_near_duplicates(
    spark: SparkSession, source: str, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_texts(spark, source), shingle, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_benchmark_leaks(
    spark: SparkSession,
    source: str,
    min_tile: int = decontamination.MIN_TILE_LENGTH,
    min_coverage: float = decontamination.MIN_COVERAGE,
) -> DataFrame:
    """Flag documents that contain a full, partial or reordered copy of a benchmark item."""
    benchmark_df = read_corpus_table(spark, source, "benchmark")
    return decontamination.find_contamination(
        read_texts(spark, source), benchmark_df, min_tile, min_coverage
    )


def apply_host_rules(
    spark: SparkSession, source: str, max_failure_rate: float = 0.5
) -> DataFrame:
    """Apply the quality rules and reject all documents from sources whose failure rate is too high."""
    return evaluate_host_rules(
        read_corpus_table(spark, source, "documents"), "source", max_failure_rate
    )


def encode_pieces(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids and check that the ids decode back to the original text."""
    vocabulary = load_vocabulary(model_file or default_piece_model())
    return tokenization.encode(read_texts(spark, source), vocabulary).drop("text")


def filter_urls(
    spark: SparkSession,
    source: str,
    allowed_sites: Sequence[str] = ALLOWED_SITES,
    blocked_sites: Sequence[str] = BLOCKED_SITES,
    blocked_patterns: Sequence[str] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Allow or block each page by the longest site rule matching its URL, falling back to pattern rules."""
    rules = [site_rule("allow", site) for site in allowed_sites] + [
        site_rule("block", site) for site in blocked_sites
    ]
    rules += [pattern_rule("block", pattern) for pattern in blocked_patterns]
    classified_df = classify_urls(
        read_corpus_table(spark, source, "pages").select("page_id", "url"),
        build_rule_table(spark, rules),
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def find_licenses(
    spark: SparkSession, source: str, license_folder: str | None = None
) -> DataFrame:
    """Detect each document's licences, using the built-in set and an optional folder of `<license>.txt` files."""
    licenses_df = built_in_licenses(spark)
    if license_folder:
        licenses_df = licenses_df.union(read_licenses(spark, license_folder))
    return scan_licenses(read_texts(spark, source), licenses_df)


def classify_quality(
    spark: SparkSession, source: str, threshold: float = quality.MIN_QUALITY
) -> DataFrame:
    """Train a quality classifier on the labelled training split and score all documents."""
    docs_df = read_texts(spark, source)
    model = quality.fit_quality(docs_df, read_training_labels(spark, source, "quality"))
    return _select_predictions(quality.score_quality(docs_df, model), threshold)


def score_language_model(
    spark: SparkSession, source: str, order: int = 2, weight: float | None = None
) -> DataFrame:
    """Fit an n-gram model on the training split and score all documents with it and with a unigram baseline.

    A higher smoothing `weight` reduces the influence of rare n-grams. By default it is fitted to the training split.
    """
    docs_df = read_texts(spark, source)
    train_df = docs_df.where(~held_out(LANGUAGE_MODEL_FOLD))
    word_counts = count_words(train_df)
    scored_df = score_unigrams(
        score_ngrams(docs_df, fit_ngrams(train_df, word_counts, order, weight)),
        word_counts,
    )
    train_tokens = lit(word_counts.tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLD),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def search_embeddings(
    spark: SparkSession,
    source: str,
    k: int = 10,
    scale: int = 1024,
    query_every: int = 100,
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each embedding whose id is a multiple of `query_every`.

    Components are quantized first (multiplied by `scale` and rounded down), so scores and ties are exact.
    """
    embeddings_df = read_corpus_table(spark, source, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), scale).alias("vector")
    )
    return search_index(
        build_index(vectors_df), vectors_df.where(col("vec_id") % query_every == 0), k
    )


def group_spelling_variants(
    spark: SparkSession,
    source: str,
    min_length: int = spelling.MIN_LENGTH,
    min_count: int = spelling.MIN_COUNT,
    min_ratio: int = spelling.MIN_RATIO,
) -> DataFrame:
    """Map each likely misspelling in the corpus to its much more frequent canonical spelling."""
    vocabulary_df = spelling.count_spellings(
        read_texts(spark, source), min_length, min_count
    )
    return spelling.group_spellings(vocabulary_df, min_ratio)


def mine_collocations(
    spark: SparkSession,
    source: str,
    max_words: int = collocations.MAX_WORDS,
    min_count: int = collocations.MIN_COUNT,
    top: int = collocations.DEFAULT_TOP_K,
) -> DataFrame:
    """Rank each language's frequent phrases by the association strength of their words."""
    phrase_counts = count_phrases(
        read_corpus_table(spark, source, "documents"), max_words, min_count
    )
    return collocations.select_top_collocations(
        collocations.score_collocations(phrase_counts), top
    )


def _select_predictions(
    scored_df: DataFrame, threshold: float, *details: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out(CLASSIFIER_FOLD), "score", predicted, *details
    )

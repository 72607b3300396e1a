"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the corpus directory, from which it reads
labels or benchmark items. All stages except the last preserve their input columns. Every stage follows
the `keelbook.llm` conventions for nulls, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from keelbook.llm.corpus import (
    default_piece_model,
    read_corpus_table,
    read_training_labels,
)
from keelbook.llm.decontamination import drop_contaminated
from keelbook.llm.pieces import load_vocabulary
from keelbook.llm.quality import drop_poor_quality, fit_quality
from keelbook.llm.simhash import drop_near_duplicates
from keelbook.llm.substrings import drop_repeated_passages
from keelbook.llm.tokenization import encode
from keelbook.sources.scratch import ScratchFolder, materialize, without_leftovers


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    return drop_poor_quality(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id per cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and recompute `n_chars`.

    Documents that have all their words removed are dropped.
    """
    deduped_df = drop_repeated_passages(docs, window=20)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding `token_ids`, `n_tokens` and the round-trip flag `decodes_back`."""
    return encode(docs, load_vocabulary(default_piece_model()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the corpus in `sf_dir`, materializing each stage's output in the shared directory.

    Intermediate outputs are cleaned up; only the final one is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchFolder(spark) as scratch:
        for _, stage in cleaning_stages:
            with without_leftovers(spark):
                docs = scratch.save(stage(spark, docs, sf_dir), long_texts=True)
        return materialize(last_stage(spark, docs, sf_dir), long_texts=True)

"""Readers and train/holdout splits for a corpus stored as a folder of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from keelbook.errors import DeclarationError
from keelbook.sources.tables import locate_table

NUM_FOLDS = 5
CLASSIFIER_FOLD = 0
LANGUAGE_MODEL_FOLD = 1

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(locate_table(spark, source, name).pattern)


def read_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read the `doc_id` and `text` of all documents."""
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")


def held_out(fold: int) -> Column:
    """Return whether a document is in `fold`, by the CRC-32 of its id modulo `NUM_FOLDS`. Null ids are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % NUM_FOLDS)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def read_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Read one column of the labels table as `label`, excluding the classifier holdout fold."""
    labels = read_corpus_table(spark, source, "labels")
    return labels.where(~held_out(CLASSIFIER_FOLD)).select(
        "doc_id", col(label_col).alias("label")
    )


def default_piece_model() -> str:
    """Return the path of the default SentencePiece model under `$TOKENIZER_DIR`."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise DeclarationError(
            f"name a SentencePiece model file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_PIECE_MODEL)

"""Test helpers for building small corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keelbook.llm.words import WORD_PATTERN
from tests.support import assert_same_rows, collect_sorted_rows, create_df_from_tuples

TABLES = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "no", "di", "bar", "el", "os")
SHORT_WORDS = ("the", "of", "and", "a", "to", "in")


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long passage."""
    rng = random.Random(seed)

    def generate_word() -> str:
        is_short = rng.random() < 0.3
        return (
            rng.choice(SHORT_WORDS)
            if is_short
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples with the given number of partitions."""
    return create_df_from_tuples(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(partitions)


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet. Rows may omit trailing columns; unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_corpus_sql(result_df: DataFrame, query: str, source: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

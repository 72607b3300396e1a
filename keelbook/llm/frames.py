"""DataFrame helpers shared by the operators: document keys and Arrow processing in bounded-size chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    xxhash64,
)

from keelbook.functions.sql import quoted
from keelbook.session import default_settings
from keelbook.sources.scratch import materialize

KEY_COLUMNS = ["id", "tie"]
MAX_ID = 2**63 - 1

# Intermediate arrays are many times larger than the input text, so a task processes this many bytes at a time.
CHUNK_BYTES = 2 << 20


def with_document_keys(docs_df: DataFrame) -> DataFrame:
    """Return the documents as the key columns `id` and `tie`, followed by the output of `pack_columns`.

    `id` and `tie` form a non-null composite key that identifies and orders the documents. If any id is duplicated
    or null, the tiebreaker `tie` is a hash of the id and text. Otherwise it is 0, which adds no shuffle cost.
    """
    row_count, distinct_id_count = docs_df.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    return docs_df.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"),
        (
            lit(0).cast("long")
            if row_count == distinct_id_count
            else xxhash64("doc_id", "text")
        ).alias("tie"),
        *pack_columns(docs_df),
    )


def pack_columns(docs_df: DataFrame) -> list[Column]:
    """Return `text` and a `row` struct that nests all other columns to avoid name collisions."""
    return [
        text_column(),
        struct(*map(quoted, docs_df.drop("text").columns)).alias("row"),
    ]


def unpack_columns(docs_df: DataFrame) -> list[Column]:
    """Return the expressions that restore the columns of `docs_df` from the output of `pack_columns`."""
    return [
        col("text" if name.lower() == "text" else f"row.{quoted(name)}").alias(name)
        for name in docs_df.columns
    ]


def text_column(name: str = "text") -> Column:
    """Cast a text column to string, since it may contain only untyped nulls."""
    return col(quoted(name)).cast("string").alias(name)


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand `struct_col` into the columns `field_names`. Downstream filters on them do not recompute the struct."""
    return df.drop(*field_names).select("*", inline(array(struct_col)))


def materialize_and_release(df: DataFrame, long_texts: bool = False) -> DataFrame:
    """Materialize `df` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    with default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, long_texts)


def struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
    return pa.record_batch(dict(fields)).to_struct_array()


def chunks(sizes: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of consecutive rows whose sizes sum to roughly `limit`. Rows are never split."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1).tolist(),
        len(sizes),
    ]
    return list(map(slice, boundaries, boundaries[1:]))


def per_text(
    func: Callable[[pa.Array], pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one chunk at a time, producing one value per text."""

    def compute_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk_slice])
                for chunk_slice in chunks(pc.binary_length(texts), limit)
            ]
        )

    return arrow_udf(compute_in_chunks, result_type)(text_column())


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: object,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`, which must have a `text` column."""

    def compute_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunks(pc.binary_length(batch["text"]), limit):
                yield func(batch[chunk_slice])

    return df.mapInArrow(compute_in_chunks, schema)


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Deduplicate to one `label` per `doc_id`, dropping labels other than 0 or 1 and labels that conflict."""
    valid_df = labels_df.select("doc_id", col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    ranges_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return ranges_df.where("label = highest").drop("highest")

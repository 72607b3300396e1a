"""Data skipping helpers for reading only the rows of a large table that match a batch's keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keelbook.functions.sql import any_sql, quoted
from keelbook.operators.relational import lookup

MAX_RANGES = 32


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key`, so that each written file and page covers a narrow key range."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def make_batch_key_filter(
    batch_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the rows whose integer `key` occurs in the batch.

    The keys are first pushed down as a few literal range predicates, so the scan of a table written with
    `cluster_by_key` skips files and pages, including those between an old outlier key and the recent keys.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    bucket_width = ((max_key or 0) - (min_key or 0)) // MAX_RANGES + 1
    ranges_df = (
        batch_df.dropna(subset=key)
        .groupBy(expr(f"{quoted(key)} DIV {bucket_width}"))
        .agg(F.min(key), F.max(key))
    )
    in_range = any_sql(
        f"{quoted(key)} >= {lower} AND {quoted(key)} <= {upper}"
        for _, lower, upper in ranges_df.collect()
    )
    return lambda df: lookup(
        df.where(in_range), batch_df.select(key).distinct(), [key], "left_semi"
    )

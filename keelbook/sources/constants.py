"""Small DataFrames of literal rows, such as one per catalog table, built without a Python worker."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from keelbook.functions.sql import constant_sql


def create_constant_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal `rows` with the given DDL schema."""
    array_expr = constant_sql(list(rows), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).selectExpr(f"inline({array_expr})")


def create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_constant_df(spark, [], schema_ddl).limit(0)

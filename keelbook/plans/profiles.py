"""Data profiling for large tables, using counts and mergeable sketches of bounded size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from keelbook.catalog import Catalog, TableSpec
from keelbook.catalog.business import FILL_UPS
from keelbook.functions.numbers import finite_sql
from keelbook.functions.sql import any_sql, literal, quoted
from keelbook.functions.text import normalize_text
from keelbook.operators.integrity import Tables
from keelbook.operators.relational import union_all
from keelbook.sources.constants import create_empty_df

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2^14 HyperLogLog buckets give a standard error of 0.8%; small counts are nearly exact.
SKETCH_BITS = 14

# SQL template to sum for a control total, by data type. Other numeric types are summed directly.
CONTROL_TOTAL_EXPRESSIONS = {
    "bigint": "CAST({} AS decimal(20,0))",
    "string": "length({})",
    "binary": "length({})",
    "boolean": "int({})",
    **dict.fromkeys(("date", "timestamp_ntz", "timestamp"), "unix_date(date({}))"),
}


def count_nulls(spark: SparkSession, tables: Tables, catalog: Catalog) -> DataFrame:
    """Return the row count and null count for each stored column of each table."""
    count_dfs = [
        create_empty_df(
            spark,
            "schema_name string, table_name string, column_name string, row_count bigint, null_count bigint",
        )
    ]
    for spec in catalog.values():
        stats_exprs = ", ".join(
            f"struct({literal(name)} AS column_name, count(*) AS row_count, "
            f"count(*) - count({quoted(name)}) AS null_count)"
            for name in spec.column_names
        )
        column_stats_df = tables[spec.name].selectExpr(f"inline(array({stats_exprs}))")
        count_dfs.append(column_stats_df.selectExpr(*spec.label_sql(), "*"))
    return union_all(count_dfs)


def compute_control_totals(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute each column's row count, non-null count and control total (see `CONTROL_TOTAL_EXPRESSIONS`)."""
    stats_exprs = []
    for name, data_type in df.dtypes:
        total_expr = finite_sql(
            f"double(try_sum({CONTROL_TOTAL_EXPRESSIONS.get(data_type, '{}').format(quoted(name))}))"
        )
        stats_exprs.append(
            f"struct({literal(name)} AS column_name, {name in spec.computed} AS is_computed, count(*) AS row_count, "
            f"count({quoted(name)}) AS value_count, {total_expr} AS value_total)"
        )
    return df.selectExpr(f"inline(array({', '.join(stats_exprs)}))").selectExpr(
        *spec.label_sql(), "*"
    )


def compute_mpg_quantiles(fill_ups: DataFrame, cars: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of fuel economy by make, model and fill-up year."""
    mpg_df = FILL_UPS.derive(fill_ups.where("gallons > 0 AND tank_miles > 0"))
    return (
        mpg_df.join(cars.select("car_id", "make", "model_name"), "car_id")
        .groupBy("make", "model_name", year("filled_at").alias("year"))
        .agg(
            count("*").alias("fill_ups"),
            percentile_approx(
                "miles_per_gallon", [0.1, 0.5, 0.9], QUANTILE_ACCURACY
            ).alias("mpg"),
        )
        .selectExpr(
            "* EXCEPT (mpg)",
            "mpg[0] AS mpg_p10",
            "mpg[1] AS mpg_p50",
            "mpg[2] AS mpg_p90",
        )
    )


def count_distinct_cars_per_station(fill_ups: DataFrame) -> DataFrame:
    """Estimate the distinct car count per station and year. The `all` row is the union of the yearly sketches."""
    yearly_df = fill_ups.groupBy(
        normalize_text("station").alias("station_text"), year("filled_at").alias("year")
    ).agg(
        count("*").alias("fill_ups"),
        hll_sketch_agg("car_id", SKETCH_BITS).alias("cars"),
    )
    return (
        yearly_df.selectExpr("*", "explode(array(string(year), 'all')) AS period")
        .groupBy("station_text", "period")
        .agg(
            F.sum("fill_ups").alias("fill_ups"),
            hll_sketch_estimate(hll_union_agg("cars")).alias("cars"),
        )
    )


def profile_candidate_keys(
    tables: Tables,
    catalog: Catalog,
    candidates: Mapping[str, Mapping[str, Sequence[str]]],
) -> DataFrame:
    """Estimate the uniqueness of the keys listed per table in `candidates`, scanning each table once."""

    def profile_sql(table: str, key_name: str, key_columns: Sequence[str]) -> str:
        has_null = any_sql(f"{quoted(column)} IS NULL" for column in key_columns)
        hash_expr = f"if({has_null}, NULL, xxhash64({', '.join(catalog[table].key_sql(key_columns))}))"
        return f"""struct({literal(key_name)} AS candidate, count(*) AS row_count, count_if({has_null}) AS null_key_rows,
            hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS})) AS distinct_keys)"""

    return union_all(
        tables[table].selectExpr(
            f"inline(array({', '.join(profile_sql(table, *key) for key in keys.items())}))"
        )
        for table, keys in candidates.items()
    )


def find_hot_keys(
    tables: Tables,
    catalog: Catalog,
    column_by_table: Mapping[str, str],
    min_share: float,
) -> DataFrame:
    """Find the values in each table's specified column that account for at least `min_share` of its rows.

    Map-side partial aggregation collapses frequent values before the shuffle, which keeps exact counts
    inexpensive.
    """

    def find_frequent_values(table: str, column: str) -> DataFrame:
        df = tables[table]
        counts_df = df.groupBy(
            expr(catalog[table].column(column).comparable_sql()).alias("value")
        ).count()
        return counts_df.where(
            col("count") / df.agg(count("*")).scalar() >= min_share
        ).selectExpr(
            f"{literal(table)} AS table_name",
            "string(value) AS key_value",
            "count AS estimated_rows",
        )

    return union_all(
        find_frequent_values(table, column) for table, column in column_by_table.items()
    )

"""Data profiling jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog import BUSINESS, Catalog
from keelbook.catalog.business import FILL_UPS
from keelbook.plans import profiles
from keelbook.sources.tables import read_database, read_table, read_tables

CANDIDATE_KEYS = {
    "time_logs": {
        "log_day": ("project_id", "work_date"),
        "log_start": ("project_id", "work_date", "start_time"),
    },
    "fill_ups": {
        "fill_up_time": ("car_id", "filled_at"),
        "fill_up_odometer": ("car_id", "total_miles"),
    },
    "loan_transactions": {"loan_time": ("customer_id", "currency", "posted_at")},
    "invoice_lines": {"line_text": ("invoice_id", "description")},
}
GROUPING_COLUMNS = {
    "time_logs": "project_id",
    "loan_transactions": "customer_id",
    "fill_ups": "station",
}


def scan_tables(
    spark: SparkSession,
    source: str,
    *,
    exclude_schemas: Sequence[str] = ("dbo", "loans"),
    catalog: Catalog = BUSINESS
) -> DataFrame:
    """Count rows and nulls per column for every table outside the excluded schemas."""
    included = catalog.stored(exclude_schemas)
    return profiles.count_nulls(spark, read_database(spark, source, included), included)


def approx_mpg_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate fuel economy quantiles per car model and year."""
    return profiles.compute_mpg_quantiles(
        *read_tables(spark, source, "fill_ups", "cars")
    )


def approx_station_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct cars per station, by year and overall."""
    return profiles.count_distinct_cars_per_station(read_table(spark, source, FILL_UPS))


def approx_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the uniqueness of candidate business keys to help choose merge keys."""
    return profiles.profile_candidate_keys(
        read_database(spark, source, BUSINESS.only(*CANDIDATE_KEYS)),
        BUSINESS,
        CANDIDATE_KEYS,
    )


def hot_keys(spark: SparkSession, source: str, *, min_share: float = 0.01) -> DataFrame:
    """Find hot keys: projects, customers and stations with a disproportionate share of the rows."""
    tables = read_database(spark, source, BUSINESS.only(*GROUPING_COLUMNS))
    return profiles.find_hot_keys(tables, BUSINESS, GROUPING_COLUMNS, min_share)

"""Backfill jobs for the streaming tables. Each replays stored tables through its stream and returns the result.

Progress is checkpointed in `<out>/progress`, so an interrupted backfill can resume. For a live feed, pass
`keelbook.streaming.feeds.read_folder_stream` to the same streaming functions and call `start` on the result.
"""

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog.business import (
    CAR_RECORDS,
    CUSTOMER_MASTER,
    FILL_UPS,
    INVOICES,
    LOAN_TRANSACTIONS,
    PROJECTS,
    TIME_LOGS,
)
from keelbook.sources.outputs import open_output
from keelbook.sources.snapshot_files import FILE_TABLE, SNAPSHOT
from keelbook.sources.snapshot_rows import public
from keelbook.sources.tables import read_table
from keelbook.streaming import fleet, hours, loans, snapshots
from keelbook.streaming.feeds import BACKFILL_BATCHES, read_backfill_stream


def stream_snapshot_upsert(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Upsert customers from incoming snapshot files. Late-arriving files never overwrite newer data."""
    output = open_output(spark, out, "stream_snapshot_upsert", source)
    files = read_backfill_stream(source, FILE_TABLE, output, batches)
    customers = snapshots.upsert_from_files(
        files, read_table(spark, source, CUSTOMER_MASTER), CUSTOMER_MASTER, output
    )
    return CUSTOMER_MASTER.select(customers.catch_up(), public(SNAPSHOT))


def stream_running_balance(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Incrementally update running loan balances, correcting those that follow a backdated transaction."""
    output = open_output(spark, out, "stream_running_balance", source)
    transactions = read_backfill_stream(source, LOAN_TRANSACTIONS, output, batches)
    return loans.maintain_running_balances(transactions, output).catch_up().drop("net")


def stream_monthly_costs(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Incrementally update each car's monthly cost and odometer from the fill-up and car-record streams."""
    output = open_output(spark, out, "stream_monthly_costs", source)
    fill_ups, records = (
        read_backfill_stream(source, spec, output, batches)
        for spec in (FILL_UPS, CAR_RECORDS)
    )
    return fleet.maintain_monthly_costs(fill_ups, records, output).catch_up()


def stream_fill_up_dedup(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Deduplicate the fill-up stream into a table with one row per purchase."""
    output = open_output(spark, out, "stream_fill_up_dedup", source)
    return fleet.deduplicate_fill_ups(
        read_backfill_stream(source, FILL_UPS, output, batches), output
    ).catch_up()


def stream_maintenance_alerts(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Emit one alert per open maintenance item once a fill-up shows that the car has reached the due mileage."""
    output = open_output(spark, out, "stream_maintenance_alerts", source)
    fill_ups = read_backfill_stream(source, FILL_UPS, output, batches)
    return fleet.generate_maintenance_alerts(
        fill_ups, read_table(spark, source, CAR_RECORDS), output
    ).catch_up()


def stream_weekly_hours(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Incrementally update weekly hours, miles and the backlog of unreported logs per project."""
    output = open_output(spark, out, "stream_weekly_hours", source)
    return hours.maintain_weekly_hours(
        read_backfill_stream(source, TIME_LOGS, output, batches), output
    ).catch_up()


def stream_invoiced_time(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Join time logs to invoices regardless of arrival order, and append each billed log with its price."""
    output = open_output(spark, out, "stream_invoiced_time", source)
    logs, invoices = (
        read_backfill_stream(source, spec, output, batches)
        for spec in (TIME_LOGS, INVOICES)
    )
    return hours.invoiced_time(
        logs, invoices, read_table(spark, source, PROJECTS), output
    ).catch_up()

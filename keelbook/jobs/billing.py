"""Reports on invoices and the value of worked time."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keelbook.catalog.business import (
    INVOICE_LINES,
    INVOICES,
    REPORTED_PERIODS,
    TIME_LOGS,
)
from keelbook.operators.ordered import MergeableAggregate, ordered_concat
from keelbook.operators.relational import union_all
from keelbook.plans import billing, fleet
from keelbook.sources.tables import read_table, read_tables

REPORT_DATE = date(2022, 12, 31)


def line_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the net, tax and total amount of each invoice line."""
    return INVOICE_LINES.derive(read_table(spark, source, INVOICE_LINES))


def presence_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag which invoices and periods have a stored rendering, and which maintenance items are complete."""
    invoices, periods, records = read_tables(
        spark, source, "invoices", "reported_periods", "car_records"
    )
    flag_sources = (
        (INVOICES.derive(invoices), "invoice_id", "has_rendered_invoice"),
        (REPORTED_PERIODS.derive(periods), "period_id", "has_rendering"),
        (fleet.filter_car_records(records, fleet.SCHEDULES), "row_id", "is_complete"),
    )
    return union_all(
        df.selectExpr(
            f"'{flag_column}' AS flag_name",
            f"{id_column} AS row_id",
            f"int({flag_column}) AS flag",
        )
        for df, id_column, flag_column in flag_sources
    )


def tracked_time(spark: SparkSession, source: str) -> DataFrame:
    """Price each invoiced time log at its project's hourly rate."""
    return billing.tracked_time(
        *read_tables(spark, source, "time_logs", "projects", "invoices")
    )


def invoice_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute separate totals for each invoice's lines and tracked time."""
    totals = _read_invoices_with_totals(spark, source)
    return totals.select(
        "invoice_id", "customer_id", *billing.LINE_AMOUNTS, "hours", "time_cost"
    )


def invoice_work_notes(
    spark: SparkSession, source: str, *, separator: str = "; "
) -> DataFrame:
    """Concatenate each invoice's time log notes, ordered by work date and time log id."""
    logs = (
        read_table(spark, source, TIME_LOGS)
        .where("invoice_id IS NOT NULL")
        .withColumnRenamed("note", "work_notes")
    )
    aggregates = {
        "note_count": MergeableAggregate(F.sum, expr("int(work_notes IS NOT NULL)"))
    }
    return ordered_concat(
        logs,
        ["invoice_id"],
        "work_notes",
        ["work_date", "time_log_id"],
        separator,
        aggregates,
    )


def unbilled_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute the value per project of work that is not linked to an existing invoice."""
    return billing.unbilled_time(
        *read_tables(spark, source, "time_logs", "invoices", "projects")
    )


def receivables_aging(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Group each customer's open invoices by days past due, with their line and time totals."""
    return billing.receivables_aging(_read_invoices_with_totals(spark, source), as_of)


def project_margin(
    spark: SparkSession, source: str, *, after: datetime = fleet.CLAIMABLE_AFTER
) -> DataFrame:
    """Compute each project's yearly margin: the value of worked time minus its share of car costs."""
    logs, projects, fill_ups, records = read_tables(
        spark, source, "time_logs", "projects", "fill_ups", "car_records"
    )
    return billing.project_margin(
        logs, projects, fleet.ledger(fill_ups, records), after
    )


def _read_invoices_with_totals(spark: SparkSession, source: str) -> DataFrame:
    return billing.with_totals(
        *read_tables(
            spark, source, "invoices", "invoice_lines", "time_logs", "projects"
        )
    )

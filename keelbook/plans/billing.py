"""Invoice and billable time reports.

Invoice lines and time logs are aggregated per invoice before joining. This avoids join fan-out and
reduces a very large invoice or project to a single row before the join.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, when, year

from keelbook.catalog.business import INVOICE_LINES, TIME_LOGS
from keelbook.functions.numbers import finite_sql
from keelbook.functions.text import normalize_text
from keelbook.functions.worktime import worked_minutes
from keelbook.operators.relational import lookup
from keelbook.plans.fleet import CLAIMABLE_AFTER, claimable_costs

LINE_AMOUNTS = tuple(INVOICE_LINES.computed)
UNISSUED_STATUSES = ("draft", "void")

# Inclusive upper bound on days past due for each bucket; older invoices are `over_90`.
AGING_BUCKETS = {"current": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def is_issued() -> Column:
    """Return a predicate matching invoices that were sent and not voided."""
    return ~normalize_text("status_code").isin(*UNISSUED_STATUSES)


def priced_time(time_logs: DataFrame, projects: DataFrame) -> DataFrame:
    """Return time logs that have an `invoice_id`, with their hours and `cost` at the project's hourly rate."""
    invoiced_logs = TIME_LOGS.derive(time_logs.where("invoice_id IS NOT NULL"))
    return invoiced_logs.join(projects, "project_id", "left").selectExpr(
        "time_log_id",
        "invoice_id",
        "work_date",
        "project_id",
        "project_name",
        "hours",
        "hourly_rate",
        f"{finite_sql('hourly_rate * hours')} AS cost",
    )


def tracked_time(
    time_logs: DataFrame, projects: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the `priced_time` rows that reference an existing invoice."""
    return lookup(
        priced_time(time_logs, projects),
        invoices.select("invoice_id"),
        ["invoice_id"],
        "left_semi",
    )


def with_totals(
    invoices: DataFrame,
    invoice_lines: DataFrame,
    time_logs: DataFrame,
    projects: DataFrame,
) -> DataFrame:
    """Add each invoice's line amount totals and, separately, its `hours` and `time_cost`."""
    line_totals = INVOICE_LINES.derive(invoice_lines).groupBy("invoice_id")
    line_totals = line_totals.agg(
        *(_finite_or_null(f"sum({name})", name) for name in LINE_AMOUNTS)
    )
    time_totals = (
        time_logs.groupBy("invoice_id", "project_id")
        .agg(F.sum(worked_minutes()).alias("minutes"))
        .join(projects, "project_id", "left")
        .groupBy("invoice_id")
        .agg(
            expr("sum(minutes) / 60 AS hours"),
            _finite_or_null("sum(minutes / 60 * hourly_rate)", "time_cost"),
        )
    )
    return invoices.join(line_totals, "invoice_id", "left").join(
        time_totals, "invoice_id", "left"
    )


def receivables_aging(invoices_with_totals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate invoices open on `as_of` by customer and aging bucket. Expects the output of `with_totals`."""
    as_of_date = lit(as_of)
    is_unpaid = col("paid_at").isNull() | (col("paid_at").cast("date") > as_of_date)
    bucket = when(col("due_date").isNull(), "no_due_date")
    for name, max_days in AGING_BUCKETS.items():
        bucket = bucket.when(datediff(as_of_date, "due_date") <= max_days, name)
    return (
        invoices_with_totals.where(
            (col("invoice_date") <= as_of_date) & is_issued() & is_unpaid
        )
        .groupBy("customer_id", bucket.otherwise("over_90").alias("bucket"))
        .agg(
            count("*").alias("invoices"),
            _finite_or_null("sum(total_amount)", "line_total"),
            _finite_or_null("sum(time_cost)", "time_cost"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def unbilled_time(
    time_logs: DataFrame, invoices: DataFrame, projects: DataFrame
) -> DataFrame:
    """Aggregate time logs with a null or orphaned `invoice_id` per project, valued at the hourly rate."""
    per_invoice = time_logs.groupBy("project_id", "invoice_id").agg(
        count("*").alias("logs"),
        F.sum(worked_minutes()).alias("minutes"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
    )
    per_project = (
        per_invoice.join(invoices, "invoice_id", "left_anti")
        .groupBy("project_id")
        .agg(
            F.sum("logs").alias("logs"),
            expr("sum(if(invoice_id IS NULL, 0, logs)) AS lost_invoice_logs"),
            expr("sum(minutes) / 60 AS hours"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return per_project.join(projects, "project_id", "left").selectExpr(
        "project_id",
        "customer_id",
        "logs",
        "lost_invoice_logs",
        "hours",
        f"{finite_sql('hours * hourly_rate')} AS unbilled_value",
        "first_date",
        "last_date",
    )


def project_margin(
    time_logs: DataFrame,
    projects: DataFrame,
    entries: DataFrame,
    cutoff: datetime = CLAIMABLE_AFTER,
) -> DataFrame:
    """Compute margin per project and year: the value of logged time minus mileage at each car's cost per mile."""
    mileage_rates = claimable_costs(entries, cutoff).selectExpr(
        "car_id", "year", "try_divide(double(cost), double(total_miles)) AS mile_rate"
    )
    per_car = time_logs.groupBy(
        "project_id", year("work_date").alias("year"), "car_id"
    ).agg(F.sum(worked_minutes()).alias("minutes"), F.sum("miles").alias("miles"))
    per_year = (
        lookup(per_car, mileage_rates, ["car_id", "year"])
        .groupBy("project_id", "year")
        .agg(
            expr("sum(minutes) / 60 AS hours"),
            _finite_or_null("coalesce(sum(miles * mile_rate), 0)", "car_expense"),
            _finite_or_null(
                "coalesce(sum(if(mile_rate IS NULL, miles, NULL)), 0)", "unpriced_miles"
            ),
        )
    )
    return per_year.join(projects, "project_id", "left").selectExpr(
        "project_id",
        "year",
        "hours",
        f"{finite_sql('hours * hourly_rate')} AS time_value",
        "car_expense",
        "unpriced_miles",
        f"{finite_sql('time_value - car_expense')} AS margin",
    )


def _finite_or_null(value_sql: str, alias: str) -> Column:
    return expr(finite_sql(value_sql)).alias(alias)

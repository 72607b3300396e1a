"""Streaming jobs over time logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from keelbook.functions.numbers import finite_sql
from keelbook.functions.weeks import WorkWeek
from keelbook.functions.worktime import worked_minutes
from keelbook.operators.relational import lookup
from keelbook.plans import hours
from keelbook.session import cached
from keelbook.sources.outputs import OutputFolder
from keelbook.streaming.keys import make_batch_key_filter
from keelbook.streaming.sinks import (
    BATCH_ID,
    BatchTable,
    MaintainedTable,
    maintain_aggregate,
)

TIME_LOG_SCHEMA = "invoice_id bigint, time_log_id bigint, project_id bigint, work_date date, hours double"
INVOICE_SCHEMA = "invoice_id bigint, customer_id bigint, invoice_date date"
BILLED_LOG_SCHEMA = (
    "time_log_id bigint, invoice_id bigint, customer_id bigint, work_date date, invoice_date date, "
    "days_to_invoice int, hours double, cost double"
)


def maintain_weekly_hours(
    time_logs: DataFrame, output: OutputFolder, weeks: WorkWeek = WorkWeek()
) -> MaintainedTable:
    """Maintain hours, miles and the backlog of unreported logs per project and week."""
    return maintain_aggregate(
        hours.weekly_hours(time_logs, weeks), hours.WEEK_KEY, output, "weekly_hours"
    )


def invoiced_time(
    time_logs: DataFrame, invoices: DataFrame, projects: DataFrame, output: OutputFolder
) -> MaintainedTable:
    """Join each time log to its invoice once both have arrived, and price it from the static `projects`.

    Without a watermark, a stream-stream join would keep every log in state forever, with all logs of an invoice in
    one state partition. Instead, only unmatched logs are buffered, in an append-only table: a log is no longer
    pending once its invoice is known. Each batch reads only the stored rows for its own invoice ids.
    """

    def filter_unmatched(logs: DataFrame) -> DataFrame:
        return lookup(
            logs,
            known_invoices.read().select("invoice_id"),
            ["invoice_id"],
            "left_anti",
        )

    known_invoices = BatchTable(
        output / "known_invoices",
        INVOICE_SCHEMA,
        lambda versions: versions,
        lookup_key="invoice_id",
    )
    pending_logs = BatchTable(
        output / "waiting_logs",
        TIME_LOG_SCHEMA,
        filter_unmatched,
        lookup_key="invoice_id",
    )
    billed_logs = BatchTable(output / "invoiced_time", BILLED_LOG_SCHEMA)

    log_struct = struct(
        "invoice_id",
        "time_log_id",
        "project_id",
        "work_date",
        (worked_minutes() / 60).alias("hours"),
    )
    event_stream = (
        time_logs.where("invoice_id IS NOT NULL")
        .select(log_struct.alias("log"))
        .unionByName(
            invoices.select(
                struct("invoice_id", "customer_id", "invoice_date").alias("invoice")
            ),
            allowMissingColumns=True,
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn(
                "invoice_id", coalesce("log.invoice_id", "invoice.invoice_id")
            )
        ) as events:
            new_logs, new_invoices = (
                events.dropna(subset=kind).select(f"{kind}.*")
                for kind in ("log", "invoice")
            )
            filter_to_batch_invoices = make_batch_key_filter(events, "invoice_id")
            known_invoices.add(batch_id, new_invoices)
            available_invoices = filter_to_batch_invoices(known_invoices.read())
            newly_matched_logs = lookup(
                filter_to_batch_invoices(pending_logs.versions(batch_id)),
                new_invoices,
                ["invoice_id"],
                "left_semi",
            )
            matched_logs = lookup(
                new_logs.unionByName(newly_matched_logs.drop(BATCH_ID)),
                available_invoices,
                ["invoice_id"],
                "inner",
            )
            billed_logs.add(batch_id, _price_time_logs(matched_logs, projects))
            pending_logs.add(
                batch_id,
                lookup(new_logs, available_invoices, ["invoice_id"], "left_anti"),
            )

    return MaintainedTable(event_stream, process_batch, billed_logs, output)


def _price_time_logs(matched_logs: DataFrame, projects: DataFrame) -> DataFrame:
    return matched_logs.join(
        projects.select("project_id", "hourly_rate"), "project_id", "left"
    ).selectExpr(
        "time_log_id",
        "invoice_id",
        "customer_id",
        "work_date",
        "invoice_date",
        "datediff(invoice_date, work_date) AS days_to_invoice",
        "hours",
        f"{finite_sql('hours * hourly_rate')} AS cost",
    )

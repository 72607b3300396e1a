"""Temporary views that expose the tables and reports to Spark SQL."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelbook.catalog import BUSINESS
from keelbook.functions.worktime import register_worked_hours
from keelbook.jobs import billing, fleet, hours, loans
from keelbook.sources.tables import read_table

REPORT_VIEWS = {
    report.__name__: report
    for report in (
        fleet.combined_costs,
        fleet.total_miles,
        fleet.cost_rollup,
        fleet.costs_per_car,
        fleet.yearly_costs,
        fleet.business_use,
        fleet.maintenance_due,
        fleet.fillup_locations,
        hours.detailed_time_log,
        hours.time_sheets,
        billing.tracked_time,
        billing.invoice_totals,
        loans.running_balance,
    )
}
VIEW_NAMES = (*BUSINESS.stored(), *REPORT_VIEWS)


def register_views(
    spark: SparkSession, source: str, names: Sequence[str] = VIEW_NAMES
) -> None:
    """Register the `worked_hours` function and the named temporary views. Table views include computed columns."""
    register_worked_hours(spark)
    for name in names:
        if name in REPORT_VIEWS:
            df = REPORT_VIEWS[name](spark, source)
        else:
            df = BUSINESS[name].derive(read_table(spark, source, BUSINESS[name]))
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, source: str, *, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables and reports. Only views named in the query are registered."""
    query_tokens = set(re.findall(r"\w+", query.lower()))
    register_views(spark, source, [name for name in VIEW_NAMES if name in query_tokens])
    return spark.sql(query)

"""Build timesheets and link time logs to weekly reporting periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_json

from keelbook.catalog.business import PERIOD_KEY, TIME_LOGS
from keelbook.functions.weeks import SATURDAY_PROJECTS, WorkWeek
from keelbook.functions.worktime import register_worked_hours
from keelbook.operators import ordered
from keelbook.operators.integrity import require_no_violations
from keelbook.operators.relational import union_all
from keelbook.plans import hours
from keelbook.sources.outputs import OutputFolder, open_output
from keelbook.sources.tables import inherit_tables, read_table, read_tables


def detailed_time_log(spark: SparkSession, source: str) -> DataFrame:
    """Return each time log with its hours, year, month, week and day of the week."""
    return hours.detailed_time_log(read_table(spark, source, TIME_LOGS))


def worked_hours(spark: SparkSession, source: str) -> DataFrame:
    """Compute each log's hours and flag data quality issues. Also register the SQL function `worked_hours`."""
    register_worked_hours(spark)
    return hours.audit_worked_hours(read_table(spark, source, TIME_LOGS))


def project_weeks(
    spark: SparkSession,
    source: str,
    *,
    saturday_projects: Sequence[int] = SATURDAY_PROJECTS,
) -> DataFrame:
    """Compare each log's work week under the shifted rule with its true Saturday-start week."""
    return hours.compare_week_rules(
        read_table(spark, source, TIME_LOGS), WorkWeek(saturday_projects)
    )


def weekly_totals(
    spark: SparkSession,
    source: str,
    *,
    saturday_projects: Sequence[int] = SATURDAY_PROJECTS,
    aligned: bool = False,
) -> DataFrame:
    """Return each time log with its project's total miles and hours for that week."""
    return hours.with_weekly_totals(
        read_table(spark, source, TIME_LOGS), WorkWeek(saturday_projects, aligned)
    )


def time_sheets(
    spark: SparkSession,
    source: str,
    *,
    saturday_projects: Sequence[int] = SATURDAY_PROJECTS,
    aligned: bool = False,
) -> DataFrame:
    """Build weekly timesheets per project and invoice, with hours pivoted by day of the week."""
    return hours.time_sheets(
        read_table(spark, source, TIME_LOGS), WorkWeek(saturday_projects, aligned)
    )


def number_work_days(spark: SparkSession, source: str) -> DataFrame:
    """Assign each time log a work day number: the dense rank of its work date within its project."""
    logs = read_table(spark, source, TIME_LOGS).select(
        "time_log_id", "project_id", "work_date"
    )
    return ordered.dense_rank_within(logs, ["project_id"], ["work_date"], "work_day_no")


def number_time_logs(spark: SparkSession, source: str) -> DataFrame:
    """Assign each time log a gap-free journal number, ordered by work date and then entry order."""
    logs = read_table(spark, source, TIME_LOGS).select(
        "time_log_id", "project_id", "work_date"
    )
    return ordered.number_rows(logs, ["work_date", "time_log_id"], "journal_no")


def car_double_booking(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of overlapping time logs for the same car, to avoid claiming mileage twice."""
    return hours.car_double_booking(read_table(spark, source, TIME_LOGS))


def register_periods(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    saturday_projects: Sequence[int] = SATURDAY_PROJECTS,
    aligned: bool = False,
) -> DataFrame:
    """Create missing periods for unreported logs and publish the new database to `<out>/database`."""
    work_week = WorkWeek(tuple(saturday_projects), aligned)
    logs, periods = read_tables(spark, source, "time_logs", "reported_periods")

    def write_database(database: OutputFolder) -> None:
        _publish_periods(database, hours.register_periods(logs, periods, work_week))
        inherit_tables(database, source)

    database = open_output(
        spark, out, "register_periods", source, work_week
    ).publish_together("database", write_database)
    return database.table("reported_periods").drop("rendering")


def link_time_logs(
    spark: SparkSession,
    source: str,
    out: str | None = None,
    *,
    saturday_projects: Sequence[int] = SATURDAY_PROJECTS,
    aligned: bool = False,
) -> DataFrame:
    """Atomically register missing periods and link every unreported log to its period.

    Both tables are published together to `<out>/database`. On failure, the error message is written to
    `<out>/database.err`. Duplicate period ids fail the job, since links to them would be ambiguous.
    """
    work_week = WorkWeek(tuple(saturday_projects), aligned)
    output = open_output(spark, out, "link_time_logs", source, work_week)

    def write_database(database: OutputFolder) -> None:
        logs, periods = read_tables(spark, source, "time_logs", "reported_periods")
        registered_periods = _publish_periods(
            database, hours.register_periods(logs, periods, work_week), unique_ids=True
        )
        database.publish_table(
            "time_logs", hours.link_time_logs(logs, registered_periods, work_week)
        )
        inherit_tables(database, source)

    try:
        database = output.publish_together("database", write_database)
    except Exception as error:
        output.record_failure("database", error)
        raise
    period_columns = (
        "period_id",
        "period_year",
        "period_month",
        "period_week",
        "first_of_week",
    )
    linked_logs = database.table("time_logs").join(
        database.table("reported_periods").select(*period_columns), "period_id", "left"
    )
    return linked_logs.select(
        "time_log_id", "project_id", "link_status", *period_columns
    )


def _publish_periods(
    database: OutputFolder, periods: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Write the period table. Fail if a new period duplicates an id or week; with `unique_ids`, on any duplicate id."""
    published_periods = database.publish_table("reported_periods", periods)
    duplicate_keys = union_all(
        published_periods.groupBy(*key_columns)
        .agg(expr(f"count(*) > 1 AND ({check_existing} OR any(is_new)) AS clashes"))
        .where("clashes")
        .select(to_json(struct(*key_columns)).alias("key"))
        for key_columns, check_existing in (
            (("period_id",), unique_ids),
            (PERIOD_KEY, False),
        )
    )
    require_no_violations(duplicate_keys, "a period repeats a key")
    return published_periods

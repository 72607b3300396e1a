"""Time logs, weekly timesheets and reporting periods. Durations are summed in whole minutes, then converted to hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofweek,
    element_at,
    expr,
    inline,
    lit,
    month,
    struct,
    year,
)

from keelbook.catalog.business import PERIOD_KEY, REPORTED_PERIODS, TIME_LOGS
from keelbook.functions.sql import pushdown_barrier_sql
from keelbook.functions.weeks import DAY_NAMES, SATURDAY, WorkWeek, week_of_year
from keelbook.functions.worktime import (
    MINUTES_PER_DAY,
    minute_of_day_sql,
    worked_minutes,
)
from keelbook.operators.inserts import assign_identity
from keelbook.operators.ordered import number_rows
from keelbook.operators.overlap import overlapping_pairs
from keelbook.operators.relational import lookup
from keelbook.sources.scratch import materialize

# The key includes the month, so a week that spans two months is split into two groups.
WEEK_KEY = ("project_id", "year", "month", "week")
TIME_SHEET_ORDER = (
    "year",
    "month",
    "week",
    "project_id",
    "first_of_week",
    "invoice_id",
)

BOOKING_CELL_MINUTES = 240


def with_week(time_logs: DataFrame, work_week: WorkWeek = WorkWeek()) -> DataFrame:
    """Add worked `minutes`, `year`, `month`, project `week` and `first_of_week` columns to the time logs."""
    return time_logs.withColumns(
        {
            "minutes": worked_minutes(),
            "year": year("work_date"),
            "month": month("work_date"),
            "week": work_week.number(),
            "first_of_week": work_week.first_day(),
        }
    )


def detailed_time_log(time_logs: DataFrame) -> DataFrame:
    """Return each time log with its worked hours and calendar attributes."""
    return TIME_LOGS.derive(time_logs).select(
        "time_log_id",
        "invoice_id",
        "project_id",
        "car_id",
        year("work_date").alias("year"),
        month("work_date").alias("month"),
        week_of_year("work_date").alias("week"),
        dayofweek("work_date").alias("dow"),
        element_at(lit(list(DAY_NAMES)), dayofweek("work_date")).alias("day_of_week"),
        "work_date",
        "start_time",
        "start_break",
        "end_break",
        "end_time",
        "note",
        "miles",
        "hours",
    )


def audit_worked_hours(time_logs: DataFrame) -> DataFrame:
    """Return each log's shift minutes, break minutes and hours, with its first data quality `issue`, if any."""
    time_columns = ("start_time", "start_break", "end_break", "end_time")
    minutes_df = time_logs.selectExpr(
        "time_log_id",
        *(f"{minute_of_day_sql(name)} AS {name}" for name in time_columns),
    )
    return minutes_df.selectExpr(
        "time_log_id",
        "coalesce(end_time, 0) - start_time AS shift_minutes",
        "coalesce(end_break, 0) - coalesce(start_break, 0) AS break_minutes",
        "(shift_minutes - break_minutes) / 60 AS hours",
        """CASE
            WHEN start_time IS NULL THEN 'no_start'
            WHEN end_time IS NULL THEN 'open_shift'
            WHEN shift_minutes < 0 THEN 'overnight'
            WHEN (start_break IS NULL) != (end_break IS NULL) THEN 'half_break'
            WHEN break_minutes < 0 OR break_minutes > shift_minutes THEN 'bad_break'
        END AS issue""",
    )


def compare_week_rules(
    time_logs: DataFrame, work_week: WorkWeek = WorkWeek()
) -> DataFrame:
    """Return each log's work week under both the shifted and the aligned rule."""
    shifted_rule, aligned_rule = (
        WorkWeek(work_week.saturday_projects, is_aligned)
        for is_aligned in (False, True)
    )
    return time_logs.select(
        "time_log_id",
        "project_id",
        "work_date",
        shifted_rule.number().alias("week"),
        shifted_rule.first_day().alias("first_of_week"),
        aligned_rule.number().alias("aligned_week"),
        aligned_rule.first_day().alias("aligned_first_of_week"),
    )


def weekly_hours(time_logs: DataFrame, work_week: WorkWeek = WorkWeek()) -> DataFrame:
    """Aggregate the log count, unreported log count, hours and miles by project and week."""
    return (
        with_week(time_logs, work_week)
        .groupBy(*WEEK_KEY)
        .agg(
            count("*").alias("logs"),
            expr("count_if(period_id IS NULL) AS unreported_logs"),
            expr("sum(minutes) / 60 AS total_hours"),
            F.sum("miles").alias("miles"),
        )
    )


def with_weekly_totals(
    time_logs: DataFrame, work_week: WorkWeek = WorkWeek()
) -> DataFrame:
    """Join each log to its weekly totals. Unlike a window, a join lets Spark split a skewed partition."""
    totals_df = weekly_hours(time_logs, work_week).selectExpr(
        *WEEK_KEY, "miles AS week_miles", "total_hours AS week_hours"
    )
    logs_df = with_week(time_logs, work_week).selectExpr(
        "time_log_id", *WEEK_KEY, "minutes / 60 AS hours"
    )
    return lookup(logs_df, totals_df, WEEK_KEY)


def time_sheets(time_logs: DataFrame, work_week: WorkWeek = WorkWeek()) -> DataFrame:
    """Return one numbered row per invoice, project and week, with hours pivoted by day from Saturday to Friday.

    `miles` and `total_hours` cover the project's whole week, so they repeat on each of its invoices.
    """
    day_numbers = {
        DAY_NAMES[dow - 1].lower(): dow for dow in (SATURDAY, *range(1, SATURDAY))
    }
    daily_aggs = [
        expr(f"sum(if(dow = {dow}, minutes, NULL)) / 60 AS {day}")
        for day, dow in day_numbers.items()
    ]
    sheets_df = materialize(
        with_week(time_logs, work_week)
        .withColumn("dow", dayofweek("work_date"))
        .groupBy("invoice_id", *WEEK_KEY, "first_of_week")
        .agg(
            F.sum("miles").alias("sheet_miles"),
            F.sum("minutes").alias("sheet_minutes"),
            *daily_aggs,
        )
    )
    totals_df = sheets_df.groupBy(*WEEK_KEY).agg(
        F.sum("sheet_miles").alias("miles"),
        expr("sum(sheet_minutes) / 60 AS total_hours"),
    )
    return lookup(
        number_rows(sheets_df, TIME_SHEET_ORDER, "row_order"), totals_df, WEEK_KEY
    ).select(
        "invoice_id",
        *WEEK_KEY,
        "first_of_week",
        "miles",
        "total_hours",
        *day_numbers,
        "row_order",
    )


def missing_periods(
    time_logs: DataFrame, periods: DataFrame, work_week: WorkWeek = WorkWeek()
) -> DataFrame:
    """Return the periods required by unreported logs but absent from `periods`, with IDs above the existing ones.

    A period is keyed by the log's period number, but its start date comes from the timesheet week with that
    number. A shifted Saturday with no other logged days in its week therefore creates no period.
    """
    period_candidates = array(
        struct(
            work_week.period_number().alias("period_week"),
            col("period_id").isNull().alias("needed"),
            lit(None).cast("date").alias("start"),
        ),
        struct(
            work_week.number().alias("period_week"),
            lit(False).alias("needed"),
            work_week.first_day().alias("start"),
        ),
    )
    required_df = (
        time_logs.select(
            "project_id",
            year("work_date").alias("period_year"),
            month("work_date").alias("period_month"),
            inline(period_candidates),
        )
        .groupBy(*PERIOD_KEY)
        .agg(F.max("needed").alias("needed"), F.min("start").alias("first_of_week"))
        .where("needed AND first_of_week IS NOT NULL")
    )
    missing_df = lookup(
        required_df, periods.select(*PERIOD_KEY).distinct(), PERIOD_KEY, "left_anti"
    )
    inserts_df = REPORTED_PERIODS.select(
        missing_df.selectExpr(
            "*", "bigint(NULL) AS period_id", "binary(NULL) AS rendering"
        )
    )
    return assign_identity(materialize(inserts_df), periods, "period_id", PERIOD_KEY)


def register_periods(
    time_logs: DataFrame, periods: DataFrame, work_week: WorkWeek = WorkWeek()
) -> DataFrame:
    """Return the period table with the `missing_periods` rows appended and flagged as `is_new`."""
    new_periods_df = REPORTED_PERIODS.derive(
        missing_periods(time_logs, periods, work_week), "true AS is_new"
    )
    return REPORTED_PERIODS.derive(periods, "false AS is_new").unionByName(
        new_periods_df
    )


def link_time_logs(
    time_logs: DataFrame, periods: DataFrame, work_week: WorkWeek = WorkWeek()
) -> DataFrame:
    """Link each unreported log to its period from `register_periods`, preserving existing links.

    `link_status` is `kept`, `existing`, `new` or `unlinked`.
    """
    lookup_df = periods.groupBy(*PERIOD_KEY).agg(
        F.min("period_id").alias("found_id"), F.min("is_new").alias("is_new")
    )
    unreported_df = time_logs.where("period_id IS NULL").withColumns(
        {
            "period_year": year("work_date"),
            "period_month": month("work_date"),
            "period_week": work_week.period_number(),
        }
    )
    linked_df = lookup(unreported_df, lookup_df, PERIOD_KEY).withColumn(
        "period_id", col("found_id")
    )
    status_expr = "CASE WHEN found_id IS NULL THEN 'unlinked' WHEN is_new THEN 'new' ELSE 'existing' END"
    reported_df = TIME_LOGS.derive(
        time_logs.where("period_id IS NOT NULL"), "'kept' AS link_status"
    )
    return reported_df.unionByName(
        TIME_LOGS.derive(linked_df, f"{status_expr} AS link_status")
    )


def car_double_booking(time_logs: DataFrame) -> DataFrame:
    """Find pairs of overlapping logs for the same car. An end time before the start time means an overnight shift."""
    minute_exprs = (
        f"{minute_of_day_sql('start_time')} AS from_minute",
        f"{minute_of_day_sql('end_time')} AS to_minute",
    )
    shifts_df = (
        time_logs.where("car_id IS NOT NULL")
        .selectExpr("*", pushdown_barrier_sql(*minute_exprs))
        .selectExpr(
            "time_log_id",
            "car_id",
            "project_id",
            f"bigint(unix_date(work_date)) * {MINUTES_PER_DAY} + from_minute AS start",
            f"start + pmod(to_minute - from_minute, {MINUTES_PER_DAY}) AS `end`",
        )
    )
    return overlapping_pairs(
        shifts_df, "car_id", "time_log_id", BOOKING_CELL_MINUTES
    ).selectExpr(
        "least(earlier.time_log_id, later.time_log_id) AS first_log_id",
        "greatest(earlier.time_log_id, later.time_log_id) AS second_log_id",
        "earlier.car_id",
        "int(overlap) AS overlap_minutes",
        "earlier.project_id = later.project_id AS same_project",
    )

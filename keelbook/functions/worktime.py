"""Compute time worked from shift and break start and end times, stored as `HH:mm:ss[.fraction]` strings."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from keelbook.functions.sql import literal

TIME_OF_DAY_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?\z"
MINUTES_PER_DAY = 1440


def minute_of_day_sql(time: str) -> str:
    """Convert a time string to minutes since midnight, truncating seconds. Invalid times return null."""
    hour, minute = (f"try_cast(substr({time}, {start}, 2) AS int)" for start in (1, 4))
    return f"CASE WHEN {time} RLIKE {literal(TIME_OF_DAY_PATTERN)} THEN {hour} * 60 + {minute} END"


def worked_minutes_sql(
    start_time: str = "start_time",
    start_break: str = "start_break",
    end_break: str = "end_break",
    end_time: str = "end_time",
) -> str:
    """Return shift minus break minutes, or null if `start_time` is missing. Other missing times default to midnight."""
    shift_end, break_start, break_end = (
        f"coalesce({minute_of_day_sql(time)}, 0)"
        for time in (end_time, start_break, end_break)
    )
    return f"({shift_end} - {minute_of_day_sql(start_time)} - ({break_end} - {break_start}))"


def worked_minutes() -> Column:
    """Return a time log's minutes worked. Sum these before converting to hours, since integer sums are exact."""
    return expr(worked_minutes_sql())


def register_worked_hours(spark: SparkSession) -> None:
    """Register the SQL function `worked_hours(start_time, start_break, end_break, end_time)`, which Spark inlines."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION worked_hours"
        "(start_time string, start_break string, end_break string, end_time string) "
        f"RETURNS double RETURN {worked_minutes_sql()} / 60"
    )

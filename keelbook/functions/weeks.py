"""Timesheet calendar: week 1 contains 1 January and weeks start on Sunday. These are not ISO weeks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, dayofweek, expr, when

SATURDAY_PROJECTS = (1,)

# Ordered to match `dayofweek`, which is 1-based.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SATURDAY = 7


def week_of_year(date_column: str) -> Column:
    """Return the calendar week of a date column, from 1 to 54."""
    return expr(
        f"int((dayofyear({date_column}) + dayofweek(trunc({date_column}, 'year')) - 2) DIV 7) + 1"
    )


@dataclass(frozen=True)
class WorkWeek:
    """Assigns a time log (`project_id`, `work_date`) to its project's work week.

    Weeks start on Saturday for `saturday_projects`. To match existing timesheets, their Saturdays get
    the previous week's number by default. If `aligned` is set, they get the next week's number instead.
    """

    saturday_projects: Sequence[int] = SATURDAY_PROJECTS
    aligned: bool = False

    def number(self) -> Column:
        """Return the week number shown on the timesheet."""
        needs_offset = self._starts_on_saturday() & (dayofweek("work_date") == SATURDAY)
        return week_of_year("work_date") + when(
            needs_offset, 1 if self.aligned else -1
        ).otherwise(0)

    def period_number(self) -> Column:
        """Return the reporting week number: the timesheet week if `aligned`, otherwise the calendar week."""
        return self.number() if self.aligned else week_of_year("work_date")

    def first_day(self) -> Column:
        """Return the week's start date, which may fall in the previous month or year."""
        weekday = dayofweek("work_date")
        days_since_saturday = weekday % SATURDAY if self.aligned else weekday
        offset_days = when(self._starts_on_saturday(), days_since_saturday).otherwise(
            weekday - 1
        )
        return date_sub("work_date", offset_days)

    def _starts_on_saturday(self) -> Column:
        return col("project_id").isin(list(self.saturday_projects))

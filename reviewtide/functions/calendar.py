"""Date and time bucketing. Timestamps are timezone-naive UTC, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, as_column


def day_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to its month. Use as a cheap grouping key and format with `month_label` after aggregation."""
    return F.trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def monday_of(moment: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(day_of(moment), "week")


def weekly_run_date(moment: ColumnOrName) -> Column:
    """Return the date of the weekly run that covers a timestamp: the first Monday on or after it."""
    return monday_of(F.date_add(day_of(moment), 6))


def week_start(moment: ColumnOrName) -> Column:
    """Return the first day of the reporting week. Weeks start on Monday and reset on January 1."""
    return F.greatest(monday_of(moment), F.trunc(day_of(moment), "year"))


def week_label(date_col: ColumnOrName) -> Column:
    """Format a week label such as 2025-W03. Unlike ISO weeks, days before the year's first Monday are week 00."""
    week_number = F.floor((F.dayofyear(date_col) + 6 - F.weekday(date_col)) / 7)
    return F.format_string("%04d-W%02d", F.year(date_col), week_number)


def time_bucket(moment: ColumnOrName, minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp. Indices sort chronologically."""
    epoch_hours = F.unix_date(day_of(moment)).cast("bigint") * 24 + F.hour(moment)
    return F.floor((epoch_hours * 60 + F.minute(moment)) / minutes)

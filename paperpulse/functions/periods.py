"""Date and period expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def year_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy``."""
    return F.date_format(date_col, "yyyy")


def period_start(label: Column) -> Column:
    """Parse a ``yyyy`` or ``yyyy-MM`` label into its start date, or null if it is invalid."""
    return F.when(label.rlike(r"\A\d{4}(-\d\d)?\z"), label.try_cast("date"))

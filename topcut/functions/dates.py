"""Date truncation and date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from topcut.functions import ColumnOrName

# A result should be loaded within this many days of its event date.
DEADLINE_DAYS = 14


def week_start(date: ColumnOrName = "date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def month_start(date: ColumnOrName = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def quarter_start(date: ColumnOrName = "date") -> Column:
    """Truncate a date to the first day of its quarter."""
    return F.trunc(date, "quarter")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def load_date() -> Column:
    """Return the date on which a result was loaded."""
    return F.col("loaded_at").cast("date")


def load_delay_days() -> Column:
    """Return the days from event date to load date; negative if the event date is later."""
    return F.datediff(load_date(), "date")

"""Column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(condition, as_column(value))))


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none matches."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise))

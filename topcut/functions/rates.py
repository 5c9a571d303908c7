"""Column expressions for the top cut and deck conversion rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from topcut.functions import ColumnOrName, as_column

TOP_N = 4
Z_95 = 1.96


def made_cut(top_n: int = TOP_N, position: ColumnOrName = "position") -> Column:
    """Flag finishes in the top cut. Zero and negative positions are true; null stays null."""
    return as_column(position) <= top_n


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero.

    Multiplying first avoids float error at ties: 23 of 160 is 14.375, not 14.37499….
    """
    return F.try_divide(as_column(numerator) * 100, denominator)


def round_half_up(rate: ColumnOrName, digits: int = 2) -> Column:
    """Round a rate for reporting, with ties rounded away from zero."""
    return F.round(rate, digits)


def top_rate(
    top_count: ColumnOrName = "top_count", appearances: ColumnOrName = "appearances"
) -> Column:
    """Return the conversion rate: the rounded percentage of appearances that made the cut."""
    return round_half_up(percent(top_count, appearances))


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds in percent, exactly 0 and 100 at the extremes."""
    successes = as_column(successes)
    trials = as_column(trials)
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    lower = F.when(successes == 0, 0.0).otherwise(
        percent(centre - margin, trials + z * z)
    )
    upper = F.when(successes == trials, 100.0).otherwise(
        percent(centre + margin, trials + z * z)
    )
    return lower, upper

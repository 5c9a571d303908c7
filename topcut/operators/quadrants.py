"""Classify decks or other entities into quadrants by popularity and success."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topcut.functions.categories import classify_quadrant
from topcut.operators.joins import match
from topcut.operators.totals import with_top_rate, filter_min_appearances
from topcut.sources.scratch import materialize

RATE_THRESHOLD = 50


def compute_mean_appearances(stats: DataFrame, *keys: str) -> DataFrame:
    """Compute the unweighted ``mean_appearances``, globally or grouped by ``keys``."""
    return stats.groupBy(*keys).agg(F.avg("appearances").alias("mean_appearances"))


def with_mean_appearances(stats: DataFrame, *keys: str) -> DataFrame:
    """Add ``mean_appearances`` to every row, computed globally or grouped by ``keys``."""
    if keys:
        return match(stats, compute_mean_appearances(stats, *keys), keys)
    return stats.withColumn(
        "mean_appearances", compute_mean_appearances(stats).scalar()
    )


def classify(
    stats: DataFrame, *keys: str, rate_threshold: float = RATE_THRESHOLD
) -> DataFrame:
    """Add ``mean_appearances`` and ``category``. Values equal to a threshold count as above it.

    ``stats`` is read twice, so materialize it first if it is expensive to compute.
    """
    is_strong = F.col("top_rate") >= rate_threshold
    is_popular = F.col("appearances") >= F.col("mean_appearances")
    return with_mean_appearances(stats, *keys).withColumn(
        "category", classify_quadrant(is_strong, is_popular)
    )


def classify_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Filter totals by minimum appearances, add ``top_rate``, then materialize and classify."""
    return classify(materialize(with_top_rate(filter_min_appearances(totals))), *keys)


def filter_by_category(report: DataFrame, category: str) -> DataFrame:
    """Return the rows in one quadrant. An unknown category returns no rows."""
    return report.filter(F.col("category") == category)


def order_report(report: DataFrame) -> DataFrame:
    """Sort by descending appearances and top rate; other columns break ties deterministically."""
    sort_columns = ("appearances", "top_rate")
    tiebreakers = [name for name in report.columns if name not in sort_columns]
    return report.orderBy(
        *map(F.desc, sort_columns), *map(F.asc_nulls_last, tiebreakers)
    )

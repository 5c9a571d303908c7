"""The quadrant report: how often each deck is played, and how often it makes the top cut."""

from pyspark.sql import DataFrame, SparkSession

from topcut.functions.categories import HIDDEN_GEMS
from topcut.functions.names import display_name
from topcut.functions.rates import TOP_N
from topcut.operators.quadrants import (
    RATE_THRESHOLD,
    classify,
    filter_by_category,
    order_report,
)
from topcut.operators.totals import (
    MIN_APPEARANCES,
    compute_deck_totals,
    with_top_rate,
    filter_min_appearances,
)
from topcut.sources.columns import lowercase_column_names
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

STATS_COLUMNS = (
    "deck",
    "appearances",
    "top_count",
    "top_rate",
    "first_seen",
    "last_seen",
)
REPORT_COLUMNS = (*STATS_COLUMNS, "category")


def stats_from_totals(
    totals: DataFrame, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Filter decks by minimum appearances and add their display name and conversion rate.

    Names are lowercased only after grouping: ``Ember`` and ``EMBER`` are separate decks that
    both display as ``ember``. ``deck_name`` still distinguishes them.
    """
    stats = with_top_rate(filter_min_appearances(totals, min_appearances))
    return stats.withColumn("deck", display_name()).select("deck_name", *STATS_COLUMNS)


def build_stats(
    results: DataFrame,
    decks: DataFrame,
    *,
    top_n: int = TOP_N,
    min_appearances: int = MIN_APPEARANCES,
) -> DataFrame:
    """Compute each deck's appearances, top finishes, conversion rate, and first and last dates."""
    totals = compute_deck_totals(results, decks, top_n=top_n)
    return stats_from_totals(totals, min_appearances).drop("deck_name")


def build_report(
    results: DataFrame,
    decks: DataFrame,
    *,
    top_n: int = TOP_N,
    min_appearances: int = MIN_APPEARANCES,
    rate_threshold: float = RATE_THRESHOLD,
) -> DataFrame:
    """Build the unsorted report of deck statistics and quadrants.

    The statistics are materialized first, so the mean and the classification share one scan
    of the results. The mean covers only decks that meet ``min_appearances``.
    """
    stats = materialize(
        build_stats(results, decks, top_n=top_n, min_appearances=min_appearances)
    )
    return classify(stats, rate_threshold=rate_threshold).select(*REPORT_COLUMNS)


def deck_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return appearances, top-4 count, conversion rate and dates for decks seen at least twice."""
    source = Source(spark, source_dir)
    return build_stats(source.results, source.decks)


def deck_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quadrant report, sorted by appearances in descending order."""
    source = Source(spark, source_dir)
    return order_report(
        lowercase_column_names(build_report(source.results, source.decks))
    )


def category_filter(
    spark: SparkSession, source_dir: str, label: str = HIDDEN_GEMS
) -> DataFrame:
    """Filter the report to one quadrant, by default hidden gems (few appearances, high rate)."""
    source = Source(spark, source_dir)
    return filter_by_category(build_report(source.results, source.decks), label)

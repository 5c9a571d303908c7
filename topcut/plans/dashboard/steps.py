"""Intermediate outputs of each pipeline step, from the source tables to the chart.

Use these to trace an incorrect dashboard value to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession

from topcut.functions.categories import (
    bubble_size,
    series_color,
    series_order,
    format_tooltip,
)
from topcut.functions.names import display_name
from topcut.functions.rates import made_cut, percent, round_half_up
from topcut.operators.quadrants import (
    classify,
    order_report,
    compute_mean_appearances,
    with_mean_appearances,
)
from topcut.operators.totals import (
    COUNT_COLUMNS,
    DATE_COLUMNS,
    compute_deck_totals,
    join_deck_names,
    with_top_rate,
    filter_min_appearances,
)
from topcut.plans.dashboard.report import build_report, deck_stats
from topcut.sources.columns import lowercase_column_names
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source


def _load_deck_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    source = Source(spark, source_dir)
    return compute_deck_totals(source.results, source.decks)


def _load_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return deck_stats(spark, source_dir).select("deck", "appearances", "top_rate")


def scan_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the three result columns used by the report."""
    return Source(spark, source_dir).results.select("deck_id", "position", "date")


def scan_decks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the deck ids and their raw names."""
    return Source(spark, source_dir).decks.select("deck_id", "deck")


def top_cut_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each result is a top-4 finish."""
    return scan_results(spark, source_dir).withColumn("top_cut", made_cut())


def lower_deck_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deck id with its lowercase display name."""
    return scan_decks(spark, source_dir).withColumn("deck", display_name("deck"))


def join_results_decks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join results to decks on deck id, producing one row per matching raw name."""
    joined = join_deck_names(
        scan_results(spark, source_dir), scan_decks(spark, source_dir)
    )
    return joined.withColumnRenamed("deck_name", "deck")


def appearance_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count appearances per deck, including decks seen only once."""
    return _load_deck_totals(spark, source_dir).select("deck_name", "appearances")


def top_cut_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count top-4 finishes per deck."""
    return _load_deck_totals(spark, source_dir).select("deck_name", "top_count")


def first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first and last dates on which each deck was played."""
    return _load_deck_totals(spark, source_dir).select("deck_name", *DATE_COLUMNS)


def percent_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each deck's top-4 finishes as an unrounded percentage of its appearances."""
    exact_rate = percent("top_count", "appearances").alias("exact_rate")
    return _load_deck_totals(spark, source_dir).select(
        "deck_name", *COUNT_COLUMNS, exact_rate
    )


def round_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deck's conversion rate before and after rounding to two decimal places."""
    rounded_rate = round_half_up("exact_rate").alias("top_rate")
    return percent_ratio(spark, source_dir).select(
        "deck_name", "exact_rate", rounded_rate
    )


def top_cut_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each deck's conversion rate, including decks seen only once."""
    return with_top_rate(_load_deck_totals(spark, source_dir)).select(
        "deck_name", "top_rate"
    )


def min_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the decks that meet the report's minimum number of appearances."""
    return filter_min_appearances(appearance_count(spark, source_dir))


def mean_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean appearances of the reported decks, or null if there are none."""
    return compute_mean_appearances(min_support(spark, source_dir))


def attach_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each reported deck's appearances with the overall mean for comparison."""
    return with_mean_appearances(materialize(min_support(spark, source_dir)))


def quadrant_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each reported deck's quadrant and the metrics that determine it."""
    return classify(materialize(_load_coordinates(spark, source_dir)))


def report_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seven report columns, before sorting."""
    source = Source(spark, source_dir)
    return build_report(source.results, source.decks)


def lowercase_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the report with lowercase column names, as published."""
    return lowercase_column_names(report_projection(spark, source_dir))


def sort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the reported decks and their two sort keys, in report order."""
    return order_report(_load_coordinates(spark, source_dir))


def marker_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the marker size for each reported deck."""
    size = bubble_size().alias("marker_size")
    return deck_stats(spark, source_dir).select("deck", "appearances", size)


def tooltip_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format the tooltip text for each reported deck."""
    return deck_stats(spark, source_dir).select(
        "deck", format_tooltip().alias("tooltip")
    )


def category_style(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the colour and series order for each reported deck."""
    return report_projection(spark, source_dir).select(
        "deck",
        "category",
        series_color().alias("color"),
        series_order().alias("series_order"),
    )

"""Bubble chart tables for use with any plotting tool: points, dividers and series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.categories import (
    CATEGORIES,
    MARKER_SCALE,
    bubble_size,
    series_color,
    series_order,
    format_tooltip,
)
from topcut.operators.quadrants import RATE_THRESHOLD, compute_mean_appearances
from topcut.plans.dashboard.report import build_report, deck_stats
from topcut.sources.columns import require_columns
from topcut.sources.tables import Source

CHART_COLUMNS = ("deck", "appearances", "top_rate", "category", "top_count")


def build_chart_points(report: DataFrame, scale: int = MARKER_SCALE) -> DataFrame:
    """Build one point per deck in a known category, with x = appearances, y = conversion rate."""
    require_columns(report, CHART_COLUMNS, "the report")
    return report.filter(F.col("category").isin(CATEGORIES)).select(
        series_order().alias("series_order"),
        "category",
        series_color().alias("color"),
        "deck",
        F.col("appearances").alias("x"),
        F.col("top_rate").alias("y"),
        bubble_size(scale).alias("marker_size"),
        format_tooltip().alias("tooltip"),
    )


def build_chart_dividers(
    report: DataFrame, rate_threshold: float = RATE_THRESHOLD
) -> DataFrame:
    """Return one row with both quadrant divider positions, or no rows for an empty report."""
    return (
        compute_mean_appearances(report)
        .filter(F.isnotnull("mean_appearances"))
        .withColumn("rate_threshold", F.lit(float(rate_threshold)))
    )


def chart_series(
    report: DataFrame, rate_threshold: float = RATE_THRESHOLD
) -> DataFrame:
    """Return all four legend series with totals and dividers, or no rows for an empty report."""
    series_totals = []
    for label in CATEGORIES:
        category_appearances = F.when(F.col("category") == label, F.col("appearances"))
        series_totals.append(
            F.struct(
                F.lit(label).alias("category"),
                F.count(category_appearances).alias("points"),
                F.zeroifnull(F.sum(category_appearances)).alias("appearances"),
            )
        )
    return (
        report.agg(
            F.array(*series_totals).alias("sizes"),
            F.avg("appearances").alias("mean_appearances"),
        )
        .filter(F.isnotnull("mean_appearances"))
        .select(F.inline("sizes"), "mean_appearances")
        .select(
            series_order().alias("series_order"),
            "category",
            series_color().alias("color"),
            "points",
            "appearances",
            "mean_appearances",
            F.lit(float(rate_threshold)).alias("rate_threshold"),
        )
    )


def bin_chart_points(report: DataFrame, rate_step: int = 5) -> DataFrame:
    """Bin the chart points into a grid whose size is independent of the number of decks.

    Appearances use power-of-two bins starting at ``x_from``; rates use bins of width ``rate_step``
    starting at ``y_from``. ``leading_deck`` is the cell's first deck in report order.
    """
    require_columns(report, CHART_COLUMNS, "the report")
    x_from = F.expr("shiftleft(1L, length(bin(appearances)) - 1)")
    y_from = F.floor(F.col("top_rate") / rate_step) * rate_step
    report_order = F.struct(
        -F.col("appearances"), -F.col("top_rate"), F.isnull("deck"), "deck"
    )
    return (
        report.filter(F.col("category").isin(CATEGORIES))
        .groupBy("category", x_from.alias("x_from"), y_from.alias("y_from"))
        .agg(
            series_color().alias("color"),
            F.count("*").alias("decks"),
            F.sum("appearances").alias("appearances"),
            F.min_by("deck", report_order).alias("leading_deck"),
        )
    )


def scatter_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the chart points with their series, colour, size and tooltip."""
    source = Source(spark, source_dir)
    return build_chart_points(build_report(source.results, source.decks))


def scatter_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return binned chart data, for when there are too many points to plot individually."""
    source = Source(spark, source_dir)
    return bin_chart_points(build_report(source.results, source.decks))


def quadrant_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the two thresholds that divide the chart into quadrants."""
    return build_chart_dividers(deck_stats(spark, source_dir))

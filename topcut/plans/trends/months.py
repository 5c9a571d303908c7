"""Monthly deck rankings, diversity metrics and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.functions.dates import month_start, calendar_months_between
from topcut.operators.totals import (
    COUNT_COLUMNS,
    compute_deck_totals,
    with_top_rate,
    filter_min_appearances,
    drop_null_rows,
)
from topcut.sources.tables import Source


def compute_monthly_totals(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Aggregate appearances and top finishes by deck and month."""
    dated_results = drop_null_rows(results, "date").withColumn("month", month_start())
    return compute_deck_totals(dated_results, decks, "month").select(
        "month", "deck_name", *COUNT_COLUMNS
    )


def get_monthly_leaders(
    results: DataFrame, decks: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return each month's decks ranked ``max_rank`` or better; ties share a rank and are all kept.

    Spark also applies the rank limit before the shuffle, so a month's task receives only
    the top-ranked rows of each input partition.
    """
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("appearances"), F.desc("top_rate")
    )
    return (
        with_top_rate(filter_min_appearances(compute_monthly_totals(results, decks)))
        .withColumn("deck_rank", F.rank().over(rank_window))
        .filter(F.col("deck_rank") <= max_rank)
        .select("month", "deck_name", "deck_rank", *COUNT_COLUMNS, "top_rate")
    )


def compute_monthly_diversity(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Measure how evenly each month's appearances are distributed across decks.

    Decks with equal counts are grouped into one row. A month of n results has at most
    sqrt(2n) distinct counts, which bounds the window partition size.
    """
    histogram = (
        compute_monthly_totals(results, decks)
        .groupBy("month", F.col("appearances").alias("size"))
        .agg(F.count("*").alias("peers"))
    )
    appearances = F.col("size")
    deck_count = F.col("peers")
    month_total = F.col("field")
    month_window = Window.partitionBy("month")
    preceding_window = month_window.orderBy(appearances.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative = histogram.withColumns(
        {
            "field": F.sum(appearances * deck_count).over(month_window),
            "ahead": F.zeroifnull(
                F.sum(appearances * deck_count).over(preceding_window)
            ),
        }
    )
    share = appearances / month_total
    decks_to_reach_half = F.ceil((month_total / 2 - F.col("ahead")) / appearances)
    return cumulative.groupBy("month").agg(
        F.max(month_total).alias("appearances"),
        F.sum(deck_count).alias("decks"),
        F.max(100 * share).alias("leader_share"),
        F.sum(deck_count * share * share).alias("concentration"),
        F.exp(-F.sum(deck_count * share * F.ln(share))).alias("effective_decks"),
        F.sum(F.greatest(F.least(decks_to_reach_half, deck_count), F.lit(0))).alias(
            "decks_for_half"
        ),
    )


def compute_cohort_retention(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Group decks into cohorts by first month played and aggregate activity by age in months."""
    cohort = F.min("month").over(Window.partitionBy("deck_name"))
    totals_by_age = (
        compute_monthly_totals(results, decks)
        .withColumn("cohort", cohort)
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("age_months")
        )
        .agg(
            F.count("*").alias("active_decks"),
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
        )
    )
    cohort_size = (
        F.max("active_decks").over(Window.partitionBy("cohort")).alias("cohort_decks")
    )
    return with_top_rate(
        totals_by_age.select(
            "cohort", "age_months", cohort_size, "active_decks", *COUNT_COLUMNS
        )
    )


def monthly_top_decks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's top ten decks, ranked by appearances and then top rate."""
    source = Source(spark, source_dir)
    return get_monthly_leaders(source.results, source.decks)


def field_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deck diversity and concentration for each month."""
    source = Source(spark, source_dir)
    return compute_monthly_diversity(source.results, source.decks)


def deck_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and performance over time for each monthly cohort of new decks."""
    source = Source(spark, source_dir)
    return compute_cohort_retention(source.results, source.decks)

"""Recent popularity and performance metrics per deck.

Windows run over one deck's daily or weekly totals, so partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.functions import first_matching_label
from topcut.functions.dates import week_start
from topcut.functions.rates import percent
from topcut.operators.joins import match
from topcut.operators.totals import (
    COUNT_COLUMNS,
    DATE_COLUMNS,
    MIN_APPEARANCES,
    aggregate_deck_measures,
    compute_deck_totals,
    aggregate_results,
    with_top_rate,
    drop_null_rows,
)
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source


def compute_weekly_shares(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Compute each deck's share of appearances for every week it was played and the week before.

    ``previous_share`` is 0 if the previous week has only other decks, and null if it has none.
    """
    dated_results = drop_null_rows(results, "date").withColumn("week", week_start())
    deck_totals = materialize(
        compute_deck_totals(dated_results, decks, "week").drop(*DATE_COLUMNS)
    )
    week_totals = deck_totals.groupBy("week").agg(F.sum("appearances").alias("field"))
    previous_week_totals = week_totals.select(
        F.date_add("week", 7).alias("week"), F.col("field").alias("previous_field")
    )

    deck_window = Window.partitionBy("deck_name").orderBy("week")
    played_previous_week = F.lag("week").over(deck_window) == F.date_sub("week", 7)
    previous_count = F.when(
        played_previous_week, F.lag("appearances").over(deck_window)
    ).otherwise(0)
    return match(
        deck_totals.withColumn("previous", previous_count),
        week_totals.join(previous_week_totals, "week", "left"),
        ["week"],
    ).select(
        "week",
        "deck_name",
        *COUNT_COLUMNS,
        percent("appearances", "field").alias("share"),
        percent("previous", "previous_field").alias("previous_share"),
    )


def compute_rolling_stats(
    results: DataFrame, decks: DataFrame, days: int = 28
) -> DataFrame:
    """Compute counts and top rate over the trailing ``days``, ending on each date a deck was played."""
    deck_window = Window.partitionBy("deck_name").orderBy(F.unix_date("date"))
    trailing_window = deck_window.rangeBetween(1 - days, Window.currentRow)
    daily_totals = compute_deck_totals(drop_null_rows(results, "date"), decks, "date")
    return with_top_rate(
        daily_totals.select(
            "deck_name",
            "date",
            F.col("appearances").alias("day_appearances"),
            *(
                F.sum(column).over(trailing_window).alias(column)
                for column in COUNT_COLUMNS
            ),
        )
    )


def _exact_product(left: Column, right: Column) -> Column:
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def compare_periods(results: DataFrame, decks: DataFrame, days: int = 90) -> DataFrame:
    """Compare each deck's share of appearances in the latest ``days`` and the preceding ``days``."""
    known_ids = decks.select("deck_id").distinct()
    latest_date = (
        aggregate_results(results, "deck_id")
        .join(known_ids, "deck_id")
        .agg(F.max("last_seen"))
        .scalar()
    )
    period_results = results.filter(F.col("date") > F.date_sub(latest_date, 2 * days))
    counts = materialize(
        aggregate_deck_measures(
            period_results.withColumn(
                "is_recent", F.col("date") > F.date_sub(latest_date, days)
            ),
            decks,
            recent_rows=F.count_if("is_recent"),
            earlier_rows=F.count_if(~F.col("is_recent")),
        )
    )

    recent = F.col("recent_rows")
    earlier = F.col("earlier_rows")
    recent_total = F.col("field.recent")
    earlier_total = F.col("field.earlier")
    period_totals = counts.agg(
        F.struct(F.sum(recent).alias("recent"), F.sum(earlier).alias("earlier"))
    )
    scaled_delta = _exact_product(recent, earlier_total) - _exact_product(
        earlier, recent_total
    )
    trend = first_matching_label(
        new=earlier == 0,
        gone=recent == 0,
        rising=scaled_delta > 0,
        falling=scaled_delta < 0,
        otherwise="steady",
    )
    return (
        counts.filter(recent + earlier >= MIN_APPEARANCES)
        .withColumn("field", period_totals.scalar())
        .select(
            *counts.columns,
            percent(recent, recent_total).alias("recent_share"),
            percent(earlier, earlier_total).alias("earlier_share"),
            trend.alias("trend"),
        )
    )


def weekly_deck_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each deck's weekly share of appearances."""
    source = Source(spark, source_dir)
    return compute_weekly_shares(source.results, source.decks)


def rolling_top_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each deck's top-4 rate over a rolling 28-day window."""
    source = Source(spark, source_dir)
    return compute_rolling_stats(source.results, source.decks)


def deck_risers_fallers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each deck's popularity trend by comparing the latest 90 days with the previous 90."""
    source = Source(spark, source_dir)
    return compare_periods(source.results, source.decks)

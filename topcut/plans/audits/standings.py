"""Audit the completeness of tournament standings and profile late-arriving results."""

from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from topcut.functions import first_matching_label, sum_if
from topcut.functions.dates import DEADLINE_DAYS, load_delay_days, month_start
from topcut.functions.rates import made_cut
from topcut.operators.ordering import exact_quantile
from topcut.operators.spreading import (
    apply_with_skew_split,
    detect_skew,
    repartition_by_size,
)
from topcut.operators.totals import drop_null_rows
from topcut.sources.tables import Source


def _aggregate_standings(results: DataFrame, fits: bool) -> DataFrame:
    """Aggregate per-player and per-position row counts for each tournament."""

    def group_counts_by(column: str) -> GroupedData:
        partition_keys = ["tournament_id"] if fits else ["tournament_id", column]
        counts = (
            repartition_by_size(results, *partition_keys)
            .groupBy("tournament_id", column)
            .count()
        )
        return counts.groupBy("tournament_id")

    by_player = group_counts_by("player_id").agg(
        sum_if(F.isnotnull("player_id"), "count").alias("member_rows"),
        F.count("player_id").alias("players"),
    )
    by_position = group_counts_by("position").agg(
        F.sum("count").alias("result_rows"),
        sum_if(made_cut(), "count").alias("top_rows"),
        sum_if(F.col("position") >= 1, "count").alias("placed_rows"),
        F.count("position").alias("positions"),
        F.max("position").alias("last_position"),
    )
    return by_player.join(by_position, "tournament_id")


def check_standings(results: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return one row per tournament in either input, with its first failed check as ``status``."""
    tournament_results = drop_null_rows(results, "tournament_id")
    standings_stats = apply_with_skew_split(
        tournament_results,
        detect_skew(tournament_results, "tournament_id"),
        _aggregate_standings,
    )
    tournament_dim = tournaments.select(
        "tournament_id", "entrants", F.lit(True).alias("registered")
    )
    row_count = F.col("result_rows")
    last_position = F.col("last_position")
    entrants = F.col("entrants")
    status = first_matching_label(
        no_results=row_count == 0,
        unregistered=F.isnull("registered"),
        repeated_player=F.col("players") < F.col("member_rows"),
        bad_position=(F.col("placed_rows") < row_count) | (last_position > entrants),
        shared_position=F.col("positions") < row_count,
        gap=last_position > row_count,
        partial=row_count < entrants,
        otherwise="ok",
    )
    count_columns = ["result_rows", "top_rows", "players"]
    return (
        standings_stats.join(tournament_dim, "tournament_id", "full")
        .fillna(0, count_columns)
        .select("tournament_id", *count_columns, "entrants", status.alias("status"))
    )


def profile_load_delays(
    results: DataFrame, deadline_days: int = DEADLINE_DAYS
) -> DataFrame:
    """Compute exact load delay statistics, in days, for each event month."""
    delay_counts = (
        drop_null_rows(results, "date")
        .groupBy(month_start().alias("month"), load_delay_days().alias("delay"))
        .agg(F.count("*").alias("rows"))
    )
    # Each window partition has one row per distinct delay, regardless of the month's result count.
    month_window = Window.partitionBy("month")
    cumulative_counts = delay_counts.withColumns(
        {
            "running_total": F.sum("rows").over(month_window.orderBy("delay")),
            "total": F.sum("rows").over(month_window),
        }
    )
    return cumulative_counts.groupBy("month").agg(
        F.sum("rows").alias("result_rows"),
        sum_if(F.col("delay") < 0, "rows").alias("early_rows"),
        sum_if(F.col("delay") > deadline_days, "rows").alias("late_rows"),
        exact_quantile("delay", Fraction(1, 2)).alias("median_delay"),
        exact_quantile("delay", Fraction(95, 100)).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def standings_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each tournament's standings for gaps and for positions that distort top-4 counts."""
    source = Source(spark, source_dir)
    return check_standings(source.results, source.tournaments)


def late_results_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report load delays by month to show when a month's metrics can be considered final."""
    return profile_load_delays(Source(spark, source_dir).results)

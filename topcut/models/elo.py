"""Player Elo ratings, updated monthly from pairwise comparisons of tournament standings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.functions.dates import month_start
from topcut.operators.joins import match
from topcut.operators.matchups import against_field
from topcut.operators.spreading import (
    apply_with_skew_split,
    detect_skew,
    repartition_by_size,
    with_group_aggregates,
)
from topcut.operators.standings import with_standing
from topcut.operators.totals import drop_null_rows
from topcut.sources.scratch import materialize, make_scratch_path
from topcut.sources.tables import Source

INITIAL_RATING = 1500.0
K_FACTOR = 32.0

# A rating lead of this many points corresponds to 10:1 odds of winning.
ELO_SCALE = 400

TOLERANCE = 1e-12
NO_NEXT_MONTH = 2**31 - 1


def _build_entries(results: DataFrame, fits: bool) -> DataFrame:
    """Return one row per rated tournament and player, with ``month`` in days since the epoch."""
    partitioned = repartition_by_size(results, "tournament_id") if fits else results
    best_positions = partitioned.groupBy("tournament_id", "player_id").agg(
        F.min("position").alias("position"), F.min("date").alias("date")
    )
    month = F.unix_date(month_start("first_day")).alias("month")
    return (
        with_group_aggregates(
            best_positions,
            ["tournament_id"],
            fits,
            first_day=F.min("date"),
            players=F.count("*"),
        )
        .filter("players > 1")
        .select("tournament_id", "player_id", "position", month)
    )


def _with_next_month(entries: DataFrame, fits: bool) -> DataFrame:
    """Add the player's next rated month to each entry, or ``NO_NEXT_MONTH`` if there is none."""
    later_months = Window.partitionBy("player_id").orderBy(F.desc("month"))
    later_months = later_months.rangeBetween(Window.unboundedPreceding, -1)
    next_month = F.coalesce(F.min("month").over(later_months), F.lit(NO_NEXT_MONTH))
    if fits:
        return repartition_by_size(entries, "player_id").withColumn(
            "next_month", next_month
        )
    months = (
        entries.select("player_id", "month")
        .distinct()
        .withColumn("next_month", next_month)
    )
    return match(entries, months, ["player_id", "month"])


def _compute_score_residuals(rated: DataFrame, fits: bool) -> DataFrame:
    """Compute each entry's mean actual minus expected score, with one ``part`` per opponent bucket."""
    partitioned = rated.repartition("tournament_id") if fits else rated
    log_strength = F.zeroifnull("gain") * (math.log(10) / ELO_SCALE)
    participants = partitioned.withColumns(
        {"weight": F.lit(1), "log_strength": log_strength}
    )

    # The score is wins plus half the draws against all players, including a draw against oneself.
    player_count = F.expr("ahead + level + behind")
    score = F.expr("behind + level / 2")
    opponent_share = F.col("opponents") / player_count
    residual = (score * opponent_share - F.col("expected_wins")) / (player_count - 1)
    return against_field(
        with_standing(participants, fits), ["tournament_id"], TOLERANCE, fits
    ).select(
        "player_id",
        "next_month",
        "gain",
        opponent_share.alias("part"),
        residual.alias("surprise"),
    )


def _update_monthly_ratings(
    ratings: DataFrame, entries: DataFrame, k_factor: float, skew_filter: Column | None
) -> DataFrame:
    """Compute end-of-month ratings for the month's players from their start-of-month ratings."""
    rated = entries.join(ratings.hint("shuffle_hash"), "player_id", "left")
    gain = F.zeroifnull(F.max("gain")) + k_factor * F.sum("surprise")
    return (
        apply_with_skew_split(rated, skew_filter, _compute_score_residuals)
        .groupBy("player_id", "next_month")
        .agg(
            F.round(F.sum("part")).cast("long").alias("tournaments"), gain.alias("gain")
        )
    )


def build_rating_history(results: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Return one row per player and active month, with the cumulative rating change as ``gain``.

    A tournament changes a rating by ``k_factor`` times the actual minus expected score, averaged
    over opponents. Months run sequentially, each distributed across the cluster. Each month
    appends only its active players, keyed and sorted by the month that next reads their rating.
    """
    results = drop_null_rows(results, "tournament_id", "player_id", "position", "date")
    skew_filter = detect_skew(results, "tournament_id")
    entries = apply_with_skew_split(results, skew_filter, _build_entries)
    entries = apply_with_skew_split(
        entries, detect_skew(results, "player_id"), _with_next_month
    )
    entries = materialize(entries, partition_by=["month"])
    months = entries.groupBy("month").agg(
        F.bool_or(F.lit(False) if skew_filter is None else skew_filter)
    )

    spark = results.sparkSession
    path = make_scratch_path(spark, "ratings")
    history = entries.selectExpr(
        "player_id", "next_month", "0L tournaments", "0e0 gain"
    ).limit(0)
    for month, has_skew in sorted(months.collect()):
        previous_ratings = history.filter(F.col("next_month") == month).select(
            "player_id", "gain"
        )
        month_entries = entries.filter(F.col("month") == month)
        new_ratings = _update_monthly_ratings(
            previous_ratings, month_entries, k_factor, skew_filter if has_skew else None
        )
        new_ratings.sortWithinPartitions("next_month").write.parquet(
            path, mode="append"
        )
        history = spark.read.schema(history.schema).parquet(path)

    # Window partitions stay small: a player has one row per month, however much they played.
    player_window = Window.partitionBy("player_id").orderBy("next_month")
    peak = F.greatest(F.max("gain").over(player_window), F.lit(0.0))
    cumulative_columns = {
        "tournaments": F.sum("tournaments").over(player_window),
        "peak": peak,
    }
    return repartition_by_size(history, "player_id").withColumns(cumulative_columns)


def rate_players(results: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Return each player's rated tournament count, final rating and peak rating."""
    final_ratings = build_rating_history(results, k_factor).filter(
        F.col("next_month") == NO_NEXT_MONTH
    )
    return final_ratings.select(
        "player_id",
        "tournaments",
        (INITIAL_RATING + F.col("gain")).alias("rating"),
        (INITIAL_RATING + F.col("peak")).alias("peak_rating"),
    )


def player_elo_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return player Elo ratings, updated monthly from tournament standings."""
    return rate_players(Source(spark, source_dir).results)

"""Measure the reliability of each deck's conversion rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import first_matching_label
from topcut.functions.rates import top_rate, wilson_interval
from topcut.operators.joins import match
from topcut.operators.ordering import with_running_total
from topcut.operators.quadrants import RATE_THRESHOLD
from topcut.operators.totals import (
    COUNT_COLUMNS,
    compute_deck_totals,
    filter_min_appearances,
)
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

RANK_BLOCKS_PER_POINT = 100


def rank_by_confidence(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Compute the 95% Wilson interval for each deck's rate and rank decks by its lower bound.

    Many decks have identical counts, so the distinct lower bounds are ranked and joined back.
    """
    lower, upper = wilson_interval("top_count", "appearances")
    intervals = materialize(
        filter_min_appearances(compute_deck_totals(results, decks)).select(
            "deck_name",
            *COUNT_COLUMNS,
            lower.alias("rate_low"),
            upper.alias("rate_high"),
        )
    )
    sort_key = -F.col("rate_low")
    ranks = with_running_total(
        intervals.groupBy("rate_low").agg(F.count("*").alias("peers")),
        keys=[],
        order=sort_key,
        weight="peers",
        block=F.floor(sort_key * RANK_BLOCKS_PER_POINT),
    ).select(
        "rate_low", (F.col("running_total") - F.col("peers") + 1).alias("deck_rank")
    )
    verdict = first_matching_label(
        strong=F.col("rate_low") >= RATE_THRESHOLD,
        weak=F.col("rate_high") < RATE_THRESHOLD,
        otherwise="unsure",
    )
    return match(intervals, ranks, ["rate_low"]).select(
        *intervals.columns, verdict.alias("verdict"), "deck_rank"
    )


def compute_player_dependence(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Return each deck's most frequent player, and the deck's rate with and without them."""
    player_totals = compute_deck_totals(results, decks, "player_id")
    sort_key = F.when(
        F.isnotnull("player_id"), F.struct(-F.col("appearances"), "player_id")
    )
    deck_totals = player_totals.groupBy("deck_name").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.count("player_id").alias("players"),
        F.min_by(F.struct("player_id", *COUNT_COLUMNS), sort_key).alias("main"),
    )
    other_counts = {
        name: F.col(name) - F.zeroifnull(f"main.{name}") for name in COUNT_COLUMNS
    }
    return filter_min_appearances(deck_totals).select(
        "deck_name",
        "appearances",
        "players",
        F.col("main.player_id").alias("main_player_id"),
        F.zeroifnull("main.appearances").alias("main_appearances"),
        top_rate().alias("top_rate"),
        top_rate(**other_counts).alias("rest_top_rate"),
    )


def top_rate_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank decks by the lower confidence bound of their top-4 rate, to discount small samples."""
    source = Source(spark, source_dir)
    return rank_by_confidence(source.results, source.decks)


def deck_player_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much each deck's record depends on its most frequent player."""
    source = Source(spark, source_dir)
    return compute_player_dependence(source.results, source.decks)

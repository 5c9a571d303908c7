"""Estimate distinct counts, quantiles and frequent items using mergeable sketches."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.deck_keys import DeckKeys
from topcut.operators.ordering import exact_quantile, with_running_total
from topcut.operators.spreading import group_by_salted_keys, repartition_by_size
from topcut.operators.totals import (
    MIN_APPEARANCES,
    join_deck_names,
    count_deck_listings,
    filter_min_appearances,
    drop_null_rows,
)
from topcut.sources.tables import Source

# 2**14 registers give distinct counts a standard error of 0.8%. Small sets are counted exactly.
HLL_BITS = 14
DISTINCT_COUNT_COLUMNS = {"players": "player_id", "tournaments": "tournament_id"}

QUANTILES = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "p90": Fraction(9, 10)}
FINISH_BLOCKS = 64

# Tracking this many items bounds the count error at 0.035% of the year's rows.
MAX_ITEMS_TRACKED = 10_000
COUNT_ERROR = 3.5 / MAX_ITEMS_TRACKED

TASKS_PER_MERGE = 1000


def _sketch_merge_key() -> Column:
    """Return a grouping key for a two-stage merge, so no single task receives every sketch."""
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE)


def estimate_distinct_counts(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Estimate each deck's distinct players and tournaments from per-id HyperLogLog sketches."""
    sketches_by_id = results.groupBy("deck_id", _sketch_merge_key()).agg(
        F.count("*").alias("rows"),
        *(
            F.hll_sketch_agg(column, HLL_BITS).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    return filter_min_appearances(
        sketches_by_id.join(count_deck_listings(decks), "deck_id")
        .groupBy("deck_name")
        .agg(
            F.sum(F.col("rows") * F.col("copies")).alias("appearances"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def estimate_finish_quantiles(
    results: DataFrame, decks: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Compute quantiles of each deck's position as a fraction of the registered entrants.

    The fractions have low cardinality, so pre-aggregating by deck id reduces the results as a
    sketch would before the join to the decks. Quantiles computed from these counts are exact.
    """
    deck_keys = DeckKeys(decks)
    finishes = (
        results.join(tournaments.hint("shuffle_hash"), "tournament_id")
        .filter(F.col("position").between(1, F.col("entrants")))
        .select("deck_id", F.try_divide("position", "entrants").alias("finish"))
    )
    counts_by_id = group_by_salted_keys(finishes, "deck_id", "finish").count()
    counts = (
        repartition_by_size(deck_keys.keyed(counts_by_id), "deck_key", "finish")
        .groupBy("deck_key", "finish")
        .agg(F.sum(F.col("count") * F.col("copies")).alias("rows"))
    )
    block = F.floor(F.col("finish") * FINISH_BLOCKS)
    quantiles = (
        with_running_total(counts, ["deck_key"], "finish", "rows", block)
        .groupBy("deck_key")
        .agg(
            F.sum("rows").alias("finishes"),
            *(
                exact_quantile("finish", prob).alias(name)
                for name, prob in QUANTILES.items()
            ),
        )
        .filter(F.col("finishes") >= MIN_APPEARANCES)
    )
    return deck_keys.named(quantiles, deck_name="deck_key")


def estimate_frequent_decks(
    results: DataFrame, decks: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find decks with at least ``min_share`` of a year's results, using a frequent-items sketch.

    There are no false negatives, but a deck that falls short by less than twice
    ``COUNT_ERROR`` may be included.
    """
    if min_share <= 2 * COUNT_ERROR:
        raise ValueError(
            f"Shares up to {2 * COUNT_ERROR:.2%} are within the sketch's error"
        )
    cutoff = min_share - COUNT_ERROR
    k = min(math.ceil(1 / (cutoff - COUNT_ERROR)), MAX_ITEMS_TRACKED)
    sketch = F.expr(f"approx_top_k_accumulate(deck_name, {MAX_ITEMS_TRACKED})")
    top_decks = F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {k})")
    return (
        join_deck_names(drop_null_rows(results, "date"), drop_null_rows(decks, "deck"))
        .groupBy(F.year("date").alias("year"), _sketch_merge_key())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("year")
        .agg(top_decks.alias("leaders"), F.sum("rows").alias("year_rows"))
        .select(
            "year", F.inline("leaders").alias("deck_name", "appearances"), "year_rows"
        )
        .filter(F.col("appearances") >= cutoff * F.col("year_rows"))
    )


def approx_deck_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate deck popularity as distinct players and tournaments, ignoring repeat entries."""
    source = Source(spark, source_dir)
    return estimate_distinct_counts(source.results, source.decks)


def approx_finish_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the p10, p50 and p90 of each deck's position relative to tournament size."""
    source = Source(spark, source_dir)
    return estimate_finish_quantiles(source.results, source.decks, source.tournaments)


def approx_popular_decks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each year's most played decks without keeping a count for every deck."""
    source = Source(spark, source_dir)
    return estimate_frequent_decks(source.results, source.decks)

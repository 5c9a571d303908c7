"""Separate deck effects from player effects using two-way ridge regression."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.rates import percent
from topcut.operators.deck_keys import DeckKeys
from topcut.operators.fixed_point import solve
from topcut.operators.joins import match
from topcut.operators.shards import Shards, places
from topcut.operators.spreading import detect_skew
from topcut.operators.totals import COUNT_COLUMNS, sum_counts, drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source


def _fit_players_in_shard(
    cells: pa.Table, decks: pa.Table, mean: float, penalty: float
) -> pa.Table:
    """Fit a shard's player effects given the deck effects, and sum ``skill`` and ``pull`` per deck."""
    deck_idx = places(cells["deck_key"], decks["deck_key"])
    player_idx = (
        cells["player_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    appearances, top_counts = (cells[name].to_numpy() for name in COUNT_COLUMNS)
    denominator = np.bincount(player_idx, appearances) + penalty
    skill = (
        np.bincount(
            player_idx,
            top_counts - appearances * (mean + decks["value"].to_numpy()[deck_idx]),
        )
        / denominator
    )
    sums = [
        np.bincount(deck_idx, appearances * values[player_idx], len(decks))
        for values in (skill, penalty / denominator)
    ]
    return pa.table([decks["deck_key"], *sums], names=["deck_key", "skill", "pull"])


def _fit_skewed_players(
    cells: DataFrame, decks: DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Return unaggregated ``skill`` and ``pull`` terms for players with too many decks for one task."""
    appearances = F.col("appearances")
    denominator = F.sum(appearances) + penalty
    skill = (
        F.sum(F.col("top_count") - appearances * (mean + F.col("value"))) / denominator
    )
    players = cells.join(decks, "deck_key").groupBy("player_id")
    players = players.agg(skill.alias("skill"), (penalty / denominator).alias("pull"))
    terms = ((appearances * F.col(name)).alias(name) for name in ("skill", "pull"))
    return match(cells, players, ["player_id"]).select("deck_key", *terms)


def fit_effects(
    results: DataFrame,
    decks: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each deck's raw top-cut rate and its expected rate for an average player.

    The probability of making the cut is modelled as the overall mean plus a deck effect and a
    player effect; ``penalty`` shrinks the effects towards zero. Each iteration fits the player
    effects given the deck effects, then the reverse. Player results stay in their shards, and
    only deck-level values are shuffled.
    """
    keys = DeckKeys(decks)
    cells = keys.totals(drop_null_rows(results, "player_id"), "player_id")
    cells = materialize(cells.select("deck_key", "player_id", *COUNT_COLUMNS))
    totals = materialize(sum_counts(cells, "deck_key"))
    mean = totals.agg(F.zeroifnull(F.sum("top_count") / F.sum("appearances"))).first()[
        0
    ]

    appearances = F.col("appearances")
    residual = F.col("top_count") - mean * F.col("appearances")
    denominator = appearances + penalty
    skew_filter = detect_skew(cells, "player_id")
    shards = Shards(
        cells if skew_filter is None else cells.filter(~skew_filter),
        ["player_id"],
        "deck_key",
    )

    def with_player_sum(estimates: DataFrame, column: str) -> DataFrame:
        deck_effects = estimates.select("deck_key", "value")
        fit = partial(_fit_players_in_shard, mean=mean, penalty=penalty)
        partial_sums = shards.ask(
            shards.to_nodes(deck_effects),
            fit,
            "deck_key long, skill double, pull double",
        )
        if skew_filter is not None:
            partial_sums = partial_sums.union(
                _fit_skewed_players(
                    cells.filter(skew_filter), deck_effects, mean, penalty
                )
            )
        return estimates.join(
            partial_sums.groupBy("deck_key").agg(F.sum(column).alias(column)),
            "deck_key",
        )

    def update_deck_effects(estimates: DataFrame) -> DataFrame:
        target = (residual - F.col("skill")) / denominator
        return (
            with_player_sum(estimates, "skill")
            .withColumn("target", target)
            .drop("skill")
        )

    # Each iteration reduces the maximum error by at least the fraction ``grip``, giving an error bound.
    min_rate = F.greatest(F.min(F.abs(mean + F.col("target"))), F.lit(1e-6))
    converged = F.max(F.abs("gap") / F.col("grip")) <= tolerance * min_rate
    with shards:
        initial = with_player_sum(
            totals.withColumn("value", residual / denominator), "pull"
        )
        initial = initial.withColumn(
            "grip", (F.col("pull") + penalty) / denominator
        ).drop("pull")
        fitted = solve(materialize(initial), update_deck_effects, converged)
    rates = fitted.select(
        "deck_key",
        "appearances",
        percent("top_count", "appearances").alias("raw_rate"),
        (100 * (mean + F.col("value"))).alias("adjusted_rate"),
    )
    return keys.named(rates, deck_name="deck_key")


def deck_effect_net_of_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deck's top-4 rate, adjusted for the skill of its players."""
    source = Source(spark, source_dir)
    return fit_effects(source.results, source.decks)

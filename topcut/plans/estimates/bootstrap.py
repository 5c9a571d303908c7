"""Poisson cluster bootstrap of the sampling error in deck conversion rates.

Finishes within a tournament are not independent, so whole tournaments are resampled. In each
resample, a tournament gets a Poisson(1) weight derived deterministically from its id. The
resamples are therefore consistent across tasks and retries without any shared state.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.hashing import splitmix64
from topcut.functions.rates import percent
from topcut.operators.deck_keys import DeckKeys
from topcut.operators.joins import match
from topcut.operators.quadrants import RATE_THRESHOLD
from topcut.operators.spreading import estimate_partition_count
from topcut.operators.totals import COUNT_COLUMNS, sum_counts, drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

TOURNAMENTS_PER_SLICE = 20_000


def generate_resample_weights(
    tournament_ids: np.ndarray, resamples: int, seed: int
) -> np.ndarray:
    """Generate Poisson(1) weights with one row per tournament and one column per resample."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    # Each 64-bit hash provides 16-bit draws for four resamples.
    streams = splitmix64(
        np.arange(math.ceil(resamples / 4), dtype=np.uint64) + (seed << 32)
    )
    draws = splitmix64(
        splitmix64(tournament_ids.astype(np.uint64))[:, None] ^ streams
    ).view(np.uint16)
    return inverse_cdf[draws[:, :resamples]]


def _sum_resampled_counts(
    batches: Iterator[pa.RecordBatch], resamples: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Sum the weighted counts per resample over consecutive rows with the same deck key."""
    for batch in batches:
        deck_keys = batch["deck_key"].to_numpy()
        group_starts = np.flatnonzero(np.diff(deck_keys, prepend=-1))
        weights = generate_resample_weights(
            batch["tournament_id"].to_numpy(), resamples, seed
        )
        sums = {
            column: np.add.reduceat(
                weights * batch[column].to_numpy()[:, None], group_starts
            ).ravel()
            for column in COUNT_COLUMNS
        }
        yield pa.record_batch(
            {
                "deck_key": np.repeat(deck_keys[group_starts], resamples),
                "resample": np.tile(np.arange(resamples), len(group_starts)),
                **sums,
            }
        )


def bootstrap_rates(
    results: DataFrame,
    decks: DataFrame,
    min_tournaments: int = 30,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the conversion rate of each deck with at least ``min_tournaments`` tournaments.

    Return the observed rate, its standard error and the share of resamples that meet the
    rate threshold.
    """
    keys = DeckKeys(decks)
    tournament_totals = keys.totals(
        drop_null_rows(results, "tournament_id"), "tournament_id"
    )
    tournament_totals = materialize(
        tournament_totals.select("deck_key", "tournament_id", *COUNT_COLUMNS)
    )
    observed = (
        tournament_totals.groupBy("deck_key")
        .agg(
            F.count("*").alias("tournaments"),
            percent(F.sum("top_count"), F.sum("appearances")).alias("rate"),
        )
        .filter(F.col("tournaments") >= min_tournaments)
    )

    # Repartition by deck, salting the keys of popular decks to avoid skew.
    num_salt_buckets = F.ceil(F.col("tournaments") / TOURNAMENTS_PER_SLICE)
    num_partitions = estimate_partition_count(tournament_totals, growth=2)
    partial_counts = (
        match(tournament_totals, observed.hint("shuffle_hash"), ["deck_key"])
        .repartition(
            num_partitions,
            "deck_key",
            F.pmod(F.xxhash64("tournament_id"), num_salt_buckets),
        )
        .select(*tournament_totals.columns)
        .sortWithinPartitions("deck_key")
        .mapInArrow(
            partial(_sum_resampled_counts, resamples=resamples, seed=seed),
            "deck_key long, resample long, appearances long, top_count long",
        )
    )
    rate = percent("top_count", "appearances")
    bootstrap_stats = (
        sum_counts(
            partial_counts.repartition(num_partitions, "deck_key"),
            "deck_key",
            "resample",
        )
        .groupBy("deck_key")
        .agg(
            F.round(F.stddev(rate), 9).alias("std_error"),
            F.avg((rate >= RATE_THRESHOLD).cast("int")).alias("strong_share"),
        )
    )
    return keys.named(observed.join(bootstrap_stats, "deck_key"), deck_name="deck_key")


def top_rate_bootstrap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate rate uncertainty around the 50% threshold for decks with 30 or more tournaments."""
    source = Source(spark, source_dir)
    return bootstrap_rates(source.results, source.decks)

"""Recommend new decks to each player based on what similar players play.

This is a mixture model: each cluster (the ``taste`` column) is a distribution over all decks, and
each player is assigned to the cluster that maximises the likelihood of their history. Clusters and
assignments are fitted alternately (classification EM), at a cost linear in the size of the history.
A player gets their cluster's highest-ranked decks that they have not played, however low those rank.
"""

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.operators.deck_keys import DeckKeys
from topcut.operators.joins import match
from topcut.operators.ordering import with_row_number
from topcut.operators.shards import Shards, places
from topcut.operators.spreading import detect_skew
from topcut.operators.totals import deduplicate_decks, drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

CUTOFF = date(2024, 7, 1)
INTERACTION_KEY = ["player_id", "deck_key"]

NUM_CLUSTERS = 16
NUM_ITERATIONS = 6
HALF_LIFE_DAYS = 180

# The weight of an interaction before any decay. Integer weights keep sums and ties deterministic.
MAX_RECENCY_WEIGHT = 10_000

# Each cluster's prior is this many full-weight plays, distributed over decks by overall popularity.
PRIOR_PLAYS = 300

RANKS_PER_BLOCK = 1024
BINS_PER_DOUBLING = 8


def _build_interactions(results: DataFrame, keys: DeckKeys, cutoff: date) -> DataFrame:
    """Return player-deck interactions before ``cutoff``, weighted by the last play's ``recency``."""
    training = drop_null_rows(results, "player_id").filter(F.col("date") < cutoff)
    half_lives = F.datediff(F.lit(cutoff), "last_seen") / HALF_LIFE_DAYS
    recency = (F.floor(MAX_RECENCY_WEIGHT * F.pow(0.5, half_lives)) + 1).alias(
        "recency"
    )
    fits = detect_skew(training, "player_id") is None
    return keys.totals(training, "player_id", fits=fits).select(
        *INTERACTION_KEY, recency
    )


def _cluster_array_sql(template: str, tastes: int) -> str:
    return f"array({', '.join(template.format(cluster) for cluster in range(tastes))})"


def _compute_deck_support(
    labelled_plays: DataFrame, tastes: int
) -> tuple[DataFrame, list[int]]:
    """Return each deck's per-cluster ``support`` and its ``prior``, and each cluster's total of both."""
    support = F.expr(
        _cluster_array_sql("sum(if(taste = {}, recency, 0))", tastes)
    ).alias("support")
    popularity = F.sum("recency").alias("prior")
    decks = materialize(labelled_plays.groupBy("deck_key").agg(support, popularity))
    totals = decks.selectExpr(
        _cluster_array_sql("zeroifnull(sum(support[{}]))", tastes)
    ).first()[0]
    prior = F.col("prior") * (PRIOR_PLAYS * MAX_RECENCY_WEIGHT / max(sum(totals), 1))
    return decks.withColumn("prior", prior), [
        total + PRIOR_PLAYS * MAX_RECENCY_WEIGHT for total in totals
    ]


def _assign_clusters(
    labelled_plays: DataFrame, decks: DataFrame, totals: list[int]
) -> DataFrame:
    """Assign each player to their most likely cluster.

    A player's own plays are excluded from the support; otherwise assignments would never change.
    """
    probability_sql = (
        "(support[{0}] - if(taste = {0}, recency, 0) + prior) / totals[{0}]"
    )
    log_likelihoods = F.expr(
        _cluster_array_sql(f"sum(floor(recency * ln({probability_sql})))", len(totals))
    )
    return (
        labelled_plays.join(decks.withColumn("totals", F.lit(totals)), "deck_key")
        .groupBy("player_id")
        .agg(log_likelihoods.alias("likelihoods"))
        .selectExpr(
            "player_id",
            "array_position(likelihoods, array_max(likelihoods)) - 1 AS taste",
        )
    )


def _label_plays_in_shard(plays: pa.Table, players: pa.Table) -> pa.Table:
    """Label each play in a shard with its player's cluster, as ``taste``."""
    clusters = players["taste"].take(places(plays["player_id"], players["player_id"]))
    return plays.select([*INTERACTION_KEY, "recency"]).append_column("taste", clusters)


def _assign_clusters_in_shard(
    plays: pa.Table, sent: pa.Table, totals: list[int]
) -> pa.Table:
    """Run the equivalent of ``_assign_clusters`` on a shard; ``sent`` holds its player and deck rows."""
    players, decks = (sent.filter(sent[key].is_valid()) for key in INTERACTION_KEY)
    player_idx = places(plays["player_id"], players["player_id"])
    deck_idx = places(plays["deck_key"], decks["deck_key"])
    support = (
        decks["support"].combine_chunks().flatten().to_numpy().reshape(-1, len(totals))
    )
    recency = plays["recency"].to_numpy()
    current_cluster = players["taste"].to_numpy()[player_idx]
    prior = decks["prior"].to_numpy()[deck_idx]
    log_likelihoods = []
    for cluster, total in enumerate(totals):
        probability = (
            support[deck_idx, cluster] - recency * (current_cluster == cluster) + prior
        ) / total
        log_likelihoods.append(
            np.bincount(
                player_idx, np.floor(recency * np.log(probability)), len(players)
            )
        )
    return pa.table(
        {"player_id": players["player_id"], "taste": np.argmax(log_likelihoods, axis=0)}
    )


def _fit_clusters(
    interactions: DataFrame, players: DataFrame, tastes: int, passes: int
) -> tuple[DataFrame, DataFrame]:
    """Iteratively reassign ``players`` to clusters; return the assignments and deck support.

    Interactions stay in their shards, except for players with too many decks for one task.
    """
    skew_filter = detect_skew(interactions, "player_id")
    not_skewed = F.lit(True) if skew_filter is None else ~skew_filter
    with Shards(interactions.filter(not_skewed), ["player_id"], "deck_key") as shards:
        for iteration in range(passes + 1):
            sharded_players = shards.to_groups(players.filter(not_skewed))
            schema = "player_id long, deck_key long, recency long, taste long"
            labelled_plays = shards.ask(sharded_players, _label_plays_in_shard, schema)
            if skew_filter is not None:
                skewed_plays = match(
                    interactions.filter(skew_filter),
                    players.filter(skew_filter),
                    ["player_id"],
                )
                labelled_plays = labelled_plays.unionByName(skewed_plays)
            decks, totals = _compute_deck_support(labelled_plays, tastes)
            if iteration == passes:
                break
            shard_inputs = sharded_players.unionByName(
                shards.to_nodes(decks), allowMissingColumns=True
            )
            assign = partial(_assign_clusters_in_shard, totals=totals)
            players = shards.ask(shard_inputs, assign, "player_id long, taste long")
            if skew_filter is not None:
                players = players.union(_assign_clusters(skewed_plays, decks, totals))
            players = materialize(players)
    return players, decks


def _rank_decks_by_cluster(decks: DataFrame, max_rank: int) -> DataFrame:
    """Rank the decks in each cluster down to at least ``max_rank``, the most any player can need.

    A histogram of a few hundred score bins is used to prune lower-ranked decks before sorting.
    """
    scored = decks.select(
        "deck_key", "prior", F.posexplode("support").alias("taste", "support")
    )
    score = F.col("support") + F.col("prior")
    scored = scored.withColumn("grade", F.floor(BINS_PER_DOUBLING * F.log2(score)))
    cluster_window = Window.partitionBy("taste").orderBy(F.desc("grade"))
    top_bins = materialize(
        scored.groupBy("taste", "grade")
        .count()
        .withColumn("above", F.sum("count").over(cluster_window) - F.col("count"))
        .filter(F.col("above") < max_rank)
    )
    candidates = scored.join(F.broadcast(top_bins), ["taste", "grade"], "left_semi")
    numbered = materialize(
        with_row_number(candidates, "number", "taste", score.desc(), "deck_key")
    )
    cluster_offsets = numbered.groupBy("taste").agg(F.min("number").alias("best"))
    ranked = match(numbered, cluster_offsets, ["taste"])
    return ranked.selectExpr("taste", "deck_key", "number - best + 1 AS rank")


def recommend(
    results: DataFrame,
    decks: DataFrame,
    cutoff: date = CUTOFF,
    top_k: int = 5,
    tastes: int = NUM_CLUSTERS,
    passes: int = NUM_ITERATIONS,
) -> DataFrame:
    """Recommend ``top_k`` unplayed decks, ranked best first, to each player seen before ``cutoff``."""
    keys = DeckKeys(deduplicate_decks(decks))
    interactions = materialize(_build_interactions(results, keys, cutoff))
    rank_limits = materialize(
        interactions.groupBy("player_id").agg((F.count("*") + top_k).alias("depth"))
    )
    max_rank = rank_limits.agg(F.zeroifnull(F.max("depth"))).first()[0]
    initial_cluster = F.pmod(F.xxhash64("player_id"), F.lit(tastes)).alias("taste")
    players = rank_limits.select("player_id", initial_cluster)
    players, deck_support = _fit_clusters(interactions, players, tastes, passes)

    # Explode ranks in blocks so that no row holds a large array. Spark's size estimate ignores
    # the exploded rows, so the merge hint prevents it from broadcasting them.
    block_starts = F.sequence(F.lit(1), "depth", F.lit(RANKS_PER_BLOCK))
    block_end = F.least(F.col("first") + RANKS_PER_BLOCK - 1, "depth")
    recommendations = (
        players.join(rank_limits, "player_id")
        .withColumn("first", F.explode(block_starts))
        .withColumn("rank", F.explode(F.sequence("first", block_end)))
        .hint("merge")
        .join(_rank_decks_by_cluster(deck_support, max_rank), ["taste", "rank"])
        .join(interactions, INTERACTION_KEY, "left_anti")
        .withColumn(
            "pick", F.row_number().over(Window.partitionBy("player_id").orderBy("rank"))
        )
        .filter(F.col("pick") <= top_k)
    )
    return keys.named(
        recommendations.select("player_id", "pick", "deck_key"), deck_name="deck_key"
    )


def deck_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend five unplayed decks to each player, training on results before July 2024."""
    source = Source(spark, source_dir)
    return recommend(source.results, source.decks)

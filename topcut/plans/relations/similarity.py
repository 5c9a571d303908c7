"""Find similar decks by the Jaccard similarity of their player sets."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.deck_keys import DeckKeys
from topcut.operators.joins import match
from topcut.operators.ordering import (
    integer_block,
    with_monotonic_id,
    with_running_total,
)
from topcut.operators.pairs import TILE_ROWS
from topcut.operators.totals import drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source


def _min_overlap(size_sum: Column, threshold: Fraction) -> Column:
    """Return the overlap two player sets need to reach ``threshold``, given their summed sizes."""
    return F.ceil(
        size_sum * threshold.numerator / (threshold.numerator + threshold.denominator)
    )


def _order_players_by_frequency(deck_players: DataFrame, min_players: int) -> DataFrame:
    """Rank each deck's players by ascending deck count, breaking ties by ``player_id``.

    ``remaining`` counts the current and all later players. Players with only one deck are dropped.
    """
    deck_counts = deck_players.groupBy("player_id").agg(F.count("*").alias("decks"))
    player_order = with_monotonic_id(deck_counts, "place", "decks", "player_id")
    ranked = match(deck_players, player_order, ["player_id"]).withColumn(
        "one", F.lit(1)
    )
    return (
        with_running_total(ranked, ["deck_key"], "place", "one", integer_block("place"))
        .filter((F.col("total") >= min_players) & (F.col("decks") > 1))
        .withColumn("remaining", F.expr("total - running_total + 1"))
        .selectExpr("player_id", "decks", "deck_key", "total AS players", "remaining")
    )


def _suffix_length(overlap: Column) -> Column:
    """Return how many trailing players to exclude from the prefix for a required ``overlap``.

    A suffix of ``overlap - 1`` guarantees one prefix match per similar pair. Large decks are
    expensive to verify, so they use a shorter suffix and their pairs must match several times.
    """
    return overlap - 1 - F.floor(overlap / 6)


def find_prefix_matches(
    deck_players: DataFrame, min_players: int, threshold: Fraction
) -> DataFrame:
    """Return one row per player shared by the prefixes of a ``small`` and a ``large`` deck.

    Prefix filtering has no false negatives: neither deck's suffix can hold the entire required
    overlap. High-frequency players sort last, so they fall in the suffixes.
    """
    ranked_players = materialize(_order_players_by_frequency(deck_players, min_players))
    player_count = F.col("players")
    num_salts = F.ceil(F.col("decks") / TILE_ROWS)

    def select_prefixes(side: str, overlap: Column, salt: Column) -> DataFrame:
        deck = F.struct("players", "deck_key", "remaining", "tail")
        prefixes = ranked_players.withColumn("tail", _suffix_length(overlap)).filter(
            "remaining > tail"
        )
        return prefixes.select("player_id", salt.alias("hand"), deck.alias(side))

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    deck_salt = F.pmod(F.xxhash64("deck_key"), num_salts)
    small = select_prefixes(
        "small", _min_overlap(2 * player_count, threshold), all_salts
    )
    large = select_prefixes(
        "large",
        F.ceil(player_count * threshold.numerator / threshold.denominator),
        deck_salt,
    )
    is_ordered_pair = (
        "(small.players, small.deck_key) < (large.players, large.deck_key)"
    )
    return small.join(large.hint("merge"), ["player_id", "hand"]).filter(
        is_ordered_pair
    )


def _candidates(
    deck_players: DataFrame, min_players: int, threshold: Fraction
) -> DataFrame:
    """Return deck pairs whose prefix matches plus maximum suffix overlap can meet ``threshold``."""
    size_sum = F.col("small.players") + F.col("large.players")
    max_suffix_overlap = F.least(
        F.greatest("small.tail", "large.tail"),
        F.least("small.remaining", "large.remaining") - 1,
    )
    return (
        find_prefix_matches(deck_players, min_players, threshold)
        .filter(F.col("small.players") >= _min_overlap(size_sum, threshold))
        .groupBy(
            F.col("small.deck_key").alias("smaller"),
            F.col("large.deck_key").alias("larger"),
            size_sum.alias("sizes"),
        )
        .agg((F.count("*") + F.min(max_suffix_overlap)).alias("possible"))
        .filter(F.col("possible") >= _min_overlap(F.col("sizes"), threshold))
    )


def find_similar_decks(
    results: DataFrame,
    decks: DataFrame,
    min_players: int = 5,
    threshold: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Return all deck pairs whose player sets have a Jaccard index of at least ``threshold``."""
    keys = DeckKeys(drop_null_rows(decks, "deck"))
    player_totals = keys.totals(drop_null_rows(results, "player_id"), "player_id")
    deck_players = materialize(player_totals.select("deck_key", "player_id"))

    # Compute exact overlaps by semi-joining the smaller deck's players to the larger deck's.
    overlaps = (
        _candidates(deck_players, min_players, threshold)
        .withColumn("deck_key", F.col("smaller"))
        .join(deck_players, "deck_key")
        .withColumn("deck_key", F.col("larger"))
        .join(deck_players, ["deck_key", "player_id"], "left_semi")
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared_players"))
    )
    shared_players = F.col("shared_players")
    similar_pairs = overlaps.filter(
        shared_players >= _min_overlap(F.col("sizes"), threshold)
    ).select(
        F.least("smaller", "larger").alias("key_a"),
        F.greatest("smaller", "larger").alias("key_b"),
        shared_players,
        (shared_players / (F.col("sizes") - shared_players)).alias("jaccard"),
    )
    return keys.named(similar_pairs, deck_a="key_a", deck_b="key_b")


def similar_decks_by_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deck pairs with at least five players each and a Jaccard index of at least 0.3."""
    source = Source(spark, source_dir)
    return find_similar_decks(source.results, source.decks)

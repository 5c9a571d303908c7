"""Player switches between decks, and PageRank over the resulting graph."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.deck_keys import DeckKeys
from topcut.operators.ordering import with_previous
from topcut.operators.page_rank import page_rank
from topcut.operators.spreading import apply_with_skew_split, detect_skew
from topcut.operators.totals import deduplicate_decks, drop_null_rows
from topcut.sources.tables import Source

ENTRY_KEY = ("player_id", "date", "tournament_id")


def _find_player_switches(results: DataFrame, fits: bool, keys: DeckKeys) -> DataFrame:
    """Find switches for a subset of players, shuffling once if each history ``fits`` in a task."""
    entries = keys.totals(results, *ENTRY_KEY, fits=fits).select(*ENTRY_KEY, "deck_key")
    order_by = ["date", "tournament_id", "deck_key"]
    lagged = with_previous(entries, ["player_id"], order_by, fits=fits)
    return lagged.filter(F.col("deck_key") != F.col("previous.deck_key")).select(
        "player_id",
        F.col("previous.deck_key").alias("from_key"),
        F.col("deck_key").alias("to_key"),
        F.datediff("date", "previous.date").alias("gap_days"),
    )


def _find_switches(results: DataFrame, keys: DeckKeys) -> DataFrame:
    """Return one row per deck change between a player's consecutive entries."""
    valid_results = drop_null_rows(results, *ENTRY_KEY)
    return apply_with_skew_split(
        valid_results,
        detect_skew(valid_results, "player_id"),
        partial(_find_player_switches, keys=keys),
    )


def compute_switch_flows(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Compute the switch count, distinct players and mean gap in days per (from, to) deck pair."""
    keys = DeckKeys(deduplicate_decks(decks))
    flows = (
        _find_switches(results, keys)
        .groupBy("player_id", "from_key", "to_key")
        .agg(F.count("*").alias("made"), F.sum("gap_days").alias("gap_days"))
        .groupBy("from_key", "to_key")
        .agg(
            F.sum("made").alias("switches"),
            F.count("*").alias("players"),
            (F.sum("gap_days") / F.sum("made")).alias("mean_gap_days"),
        )
    )
    return keys.named(flows, from_deck="from_key", to_deck="to_key")


def compute_switch_page_rank(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Compute each deck's inbound and outbound switches and its switch-graph PageRank ``score``."""
    keys = DeckKeys(deduplicate_decks(decks))
    flows = _find_switches(results, keys).groupBy("from_key", "to_key").count()
    ranked = page_rank(flows).toDF("deck_key", "switches_in", "switches_out", "score")
    return keys.named(ranked, deck_name="deck_key")


def deck_switch_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how players switch decks between consecutive tournament entries."""
    source = Source(spark, source_dir)
    return compute_switch_flows(source.results, source.decks)


def deck_switch_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score decks by PageRank to show which ones players tend to switch to."""
    source = Source(spark, source_dir)
    return compute_switch_page_rank(source.results, source.decks)

"""The quadrant report with reloaded results deduplicated and deck names normalized."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.functions.names import normalize_name
from topcut.operators.quadrants import classify_totals
from topcut.operators.totals import (
    COUNT_COLUMNS,
    compute_deck_totals,
    deduplicate_decks,
)
from topcut.sources.tables import Source


def get_latest_finishes(results: DataFrame) -> DataFrame:
    """Return the latest loaded row per tournament and player, plus all rows missing either id.

    Spark also applies the row-number limit before the shuffle, so each scan task emits only
    one row for a heavily duplicated finish.
    """
    has_ids = F.isnotnull("tournament_id") & F.isnotnull("player_id")
    dedup_window = Window.partitionBy("tournament_id", "player_id").orderBy(
        F.desc("loaded_at"), F.asc_nulls_last("position"), F.asc_nulls_last("deck_id")
    )
    ranked = results.filter(has_ids).withColumn(
        "version", F.row_number().over(dedup_window)
    )
    return (
        ranked.filter("version = 1")
        .drop("version")
        .unionByName(results.filter(~has_ids))
    )


def build_cleaned_report(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Classify decks from deduplicated finishes, merging names that differ in case or spacing."""
    normalized_decks = decks.withColumn("deck", normalize_name("deck")).filter(
        F.col("deck") != ""
    )
    totals = compute_deck_totals(
        get_latest_finishes(results), deduplicate_decks(normalized_decks)
    )
    deck_counts = totals.select(F.col("deck_name").alias("deck"), *COUNT_COLUMNS)
    return classify_totals(deck_counts).drop("mean_appearances")


def deck_performance_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quadrant report with finishes deduplicated and deck names normalized."""
    source = Source(spark, source_dir)
    return build_cleaned_report(source.results, source.decks)

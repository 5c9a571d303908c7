"""The quadrant report aggregated by player instead of deck."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.quadrants import classify_totals
from topcut.operators.totals import (
    COUNT_COLUMNS,
    DATE_COLUMNS,
    totals_agg_exprs,
    drop_null_rows,
)
from topcut.sources.tables import Source


def build_player_report(results: DataFrame) -> DataFrame:
    """Classify players with a non-null id by all their results, including unmatched decks."""
    totals = (
        drop_null_rows(results, "player_id")
        .groupBy("player_id")
        .agg(*totals_agg_exprs(), F.count_distinct("deck_id").alias("decks"))
    )
    return classify_totals(totals).select(
        "player_id", *COUNT_COLUMNS, "top_rate", "decks", *DATE_COLUMNS, "category"
    )


def player_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's appearances, top-4 finishes and quadrant."""
    return build_player_report(Source(spark, source_dir).results)

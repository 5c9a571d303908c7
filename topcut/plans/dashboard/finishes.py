"""Row-level report data for drilling down by deck or month."""

from pyspark.sql import DataFrame, SparkSession

from topcut.functions.dates import month_start
from topcut.functions.names import display_name
from topcut.functions.rates import TOP_N, made_cut
from topcut.operators.totals import join_deck_names
from topcut.sources.outputs import OutputFolder
from topcut.sources.scratch import make_scratch_path
from topcut.sources.tables import Source


def enrich_finishes(
    results: DataFrame, decks: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Add the deck name, month and top-cut flag to each finish that has a matching deck."""
    return join_deck_names(results, decks).select(
        "tournament_id",
        "player_id",
        "deck_id",
        "deck_name",
        display_name().alias("deck"),
        "position",
        "date",
        made_cut(top_n).alias("top_cut"),
        month_start().alias("month"),
    )


def publish_finishes(
    spark: SparkSession, source_dir: str, output_dir: str
) -> OutputFolder:
    """Rebuild the ``finishes`` table, partitioned by month for partition pruning."""
    source = Source(spark, source_dir)
    finishes = enrich_finishes(source.results, source.decks)
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.replace("finishes", finishes, partition_by=["month"])
    return output


def deck_finishes_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the enriched finishes to a table partitioned by month and read them back."""
    return publish_finishes(
        spark, source_dir, make_scratch_path(spark, "finishes")
    ).read("finishes")

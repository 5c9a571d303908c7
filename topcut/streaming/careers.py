"""Streaming jobs that track when each deck qualifies for the report and sessionize its results.

Each batch is pre-aggregated to a few rows per deck, then merged with the deck's existing rows.
This avoids skew: a per-key state function would process all of a popular deck's results in one task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.functions.names import display_name
from topcut.operators.joins import match
from topcut.operators.totals import COUNT_COLUMNS, compute_deck_totals, drop_null_rows
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.schemas import RESULTS
from topcut.sources.tables import Source
from topcut.streaming.batches import process_available_batches, read_inbox
from topcut.streaming.replay import replay

FIRST_LOADS = "first_loads"
ANNOUNCEMENTS = "announcements"
RUNS = "runs"

MAX_BREAK_DAYS = 28


def get_first_two_loads(results_df: DataFrame, decks: DataFrame) -> DataFrame:
    """Return the load timestamps of each deck's first result and its second, if any."""
    load_rank = F.row_number().over(
        Window.partitionBy("deck_name").orderBy("loaded_at")
    )
    has_second_result = (F.col("nth") == 2) | (F.col("appearances") > 1)
    return (
        compute_deck_totals(results_df, decks, "loaded_at")
        .withColumn("nth", load_rank)
        .filter("nth <= 2")
        .groupBy("deck_name")
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.min(F.when(has_second_result, F.col("loaded_at"))).alias("qualified_at"),
        )
    )


def _update_first_loads(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the first two load timestamps across both inputs for unannounced incoming decks."""
    existing_first = F.col("earlier")
    incoming_first = F.col("first_loaded_at")
    later_first_load = F.when(
        existing_first.isNotNull(), F.greatest(existing_first, incoming_first)
    )
    return (
        match(
            incoming_df,
            existing_df.toDF("deck_name", "earlier", "announced"),
            ["deck_name"],
            "left",
        )
        .filter(F.isnull("announced"))
        .select(
            "deck_name",
            F.least(existing_first, incoming_first).alias("first_loaded_at"),
            F.least(later_first_load, "qualified_at").alias("qualified_at"),
        )
    )


def follow_qualifiers(inbox: str, output: OutputFolder, decks: DataFrame) -> None:
    """Append a deck to ``announcements`` in the batch that contains its second appearance."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        incoming_df = get_first_two_loads(batch_df, decks)
        updates_df = _update_first_loads(
            output.read_or_empty(FIRST_LOADS, like=incoming_df), incoming_df
        )
        upserted_df = commit.upsert(FIRST_LOADS, updates_df, ["deck_name"])
        announcements_df = drop_null_rows(upserted_df, "qualified_at").select(
            "deck_name", display_name().alias("deck"), "first_loaded_at", "qualified_at"
        )
        commit.append(ANNOUNCEMENTS, announcements_df)

    process_available_batches(
        read_inbox(output.spark, inbox, RESULTS), output, ANNOUNCEMENTS, process_batch
    )


def merge_runs(
    intervals_df: DataFrame, max_break_days: int = MAX_BREAK_DAYS
) -> DataFrame:
    """Merge each deck's date intervals that overlap or are at most ``max_break_days`` apart."""
    deck_window = Window.partitionBy("deck_name").orderBy("run_start")
    max_previous_end = F.max("run_end").over(
        deck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "comeback", F.datediff("run_start", max_previous_end) > max_break_days
        )
        .withColumn("run", F.count_if("comeback").over(deck_window))
        .groupBy("deck_name", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
        )
        .drop("run")
    )


def follow_runs(
    inbox: str,
    output: OutputFolder,
    decks: DataFrame,
    max_break_days: int = MAX_BREAK_DAYS,
) -> None:
    """Sessionize each deck's results into periods of activity and upsert them into ``runs``.

    A late result may extend a run or merge two, so all runs of each deck in the batch are replaced.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        daily_df = compute_deck_totals(
            drop_null_rows(batch_df, "date"), decks, "date"
        ).selectExpr(
            "deck_name", "date AS run_start", "date AS run_end", *COUNT_COLUMNS
        )
        batch_decks_df = daily_df.select("deck_name").distinct()
        existing_df = match(
            output.read_or_empty(RUNS, like=daily_df),
            batch_decks_df,
            ["deck_name"],
            "left_semi",
        )
        commit.upsert(
            RUNS,
            merge_runs(daily_df.unionByName(existing_df), max_break_days),
            ["deck_name"],
        )

    process_available_batches(
        read_inbox(output.spark, inbox, RESULTS), output, RUNS, process_batch
    )


def stream_deck_qualified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay results and return one announcement per deck that qualifies by appearing twice."""
    source = Source(spark, source_dir)
    streaming_job = partial(follow_qualifiers, decks=source.decks)
    return replay(source.results, "loaded_at", streaming_job).read(ANNOUNCEMENTS)


def stream_deck_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay results and return each deck's runs of play, separated by inactivity gaps."""
    source = Source(spark, source_dir)
    streaming_job = partial(follow_runs, decks=source.decks)
    return replay(source.results, "loaded_at", streaming_job).read(RUNS)

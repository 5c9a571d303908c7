"""Streaming jobs that maintain the quadrant report and weekly metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.dates import DEADLINE_DAYS, load_delay_days, week_start
from topcut.operators.joins import match
from topcut.operators.quadrants import classify
from topcut.operators.totals import (
    COUNT_COLUMNS,
    compute_deck_totals,
    aggregate_by_deck_name,
    aggregate_results,
    with_top_rate,
    drop_null_rows,
)
from topcut.plans.dashboard.report import stats_from_totals
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.schemas import RESULTS
from topcut.sources.tables import Source
from topcut.streaming.batches import process_available_batches, read_inbox
from topcut.streaming.replay import replay

LIVE_REPORT = "live_report"
WEEKLY_METRICS = "weekly_figures"
UNTIMELY_RESULTS = "untimely_results"


def follow_report(inbox: str, output: OutputFolder, decks: DataFrame) -> None:
    """Fully refresh ``live_stats`` and ``live_report`` after each batch of results.

    The state holds one aggregate per deck id with no watermark, so late results are never dropped.
    Each batch changes the mean, which can reclassify decks that are not in the batch.
    """

    def process_batch(totals_df: DataFrame, commit: Commit) -> None:
        stats_df = commit.replace(
            "live_stats", stats_from_totals(aggregate_by_deck_name(totals_df, decks))
        )
        commit.replace(LIVE_REPORT, classify(stats_df).drop("mean_appearances"))

    results_df = drop_null_rows(read_inbox(output.spark, inbox, RESULTS), "deck_id")
    process_available_batches(
        aggregate_results(results_df, "deck_id"),
        output,
        LIVE_REPORT,
        process_batch,
        mode="complete",
    )


def follow_weeks(
    inbox: str,
    output: OutputFolder,
    decks: DataFrame,
    deadline_days: int = DEADLINE_DAYS,
) -> None:
    """Aggregate on-time results into ``weekly_figures``; append the rest to ``untimely_results``.

    A result is on time if loaded within ``deadline_days`` after its event date. A watermark would
    make this depend on file order too, and would drop late rows instead of quarantining them.
    """
    is_on_time = F.coalesce(load_delay_days().between(0, deadline_days), F.lit(False))
    key_columns = ["week", "deck_name"]

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(UNTIMELY_RESULTS, batch_df.filter(~is_on_time))
        on_time_df = batch_df.filter(is_on_time).withColumn("week", week_start())
        incoming_df = compute_deck_totals(on_time_df, decks, "week").select(
            *key_columns, *COUNT_COLUMNS
        )
        existing_df = (
            output.read_or_empty(WEEKLY_METRICS, like=incoming_df)
            .filter(F.col("week") >= on_time_df.agg(F.min("week")).scalar())
            .select(*key_columns, F.struct(*COUNT_COLUMNS).alias("stored"))
        )
        updated_counts = (
            (F.col(column) + F.zeroifnull(f"stored.{column}")).alias(column)
            for column in COUNT_COLUMNS
        )
        metrics_df = match(incoming_df, existing_df, key_columns, "left").select(
            *key_columns, *updated_counts
        )
        commit.upsert(WEEKLY_METRICS, with_top_rate(metrics_df), key_columns)

    process_available_batches(
        read_inbox(output.spark, inbox, RESULTS), output, WEEKLY_METRICS, process_batch
    )


def stream_deck_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay results and return the final quadrant report."""
    source = Source(spark, source_dir)
    streaming_job = partial(follow_report, decks=source.decks)
    return replay(source.results, "loaded_at", streaming_job).read(LIVE_REPORT)


def stream_weekly_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay results and return weekly deck metrics for those that met the two-week deadline."""
    source = Source(spark, source_dir)
    streaming_job = partial(follow_weeks, decks=source.decks)
    return replay(source.results, "loaded_at", streaming_job).read(WEEKLY_METRICS)

"""Ingest the result and correction feeds into deduplicated tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.dates import quarter_start
from topcut.operators.joins import match
from topcut.plans.loading.corrections import (
    FINISH_KEY,
    FINISH_VALUES,
    to_change_records,
    is_applicable,
    get_latest_corrections,
)
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.schemas import CORRECTIONS, RESULTS
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source
from topcut.streaming.batches import process_available_batches, read_inbox
from topcut.streaming.replay import replay

DISTINCT_FINISHES = "distinct_finishes"
ACTIVE_CORRECTIONS = "corrections_in_force"
REJECTED_CORRECTIONS = "rejected_corrections"

FINISH_COLUMNS = (*FINISH_KEY, *FINISH_VALUES)


def _quarter_column() -> Column:
    return F.coalesce(quarter_start().cast("string"), F.lit("undated")).alias("quarter")


def find_landed_duplicates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the existing finishes that also appear in ``incoming_df``.

    Only the dates in ``incoming_df`` are scanned. If it is small, Spark broadcasts it, so
    unmatched existing rows are not shuffled.
    """
    date_rows = incoming_df.select("quarter", "date").distinct().collect()
    partition_filter = F.col("quarter").isin(list({row.quarter for row in date_rows}))
    date_filter = F.col("date").isin(
        [row.date for row in date_rows if row.date]
    ) | F.isnull("date")
    candidates_df = existing_df.filter(partition_filter & date_filter).select(
        *FINISH_COLUMNS
    )
    return match(
        candidates_df, incoming_df.select(*FINISH_COLUMNS), FINISH_COLUMNS, "left_semi"
    )


def follow_finishes(inbox: str, output: OutputFolder) -> None:
    """Deduplicate incoming finishes and append the new ones to ``distinct_finishes``.

    Duplicates can arrive years later, so batches are checked against the table itself; a state
    store would need a full copy of it. The table is partitioned by the quarter of play.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        first_loaded_at = F.min("loaded_at").alias("first_loaded_at")
        incoming_df = materialize(
            batch_df.groupBy(*FINISH_COLUMNS).agg(first_loaded_at, _quarter_column())
        )
        existing_df = output.read_or_empty(DISTINCT_FINISHES, like=incoming_df)
        new_df = match(
            incoming_df,
            find_landed_duplicates(existing_df, incoming_df),
            FINISH_COLUMNS,
            "left_anti",
        )
        commit.append(DISTINCT_FINISHES, new_df, partition_by=["quarter"])

    process_available_batches(
        read_inbox(output.spark, inbox, RESULTS),
        output,
        DISTINCT_FINISHES,
        process_batch,
    )


def follow_corrections(inbox: str, output: OutputFolder) -> None:
    """Upsert each finish's most recently issued correction into ``corrections_in_force``.

    The state store holds the latest correction, including deletes, so older ones that arrive late
    are ignored. Corrections of unknown kinds go to ``rejected_corrections``, deduplicated by id.
    """

    def process_batch(updates_df: DataFrame, commit: Commit) -> None:
        staged_df = commit.replace("last_batch_of_corrections", updates_df)
        commit.upsert(
            ACTIVE_CORRECTIONS,
            to_change_records(staged_df.filter(is_applicable())),
            FINISH_KEY,
        )
        commit.upsert(
            REJECTED_CORRECTIONS, staged_df.filter(~is_applicable()), ["correction_id"]
        )

    rejected_id = F.when(~is_applicable(), F.col("correction_id"))
    latest_df = get_latest_corrections(
        read_inbox(output.spark, inbox, CORRECTIONS), rejected_id
    )
    process_available_batches(
        latest_df, output, ACTIVE_CORRECTIONS, process_batch, mode="update"
    )


def stream_results_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay results and return the deduplicated finishes with their first load timestamps."""
    output = replay(Source(spark, source_dir).results, "loaded_at", follow_finishes)
    return output.read(DISTINCT_FINISHES).drop("quarter")


def stream_corrections_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay corrections in id order and return the effective correction for each finish."""
    output = replay(
        Source(spark, source_dir).corrections, "correction_id", follow_corrections
    )
    return output.read(ACTIVE_CORRECTIONS)

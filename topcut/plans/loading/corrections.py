"""Apply upserts and deletes from the corrections feed to the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import first_matching_label
from topcut.functions.rates import made_cut
from topcut.operators.joins import match, bloom_anti_join
from topcut.operators.totals import MIN_APPEARANCES, aggregate_deck_measures
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.schemas import CORRECTIONS, RESULTS
from topcut.sources.scratch import materialize, make_scratch_path
from topcut.sources.tables import Source

UPSERT, DELETE = "upsert", "delete"
FINISH_KEY = ("tournament_id", "player_id")
FINISH_VALUES = ("deck_id", "position", "date")


def is_applicable() -> Column:
    """Return whether a correction is an upsert or a delete."""
    return F.col("kind").isin(UPSERT, DELETE)


def get_latest_corrections(corrections: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest correction for each finish, breaking ties by highest correction id.

    Arrival order and redelivery do not affect the result, and ``corrections`` may be a stream.
    """
    change = F.struct("issued_at", "correction_id", "kind", *FINISH_VALUES)
    return (
        corrections.groupBy(*FINISH_KEY, *extra_keys)
        .agg(F.max(change).alias("change"))
        .select(*FINISH_KEY, "change.*")
    )


def to_change_records(corrections: DataFrame) -> DataFrame:
    """Convert corrections to change records with each finish's new values, null for deletes."""
    is_delete = F.col("kind") == DELETE
    values = (F.when(~is_delete, F.col(name)).alias(name) for name in FINISH_VALUES)
    return corrections.select(
        *FINISH_KEY, "correction_id", is_delete.alias("deleted"), *values, "issued_at"
    )


def get_effective_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each finish as a change record."""
    return to_change_records(
        get_latest_corrections(corrections.filter(is_applicable()))
    )


def _select_upserts(changes: DataFrame) -> DataFrame:
    loaded_at = F.col("issued_at").alias("loaded_at")
    return changes.filter(~F.col("deleted")).select(
        *FINISH_KEY, *FINISH_VALUES, loaded_at
    )


def apply_corrections(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the results, flagging upserted rows as ``corrected``."""
    if "corrected" not in results.columns:
        results = results.withColumn("corrected", F.lit(False))
    changes = materialize(get_effective_corrections(corrections))
    unchanged = bloom_anti_join(results, changes.select(*FINISH_KEY))
    upserted = _select_upserts(changes).withColumn("corrected", F.lit(True))
    return unchanged.fillna({"corrected": False}).unionByName(
        upserted, allowMissingColumns=True
    )


def compute_correction_impact(
    results: DataFrame, decks: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return before and after counts for decks whose counts the corrections would change.

    Rows are flagged as present before, after or both, so one scan computes both versions.
    """
    changes = materialize(get_effective_corrections(corrections))
    existing = match(
        results, changes.select(*FINISH_KEY, "correction_id"), FINISH_KEY, "left"
    )
    existing = existing.withColumns(
        {"before": F.lit(True), "after": F.isnull("correction_id")}
    )
    upserted = _select_upserts(changes).withColumns(
        {"before": F.lit(False), "after": F.lit(True)}
    )
    counts = aggregate_deck_measures(
        existing.unionByName(upserted, allowMissingColumns=True),
        decks,
        appearances_before=F.count_if("before"),
        appearances_after=F.count_if("after"),
        top_before=F.count_if(F.col("before") & made_cut()),
        top_after=F.count_if(F.col("after") & made_cut()),
    )
    was_reported = F.col("appearances_before") >= MIN_APPEARANCES
    is_reported = F.col("appearances_after") >= MIN_APPEARANCES
    effect = first_matching_label(
        enters=is_reported & ~was_reported,
        leaves=was_reported & ~is_reported,
        otherwise="changes",
    )
    changed_counts = counts.filter(
        "appearances_before != appearances_after OR top_before != top_after"
    )
    return changed_counts.withColumn("effect", effect)


def write_corrected(
    commit: Commit, results: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Write and return the corrected results, quarantining invalid corrections with a reason."""
    rejected = corrections.filter(~is_applicable()).distinct()
    commit.replace(
        "rejected_corrections", rejected.withColumn("status", F.lit("unknown_kind"))
    )
    return commit.replace(RESULTS, apply_corrections(results, corrections))


def merge_corrections(
    spark: SparkSession, source_dir: str, output_dir: str, feed_dir: str | None = None
) -> OutputFolder:
    """Publish ``tournaments_fact`` with the corrections merged in.

    Corrections are read from ``feed_dir``, which defaults to ``source_dir``. Those of an unknown
    kind are written to ``rejected_corrections``. The merge is idempotent.
    """
    source = Source(spark, source_dir)
    feed = Source(spark, feed_dir or source_dir)
    source.require(RESULTS)
    feed.require(CORRECTIONS)
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.build_on(source_dir)
        write_corrected(commit, source.results, feed.corrections)
    return output


def result_corrections_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the results after merging the corrections feed."""
    output = merge_corrections(spark, source_dir, make_scratch_path(spark, "corrected"))
    return output.read(RESULTS).select(*FINISH_KEY, *FINISH_VALUES, "corrected")


def correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how the pending corrections would change each affected deck's counts."""
    source = Source(spark, source_dir)
    return compute_correction_impact(source.results, source.decks, source.corrections)

"""Build the SCD Type 2 history of each finish from loads and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.ordering import with_previous, with_running_total
from topcut.operators.spreading import (
    apply_with_skew_split,
    detect_skew,
    repartition_by_size,
    with_group_aggregates,
)
from topcut.operators.totals import drop_null_rows
from topcut.plans.loading.corrections import (
    FINISH_KEY,
    FINISH_VALUES,
    UPSERT,
    is_applicable,
)
from topcut.sources.outputs import OutputFolder
from topcut.sources.schemas import CORRECTIONS, RESULTS
from topcut.sources.scratch import make_scratch_path
from topcut.sources.tables import Source

FINISH_HISTORY = "finish_history"


def _build_change_log(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union loads and corrections into a change log, with a null ``state`` for deletes."""
    state = F.struct(*FINISH_VALUES)
    loads = drop_null_rows(results, *FINISH_KEY).select(
        *FINISH_KEY, F.col("loaded_at").alias("moment"), state.alias("state")
    )
    changes = corrections.filter(is_applicable()).select(
        *FINISH_KEY,
        F.col("issued_at").alias("moment"),
        F.when(F.col("kind") == UPSERT, state).alias("state"),
        "correction_id",
        F.lit(True).alias("corrects"),
    )
    return loads.withColumn("corrects", F.lit(False)).unionByName(
        changes, allowMissingColumns=True
    )


def _resolve_state_events(reports: DataFrame, fits: bool) -> DataFrame:
    """Resolve the change log to one ``state`` per finish and ``moment``, null for deletes.

    Loads at or after a finish's first correction are ignored, as they would revert it.
    """
    is_correction = F.col("corrects")
    first_corrected_at = F.min(F.when(is_correction, F.col("moment")))
    tiebreak_cols = "state.position", "state.deck_id", "state.date"
    sort_key = F.struct(
        *(field for name in tiebreak_cols for field in (F.isnull(name), name))
    )
    corrected_state = F.max_by("state", "correction_id")
    loaded_state = F.min_by("state", sort_key)
    return (
        with_group_aggregates(
            reports, FINISH_KEY, fits, corrected_at=first_corrected_at
        )
        .filter("corrects OR corrected_at IS NULL OR moment < corrected_at")
        .groupBy(*FINISH_KEY, "moment", "corrects")
        .agg(
            F.when(is_correction, corrected_state)
            .otherwise(loaded_state)
            .alias("state")
        )
        .withColumn("source", F.when(is_correction, "correction").otherwise("load"))
        .drop("corrects")
    )


def _versions(reports: DataFrame, fits: bool) -> DataFrame:
    """Build version rows from a change log, in a single shuffle if each key ``fits`` in a task."""
    events = _resolve_state_events(
        repartition_by_size(reports, *FINISH_KEY) if fits else reports, fits
    )
    events = with_previous(events, FINISH_KEY, ["moment", "state"], fits=fits)
    changes = events.filter("NOT state <=> previous.state").selectExpr(
        *FINISH_KEY,
        "moment",
        "state.*",
        "source",
        "int(state IS NOT NULL) AS opens",
        "previous.state IS NOT NULL AS closes",
    )
    epoch_hour = F.unix_date(F.to_date("moment")) * 24 + F.hour("moment")
    numbered = with_running_total(
        changes, FINISH_KEY, "moment", "opens", epoch_hour, fits
    )

    # Each change closes the previous version, opens a new one, or both.
    versions = F.expr(
        "array(if(closes, running_total - opens, 0), running_total * opens)"
    )
    opens_version = F.expr("opens = 1 AND version = running_total")
    attribute_cols = *FINISH_VALUES, "source"
    return (
        numbered.withColumn("version", F.explode(F.array_remove(versions, 0)))
        .groupBy(*FINISH_KEY, "version")
        .agg(
            *(
                F.max(F.when(opens_version, F.col(name))).alias(name)
                for name in attribute_cols
            ),
            F.min("moment").alias("valid_from"),
            F.max(F.when(~opens_version, F.col("moment"))).alias("valid_to"),
        )
    )


def build_finish_history(results: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per interval in which a finish's deck, position and date were unchanged."""
    change_log = _build_change_log(results, corrections)
    return apply_with_skew_split(
        change_log, detect_skew(change_log, *FINISH_KEY), _versions
    )


def publish_history(
    spark: SparkSession, source_dir: str, output_dir: str
) -> OutputFolder:
    """Rebuild the ``finish_history`` table."""
    source = Source(spark, source_dir)
    source.require(RESULTS, CORRECTIONS)
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.replace(
            FINISH_HISTORY, build_finish_history(source.results, source.corrections)
        )
    return output


def finish_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every version of each finish with its validity interval, for auditing changes."""
    return publish_history(spark, source_dir, make_scratch_path(spark, "history")).read(
        FINISH_HISTORY
    )

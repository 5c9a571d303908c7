"""Load result sheets into the fact and dimension tables that the dashboard reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.joins import match, bloom_anti_join
from topcut.operators.totals import drop_null_rows
from topcut.plans.loading.deck_ids import NEW_DECKS, extend_decks
from topcut.plans.loading.sheets import (
    get_accepted_lines,
    get_latest_sheets,
    rejected_lines,
    parse_lines,
)
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.schemas import DECKS, RESULTS, SHEET_ROWS
from topcut.sources.scratch import make_scratch_path
from topcut.sources.tables import Source


def replace_tournaments(
    results: DataFrame, accepted: DataFrame, decks: DataFrame
) -> DataFrame:
    """Replace all results of each tournament in ``accepted`` with its accepted lines.

    Each line gets the lowest id in ``decks`` whose deck name matches exactly.
    """
    id_lookup = (
        drop_null_rows(decks, "deck_id")
        .groupBy("deck")
        .agg(F.min("deck_id").alias("deck_id"))
    )
    new_results = match(accepted, id_lookup, ["deck"]).select(
        "tournament_id",
        "player_id",
        "deck_id",
        "position",
        "date",
        F.col("submitted_at").alias("loaded_at"),
    )
    reloaded_ids = accepted.select("tournament_id").distinct()
    unchanged = bloom_anti_join(results, reloaded_ids)
    return unchanged.unionByName(new_results, allowMissingColumns=True)


def ingest_sheets(
    commit: Commit, sheet_rows: DataFrame, source: Source, used_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the latest sheets' lines and the extended dimension; return the results and decks.

    The results are not written, as the caller may transform them further. New decks are never
    assigned a ``deck_id`` that appears in ``used_ids``.
    """
    lines = parse_lines(get_latest_sheets(sheet_rows))
    commit.replace("rejected_lines", rejected_lines(lines))
    accepted = commit.replace("accepted_lines", get_accepted_lines(lines))
    decks = extend_decks(commit, accepted, source.decks, used_ids)
    return replace_tournaments(source.results, accepted, decks), decks


def load_sheets(
    spark: SparkSession, source_dir: str, output_dir: str, feed_dir: str | None = None
) -> OutputFolder:
    """Publish ``tournaments_fact`` and ``decks_dim`` with the latest sheets loaded into them.

    Sheets are read from ``feed_dir``, which defaults to ``source_dir``. Their lines are written to
    ``accepted_lines`` and ``rejected_lines``, and new deck names to ``new_decks``. All five tables
    are committed atomically, and the output folder can serve as the source for the dashboard
    or the next load. Reloading the same sheets leaves facts and ids unchanged.
    """
    source = Source(spark, source_dir)
    feed = Source(spark, feed_dir or source_dir)
    source.require(RESULTS, DECKS)
    feed.require(SHEET_ROWS)
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.build_on(source_dir)
        results, _ = ingest_sheets(commit, feed.sheet_rows, source, source.results)
        commit.replace(RESULTS, results)
    return output


def refined_tables_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the results after loading the sheets, identifying new decks by name instead of id."""
    output = load_sheets(spark, source_dir, make_scratch_path(spark, "refined"))
    new_decks = output.read(NEW_DECKS).withColumnRenamed("deck", "new_deck")
    return (
        output.read(RESULTS)
        .join(new_decks, "deck_id", "left")
        .select(
            "tournament_id",
            "player_id",
            F.when(F.isnull("new_deck"), F.col("deck_id")).alias("known_deck_id"),
            "new_deck",
            "position",
            "date",
            "loaded_at",
        )
    )

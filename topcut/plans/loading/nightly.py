"""Run the full pipeline from result sheets and corrections to the dashboard in one commit."""

from pyspark.sql import DataFrame, SparkSession

from topcut.operators.quadrants import classify, order_report
from topcut.operators.totals import compute_deck_totals
from topcut.plans.dashboard.refresh import write_dashboard
from topcut.plans.dashboard.report import REPORT_COLUMNS, stats_from_totals
from topcut.plans.loading.corrections import write_corrected
from topcut.plans.loading.refined import ingest_sheets
from topcut.sources.outputs import OutputFolder
from topcut.sources.schemas import CORRECTIONS, DECKS, RESULTS, SHEET_ROWS
from topcut.sources.scratch import make_scratch_path
from topcut.sources.tables import Source

DECK_STATS = "deck_stats"


def refresh_all(
    spark: SparkSession, source_dir: str, output_dir: str, feed_dir: str | None = None
) -> OutputFolder:
    """Load the sheets, merge the corrections, and publish the dashboard from the updated tables.

    Sheets and corrections are read from ``feed_dir``, which defaults to ``source_dir``. The
    refreshed tables, rejected records and dashboard are committed atomically, so readers always
    see a report that is consistent with the fact table.
    """
    source = Source(spark, source_dir)
    feed = Source(spark, feed_dir or source_dir)
    source.require(RESULTS, DECKS)
    feed.require(SHEET_ROWS, CORRECTIONS)
    used_ids = source.results.select("deck_id").union(
        feed.corrections.select("deck_id")
    )
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.build_on(source_dir)
        loaded_results, decks = ingest_sheets(commit, feed.sheet_rows, source, used_ids)
        results = write_corrected(commit, loaded_results, feed.corrections)
        stats = commit.replace(
            DECK_STATS, stats_from_totals(compute_deck_totals(results, decks))
        )
        report = order_report(classify(stats).select(*REPORT_COLUMNS))
        write_dashboard(commit, report, source_dir)
    return output


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each reported deck's statistics after loading sheets and then applying corrections."""
    stats = refresh_all(spark, source_dir, make_scratch_path(spark, "nightly")).read(
        DECK_STATS
    )
    return stats.select("deck_name", "appearances", "top_count", "last_seen")

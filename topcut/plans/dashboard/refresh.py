"""The refresh job that publishes all dashboard tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from topcut.plans.dashboard.chart import (
    build_chart_dividers,
    build_chart_points,
    chart_series,
)
from topcut.plans.dashboard.report import deck_performance
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.scratch import make_scratch_path

log = logging.getLogger(__name__)


def write_dashboard(commit: Commit, report: DataFrame, source_dir: str) -> None:
    """Write ``report`` and the chart tables, logging a warning if the report is empty."""
    report = commit.replace("report", report, ordered=True)
    commit.replace("points", build_chart_points(report))
    commit.replace("dividers", build_chart_dividers(report))
    commit.replace("series", chart_series(report))
    if report.isEmpty():
        log.warning(
            "No deck in %s has enough appearances; the dashboard is empty", source_dir
        )


def publish_dashboard(
    spark: SparkSession, source_dir: str, output_dir: str
) -> OutputFolder:
    """Rebuild the ``report``, ``points``, ``dividers`` and ``series`` tables.

    All four are replaced in a single commit, so the chart stays consistent with the
    report. If a source is missing, the job fails before writing anything.
    """
    report = deck_performance(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        write_dashboard(commit, report, source_dir)
    return output


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the report and all chart tables, then return the four chart series."""
    return publish_dashboard(
        spark, source_dir, make_scratch_path(spark, "dashboard")
    ).read("series")

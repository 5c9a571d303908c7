"""Deck metrics by regional circuit and tournament tier."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.quadrants import classify_totals
from topcut.operators.spreading import repartition_by_size
from topcut.operators.totals import (
    COUNT_COLUMNS,
    DATE_COLUMNS,
    sum_counts,
    compute_deck_totals,
    with_top_rate,
    filter_min_appearances,
)
from topcut.sources.outputs import OutputFolder
from topcut.sources.scratch import make_scratch_path
from topcut.sources.tables import Source

CIRCUIT_REPORTS = "circuit_reports"

# Maps each cube dimension to the flag marking rows that are aggregated across it.
FILTERS = {"circuit": "all_circuits", "tier": "all_tiers", "year": "all_years"}

# Approximate size of the cube relative to the input results.
CUBE_EXPANSION_FACTOR = 3


def _with_venue(results: DataFrame, tournaments: DataFrame) -> DataFrame:
    venues = tournaments.select("tournament_id", "circuit", "tier")
    return results.join(venues.hint("shuffle_hash"), "tournament_id", "left")


def _circuit_partition_key(circuit: Column) -> Column:
    """Hash the circuit name, as empty, long and accented names are unsafe in partition paths."""
    return F.coalesce(F.md5(circuit), F.lit("none"))


def build_circuit_reports(
    results: DataFrame, decks: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Classify decks against their circuit's mean appearances. Null circuits form one group."""
    totals = compute_deck_totals(
        _with_venue(results, tournaments), decks, "circuit"
    ).drop(*DATE_COLUMNS)
    return classify_totals(totals, "circuit").select(
        "circuit",
        "deck_name",
        *COUNT_COLUMNS,
        "top_rate",
        "mean_appearances",
        "category"
    )


def publish_circuit_reports(
    spark: SparkSession, source_dir: str, output_dir: str
) -> OutputFolder:
    """Rebuild the ``circuit_reports`` table, partitioned by circuit for partition pruning."""
    source = Source(spark, source_dir)
    reports = build_circuit_reports(source.results, source.decks, source.tournaments)
    keyed_reports = reports.withColumn(
        "circuit_key", _circuit_partition_key(F.col("circuit"))
    )
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.replace(CIRCUIT_REPORTS, keyed_reports, partition_by=["circuit_key"])
    return output


def read_circuit(output: OutputFolder, circuit: str | None) -> DataFrame:
    """Read one circuit's published report, scanning only its partition."""
    key = _circuit_partition_key(F.lit(circuit).cast("string"))
    return (
        output.read(CIRCUIT_REPORTS)
        .filter(F.col("circuit_key") == key)
        .drop("circuit_key")
    )


def build_filter_cube(
    results: DataFrame, decks: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Build a cube of per-deck metrics over circuit, tier and year.

    The eight grouping sets are rolled up from the finest-grained totals rather than raw results.
    The totals are repartitioned by deck first, so the 8x exploded rows are never shuffled.
    """
    enriched = _with_venue(results, tournaments).withColumn("year", F.year("date"))
    grouping_sets = [
        F.struct(*map(F.lit, flags))
        for flags in product((False, True), repeat=len(FILTERS))
    ]
    base_totals = repartition_by_size(
        compute_deck_totals(enriched, decks, *FILTERS),
        "deck_name",
        growth=CUBE_EXPANSION_FACTOR,
    )
    exploded = base_totals.select(
        "*", F.inline(F.array(*grouping_sets)).alias(*FILTERS.values())
    )
    masked_dimensions = {
        column: F.when(~F.col(flag), F.col(column)) for column, flag in FILTERS.items()
    }
    cube = sum_counts(
        exploded.withColumns(masked_dimensions),
        "deck_name",
        *FILTERS,
        *FILTERS.values()
    )
    return with_top_rate(filter_min_appearances(cube))


def deck_performance_by_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the per-circuit quadrant reports to a partitioned table and read them back."""
    output = publish_circuit_reports(
        spark, source_dir, make_scratch_path(spark, "circuits")
    )
    return output.read(CIRCUIT_REPORTS).drop("circuit_key")


def conversion_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-deck metrics for every combination of circuit, tier and year filters."""
    source = Source(spark, source_dir)
    return build_filter_cube(source.results, source.decks, source.tournaments)

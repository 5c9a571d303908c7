"""The quadrant report over time: seasons, month-end snapshots and quarterly transitions."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.functions.dates import (
    load_date,
    month_start,
    calendar_months_between,
    quarter_start,
)
from topcut.operators.quadrants import classify, classify_totals
from topcut.operators.totals import (
    COUNT_COLUMNS,
    DATE_COLUMNS,
    compute_deck_totals,
    with_top_rate,
    filter_min_appearances,
    drop_null_rows,
)
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

ABSENT = "ABSENT"


def _year_key(date_column: str) -> Column:
    """Return the year clamped to [MINYEAR, MAXYEAR], or MAXYEAR for a null date."""
    return F.greatest(F.least(F.year(date_column), F.lit(MAXYEAR)), F.lit(MINYEAR))


def join_seasons(results: DataFrame, seasons: DataFrame) -> DataFrame:
    """Join each result to every season that contains its date, adding ``season_id``.

    Seasons are exploded by year so that the range join can run as a hash join.
    """
    years = F.explode(F.sequence(_year_key("starts_on"), _year_key("ends_on")))
    season_years = seasons.select(
        "season_id", "starts_on", "ends_on", years.alias("season_year")
    )
    in_season = F.col("date").between(F.col("starts_on"), F.coalesce("ends_on", "date"))
    joined = results.join(
        season_years, (_year_key("date") == F.col("season_year")) & in_season
    )
    return joined.select(*results.columns, "season_id")


def build_season_reports(
    results: DataFrame, decks: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Classify each season's decks against that season's mean appearances."""
    totals = compute_deck_totals(
        join_seasons(results, seasons), decks, "season_id"
    ).drop(*DATE_COLUMNS)
    return (
        classify_totals(totals, "season_id")
        .join(seasons, "season_id")
        .select(
            "season_id", "season", "deck_name", *COUNT_COLUMNS, "top_rate", "category"
        )
    )


def build_month_end_reports(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Build cumulative month-end report snapshots by load date, including months with no loads.

    A deck's metrics change only in months when it has results loaded. Those rows are
    materialized with their duration in months and only then exploded into snapshots.
    """
    loads = results.withColumn("month", month_start(load_date()))
    end_month_exclusive = loads.agg(F.add_months(F.max("month"), 1)).scalar()
    deck_window = Window.partitionBy("deck_name").orderBy("month")
    running_totals = compute_deck_totals(loads, decks, "month").select(
        "deck_name",
        "month",
        *(F.sum(column).over(deck_window).alias(column) for column in COUNT_COLUMNS),
        F.lead("month").over(deck_window).alias("next_change"),
    )
    duration_months = calendar_months_between(
        "month", F.coalesce("next_change", end_month_exclusive)
    )
    intervals = materialize(
        with_top_rate(filter_min_appearances(running_totals)).withColumn(
            "months", duration_months
        )
    )
    exploded = intervals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    )
    snapshots = classify(
        exploded.withColumn("month", F.add_months("month", "later")), "month"
    )
    return snapshots.select(
        "month", "deck_name", *COUNT_COLUMNS, "top_rate", "category"
    )


def count_quarterly_transitions(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Count decks per quarter by their previous and current quadrant."""
    dated_results = drop_null_rows(results, "date").withColumn(
        "quarter", quarter_start()
    )
    stats = materialize(
        with_top_rate(
            filter_min_appearances(
                compute_deck_totals(dated_results, decks, "quarter").drop(*DATE_COLUMNS)
            )
        )
    )

    deck_window = Window.partitionBy("deck_name").orderBy("quarter")
    in_previous_quarter = F.lag("quarter").over(deck_window) == F.add_months(
        "quarter", -3
    )
    in_next_quarter = (
        F.lead("quarter").over(deck_window).eqNullSafe(F.add_months("quarter", 3))
    )
    classified = classify(stats, "quarter").withColumns(
        {
            "before": F.when(
                in_previous_quarter, F.lag("category").over(deck_window)
            ).otherwise(ABSENT),
            "stays": in_next_quarter,
        }
    )

    def build_transition(
        quarter: Column, from_category: Column, to_category: Column
    ) -> Column:
        return F.struct(
            quarter.alias("quarter"),
            from_category.alias("from_category"),
            to_category.alias("to_category"),
        )

    entry_transition = build_transition(
        F.col("quarter"), F.col("before"), F.col("category")
    )
    exit_transition = build_transition(
        F.add_months("quarter", 3), F.col("category"), F.lit(ABSENT)
    )
    transitions = F.when(F.col("stays"), F.array(entry_transition)).otherwise(
        F.array(entry_transition, exit_transition)
    )
    first_quarter, last_quarter = (
        stats.agg(agg_func("quarter")).scalar() for agg_func in (F.min, F.max)
    )
    return (
        classified.select(F.inline(transitions))
        .groupBy("quarter", "from_category", "to_category")
        .agg(F.count("*").alias("decks"))
        .filter((F.col("quarter") > first_quarter) & (F.col("quarter") <= last_quarter))
    )


def deck_performance_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quadrant report per season, comparing decks only within the same season."""
    source = Source(spark, source_dir)
    return build_season_reports(source.results, source.decks, source.seasons)


def deck_performance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a snapshot of the quadrant report as of each month end."""
    source = Source(spark, source_dir)
    return build_month_end_reports(source.results, source.decks)


def category_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deck counts for each quarter-over-quarter quadrant transition."""
    source = Source(spark, source_dir)
    return count_quarterly_transitions(source.results, source.decks)

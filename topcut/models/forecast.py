"""Forecast each deck's monthly appearances.

A forecast is ``scale * level - offset``, clipped at 0, where the level is the exponentially
weighted mean of the deck's monthly counts. Decay, scale and offset are tuned by backtesting on
the deck histories, separately for each activity class: a rare deck's typical month is below
its mean, while a common deck is best predicted by its latest month.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import sum_if
from topcut.functions.dates import calendar_months_between
from topcut.operators.joins import match
from topcut.operators.spreading import repartition_by_size
from topcut.operators.totals import MIN_APPEARANCES, compute_deck_totals, drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

FIRST_MONTH = date(2024, 10, 1)
BACKTESTS = 6

# Each activity class has about CLASS_RATIO times the yearly appearances of the one below.
CLASSES, CLASS_RATIO = 6, 4

# This decay gives the same average data age as a twelve-month moving average.
YEARLY_DECAY = 11 / 13

DECAYS = (0.5, 0.2, 0.8)
SCALES = (1.0, 0.9, 1.05, 0.8, 1.15)
OFFSETS = (0.0, 0.25, 0.5, 0.75)


def _build_series_features(
    results: DataFrame, decks: DataFrame, first_month: date, horizon: int
) -> DataFrame:
    """Build deck features as of ``first_month`` and each backtest origin ``back`` months earlier.

    Months before the origin determine ``levels``, one per decay, and the ``activity`` class.
    ``future`` holds the monthly counts from the origin onwards.
    """
    months_ahead = calendar_months_between(F.lit(first_month), "date")
    dated = (
        drop_null_rows(results, "date")
        .withColumn("ahead", months_ahead)
        .filter(F.col("ahead") < horizon)
    )
    origin_offsets = F.explode(F.lit([0, *range(horizon, horizon + BACKTESTS)]))
    relative_month = F.col("ahead") + F.col("back")
    count = F.col("appearances")

    def smoothed_level(decay: float) -> Column:
        # Decimal sums are order-independent, which keeps forecasts deterministic.
        decayed = (count * (1 - decay) * F.pow(decay, -1 - relative_month)).cast(
            "decimal(28, 12)"
        )
        return sum_if(relative_month < 0, decayed).cast("double")

    activity = F.floor(
        F.log(float(CLASS_RATIO), 1.5 + 12 * smoothed_level(YEARLY_DECAY))
    )
    # Repartition by deck first, so that the shuffle happens before rows are exploded per origin.
    return (
        repartition_by_size(
            compute_deck_totals(dated, decks, "ahead"), "deck_name", growth=2
        )
        .withColumn("back", origin_offsets)
        .groupBy("deck_name", "back")
        .agg(
            sum_if(relative_month < 0, count).alias("known"),
            F.array(*map(smoothed_level, DECAYS)).alias("levels"),
            F.least(activity, F.lit(CLASSES - 1)).alias("activity"),
            F.array(
                *(sum_if(relative_month == step, count) for step in range(horizon))
            ).alias("future"),
        )
        .filter(F.col("known") >= MIN_APPEARANCES)
    )


def _forecast_expr() -> Column:
    return F.expr("greatest(rule.scale * levels[rule.level] - rule.offset, 0)")


def _rules() -> Column:
    """Return the parameter grid as an array of rules. The first is the simplest and wins ties."""
    rules = (
        f"named_struct('level', {level}, 'scale', {scale:e}, 'offset', {offset:e})"
        for level, scale, offset in product(range(len(DECAYS)), SCALES, OFFSETS)
    )
    return F.expr(f"array({', '.join(rules)})")


def _select_best_rules(series: DataFrame, horizon: int) -> DataFrame:
    """Select the rule with the lowest absolute backtest error for each activity class."""
    # Sum errors as integer thousandths, so that the selection is independent of summation order.
    error = sum(
        F.abs(F.col("future")[month] - F.col("forecast")) for month in range(horizon)
    )
    return (
        series.filter("back > 0")
        .select("*", F.posexplode(_rules()).alias("number", "rule"))
        .withColumn("forecast", _forecast_expr())
        .groupBy("activity", "number")
        .agg(F.sum(F.floor(1000 * error)).alias("error"))
        .groupBy("activity")
        .agg(F.min_by("number", F.struct("error", "number")).alias("number"))
    )


def forecast_appearances(
    results: DataFrame,
    decks: DataFrame,
    first_month: date = FIRST_MONTH,
    horizon: int = 3,
) -> DataFrame:
    """Return each deck's ``forecast`` and ``actual`` count for ``horizon`` months from ``first_month``.

    Forecasts use only results dated before that month.
    """
    first_month = first_month.replace(day=1)
    series = materialize(_build_series_features(results, decks, first_month, horizon))
    return (
        match(
            series.filter("back = 0"),
            _select_best_rules(series, horizon),
            ["activity"],
            "left",
        )
        .withColumn("rule", F.get(_rules(), F.zeroifnull("number")))
        .select("*", F.posexplode("future").alias("ahead", "actual"))
        .select(
            "deck_name",
            F.add_months(F.lit(first_month), "ahead").alias("month"),
            _forecast_expr().alias("forecast"),
            "actual",
        )
    )


def deck_appearances_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deck's forecast and actual appearances for the last three months of 2024."""
    source = Source(spark, source_dir)
    return forecast_appearances(source.results, source.decks)

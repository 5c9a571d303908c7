"""Sensitivity analysis of the quadrant classification over the report's three thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import sum_if
from topcut.functions.categories import (
    CRINGES,
    FAN_FAVOURITES,
    HIDDEN_GEMS,
    TOPPERS,
    classify_quadrant,
)
from topcut.functions.rates import TOP_N, made_cut, top_rate
from topcut.operators.joins import match
from topcut.operators.quadrants import RATE_THRESHOLD
from topcut.operators.totals import (
    MIN_APPEARANCES,
    aggregate_deck_measures,
    filter_min_appearances,
)
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

PARAMETER_COLUMNS = ("top_n", "min_appearances", "rate_threshold")
QUADRANT_COUNTS = {
    "toppers": TOPPERS,
    "hidden_gems": HIDDEN_GEMS,
    "fan_favourites": FAN_FAVOURITES,
    "cringes": CRINGES,
}


def _build_count_profiles(
    results: DataFrame, decks: DataFrame, cutoffs: list[int]
) -> DataFrame:
    """Count decks by ``appearances`` and ``top_counts``, an array with one count per cutoff."""
    count_exprs = {f"top_{cutoff}": F.count_if(made_cut(cutoff)) for cutoff in cutoffs}
    return (
        aggregate_deck_measures(results, decks, appearances=F.count("*"), **count_exprs)
        .groupBy("appearances", F.array(*count_exprs).alias("top_counts"))
        .agg(F.count("*").alias("decks"))
    )


def _explode_parameter_grid(*param_values: Sequence[int]) -> Column:
    combinations = (
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(PARAMETER_COLUMNS, values, strict=True)
            )
        )
        for values in product(*param_values)
    )
    return F.inline(F.array(*combinations))


def sweep_thresholds(
    results: DataFrame,
    decks: DataFrame,
    top_ns: Sequence[int] = (1, 2, 4, 8),
    min_appearances: Sequence[int] = (2, 5, 20),
    rate_thresholds: Sequence[int] = (40, 50, 60),
) -> DataFrame:
    """Count the decks per quadrant and the reclassified decks for each parameter combination.

    The results are scanned once. Decks with equal counts always share a quadrant, so the
    grid is evaluated on the distinct count profiles rather than on every deck.
    """
    cutoffs = sorted({TOP_N, *top_ns})
    profiles = materialize(_build_count_profiles(results, decks, cutoffs))
    param_grid = _explode_parameter_grid(top_ns, min_appearances, rate_thresholds)
    appearances = F.col("appearances")
    weighted_mean = (F.sum(appearances * F.col("decks")) / F.sum("decks")).alias(
        "mean_appearances"
    )

    def classify_profile(
        top_n: Column, rate_threshold: Column, mean_appearances: Column
    ) -> Column:
        top_count = F.element_at(F.map_from_arrays(F.lit(cutoffs), "top_counts"), top_n)
        return classify_quadrant(
            top_rate(top_count) >= rate_threshold, appearances >= mean_appearances
        )

    baseline_category = classify_profile(
        F.lit(TOP_N),
        F.lit(RATE_THRESHOLD),
        filter_min_appearances(profiles).agg(weighted_mean).scalar(),
    )
    trial_category = classify_profile(
        F.col("top_n"), F.col("rate_threshold"), F.col("mean_appearances")
    )
    trials = profiles.select("*", param_grid).filter(
        appearances >= F.col("min_appearances")
    )
    trial_stats = (
        match(
            trials,
            trials.groupBy(*PARAMETER_COLUMNS).agg(weighted_mean),
            PARAMETER_COLUMNS,
        )
        .withColumns(
            {
                "varied": trial_category,
                "usual": F.when(appearances >= MIN_APPEARANCES, baseline_category),
            }
        )
        .groupBy(*PARAMETER_COLUMNS)
        .agg(
            F.sum("decks").alias("decks"),
            weighted_mean,
            *(
                sum_if(F.col("varied") == label, "decks").alias(name)
                for name, label in QUADRANT_COUNTS.items()
            ),
            sum_if(~F.col("varied").eqNullSafe(F.col("usual")), "decks").alias(
                "changed"
            ),
        )
    )
    all_combinations = results.sparkSession.range(1, numPartitions=1).select(param_grid)
    return all_combinations.join(trial_stats, list(PARAMETER_COLUMNS), "left").fillna(
        0, ["decks", *QUADRANT_COUNTS, "changed"]
    )


def threshold_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure quadrant sensitivity to the top-N cutoff, minimum appearances and rate threshold."""
    source = Source(spark, source_dir)
    return sweep_thresholds(source.results, source.decks)

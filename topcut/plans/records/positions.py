"""Deck finishing-position metrics beyond the top-4 cutoff."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import sum_if
from topcut.functions.rates import TOP_N, made_cut
from topcut.operators.joins import match
from topcut.operators.ordering import integer_block, exact_quantile, with_running_total
from topcut.operators.totals import (
    COUNT_COLUMNS,
    aggregate_deck_measures,
    compute_deck_totals,
    filter_min_appearances,
    drop_null_rows,
)
from topcut.sources.tables import Source

CUTS = (1, 2, 4, 8, 16)
QUARTILES = {
    "q1_position": Fraction(1, 4),
    "median_position": Fraction(1, 2),
    "q3_position": Fraction(3, 4),
}


def profile_positions(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Compute each deck's top-N counts and exact quartiles from a histogram of positions."""
    histogram = compute_deck_totals(results, decks, "position").withColumn(
        "placed", F.when(F.isnull("position"), 0).otherwise(F.col("appearances"))
    )
    sort_key = F.zeroifnull("position")
    cumulative = with_running_total(
        histogram, ["deck_name"], sort_key, "placed", integer_block(sort_key)
    )
    return filter_min_appearances(
        cumulative.groupBy("deck_name").agg(
            F.sum("appearances").alias("appearances"),
            sum_if(F.isnull("position"), "appearances").alias("unplaced"),
            *(sum_if(made_cut(cut), "appearances").alias(f"top_{cut}") for cut in CUTS),
            *(
                exact_quantile("position", quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
        )
    )


def compare_to_random_baseline(
    results: DataFrame, decks: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Compare each deck's top finishes with the number expected by chance in the same tournaments."""
    valid_results = drop_null_rows(results, "tournament_id")
    field_sizes = valid_results.groupBy("tournament_id").agg(
        F.count("*").cast("double").alias("field")
    )
    totals = aggregate_deck_measures(
        match(valid_results, field_sizes, ["tournament_id"]),
        decks,
        appearances=F.count("*"),
        top_count=F.count_if(made_cut(top_n)),
        fields=F.sum("field"),
        expected_top=F.sum(F.least(top_n / F.col("field"), F.lit(1.0))),
    )
    return filter_min_appearances(totals).select(
        "deck_name",
        *COUNT_COLUMNS,
        (F.col("fields") / F.col("appearances")).alias("mean_field"),
        "expected_top",
        (F.col("top_count") / F.col("expected_top")).alias("lift"),
    )


def deck_position_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each deck's finish counts at five cutoffs and its exact position quartiles."""
    source = Source(spark, source_dir)
    return profile_positions(source.results, source.decks)


def field_size_adjusted_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each deck's top-4 lift over chance, since a top 4 is easier in a small tournament."""
    source = Source(spark, source_dir)
    return compare_to_random_baseline(source.results, source.decks)

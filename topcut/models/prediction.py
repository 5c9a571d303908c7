"""Predict each entry's probability of making the top cut, training on entries before a cutoff date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.rates import made_cut
from topcut.operators.joins import match
from topcut.operators.spreading import repartition_by_size
from topcut.operators.totals import drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

CUTOFF = date(2024, 7, 1)
ENTRY_KEY = ("tournament_id", "player_id", "deck_id")
FEATURES = ("venue_odds", "deck_edge", "player_edge")

# Smoothing strength: the number of entries at which a group's own data weighs as much as the prior.
VENUE_PRIOR_WEIGHT = 10
RECORD_PRIOR_WEIGHT = 10

# Larger field sizes are bucketed on a log scale, with two buckets per doubling.
EXACT_FIELD_SIZES = 16

MIN_PROBABILITY = 1e-4


def _build_entries(
    results: DataFrame, tournaments: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per entry, with ``label`` set only for entries dated before ``cutoff``."""
    entrants = F.col("entrants")
    size_bucket = F.when(
        entrants > EXACT_FIELD_SIZES, EXACT_FIELD_SIZES + F.floor(2 * F.log2(entrants))
    )
    return (
        repartition_by_size(
            drop_null_rows(results, *ENTRY_KEY, "date"), "tournament_id", "player_id"
        )
        .groupBy(*ENTRY_KEY)
        .agg(F.min("date").alias("date"), (F.count_if(made_cut()) > 0).alias("top_cut"))
        .join(tournaments.hint("shuffle_hash"), "tournament_id", "left")
        .select(
            *ENTRY_KEY,
            "top_cut",
            F.when(F.col("date") < cutoff, F.col("top_cut").cast("int")).alias("label"),
            "tier",
            size_bucket.otherwise(entrants).alias("field"),
        )
    )


def _with_venue_rate(entries: DataFrame) -> DataFrame:
    """Add ``venue_rate``, the smoothed top-cut rate for tournaments of the same tier and size."""
    venue_counts = materialize(
        drop_null_rows(entries, "label")
        .groupBy("field", "tier")
        .agg(F.sum("label").alias("hits"), F.count("*").alias("tries"))
    )
    sums = [F.sum(name).alias(name) for name in ("hits", "tries")]
    successes = F.zeroifnull("hits")
    trials = F.zeroifnull("tries")

    def smoothed_rate(prior_rate: Column) -> Column:
        return (successes + VENUE_PRIOR_WEIGHT * prior_rate) / (
            trials + VENUE_PRIOR_WEIGHT
        )

    global_rate = venue_counts.agg(*sums).select(smoothed_rate(F.lit(0.5)))
    with_rate = entries.withColumn("venue_rate", global_rate.scalar())
    for keys in (["field"], ["field", "tier"]):
        with_rate = match(
            with_rate, venue_counts.groupBy(*keys).agg(*sums), keys, "left"
        )
        with_rate = with_rate.withColumn(
            "venue_rate", smoothed_rate(F.col("venue_rate"))
        ).drop("hits", "tries")
    return with_rate


def _with_features(entries: DataFrame) -> DataFrame:
    """Add the log odds of ``venue_rate`` and the smoothed deck and player residuals against it.

    The deck and player features are leave-one-out: excluding an entry's own outcome avoids
    target leakage, so they mean the same in training and in prediction. Residuals are summed
    as decimals, which makes the sums order-independent.
    """
    residual = (F.col("label") - F.col("venue_rate")).cast("decimal(8, 6)")
    with_residuals = materialize(
        _with_venue_rate(entries).withColumn("surprise", residual)
    )
    leave_one_out_count = F.zeroifnull("known") - F.isnotnull("label").cast("int")
    leave_one_out_sum = (F.zeroifnull("record") - F.zeroifnull("surprise")).cast(
        "double"
    )

    features = with_residuals.withColumn(
        "venue_odds", F.expr("ln(venue_rate / (1 - venue_rate))")
    )
    for key, feature in (("deck_id", "deck_edge"), ("player_id", "player_edge")):
        residual_totals = with_residuals.groupBy(key).agg(
            F.sum("surprise").alias("record"), F.count("label").alias("known")
        )
        # Use a shuffle hash join with the totals as the build side to avoid sorting the entries.
        features = (
            match(features, residual_totals.hint("shuffle_hash"), [key], "left")
            .withColumn(
                feature, leave_one_out_sum / (leave_one_out_count + RECORD_PRIOR_WEIGHT)
            )
            .drop("record", "known")
        )
    return features.select(*ENTRY_KEY, "top_cut", "label", *FEATURES)


def _fit_log_odds(features: DataFrame) -> Column:
    """Fit log odds by logistic regression, or use ``venue_odds`` given fewer than two classes."""
    training = drop_null_rows(features, "label").select(
        "label", array_to_vector(F.array(*FEATURES)).alias("features")
    )
    if training.select("label").distinct().count() < 2:
        return F.col("venue_odds")
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training)
    # The last digits depend on summation order, so round to keep runs reproducible.
    weights = model.coefficients.toArray().round(4).tolist()
    terms = (
        F.col(feature) * weight
        for feature, weight in zip(FEATURES, weights, strict=True)
    )
    return sum(terms, F.lit(round(model.intercept, 4)))


def predict_top_cut(
    results: DataFrame, tournaments: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the actual outcome and predicted ``probability`` of each entry on or after ``cutoff``."""
    features = materialize(
        _with_features(materialize(_build_entries(results, tournaments, cutoff)))
    )
    raw_probability = 1 / (1 + F.exp(-_fit_log_odds(features)))
    probability = (MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * raw_probability).alias(
        "probability"
    )
    return features.filter(F.isnull("label")).select(*ENTRY_KEY, "top_cut", probability)


def top_cut_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the top-4 probability of entries from July 2024 onwards, training on earlier ones."""
    source = Source(spark, source_dir)
    return predict_top_cut(source.results, source.tournaments)

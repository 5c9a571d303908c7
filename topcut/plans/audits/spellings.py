"""Detect near-duplicate deck names that split one deck's results across report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.names import display_name, plain_name
from topcut.operators.joins import match
from topcut.operators.near_names import one_edit_apart
from topcut.operators.totals import drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source


def _count_name_appearances(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Count appearances for every name in the dimension, including names without a deck ID."""
    result_counts = results.groupBy("deck_id").agg(F.count("*").alias("appearances"))
    return (
        match(
            drop_null_rows(decks, "deck"),
            drop_null_rows(result_counts, "deck_id"),
            ["deck_id"],
            "left",
        )
        .groupBy(F.col("deck").alias("deck_name"))
        .agg(F.zeroifnull(F.sum("appearances")).alias("appearances"))
    )


def find_name_variants(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Find names that share a normalised form, with the most played spelling as ``preferred``."""
    names = materialize(
        _count_name_appearances(results, decks).withColumn(
            "folded", plain_name("deck_name")
        )
    )
    most_played = F.min_by("deck_name", F.struct(-F.col("appearances"), "deck_name"))
    variant_groups = (
        names.groupBy("folded")
        .agg(F.count("*").alias("spellings"), most_played.alias("preferred"))
        .filter(F.col("spellings") > 1)
    )
    return match(names, variant_groups, ["folded"]).select(
        "deck_name", "folded", "spellings", "appearances", "preferred"
    )


def find_typo_pairs(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Find all pairs of lowercased names with a Levenshtein distance of 1."""
    names = _count_name_appearances(
        results, decks.withColumn("deck", display_name("deck"))
    )
    return one_edit_apart(names, "deck_name").selectExpr(
        "a.deck_name AS name_a",
        "b.deck_name AS name_b",
        "a.appearances AS appearances_a",
        "b.appearances AS appearances_b",
    )


def deck_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report names that differ only in case, whitespace or accents, with the preferred spelling."""
    source = Source(spark, source_dir)
    return find_name_variants(source.results, source.decks)


def deck_name_typo_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report name pairs with an edit distance of 1 as candidates for merging."""
    source = Source(spark, source_dir)
    return find_typo_pairs(source.results, source.decks)

"""Group deck ids that refer to the same deck into families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.names import display_name
from topcut.operators.components import find_connected_components
from topcut.operators.joins import match
from topcut.operators.quadrants import classify_totals
from topcut.operators.totals import (
    COUNT_COLUMNS,
    deduplicate_decks,
    aggregate_results,
    drop_null_rows,
)
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source


def find_deck_families(decks: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each known ``deck_id`` to the smallest id connected to it by aliases or shared names."""
    named_decks = drop_null_rows(decks, "deck_id", "deck")
    min_ids = named_decks.groupBy("deck").agg(F.min("deck_id").alias("same_as_id"))
    name_edges = match(named_decks, min_ids, ["deck"])
    alias_edges = aliases.select("deck_id", "same_as_id")
    roots = find_connected_components(
        alias_edges.union(name_edges.select(*alias_edges.columns))
    ).toDF("deck_id", "root")

    all_ids = decks.select("deck_id").union(
        alias_edges.select(F.explode(F.array(*alias_edges.columns)))
    )
    return (
        drop_null_rows(all_ids, "deck_id")
        .distinct()
        .join(roots, "deck_id", "left")
        .select("deck_id", F.coalesce("root", "deck_id").alias("family_id"))
    )


def compute_family_totals(
    results: DataFrame, decks: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each deck id with its family's size and totals, without double-counting results."""
    members = materialize(find_deck_families(decks, aliases))
    totals = (
        members.join(aggregate_results(results, "deck_id"), "deck_id", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"),
            *(
                F.zeroifnull(F.sum(column)).alias(f"family_{column}")
                for column in COUNT_COLUMNS
            ),
        )
    )
    return match(members, totals, ["family_id"])


def build_family_report(
    results: DataFrame, decks: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Classify families into quadrants, labelling each by its most played id that has a name."""
    member_totals = (
        find_deck_families(decks, aliases)
        .join(aggregate_results(results, "deck_id"), "deck_id")
        .join(deduplicate_decks(decks), "deck_id", "left")
    )
    name_sort_key = F.when(F.isnotnull("deck"), F.struct(-F.col("appearances"), "deck"))
    totals = member_totals.groupBy("family_id").agg(
        display_name(F.min_by("deck", name_sort_key)).alias("deck"),
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
    )
    return classify_totals(totals).drop("mean_appearances")


def deck_alias_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group deck ids by shared names and transitive aliases, and attach each family's totals."""
    source = Source(spark, source_dir)
    return compute_family_totals(source.results, source.decks, source.aliases)


def deck_family_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the quadrant report, counting a deck's spelling variants and renames as one deck."""
    source = Source(spark, source_dir)
    return build_family_report(source.results, source.decks, source.aliases)

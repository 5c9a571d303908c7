"""Aggregate results by deck.

A deck is identified by its exact stored name, with null treated as one name. Results with no
matching deck ID are dropped, duplicate results count, and an ID listed twice doubles its counts.

A *totals* row has ``appearances``, ``top_count``, ``first_seen`` and ``last_seen``. Totals are
mergeable, so results are pre-aggregated by ID before the join to deck names: even a deck with a
third of all results produces one row per scan task, and names are never copied onto result rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topcut.functions import ColumnOrName
from topcut.functions.rates import TOP_N, made_cut, top_rate
from topcut.operators.spreading import group_by_salted_keys, repartition_by_size

MIN_APPEARANCES = 2
COUNT_COLUMNS = ("appearances", "top_count")
DATE_COLUMNS = ("first_seen", "last_seen")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that supports pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def join_deck_names(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Add ``deck_name``, returning one row per result and matching dimension row."""
    return results.join(
        decks.select("deck_id", F.col("deck").alias("deck_name")), "deck_id"
    )


def count_deck_listings(decks: DataFrame) -> DataFrame:
    """Count dimension rows per (``deck_id``, ``deck_name``) as ``copies``, skipping null IDs."""
    return (
        drop_null_rows(decks, "deck_id")
        .groupBy("deck_id", F.col("deck").alias("deck_name"))
        .agg(F.count("*").alias("copies"))
    )


def deduplicate_decks(decks: DataFrame) -> DataFrame:
    """Keep the minimum non-null name for each deck ID to prevent join fan-out."""
    return (
        drop_null_rows(decks, "deck_id", "deck")
        .groupBy("deck_id")
        .agg(F.min("deck").alias("deck"))
    )


def totals_agg_exprs(top_n: int = TOP_N) -> list[Column]:
    """Return the aggregate expressions that compute totals for a group of results."""
    return [
        F.count("*").alias("appearances"),
        F.count_if(made_cut(top_n)).alias("top_count"),
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
    ]


def aggregate_results(
    results: DataFrame, *keys: ColumnOrName, top_n: int = TOP_N
) -> DataFrame:
    """Aggregate results into one totals row per group."""
    return results.groupBy(*keys).agg(*totals_agg_exprs(top_n))


def sum_counts(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum ``appearances`` and ``top_count`` by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
    )


def merge_totals(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Merge partial totals into one row per group."""
    return totals.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def aggregate_by_deck_name(
    totals: DataFrame, decks: DataFrame, *keys: str
) -> DataFrame:
    """Roll up totals by ``deck_id`` and ``keys`` into totals by ``deck_name`` and ``keys``."""
    scaled_counts = {
        column: F.col(column) * F.col("copies") for column in COUNT_COLUMNS
    }
    if keys:
        joined = totals.join(count_deck_listings(decks).hint("shuffle_hash"), "deck_id")
        joined = repartition_by_size(joined, "deck_name", *keys)
    else:
        joined = totals.join(count_deck_listings(decks), "deck_id")
    return merge_totals(joined.withColumns(scaled_counts), "deck_name", *keys)


def compute_deck_totals(
    results: DataFrame, decks: DataFrame, *keys: str, top_n: int = TOP_N
) -> DataFrame:
    """Compute totals per deck, optionally also grouped by the result columns in ``keys``.

    With ``keys``, the output may have nearly as many rows as the input, so it uses more partitions.
    """
    if not keys:
        return aggregate_by_deck_name(
            aggregate_results(results, "deck_id", top_n=top_n), decks
        )
    salted_groups = group_by_salted_keys(
        drop_null_rows(results, "deck_id"), "deck_id", *keys
    )
    return aggregate_by_deck_name(
        salted_groups.agg(*totals_agg_exprs(top_n)), decks, *keys
    )


def aggregate_deck_measures(
    results: DataFrame, decks: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate custom measures per deck. Each measure must be additive (a count or a sum)."""
    by_id = results.groupBy("deck_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return (
        by_id.join(count_deck_listings(decks), "deck_id")
        .groupBy("deck_name")
        .agg(*(F.sum(F.col(name) * F.col("copies")).alias(name) for name in measures))
    )


def filter_min_appearances(
    totals: DataFrame, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Drop groups with fewer than ``min_appearances`` appearances."""
    return totals.filter(F.col("appearances") >= min_appearances)


def with_top_rate(totals: DataFrame) -> DataFrame:
    """Add each group's conversion rate as ``top_rate``."""
    return totals.withColumn("top_rate", top_rate())

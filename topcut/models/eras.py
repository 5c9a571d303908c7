"""Change-point detection that splits history into eras with a stable deck distribution.

A week's cost is its result count times the squared distance between its deck distribution and
its era's. With each week as a vector of counts by deck, an era's cost can be computed from the
dot products of its weeks alone. Spark sums those over the decks; the optimal change points are
then found exactly, by dynamic programming over a table whose size depends only on the calendar.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.dates import week_start
from topcut.operators.joins import match
from topcut.operators.totals import compute_deck_totals, drop_null_rows
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

DECKS_PER_BLOCK = 2000

# A cost is the difference of two sums, so further digits are floating-point noise.
COST_DIGITS = 10


def _compute_partial_dot_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial dot products between pairs of weeks, one block of decks at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, DECKS_PER_BLOCK):
            deck_histories = batch["career"].slice(start, DECKS_PER_BLOCK)
            cells = deck_histories.flatten()
            weeks, col_idx = np.unique(
                cells.field("week").to_numpy(), return_inverse=True
            )
            row_idx = np.repeat(
                np.arange(len(deck_histories)),
                deck_histories.value_lengths().to_numpy(),
            )
            counts = np.zeros((len(deck_histories), len(weeks)))
            counts[row_idx, col_idx] = cells.field("appearances").to_numpy()
            products = np.tril(counts.T @ counts)
            later_idx, earlier_idx = products.nonzero()
            yield pa.record_batch(
                {
                    "week": weeks[later_idx],
                    "other": weeks[earlier_idx],
                    "product": products[later_idx, earlier_idx],
                }
            )


def _iter_week_dot_products(
    weekly_counts: DataFrame, weeks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each week's dot products with all earlier weeks and itself, in chronological order."""
    by_week = (
        weekly_counts.groupBy("deck_name")
        .agg(F.collect_list(F.struct("week", "appearances")).alias("career"))
        .select("career")
        .mapInArrow(
            _compute_partial_dot_products, "week int, other int, product double"
        )
        .groupBy("week", "other")
        .agg(F.sum("product").alias("product"))
        .groupBy("week")
        .agg(F.collect_list(F.array("other", "product")).alias("products"))
    )
    for week_idx, row in enumerate(by_week.orderBy("week").toLocalIterator()):
        other_weeks, values = np.array(row.products).T
        products = np.zeros(week_idx + 1)
        products[np.searchsorted(weeks, other_weeks)] = values
        yield products


def find_optimal_era_starts(
    sizes: np.ndarray, products: Iterable[np.ndarray], num_eras: int
) -> list[int]:
    """Return the index of each era's first week in the segmentation with the lowest total cost."""
    num_eras = min(num_eras, len(sizes))
    cumulative_sizes = np.cumulative_sum(sizes, include_initial=True)
    min_cost = np.full((num_eras + 1, len(sizes) + 1), np.inf)
    min_cost[0, 0] = 0
    last_start = np.zeros(min_cost.shape, dtype=int)

    # Entry i covers an era from week i to the current week. The arrays hold the sum of its weeks'
    # squared norms, each divided by the week's size, and the squared norm of their sum.
    weekly_sq_norms = np.zeros(len(sizes))
    pooled_sq_norms = np.zeros(len(sizes))
    for end, row in enumerate(products, start=1):
        weekly_sq_norms[:end] += row[-1] / sizes[end - 1]
        pooled_sq_norms[:end] += 2 * row[::-1].cumsum()[::-1] - row[-1]
        cost = weekly_sq_norms[:end] - pooled_sq_norms[:end] / (
            cumulative_sizes[end] - cumulative_sizes[:end]
        )
        total_costs = min_cost[:-1, :end] + cost
        min_cost[1:, end], last_start[1:, end] = total_costs.min(
            axis=1
        ), total_costs.argmin(axis=1)

    boundaries = [len(sizes)]
    for era in range(num_eras, 0, -1):
        boundaries.insert(0, int(last_start[era, boundaries[0]]))
    return boundaries[:-1]


def _summarise_eras(
    weekly_counts: DataFrame, week_sizes: DataFrame, first_weeks: list[int]
) -> DataFrame:
    """Return the date range, appearances and cost of the eras starting at ``first_weeks``."""
    started_eras = F.filter(
        F.lit(first_weeks).cast("array<int>"),
        lambda first_week: first_week <= F.col("week"),
    )
    appearances = F.col("appearances")
    by_deck = (
        match(
            weekly_counts, week_sizes.withColumn("era", F.size(started_eras)), ["week"]
        )
        .groupBy("era", "deck_name")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.sum(appearances).alias("appearances"),
            F.sum(appearances**2 / F.col("size")).alias("apart"),
        )
    )
    return by_deck.groupBy("era").agg(
        F.date_from_unix_date(F.min("first_week")).alias("first_week"),
        F.date_from_unix_date(F.max("last_week")).alias("last_week"),
        F.sum(appearances).alias("appearances"),
        F.round(
            F.abs(F.sum("apart") - F.sum(appearances**2) / F.sum(appearances)),
            COST_DIGITS,
        ).alias("cost"),
    )


def find_eras(results: DataFrame, decks: DataFrame, num_eras: int = 8) -> DataFrame:
    """Split the weeks that have results into ``num_eras`` contiguous eras, minimising total cost."""
    dated = drop_null_rows(results, "date").withColumn(
        "week", F.unix_date(week_start())
    )
    totals = compute_deck_totals(dated, decks, "week")
    weekly_counts = materialize(totals.select("deck_name", "week", "appearances"))
    week_sizes = weekly_counts.groupBy("week").agg(F.sum("appearances").alias("size"))
    weeks, sizes = (
        np.array(sorted(week_sizes.collect()), dtype=np.int64).reshape(-1, 2).T
    )
    starts = find_optimal_era_starts(
        sizes, _iter_week_dot_products(weekly_counts, weeks), num_eras
    )
    return _summarise_eras(weekly_counts, week_sizes, weeks[starts].tolist())


def field_shift_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return eight eras, split at the weeks when the deck distribution shifted."""
    source = Source(spark, source_dir)
    return find_eras(source.results, source.decks)

"""Segment decks by popularity and success using k-means instead of fixed thresholds."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.operators.fixed_point import MAX_ITERATIONS, ConvergenceError
from topcut.operators.totals import compute_deck_totals, filter_min_appearances
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

FEATURES = ("popularity", "success")

# Centroids are initialised on a grid with this many cells per axis, regardless of the deck count.
GRID_CELLS = 128
RESTARTS = 30
GRID_ITERATIONS = 50

# The last digits of a sum depend on summation order, so round to keep runs reproducible.
ROUNDING_DIGITS = 10


def _standardise(points: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance, and add each point's grid ``cell``."""
    agg_funcs = (F.avg, F.stddev_pop, F.min, F.max)
    summary = points.agg(
        *(
            F.array(*(agg_func(feature) for agg_func in agg_funcs))
            for feature in FEATURES
        )
    ).first()
    scaled = dict.fromkeys(FEATURES, F.lit(0.0))
    cell = F.lit(0)
    for feature, (mean, stddev, low, high) in zip(FEATURES, summary, strict=True):
        if low != high:
            scaled[feature] = (F.col(feature) - mean) / stddev
            bin_idx = F.floor((F.col(feature) - low) / (high - low) * GRID_CELLS)
            cell = cell * (GRID_CELLS + 1) + bin_idx
    return points.withColumn("cell", cell).withColumns(scaled)


class _ClusterSummary(NamedTuple):
    """Cluster means, sizes and labels, ordered by mean popularity."""

    means: np.ndarray
    sizes: np.ndarray
    labels: list[int]


def _summarise_clusters(points: DataFrame, label: Column) -> _ClusterSummary:
    mean = F.array(*(F.round(F.avg(feature), ROUNDING_DIGITS) for feature in FEATURES))
    summary = points.groupBy(label.alias("label")).agg(
        mean.alias("mean"), F.count("*").alias("n")
    )
    rows = sorted(summary.collect(), key=lambda row: row.mean)
    means = np.array([row.mean for row in rows])
    sizes = np.array([row.n for row in rows])
    return _ClusterSummary(means, sizes, [row.label for row in rows])


def _initialise_centroids(
    cells: _ClusterSummary, num_segments: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several k-means restarts on the grid, to avoid poor local optima."""
    cell_means, sizes = cells.means, cells.sizes
    rng = np.random.default_rng(seed)
    probabilities = np.sqrt(sizes) / np.sqrt(sizes).sum()

    def run_kmeans() -> tuple[float, list]:
        centroids = rng.choice(
            cell_means,
            min(num_segments, len(cell_means)),
            replace=False,
            p=probabilities,
        )
        for _ in range(GRID_ITERATIONS):
            distances = np.square(cell_means[:, None] - centroids).sum(axis=2)
            nearest = distances.argmin(axis=1)
            member_weights = (nearest == np.unique(nearest)[:, None]) * sizes
            centroids = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
        return sizes @ distances.min(axis=1), sorted(centroids.tolist())

    return np.array(min(run_kmeans() for _ in range(RESTARTS))[1])


def _distances(centroids: np.ndarray) -> Column:
    return F.array(
        *(
            F.hypot(F.col(FEATURES[0]) - x, F.col(FEATURES[1]) - y)
            for x, y in centroids.tolist()
        )
    )


def _fill_missing_centroids(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Add missing centroids by farthest-point selection, stopping if no distinct points remain."""
    while len(centroids) < num_segments:
        farthest = F.max(
            F.struct(
                F.round(F.array_min(_distances(centroids)), ROUNDING_DIGITS - 1),
                *FEATURES,
            )
        )
        distance, *point = points.agg(farthest).first()[0]
        if not distance:
            break
        centroids = np.vstack([centroids, point])
    return centroids


def fit_segments(
    results: DataFrame, decks: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each deck's standardised features and ``segment``, numbered by ascending popularity.

    There are fewer than ``num_segments`` segments only if there are fewer distinct points.
    """
    raw_features = filter_min_appearances(
        compute_deck_totals(results, decks)
    ).selectExpr(
        "deck_name",
        "ln(appearances) AS popularity",
        "top_count / appearances AS success",
    )
    points = _standardise(materialize(raw_features))
    cells = _summarise_clusters(points, F.col("cell"))
    if not cells.labels:
        return points.select("deck_name", *FEATURES, F.lit(1).alias("segment"))

    centroids = _initialise_centroids(cells, num_segments, seed)
    for _ in range(MAX_ITERATIONS):
        centroids = _fill_missing_centroids(points, centroids, num_segments)
        nearest = F.array_position(
            _distances(centroids), F.array_min(_distances(centroids))
        )
        clusters = _summarise_clusters(points, nearest)
        if clusters.means.shape == centroids.shape and np.allclose(
            clusters.means, centroids, atol=1e-3
        ):
            segment = F.array_position(F.lit(clusters.labels), nearest).cast("int")
            return points.select("deck_name", *FEATURES, segment.alias("segment"))
        centroids = clusters.means
    raise ConvergenceError(
        f"The segments did not settle within {MAX_ITERATIONS} passes"
    )


def deck_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster decks into four segments, as an alternative to the fixed quadrant thresholds."""
    source = Source(spark, source_dir)
    return fit_segments(source.results, source.decks)

"""Shrink the rates of rarely played decks towards the prior mean using empirical Bayes.

True deck rates are assumed to follow a beta distribution. The beta-binomial log-likelihood is a
sum over the decks' successes, plus one over their failures, minus one over their appearances, so
the fit needs only three histograms computed in Spark. The optimiser runs on binned histograms,
and Spark corrects the gradient from the exact counts until the estimate converges.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import sum_if
from topcut.functions.rates import percent
from topcut.operators.fixed_point import MAX_ITERATIONS, ConvergenceError
from topcut.operators.joins import match
from topcut.operators.totals import (
    COUNT_COLUMNS,
    compute_deck_totals,
    filter_min_appearances,
)
from topcut.sources.scratch import materialize
from topcut.sources.tables import Source

LOWEST, HIGHEST = 0.01, 10_000.0

# Log-scale bins are about 0.1% wide. Counts up to 1,000 each get their own bin, and even 64-bit
# counts need fewer than 40,000 bins.
BINS_PER_LOG_UNIT = 1000

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _build_histogram(totals: DataFrame) -> DataFrame:
    """Return the number of ``decks`` with each exact ``count``, and the ``mean`` count of its bin.

    ``kind`` is 0 for successes, 1 for failures and 2 for appearances.
    """
    counts = F.array(
        "top_count", F.col("appearances") - F.col("top_count"), "appearances"
    )
    exact_counts = (
        totals.select(F.posexplode(counts).alias("kind", "count"))
        .filter(F.col("count") > 0)
        .groupBy(
            "kind", "count", F.floor(F.ln("count") * BINS_PER_LOG_UNIT).alias("bin")
        )
        .agg(F.count("*").alias("decks"))
    )
    bin_means = exact_counts.groupBy("kind", "bin").agg(
        F.expr("sum(count * decks) / sum(decks) AS mean")
    )
    return materialize(match(exact_counts, bin_means, ["kind", "bin"]))


def _compute_gradient_correction(
    histogram: DataFrame, alpha: float, beta: float
) -> np.ndarray:
    """Return the exact minus the binned log-likelihood gradient with respect to alpha and beta."""
    offset = F.lit([alpha, beta, alpha + beta])[F.col("kind")]

    def digamma(column: str) -> Column:
        # The asymptotic series is accurate to rounding error for counts large enough to share a bin.
        shifted = F.col(column) + offset - 0.5
        return F.ln(shifted) + F.pow(shifted, -2) / 24

    correction = F.col("decks") * (digamma("count") - digamma("mean"))
    success_term, failure_term, total_term = histogram.agg(
        *(sum_if(F.col("kind") == k, correction) for k in range(3))
    ).first()
    return np.array([success_term - total_term, failure_term - total_term])


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmax of a unimodal function, using golden-section search on a log scale."""
    ratio = (math.sqrt(5) - 1) / 2
    near_bound = math.log(low)
    far_bound = math.log(high)
    best = far_bound + ratio * (near_bound - far_bound)
    best_score = objective(math.exp(best))
    while abs(far_bound - near_bound) > 1e-7:
        probe = near_bound + ratio * (far_bound - near_bound)
        probe_score = objective(math.exp(probe))
        if probe_score > best_score:
            near_bound = best
            best = probe
            best_score = probe_score
        else:
            near_bound, far_bound = probe, near_bound
    return math.exp(best)


def _maximise_likelihood(
    bins: np.ndarray, gradient_correction: np.ndarray
) -> tuple[float, float]:
    """Fit alpha and beta to (kind, count, decks) rows by gradient-corrected maximum likelihood."""
    kinds, counts, decks = bins.T
    kinds = kinds.astype(int)
    weights = np.where(kinds == 2, -decks, decks)

    def log_likelihood(alpha: float, beta: float) -> float:
        offsets = np.array([alpha, beta, alpha + beta])
        binned = weights @ (
            _log_gamma(counts + offsets[kinds]) - _log_gamma(offsets)[kinds]
        )
        return binned + gradient_correction @ offsets[:2]

    def fit_alpha(beta: float) -> float:
        return _golden_section_search(
            lambda alpha: log_likelihood(alpha, beta), LOWEST, HIGHEST
        )

    def profile_log_likelihood(beta: float) -> float:
        return log_likelihood(fit_alpha(beta), beta)

    # The profile likelihood may have several local maxima, so run a grid search before refining.
    grid = np.geomspace(LOWEST, HIGHEST, 25)
    best_idx = int(np.argmax([profile_log_likelihood(beta) for beta in grid]))
    beta = _golden_section_search(
        profile_log_likelihood,
        grid[max(best_idx - 1, 0)],
        grid[min(best_idx + 1, len(grid) - 1)],
    )
    return fit_alpha(beta), beta


def fit_prior(totals: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's alpha and beta from the deck counts by maximum likelihood."""
    histogram = _build_histogram(totals)
    bins = np.array(
        sorted(histogram.groupBy("kind", "mean").sum("decks").collect())
    ).reshape(-1, 3)
    prior = _maximise_likelihood(bins, np.zeros(2))
    for _ in range(MAX_ITERATIONS):
        gradient_correction = _compute_gradient_correction(histogram, *prior)
        previous = prior
        prior = (
            _maximise_likelihood(bins, gradient_correction)
            if gradient_correction.any()
            else prior
        )
        if np.allclose(prior, previous, rtol=1e-3):
            return prior
    raise ConvergenceError(f"The prior did not settle within {MAX_ITERATIONS} passes")


def shrink_rates(results: DataFrame, decks: DataFrame) -> DataFrame:
    """Return each deck's posterior mean rate, adding ``alpha`` prior successes and ``beta`` failures."""
    totals = materialize(
        filter_min_appearances(compute_deck_totals(results, decks)).select(
            "deck_name", *COUNT_COLUMNS
        )
    )
    alpha, beta = fit_prior(totals)
    shrunk_rate = percent(
        F.col("top_count") + alpha, F.col("appearances") + alpha + beta
    )
    return totals.withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta), "shrunk_rate": shrunk_rate}
    )


def shrunk_top_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deck's top-4 rate shrunk towards the prior mean, more so for rarely played decks."""
    source = Source(spark, source_dir)
    return shrink_rates(source.results, source.decks)

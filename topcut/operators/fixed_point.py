"""Fixed-point solver for ``value = step(value)`` over a DataFrame.

Each pass over the data is expensive, so the next estimate is the combination of recent step
outputs that minimises the residual (Anderson acceleration; Walker and Ni, 2011).
The history is stored in the DataFrame. Only a few sums per iteration reach the driver.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topcut.sources.scratch import materialize

log = logging.getLogger(__name__)

HISTORY_SIZE = 10
MAX_ITERATIONS = 200

# Discard an estimate whose squared error exceeds the best so far by more than this factor.
DIVERGENCE_FACTOR = 16


class ConvergenceError(RuntimeError):
    """Raised when an iterative method fails to reach the requested tolerance."""


def compute_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimise the combined vector's norm, given a Gram matrix."""
    norms = np.sqrt(gram.diagonal())
    cosines = gram / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _evaluate_residuals(
    candidate: DataFrame, gram: np.ndarray, converged: Column
) -> tuple[bool, np.ndarray]:
    """Return the convergence flag and the Gram matrix of recent residuals, newest first."""
    dot_products_sql = ", ".join(
        f"zeroifnull(sum(gap * get(_gaps, {lag})))" for lag in range(HISTORY_SIZE)
    )
    has_converged, dot_products = candidate.agg(
        F.coalesce(converged, F.lit(True)), F.expr(f"array({dot_products_sql})")
    ).first()
    updated_gram = np.pad(gram, (1, 0))[:HISTORY_SIZE, :HISTORY_SIZE]
    updated_gram[0, :] = updated_gram[:, 0] = dot_products[: len(updated_gram)]
    return has_converged, updated_gram


def _mix_targets(weights: np.ndarray) -> Column:
    """Return the weighted sum of recent targets. A weight array avoids codegen recompilation."""
    weights_sql = ", ".join(f"{weight:.17e}" for weight in weights)
    terms_sql = (
        f"zip_with(array({weights_sql}), _targets, (weight, target) -> weight * target)"
    )
    return F.expr(
        f"aggregate({terms_sql}, 0e0, (sum, term) -> sum + coalesce(term, 0e0))"
    )


def solve(
    initial: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    converged: Column,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the rows of ``initial`` with the ``value`` column at its fixed point.

    ``step`` must preserve all input rows and columns and add the updated value as ``target``.
    ``converged`` is an aggregate over those rows and their residual ``gap`` (``target - value``).
    """
    history_columns = {
        "gap": F.expr("target - value"),
        "_gaps": F.expr(f"slice(array(target - value) || _gaps, 1, {HISTORY_SIZE})"),
        "_targets": F.expr(f"slice(array(target) || _targets, 1, {HISTORY_SIZE})"),
    }
    state = initial.withColumns(
        dict.fromkeys(("_gaps", "_targets"), F.array().cast("array<double>"))
    )
    gram = np.zeros((0, 0))
    best_candidate, min_error = None, np.inf
    for iteration in range(1, max_passes + 1):
        candidate = materialize(step(state).withColumns(history_columns))
        has_converged, gram = _evaluate_residuals(candidate, gram, converged)
        error = gram[0, 0]
        log.debug("Pass %d leaves a squared error of %g", iteration, error)
        if has_converged:
            return candidate.withColumn("value", F.col("target")).select(
                *initial.columns
            )

        if best_candidate is None or error < min_error:
            best_candidate, min_error = candidate, error
        if error <= DIVERGENCE_FACTOR * min_error:
            state = candidate.withColumn(
                "value", _mix_targets(compute_mixing_weights(gram))
            )
        else:
            state = best_candidate.withColumn("value", F.expr("value + gap / 2"))
            best_candidate, gram = None, np.zeros((0, 0))
        state = state.select(*initial.columns, "_gaps", "_targets")
    raise ConvergenceError(f"No fixed point within {max_passes} passes")

"""Compare iterative ratings with brute-force solutions over every game, row or deck switch."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_result_row,
    make_df,
    run_sql_on_joined,
    run_sql,
)
from topcut.models.effects import deck_effect_net_of_players
from topcut.models.elo import player_elo_ratings, build_rating_history
from topcut.plans.relations.sql import DECK_SWITCH_FLOWS_SQL
from topcut.plans.relations.switches import deck_switch_rank
from topcut.sources.schemas import DECKS, RESULTS


def _factorize(*columns):
    """Return the distinct values across the columns, and each column as indexes into them."""
    codes = {}
    indexes = [
        [codes.setdefault(value, len(codes)) for value in column] for column in columns
    ]
    return list(codes), *(np.array(index, dtype=int) for index in indexes)


def _solve_linear(matvec, rhs, diagonal):
    """Solve the positive definite system ``matvec(x) = rhs`` using conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    while (sq_norm := residual @ (residual / diagonal)) > 1e-22:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / sq_norm * direction
        )
    return solution


def _bradley_terry(games):
    """Fit a Bradley-Terry model to (winner, loser, count) rows using Newton's method."""
    if not games:
        return []
    winners, losers, counts = zip(*games, strict=True)
    names, winner_idx, loser_idx = _factorize(winners, losers)
    counts, n = np.array(counts), len(names)

    def sum_signed(weights):
        return np.bincount(winner_idx, weights, n) - np.bincount(loser_idx, weights, n)

    def compute_newton_step(log_strengths):
        upset_prob = 1 / (
            1 + np.exp(log_strengths[winner_idx] - log_strengths[loser_idx])
        )
        prior_prob = 1 / (1 + np.exp(-log_strengths))
        pair_hess = counts * upset_prob * (1 - upset_prob)
        prior_hess = 2 * prior_prob * (1 - prior_prob)
        return _solve_linear(
            lambda v: sum_signed(pair_hess * (v[winner_idx] - v[loser_idx]))
            + prior_hess * v,
            sum_signed(counts * upset_prob) + 1 - 2 * prior_prob,
            np.bincount(winner_idx, pair_hess, n)
            + np.bincount(loser_idx, pair_hess, n)
            + prior_hess,
        )

    log_strengths = np.zeros(n)
    while (max_step := np.abs(step := compute_newton_step(log_strengths)).max()) > 1e-7:
        log_strengths += step / max(max_step, 1)
    wins, losses = (
        np.bincount(idx, counts, n).astype(int) for idx in (winner_idx, loser_idx)
    )
    columns = (wins + losses).tolist(), wins.tolist(), np.exp(log_strengths).tolist()
    return list(zip(names, *columns, strict=True))


def _make_head_to_head_results(games, day="2024-01-06"):
    """Build two-player tournament results from (winner, loser, count), with deck ID = player ID."""
    pairs = [pair for *pair, count in games for _ in range(count)]
    first_tournament_id = 100_000 * int(day.replace("-", ""))
    return [
        make_result_row(
            entrant, position, day, tournament=tournament_id, player=entrant
        )
        for tournament_id, pair in enumerate(pairs, first_tournament_id)
        for position, entrant in enumerate(pair)
    ]


HARD_CONVERGENCE_CASES = {
    "lopsided groups": [(0, 1, 400), (2, 3, 300), (3, 2, 20), (3, 4, 200), (4, 3, 190)],
    "one busy group among many idle": [
        *[(0, 1, 900), (1, 0, 100), (1, 2, 500), (2, 1, 500), (2, 3, 300), (3, 2, 300)],
        *((deck, deck + 1, 1) for deck in range(4, 4004, 2)),
    ],
    "one-sided": [
        (0, 1, 5000),
        (1, 2, 1000),
        (2, 3, 1000),
        (3, 4, 1),
        (4, 5, 900),
        (5, 4, 900),
    ],
}


def _ridge(rows):
    if not rows:
        return []
    decks, players, outcomes = zip(*rows, strict=True)
    keys, deck_idx, player_idx = _factorize(decks, players)
    outcomes = np.array(outcomes, dtype=float)

    def sum_by_key(values):
        return np.bincount(deck_idx, values, len(keys)) + np.bincount(
            player_idx, values, len(keys)
        )

    counts = sum_by_key(None)
    effects = _solve_linear(
        lambda v: sum_by_key(v[deck_idx] + v[player_idx]) + 10 * v,
        sum_by_key(outcomes - outcomes.mean()),
        counts + 10,
    )
    raw_pct = 100 * sum_by_key(outcomes) / counts
    adjusted_pct = 100 * (outcomes.mean() + effects)
    return [
        (keys[i], int(counts[i]), raw_pct[i], adjusted_pct[i])
        for i in range(deck_idx.max() + 1)
    ]


def test_deck_effects_match_ridge_regression(spark, source_dir):
    rows = run_sql_on_joined(
        source_dir,
        """SELECT deck_name, player_id, coalesce(position <= 4, false)
           FROM joined WHERE player_id IS NOT NULL""",
    )
    assert_same_rows(deck_effect_net_of_players(spark, source_dir), _ridge(rows), 0.001)


def _page_rank(flows):
    if not flows:
        return []
    sources, targets, counts, *_ = zip(*flows, strict=True)
    names, src, dst = _factorize(sources, targets)
    counts, n = np.array(counts), len(names)
    out_weights, in_weights = (
        np.bincount(idx, counts, n).astype(int) for idx in (src, dst)
    )
    scores = np.full(n, 1 / n)
    for _ in range(300):
        contributions = np.bincount(dst, scores[src] * counts / out_weights[src], n)
        scores = 0.15 / n + 0.85 * (contributions + scores[out_weights == 0].sum() / n)
    return list(
        zip(
            names,
            in_weights.tolist(),
            out_weights.tolist(),
            scores.tolist(),
            strict=True,
        )
    )


def test_switch_rank_matches_reference_page_rank(spark, source_dir):
    expected = _page_rank(run_sql(source_dir, DECK_SWITCH_FLOWS_SQL))
    actual = deck_switch_rank(spark, source_dir).collect()
    assert_same_rows(actual, expected, 0.01)
    assert not actual or sum(row.score for row in actual) == pytest.approx(1)


def test_elo_ratings_match_pairwise_reference(spark, source_dir):
    tournaments = run_sql(
        source_dir,
        """SELECT date_trunc('month', min(played)) AS month, list([player_id, place])
           FROM (SELECT tournament_id, player_id, min(position) AS place, min(date) AS played
                 FROM tournaments_fact
                 WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL
                   AND position IS NOT NULL AND date IS NOT NULL
                 GROUP BY ALL)
           GROUP BY tournament_id HAVING count(*) > 1 ORDER BY month""",
    )
    ratings = defaultdict(lambda: 1500.0)
    peaks = defaultdict(lambda: 1500.0)
    appearances = Counter()
    for _, month_tournaments in groupby(tournaments, key=lambda row: row[0]):
        deltas = Counter()
        for _, standings in month_tournaments:
            positions = np.array([position for _, position in standings])
            entrant_ratings = np.array([ratings[player] for player, _ in standings])
            for player, position in standings:
                scores = (positions > position) + (positions == position) / 2
                expected_scores = 1 / (
                    1 + 10 ** ((entrant_ratings - ratings[player]) / 400)
                )
                deltas[player] += (
                    32 * (scores - expected_scores).sum() / (len(standings) - 1)
                )
                appearances[player] += 1
        for player, delta in deltas.items():
            ratings[player] += delta
            peaks[player] = max(peaks[player], ratings[player])

    expected = [
        (player, appearances[player], ratings[player], peaks[player])
        for player in appearances
    ]
    assert_same_rows(player_elo_ratings(spark, source_dir), expected, 1e-11)


def test_extreme_ratings_do_not_overflow_and_inactive_players_are_not_rewritten(spark):
    january = _make_head_to_head_results([(1, 2, 8000), (5, 6, 1)])
    february = _make_head_to_head_results([(3, 1, 1), (2, 4, 1)], "2024-02-03")
    history_df = build_rating_history(make_df(spark, RESULTS, january + february)).drop(
        "next_month", "peak"
    )
    after_january = [
        (1, 8000, 128_000.0),
        (2, 8000, -128_000.0),
        (5, 1, 16.0),
        (6, 1, -16.0),
    ]
    after_february = [
        (1, 8001, 127_968.0),
        (2, 8001, -127_968.0),
        (3, 1, 32.0),
        (4, 1, -32.0),
    ]
    assert_same_rows(history_df, after_january + after_february)

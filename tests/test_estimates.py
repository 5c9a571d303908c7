"""Test that estimates match exact values within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import (
    index_by_key,
    make_result_row,
    make_df,
    run_sql_on_joined,
    write_source,
)
from topcut.plans.estimates import sketches
from topcut.plans.estimates.bootstrap import (
    generate_resample_weights,
    top_rate_bootstrap,
)
from topcut.plans.estimates.preview import sampled_deck_preview
from topcut.plans.estimates.sketches import (
    approx_deck_reach,
    approx_finish_quantiles,
    approx_popular_decks,
    estimate_frequent_decks,
    estimate_distinct_counts,
)
from topcut.plans.sql import COUNT_EXPRS
from topcut.sources.schemas import DECKS


def _meets_pass_rate(min_rate, outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) >= min_rate * len(outcomes)


def test_reach_approximates_exact_distinct_counts(spark, source_dir):
    exact = index_by_key(
        run_sql_on_joined(
            source_dir,
            """SELECT deck_name, count(*), count(DISTINCT player_id), count(DISTINCT tournament_id)
               FROM joined GROUP BY deck_name HAVING count(*) >= 2""",
        )
    )
    estimated = index_by_key(approx_deck_reach(spark, source_dir))
    assert estimated.keys() == exact.keys()
    assert all(estimated[name][0] == exact[name][0] for name in exact)
    for column in (1, 2):
        pairs = [(estimated[name][column], exact[name][column]) for name in exact]
        assert all(
            abs(estimate - expected) <= max(0.15 * expected, 3)
            for estimate, expected in pairs
        )
        assert all(estimate == 0 for estimate, expected in pairs if expected == 0)
        assert _meets_pass_rate(
            0.99,
            (
                abs(estimate - expected) <= max(0.05 * expected, 2)
                for estimate, expected in pairs
            ),
        )


def test_distinct_counts_merge_sketches_across_deck_ids(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    results = spark.range(400_000).selectExpr(
        "id % 3 AS deck_id",
        "id % 100000 AS player_id",
        "cast(NULL AS long) AS tournament_id",
    )
    decks = make_df(spark, DECKS, [(0, "a"), (1, "a"), (2, "a")])
    assert index_by_key(estimate_distinct_counts(results, decks)) == {
        "a": (400_000, pytest.approx(100_000, rel=0.03), 0)
    }


def test_finish_quantiles_are_observed_values_within_rank_error(spark, source_dir):
    exact = index_by_key(
        run_sql_on_joined(
            source_dir,
            """SELECT deck_name, list_sort(list(position / entrants))
               FROM joined JOIN tournaments_dim USING (tournament_id)
               WHERE position BETWEEN 1 AND entrants GROUP BY deck_name HAVING count(*) >= 2""",
        )
    )
    estimated = index_by_key(approx_finish_quantiles(spark, source_dir))
    assert estimated.keys() == exact.keys()
    for name, (finishes,) in exact.items():
        size, *quantiles = estimated[name]
        assert size == len(finishes)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = bisect_left(finishes, value) + 1
            max_rank = bisect_right(finishes, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * size + 1)
                <= probability * size
                <= max_rank + (0.01 * size + 1)
            )


def test_popular_decks_include_all_heavy_hitters_and_exclude_rare_decks(
    spark, source_dir
):
    counts = run_sql_on_joined(
        source_dir,
        """SELECT year(date) AS year, deck_name, count(*), sum(count(*)) OVER (PARTITION BY year)
           FROM joined WHERE date IS NOT NULL AND deck_name IS NOT NULL GROUP BY year, deck_name""",
    )
    exact = index_by_key(counts, 2)
    estimated = index_by_key(approx_popular_decks(spark, source_dir), 2)
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.005 * total
    } <= estimated.keys()
    for key, (estimate, year_rows) in estimated.items():
        row_count, total = exact[key]
        assert year_rows == total
        assert row_count >= 0.004 * total
        assert abs(estimate - row_count) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    deck_id_expr = "CASE WHEN id % 1000 < 5 THEN 0 WHEN id % 1000 < 8 THEN 1 ELSE id END AS deck_id"
    results = spark.range(200_000).selectExpr(deck_id_expr, "DATE '2024-01-01' AS date")
    decks = spark.range(200_000).selectExpr("id AS deck_id", "string(id) AS deck")
    assert index_by_key(estimate_frequent_decks(results, decks), 2) == {
        (2024, "0"): (pytest.approx(1000, abs=200), 200_000)
    }


def test_preview_is_deterministic_and_accurate_for_frequent_decks(spark, source_dir):
    exact = index_by_key(
        run_sql_on_joined(
            source_dir, f"SELECT deck_name, {COUNT_EXPRS} FROM joined GROUP BY 1"
        )
    )
    preview = index_by_key(sampled_deck_preview(spark, source_dir))
    assert preview == index_by_key(sampled_deck_preview(spark, source_dir))
    for name, (sample_size, estimate, _) in preview.items():
        assert 0 < sample_size <= exact[name][0]
        assert estimate == 10 * sample_size
    assert _meets_pass_rate(
        0.99,
        (
            abs(preview[name][1] - row_count) <= 15 * math.sqrt(row_count)
            and abs(preview[name][2] - 100 * top_count / row_count)
            <= 750 / math.sqrt(row_count)
            for name, (row_count, top_count) in exact.items()
            if row_count >= 200
        ),
    )


def test_preview_samples_duplicate_fact_and_dimension_rows_independently(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        tournaments_fact=[make_result_row(1)] * 4000 + [make_result_row(2)] * 2,
        decks_dim=[(1, "copied rows")] + [(2, "copied listing")] * 2000,
    )
    preview = sampled_deck_preview(spark, source)
    sample_sizes = {row.deck_name: row.sampled_rows for row in preview.collect()}
    assert sample_sizes == pytest.approx(
        {"copied rows": 400, "copied listing": 400}, abs=80
    )


def test_bootstrap_matches_clustered_standard_error(spark, source_dir):
    exact = index_by_key(
        run_sql_on_joined(
            source_dir,
            f"""SELECT deck_name, count(*), 100 * p,
                       100 * sqrt(sum((top_count - p * appearances) ** 2)) / sum(appearances)
                FROM (SELECT *, sum(top_count) OVER deck / sum(appearances) OVER deck AS p
                      FROM (SELECT deck_name, {COUNT_EXPRS} FROM joined
                            WHERE tournament_id IS NOT NULL GROUP BY deck_name, tournament_id)
                      WINDOW deck AS (PARTITION BY deck_name))
                GROUP BY deck_name, p HAVING count(*) >= 30""",
        )
    )
    resampled = index_by_key(top_rate_bootstrap(spark, source_dir))
    assert resampled.keys() == exact.keys()
    within_tolerance = []
    for name, (tournament_count, rate, expected_error) in exact.items():
        *observed, std_error, strong_share = resampled[name]
        assert observed == pytest.approx([tournament_count, rate])
        expected_share = (
            NormalDist().cdf((rate - 50) / expected_error)
            if expected_error
            else strong_share
        )
        within_tolerance.append(
            abs(std_error - expected_error) <= 0.25 * expected_error
            and abs(strong_share - expected_share) <= 0.2
        )
    assert _meets_pass_rate(0.95, within_tolerance)


def test_bootstrap_matches_multinomial_resampling_with_skewed_tournament_sizes(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    num_decks = 40
    num_tournaments = 60
    row_counts = rng.integers(1, 4, (num_tournaments, num_decks))
    top_counts = rng.binomial(row_counts, 0.6)
    row_counts[0], top_counts[0] = 60, rng.integers(0, 30, num_decks)
    results = [
        make_result_row(
            deck,
            1 if i < top_counts[tournament_id, deck] else 9,
            tournament=tournament_id,
        )
        for (tournament_id, deck), count in np.ndenumerate(row_counts)
        for i in range(count)
    ]
    deck_rows = [(deck, str(deck)) for deck in range(num_decks)]
    source = write_source(tmp_path, tournaments_fact=results, decks_dim=deck_rows)
    resampled = index_by_key(
        top_rate_bootstrap(spark, source).drop("tournaments", "rate")
    )

    weights = rng.multinomial(
        num_tournaments, [1 / num_tournaments] * num_tournaments, 20_000
    )
    rates = 100 * (weights @ top_counts) / (weights @ row_counts)
    std_errors, strong_shares = np.array([resampled[name] for _, name in deck_rows]).T
    within_tolerance = np.abs(std_errors / rates.std(axis=0) - 1) <= 0.25
    assert _meets_pass_rate(
        0.95,
        within_tolerance & (np.abs(strong_shares - (rates >= 50).mean(axis=0)) <= 0.2),
    )


def test_resample_weights_are_poisson_and_deterministic_per_tournament_and_seed():
    tournament_ids = np.arange(-2000, 2000)
    weights = generate_resample_weights(tournament_ids, 50, seed=0)
    assert weights.mean() == pytest.approx(1, abs=0.01)
    assert weights.var() == pytest.approx(1, abs=0.02)
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 0.08
    assert (
        generate_resample_weights(tournament_ids[::7], 50, seed=0) == weights[::7]
    ).all()
    assert (generate_resample_weights(tournament_ids, 50, seed=1) != weights).any()

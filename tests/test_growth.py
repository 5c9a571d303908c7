"""Jobs minimize shuffles of large tables and scale their partition counts with input size.

All names and results are synthetic test data.
"""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    make_result_row,
    collect_rows,
    write_source,
)
from topcut.catalog import QUERIES
from topcut.models.recommendations import recommend
from topcut.operators import joins, page_rank, spreading
from topcut.plans.audits.sql import STANDINGS_AUDIT_SQL
from topcut.plans.loading.corrections import apply_corrections
from topcut.plans.loading.sql import FINISH_HISTORY_TABLE_SQL
from topcut.plans.relations.sql import DECK_SWITCH_FLOWS_SQL
from topcut.sources.schemas import DECKS, RESULTS
from topcut.sources.tables import Source


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        plans.append(_get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture
def awkward(source_folders):
    return source_folders["awkward"]


@pytest.fixture
def lopsided(tmp_path):
    """Write two months of skewed data: small tournaments, one large one and a hot player key."""
    rng = random.Random(0)
    results = [
        make_result_row(
            rng.randrange(60),
            rng.randint(1, 8),
            "2024-01-06" if i < 200 else "2024-02-03",
            tournament=min(i // 5, 50),
            player=rng.randint(1, 80) if i % 5 else 0,
        )
        for i in range(320)
    ]
    decks = [(deck_id, f"deck {deck_id}") for deck_id in range(60)]
    return write_source(tmp_path, tournaments_fact=results, decks_dim=decks)


def _assert_shards_not_shuffled(plans):
    """Assert that there is no shuffle between the cached shards and each cogroup."""
    cogroup_plans = [
        part for plan in plans for part in plan.split("FlatMapCoGroupsInArrow")[1:]
    ]
    assert cogroup_plans
    for cogroup_plan in cogroup_plans:
        assert "Exchange" not in cogroup_plan[: cogroup_plan.index("InMemoryTableScan")]


@pytest.fixture
def as_if_large(spark, monkeypatch, written, awkward):
    """Return a function that gets all of a query's plans as if the fact table needed 20 tasks."""
    input_bytes = spreading.get_input_bytes(Source(spark, awkward).results)
    monkeypatch.setattr(spreading, "BYTES_PER_TASK", input_bytes / 20)

    def get_plans(query_name):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            final_plan = _get_executed_plan(QUERIES[query_name](spark, awkward))
        return "\n".join([*written, final_plan])

    return get_plans


def _max_shuffle_partitions(plans, *keys):
    """Return the largest partition count of any repartition on exactly these keys."""
    columns_pattern = "".join(rf"{key}#\w+, " for key in keys)
    counts = re.findall(
        rf"hashpartitioning\({columns_pattern}(\d+)\), REPARTITION_BY_NUM", plans
    )
    return max(map(int, counts), default=0)


def test_cube_cells_are_not_shuffled(as_if_large):
    plans = as_if_large("conversion_cube")
    assert _max_shuffle_partitions(plans, "deck_name") >= 20
    assert plans.index("Generate") < plans.index("Exchange")


def test_deck_effects_avoid_shard_shuffle_and_handle_skew(
    spark, monkeypatch, written, lopsided
):
    effects = collect_rows(QUERIES["deck_effect_net_of_players"](spark, lopsided))
    _assert_shards_not_shuffled(written)
    monkeypatch.setattr(spreading, "CROWDED_ROWS", 25)
    assert_same_rows(QUERIES["deck_effect_net_of_players"](spark, lopsided), effects)


def test_monthly_elo_avoids_band_shuffle_and_handles_skew(
    spark, monkeypatch, written, lopsided
):
    ratings = collect_rows(QUERIES["player_elo_ratings"](spark, lopsided))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*tournament_id", written[-1])) == 1
    )
    assert not re.search(r"Exchange .*_centre", written[-1])
    monkeypatch.setattr(spreading, "CROWDED_ROWS", 25)
    assert_same_rows(QUERIES["player_elo_ratings"](spark, lopsided), ratings, 1e-11)


def test_recommend_avoids_shard_shuffle_and_handles_skew(
    spark, monkeypatch, written, lopsided
):
    source = Source(spark, lopsided)
    expected = collect_rows(recommend(source.results, source.decks, tastes=3, passes=2))
    _assert_shards_not_shuffled(written)
    monkeypatch.setattr(spreading, "CROWDED_ROWS", 25)
    assert_same_rows(
        recommend(source.results, source.decks, tastes=3, passes=2), expected
    )


def test_page_rank_avoids_edge_shuffle_and_splits_hub_node(spark, monkeypatch, written):
    spokes_df = spark.range(1, 21)
    edges_df = spokes_df.selectExpr("0L", "id", "1L").union(
        spokes_df.selectExpr("id", "0L", "1L")
    )
    monkeypatch.setattr(page_rank, "LINKS_PER_HAND", 3)
    scores = dict(page_rank.page_rank(edges_df).select("node", "score").collect())
    _assert_shards_not_shuffled(written)
    hub_score = (0.15 / 21 + 0.85) / 1.85
    assert np.allclose(
        [scores[node] for node in range(21)],
        [hub_score, *[(1 - hub_score) / 20] * 20],
        0.01,
    )


def test_finish_history_shuffles_once_and_handles_skew(
    spark, monkeypatch, written, awkward
):
    QUERIES["finish_history_table"](spark, awkward)
    assert "".join(written).count("Exchange") == 1
    monkeypatch.setattr(spreading, "CROWDED_ROWS", 3)
    history_df = QUERIES["finish_history_table"](spark, awkward)
    assert_matches_sql(history_df, awkward, FINISH_HISTORY_TABLE_SQL)


def test_switch_flows_scale_partitions_with_input(as_if_large):
    plans = as_if_large("deck_switch_flows")
    assert _max_shuffle_partitions(plans, "player_id") >= 20
    assert len(re.findall("Exchange .*player_id", plans)) == 1


def test_switch_flows_match_sql_with_skewed_player(spark, monkeypatch, lopsided):
    monkeypatch.setattr(spreading, "CROWDED_ROWS", 25)
    flows_df = QUERIES["deck_switch_flows"](spark, lopsided)
    assert_matches_sql(flows_df, lopsided, DECK_SWITCH_FLOWS_SQL)


def test_bootstrap_scales_partitions_with_input(as_if_large):
    plans = as_if_large("top_rate_bootstrap")
    assert _max_shuffle_partitions(plans, "deck_key", "tournament_id") >= 20
    assert _max_shuffle_partitions(plans, "deck_key") > 1


def test_apply_corrections_shuffles_only_candidate_rows(spark, awkward):
    source = Source(spark, awkward)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = _get_executed_plan(apply_corrections(source.results, source.corrections))
    assert plan.index("FileScan") < plan.index("Exchange")
    assert re.search(
        r"LeftAnti\n.*Sort .*\n.*Exchange .*\n.*Project .*\n.*Filter .*_set", plan
    )


@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_anti_join_is_exact_at_any_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    excluded_df = spark.range(0, 300, 2).selectExpr("int(nullif(id, 0)) AS key")
    assert_same_rows(
        joins.bloom_anti_join(df, excluded_df), [(i % 300, i) for i in range(1, 600, 2)]
    )


def test_forecast_does_not_shuffle_months_per_backtest(as_if_large):
    plans = as_if_large("deck_appearances_forecast")
    assert _max_shuffle_partitions(plans, "deck_name") >= 20
    assert not re.search("Exchange .*back#", plans)


def test_circuit_aggregates_scale_partitions_with_input(as_if_large):
    plans = as_if_large("deck_performance_by_circuit")
    assert _max_shuffle_partitions(plans, "deck_id", "circuit", "_part") >= 20
    assert _max_shuffle_partitions(plans, "deck_name", "circuit") >= 20


def test_finish_quantiles_scale_partitions_and_avoid_window_on_deck_name(as_if_large):
    plans = as_if_large("approx_finish_quantiles")
    assert _max_shuffle_partitions(plans, "deck_id", "finish", "_part") >= 20
    assert not re.search("Window .*deck_name", plans)


def test_top_cut_prediction_scales_partitions_and_avoids_sort_merge_join(as_if_large):
    plans = as_if_large("top_cut_prediction")
    assert _max_shuffle_partitions(plans, "tournament_id", "player_id") >= 20
    assert not re.search("SortMergeJoin .*(tournament|deck|player)_id", plans)


def test_standings_audit_scales_partitions_and_avoids_expand(as_if_large):
    plans = as_if_large("standings_audit")
    assert _max_shuffle_partitions(plans, "tournament_id") >= 20
    assert "Expand" not in plans


def test_standings_audit_matches_sql_with_skewed_tournament(
    spark, monkeypatch, lopsided
):
    monkeypatch.setattr(spreading, "CROWDED_ROWS", 25)
    assert_matches_sql(
        QUERIES["standings_audit"](spark, lopsided), lopsided, STANDINGS_AUDIT_SQL
    )

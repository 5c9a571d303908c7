"""Check that physical plans are suitable for large and skewed inputs."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import configured, sample_dir
from topcut.catalog import QUERIES
from topcut.operators.joins import match
from topcut.plans.relations.similarity import find_prefix_matches, find_similar_decks

# Make Spark plan a few megabytes of data the way it would plan terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": 32,
}


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deck_stats_scans_three_columns_once_and_aggregates_before_join(spark):
    plan = _get_executed_plan(QUERIES["deck_stats"](spark, sample_dir("sf0.001")))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "deck_id:bigint,position:int,date:date",
        "deck_id:bigint,deck:string",
    ]
    assert plan.count("PushedFilters: [IsNotNull(deck_id)]") == 2
    assert plan.index("Join") < plan.index("partial_count") < plan.index("FileScan")
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "deck_performance",
        "deck_performance_history",
        "threshold_sensitivity",
        "top_rate_confidence",
        "weekly_deck_share",
    ],
)
def test_global_metrics_avoid_cross_join_and_single_partition_window(
    spark, source_folders, name
):
    plan = _get_executed_plan(QUERIES[name](spark, source_folders["awkward"]))
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


def test_monthly_top_decks_applies_group_limit_before_shuffle(spark):
    plan = _get_executed_plan(
        QUERIES["monthly_top_decks"](spark, sample_dir("sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_hot_key_is_split_when_joining_rows_to_aggregates(spark):
    skewed_df = spark.range(150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = match(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
        assert len(aggregated_df.collect()) == 1001
        assert "SortMergeJoin(skew=true)" in _get_executed_plan(aggregated_df)


def _make_results_df(spark, num_rows, tournament_expr, player_expr, deck_expr):
    return spark.range(num_rows).selectExpr(
        f"{tournament_expr} AS tournament_id",
        f"{player_expr} AS player_id",
        f"{deck_expr} AS deck_id",
        "int(id) AS position",
        "DATE '2024-01-06' AS date",
    )


def _make_decks_df(spark, num_decks):
    return spark.range(num_decks).selectExpr("id AS deck_id", "string(id) AS deck")


@pytest.mark.parametrize("everywhere", [1, 2])
def test_players_common_to_all_decks_do_not_generate_candidate_pairs(spark, everywhere):
    player_expr = f"if(id % 5 < {everywhere} OR id < 10, id % 5, id)"
    results_df = _make_results_df(spark, 250_000, "id", player_expr, "id div 5")
    assert find_similar_decks(results_df, _make_decks_df(spark, 50_000)).collect() == [
        ("0", "1", 5, 1.0)
    ]
    members_df = results_df.selectExpr("deck_id AS deck_key", "player_id").filter(
        "deck_key < 2000"
    )
    assert find_prefix_matches(members_df, 5, Fraction(3, 10)).count() == 3


def test_sampled_preview_scans_results_once(spark):
    plan = _get_executed_plan(
        QUERIES["sampled_deck_preview"](spark, sample_dir("sf0.001"))
    )
    assert len(re.findall(r"ReadSchema: .*position", plan)) == 1


def test_finishes_are_aggregated_before_joining_deck_names(spark):
    plan = _get_executed_plan(
        QUERIES["approx_finish_quantiles"](spark, sample_dir("sf0.001"))
    )
    assert re.search(r"(?s)Join \[deck_id.*keys=\[deck_id[^\n]*partial_count", plan)
    assert "percentile" not in plan

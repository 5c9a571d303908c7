"""Operators that split large groups return the same results as their naive equivalents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, configured, collect_rows
from topcut.operators import components as components_module
from topcut.operators.components import find_connected_components
from topcut.operators.fixed_point import ConvergenceError, solve
from topcut.operators.ordering import with_previous, with_row_number, with_running_total


@pytest.fixture
def grouped(spark):
    return spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS key",
        "id",
        "id * 7 % 50 - 20 AS place",
        "id % 4 AS weight",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_running_total_matches_window_sum(grouped, keys):
    window = Window.partitionBy(*keys)
    expected_df = grouped.select(
        "*", F.sum("weight").over(window.orderBy("place")), F.sum("weight").over(window)
    )
    actual_df = with_running_total(
        grouped, keys, "place", "weight", F.floor(F.col("place") / 8)
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize("block_size", [1, 7, 40])
def test_blockwise_previous_row_matches_window_lag(grouped, block_size):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = grouped.select("*", F.lag(F.struct("id")).over(window))
    actual_df = with_previous(
        grouped, ["key"], ["id"], F.floor(F.col("id") / block_size)
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_range_partitioning_splits_large_group_and_combines_only_boundary_rows(
    spark, grouped
):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = grouped.select("*", F.lag(F.struct("id")).over(window))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual_df = with_previous(grouped, ["key"], ["id"])
    assert_same_rows(actual_df, collect_rows(expected_df))
    boundary_df = spark.read.parquet(*actual_df.inputFiles()).filter(
        "previous IS NULL OR _next IS NULL"
    )
    assert 2 * 8 <= boundary_df.count() <= 2 * (8 + 2)


def test_row_numbers_are_consecutive_across_partitions(spark, grouped):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_number(grouped, "number", F.desc("id")).select(
            "id", "number"
        )
        assert_same_rows(numbered_df, [(i, 300 - i) for i in range(300)])


def _make_partly_owned_names(spark, names):
    """Return DataFrames of names (two thirds with an owner) and pairs with at least one owner."""
    owners = [i % 3 or None for i in range(len(names))]
    df = spark.createDataFrame(
        pa.table({"name": sorted(names), "owner": owners})
    ).coalesce(1)
    a, b = (df.select(F.struct("*").alias(side)) for side in "ab")
    return df, a.crossJoin(b).filter(
        "a.name < b.name AND coalesce(a.owner, b.owner) > 0"
    )


def test_connected_components_resolve_chains_and_hubs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components_module, "BATCHES_PER_SHORTCUT", 1)
    chain = random.Random(0).sample(range(-20, 60), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, spoke) for spoke in range(100, 200)),
    ]
    edges += [(300, 301), (301, 300), (302, 302), (None, 303), (None, None)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["one", "other"])
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        roots_df = find_connected_components(edges_df)
    expected = [(node, -20) for node in range(-19, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_same_rows(roots_df, [*expected, (301, 300)])


def test_solve_accelerates_slow_convergence(spark):
    def step(estimate_df):
        return estimate_df.withColumn("target", 0.999 * F.col("value") + F.col("id"))

    initial_df = spark.range(3).withColumn("value", F.lit(0.0))
    solution_df = solve(initial_df, step, F.max(F.abs("gap")) < 1e-4, max_passes=8)
    assert_same_rows(solution_df, [(0, 0.0), (1, 1000.0), (2, 2000.0)], 1e-4)


def test_solve_raises_without_fixed_point(spark):
    def step(estimate_df):
        return estimate_df.withColumn("target", F.col("value") + 1)

    initial_df = spark.range(1).withColumn("value", F.lit(0.0))
    with pytest.raises(ConvergenceError):
        solve(initial_df, step, F.max(F.abs("gap")) < 0.1, max_passes=3)

"""Size-based repartitioning and skew handling.

Adaptive query execution sizes partitions by compressed bytes, but narrow rows use ten times that
in a sort or hash table. Stages that hold about one entry per row get their partition count here.

Most groups fit in one task: once partitioned by key, they support any number of windows and
aggregations without another shuffle. Only skewed groups need to be split across tasks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from topcut.functions import ColumnOrName
from topcut.operators.joins import match
from topcut.sources.files import get_input_bytes

# About 400,000 result rows in Parquet. Partitions are smaller when cores would otherwise be idle.
BYTES_PER_TASK = 4 * 2**20
MIN_TASK_FRACTION = 1 / 8

CROWDED_ROWS = 100_000
BUCKETS_PER_TASK = 64


def get_partition_count(rows: DataFrame, full_partitions: float) -> int:
    """Return the partition count for ``full_partitions`` worth of data, given available cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(full_partitions, min(cores, full_partitions / MIN_TASK_FRACTION), 2)
    )


def estimate_partition_count(rows: DataFrame, growth: float = 1) -> int:
    """Estimate the partition count from the input file size of ``rows``, scaled by ``growth``."""
    if input_bytes := get_input_bytes(rows):
        return get_partition_count(rows, growth * input_bytes / BYTES_PER_TASK)
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(
    rows: DataFrame, *keys: ColumnOrName, growth: float = 1
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input size. Assumes no key skew."""
    return rows.repartition(estimate_partition_count(rows, growth), *keys)


def group_by_salted_keys(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, salted with the input partition ID to split skewed keys."""
    salted = rows.withColumn("_part", F.spark_partition_id())
    return repartition_by_size(salted, *keys, "_part").groupBy(*keys, "_part")


def detect_skew(rows: DataFrame, *keys: str) -> Column | None:
    """Return a predicate on ``keys`` that matches every skewed group, or None if there is no skew.

    Rows are counted per hash bucket, so it also matches the few groups that share a skewed bucket.
    """
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(BUCKETS_PER_TASK * estimate_partition_count(rows))
    )
    skewed_buckets = (
        rows.groupBy(bucket).count().filter(F.col("count") > CROWDED_ROWS).collect()
    )
    return (
        bucket.isin([bucket_id for bucket_id, _ in skewed_buckets])
        if skewed_buckets
        else None
    )


def apply_with_skew_split(
    rows: DataFrame,
    is_skewed: Column | None,
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, fits)`` to non-skewed and skewed groups separately, then union."""
    if is_skewed is None:
        return transform(rows, True)
    return transform(rows.filter(~is_skewed), True).unionByName(
        transform(rows.filter(is_skewed), False)
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], fits: bool, **agg_exprs: Column
) -> DataFrame:
    """Add group aggregates using a window if every group ``fits`` in a task, or a join otherwise."""
    if fits:
        group_window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(group_window) for name, expr in agg_exprs.items()}
        )
    aggregates = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return match(rows, aggregates, keys)

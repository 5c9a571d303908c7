"""Mergeable quantile sketches, stored as DataFrame rows.

A sketch counts values in buckets of constant relative width (DDSketch; Masson, Rim and Lee,
2019). Merging sums the bucket counts, so sketches from different days or groups merge losslessly,
and results are independent of partitioning. A sketch of values up to a billion has at most
1,500 rows, regardless of input size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this threshold go into bucket 0, which represents zero.
MIN_VALUE = 1e-4


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of the non-negative ``value_col`` per key, as ``bucket`` and ``count`` rows."""
    log_value = F.log(F.greatest(F.col(value_col) / MIN_VALUE, F.lit(1.0))) / math.log(
        GROWTH
    )
    return df.groupBy(*keys, F.ceil(log_value).alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by key and return the total ``count`` and one quantile column per probability."""
    window = Window.partitionBy(*keys)
    rank = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = MIN_VALUE * F.pow(F.lit(GROWTH), "bucket") * (1 - RELATIVE_ERROR)
    value = F.when(F.col("bucket") > 0, bucket_value).otherwise(0.0)
    quantiles = [
        F.min(F.when(F.col("rank") >= p, value)).alias(name)
        for name, p in probabilities.items()
    ]
    ranked = merge(sketches, keys).withColumn("rank", rank)
    return ranked.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)

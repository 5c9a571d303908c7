"""Ordered window calculations for groups that may be too large for one task.

A standard window sends a whole group to one task. These operators split each group into
contiguous *blocks* in sort order, process the blocks independently, and combine only their
boundary rows to carry state between blocks. Pass ``fits=True`` if every group is known to fit
in one task; each group is then a single block and the boundary exchange is skipped.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topcut.functions import ColumnOrName
from topcut.operators.spreading import estimate_partition_count
from topcut.sources.scratch import materialize

BLOCK_BITS = 16


def integer_block(order: ColumnOrName) -> Column:
    """Return the block ID for an integer sort key, with 65,536 consecutive values per block."""
    return F.shiftright(order, BLOCK_BITS)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    weight: str,
    block: Column,
    fits: bool = False,
) -> DataFrame:
    """Add the ``running_total`` and ``total`` of ``weight``, partitioned by ``keys``.

    The running total covers all rows up to the current row in ``order``, including ties.
    ``block`` must be non-null and non-decreasing in ``order``.
    """
    if fits:
        group_window = Window.partitionBy(*keys)
        weight_sum = F.sum(weight)
        running_total = weight_sum.over(group_window.orderBy(order))
        return df.withColumns(
            {"running_total": running_total, "total": weight_sum.over(group_window)}
        )

    num_partitions = estimate_partition_count(df)
    blocks = df.withColumn("_block", block).repartition(num_partitions, *keys, "_block")
    block_window = Window.partitionBy(*keys, "_block")
    # Break ties on all columns so the first row is deterministic across task retries.
    is_first = F.row_number().over(block_window.orderBy(order, *df.columns)) == 1
    local_totals = blocks.withColumns(
        {
            "running_total": F.sum(weight).over(block_window.orderBy(order)),
            "_size": F.when(is_first, F.sum(weight).over(block_window)),
        }
    )

    # Co-locate each block's first row, which holds its total, by group; partition the rest by block.
    local_totals = local_totals.withColumn(
        "_stay", F.when(F.isnull("_size"), F.col("_block"))
    )
    boundary_window = Window.partitionBy(*keys, "_stay")
    with_offsets = local_totals.repartition(num_partitions, *keys, "_stay").withColumns(
        {
            "_offset": F.sum("_size").over(boundary_window.orderBy("_block"))
            - F.col("_size"),
            "total": F.sum("_size").over(boundary_window),
        }
    )

    repartitioned = with_offsets.drop("_stay").repartition(
        num_partitions, *keys, "_block"
    )
    return repartitioned.withColumns(
        {
            "running_total": F.col("running_total")
            + F.max("_offset").over(block_window),
            "total": F.max("total").over(block_window),
        }
    ).drop("_block", "_size", "_offset")


def exact_quantile(column: str, quantile: Fraction) -> Column:
    """Aggregate running totals to the exact ``column`` value at rank ``ceil(quantile * total)``."""
    reaches_quantile = (
        F.col("running_total") * quantile.denominator
        >= F.col("total") * quantile.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(column)))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    fits: bool = False,
) -> DataFrame:
    """Add ``previous``, a struct of the ``order`` columns from the preceding row in the group.

    ``order`` must be unique within a group. By default, blocks are range partitions of roughly
    equal size, which splits skewed groups. A custom ``block`` must be non-null and
    non-decreasing in ``order``.
    """
    lag_expr = F.lag(F.struct(*order))
    group_window = Window.partitionBy(*keys).orderBy(*order)
    if fits:
        return df.withColumn("previous", lag_expr.over(group_window))
    if block is None:
        df = df.repartitionByRange(*keys, *order)
        block = F.spark_partition_id()
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged = df.withColumn("_block", block).withColumns(
        {
            "previous": lag_expr.over(block_window),
            "_next": F.lead(F.lit(True)).over(block_window),
        }
    )
    lagged = materialize(lagged.drop("_block"))

    # Only the first and last row of each block go through the group-level window.
    is_interior = F.isnotnull("previous") & F.isnotnull("_next")
    cross_block_lag = F.coalesce("previous", lag_expr.over(group_window))
    boundary_rows = lagged.filter(~is_interior).withColumn("previous", cross_block_lag)
    return lagged.filter(is_interior).unionByName(boundary_rows).drop("_next")


def with_monotonic_id(df: DataFrame, name: str, *order: ColumnOrName) -> DataFrame:
    """Materialize ``df`` with a unique ID that increases in ``order``. IDs are not consecutive."""
    return materialize(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )


def with_row_number(df: DataFrame, name: str, *order: ColumnOrName) -> DataFrame:
    """Add a consecutive global row number in ``order``, starting at 1."""
    keyed = with_monotonic_id(df, "_key", *order).withColumn("_one", F.lit(1))
    numbered = with_running_total(keyed, [], "_key", "_one", integer_block("_key"))
    return numbered.select(*df.columns, F.col("running_total").alias(name))

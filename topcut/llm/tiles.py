"""Skew handling for similarity joins, splitting large cells into tiles of bounded size.

A similarity join indexes each item in one cell (``resident`` is true) and replicates it to probe
others. A cluster of near duplicates skews a few cells, so those are split into a grid of tiles in
which every indexed row is still paired with every probe row exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topcut.operators.joins import match
from topcut.sources.scratch import materialize


def find_skewed_cells(
    df: DataFrame,
    cell_keys: Sequence[str],
    indexed_per_tile: float,
    probes_per_tile: float,
) -> DataFrame:
    """Return the grid size (``rows``, ``columns``) of each cell that needs more than one tile."""
    num_rows = F.ceil(F.count_if("resident") / indexed_per_tile)
    num_cols = F.ceil(F.count_if(~F.col("resident")) / probes_per_tile)
    grids = df.groupBy(*cell_keys).agg(
        F.greatest(num_rows, F.lit(1)).alias("rows"),
        F.greatest(num_cols, F.lit(1)).alias("columns"),
    )
    return materialize(grids.filter(F.col("rows") * F.col("columns") > 1))


def assign_tiles(
    df: DataFrame, skewed_cells: DataFrame, cell_keys: Sequence[str], hash_col: str
) -> DataFrame:
    """Add ``tile``, replicating indexed items across a grid row and probes across a grid column."""
    num_rows, num_cols = (F.coalesce(name, F.lit(1)) for name in ("rows", "columns"))
    row, column = (
        F.pmod(F.xxhash64(hash_col), count) for count in (num_rows, num_cols)
    )
    row_tiles = F.sequence(row * num_cols, (row + 1) * num_cols - 1)
    column_tiles = F.sequence(column, num_rows * num_cols - 1, num_cols)
    tile = F.explode(F.when(F.col("resident"), row_tiles).otherwise(column_tiles))
    return match(df, skewed_cells, cell_keys, "left").select(
        *df.columns, tile.alias("tile")
    )

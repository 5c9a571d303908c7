"""Replay a stored table through a streaming job for backfills or dry runs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topcut.sources.files import FileSystem
from topcut.sources.outputs import OutputFolder
from topcut.sources.scratch import make_scratch_path

MIN_BATCHES = 3
ROWS_PER_BATCH = 10**10


def replay(
    df: DataFrame,
    order_by: str,
    streaming_job: Callable[[str, OutputFolder], None],
    rows_per_batch: int = ROWS_PER_BATCH,
) -> OutputFolder:
    """Range-partition ``df`` into batches on ``order_by`` and run ``streaming_job`` on each in order.

    Rows are passed unchanged. Batches are roughly equal in size, and rows with the same
    ``order_by`` value share a batch. Returns the scratch folder containing the job's output.
    """
    spark = df.sparkSession
    scratch_dir = make_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    inbox = f"{scratch_dir}/inbox"
    fs = FileSystem(spark, scratch_dir)

    num_batches = max(MIN_BATCHES, math.ceil(df.count() / rows_per_batch))
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(order_by, percentiles, 100 * num_batches)
    ).scalar()
    batch_id_col = F.size(F.filter("_ends", lambda bound: bound < F.col(order_by)))
    batched_df = df.withColumn("_ends", upper_bounds).select(
        *df.columns, batch_id_col.alias("delivery")
    )
    batched_df.write.parquet(staging_dir, partitionBy="delivery")
    if not fs.names(staging_dir):
        df.write.parquet(f"{staging_dir}/delivery=0")

    output = OutputFolder(spark, f"{scratch_dir}/output")
    for batch_id in sorted(
        int(name.removeprefix("delivery=")) for name in fs.names(staging_dir)
    ):
        fs.move(f"{staging_dir}/delivery={batch_id}", f"{inbox}/{batch_id}")
        streaming_job(inbox, output)
    return output

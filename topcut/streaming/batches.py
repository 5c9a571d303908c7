"""Read an inbox as a stream and commit each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topcut.sources.files import FileSystem
from topcut.sources.outputs import Commit, OutputFolder
from topcut.sources.schemas import SCHEMAS


def read_inbox(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream files recursively from ``inbox`` using the declared schema of ``table_name``.

    All files pending at job start form one batch. A per-trigger file limit would split a delivery
    arbitrarily and could process rows out of order. For smaller batches, deliver less data
    between runs.
    """
    inbox = str(inbox)
    if not FileSystem(spark, inbox).exists(inbox):
        raise FileNotFoundError(f"Inbox not found: {inbox}")
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        inbox, recursiveFileLookup=True
    )


def process_available_batches(
    stream_df: DataFrame,
    output: OutputFolder,
    stream_name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each available micro-batch, then return.

    The batch id is committed atomically with the batch's changes. This keeps writes idempotent
    when Spark retries an already committed batch after a restart.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= output.marks().get(stream_name, -1):
            # Already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.commit() as commit:
            commit.mark(stream_name, batch_id)
            process_batch(batch_df, commit)

    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output.path}/_progress/{stream_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

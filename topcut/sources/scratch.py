"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Sequence
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from topcut.sources.files import FileSystem, write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> str:
    return FileSystem(spark, shared).make_temporary_folder(shared)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is valid until the application exits."""
    return (
        f"{_get_session_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame backed by those files.

    This avoids recomputation downstream, survives executor loss, and lets Spark
    plan joins using the actual data size.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "step")
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)

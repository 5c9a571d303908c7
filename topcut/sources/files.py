"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import re
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, failing if ``path`` exists. Rebalance so only large partitions span tasks."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.parquet(path, partitionBy=list(partition_by) or None)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return one row per input file of ``df``. Files are opened only if ``content`` is selected."""
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    return df.sparkSession.read.format("binaryFile").load(paths)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``."""
    paths = map(unquote, df.inputFiles())
    return sum(FileSystem(df.sparkSession, path).size(path) for path in paths)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, which is independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists(directory):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, directory: str, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{directory}/_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, f"{directory}/{name}")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent.rstrip('/')}/topcut-{uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

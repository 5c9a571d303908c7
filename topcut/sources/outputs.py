"""Output folders with atomic commits across multiple Parquet tables.

A commit writes its rows to new subfolders, ``_versions/<table>/commit=<id>``, and then adds one
small manifest that lists the subfolders (parts) of each table. Readers use the latest manifest,
so a job that fails midway leaves the previous tables visible. Parquet readers ignore names that
start with an underscore, which prevents them from accidentally merging versions. Files are never
overwritten or deleted. Each folder supports only one writer at a time.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topcut.sources.files import FileSystem, write_parquet

MANIFESTS_DIR = "_manifests"
VERSIONS_DIR = "_versions"
COMMIT = "commit"

# Number of parts merged at each level of tiered compaction. Both the part count and the write
# amplification grow logarithmically with the number of commits.
PARTS_PER_MERGE = 8


@dataclass
class _TableMetadata:
    schema: dict
    parts: list[str]
    key: Sequence[str] = ()
    ordered: bool = False
    commits: int = 1


@dataclass
class _Manifest:
    number: int = 0
    marks: dict[str, int] = field(default_factory=dict)
    bases: list[str] = field(default_factory=list)
    tables: dict[str, _TableMetadata] = field(default_factory=dict)


def _read_table(spark: SparkSession, folder: str, table: _TableMetadata) -> DataFrame:
    """Read a table's parts. For keyed tables, keep only the rows from each key's latest part."""
    schema = StructType.fromJson(table.schema)
    columns = schema.fieldNames()
    reader = spark.read.schema(schema.add(COMMIT, "string")).option("basePath", folder)
    rows = reader.parquet(*(f"{folder}/{COMMIT}={part}" for part in table.parts))
    if table.key and len(table.parts) > 1:
        latest_first = Window.partitionBy(*table.key).orderBy(F.desc(COMMIT))
        rows = rows.withColumn("_age", F.rank().over(latest_first)).filter("_age = 1")
    if table.ordered:
        file_sort_keys = (
            F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")
            for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
        )
        rows = rows.orderBy(*file_sort_keys, "_metadata.row_index")
    return rows.select(*columns)


class Commit:
    """Staged changes to one folder's tables. Each write returns its rows, re-read from storage."""

    def __init__(self, spark: SparkSession, path: str, manifest: _Manifest) -> None:
        self._spark = spark
        self._path = path
        self._manifest = manifest

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        ordered: bool = False,
    ) -> DataFrame:
        """Replace the table's contents with ``rows``. If ``ordered``, reads preserve row order."""
        part = self._write(name, rows, partition_by)
        self._manifest.tables[name] = _TableMetadata(
            part.schema, part.parts, ordered=ordered
        )
        return self._read(name, part)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to the table."""
        return self._extend(name, rows, partition_by=partition_by)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``key`` (null-safe)."""
        return self._extend(name, rows, key=key)

    def mark(self, name: str, progress: int = 0) -> None:
        """Record a progress marker for an input so that reruns can skip processed data."""
        self._manifest.marks[name] = progress

    def build_on(self, source_dir: str) -> None:
        """Register ``source_dir`` as the fallback for tables missing from this folder."""
        base = OutputFolder(self._spark, source_dir)
        base_path = FileSystem(self._spark, base.path).absolute(base.path)
        self._manifest.bases = list(dict.fromkeys([base_path, *base.bases()]))

    def _extend(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> DataFrame:
        part = self._write(name, rows, partition_by)
        previous = self._manifest.tables.get(
            name, _TableMetadata(part.schema, [], commits=0)
        )
        table = _TableMetadata(
            part.schema, previous.parts + part.parts, key, commits=previous.commits + 1
        )
        parts_at_level = table.commits
        while parts_at_level % PARTS_PER_MERGE == 0:
            merged_df = self._read(
                name, _TableMetadata(table.schema, table.parts[-PARTS_PER_MERGE:], key)
            )
            table.parts[-PARTS_PER_MERGE:] = self._write(
                name, merged_df, partition_by
            ).parts
            parts_at_level //= PARTS_PER_MERGE
        self._manifest.tables[name] = table
        return self._read(name, part)

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> _TableMetadata:
        part_id = f"{self._manifest.number:010d}-{uuid4().hex[:12]}"
        write_parquet(rows, f"{self._path}/{name}/{COMMIT}={part_id}", partition_by)
        return _TableMetadata(rows.schema.jsonValue(), [part_id])

    def _read(self, name: str, table: _TableMetadata) -> DataFrame:
        return _read_table(self._spark, f"{self._path}/{name}", table)


class OutputFolder:
    """The tables that jobs have published under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._versions = f"{self.path}/{VERSIONS_DIR}"

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(self._newest().tables)

    def marks(self) -> dict[str, int]:
        """Return the committed input progress markers, oldest first."""
        return self._newest().marks

    def bases(self) -> list[str]:
        """Return the fallback source folders in lookup order."""
        return self._newest().bases

    def read(self, name: str) -> DataFrame:
        """Read the table as of the latest commit."""
        return _read_table(self.spark, f"{self._versions}/{name}", self._table(name))

    def locate(self, name: str) -> list[str]:
        """Return the table's current Parquet folders, for use by external readers."""
        table = self._table(name)
        if table.key and len(table.parts) > 1:
            raise ValueError(
                f"The parts of {name} overlap, so it can only be read through topcut"
            )
        return [f"{self._versions}/{name}/{COMMIT}={part}" for part in table.parts]

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read the table if it exists, else return an empty DataFrame with ``like``'s schema."""
        return self.read(name) if name in self.tables() else like.limit(0)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically publish the changes made in the ``with`` block, unless it raises."""
        manifest = self._newest()
        manifest.number += 1
        yield Commit(self.spark, self._versions, manifest)
        content = json.dumps(asdict(manifest)).encode()
        self._files.create(
            f"{self.path}/{MANIFESTS_DIR}", f"{manifest.number:010d}.json", content
        )

    def superseded(self) -> list[str]:
        """List subfolders that no current table references, for cleanup by a retention policy.

        Excludes subfolders of a commit that may still be in progress.
        """
        manifest = self._newest()
        unreferenced_paths = []
        for name, table in manifest.tables.items():
            for entry in self._files.names(f"{self._versions}/{name}"):
                part = entry.removeprefix(f"{COMMIT}=")
                if part not in table.parts and part < f"{manifest.number + 1:010d}":
                    unreferenced_paths.append(f"{self._versions}/{name}/{entry}")
        return unreferenced_paths

    def _table(self, name: str) -> _TableMetadata:
        table = self._newest().tables.get(name)
        if table is None:
            raise FileNotFoundError(
                f"No table has been published at {self.path}/{name}"
            )
        return table

    def _newest(self) -> _Manifest:
        filenames = self._files.names(f"{self.path}/{MANIFESTS_DIR}")
        if not filenames:
            return _Manifest()
        payload = json.loads(
            self._files.read_text(f"{self.path}/{MANIFESTS_DIR}/{filenames[-1]}")
        )
        tables = {
            name: _TableMetadata(**table) for name, table in payload["tables"].items()
        }
        return _Manifest(**{**payload, "tables": tables})

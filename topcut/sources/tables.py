"""Read source tables from a folder."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.sources import schemas
from topcut.sources.columns import lowercase_column_names, require_columns
from topcut.sources.files import FileSystem
from topcut.sources.outputs import OutputFolder


class Source:
    """Reader for a folder of ``<name>.parquet`` tables or the output folder of a load job.

    For an output folder, tables that the job did not write are read from the job's own source.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    @property
    def results(self) -> DataFrame:
        """Results fact table, with one row per reported finish of a deck in a tournament."""
        return self.table(schemas.RESULTS)

    @property
    def decks(self) -> DataFrame:
        """Deck dimension mapping ids to names. Neither is guaranteed to be unique."""
        return self.table(schemas.DECKS)

    @property
    def tournaments(self) -> DataFrame:
        """Tournament dimension, with one row per id."""
        return self.table(schemas.TOURNAMENTS)

    @property
    def sheet_rows(self) -> DataFrame:
        """Raw result sheet rows staged for loading."""
        return self.table(schemas.SHEET_ROWS)

    @property
    def corrections(self) -> DataFrame:
        """Change feed of corrections to finishes."""
        return self.table(schemas.CORRECTIONS)

    @property
    def aliases(self) -> DataFrame:
        """Manually maintained pairs of ids that refer to the same deck."""
        return self.table(schemas.ALIASES)

    @property
    def seasons(self) -> DataFrame:
        """Season calendar with start and end dates."""
        return self.table(schemas.SEASONS)

    def table(self, name: str) -> DataFrame:
        """Return a table with lowercase column names, cast to the declared types.

        Missing columns are not filled with nulls, so a job that needs one fails.
        """
        if name not in self._tables:
            df = lowercase_column_names(self._open(name))
            casts = {
                column.name: F.col(column.name).cast(column.dataType)
                for column in schemas.SCHEMAS[name]
                if column.name in df.columns
                and df.schema[column.name].dataType != column.dataType
            }
            self._tables[name] = df.withColumns(casts) if casts else df
        return self._tables[name]

    def require(self, *names: str) -> None:
        """Raise a descriptive error if any of these tables or their declared columns is missing."""
        for name in names:
            require_columns(
                self.table(name), schemas.SCHEMAS[name].names, f"{self.path}/{name}"
            )

    def _open(self, name: str) -> DataFrame:
        for folder in self._folders():
            output = OutputFolder(self.spark, folder)
            if name in output.tables():
                return output.read(name)
            parquet_path = f"{folder}/{name}.parquet"
            if FileSystem(self.spark, parquet_path).exists(parquet_path):
                return self.spark.read.parquet(parquet_path)
        raise FileNotFoundError(f"Source table not found: {self.path}/{name}.parquet")

    def _folders(self) -> Iterator[str]:
        yield self.path
        yield from OutputFolder(self.spark, self.path).bases()

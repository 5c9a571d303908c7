"""Helpers for building small source directories and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from topcut.plans.sql import JOINED_CTE
from topcut.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def _make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples as a Parquet file with the schema of the source table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(name, rows), path)


def write_source(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to ``source_dir``; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.pop(name, ()))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(source_dir)


def connect(source_dir: str):
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
        )
    return connection


def run_sql(source_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the source tables and return the rows."""
    return connect(source_dir).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order; floats may differ by the relative ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in value_pairs
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the result of ``sql``."""
    expected = connect(source_dir).sql(sql)
    spark_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual, expected.fetchall())


def run_sql_on_joined(source_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` with a ``joined`` CTE that joins each result to every name for its deck ID."""
    return run_sql(source_dir, f"WITH {JOINED_CTE} SELECT * FROM ({sql})")


def index_by_key(rows: DataFrame | Iterable[Sequence], key_size: int = 1) -> dict:
    """Map each row's first ``key_size`` values, which must form a unique key, to the rest."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    rows_by_key = {
        row[0] if key_size == 1 else tuple(row[:key_size]): tuple(row[key_size:])
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "A key occurs twice"
    return rows_by_key


def make_result_row(
    deck_id: int | None = 1,
    position: int | None = 1,
    day: str | None = "2024-01-06",
    *,
    tournament: int | None = 1,
    player: int | None = 1,
    loaded: str = "2024-01-07",
) -> tuple:
    """Build a result row, with defaults so tests only specify the relevant fields."""
    played_date = date.fromisoformat(day) if day else None
    return (
        tournament,
        player,
        deck_id,
        position,
        played_date,
        datetime.fromisoformat(loaded),
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples with the schema of the source table ``name``."""
    return spark.createDataFrame(_make_arrow_table(name, rows), SCHEMAS[name])


@contextmanager
def configured(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)

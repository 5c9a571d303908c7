"""Validate and normalise column names using only the schema, without scanning data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names, raising ``ValueError`` if any would collide."""
    lowercase_names = [name.lower() for name in df.columns]
    collisions = [
        name for name in df.columns if lowercase_names.count(name.lower()) > 1
    ]
    if collisions:
        raise ValueError(f"Column names differ only in case: {', '.join(collisions)}")
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


def require_columns(df: DataFrame, required: Iterable[str], table_label: str) -> None:
    """Raise a ``KeyError`` naming the first missing ``required`` column, if any."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise KeyError(f"Column {missing[0]} is missing from {table_label}")

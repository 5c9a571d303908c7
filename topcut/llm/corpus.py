"""Shared helpers for corpus operators: table reading, the word pattern and row annotations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topcut.operators.joins import match

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def null_to_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def sanitize_text(name: str) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(null_to_empty(name)).alias(name)


def build_output_schema(
    df: DataFrame, passthrough_columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema from ``passthrough_columns`` of ``df`` plus the fields in ``extra_ddl``."""
    return StructType(
        [*df.select(*passthrough_columns).schema, *StructType.fromDDL(extra_ddl)]
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def row_key(*columns: str) -> Column:
    """Build a compact key that disambiguates null or duplicate ids with a hash of ``columns``."""
    content_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return F.struct("doc_id", content_hash.alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while any(name in column for column in existing_columns):
        name += "x"
    return name


def join_annotations(
    df: DataFrame, key: Column, annotations: DataFrame, name: str
) -> DataFrame:
    """Left join ``annotations`` to ``df`` on ``key`` as column ``name``, null where unmatched.

    ``annotations`` has two columns: a unique key and the annotation. Decisions are computed on
    narrow tables and attached to the texts in this single join. Annotations grow with the corpus,
    so they are never broadcast. A shuffle hash join is used instead to avoid sorting the texts.
    """
    key_name = unique_column_name(df, "note_key")
    probe_side = df.withColumn(key_name, key)
    build_side = annotations.toDF(key_name, name).hint("shuffle_hash")
    return match(probe_side, build_side, [key_name], "left").drop(key_name)

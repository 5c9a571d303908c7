"""Small test tables for the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Added to every table to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "blob content copies count digest findings fingerprint first_rows host ids KEY kept note_key "
    "payload score size tokens vector verdict words with.dot"
).split()


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build the Arrow table ``name`` from tuples, filling missing trailing values with null."""
    extras = dict.fromkeys(CONFLICTING_COLUMNS, "x")
    rows = [dict(zip(SCHEMAS[name], row, strict=False)) | extras for row in rows]
    return pa.Table.from_pylist(
        rows, pa.schema(SCHEMAS[name] | dict.fromkeys(extras, pa.string()))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, coalesced to two partitions."""
    return spark.createDataFrame(make_arrow_table(name, rows)).coalesce(2)


def write_source(path: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write the rows as the Parquet table ``name`` and return the source directory."""
    pq.write_table(make_arrow_table(name, rows), path / f"{name}.parquet")
    return str(path)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int, num_words: int = 80, letters: str = "abcdefghijklmnop", longest: int = 7
) -> str:
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(3, longest)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


EDGE_CASE_DOCUMENTS = [
    (-1, None, "aa", "web"),
    (-2, "", None, None),
    (-3, " \t\r\n\x0b\x0c", "aa", None),
    (-4, "One", None, "web"),
    (-5, "two  WORDS", "aa", "web"),
    (-6, "Ünï\u00a0cödé 霧 🔥 a\x00b \u2028 ΟΔΟΣ İ x\x1cy", "bb", "Web"),
    (-7, prose(-7, 30_000), "aa", "web"),
    (-8, "z" * 20_000, "aa", "web"),
    *[(-9, prose(1009), "aa", "web")] * 2,
    (-10, prose(1010), "aa", "web"),
    (-10, "same id, other text", "aa", "web"),
    (None, prose(1011), None, None),
    (None, None, None, None),
]

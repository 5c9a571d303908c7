"""Test edge cases of row-level column functions."""

from datetime import date

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import collect_rows
from topcut.functions.names import plain_name
from topcut.functions.rates import top_rate


def _apply(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(collect_rows(df.select("text", column_fn("text"))))


def test_top_rate_matches_exact_half_up_rounding(spark):
    rounding_boundaries = spark.range(20_001).selectExpr(
        "id AS top_count", "20000 AS appearances"
    )
    small_counts = spark.range(500 * 500).selectExpr("id % 500", "id div 500 + 1")
    expected_rate = F.expr(
        "(20000 * top_count + appearances) div (2 * appearances) / 100"
    )
    assert (
        rounding_boundaries.union(small_counts)
        .filter(top_rate() != expected_rate)
        .isEmpty()
    )
    assert spark.range(1).select(top_rate("id", "id")).first()[0] is None


def test_plain_name_normalizes_case_accents_and_whitespace(spark):
    expected = {
        " ÉCLAIR\u00a0\t de\u2003Noe\u0308l\n": "eclair de noel",
        "İzmir": "izmir",
        "한": "\u1112\u1161\u11ab",
        "a\u200bb": "a\u200bb",
        "\u0301 \u0085": "",
        None: None,
    }
    assert _apply(spark, plain_name, expected) == expected


def _wildcard_splits(name):
    split_points = range(len(name) + 1)
    return {(name[:i], name[i + skip :]) for i in split_points for skip in (0, 1)}

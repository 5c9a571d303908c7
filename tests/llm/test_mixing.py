"""Test that mixing meets hand-computed targets with exponentially tilted rates and whole copies."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_DOCUMENTS, write_source, table, split_words
from tests.support import assert_same_rows, index_by_key, collect_rows
from topcut.llm import mixing
from topcut.llm.mixing import (
    apply_mix,
    cyclic_weights,
    plan_mix,
    source_mix,
    with_targets,
)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = spark.sql("VALUES (NULL, 400), ('a', 200), ('B', 100), ('é', 300)")
    sources = sizes.toDF("source", "source_size")
    targets = with_targets(cyclic_weights(sources), 1.5, 2).select(
        "source", "weight", "target"
    )
    expected = [
        ("B", 5.0, 200.0),
        ("a", 2.0, 1000 / 3),
        ("é", 1.0, 500 / 3),
        (None, 5.0, 800.0),
    ]
    assert_same_rows(targets, expected)


def test_sources_meet_targets_within_tolerance_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    sources = ["a", "b", "b", "c", "c", "c", "web", "web", None]
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(900)]
    rows = [(n, "w " * size, None, rng.choice(sources)) for n, size in enumerate(sizes)]
    rows += [
        (n, "one of many copies", None, "c") for n in range(1000, 1600)
    ] + EDGE_CASE_DOCUMENTS
    mixed = source_mix(spark, write_source(tmp_path, "documents", rows)).collect()
    assert_same_rows(
        [row[:2] for row in mixed], [(row[0], len(split_words(row[1]))) for row in rows]
    )

    by_source = defaultdict(list)
    for row in mixed:
        assert row.taken == row.size * row.copies
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        by_source[row.source].append(row)
    for docs in by_source.values():
        assert sum(row.size for row in docs) == docs[0].source_size
        assert sum(row.rate * row.size for row in docs) == pytest.approx(
            docs[0].target, abs=0.5
        )
        assert sum(row.taken for row in docs) == pytest.approx(
            docs[0].target, rel=0.005
        )
        tilts = [math.log(r.rate) / r.size for r in docs if 0 < r.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    targets = [docs[0].target for docs in by_source.values()]
    assert sum(targets) == pytest.approx(1.5 * sum(row.size for row in mixed))


def test_copies_match_plan_regardless_of_partitioning(spark):
    def assign_weights(sources):
        return sources.withColumn("weight", F.expr("decode(source, 'a', 5, 'b', 1, 0)"))

    docs = table(
        spark, "documents", [(n, "a b c d", None, "abc"[n % 3]) for n in range(120)]
    )
    mixes = [
        apply_mix(df, plan_mix(df, assign_weights, budget=1.0, max_repeats=3))
        for df in (docs, docs.repartition(5))
    ]
    assert mixes[0].columns == docs.columns
    copy_counts = index_by_key(mixes[0].groupBy("doc_id", "source").count())
    assert Counter(copy_counts.values()) == {("a", 2): 20, ("a", 3): 20, ("b", 1): 20}
    assert_same_rows(mixes[1], collect_rows(mixes[0]))


def test_sources_with_only_duplicate_rows_meet_targets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "EQUAL_ROWS_AT_ONCE", 16)
    rows = [
        (1, "a b c", None, "a"),
        (2, "d e f", None, "b"),
        (None, "g h i", None, "c"),
    ] * 60
    expected_counts = {"a": 120, "b": 100, "c": 50}
    mixed = source_mix(spark, write_source(tmp_path, "documents", rows))
    totals = mixed.groupBy("source").agg(F.count("*"), F.max("target"), F.sum("taken"))
    assert_same_rows(
        totals, [(source, 60, 3.0 * n, 3 * n) for source, n in expected_counts.items()]
    )

    docs = table(spark, "documents", rows)
    resampled = apply_mix(docs, plan_mix(docs))
    assert resampled.columns == docs.columns
    assert Counter(row.source for row in resampled.collect()) == expected_counts


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_samples_nothing_from_corpus_without_words(spark, tmp_path, rows):
    mixed = source_mix(spark, write_source(tmp_path, "documents", rows))
    assert [row[:5] for row in mixed.collect()] == [(1, 0, 0, 0.0, 0)] * len(rows)

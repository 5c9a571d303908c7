"""Test quality metrics against a Python reference, and outlier thresholds on synthetic text."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    write_source,
    prose,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, sample_dir
from topcut.llm.quality import drop_rejected, evaluate_quality, quality_rules
from topcut.llm.quantiles import RELATIVE_ERROR, estimate_quantiles, build_sketches


def _expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * repeated_words > len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        repeated_words,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a a a a"),
        (2, "a b c x a b c\n\n \n\nx <y> #\nx <y> #\nx <y> #\r\n \n"),
        (3, prose(3, 49)),
        (4, prose(4, 50)),
        (5, f"{prose(5, 15)} {prose(6, 30)} {prose(5, 15)}"),
        (6, f"{prose(5, 15)} {prose(6, 29)} {prose(5, 15)}"),
        (7, "spam and eggs " * 10_000),
    ]
    results = quality_rules(spark, write_source(tmp_path, "documents", rows)).collect()
    assert_same_rows(
        [row[:7] for row in results], [_expected_metrics(*row[:2]) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_outlier_thresholds_are_computed_per_language_and_source(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", " # ", 30)

    inliers = [(n, prose(n), "aa", "web") for n in range(60)]
    inliers += [(n, prose(n, longest=25), "bb", "web") for n in range(100, 112)]
    inliers += [(n, make_symbol_heavy_text(n), "aa", None) for n in range(200, 212)]
    inliers += [
        (300, prose(300, longest=25), "bb", "too small for fences of its own")
    ] * 2
    outliers = [
        (400, prose(400, longest=25), "aa", "web"),
        (401, prose(401), "bb", "web"),
        (0, make_symbol_heavy_text(402), "aa", "web"),
        (None, prose(403).upper(), None, None),
    ]
    docs = table(spark, "documents", [*inliers, *outliers, (404, None)])
    results = evaluate_quality(docs, min_documents=10)
    assert_same_rows(
        results.filter("NOT kept AND NOT base_failed").select("doc_id", "outliers"),
        [
            (400, ["word_length"]),
            (401, ["word_length"]),
            (0, ["symbols"]),
            (None, ["capitals"]),
        ],
    )
    filtered = drop_rejected(docs, results)
    assert filtered.columns == docs.columns
    assert_same_rows([row[:4] for row in collect_rows(filtered)], inliers)


def test_quality_filter_agrees_with_sample_labels(spark):
    input_dir = sample_dir("sf0.01")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    results = (
        quality_rules(spark, input_dir).filter("n_words >= 50").join(labels, "doc_id")
    )
    quality_labels, passed = np.array(collect_rows(results.select("quality", "kept"))).T
    assert passed[quality_labels == 1].mean() >= 0.99
    assert passed[quality_labels == 0].mean() <= 0.05


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = spark.range(10_000).selectExpr(
        "id % 7 AS day", "if(id < 1000, 0, id * id) AS value"
    )
    quantiles = estimate_quantiles(
        build_sketches(values, ["day"], "value"), [], {"low": 0.05, "median": 0.5}
    )
    assert tuple(quantiles.first()) == (
        10_000,
        0,
        pytest.approx(4999**2, rel=RELATIVE_ERROR),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert quality_rules(spark, write_source(tmp_path, "documents", [])).collect() == []

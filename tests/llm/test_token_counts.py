"""Test that incremental token totals match a full recount of the current documents."""

import base64
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_DOCUMENTS, write_source, table
from tests.support import assert_same_rows, collect_rows
from topcut.llm.token_counts import (
    TOKENIZER,
    RankFileTokenizer,
    TokenRollup,
    token_totals,
)
from topcut.llm.vocabulary import get_tokenizer_path
from topcut.sources.outputs import Commit


def _make_tokenizer(*merged_tokens):
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    lines = (
        b"%b %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    return RankFileTokenizer("tiny", b"\n".join(lines))


BYTES = _make_tokenizer()
PAIRS = _make_tokenizer(b"ab")


@pytest.fixture(scope="module")
def count_tokens():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


def test_totals_match_reference_tokenizer_on_edge_cases(spark, tmp_path, count_tokens):
    rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] != -10] + [
        (1, "a<|endoftext|>", "aa", "web")
    ]
    expected = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in set(rows):
        expected[source, lang] += (
            1,
            len((text or "").encode()),
            count_tokens(text or ""),
        )
    totals = token_totals(spark, write_source(tmp_path, "documents", rows)).drop(
        "tokenizer_version"
    )
    assert_same_rows(
        totals, [(*group, *sums.tolist()) for group, sums in expected.items()]
    )


def test_token_count_is_exact_for_long_whitespace_run(count_tokens):
    text = "one" + " " * 1_100_000 + "two \n three"
    assert RankFileTokenizer.load(get_tokenizer_path(TOKENIZER)).counter()(
        text
    ) == count_tokens(text)


def test_inserts_updates_and_deletes_apply_exactly_once(spark, tmp_path, monkeypatch):
    rollup = TokenRollup(spark, tmp_path, [BYTES])
    inserts = [(1, "abc", "en", "a"), (2, "de", "en", "a"), (3, "f", None, "b")]
    first_batch = table(spark, "documents", inserts)
    second_batch = spark.sql(
        """VALUES (1L, 'stale but longer', 'en', 'a', 1, false), (1L, 'abcde', 'en', 'c', 2, false),
                  (3L, NULL, NULL, NULL, 1, true), (3L, 'tie', NULL, 'b', 1, NULL),
                  (4L, 'gh', 'en', 'a', 1, false), (99L, NULL, NULL, NULL, 1, true)"""
    ).toDF("doc_id", "text", "lang", "source", "number", "gone")

    def commit_second_batch():
        return rollup.commit(
            "tuesday", second_batch, deleted=F.col("gone"), revision=F.col("number")
        )

    assert rollup.commit("monday", first_batch)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Commit, "mark")
        commit_second_batch()
    assert commit_second_batch()
    assert not commit_second_batch()
    assert not rollup.commit("monday", first_batch)
    expected = [
        ("a", "en", BYTES.version, 2, 4, 4),
        ("c", "en", BYTES.version, 1, 5, 5),
    ]
    assert_same_rows(rollup.totals(), expected)
    deltas = rollup.journal().filter("batch = 'tuesday'").select("doc_id", "n_tokens")
    assert_same_rows(deltas, [(1, -3), (1, 5), (3, -1), (4, 2)])


def test_new_tokenizer_version_preserves_old_counts_for_unchanged_documents(
    spark, tmp_path
):
    old_docs = table(spark, "documents", [(1, "abab"), (2, "x")])
    TokenRollup(spark, tmp_path, [BYTES]).commit("old", old_docs)
    rollup = TokenRollup(spark, tmp_path, [PAIRS])
    rollup.commit("new", table(spark, "documents", [(1, "abab"), (2, "ab")]))
    totals = rollup.totals().select("tokenizer_version", "n_documents", "n_tokens")
    assert_same_rows(totals, [(BYTES.version, 1, 4), (PAIRS.version, 2, 3)])


def test_empty_input_returns_no_totals(spark, tmp_path):
    assert (
        collect_rows(token_totals(spark, write_source(tmp_path, "documents", []))) == []
    )

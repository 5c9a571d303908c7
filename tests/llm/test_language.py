"""Test language identification on held-out documents and synthetic mixed-language text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, write_source, prose, table
from tests.support import assert_same_rows, index_by_key, collect_rows, sample_dir
from topcut.llm.language import identify_languages, language_id, train, viterbi

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "ru": "абвгдежз"}


def test_accuracy_on_held_out_documents(spark):
    input_dir = sample_dir("sf0.01")
    labels = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = language_id(spark, input_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.98


def test_held_out_rows_do_not_leak_and_edge_cases_get_predictions(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 3 == 1

    rows = [(n, prose(n, letters="xyz"), "leak") for n in range(30) if is_held_out(n)]
    rows += [(n, prose(n), "aa") for n in range(30) if not is_held_out(n)]
    rows += [*EDGE_CASE_DOCUMENTS, (40, "12 + ½ 🔥 \u0301"), (41, "ᚠᚢᚦ")]
    predictions = language_id(
        spark, write_source(tmp_path, "documents", rows)
    ).collect()
    assert {row.lang_pred for row in predictions} <= {"aa", "bb", "und"}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert_same_rows(
        [(row.doc_id, row.lang_pred != "und") for row in predictions],
        [(row[0], any(map(str.isalpha, row[1] or ""))) for row in rows],
    )


def test_spans_detect_language_switches_and_ignore_single_word_noise(spark):
    training_rows = [
        (0, prose(0, 3_000, letters), lang) for lang, letters in ALPHABETS.items()
    ]
    model = train(table(spark, "documents", [*training_rows, (1, "42", "no letters")]))
    aa_text = prose(1, 40, ALPHABETS["aa"])
    bb_text = prose(2, 20, ALPHABETS["bb"])
    texts = [(1, f"🔥 {aa_text}. {bb_text.upper()}!"), (2, f"{aa_text} hik {aa_text}")]
    texts += [(3, "abc да\u0301 abc")]
    predictions = index_by_key(
        identify_languages(table(spark, "documents", texts), model)
    )

    end = 2 + len(aa_text)
    assert predictions[1][2] == [
        (2, end, "aa"),
        (end + 2, end + 2 + len(bb_text), "bb"),
    ]
    assert predictions[1][:2] == ("aa", pytest.approx(2 / 3, abs=0.05))
    assert [span.lang for span in predictions[2][2]] == ["aa"]
    assert predictions[3][2] == [(0, 3, "aa"), (4, 7, "ru"), (8, 11, "aa")]


def test_viterbi_matches_brute_force():
    lengths = np.array([3, 0, 7, 1, 6, 7, 0])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))

    def find_best_path(rows):
        def score_path(labels):
            return rows[range(len(rows)), labels].sum() - sum(
                a != b for a, b in pairwise(labels)
            )

        return max(product(range(3), repeat=len(rows)), key=score_path)

    expected = [
        label
        for rows in np.split(scores, lengths.cumsum())
        for label in find_best_path(rows)
    ]
    assert viterbi(scores, lengths, 1.0).tolist() == expected


@pytest.mark.parametrize("rows", [[], [(0, "unlabelled")]])
def test_language_is_undetermined_without_training_data(spark, tmp_path, rows):
    predictions = language_id(spark, write_source(tmp_path, "documents", rows)).select(
        "lang_pred", "score"
    )
    assert collect_rows(predictions) == [("und", 0.0)] * len(rows)


def test_language_is_undetermined_for_batch_without_letters(spark):
    model = train(table(spark, "documents", [(0, "abc", "aa")]))
    predictions = identify_languages(
        table(spark, "documents", [(1, None), (2, "...")]), model
    )
    assert_same_rows(predictions, [(1, "und", 0.0, []), (2, "und", 0.0, [])])

"""Test encoding and decoding against the tokenizers library, and the lexicon against a dict."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_DOCUMENTS, write_source, table
from tests.support import assert_same_rows
from topcut.llm import bpe
from topcut.llm.arrays import flatten_bytes
from topcut.llm.lexicon import Lexicon, compile_lexicon
from topcut.llm.vocabulary import UNSAFE_CHAR_PATTERN, Vocabulary, get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(bpe.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_default_vocabulary()


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _reference_encode(vocabulary, text):
    words = vocabulary.words(pa.array([text])).flatten()
    unbatched_ids = [
        token_id for word in words.to_pylist() for token_id in vocabulary.merge(word)
    ]
    assert vocabulary.merge_all(words)[0].tolist() == unbatched_ids
    return unbatched_ids


def _make_lexicon(path, entries):
    path.write_bytes(compile_lexicon(entries))
    return Lexicon(path)


def test_digests_match_reference_tokenizer_on_edge_cases(spark, tmp_path, library):
    def expected_row(doc_id, text):
        ids = _ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        payloads = np.array(ids, "<u4").tobytes(), decoded.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    edge_case_text = "It's we'LL !'s 12½ e\u0301<|endoftext|>x <|ENDOFTEXT|> <|startoftext|> </w> aaaaa"
    rows = [*EDGE_CASE_DOCUMENTS, (1, edge_case_text), (2, edge_case_text)]
    encoded = bpe.bpe_round_trip(spark, write_source(tmp_path, "documents", rows))
    assert_same_rows(encoded, [expected_row(*row[:2]) for row in rows])


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(st.text() | st.text("aeést' \n1!İß") | st.just("<|endoftext|>")).map(
        "".join
    )
)
def test_merges_match_reference_tokenizer_on_arbitrary_text(library, vocabulary, text):
    assert _reference_encode(vocabulary, text) == _ids(library, text)


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.text("aAeérstl' \n\v\xa01!"))
def test_pretokenization_matches_reference_tokenizer_on_plain_text(
    library, vocabulary, text
):
    assert _reference_encode(vocabulary, text) == _ids(library, text)


def test_characters_that_skip_normalization_match_reference_tokenizer(
    library, vocabulary
):
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    safe_chars = pc.replace_substring_regex(all_chars, UNSAFE_CHAR_PATTERN, "").as_py()
    text = safe_chars + "".join(f"a{c}!{c}{c}'s " for c in safe_chars)
    assert _reference_encode(vocabulary, text) == _ids(library, text)


def test_lexicon_lookup_returns_only_exact_matches(tmp_path):
    entries = {
        b"a": [1],
        b"ab": [1, 2],
        b"abc": [7],
        b"b": [1],
        "é\x00".encode(): [5, 5, 70_000],
    }
    words = [b"abcd", *entries, b"", b"c", b"ba", b"\xc3", b"ab"]
    ids, counts = _make_lexicon(tmp_path / "some", entries).look_up(
        *flatten_bytes(pa.array(words))
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, counts.cumsum()[:-1])
    ] == [entries.get(word, []) for word in words]
    assert (
        not _make_lexicon(tmp_path / "none", {})
        .look_up(*flatten_bytes(pa.array(words)))[1]
        .any()
    )


def test_lexicon_shares_arcs_for_common_suffixes(tmp_path):
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem_id, stem in enumerate([b"talk", b"walk"])
        for suffix, suffix_ids in [(b"ed", [8]), (b"ing", [9])]
    }
    assert _make_lexicon(tmp_path / "lexicon", entries).arcs == len(
        "tw" "alk" "ed" "ing" "$"
    )


def test_finds_most_frequent_words_within_limit(spark, vocabulary):
    docs = table(spark, "documents", [(1, "a A a a b b b c c d d e")])
    assert_same_rows(bpe.find_frequent_words(docs, vocabulary, 3), [("a",), ("b",)])


def test_decodes_ids_to_raw_tokens_or_readable_text(spark, vocabulary, library):
    text = "Hello, Wörld<|endoftext|>"
    encoded = bpe.encode(
        table(spark, "documents", [(1, text)]), vocabulary, compile_lexicon({})
    )
    edge_case_ids = spark.sql("VALUES (2, NULL), (3, array(-1, 0, NULL, 99999))")
    ids = encoded.select("doc_id", "ids").union(edge_case_ids)
    raw_decoded = library.decode(_ids(library, text), skip_special_tokens=False)
    assert_same_rows(bpe.decode(ids, vocabulary), [(1, raw_decoded), (2, ""), (3, "!")])
    expected_readable = [(1, "hello , wörld <|endoftext|> "), (2, ""), (3, "!")]
    assert_same_rows(bpe.decode(ids, vocabulary, readable=True), expected_readable)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        bpe.bpe_round_trip(spark, write_source(tmp_path, "documents", [])).collect()
        == []
    )

"""Test that each stage's output feeds the next. The texts and the credential are synthetic."""

from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_DOCUMENTS, write_source, prose, table
from tests.support import assert_same_rows
from topcut.llm import bpe
from topcut.llm.vocabulary import get_tokenizer_path
from topcut.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(n, prose(n + 100), "aa", "ab"[n % 2]) for n in range(40)]
    rows += [
        (50, prose(50).replace(" ", "### "), "aa", "a"),
        (51, prose(100) + " ", "aa", "a"),
    ]
    rows += [(52, f"{prose(52)} password=made-up", "aa", "a")]
    rows += [row for row in EDGE_CASE_DOCUMENTS if row[0] != -7]
    docs = table(spark, "documents", rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        output.collect() for output in outputs[1:]
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == Counter([*range(40), 52, -9, -10, None])
    )
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([51, -9])
    assert [row.doc_id for row in redacted if row not in deduplicated] == [52]
    assert all(
        "made-up" not in row.text and row.n_chars == len(row.text) for row in redacted
    )
    assert set(mixed) <= set(redacted)
    assert max(count_ids(mixed).values()) == 2
    assert abs(len(mixed) - 1.5 * len(redacted)) <= 2

    tokenizer = Tokenizer.from_file(get_tokenizer_path(bpe.TOKENIZER_FILE))
    assert_same_rows(
        [(row.doc_id, row.ids) for row in encoded],
        [
            (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
            for row in mixed
        ],
    )


def test_returns_no_rows_when_all_documents_are_rejected(spark, tmp_path):
    input_dir = write_source(tmp_path, "documents", [(1, "too short"), (2, None)])
    assert corpus_pipeline.run(spark, input_dir).collect() == []

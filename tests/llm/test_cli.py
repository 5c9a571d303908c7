"""Test running and chaining jobs through the CLI. The credential used here is fake."""

from collections import Counter

import pytest

from tests.llm.samples import write_source, prose
from topcut.llm import bpe, token_counts
from topcut.llm.cli import main
from topcut.llm.vocabulary import get_tokenizer_path


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a table in ``tmp_path``, write its output under the job's name, and read it."""

    def run_job(job, input_table, *options):
        main([job, str(tmp_path / input_table), str(tmp_path / job), *options])
        return (
            None
            if job in ("archive", "count")
            else spark.read.parquet(str(tmp_path / job))
        )

    return run_job


def test_archives_unpacks_and_extracts_pages(run, tmp_path):
    html = "<nav>menu</nav><article><p>the story</article>"
    write_source(tmp_path, "pages", [(1, "http://a.example", html)])
    run("archive", "pages.parquet")
    assert run("unpack", "archive").first().payload == html.encode()
    assert run("extract", "pages.parquet").first().text == "the story"


def test_scans_redacts_encodes_and_decodes_document(run, tmp_path):
    write_source(tmp_path, "documents", [(1, "My token=made-up")])
    ledger_args = "--ledger", str(tmp_path / "ledger")
    tokenizer_args = "--tokenizer", get_tokenizer_path(bpe.TOKENIZER_FILE)
    [finding] = run("scan", "documents.parquet", *ledger_args).first().findings
    assert (finding.kind, finding.start, finding.end) == ("assign", 3, 16)
    run("redact", "documents.parquet", *ledger_args)
    run("encode", "redact", *tokenizer_args)
    assert (
        run("decode", "encode", *tokenizer_args).first().text
        == "my token =[ redacted ] "
    )


def test_filters_deduplicates_mixes_and_labels_documents(run, tmp_path):
    rows = [(n, prose(n), "aa", ["a", "b", None][n % 3]) for n in range(12)]
    input_dir = write_source(
        tmp_path, "documents", [*rows, (20, prose(0), "aa", "a"), (21, "too short")]
    )
    assert run("filter", "documents.parquet").count() == 13
    assert run("dedup", "filter").count() == 12
    mixed = run("mix", "dedup", "--weight", "a=2", "--weight", "b=0", "--budget", "1")
    assert Counter(row.source for row in mixed.collect()) == {"a": 8, None: 4}
    predictions = run("identify", "mix", "--labelled", f"{input_dir}/documents.parquet")
    assert [row.lang_pred for row in predictions.collect()] == ["aa"] * 12


def test_link_uses_given_cosine_threshold(run, tmp_path):
    write_source(tmp_path, "embeddings", [(1, [1, 0]), (2, [1, 1]), (3, [-1, 0])])
    linked = run("link", "embeddings.parquet", "--cosine", "0.7")
    assert {row.vec_id: row.component_id for row in linked.collect()} == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_count_is_idempotent_per_batch(run, tmp_path, capsys):
    write_source(tmp_path, "documents", [(1, "two words", "aa", "web")])
    options = (
        "--batch",
        "monday",
        "--tokenizer",
        get_tokenizer_path(token_counts.TOKENIZER),
    )
    for expected_message in ("is now counted", "was already counted"):
        run("count", "documents.parquet", *options)
        assert expected_message in capsys.readouterr().out


@pytest.mark.parametrize("weight", ["3", "a=-1", "a=nan", "a=much"])
def test_rejects_malformed_weight(weight):
    with pytest.raises(SystemExit):
        main(["mix", "in", "out", "--weight", weight])

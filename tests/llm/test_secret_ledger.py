"""Test secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import re

from tests.llm.samples import EDGE_CASE_DOCUMENTS, write_source, table
from tests.support import assert_same_rows, index_by_key, collect_rows
from topcut.llm.secret_ledger import (
    FINDINGS_TABLE,
    SCANS_TABLE,
    Rule,
    SecretLedger,
    content_hash,
    secret_scan,
)
from topcut.sources.outputs import OutputFolder

HEX = "0123456789abcdef01234567"
ACCESS_KEY = "AKIA" + "TEST" * 4

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def _expected_scan_row(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{rule_name}:{match.start()}:{match.end()}")
        for rule_index, (rule_name, pattern, group, min_length) in enumerate(
            REFERENCE_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in findings)
    counts = (
        sum(finding[1] == rule_index for finding in findings) for rule_index in range(3)
    )
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_spans_match_regex_reference_on_edge_cases(spark, tmp_path):
    texts = [
        f'🔥霧 token = "{HEX}" é {ACCESS_KEY} and {HEX[1:]} {ACCESS_KEY[:-1]}',
        f"{HEX}{ACCESS_KEY}{HEX}",
        "token:token:abcdef secret=short PassWD':  'x/y+z=1 API_KEY=abcdef apikey\t=abcdef",
        "paſſword=abcdef to\u212aen=abcdef",
        f"é {HEX}\n" * 3_000,
        HEX,
        HEX,
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    scanned = secret_scan(spark, write_source(tmp_path, "documents", rows))
    assert_same_rows(scanned, [_expected_scan_row(*row[:2]) for row in rows])


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    scanned = secret_scan(
        spark, write_source(tmp_path, "documents", [(1, f'🔥 token = "{HEX}"')])
    )
    spans = "assign:2:35,hex:11:35"
    assert collect_rows(scanned) == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    digits = Rule("digits", "[0-9]+")
    vowels = Rule("vowels", "[aeiou]{2,}")
    output = OutputFolder(spark, tmp_path)

    def scan(rules, *versions):
        history = table(spark, "documents", versions).withColumnRenamed("lang", "path")
        scanned = SecretLedger(spark, tmp_path, rules).scan(history, ["path", "doc_id"])
        spans = index_by_key(scanned.select("path", "doc_id", "findings.start"), 2)
        pair_count = sum(
            len(row.rule_versions) for row in output.read(SCANS_TABLE).collect()
        )
        return spans, pair_count, output.read(FINDINGS_TABLE).count()

    initial_rows = [
        (1, "aa 1 22", "a.txt"),
        (1, "aa 1 22", "copy.txt"),
        (2, "none", "a.txt"),
    ]
    spans = {
        ("a.txt", 1): ([0, 3, 5],),
        ("copy.txt", 1): ([0, 3, 5],),
        ("a.txt", 2): ([],),
    }
    assert scan([digits, vowels], *initial_rows) == (spans, 4, 3)
    reverted = (3, "aa 1 22", "a.txt")
    assert scan([digits, vowels], reverted) == ({("a.txt", 3): ([0, 3, 5],)}, 4, 3)
    stricter_digits = Rule("digits", "[0-9]+", min_length=2)
    assert scan([stricter_digits, vowels], reverted) == (
        {("a.txt", 3): ([0, 5],)},
        5,
        4,
    )


def test_small_batch_lookup_does_not_shuffle_history(spark, tmp_path):
    ledger = SecretLedger(spark, tmp_path, [Rule("digits", "[0-9]+")])
    history = spark.range(1_000).selectExpr(
        "id AS doc_id", "concat('no. ', id) AS text"
    )
    ledger.scan(history, ["doc_id"])
    scans, findings = ledger.recorded(
        history.filter("id = 42").select(content_hash().alias("blob"))
    )
    assert (scans.count(), collect_rows(findings.select("start", "end"))) == (
        1,
        [(4, 6)],
    )
    for df in (scans, findings):
        assert (
            "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
        )


def test_redaction_masks_overlapping_secrets_and_preserves_other_text(spark, tmp_path):
    pem_template = "-----BEGIN TEST PRIVATE KEY-----\n{}-----END TEST PRIVATE KEY-----"
    cases = [
        (f'🔥 token = "x.{HEX}.y" then {ACCESS_KEY}', '🔥 token = "#" then #'),
        (f"{HEX}{ACCESS_KEY} end", "# end"),
        (pem_template.format("TWFkZVVw" * 5 + "\n"), pem_template.format("#")),
        ("db://me:made-up@host, Bearer " + "Z" * 24, "db://me:#@host, Bearer #"),
        ("see eyJtYWRlIHVw.eyJtYWRlIHVw.bWFkZSB1cA now", "see # now"),
        ("clean: http://example.org:80/a@b", "clean: http://example.org:80/a@b"),
        (None, None),
    ] * 2
    docs = table(spark, "documents", [(1, text) for text, _ in cases])
    redacted = SecretLedger(spark, tmp_path).redact(docs, "#")
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("text", "findings"), [(text, "x") for _, text in cases]
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        collect_rows(secret_scan(spark, write_source(tmp_path, "documents", []))) == []
    )

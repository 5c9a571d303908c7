"""Incremental secret scanning, deduplicated by content hash and rule version.

Each file version is addressed by the SHA-256 of its text (``blob``). A ledger records which rule
versions have scanned each blob and the offsets of their findings; it never stores the secrets
themselves. A run scans only the missing (blob, rule version) pairs, records them in a single
commit, and joins the findings back to every path with that blob. A small batch reads the ledger's
history, but shuffles only the rows for its own blobs.

Null text is treated as empty. Path columns may contain nulls or duplicates, and each input row
produces one output row. Texts are scanned in full, in linear time. Empty input produces empty
output. Offsets are zero-based, end-exclusive code point indices; findings are ordered by start,
then by rule.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.llm.corpus import (
    join_annotations,
    let,
    null_to_empty,
    read_table,
    unique_column_name,
)
from topcut.sources.outputs import OutputFolder
from topcut.sources.scratch import materialize, make_scratch_path

SCANS_TABLE = "scans"
FINDINGS_TABLE = "findings"
FINDINGS_TYPE = "array<struct<start: bigint, rule: bigint, end: bigint, kind: string, secret_start: bigint>>"
OFFSET_FIELDS = ("start", "end", "secret_start")
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end the match; use a lookahead for trailing context. A finding spans the group,
    or the entire match if ``whole_match`` is set. Redaction masks only the group, which begins at
    ``secret_start``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes with the rule definition, triggering a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)(?=-----END)", 1, 32),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer ([A-Za-z0-9._~+/-]{20,}=*)", 1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", 1),
)


def content_hash() -> Column:
    """Return the binary SHA-256 hash of the ``text`` column."""
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _match_lengths(rule: Rule) -> Column:
    """Return each match's end offset relative to the previous match's end, and its secret length."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    lengths = F.transform(
        segments,
        lambda segment, i: F.struct(
            F.lit(rule.version).alias("rule_version"),
            i.alias("number"),
            (F.length(segment["before"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["whole" if rule.whole_match else "secret"]).alias(
                "length"
            ),
            F.length(segment["secret"]).alias("hidden"),
            (F.length(segment["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
    return F.when(
        F.array_contains("due", rule.version) & text.rlike(rule.pattern), lengths
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` with the pending rule versions listed in its ``due`` column."""
    matches = F.flatten(
        F.array_compact(F.array([_match_lengths(rule) for rule in rules]))
    )
    end = F.sum("advance").over(
        Window.partitionBy("blob", "rule_version").orderBy("number")
    )
    return (
        blobs.select("blob", F.inline(matches))
        .withColumn("end", end)
        .filter("counts")
        .withColumns(
            {"start": F.expr("end - length"), "secret_start": F.expr("end - hidden")}
        )
        .select("blob", "rule_version", *OFFSET_FIELDS)
    )


class SecretLedger:
    """The scan history stored at ``path``, with results limited to the current ``rules``."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES
    ) -> None:
        self._folder = OutputFolder(spark, path)
        self._rules = list(dict.fromkeys(rules))
        self._versions = F.lit([rule.version for rule in self._rules])

    def scan(self, file_versions: DataFrame, path_columns: Sequence[str]) -> DataFrame:
        """Return each file version's ``path_columns`` (e.g. path and commit) and ``findings``."""
        blob_col = unique_column_name(file_versions, "blob")
        hashed = materialize(
            file_versions.select(*path_columns, content_hash().alias(blob_col))
        )
        blob_findings = self._findings_by_blob(
            file_versions, hashed.select(F.col(blob_col).alias("blob"))
        )
        annotated = join_annotations(hashed, F.col(blob_col), blob_findings, "findings")
        findings = F.coalesce("findings", F.array().cast(FINDINGS_TYPE))
        return annotated.select(*path_columns, findings.alias("findings"))

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Replace each run of overlapping or adjacent secrets in ``docs`` with one placeholder.

        ``n_chars``, if present, is recomputed for redacted rows. Rows without findings are unchanged.
        """
        blob_findings = self._findings_by_blob(
            docs, docs.select(content_hash().alias("blob"))
        )
        findings_col = unique_column_name(docs, "findings")
        annotated = join_annotations(docs, content_hash(), blob_findings, findings_col)
        redacted_text = _redact_text(F.col("text"), F.col(findings_col), placeholder)
        text = F.when(F.isnull(findings_col), F.col("text")).otherwise(redacted_text)
        annotated = annotated.withColumn("text", text)
        if "n_chars" in docs.columns:
            n_chars = F.when(F.isnull(findings_col), F.col("n_chars")).otherwise(
                F.length("text")
            )
            annotated = annotated.withColumn("n_chars", n_chars)
        return annotated.drop(findings_col)

    def recorded(self, blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored scans and findings for the given distinct ``blobs``."""
        offsets = (f"0L AS {name}" for name in OFFSET_FIELDS)
        schema_templates = {
            SCANS_TABLE: blobs.withColumn("rule_versions", self._versions),
            FINDINGS_TABLE: blobs.selectExpr("blob", "'' AS rule_version", *offsets),
        }
        scans, findings = (
            self._folder.read_or_empty(name, template).join(blobs, "blob", "left_semi")
            for name, template in schema_templates.items()
        )
        return scans, findings

    def _due(self, blobs: DataFrame, scans: DataFrame) -> DataFrame:
        """Return the ``blobs`` that need scanning, with their pending rule versions in ``due``."""
        scanned = scans.groupBy("blob").agg(
            F.flatten(F.collect_set("rule_versions")).alias("done")
        )
        pending_rules = F.coalesce(
            F.array_except(self._versions, "done"), self._versions
        ).alias("due")
        return (
            blobs.join(scanned, "blob", "left")
            .select("blob", pending_rules)
            .filter(F.size("due") > 0)
        )

    def _catch_up(self, file_versions: DataFrame, pending: DataFrame) -> DataFrame:
        """Scan and commit the ``pending`` (blob, rule version) pairs and return the new findings."""
        # When few blobs are pending, Spark pushes the semi join below the aggregation
        # and shuffles only their texts.
        texts = (
            file_versions.groupBy(content_hash().alias("blob"))
            .agg(F.first(null_to_empty("text")).alias("text"))
            .join(pending, "blob", "left_semi")
        )
        with self._folder.commit() as commit:
            findings = commit.append(
                FINDINGS_TABLE, _scan_blobs(texts.join(pending, "blob"), self._rules)
            )
            commit.append(
                SCANS_TABLE, pending.withColumnRenamed("due", "rule_versions")
            )
        return findings

    def _findings_by_blob(
        self, file_versions: DataFrame, content_hashes: DataFrame
    ) -> DataFrame:
        """Return each blob's findings for the current rules, running any pending scans first."""
        blobs = materialize(content_hashes.distinct())
        scans, findings = self.recorded(blobs)
        pending = materialize(self._due(blobs, scans))
        if not pending.isEmpty():
            findings = findings.unionByName(
                self._catch_up(file_versions, pending), allowMissingColumns=True
            )
        kind = F.regexp_replace("rule_version", "@[0-9a-f]+$", "")
        finding = F.struct("start", "rule", "end", kind.alias("kind"), "secret_start")
        return materialize(
            findings.withColumn(
                "rule", F.array_position(self._versions, F.col("rule_version"))
            )
            .filter("rule > 0")
            .groupBy("blob")
            .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
        )


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace secret spans with ``placeholder``, merging overlapping or adjacent spans.

    With starts and ends sorted independently, the text to keep runs from each end to the next start.
    """
    starts = F.sort_array(findings["secret_start"])
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(findings["end"]), 0).alias("start"),
        F.array_append(starts, F.length(text).cast("long")).alias("end"),
    )
    last_idx = F.size(findings)
    unredacted_spans = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, last_idx)
    )

    def extract_segments(characters: Column) -> Column:
        return F.transform(
            unredacted_spans,
            lambda gap: F.array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            ),
        )

    return F.array_join(let(F.split(text, ""), extract_segments), placeholder)


def _filter_findings_by_kind(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return F.array_join(spans, ",")


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base rules."""
    ledger = SecretLedger(spark, make_scratch_path(spark, "secret-ledger"))
    kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(read_table(spark, source_dir, "documents"), ["doc_id"]).select(
        "doc_id",
        *(
            F.size(_filter_findings_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_findings(_filter_findings_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
    )

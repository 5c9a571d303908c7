"""Incremental token totals by source, language and tokenizer version, using signed deltas.

Each batch of changes is tokenized, the previous counts for its documents are retracted, and the
net deltas are appended to a journal and applied to the totals. The journal, totals and batch id
are committed atomically, so a batch that is redelivered or retried after a failure is counted
exactly once. Texts from earlier batches are never reread.

A null text counts as a document with zero tokens, and long texts are not truncated. Null sources
and languages form their own groups. If a batch has several changes for one id, the highest
``revision`` wins; ties go to deletes, then are broken by content hash. Rows with a null id are
insert-only. Empty batches and deletes of unknown ids leave the counts unchanged. Other columns are
never read.
"""

import base64
import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.llm.arrays import rebatch_by_bytes
from topcut.llm.corpus import read_table, row_key, sanitize_text, build_output_schema
from topcut.llm.vocabulary import get_tokenizer_path
from topcut.operators.joins import match
from topcut.sources.outputs import OutputFolder
from topcut.sources.scratch import materialize, make_scratch_path

JOURNAL_TABLE = "token_deltas"
TOTALS_TABLE = "token_totals"
GROUP_KEYS = ("source", "lang", "tokenizer_version")
METRIC_COLUMNS = ("n_documents", "n_bytes", "n_tokens")

TOKENIZER = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level rank files, applied before the BPE merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lookahead in that pattern overflows tiktoken's stack on very long runs of whitespace.
LONG_WHITESPACE_RUN = 100_000

TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class RankFileTokenizer:
    """A byte-level BPE tokenizer defined by the contents of a ``.tiktoken`` file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str) -> "RankFileTokenizer":
        """Load a rank file. It is serialized with the tasks, so executors need no local copy."""
        return cls(Path(path).stem, Path(path).read_bytes())

    @property
    def version(self) -> str:
        """The name and content hash, so counts from different vocabularies are never summed."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text."""
        lines = (line.partition(b" ") for line in self.content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}

        def make_encoder(pattern: str) -> Callable[[str], list[int]]:
            return tiktoken.Encoding(
                self.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

        encode = make_encoder(PRETOKENIZE_PATTERN)

        def count_tokens(text: str) -> int:
            num_tokens = start = 0
            for run in (
                regex.finditer(r"\s\s+(?!\S)", text)
                if len(text) > LONG_WHITESPACE_RUN
                else ()
            ):
                if len(run[0]) > LONG_WHITESPACE_RUN:
                    num_tokens += len(
                        encode(text[start : run.start()]) + make_encoder(r"\s+")(run[0])
                    )
                    start = run.end()
            return num_tokens + len(encode(text[start:]))

        return count_tokens


def _with_token_counts(
    texts: DataFrame, tokenizers: Sequence[RankFileTokenizer]
) -> DataFrame:
    """Replace ``text`` with ``tokens``, an array of token counts in the order of ``tokenizers``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = None
        for batch in rebatch_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            counters = counters or [tokenizer.counter() for tokenizer in tokenizers]
            counts = [
                [counter(text) for counter in counters]
                for text in batch["text"].to_pylist()
            ]
            counts = pa.array(counts, pa.list_(pa.int64()))
            yield batch.drop_columns("text").append_column("tokens", counts)

    passthrough_cols = texts.drop("text").columns
    return texts.mapInArrow(
        count_tokens,
        build_output_schema(texts, passthrough_cols, "tokens array<bigint>"),
    )


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed deltas by ``keys``, dropping groups whose metrics all net to zero."""
    summed = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in METRIC_COLUMNS)
    )
    return summed.filter(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))


class TokenRollup:
    """Maintains the delta journal and token totals stored under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, tokenizers: Sequence[RankFileTokenizer]
    ) -> None:
        self._folder = OutputFolder(spark, path)
        self._tokenizers = list(dict.fromkeys(tokenizers))
        self._versions = F.lit([tokenizer.version for tokenizer in self._tokenizers])

    def totals(self) -> DataFrame:
        """Return document, byte and token counts by source, language and tokenizer version."""
        return self._folder.read(TOTALS_TABLE)

    def journal(self) -> DataFrame:
        """Return every signed delta with its document and batch. The deltas sum to the totals."""
        return self._folder.read(JOURNAL_TABLE)

    def commit(
        self,
        batch_id: str,
        changes: DataFrame,
        deleted: Column | bool = False,
        revision: Column | int = 0,
    ) -> bool:
        """Apply a batch of changes, or return False if ``batch_id`` was already committed.

        Each row upserts the document ``doc_id``, or deletes it where ``deleted`` is true.
        Counts from tokenizers no longer in use are retained while their document is unchanged.
        """
        if batch_id in self._folder.marks():
            return False
        deltas = self._deltas(self._latest(changes, deleted, revision))
        with self._folder.commit() as commit:
            appended = commit.append(
                JOURNAL_TABLE, deltas.withColumn("batch", F.lit(batch_id))
            )
            appended = appended.select(*GROUP_KEYS, *METRIC_COLUMNS)
            prev_totals = self._folder.read_or_empty(TOTALS_TABLE, appended)
            commit.replace(
                TOTALS_TABLE, _sum_deltas(prev_totals.unionByName(appended), GROUP_KEYS)
            )
            commit.mark(batch_id)
        return True

    def _latest(
        self, changes: DataFrame, deleted: Column | bool, revision: Column | int
    ) -> DataFrame:
        """Return the latest change for each document, with counts in place of its text."""
        texts = changes.select(
            "doc_id",
            F.lit(revision).alias("revision"),
            F.lit(deleted).eqNullSafe(True).alias("deleted"),
            row_key("text", "source", "lang")["content"].alias("content"),
            "source",
            "lang",
            sanitize_text("text"),
        )
        texts = texts.withColumn(
            "text", F.when(F.col("deleted"), "").otherwise(F.col("text"))
        )
        texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
        counts = materialize(_with_token_counts(texts, self._tokenizers))
        latest_change = F.max(F.struct(*counts.drop("doc_id").columns)).alias("change")
        latest_by_id = (
            counts.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(latest_change)
        )
        return latest_by_id.select("doc_id", "change.*").unionByName(
            counts.filter("doc_id IS NULL")
        )

    def _deltas(self, latest_changes: DataFrame) -> DataFrame:
        keys = ["doc_id", "content", *GROUP_KEYS]
        counts = F.explode(F.map_from_arrays(self._versions, "tokens"))
        additions = (
            latest_changes.filter("NOT deleted")
            .select("*", counts.alias("tokenizer_version", "n_tokens"))
            .withColumn("n_documents", F.lit(1).cast("long"))
            .select(*keys, *METRIC_COLUMNS)
        )
        incoming = latest_changes.select(
            "doc_id", "deleted", F.col("content").alias("new_content")
        )
        is_superseded = (
            F.col("deleted")
            | (F.col("content") != F.col("new_content"))
            | F.array_contains(self._versions, F.col("tokenizer_version"))
        )
        retractions = (
            match(
                self._folder.read_or_empty(JOURNAL_TABLE, additions),
                incoming.dropna(),
                ["doc_id"],
            )
            .filter(is_superseded)
            .select(*keys, *((-F.col(name)).alias(name) for name in METRIC_COLUMNS))
        )
        return _sum_deltas(additions.unionByName(retractions), keys)


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit all documents and return document, byte and token counts by source and language."""
    tokenizer = RankFileTokenizer.load(get_tokenizer_path(TOKENIZER))
    rollup = TokenRollup(spark, make_scratch_path(spark, "token-rollup"), [tokenizer])
    rollup.commit("documents", read_table(spark, source_dir, "documents"))
    return rollup.totals()

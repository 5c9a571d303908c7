"""Quality rules whose thresholds adapt to each language and source.

Text metrics are computed in one pass and summarized in quantile sketches per language and source.
The quartiles are joined back to the metrics to flag outliers using Tukey fences. Unlike a fixed
percentile cutoff, a fence rejects nothing from a uniformly clean source.

Documents need ``doc_id``, ``text``, ``lang`` and ``source``. A null text has no words and fails the
base rules. A null language or source is treated as an ordinary group. Every row is evaluated and
counted, even with a null or duplicate id, and a value exactly on a fence passes. A text of n words
takes O(n log n) time. Empty input produces empty output, and other columns are never read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.llm.corpus import (
    WORD_PATTERN,
    join_annotations,
    let,
    null_to_empty,
    read_table,
    row_key,
    unique_column_name,
)
from topcut.llm.quantiles import estimate_quantiles, build_sketches
from topcut.operators.joins import match
from topcut.sources.scratch import materialize

GROUP_KEYS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Distance from the quartiles to the fences, in interquartile ranges (Tukey's "far out" rule).
IQR_MULTIPLIER = 3.0

# Groups with fewer documents fall back to language-level, then corpus-level, quartiles.
MIN_GROUP_DOCUMENTS = 100


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics. ``least_spread`` sets a minimum IQR for low-variance groups."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    low_is_bad: bool = False

    def value(self) -> Column:
        """Return the ratio, or zero for a text without words."""
        return F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, low_is_bad=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.12),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("digits", "n_digits", "word_chars", 0.08),
)


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``. Sorting the items must also order them by key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as integers, with a hash in the high bits and the position in the low
    bits. Only those that share a hash are then compared as text, which makes the count exact.
    """
    packed_hashes = F.transform(
        F.slice(words, 3, F.size(words)),
        lambda last_word, i: F.shiftleft(
            F.xxhash64(words[i], words[i + 1], last_word), 32
        )
        + i,
    )
    candidates = _filter_repeated_items(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    starts = F.transform(
        candidates, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )
    trigrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )
    duplicate_starts = _filter_repeated_items(
        trigrams, lambda trigram: trigram["words"]
    )["at"]
    covered_positions = F.flatten(
        F.transform(duplicate_starts, lambda i: F.array(i, i + 1, i + 2))
    )
    return F.size(F.array_distinct(covered_positions))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules and flag short or repetitive texts."""
    text = null_to_empty("text")
    words = F.col("words")
    lines = F.col("lines")
    parsed = docs.select(
        row_key("text", *GROUP_KEYS).alias("key"),
        *GROUP_KEYS,
        "text",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return parsed.select(
        "key",
        *GROUP_KEYS,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", too_short | too_repetitive)


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per language, source and signal from texts that pass the base rules.

    Sketches from several batches can be stored, unioned and passed to ``compute_group_quartiles``.
    """
    values = F.create_map(
        *(part for s in signals for part in (F.lit(s.name), s.value()))
    )
    valid_metrics = metrics.filter(~F.col("base_failed"))
    long_form = valid_metrics.select(
        *GROUP_KEYS, F.explode(values).alias("signal", "value")
    )
    return build_sketches(long_form, [*GROUP_KEYS, "signal"], "value")


def compute_group_quartiles(
    sketches: DataFrame, min_documents: int = MIN_GROUP_DOCUMENTS
) -> DataFrame:
    """Return a ``quartiles`` map from each signal to its ``q1`` and ``q3``, per language and source."""

    def estimate_quartiles(
        level_name: str, keys: list[str], min_count: int
    ) -> DataFrame:
        estimates = estimate_quantiles(sketches, keys, {"q1": 0.25, "q3": 0.75})
        valid_quartiles = F.when(F.col("count") >= min_count, F.struct("q1", "q3"))
        return estimates.select(*keys, valid_quartiles.alias(level_name))

    levels = estimate_quartiles("own", [*GROUP_KEYS, "signal"], min_documents)
    levels = match(
        levels,
        estimate_quartiles("language", ["lang", "signal"], min_documents),
        ["lang", "signal"],
    )
    levels = match(levels, estimate_quartiles("corpus", ["signal"], 0), ["signal"])
    entry = F.struct("signal", F.coalesce("own", "language", "corpus"))
    return levels.groupBy(*GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(entry)).alias("quartiles")
    )


def _is_outlier(signal: Signal, fence_width: float) -> Column:
    quartiles = F.col("quartiles")[signal.name]
    margin = fence_width * F.greatest(
        quartiles["q3"] - quartiles["q1"], F.lit(signal.least_spread)
    )
    too_high = signal.value() > quartiles["q3"] + margin
    return (
        too_high | (signal.value() < quartiles["q1"] - margin)
        if signal.low_is_bad
        else too_high
    )


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence_width: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return each document's metrics, outlier signals and ``kept`` flag."""
    metrics = materialize(compute_quality_metrics(docs))
    sketches = materialize(sketch_signals(metrics, signals))
    quartiles = materialize(compute_group_quartiles(sketches, min_documents))
    outliers = [F.when(_is_outlier(s, fence_width), s.name) for s in signals]
    return (
        match(metrics, quartiles, GROUP_KEYS, "left")
        .withColumn("doc_id", F.col("key.doc_id"))
        .withColumn("outliers", F.array_compact(F.array(outliers)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("quartiles")
    )


def drop_rejected(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Filter out the documents rejected by ``evaluate_quality``, preserving all input columns."""
    rejected = materialize(
        quality_results.filter(~F.col("kept")).select("key", "kept").distinct()
    )
    rejection_col = unique_column_name(docs, "verdict")
    annotated = join_annotations(
        docs, row_key("text", *GROUP_KEYS), rejected, rejection_col
    )
    return annotated.filter(F.isnull(rejection_col)).drop(rejection_col)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules for its language and source."""
    return evaluate_quality(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )

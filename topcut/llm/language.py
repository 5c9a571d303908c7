"""Language identification with span detection for mixed-language text.

A word's script restricts the candidates to the languages written in it. Each candidate scores the
word by its character n-grams (naive Bayes), and the Viterbi algorithm finds the best labelling of
all words, with a penalty for each language switch.

Text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is all text if
the model is empty. If no language uses a script, all languages remain candidates. Ties go to the
language that sorts first. Long texts are not truncated. Each input row produces one output row,
regardless of ``doc_id``, and training rows are not deduplicated. Empty input produces empty output.
Other columns are never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.hashing import splitmix64
from topcut.llm.arrays import rebatch_by_bytes, lengths_to_offsets
from topcut.llm.corpus import read_table, sanitize_text, build_output_schema
from topcut.llm.scripts import SCRIPT_CLASSES, ScriptRanges, Words

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
SMOOTHING = 0.02

# These two limits cap the model, which is shipped to every executor, at 64 MB.
NUM_BUCKETS = 1 << 16
MAX_LANGUAGES = 256

# A language is a candidate for any script that makes up at least this share of its letters.
MIN_SCRIPT_SHARE = 0.01

# In natural-log likelihood units: roughly the evidence from three or four words.
SWITCH_PENALTY = 20.0

TEXT_BYTES_PER_BATCH = 4 << 20
SCORING_BATCH_BUDGET = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities for each n-gram bucket, and a 0 or -inf mask per script."""

    languages: list[str]
    gram_scores: np.ndarray
    script_scores: np.ndarray
    ranges: ScriptRanges


def _hash_ngrams(words: Words) -> Iterator[np.ndarray]:
    """For each n, yield the hash buckets of the n-grams ending at each letter and word end."""
    symbols = np.insert(words.letters, lengths_to_offsets(words.length)[1:], 1).astype(
        np.uint64
    )
    word_starts = lengths_to_offsets(words.length + 1)[:-1]
    hashes = np.zeros_like(symbols)
    for n in NGRAM_LENGTHS:
        context = np.roll(hashes, 1)
        if n > 1:
            context[word_starts] = n << 32
        hashes = splitmix64(context ^ symbols)
        yield (hashes % NUM_BUCKETS).astype(np.intp)


def _count_features(words: Words) -> np.ndarray:
    """Return the n-gram bucket counts followed by the letter counts per script."""
    word_counts = np.bincount(words.kind, minlength=len(words.length))
    weights = np.repeat(word_counts, words.length + 1)
    ngram_counts = sum(
        np.bincount(buckets, weights, NUM_BUCKETS) for buckets in _hash_ngrams(words)
    )
    script_counts = np.bincount(
        words.script, word_counts * words.length, SCRIPT_CLASSES
    )
    return np.concatenate([ngram_counts, script_counts]).astype(np.int64)


def train(labelled: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``."""
    ranges = ScriptRanges.of_unicode()
    labelled = labelled.select("lang", sanitize_text("text")).filter(
        F.isnotnull("lang")
    )
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), NUM_BUCKETS + SCRIPT_CLASSES), np.int64)
        script_lookup = ranges.table()
        for batch in rebatch_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                totals[languages.index(lang.as_py())] += _count_features(
                    Words(texts, script_lookup)
                )
        nonzero = np.nonzero(totals)
        yield pa.record_batch(
            [*nonzero, totals[nonzero]], ["language", "feature", "count"]
        )

    partial = labelled.mapInArrow(
        count_partition_features, "language long, feature long, count long"
    )
    language, feature, total = (
        partial.groupBy("language", "feature").sum("count").toArrow().columns
    )
    counts = np.zeros((NUM_BUCKETS + SCRIPT_CLASSES, len(languages)), np.float32)
    counts[feature.to_numpy(), language.to_numpy()] = total.to_numpy()
    observed = np.flatnonzero(counts.any(axis=0))
    ngram_probs, script_shares = (
        part / part.sum(axis=0) for part in np.split(counts[:, observed], [NUM_BUCKETS])
    )
    is_candidate = script_shares >= MIN_SCRIPT_SHARE
    is_candidate[~is_candidate.any(axis=1)] = True
    return LanguageModel(
        [languages[index] for index in observed],
        np.ascontiguousarray(
            np.log((1 - SMOOTHING) * ngram_probs + SMOOTHING / NUM_BUCKETS)
        ),
        np.where(is_candidate, 0, -np.inf).astype(np.float32),
        ranges,
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each row of ``scores``, in sequences of the given ``lengths``.

    Decoding is vectorized across sequences, so the iteration count is the maximum sequence length.
    """
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = (len(lengths) - np.bincount(lengths).cumsum())[:-1].tolist()
    labels = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    relative_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, count in enumerate(active_counts):
        positions = starts[:count] + step
        relative_scores = relative_scores[:count]
        switched[positions] = relative_scores < -penalty
        relative_scores = np.maximum(relative_scores, -penalty) + scores[positions]
        labels[positions] = relative_scores.argmax(axis=1)
        relative_scores -= relative_scores.max(axis=1, keepdims=True)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        unchanged = positions[~switched[positions, labels[positions]]]
        labels[unchanged - 1] = labels[unchanged]
    return labels


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    symbol_scores = sum(
        model.gram_scores.take(buckets, axis=0) for buckets in _hash_ngrams(words)
    )
    word_scores = np.add.reduceat(
        symbol_scores, lengths_to_offsets(words.length + 1)[:-1]
    ) / len(NGRAM_LENGTHS)
    return (word_scores + model.script_scores[words.script]).take(words.kind, axis=0)


def _predict_labels(
    words: Words, model: LanguageModel, penalty: float
) -> dict[str, pa.Array]:
    scores = _score_words(words, model)
    labels = viterbi(scores, words.per_text, penalty)
    first_word = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(words.text, prepend=-1)
    )
    last_word = np.append(first_word, len(labels))[1:] - 1
    text_idx = words.text[first_word]
    lang_idx = labels[first_word]

    span_scores = np.add.reduceat(scores, first_word, dtype=np.float64)
    posterior = np.exp(
        span_scores[np.arange(len(first_word)), lang_idx]
        - np.logaddexp.reduce(span_scores, 1)
    )
    span_letters = np.add.reduceat(words.end - words.start, first_word)
    support = np.zeros((len(words.per_text), len(model.languages)))
    np.add.at(support, (text_idx, lang_idx), span_letters * posterior)
    total_letters = np.bincount(text_idx, span_letters, len(support))

    names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [words.start[first_word], words.end[last_word], names.take(lang_idx)],
        ["start", "end", "lang"],
    )
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(support))).astype(
        np.int32
    )
    return {
        "lang_pred": names.take(
            np.where(total_letters, support.argmax(axis=1), len(names) - 1)
        ),
        "score": pa.array(
            (support.max(axis=1) / total_letters.clip(min=1)).clip(max=1)
        ),
        "spans": pa.ListArray.from_arrays(offsets, spans),
    }


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict each document's ``spans`` (in code points) and dominant language, ``lang_pred``.

    ``score`` is that language's share of the letters, with each span weighted by its probability.
    """
    spans_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    if not model.languages:
        defaults = F.lit(UNDETERMINED), F.lit(0.0), F.array().cast(spans_type)
        return docs.select("doc_id", *defaults).toDF(
            "doc_id", "lang_pred", "score", "spans"
        )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script_lookup = model.ranges.table()
        batch_bytes = min(
            TEXT_BYTES_PER_BATCH, SCORING_BATCH_BUDGET // len(model.languages)
        )
        for batch in rebatch_by_bytes(batches, "text", batch_bytes):
            predictions = _predict_labels(
                Words(batch["text"], script_lookup), model, penalty
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    schema = build_output_schema(
        docs, ["doc_id"], f"lang_pred string, score double, spans {spans_type}"
    )
    return docs.select("doc_id", sanitize_text("text")).mapInArrow(
        predict_batches, schema
    )


def is_held_out() -> Column:
    """Flag a deterministic third of the documents by id hash. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language using a model trained without the held-out third."""
    docs = read_table(spark, source_dir, "documents")
    return identify_languages(docs, train(docs.filter(~is_held_out()))).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("spans").alias("spans"),
    )

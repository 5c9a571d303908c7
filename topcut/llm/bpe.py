"""BPE encoding with a precomputed lexicon of frequent corpus words, and BPE decoding.

Spark counts word frequencies across all texts. The most frequent words are encoded once and
compiled into a transducer, which every executor memory-maps. Other words fall back to exact BPE
merging, so the lexicon only affects speed: the ids always match the tokenizers library.

Null text is treated as empty and produces no ids; null ids decode to an empty string, and
out-of-vocabulary ids are skipped. Texts and words are never truncated. Each input row produces one
output row regardless of its ``doc_id``, and no text is shuffled. Empty input produces empty output,
and other columns are never read.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topcut.llm.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_budget,
    ranges,
)
from topcut.llm.corpus import read_table, sanitize_text, build_output_schema
from topcut.llm.lexicon import Lexicon, compile_lexicon
from topcut.llm.vocabulary import Vocabulary, get_tokenizer_path
from topcut.sources.files import FileSystem
from topcut.sources.scratch import materialize, make_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Limit the size of the lexicon, which is compiled on the driver and sent to every executor.
MAX_LEXICON_WORDS = 150_000
MAX_LEXICON_WORD_BYTES = 48

TEXT_BYTES_PER_BATCH = 2 << 20
WORD_COUNT_BYTES_PER_BATCH = 8 << 20
IDS_PER_BATCH = 1 << 20


def find_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> DataFrame:
    """Return up to ``max_words`` of the most frequent repeated words, without splitting ties."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", WORD_COUNT_BYTES_PER_BATCH):
            batch_counts = vocabulary.words(batch["text"]).flatten().value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["word", "uses"])

    word_counts = materialize(
        docs.select(sanitize_text("text"))
        .mapInArrow(count_words, "word string, uses long")
        .filter(F.octet_length("word").between(1, MAX_LEXICON_WORD_BYTES))
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    # The unpartitioned window has one row per distinct count: at most √(2n) for n words.
    min_frequency = (
        word_counts.groupBy("uses")
        .count()
        .withColumn("words", F.sum("count").over(Window.orderBy(F.desc("uses"))))
        .filter(F.col("words") <= max_words)
        .agg(F.min("uses"))
    )
    return word_counts.filter(F.col("uses") >= min_frequency.scalar()).select("word")


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> bytes:
    """Compile a lexicon from a corpus. It can be stored and reused for any other corpus."""
    words = (
        find_frequent_words(docs, vocabulary, max_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    ids, counts = vocabulary.merge_all(words)
    id_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(counts), ids
    ).to_pylist()
    return compile_lexicon(
        dict(zip(words.cast("binary").to_pylist(), id_lists, strict=True))
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon
) -> pa.ListArray:
    """Encode a batch of texts as token ids, resolving each distinct word only once."""
    words = vocabulary.words(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids, counts = lexicon.look_up(*flatten_bytes(dict_encoded.dictionary))
    starts = lengths_to_offsets(counts)[:-1]

    misses = np.flatnonzero(counts == 0)
    fallback_ids, counts[misses] = vocabulary.merge_all(
        dict_encoded.dictionary.take(misses)
    )
    starts[misses] = len(ids) + lengths_to_offsets(counts[misses])[:-1]
    ids = np.concatenate([ids, fallback_ids], dtype=np.int32)

    word_indices = dict_encoded.indices.to_numpy()
    offsets = lengths_to_offsets(counts[word_indices])[words.offsets.to_numpy()].astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, ids[ranges(starts[word_indices], counts[word_indices])]
    )


def make_decoder(
    vocabulary: Vocabulary, readable: bool = False
) -> Callable[[pa.ListArray], pa.Array]:
    """Return a function that decodes a batch of token id lists to UTF-8 bytes."""
    token_bytes = pa.array([*vocabulary.spellings(readable), None], pa.binary())
    unknown_id = len(token_bytes) - 1

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where(flat_ids < 0, unknown_id, flat_ids.clip(max=unknown_id))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        row_offsets = valid_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].astype(np.int32)
        token_lists = pa.ListArray.from_arrays(row_offsets, tokens.drop_null())
        return pc.binary_join(token_lists, b"" if readable else b" ")

    return decode_ids


def _sha256_digests(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = pairwise(lengths_to_offsets(lengths).tolist())
    return pa.array(
        [hashlib.sha256(data[start:end]).hexdigest() for start, end in bounds]
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: bytes | None = None,
    *,
    digests: bool = False,
) -> DataFrame:
    """Encode each document as ``ids`` and ``n_tokens``, building a lexicon if none is given.

    With ``digests``, also decode the ids and add SHA-256 digests of the ids (as little-endian
    32-bit integers) and of the decoded text, so that copies of a shard can be audited.
    """
    spark = docs.sparkSession
    folder, _, filename = make_scratch_path(spark, "lexicon").rpartition("/")
    fs = FileSystem(spark, folder)
    fs.create(folder, filename, lexicon or build_lexicon(docs, vocabulary))
    spark.sparkContext.addFile(fs.absolute(f"{folder}/{filename}"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped_lexicon = Lexicon(SparkFiles.get(filename))
        decode_ids = make_decoder(vocabulary)
        for batch in rebatch_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            ids = encode_texts(batch["text"], vocabulary, mapped_lexicon)
            counts = ids.value_lengths().to_numpy().astype(np.int64)
            columns = {"doc_id": batch["doc_id"], "ids": ids, "n_tokens": counts}
            if digests:
                columns["ids_sha256"] = _sha256_digests(
                    ids.flatten().to_numpy().astype("<u4"), counts
                )
                columns["decoded_sha256"] = _sha256_digests(
                    *flatten_bytes(decode_ids(ids))
                )
            yield pa.record_batch(columns)

    extra_ddl = (
        "ids array<int>, n_tokens long"
        + ", ids_sha256 string, decoded_sha256 string" * digests
    )
    texts = docs.select("doc_id", sanitize_text("text"))
    return texts.mapInArrow(
        encode_batches, build_output_schema(docs, ["doc_id"], extra_ddl)
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, *, readable: bool = False
) -> DataFrame:
    """Decode each row to ``text``, joining tokens with spaces as the tokenizers library does.

    With ``readable``, reassemble whole words instead, each followed by a space.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = make_decoder(vocabulary, readable)
        for batch in batches:
            for row_slice in slice_by_budget(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), IDS_PER_BATCH
            ):
                chunk = batch[row_slice]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": decode_ids(chunk["ids"])}
                )

    schema = build_output_schema(encoded, ["doc_id"], "text binary")
    decoded = encoded.select("doc_id", "ids").mapInArrow(decode_batches, schema)
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def load_default_vocabulary() -> Vocabulary:
    """Load the 49,408-token end-of-word BPE vocabulary from TOKENIZER_DIR."""
    return Vocabulary(get_tokenizer_path(TOKENIZER_FILE))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its ids and decoded text."""
    docs = read_table(spark, source_dir, "documents")
    return encode(docs, load_default_vocabulary(), digests=True).drop("ids")

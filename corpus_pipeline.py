"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT

Each stage reads the full output of the previous stage and is materialized before the next starts.
The quality filter drops null and empty texts; if a later stage receives one, it handles it as
documented by its operator. Extra columns pass through until encoding. Empty input gives no rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from topcut.llm import bpe, mixing, quality, simhash
from topcut.llm.corpus import read_table
from topcut.llm.secret_ledger import SecretLedger
from topcut.session import build_session
from topcut.sources.scratch import materialize, make_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_rejected(docs, quality.evaluate_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, simhash.find_near_duplicates(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No document is dropped."""
    return SecretLedger(spark, make_scratch_path(spark, "secret-ledger")).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and the decoded text."""
    return bpe.encode(docs, bpe.load_default_vocabulary(), digests=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the encoded training mix from the ``documents`` table in a source directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a free path for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)

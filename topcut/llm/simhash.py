"""Near-duplicate text detection with SimHash, joining on the anchor points of a covering code.

Each distinct fingerprint is indexed at its nearest anchor and probes the anchors within the
covering radius plus the distance threshold. By the triangle inequality, this co-locates every
matching pair (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce", 2014). A pair would be compared at both of its nearest anchors, so the probe to the
lower one is skipped. The join is exact and shuffles about 170 small rows per distinct fingerprint.
Within an anchor, candidate pairs are pruned using the pigeonhole principle.

Documents require ``doc_id`` and ``text``. Null and blank texts have fingerprint zero and are
matched normally. Long texts are not truncated. Each input row produces one output row, including
duplicates. Rows with a null id are also matched, but represent a group only if no member has an
id. Empty input produces empty output, and other columns are never read.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions.hashing import splitmix64
from topcut.llm.arrays import rebatch_by_bytes, slice_by_budget, ranges
from topcut.llm.corpus import (
    join_annotations,
    null_to_empty,
    read_table,
    row_key,
    unique_column_name,
    build_output_schema,
)
from topcut.llm.covering import AnchorIndex
from topcut.llm.tiles import find_skewed_cells, assign_tiles
from topcut.operators.components import UnionFind, find_connected_components
from topcut.operators.joins import match
from topcut.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

INDEXED_PER_TILE = 4_096
PROBES_PER_INDEXED = 64

# Sample one in N fingerprints to detect skewed anchors. This affects tiling, not results.
CENSUS_STEP = 64

TEXT_BYTES_PER_BATCH = 4 << 20
HASHES_PER_BATCH = 65_535
FINGERPRINTS_PER_BATCH = 1_000
ROWS_AT_ONCE = 200_000
PAIRS_PER_BATCH = 1_000_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of a UTF-8 text's shingle hashes as a signed integer."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``key`` and ``fingerprint`` of each document."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            hashes = [
                simhash(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(hashes, pa.int64())}
            )

    texts = docs.select(
        row_key("text").alias("key"), null_to_empty("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        hash_texts, build_output_schema(texts, ["key"], "fingerprint long")
    )


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit an indexed row at each fingerprint's nearest anchor, plus one row per probed anchor."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_index = None
        for batch in batches:
            anchor_index = anchor_index or AnchorIndex(max_distance)
            for start in range(0, len(batch), FINGERPRINTS_PER_BATCH):
                values = (
                    batch["fingerprint"].slice(start, FINGERPRINTS_PER_BATCH).to_numpy()
                )
                nearest_anchors = anchor_index.nearest(values)
                row_idx, probe_anchors = anchor_index.within_reach(values)
                probe_mask = probe_anchors >= nearest_anchors[row_idx]
                anchors = np.concatenate(
                    [nearest_anchors, probe_anchors[probe_mask]]
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "anchor": anchors,
                        "resident": np.arange(len(anchors)) < len(nearest_anchors),
                        "fingerprint": np.concatenate(
                            [values, values[row_idx[probe_mask]]]
                        ),
                    }
                )

    return fingerprints.mapInArrow(
        replicate, "anchor int, resident boolean, fingerprint long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (sort key, fingerprint) rows so that no tile is split across batches."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        row_count += len(batch)
        if row_count >= ROWS_AT_ONCE:
            rows = np.concatenate(buffer, axis=1)
            last_tile_start = np.searchsorted(rows[0], rows[0, -1] & ~1)
            yield rows[:, :last_tile_start]
            buffer, row_count = [rows[:, last_tile_start:]], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def generate_candidate_pairs(
    sort_keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of probe and indexed rows that share a tile and match on a band of bits.

    The bits are split into ``max_distance + 1`` bands, so every near-duplicate pair matches on at
    least one. Fewer than 1% of the unrelated pairs at an anchor do.
    """
    indexed = np.flatnonzero(sort_keys & 1)
    probes = np.flatnonzero(~sort_keys & 1)
    tile_hashes = splitmix64((sort_keys >> 1).astype(np.uint64))
    num_bands = max_distance + 1
    for band in range(num_bands):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, num_bands)))
        join_keys = tile_hashes ^ (fingerprints.astype(np.uint64) & mask)
        sorted_indexed = indexed[np.argsort(join_keys[indexed])]
        starts = np.searchsorted(join_keys[sorted_indexed], join_keys[probes])
        counts = (
            np.searchsorted(join_keys[sorted_indexed], join_keys[probes], "right")
            - starts
        )
        for chunk in slice_by_budget(counts, PAIRS_PER_BATCH):
            matches = sorted_indexed[ranges(starts[chunk], counts[chunk])]
            yield np.repeat(probes[chunk], counts[chunk]), matches


def _link_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sort_keys, values in _rebatch_by_tile(batches):
        tile_last_idx = np.searchsorted(sort_keys, sort_keys | 1, "right") - 1
        has_indexed_rows = (sort_keys[tile_last_idx] & 1).astype(bool)
        sort_keys = sort_keys[has_indexed_rows]
        values = values[has_indexed_rows]
        nodes, node_idx = np.unique(values, return_inverse=True)
        forest = UnionFind(len(nodes))
        for left, right in generate_candidate_pairs(sort_keys, values, max_distance):
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            forest.unite(node_idx[left[is_match]], node_idx[right[is_match]])
        non_root = nodes != nodes[forest.root]
        yield pa.record_batch(
            {"left": nodes[non_root], "right": nodes[forest.root][non_root]}
        )


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = INDEXED_PER_TILE,
) -> DataFrame:
    """Return edges that span each near-duplicate component of the distinct ``fingerprints``."""
    sampled = fingerprints.filter(
        F.pmod(F.hash("fingerprint"), F.lit(CENSUS_STEP)) == 0
    )
    samples_per_tile = tile_size / CENSUS_STEP
    skewed_anchors = find_skewed_cells(
        _replicate_to_anchors(sampled, max_distance),
        ["anchor"],
        samples_per_tile,
        samples_per_tile * PROBES_PER_INDEXED,
    )
    # Repartition first: a few megabytes of fingerprints expand into gigabytes of replicas.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    replicas = _replicate_to_anchors(
        fingerprints.repartition(num_partitions, "fingerprint"), max_distance
    )
    # Pack anchor, tile and join side into one key that sorts a tile's probe rows first.
    sort_key = F.expr(
        "shiftleft(bigint(anchor), 38) + shiftleft(tile, 1) + int(resident)"
    )
    return (
        assign_tiles(replicas, skewed_anchors, ["anchor"], "fingerprint")
        .select(sort_key.alias("seat"), "fingerprint")
        .repartition(F.shiftright("seat", 1))
        .sortWithinPartitions("seat")
        .mapInArrow(partial(_link_in_tiles, max_distance), "left long, right long")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and its group's minimum key as ``first``."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("least"))
    )
    roots = find_connected_components(
        find_spanning_links(distinct.select("fingerprint"), max_distance)
    )
    components = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    min_keys = components.groupBy("root").agg(F.min("least")["key"].alias("first"))
    labels = match(components, min_keys, ["root"]).select("fingerprint", "first")
    return match(fingerprints, labels, ["fingerprint"])


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for each of the ``groups`` from ``find_near_duplicates``."""
    duplicate_keys = materialize(
        groups.groupBy("key")
        .agg(F.count_if(F.col("key") == F.col("first")).alias("first_rows"))
        .filter("first_rows != 1")
    )
    temp_col = unique_column_name(docs, "first_rows")
    annotated = join_annotations(docs, row_key("text"), duplicate_keys, temp_col)
    unique_docs = annotated.filter(F.isnull(temp_col)).drop(temp_col)
    if duplicate_keys.filter("first_rows > 1").isEmpty():
        return unique_docs
    exact_duplicates = annotated.filter(F.col(temp_col) > 1).withColumn(
        temp_col, row_key("text")
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([temp_col]).drop(temp_col))


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, source_dir, "documents")).select(
        "key.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )

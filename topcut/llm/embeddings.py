"""Near-duplicate detection for embeddings using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is then indexed in one cell and
probes its nearest cells, where candidates are verified by exact cosine similarity. The probe count
is chosen so that even pairs at the threshold reach the target recall. Recall is then measured
against brute force, and the probe count grows until the target is met. Only the vector in the
lower-numbered cell probes the other's cell, so no pair is counted twice, and pairs are never
shuffled. Dense clusters skip comparison where the triangle inequality already proves their links.

Input requires ``vec_id`` and ``embedding``. Null, empty and zero vectors, and vectors with a null
or non-finite element, have no links. Vectors of different dimensions never link. The threshold is
inclusive. Each input row produces one output row, and duplicate rows link to each other. Links
depend only on the vectors: a row with a null id can link but never supplies the component id, and
sharing an id does not link rows. Empty input produces empty output. Other columns are never read.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topcut.functions import sum_if
from topcut.llm.corpus import read_table, build_output_schema
from topcut.llm.multi_index import MultiIndex, generate_neighbours
from topcut.llm.tiles import find_skewed_cells, assign_tiles
from topcut.operators.components import UnionFind, find_connected_components
from topcut.operators.joins import match
from topcut.sources.scratch import materialize

log = logging.getLogger(__name__)

THRESHOLD = 0.9
TARGET_RECALL = 0.97
SEED = 7

# Upper bound on the rounding error of a double-precision cosine.
ROUNDING_TOLERANCE = 1e-9

CELL_KEYS = ("width", "cell")
VECTORS_PER_CELL = 512
MAX_CODES = 2_048
INDEXED_PER_TILE = 1_024
PROBES_PER_INDEXED = 8
ROWS_AT_ONCE = 512

# Limits on the codebook training sample: number of vectors and total number of elements.
SAMPLE_VECTORS = 32_768
MAX_SAMPLE_ELEMENTS = 1 << 23

# Initial number of sampled vectors searched by brute force to measure recall. It doubles until the
# total weight (1 / n per vector with n > 0 neighbours) reaches the minimum or the sample runs out.
AUDITED_VECTORS = 1_024
MIN_AUDIT_WEIGHT = 128
TRIAL_PAIRS = 4_096


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a float64 matrix, scaling rows by exact powers of two to avoid overflow."""
    rows = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, dim)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pairwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosines. Dividing last keeps cases such as (3,1,0), (3,0,1) exact."""
    norms = np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
    return np.divide(left @ right.T, np.sqrt(norms, out=norms), out=norms)


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of same-dimension vectors, each with its scaled matrix."""
    for batch in batches:
        dims = batch["vector"].value_lengths()
        for dim in dims.unique():
            same_dim = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim), ROWS_AT_ONCE):
                chunk = same_dim.slice(start, ROWS_AT_ONCE)
                yield chunk, _to_scaled_matrix(chunk["vector"], dim.as_py())


def _sample_vectors(
    distinct: DataFrame, count: int, longest: int
) -> tuple[list[bytes], np.ndarray]:
    """Return hashes and scaled rows for a deterministic sample of the most common dimension."""
    sample_size = max(1, min(SAMPLE_VECTORS, MAX_SAMPLE_ELEMENTS // longest))
    candidates = distinct.filter(
        F.pmod(F.xxhash64("content"), F.lit(count)) < 2 * sample_size + 64
    )
    sampled = (
        candidates.orderBy("content")
        .limit(sample_size)
        .select("content", "vector")
        .toArrow()
    )
    dims = pc.list_value_length(sampled["vector"])
    [(dim, _)] = Counter(dims.to_pylist()).most_common(1)
    sampled = sampled.filter(pc.equal(dims, dim))
    return sampled["content"].to_pylist(), _to_scaled_matrix(sampled["vector"], dim)


def _assign_to_cells(
    distinct: DataFrame, index: MultiIndex, n_probes: int
) -> DataFrame:
    """Explode each vector into one indexed (``resident``) row and one row per probed cell."""

    def add_probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _batch_by_dimension(batches):
            resized = np.pad(_normalize_rows(rows), [(0, 0), (0, index.width)])[
                :, : index.width
            ]
            cells = index.nearest_cells(resized, n_probes)
            probe_cells = [row[row >= row[0]] for row in cells]
            yield batch.append_column(
                "cells", pa.array(probe_cells, pa.list_(pa.int32()))
            )

    schema = build_output_schema(distinct, distinct.columns, "cells array<int>")
    exploded_cells = F.posexplode(F.array_prepend("cells", F.col("cells")[0])).alias(
        "stop", "cell"
    )
    return (
        materialize(distinct.mapInArrow(add_probe_cells, schema))
        .select(*distinct.columns, F.size("vector").alias("width"), exploded_cells)
        .withColumns({"resident": F.col("stop") == 0, "at_home": F.col("stop") <= 1})
        .drop("stop")
    )


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the neighbour count, linked row count and ``root`` of each linked tile member."""
    tile = tile.sort_by("content")
    rows = _to_scaled_matrix(tile["vector"], tile["width"][0].as_py())
    ids, copies, is_indexed, in_own_cell = (
        tile[name].to_numpy() for name in ("id", "copies", "resident", "at_home")
    )
    indexed = np.flatnonzero(is_indexed)
    probes = np.flatnonzero(~is_indexed)
    hash_rank = pc.rank(tile["content"], tiebreaker="dense").to_numpy()
    weights = np.stack([np.ones(len(tile)), copies], axis=1)
    counts = np.zeros_like(weights)
    union_find = UnionFind(len(tile))
    for start in range(0, len(probes), ROWS_AT_ONCE):
        queries = probes[start : start + ROWS_AT_ONCE]
        # Vectors in the same cell probe each other, so count each such pair only once.
        pair_mask = ~in_own_cell[queries, None] | (
            hash_rank[queries, None] < hash_rank[indexed]
        )
        is_match = pair_mask & (
            _pairwise_cosine(rows[queries], rows[indexed]) >= threshold
        )
        counts[queries] += is_match @ weights[indexed]
        counts[indexed] += is_match.T @ weights[queries]
        left, right = np.nonzero(is_match)
        union_find.unite(queries[left], indexed[right])
    neighbours, links = counts.astype(np.int64).T
    columns = [tile["content"], ids, ids[union_find.root], neighbours, links]
    return pa.table(columns, ["content", "id", "root", "neighbours", "links"]).filter(
        links > 0
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _mark_core_members(
    members: DataFrame, skewed_cells: DataFrame, threshold: float
) -> DataFrame:
    """Flag each skewed cell's ``core``: members within half the threshold angle of its pivot."""
    indexed = match(members.filter("resident"), skewed_cells, CELL_KEYS, "left_semi")
    pivots = materialize(
        indexed.groupBy(*CELL_KEYS).agg(F.min_by("vector", "content").alias("pivot"))
    )
    norms = F.sqrt(_dot("pivot", "pivot")) * F.sqrt(_dot("vector", "vector"))
    cosine = F.try_divide(_dot("pivot", "vector"), norms)
    is_core = cosine.between(
        math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE, 1 + ROUNDING_TOLERANCE
    )
    flags = {"has_core": F.isnotnull("pivot"), "core": is_core.eqNullSafe(True)}
    return match(members, pivots, CELL_KEYS, "left").withColumns(flags).drop("pivot")


def _count_core_links(members: DataFrame) -> DataFrame:
    """Derive the ``_verify_tile`` output from counts for core members, which are known to link."""
    members = materialize(
        members.filter("core AND (resident OR NOT at_home)").drop("vector")
    )
    totals = members.groupBy(*CELL_KEYS).agg(
        F.min("id").alias("root"),
        F.array(F.count("*"), F.sum("copies")).alias("everyone"),
        F.array(F.count_if("resident"), sum_if(F.col("resident"), "copies")).alias(
            "residents"
        ),
    )
    return match(members, totals, CELL_KEYS).selectExpr(
        "content",
        "id",
        "root",
        "if(resident, everyone[0] - 1, residents[0]) AS neighbours",
        "if(resident, everyone[1] - copies, residents[1]) AS links",
    )


def _search_tiles(members: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return each member's link counts, with one row per tile or core in which it has links."""

    def find_skewed(rows: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
        return find_skewed_cells(
            rows, cell_keys, tile_size, tile_size * PROBES_PER_INDEXED
        )

    def verify_tiles(
        rows: DataFrame, grids: DataFrame, cell_keys: Sequence[str]
    ) -> DataFrame:
        tiles = assign_tiles(rows, grids, cell_keys, "content").groupBy(
            *cell_keys, "tile"
        )
        schema = "content binary, id long, root long, neighbours long, links long"
        return tiles.applyInArrow(lambda tile: _verify_tile(threshold, tile), schema)

    grids = find_skewed(members, CELL_KEYS)
    if grids.filter("rows > 1").isEmpty():
        return materialize(verify_tiles(members, grids, CELL_KEYS))

    # Compare core probes with non-core indexed vectors, and other probes with all indexed vectors.
    members = _mark_core_members(members, grids.filter("rows > 1"), threshold)
    sides = """CASE WHEN NOT resident THEN array(core)
                    WHEN has_core AND NOT core THEN array(true, false) ELSE array(false) END"""
    candidates = members.withColumn("side", F.explode(F.expr(sides)))
    side_keys = [*CELL_KEYS, "side"]
    verified = verify_tiles(candidates, find_skewed(candidates, side_keys), side_keys)
    return materialize(verified.unionByName(_count_core_links(members)))


def _count_exact_neighbours(
    distinct: DataFrame, queries: np.ndarray, threshold: float
) -> np.ndarray:
    """Count the neighbours of each query by brute force, excluding the query itself."""

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(queries), np.int64)
        for rows in (
            rows
            for _, rows in _batch_by_dimension(batches)
            if rows.shape[1] == queries.shape[1]
        ):
            for start in range(0, len(queries), ROWS_AT_ONCE):
                chunk = slice(start, start + ROWS_AT_ONCE)
                totals[chunk] += (
                    _pairwise_cosine(rows, queries[chunk]) >= threshold
                ).sum(axis=0)
        yield pa.record_batch(
            {"query": np.flatnonzero(totals), "near": totals[totals > 0]}
        )

    counts = distinct.select("vector").mapInArrow(
        count_matches, "query long, near long"
    )
    neighbours = np.zeros(len(queries), np.int64)
    for query, n_matches in counts.groupBy("query").sum("near").collect():
        neighbours[query] = n_matches - 1
    return neighbours


def _is_audit_sufficient(ground_truth: dict[bytes, int]) -> bool:
    return sum(1 / count for count in ground_truth.values()) >= MIN_AUDIT_WEIGHT


def _sample_ground_truth(
    distinct: DataFrame, hashes: list[bytes], sample: np.ndarray, threshold: float
) -> dict[bytes, int]:
    """Collect exact non-zero neighbour counts from the sample until recall can be estimated."""
    ground_truth, start = {}, 0
    while start < len(sample) and not _is_audit_sufficient(ground_truth):
        chunk = slice(start, max(2 * start, AUDITED_VECTORS))
        counts = _count_exact_neighbours(distinct, sample[chunk], threshold).tolist()
        ground_truth |= {
            key: count
            for key, count in zip(hashes[chunk], counts, strict=True)
            if count
        }
        start = chunk.stop
    return ground_truth


def _measure_recall(links: DataFrame, ground_truth: dict[bytes, int]) -> float:
    """Return the minimum of the per-link, per-vector and per-cluster recall.

    The minimum stops large clusters from masking misses. For per-cluster recall, a vector with n
    neighbours has weight 1 / n, so an entire large cluster weighs less than a single pair.
    """
    audited = links.sparkSession.createDataFrame(
        pa.table({"content": list(ground_truth)})
    )
    found = dict(
        links.join(audited, "content").groupBy("content").sum("neighbours").collect()
    )
    expected = np.array(list(ground_truth.values()))
    recalls = (
        np.array([found.get(content_hash, 0) for content_hash in ground_truth])
        / expected
    )
    return min(
        np.average(recalls, weights=weights)
        for weights in (expected, None, 1 / expected)
    )


def _find_links(
    distinct: DataFrame, threshold: float, recall: float, cell_size: int, tile_size: int
) -> DataFrame:
    """Search for links, doubling the probe count until the measured recall meets the target."""
    count, max_dim = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return distinct.withColumns(
            dict.fromkeys(("root", "neighbours", "links"), F.col("id"))
        )
    rng = np.random.default_rng(SEED)
    hashes, sample = _sample_vectors(distinct, count, max_dim)
    n_codes = min(
        max(math.ceil(math.sqrt(count / cell_size)), 2), MAX_CODES, len(sample)
    )
    index = MultiIndex.fit(_normalize_rows(sample), n_codes, rng)
    queries = _normalize_rows(rng.choice(sample, TRIAL_PAIRS))
    n_probes = index.probes_needed(
        queries, generate_neighbours(queries, threshold, rng), recall
    )

    ground_truth = _sample_ground_truth(distinct, hashes, sample, threshold)
    if len(sample) < count and not _is_audit_sufficient(ground_truth):
        message = "Recall is uncertain: of %d audited vectors, %d have neighbours, in few groups"
        log.warning(message, len(sample), len(ground_truth))
    while True:
        links = _search_tiles(
            _assign_to_cells(distinct, index, n_probes), threshold, tile_size
        )
        if not ground_truth:
            return links
        measured = _measure_recall(links, ground_truth)
        log.info(
            "%d of %d cells give an audited recall of %.4f",
            n_probes,
            index.cells,
            measured,
        )
        if measured >= recall or n_probes == index.cells:
            return links
        n_probes = min(2 * n_probes, index.cells)


def _assign_components(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Return the per-row ``n_links`` and the ``component_id`` of each distinct vector."""
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = find_connected_components(links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    with_roots = materialize(
        distinct.join(totals, "id", "left")
        .join(roots, "id", "left")
        .select("content", "least", n_links, F.coalesce("root", "id").alias("root"))
    )
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    return match(with_roots, component_ids, ["root"]).select(
        "content", "n_links", "component_id"
    )


def link_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
    *,
    cell_size: int = VECTORS_PER_CELL,
    tile_size: int = INDEXED_PER_TILE,
) -> DataFrame:
    """Return each row's ``n_links``, its component's minimum id, and ``kept`` if it has that id."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    content_hash = F.when(is_valid, F.unhex(F.md5(F.to_json(vector)))).alias("content")
    rows = vectors.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), content_hash
    )
    distinct = materialize(
        rows.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("vec_id"), F.count("*"), F.first("vector"))
        .toDF("content", "least", "copies", "vector")
        .withColumn("id", F.monotonically_increasing_id())
    )
    links = _find_links(distinct.drop("least"), threshold, recall, cell_size, tile_size)
    component = F.coalesce("component_id", "vec_id")
    return match(
        rows.drop("vector"), _assign_components(distinct, links), ["content"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, component, and whether it is the representative."""
    return link_vectors(read_table(spark, source_dir, "embeddings"))

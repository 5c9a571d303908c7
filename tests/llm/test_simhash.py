"""Test SimHash fingerprints and clusters against brute force, and covering code properties."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    write_source,
    prose,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from topcut.llm import simhash
from topcut.llm.covering import COVERING_RADIUS, AnchorIndex, golay_codewords


def _reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _reference_components(nodes, links):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in links:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def _find_near_pairs(values, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_clusters_match_brute_force_on_edge_cases(spark, tmp_path):
    edited = [(n, f"{prose(n % 3, 400)} {prose(n, n // 3)}") for n in range(60)]
    rows = [*EDGE_CASE_DOCUMENTS, *edited, (70, "TWO\nwords"), (71, "ÜNÏ")]
    fingerprints = [(row[0], _reference_simhash(row[1])) for row in rows]
    values = {value for _, value in fingerprints}
    components = _reference_components(values, _find_near_pairs(values))

    def get_min_doc_id(value):
        return min(
            {n for n, other in fingerprints if other in components[value]} - {None},
            default=None,
        )

    assert any(len(members) > 2 for members in components.values())
    assert_same_rows(
        simhash.simhash_dedup(spark, write_source(tmp_path, "documents", rows)),
        [
            (doc_id, f"{value:016x}", get_min_doc_id(value))
            for doc_id, value in fingerprints
        ],
    )


def test_tiling_skewed_anchors_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CENSUS_STEP", 2)
    monkeypatch.setattr(simhash, "ROWS_AT_ONCE", 1_000)
    rng = random.Random(0)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    values = {
        *centres,
        *(flip_bits(centre, 3 + n % 2) for n, centre in enumerate(centres)),
    }
    values |= {flip_bits(centres[0], rng.randint(1, 5)) for _ in range(300)}
    values = np.array(list(values), np.uint64).view(np.int64).tolist()
    links = simhash.find_spanning_links(
        spark.createDataFrame(pa.table({"fingerprint": values})), 3, 2
    )
    assert _reference_components(values, collect_rows(links)) == _reference_components(
        values, _find_near_pairs(values)
    )


def test_dense_anchor_prunes_candidates_without_missing_near_pairs():
    rng = random.Random(0)

    def sample_near_anchor(distance):
        covered_bits = sum(1 << bit for bit in rng.sample(range(46), distance))
        return rng.getrandbits(18) << 46 | covered_bits

    members = [sample_near_anchor(6) for _ in range(1_000)]
    probes = [sample_near_anchor(9) for _ in range(4_000)]
    probes += [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for value in members
    ]
    values = np.array([*probes, *members], np.uint64)
    roles = np.repeat([0, 1], [len(probes), len(members)])
    candidate_pairs = [
        pair
        for left, right in simhash.generate_candidate_pairs(
            roles, values.view(np.int64), 3
        )
        for pair in zip(left, right - len(probes), strict=True)
    ]
    distances = np.bitwise_count(values[roles == 0, None] ^ values[roles == 1])
    assert set(candidate_pairs) >= set(map(tuple, np.argwhere(distances <= 3)))
    assert len(candidate_pairs) < distances.size / 100


def test_anchor_lookup_matches_brute_force():
    codewords = golay_codewords()
    anchors = AnchorIndex(3)
    assert np.bitwise_count(codewords[1:]).min() == 7
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 4)
    value_indices, anchor_ids = anchors.within_reach(values)
    for i, value in enumerate(values):
        low, high = (
            np.bitwise_count(codewords ^ (value >> shift) % 2**23) for shift in (0, 23)
        )
        distances = np.add.outer(low, high).ravel()
        assert (
            distances[anchors.nearest(values)[i]] == distances.min() <= COVERING_RADIUS
        )
        assert (
            sorted(anchor_ids[value_indices == i])
            == np.flatnonzero(distances <= 9).tolist()
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_a),
    ]
    rows += [(9, None), (8, "")]
    docs = table(spark, "documents", rows)
    deduplicated = simhash.drop_near_duplicates(
        docs, simhash.find_near_duplicates(docs)
    )
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(3, text_a.upper()), (7, text_b), (8, "")],
    )


def test_empty_input_returns_no_clusters(spark, tmp_path):
    assert (
        simhash.simhash_dedup(spark, write_source(tmp_path, "documents", [])).collect()
        == []
    )

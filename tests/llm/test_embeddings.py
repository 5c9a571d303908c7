"""Test embedding links against brute-force search, and index traversal against a full sort."""

import math

import numpy as np

from tests.llm.samples import write_source, table
from tests.support import assert_same_rows, collect_rows
from topcut.llm import embeddings
from topcut.llm.embeddings import embedding_dedup, link_vectors
from topcut.llm.multi_index import MultiIndex, generate_neighbours


def _normalize_rows(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _get_expected_and_actual_links(spark, points, **options):
    """Return the brute-force adjacency matrix and the actual link counts and component ids."""
    points = points.astype(np.float32)
    linked = link_vectors(
        table(spark, "embeddings", enumerate(points.tolist())), **options
    )
    _, link_counts, component_ids, _ = np.array(sorted(collect_rows(linked))).T
    normalized = _normalize_rows(points.astype(float))
    return (
        (normalized @ normalized.T >= 0.9) & ~np.eye(len(points), dtype=bool),
        link_counts,
        component_ids,
    )


def test_invalid_vectors_have_no_links_and_chains_form_one_component(spark, tmp_path):
    def make_vector(degrees, norm=1.0):
        angle = math.radians(degrees)
        return [norm * math.cos(angle), norm * math.sin(angle), 0]

    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    rows = [
        (1, make_vector(40)),
        (2, make_vector(20, 1e30)),
        (3, make_vector(0, 1e-30)),
        (4, make_vector(40)),
        (None, make_vector(0)),
    ]
    rows += [
        (5, make_vector(180)),
        (5, make_vector(180)),
        (6, [1, 0]),
        (7, [2, 0.1]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [(1, 2, 1, True), (2, 4, 1, False), (3, 2, 1, False), (4, 2, 1, False)]
    expected += [(None, 2, 1, False), (5, 1, 5, True), (5, 1, 5, True), (6, 1, 6, True)]
    expected += [(7, 1, 6, False), *((n, 0, n, True) for n in range(10, 17))]
    assert_same_rows(
        embedding_dedup(spark, write_source(tmp_path, "embeddings", rows)), expected
    )


def test_links_are_unaffected_by_null_or_duplicate_ids(spark):
    connected = [(1, [10, 4, 0]), (None, [10, 0, 0]), (2, [10, -4, 0])]
    isolated = [(2, [0, 0, 1]), (None, [-1, 0, 0])]
    expected = [(1, 1, 1, True), (None, 2, 1, False), (2, 1, 1, False)]
    expected += [(2, 0, 2, True), (None, 0, None, True)]
    assert_same_rows(
        link_vectors(table(spark, "embeddings", connected + isolated)), expected
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [3, 1, 0]), (2, [3, 0, 1]), (3, [-15, -5, 0]), (4, [-21, 0, -7])]
    rows += [(5, [1] * 10 + [0]), (6, [0] + [1] * 10)]
    linked = link_vectors(table(spark, "embeddings", rows), recall=1.0)
    assert_same_rows(linked.select("vec_id", "n_links"), [(n, 1) for n in range(1, 7)])


def test_meets_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    points = _normalize_rows(rng.normal(size=(1_000, 64)))
    above = generate_neighbours(points[:800], 0.9001, rng)
    below = generate_neighbours(points[800:], 0.8999, rng)
    adjacency, link_counts, _ = _get_expected_and_actual_links(
        spark, np.concatenate([points, above, below]), cell_size=16
    )
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.95 * adjacency.sum()


def test_dense_cluster_does_not_mask_low_recall_on_isolated_pairs(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "probes_needed", lambda *_: 4)
    rng = np.random.default_rng(3)
    points = _normalize_rows(rng.normal(size=(500, 64)))
    cluster = rng.normal(size=64) + 1e-4 * rng.normal(size=(500, 64))
    points = np.concatenate([points, generate_neighbours(points, 0.9001, rng), cluster])
    adjacency, link_counts, _ = _get_expected_and_actual_links(
        spark, points, cell_size=16
    )
    assert link_counts[:1_000].sum() >= 0.95 * adjacency[:1_000].sum()


def test_recall_audit_expands_sample_to_find_rare_pairs(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "probes_needed", lambda *_: 1)
    monkeypatch.setattr(embeddings, "AUDITED_VECTORS", 16)
    rng = np.random.default_rng(4)
    points = _normalize_rows(rng.normal(size=(2_000, 64)))
    adjacency, link_counts, _ = _get_expected_and_actual_links(
        spark, np.vstack([points, generate_neighbours(points[:10], 0.9001, rng)])
    )
    assert link_counts.sum() == adjacency.sum() == 20


def test_warns_when_recall_cannot_be_measured(spark, monkeypatch, caplog):
    monkeypatch.setattr(embeddings, "SAMPLE_VECTORS", 8)
    _get_expected_and_actual_links(spark, np.eye(16))
    assert "Recall is uncertain" in caplog.text


def test_tiled_link_counts_are_exact_for_dense_cluster(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.01 * rng.normal(size=(300, 16))
    points = np.concatenate([cluster, cluster[:50], 10 * np.eye(16)])
    adjacency, link_counts, component_ids = _get_expected_and_actual_links(
        spark, points, recall=1.0, tile_size=8
    )
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()
    assert component_ids.tolist() == [0] * 350 + list(range(350, 366))


def test_compares_vectors_at_cluster_boundary(spark):
    rng = np.random.default_rng(2)
    noise_scale = rng.choice([0.02, 0.2, 0.4], (400, 1))
    points = rng.normal(size=16) + noise_scale * rng.normal(size=(400, 16))
    adjacency, link_counts, _ = _get_expected_and_actual_links(
        spark, points, recall=1.0, tile_size=16
    )
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()


def test_links_large_dense_cluster_without_pairwise_comparisons(spark):
    size = 60_000
    cluster = spark.range(size).selectExpr(
        "id vec_id", "array(900e0, sin(id), cos(id)) embedding"
    )
    groups = link_vectors(cluster, cell_size=size, tile_size=64).groupBy(
        "n_links", "component_id"
    )
    assert collect_rows(groups.count()) == [(size - 1, 0, size)]


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(200, 7))
    index = MultiIndex.fit(points, 6, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected_order = np.square(points[:, None] - centroids).sum(axis=2).argsort(axis=1)
    for num_cells in (1, 4, 36):
        assert (
            index.nearest_cells(points, num_cells) == expected_order[:, :num_cells]
        ).all()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        embedding_dedup(spark, write_source(tmp_path, "embeddings", [])).collect() == []
    )

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riverloom.llm import jobs, nearest_neighbours
from riverloom.llm.nearest_neighbours import KdTree, KdPartitioner, chi_square_quantile
from tests.llm.support import read_sample_rows, with_clashing_columns


def search(spark, queries, candidates, **options):
    dfs = (
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        for rows in (queries, candidates)
    )
    return sorted(
        nearest_neighbours.nearest_neighbours(
            *map(with_clashing_columns, dfs), **options
        ).collect()
    )


def get_candidate_pairs(query_indices, point_indices, in_ring):
    return [(query_indices[i], point_indices[j]) for i, j in np.argwhere(in_ring)]


def test_chi_square_quantile_matches_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.000, abs=1e-3)


def test_ring_query_returns_exactly_the_points_between_radii():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 4))
    queries = rng.normal(size=(20, 4))
    inner = np.full(20, 0.5)
    outer = rng.uniform(0.6, 3, 20)
    actual = [
        pair
        for leaf in KdTree(points).ring(queries, inner, outer, np.arange(20))
        for pair in get_candidate_pairs(*leaf)
    ]
    distances = np.square(queries[:, None] - points).sum(axis=2)
    assert sorted(actual) == sorted(
        zip(*np.nonzero((distances > 0.5) & (distances <= outer[:, None])))
    )


def test_early_termination_prunes_most_candidates_in_clustered_data(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 64)), 25, axis=0) + 0.2 * rng.normal(
        size=(5000, 64)
    )
    table = pa.table({"vec_id": range(5000), "vector": list(vectors)})
    original_ring = KdTree.ring
    verified_pairs = set()

    def ring_spy(*args):
        for leaf in original_ring(*args):
            verified_pairs.update(get_candidate_pairs(*leaf))
            yield leaf

    monkeypatch.setattr(KdTree, "ring", ring_spy)
    actual = nearest_neighbours.search_shard(
        table[:100], table, 5, 16, chi_square_quantile(0.95, 16), 0
    ).to_pylist()
    assert len(actual) == 500 and all(
        row["query_id"] // 25 == row["vec_id"] // 25 for row in actual
    )
    assert len(verified_pairs) < 0.02 * 100 * 5000


def test_no_pair_is_verified_twice_even_without_clusters(monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(3000, 32))
    verification_counts = np.zeros((1500, 3000), int)
    table = pa.table({"vec_id": range(3000), "vector": list(vectors)})
    original_contenders = nearest_neighbours._contenders

    def count_verifications(
        queries, query_indices, points, point_indices, score_thresholds
    ):
        verification_counts[np.ix_(query_indices, point_indices)] += 1
        return original_contenders(
            queries, query_indices, points, point_indices, score_thresholds
        )

    monkeypatch.setattr(nearest_neighbours, "_contenders", count_verifications)
    actual = nearest_neighbours.search_shard(
        table[:1500], table, 5, 16, chi_square_quantile(0.95, 16), 0
    ).to_pylist()
    exact_neighbours = np.argsort(
        -vectors[:1500] @ (vectors.T / np.linalg.norm(vectors, axis=1))
    )[:, 1:6]
    assert (
        verification_counts.max() == 1
        and np.mean(
            [row["vec_id"] in exact_neighbours[row["query_id"]] for row in actual]
        )
        >= 0.95
    )


def test_peak_memory_is_bounded_for_high_dimensional_vectors():
    vectors = np.random.default_rng(3).normal(size=(1500, 768))
    table = pa.table({"vec_id": range(1500), "vector": list(vectors)})
    tracemalloc.start()
    actual = nearest_neighbours.search_shard(
        table, table[:500], 5, 16, chi_square_quantile(0.95, 16), 0
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(actual) == 5 * 1500 and peak_bytes < 8 * vectors.nbytes


def test_cells_within_covers_every_point_in_search_radius():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 4))
    queries = rng.normal(size=(50, 4))
    squared_radii = np.linspace(0, 1, 50)
    partitioner = KdPartitioner(points[:1024], 6)
    visited = {
        (query_idx, cell)
        for cell, query_indices in partitioner.cells_within(queries, squared_radii)
        for query_idx in query_indices
    }
    query_idx, point_idx = np.nonzero(
        np.square(queries[:, None] - points).sum(axis=2) <= squared_radii[:, None]
    )
    assert (
        set(zip(query_idx, partitioner.cells(points)[point_idx]))
        | set(enumerate(partitioner.cells(queries)))
        <= visited
    )
    assert (
        len(visited) < 50 * 64 / 3
        and np.bincount(partitioner.cells(points)).max() < 2 * 4000 / 64
    )


@pytest.fixture
def visited(monkeypatch):
    """Record the visit count and the largest shard's row count for each search pass."""
    original_visit = nearest_neighbours._visit
    pass_stats = []

    def visit_spy(visits_df, shards_df, *args):
        pass_stats.append(
            (
                visits_df.count(),
                shards_df.groupBy("cell", "salt")
                .count()
                .agg({"count": "max"})
                .first()[0],
            )
        )
        return original_visit(visits_df, shards_df, *args)

    monkeypatch.setattr(nearest_neighbours, "_visit", visit_spy)
    return pass_stats


def test_queries_in_tight_clusters_visit_few_shards(spark, visited):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(160, 32)), 25, axis=0) + 0.02 * rng.normal(
        size=(4000, 32)
    )
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows[::20], rows, shard_rows=200)
    exact_neighbours = np.argsort(
        -vectors[::20] @ (vectors.T / np.linalg.norm(vectors, axis=1))
    )[:, 1:6]
    assert (
        len(actual) == 5 * 200
        and np.mean(
            [row.vec_id in exact_neighbours[row.query_id // 20] for row in actual]
        )
        >= 0.95
    )
    assert sum(visit_count for visit_count, _ in visited) < 0.2 * 200 * 32


def test_skewed_cell_is_split_and_ties_break_by_smallest_id(spark, visited):
    vectors = np.random.default_rng(7).normal(size=(1500, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    actual = search(
        spark, rows[300::30], rows, k=2, shard_rows=100, block_rows=16, sample_rows=500
    )
    assert [row[:3] for row in actual] == [
        (query_id, rank, 3 * rank - 3)
        for query_id in range(300, 1500, 30)
        for rank in (1, 2)
    ]
    assert all(max_shard_rows < 150 for _, max_shard_rows in visited)


def test_handles_ties_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (20, None),
        (21, []),
        (22, [0.0, 0.0]),
        (23, [1.0, None]),
        (24, [np.nan, 1.0]),
        (25, [np.inf, 1.0]),
    ]
    duplicate_rows = [(vec_id, [3.0, 4.0]) for vec_id in range(100, 400)]
    edge_case_rows = [
        (None, [3.0, 4.0]),
        (101, [3.0, 4.0]),
        (1, [1e300, 0.0, 0.0]),
        (2, [-1e-300, 0.0, 0.0]),
    ]
    queries = [
        (100, [3.0, 4.0]),
        (100, [3.0, 4.0]),
        (7, [2.0, 0.0, 0.0]),
        (8, [1.0]),
        *invalid_rows,
    ]
    actual = search(
        spark,
        queries,
        invalid_rows + duplicate_rows + edge_case_rows,
        k=3,
        shard_rows=50,
        block_rows=2,
    )
    assert actual == [
        (7, 1, 1, 1),
        (7, 2, 2, -1),
        (100, 1, 101, 1),
        (100, 2, 102, 1),
        (100, 3, 103, 1),
    ]
    assert search(spark, queries, []) == search(spark, [], duplicate_rows) == []


def test_recall_against_brute_force(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    rows = read_sample_rows(data_dir, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    actual = sorted(jobs.neighbour_report(spark, data_dir).collect())
    hits = 0
    for query_idx in np.flatnonzero(ids % 50 == 0):
        similarities = dict(zip(ids, vectors @ vectors[query_idx])) | {
            ids[query_idx]: -2
        }
        neighbours = [row for row in actual if row.query_id == ids[query_idx]]
        assert [row.rank for row in sorted(neighbours, key=lambda row: -row.score)] == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(similarities, key=similarities.get)[-5:])
        )
    assert hits >= 0.95 * len(actual)

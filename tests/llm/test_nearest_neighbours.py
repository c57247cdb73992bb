"""Test nearest-neighbour search by measuring recall against brute-force search."""

import math
from itertools import islice

import numpy as np
import pytest

from reeltally.llm import nearest_neighbours, queries
from reeltally.llm.multiprobe import HashFamily, perturbations
from reeltally.llm.nearest_neighbours import VectorIndex, build_index, search
from tests.llm.corpus import read_sample_rows, table
from tests.support import collect_sorted_rows


def make_vectors_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def l2_normalise(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(results, matrix, query_ids):
    """Validate the results and return recall@5. Vector IDs are row indices into ``matrix``."""
    cosines = l2_normalise(matrix) @ l2_normalise(matrix).T
    np.fill_diagonal(cosines, -2)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [cosines[row[0], row[2]] for row in results]
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    return np.mean(
        [
            score > np.sort(cosines[query_id])[-5] - 1e-12
            for query_id, *_, score in results
        ]
    )


def test_probes_each_neighbouring_bucket_once_in_likelihood_order():
    assert len(set(perturbations(3))) == len(list(perturbations(3))) == 3**3
    assert list(islice(perturbations(8), 4)) == [(), (0,), (1,), (0, 1)]
    rng = np.random.default_rng(0)
    points = l2_normalise(rng.standard_normal((2000, 16)))
    neighbours = l2_normalise(points + 0.1 * rng.standard_normal(points.shape))
    family = HashFamily.draw(16, tables=4, projections=8, width=1.2, probes=60, seed=1)
    hits = (family.probed_keys(points) == family.keys(neighbours)[..., None]).sum(
        axis=(0, 1)
    )
    assert hits[:20].sum() > hits[20:40].sum() > hits[40:].sum() > 0


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "SEGMENT_NUMBERS", 15_000)
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((100, 32))
    matrix = centroids.repeat(30, axis=0) + 0.2 * rng.standard_normal((3000, 32))
    matrix[2000:] = matrix[2000]
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors)
    results = collect_sorted_rows(search(index, vectors.filter("vec_id % 10 = 0")))
    assert (
        index.segments > 8
        and compute_recall(results, matrix, range(0, 3000, 10)) >= 0.95
    )
    assert [row[2] for row in results[-5:]] == list(range(2000, 2005))

    clustered = l2_normalise(matrix[:2000])
    keys = index.family.keys(clustered)
    probed_keys = index.family.probed_keys(clustered[:9])
    assert (
        np.mean([np.isin(keys, buckets).any(axis=1) for buckets in probed_keys]) < 0.1
    )


def test_handles_edge_case_vectors_and_outlier_query(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (3, [1.0, 0.001]),
        (3, [1.0, 0.001]),
        (3, [2.0, 9.0]),
    ]
    vectors = make_vectors_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    index = build_index(vectors, k=2)
    results = collect_sorted_rows(search(index, vectors))
    assert [row[::2] for row in results] == [
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 3),
        (3, 1),
        (3, 2),
    ]
    outlier_results = collect_sorted_rows(
        search(index, make_vectors_df(spark, [(9, [-3.0, 0.0, 4.0])]), k=2)
    )
    assert [row[2:] for row in outlier_results] == [
        (3, pytest.approx(-0.6, abs=1e-5)),
        (1, -0.6),
    ]


def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path):
    matrix = np.random.default_rng(0).standard_normal((200, 8))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    index_path = str(tmp_path / "index")
    index = build_index(vectors)
    index.save(index_path)
    loaded = VectorIndex.load(spark, index_path)
    assert collect_sorted_rows(search(loaded, vectors)) == collect_sorted_rows(
        search(index, vectors)
    )
    with pytest.raises(FileExistsError):
        index.save(index_path)


def test_empty_index_returns_no_results(spark):
    vectors = make_vectors_df(spark, [])
    assert (
        collect_sorted_rows(
            search(build_index(vectors), make_vectors_df(spark, [(1, [1.0])]))
        )
        == []
    )


def test_query_meets_recall_target_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    row_indices = {row["vec_id"]: i for i, row in enumerate(rows)}
    results = collect_sorted_rows(queries.embedding_neighbours(spark, sample_dir))
    results = [
        (row_indices[query_id], rank, row_indices[neighbour_id], score)
        for query_id, rank, neighbour_id, score in results
    ]
    query_indices = [i for vec_id, i in row_indices.items() if vec_id % 50 == 0]
    assert (
        compute_recall(
            results, np.array([row["embedding"] for row in rows]), query_indices
        )
        >= 0.9
    )

"""Test connected components, director influence and similar movies against brute-force results."""

import random
from collections import defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.operators.collaboration import collaboration_rank
from reeltally.operators.components import connected_components
from reeltally.operators.neighbours import find_nearest_neighbours
from reeltally.plans.catalogue import LIST_FIELDS
from reeltally.queries.reports import director_influence, similar_movies
from reeltally.sources import sizing
from tests.support import (
    clean_movies_with_sql,
    finished_stages,
    make_movie,
    collect_sorted_rows,
    parse_tags,
    write_catalogue,
)


def solve_influence(movies):
    """Return each director's collaborator count and PageRank, solved as a dense linear system."""
    director_groups = [
        group for m in movies if len(group := parse_tags(m["directors"])) > 1
    ]
    names = sorted({name for group in director_groups for name in group})
    adjacency = np.zeros((len(names), len(names)))
    for group in director_groups:
        for a, b in permutations(map(names.index, group), 2):
            adjacency[a, b] += 1
    coefficients = np.eye(len(names)) - 0.85 * adjacency / adjacency.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.full(len(names), 0.15))
    return [
        (name, np.count_nonzero(edge_weights), pytest.approx(rank, rel=3e-9))
        for name, edge_weights, rank in zip(names, adjacency, ranks, strict=True)
    ]


def assert_near_optimal_neighbours(actual, features_by_item, count, share=0.99):
    """Assert full top-k lists with exact Jaccard scores totalling at least ``share`` of the optimum."""
    neighbours = defaultdict(dict)
    for item, rank, neighbour, similarity in actual:
        neighbours[item][neighbour] = similarity
        assert rank == len(neighbours[item])
    assert set(neighbours) <= set(features_by_item)
    optimal_total = 0
    for item, features in features_by_item.items():
        similarities = {
            other: len(features & other_features) / len(features | other_features)
            for other, other_features in features_by_item.items()
            if other != item and features & other_features
        }
        assert neighbours[item].items() <= similarities.items()
        assert list(neighbours[item].values()) == sorted(
            neighbours[item].values(), reverse=True
        )
        assert len(neighbours[item]) == min(count, len(similarities))
        optimal_total += sum(sorted(similarities.values(), reverse=True)[:count])
    assert sum(row[3] for row in actual) >= share * optimal_total


def collect_nearest_neighbours(spark, features_by_item, count):
    rows = [(item, sorted(features)) for item, features in features_by_item.items()]
    items_df = spark.createDataFrame(rows, "id bigint, traits array<int>")
    return collect_sorted_rows(
        find_nearest_neighbours(items_df, "id", F.col("traits"), count)
    )


def test_connected_components_on_long_chain_star_and_self_loops(spark):
    chain = random.Random(0).sample(range(-100, 400), 500)
    star = [(2000, leaf) for leaf in range(1000, 1100)]
    self_loops = [(9, 9), (3000, 3000)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *star, *self_loops], ["a", "b"]
    )
    expected = [(node, -100) for node in range(-99, 400)]
    expected += [(node, 1000) for node in [*range(1001, 1100), 2000]]
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == expected


def test_influence_on_chains_stars_and_overlapping_cliques(spark, tmp_path):
    director_groups = [f"Chain {n}/Chain {n + 1}" for n in range(30)]
    director_groups += [f"Studio / Guest {n % 40}" for n in range(100)]
    director_groups += [
        "/".join(f"Guest {n}" for n in range(start, start + 25))
        for start in (0, 10, 30)
    ]
    director_groups += [
        "Solo",
        "Solo/Solo",
        "Solo/Unknown",
        None,
        "Chain 0/Studio/Chain 0/",
    ]
    data_dir = write_catalogue(
        tmp_path,
        [make_movie(n, directors=group) for n, group in enumerate(director_groups)],
    )
    expected = solve_influence(clean_movies_with_sql(data_dir))
    assert collect_sorted_rows(director_influence(spark, data_dir)) == expected


def test_collaborator_counts_on_large_overlapping_cliques(spark, tmp_path):
    director_groups = [
        "/".join(map(str, range(start, start + 9000))) for start in (0, 1000)
    ]
    data_dir = write_catalogue(
        tmp_path,
        [make_movie(n, directors=group) for n, group in enumerate(director_groups)],
    )
    actual = {
        int(name): count
        for name, count, _ in collect_sorted_rows(director_influence(spark, data_dir))
    }
    assert actual == {n: 9999 if 1000 <= n < 9000 else 8999 for n in range(10_000)}


def test_extra_iterations_do_not_collect_graph_more_often(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TINY_BYTES", -1)
    movies_df = spark.range(30_000)
    collaborators = F.array("id", -1 - F.pmod(F.xxhash64("id"), F.lit(10_000)))
    stage_counts, large_collect_counts = [], []
    for tolerance in (10.0, 0.05):
        with finished_stages(spark) as stages:
            ranks_df = collaboration_rank(movies_df, collaborators, tolerance=tolerance)
        assert ranks_df.agg(F.avg("rank")).first()[0] == pytest.approx(1)
        stage_counts.append(len(stages))
        large_collect_counts.append(
            sum(stage.resultSize() > 100_000 for stage in stages)
        )
    assert stage_counts[0] < stage_counts[1]
    assert large_collect_counts[0] == large_collect_counts[1]


@pytest.mark.usefixtures("as_if_large")
def test_influence_on_edge_case_tables(spark, awkward_dir):
    expected = solve_influence(clean_movies_with_sql(awkward_dir))
    assert collect_sorted_rows(director_influence(spark, awkward_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_similar_movies_on_edge_case_tables(spark, awkward_dir):
    features_by_item = {
        m["movie_id"]: {
            (field, tag) for field in LIST_FIELDS for tag in parse_tags(m[field])
        }
        for m in clean_movies_with_sql(awkward_dir)
        if m["rating_count"] >= 1000
    }
    assert_near_optimal_neighbours(
        collect_sorted_rows(similar_movies(spark, awkward_dir)),
        features_by_item,
        count=5,
    )


@pytest.mark.parametrize("count", [1, 5])
def test_neighbours_with_skewed_feature_frequencies(spark, count):
    rng = random.Random(count)
    features_by_item = {
        item: {int(rng.paretovariate(0.6)) % 500 for _ in range(rng.randrange(9))}
        for item in range(700)
    }
    assert_near_optimal_neighbours(
        collect_nearest_neighbours(spark, features_by_item, count),
        features_by_item,
        count,
    )


def test_neighbours_among_near_duplicates_with_many_features(spark):
    features_by_item = {
        item: {*range(40), 100 + item % 4, 200 + item} for item in range(20)
    }
    features_by_item |= {20: {0, 1}, 21: {39, 300}, 22: set()}
    assert_near_optimal_neighbours(
        collect_nearest_neighbours(spark, features_by_item, 3), features_by_item, 3
    )


def test_records_written_scale_linearly_with_feature_count(spark):
    rng, records_written = random.Random(0), {}
    for num_features in (4, 12):
        features_by_item = {
            item: set(rng.sample(range(24), num_features)) for item in range(1000)
        }
        with finished_stages(spark) as stages:
            actual = collect_nearest_neighbours(spark, features_by_item, 5)
        assert_near_optimal_neighbours(actual, features_by_item, 5, share=0.98)
        records_written[num_features] = sum(stage.outputRecords() for stage in stages)
    assert all(
        num_records < 16 * num_features * 1000
        for num_features, num_records in records_written.items()
    )


@pytest.mark.parametrize("query", [director_influence, similar_movies])
def test_empty_catalogue_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []

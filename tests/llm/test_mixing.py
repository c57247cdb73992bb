"""Test source mixing against a reference that iteratively redistributes excess token budget."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from reeltally.llm import mixing, queries
from reeltally.llm.mixing import mix, plan_mix
from tests.llm.corpus import (
    max_task_share,
    make_documents_df,
    split_ascii_words,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def compute_expected_targets(sizes, weights):
    targets, budget = dict.fromkeys(sizes, 0.0), sum(sizes.values())
    active_weights = {
        source: weights[source] for source in sizes if weights.get(source)
    }
    while active_weights:
        targets |= {
            source: budget * w / sum(active_weights.values())
            for source, w in active_weights.items()
        }
        capped_sources = [
            source for source in active_weights if targets[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            break
        for source in capped_sources:
            targets[source], budget = 3 * sizes[source], budget - 3 * sizes[source]
            del active_weights[source]
    return targets


def assert_matches_mix_targets(plan, weights):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes, weights).items():
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                abs(row.copies - target / (sizes[source] or 1)) < 1 and row.copies <= 3
            )
        sampled_tokens = sum(row.size * row.copies for row in rows_by_source[source])
        assert abs(sampled_tokens - target) <= max(
            row.size for row in rows_by_source[source]
        )


def make_corpus():
    rng = random.Random(0)
    sources = (
        ["hot"] * 600 + ["mid"] * 100 + ["tiny"] * 3 + [None] * 60 + ["unwanted"] * 200
    )
    rows = [
        (n, "w\t" * rng.randrange(50), None, source) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "blank"),
        (-2, " ", None, "blank"),
        (None, "a b", None, "tiny"),
    ]
    return [*rows, *edge_cases, rows[700], (-3, "w " * 5000, None, "hot")]


WEIGHTS = {
    "hot": 1,
    "mid": 2,
    "tiny": 5,
    None: 0.1,
    "blank": 5,
    "absent": 9,
    "unwanted": 0,
}


@pytest.mark.usefixtures("as_if_large")
def test_meets_targets_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, make_corpus())
    plan = plan_mix(docs, WEIGHTS).collect()
    expected_sizes = Counter(
        (row[0], len(split_ascii_words(row[1]))) for row in make_corpus()
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert_matches_mix_targets(plan, WEIGHTS)

    mixed_docs = mix(docs.repartition(5), WEIGHTS)
    assert mixed_docs.columns == docs.columns
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row[0] for row in collect_sorted_rows(mixed_docs)) == planned_copies


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_row_does_not_skew_plan_or_output(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LOT_COPIES", 7)
    docs = make_documents_df(
        spark, [(min(n, 500), "a b", None, "only") for n in range(1000)]
    )
    plan, mixed_docs = (
        transform(docs, {"only": 1}, share=2) for transform in (plan_mix, mix)
    )
    assert Counter(row[0] for row in collect_sorted_rows(mixed_docs)) == dict.fromkeys(
        range(500), 2
    ) | {500: 1000}
    assert max_task_share(plan) < 0.25 and max_task_share(mixed_docs) < 0.25


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        collect_sorted_rows(plan_mix(docs, WEIGHTS))
        == collect_sorted_rows(mix(docs, WEIGHTS))
        == []
    )


def test_different_seeds_sample_different_documents(spark):
    docs = make_documents_df(spark, [(n, "a b", None, "only") for n in range(100)])
    plans = [
        collect_sorted_rows(plan_mix(docs, {"only": 1}, share=0.25, seed=seed))
        for seed in (0, 1)
    ]
    assert [sum(row[-1] for row in plan) for plan in plans] == [25, 25] and plans[
        0
    ] != plans[1]


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark, [(1, "", None, source) for source in (None, "b", "é", "B", "b", "a")]
    )
    weights = dict(queries.source_weights(docs).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_query_meets_mix_targets_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    plan = queries.source_mix(spark, sample_dir).collect()
    assert len(plan) == len(docs) and all(
        row.taken == row.size * row.copies for row in plan
    )
    assert_matches_mix_targets(
        plan, dict(zip(sorted({row["source"] for row in docs}), cycle([5, 2, 1])))
    )

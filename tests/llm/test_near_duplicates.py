"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import queries, rare_shingles
from reeltally.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from reeltally.llm.probminhash import (
    probability_jaccard,
    shingle_bags,
    compute_signatures,
)
from reeltally.sources.scratch import Workspace
from tests.llm.corpus import (
    make_documents_df,
    split_ascii_words,
    generate_prose,
    read_sample_rows,
    words,
)
from tests.support import finished_stages, collect_sorted_rows


def bag_of(text):
    tokens = split_ascii_words(text)
    return Counter(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def similarity(x, y):
    all_shingles = x.keys() | y.keys()
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in all_shingles)
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pairs.items()
        )
        for (xi, yi), count_i in weight_pairs.items()
        if xi and yi
    )


def cluster_brute_force(texts):
    bags, classes = {doc_id: bag_of(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    hashes = {doc_id: set(map(hash, bag)) for doc_id, bag in bags.items()}
    for a, b in combinations(bags, 2):
        if (
            not hashes[a].isdisjoint(hashes[b])
            and similarity(bags[a], bags[b]) > 0.8 - 1e-9
        ):
            low, high = sorted([classes[a], classes[b]])
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return sorted(classes.items())


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = words(rng, 1)[0]
    return tokens


def test_signatures_estimate_weighted_shingle_similarity():
    rng = random.Random(0)
    line = generate_prose(rng, 8) + " "
    body = generate_prose(rng, 40)
    texts = [
        line * 30 + body,
        line * 2 + body,
        line * 30 + generate_prose(rng, 40),
        "two words",
    ]
    bags = shingle_bags(pa.array(texts), 5)
    signatures = compute_signatures(bags, 4000)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(bag_of(texts[a]), bag_of(texts[b]))
        assert probability_jaccard(bags.of_text(a), bags.of_text(b)) == pytest.approx(
            expected
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )
    assert np.array_equal(
        compute_signatures(shingle_bags(pa.array(texts[:1]), 5), 4000)[0], signatures[0]
    )


@pytest.mark.usefixtures("as_if_large")
def test_classes_match_brute_force_with_oversized_buckets_and_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(rare_shingles, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(1)
    base = words(rng, 150)
    template = words(rng, 200)
    chain = [words(rng, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, template, 5) for _ in range(40)]
    texts = (
        [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(100)]
        + chain
        + variants
    )
    texts += [apply_random_edits(rng, variant, 3) for variant in variants]
    texts += [base[:8] * repeats + words(rng, 20) for repeats in (2, 20, 30, 60)]
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    assert collect_sorted_rows(
        find_duplicate_classes(make_documents_df(spark, texts.items()))
    ) == cluster_brute_force(texts)


def test_exact_candidate_search_has_full_recall_and_bounded_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(rare_shingles, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(4)
    line, body = words(rng, 6), words(rng, 120)
    texts = [
        " ".join(
            line * rng.randrange(6)
            + apply_random_edits(rng, body, 2)[rng.randrange(12) :]
        )
        for _ in range(150)
    ]
    bags = list(map(bag_of, texts))
    true_pairs = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if similarity(bags[a], bags[b]) > 0.72
    }
    docs = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id", "doc_id AS class_id", "text"
    )
    with Workspace(spark, "test") as workspace:
        candidates = {
            row[:2]
            for row in collect_sorted_rows(
                rare_shingles.find_candidate_pairs(workspace, docs, 5, 0.72)
            )
        }
    assert (
        true_pairs
        and true_pairs <= candidates
        and len(candidates) < 5 * len(true_pairs)
    )


def test_many_documents_just_below_threshold_avoid_all_pairs_shuffle(spark):
    rng = random.Random(3)
    template = words(rng, 400)
    variants = [apply_random_edits(rng, template, 7) for _ in range(1000)]
    docs = make_documents_df(spark, enumerate(map(" ".join, variants)))
    with finished_stages(spark) as stages:
        class_ids = {
            class_id
            for _, class_id in collect_sorted_rows(find_duplicate_classes(docs))
        }
    assert len(class_ids) > 900
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 100 * 2**20


def test_deduplication_keeps_one_complete_row_per_class(spark):
    rng = random.Random(2)
    long_text = generate_prose(rng, 200_000)
    threshold_tokens = words(rng, 14)
    rows = list(enumerate([None, None, "", " ", "Two words", "two\nwords", "two"], 1))
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (10, " ".join(threshold_tokens)),
        (11, " ".join(threshold_tokens[:12])),
    ]
    rows += [(12, "again"), (12, "again"), (12, "other"), (None, "two"), (None, "two")]
    docs = make_documents_df(spark, rows)
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = [rows[n] for n in (14, 15, 0, 1, 2, 3, 4, 6, 7, 9, 11)]
    assert [row[:2] for row in collect_sorted_rows(deduplicated_docs)] == expected


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, class_id, doc_id != class_id)
        for doc_id, class_id in cluster_brute_force(texts)
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, sample_dir))
        == expected
    )

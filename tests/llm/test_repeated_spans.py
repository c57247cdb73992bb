"""Tests for repeated span removal against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from reeltally.llm import queries, repeated_spans, statements
from reeltally.llm.suffix_sort import find_repeated_suffixes
from tests.llm.corpus import query_sample_table, make_documents_df, generate_prose
from tests.support import collect_sorted_rows


def remove_spans_brute_force(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + size] for text in texts for pos in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = np.zeros(len(text), bool)
        for pos in range(len(text) - size + 1):
            if window_counts[text[pos : pos + size]] > 1:
                removed[pos : pos + size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, rows, size):
    result = repeated_spans.remove_repeated_spans(
        make_documents_df(spark, rows), size
    ).collect()
    actual = (
        (doc_id, length, tuple(map(tuple, spans)), retained)
        for doc_id, length, spans, retained in result
    )
    assert Counter(actual) == Counter(remove_spans_brute_force(rows, size))


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 17])
def test_suffix_sort_returns_exactly_the_suffixes_with_shared_prefixes(depth):
    data = np.random.default_rng(depth).integers(2, size=600, dtype=np.uint8)
    suffixes = np.arange(len(data) - depth + 1)
    windows = [data[pos : pos + depth].tobytes() for pos in suffixes]
    actual = find_repeated_suffixes(data, suffixes, data[suffixes], depth)
    assert sorted(actual) == [
        pos for pos in suffixes if windows.count(windows[pos]) > 1
    ]


def test_handles_threshold_length_spans_and_edge_case_rows(spark):
    rng = random.Random(0)
    passage = generate_prose(rng, 40)[:200]
    short = generate_prose(rng, 40)[:199]
    duplicate = generate_prose(rng, 90)
    texts = [
        f"<{passage}>",
        f"[{passage}{passage}]",
        f"1{short}2",
        f"3{short}4",
        short,
        short,
    ]
    texts += [
        passage[:100],
        passage[100:],
        "a" * 200,
        "b" * 201,
        "雾é" * 90,
        "",
        None,
        "\0" * 300,
    ]
    texts += [generate_prose(rng, 170_000) + duplicate]
    rows = [
        *enumerate(texts),
        (99, duplicate),
        (99, duplicate),
        (99, generate_prose(rng, 90)),
        (None, passage),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("size", [1, 14])
def test_short_windows_over_binary_alphabet(spark, size):
    rng = random.Random(size)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(40)]
    assert_matches_brute_force(spark, [*rows, (40, "xyz")], size)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_buckets_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BUCKET_PIECES", 3)
    rng = random.Random(1)
    shared_line = generate_prose(rng, 28)

    def generate_text_with_shared_line():
        prefix, suffix = ("".join(rng.choices("ab", k=6)) for _ in range(2))
        return (
            generate_prose(rng, 20)
            + prefix
            + shared_line
            + suffix
            + generate_prose(rng, 20)
        )

    texts = [generate_text_with_shared_line() for _ in range(90)]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:1] * 50)), 200)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 200)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_sample_table(
        sample_dir, "documents", statements.REPEATED_SPAN_REMOVAL
    )
    assert (
        collect_sorted_rows(queries.repeated_span_removal(spark, sample_dir))
        == expected
    )

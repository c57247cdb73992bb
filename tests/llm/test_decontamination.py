"""Test benchmark leak detection with synthetic items injected into synthetic documents."""

import random

import numpy as np
import pytest

from reeltally.llm import bloom, queries
from reeltally.llm.decontamination import (
    align,
    drop_contaminated,
    find_leaks,
    flag_leaks,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    read_sample_rows,
    table,
    words,
)
from tests.support import collect_sorted_rows


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(4, size=rng.integers(size)) for size in (12, 25))
        score, start, stop = align(item, passage)
        assert (
            score
            == best_alignment_score(item, passage)
            == best_alignment_score(item, passage[start:stop])
        )


@pytest.mark.usefixtures("as_if_large")
def test_finds_edited_copies_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    rng = random.Random(0)
    item = words(rng, 40)
    instruction = generate_prose(rng, 30)
    items = [" ".join(item), "山高水长，风雨夜行人未归。"]
    items += [f"{instruction} {generate_prose(rng, 15)}" for _ in range(12)]
    injected_passages = [
        item,
        [f"“{word.upper()}”," for word in item],
        ["other" if position % 5 == 2 else word for position, word in enumerate(item)],
        item[:10] + words(rng, 4) + item[10:25] + item[28:],
        item[5:20],
        ["他说山高水长风雨夜行人未归"],
        item[:6],
        rng.sample(item, 40),
        [instruction],
    ]
    rows = enumerate(
        " ".join(words(rng, 100) + passage + words(rng, 50))
        for passage in injected_passages
    )
    assert collect_sorted_rows(
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, enumerate(items))
        )
    ) == [
        (0, 0, 80, 1.0, 100, 140),
        (1, 0, 80, 1.0, 100, 140),
        (2, 0, 56, 0.7, 100, 140),
        (3, 0, 67, 67 / 80, 100, 141),
        (4, 0, 30, 0.375, 100, 115),
        (5, 1, 22, 1.0, 102, 113),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item = generate_prose(rng, 20)
    items = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, "one two three"),
        *[(8, item), (7, item)] * 9,
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, f"{generate_prose(rng, 200_000)} {item}"),
        (5, item),
    ]
    rows += [
        (5, item),
        (5, "clean"),
        (6, "again"),
        (6, "again"),
        (None, "One, two, three!"),
    ]
    docs, items = make_documents_df(spark, rows), make_benchmark_df(spark, items)
    leaks = [
        row
        for row in collect_sorted_rows(flag_leaks(docs, items))
        if row[1:] != (False, 0, None, 0.0)
    ]
    assert leaks == [
        (None, True, 1, None, 1.0),
        *[(doc_id, True, 1, 7, 1.0) for doc_id in (4, 5, 5, 5)],
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert [row[:2] for row in collect_sorted_rows(clean_docs)] == rows[:3] + rows[6:9]


def test_empty_benchmark_flags_no_documents(spark):
    flags = flag_leaks(
        make_documents_df(spark, [(1, "a b c d")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(flags) == [(1, False, 0, None, 0.0)]


def test_query_flags_all_verbatim_leaks_and_few_other_documents(spark, sample_dir):
    items = read_sample_rows(sample_dir, "benchmark")
    docs = read_sample_rows(sample_dir, "documents")
    verbatim_ids = {
        d["doc_id"] for d in docs if any(item["text"] in d["text"] for item in items)
    }
    rows = collect_sorted_rows(queries.benchmark_leaks(spark, sample_dir))
    flagged_ids = {row[0] for row in rows if row[1]}
    assert (
        len(rows) == len(docs)
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )

"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from reeltally.queries.catalogue import stratified_movie_sample
from reeltally.queries.load_tests import approx_latency_quantiles
from reeltally.queries.quality import approx_field_cardinality
from reeltally.queries.reports import approx_genre_directors
from reeltally.queries.text import approx_frequent_words
from reeltally.sources.tables import MOVIE_FIELDS
from tests import awkward
from tests.support import (
    clean_movies_with_sql,
    make_movie,
    collect_sorted_rows,
    parse_tags,
    write_tables,
)


@pytest.fixture(scope="module")
def tables():
    """Extend the edge-case tables with enough distinct values to exceed every sketch's capacity."""
    rng = random.Random(5)
    rows_by_table = awkward.generate_tables()
    for row_id in range(10_000, 40_000):
        fields = {
            "year": str(rng.randrange(1980, 2020)),
            "rating_score": f"{row_id / 4000:.1f}",
            "genres": rng.choice(["A", "A/B", "C"]),
            "directors": f"D{rng.randrange(25_000)}/D{rng.randrange(500)}",
        }
        rows_by_table["movie_rows"].append(
            {"row_no": row_id, **make_movie(row_id, **fields)}
        )
        request = {"request_id": row_id, "test_id": 7, "finished_at": awkward.START}
        rows_by_table["load_requests"].append(
            {**request, "duration_seconds": rng.expovariate(1)}
        )
        words = f"w{int(rng.paretovariate(0.5))} once{row_id} again{row_id}"
        rows_by_table["text_lines"].append(
            {"line_no": row_id, "file_name": "more.txt", "line_text": words}
        )
    return rows_by_table


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("estimates")
    for part in range(4):
        write_tables(
            output_dir, **{name: rows[part::4] for name, rows in tables.items()}
        )
    return str(output_dir)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def get_decade(movie):
    return movie["year"] // 10 * 10


def test_field_cardinality_is_within_tolerance(spark, tables, data_dir):
    values_by_field = {
        field: [
            row[field] for row in tables["movie_rows"] if row.get(field) is not None
        ]
        for field in sorted(MOVIE_FIELDS)
    }
    expected = [
        (field, len(values), approx_count(len(set(values))))
        for field, values in values_by_field.items()
    ]
    assert collect_sorted_rows(approx_field_cardinality(spark, data_dir)) == expected


def test_empty_table_has_zero_cardinality(spark, empty_dir):
    expected = [(field, 0, 0) for field in sorted(MOVIE_FIELDS)]
    assert collect_sorted_rows(approx_field_cardinality(spark, empty_dir)) == expected


def test_per_decade_and_cumulative_director_counts_by_genre(spark, data_dir):
    directors_by_group = defaultdict(list)
    for movie in clean_movies_with_sql(data_dir):
        for genre in parse_tags(movie["genres"]):
            directors_by_group[genre, get_decade(movie)].append(
                parse_tags(movie["directors"])
            )
    expected = []
    cumulative_directors = defaultdict(set)
    for (genre, decade), director_lists in sorted(directors_by_group.items()):
        directors = set().union(*director_lists)
        cumulative_directors[genre] |= directors
        estimates = approx_count(len(directors)), approx_count(
            len(cumulative_directors[genre])
        )
        expected.append((genre, decade, len(director_lists), *estimates))
    assert collect_sorted_rows(approx_genre_directors(spark, data_dir)) == expected


def test_latency_percentiles_are_within_rank_error_bound(spark, tables, data_dir):
    urls = {test["test_id"]: test["url"] for test in tables["load_tests"]}
    durations = defaultdict(list)
    for request in {row["request_id"]: row for row in tables["load_requests"]}.values():
        if request["test_id"] in urls:
            durations[urls[request["test_id"]]].append(request["duration_seconds"])
    actual = collect_sorted_rows(approx_latency_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (url, percentile, len(durations[url]))
        for url in sorted(durations)
        for percentile in (50, 90, 95, 99)
    ]
    for url, percentile, count, latency in actual:
        ranks = [
            n for n, value in enumerate(sorted(durations[url]), 1) if value == latency
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_includes_all_frequent_words_and_excludes_rare_words(spark, tables, data_dir):
    lines = (row["line_text"] for row in tables["text_lines"])
    counts = Counter(word for line in lines for word in line.split(" ") if word)
    estimates = dict(collect_sorted_rows(approx_frequent_words(spark, data_dir)))
    error_bound = counts.total() / 2000
    assert {word for word, count in counts.items() if count >= 2 * error_bound} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert counts[word] >= error_bound
        assert abs(estimate - counts[word]) <= error_bound


@pytest.mark.usefixtures("as_if_large")
def test_stratified_sample_draws_unbiased_ten_percent_per_decade(spark, data_dir):
    scores = defaultdict(dict)
    sampled_scores = defaultdict(dict)
    for movie in clean_movies_with_sql(data_dir):
        scores[get_decade(movie)][movie["movie_id"]] = movie["rating_score"]
    sample = collect_sorted_rows(stratified_movie_sample(spark, data_dir))
    for movie_id, decade, _, score, weight in sample:
        assert weight == len(scores[decade]) / math.ceil(len(scores[decade]) / 10)
        sampled_scores[decade][movie_id] = score
    assert len(sample) == sum(map(len, sampled_scores.values()))
    for decade, population in scores.items():
        decade_sample = sampled_scores[decade]
        assert len(decade_sample) == math.ceil(len(population) / 10)
        assert decade_sample.items() <= population.items()
        error = abs(
            statistics.fmean(decade_sample.values())
            - statistics.fmean(population.values())
        )
        assert error <= 5 * statistics.pstdev(population.values()) / math.sqrt(
            len(decade_sample)
        )


def test_stratified_sample_is_independent_of_row_order(
    spark, tables, data_dir, tmp_path
):
    reversed_dir = write_tables(tmp_path, movie_rows=reversed(tables["movie_rows"]))
    original_df, reversed_df = (
        stratified_movie_sample(spark, path) for path in (data_dir, reversed_dir)
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(reversed_df)


@pytest.mark.parametrize(
    "query",
    [
        approx_genre_directors,
        approx_latency_quantiles,
        approx_frequent_words,
        stratified_movie_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []

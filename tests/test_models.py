"""Tests for the catalogue models: held-out quality, exact solutions and degenerate input."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.models import main_genre, scores
from reeltally.operators.mixture import build_features, fit_mixture
from reeltally.queries import estimates
from tests import awkward
from tests.support import (
    clean_movies_with_sql,
    finished_stages,
    make_movie,
    collect_sorted_rows,
    parse_tags,
    write_catalogue,
)

# Synthetic genres, each mapped to its score effect and summary vocabulary.
GENRES = {
    "Sea": (1.0, "ship wave harbour sail storm anchor".split()),
    "Space": (-1.0, "orbit rocket comet moon alien launch".split()),
    "Farm": (0.0, "barn harvest plough cattle hay orchard".split()),
    "雾": (0.5, ["山水", "江湖", "剑客", "古城", "风雨", "夜行"]),
}


def make_synthetic_movies():
    """Generate movies whose score depends on genre, director and year, then append edge cases."""
    rng, movies = random.Random(3), []
    for movie_id in range(1000, 4000):
        genre = rng.choices(list(GENRES), weights=[4, 2, 2, 2])[0]
        effect, words = GENRES[genre]
        director = rng.randrange(40)
        year = rng.randrange(1950, 2020)
        score = 5 + effect + director % 3 + (year - 1985) / 50 + rng.gauss(0, 0.3)
        fields = {
            "year": str(year),
            "rating_score": f"{score:.1f}" if rng.random() < 0.7 else "0",
            "genres": genre if rng.random() < 0.9 else None,
            "directors": f"Director {director}",
            "summary": " ".join(["the", "and", *rng.sample(words, 3)]),
        }
        movies.append(make_movie(movie_id, **fields))
    edge_case_rows = sorted(
        awkward.generate_tables()["movie_rows"], key=lambda row: row.pop("row_no")
    )
    return movies + edge_case_rows[:300]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_catalogue(tmp_path_factory.mktemp("planted"), make_synthetic_movies())


@pytest.fixture(scope="module")
def tampered_dir(tmp_path_factory):
    """Write the same movies with altered held-out synthetic scores and genres to detect leakage."""
    movies = make_synthetic_movies()
    for movie in movies[:3000:5]:
        movie.update(rating_score="9.9", genres="Leaked")
    return write_catalogue(tmp_path_factory.mktemp("tampered"), movies)


def make_word(number):
    """Return a unique synthetic word by mapping each digit of ``number`` to a letter."""
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def get_expected_role(movie_id, label, unlabelled_role):
    return unlabelled_role if not label else "train" if movie_id % 5 else "test"


def predict_naive_bayes(movies):
    """Predict each movie's genre, assuming at most one genre and plain space-separated words."""
    train = [m for m in movies if m["genres"] and m["movie_id"] % 5]
    genre_counts = Counter(m["genres"] for m in train)
    term_counts = defaultdict(Counter)
    for m in train:
        term_counts[m["genres"]].update(set(m["summary"].split()))
    term_totals = sum(term_counts.values(), Counter())

    def predict_genre(summary):
        known_terms = set(summary.split()) & set(term_totals)

        def score_genre(genre):
            smoothed_counts = (
                term_counts[genre][t] + 5000 * term_totals[t] / term_totals.total()
                for t in known_terms
            )
            likelihoods = (
                count / (term_counts[genre].total() + 5000) for count in smoothed_counts
            )
            return math.log(genre_counts[genre]) + math.fsum(map(math.log, likelihoods))

        candidates = [
            genre for genre in genre_counts if known_terms & set(term_counts[genre])
        ]
        return max(sorted(candidates or genre_counts), key=score_genre)

    return [predict_genre(m["summary"]) for m in movies]


def test_score_model_beats_mean_baseline_without_leakage(spark, data_dir, tampered_dir):
    predictions_df = estimates.score_imputation(spark, data_dir)
    rows = collect_sorted_rows(predictions_df)
    known_scores = sorted(
        (m["movie_id"], m["rating_score"]) for m in clean_movies_with_sql(data_dir)
    )
    assert [row[:3] for row in rows] == [
        (movie_id, get_expected_role(movie_id, score, "unrated"), score)
        for movie_id, score in known_scores
    ]
    assert all(0 <= row[3] <= 10 for row in rows)

    train_mean = np.mean([score for _, role, score, _ in rows if role == "train"])
    actual, predicted = np.array([row[2:] for row in rows if row[1] == "test"]).T
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert model_rmse < 0.6 * baseline_rmse
    assert scores.held_out_rmse(predictions_df).first() == pytest.approx(
        (len(actual), model_rmse, baseline_rmse)
    )

    tampered_rows = collect_sorted_rows(estimates.score_imputation(spark, tampered_dir))
    non_test_predictions = [
        [row[3] for row in run if row[0] % 5] for run in (rows, tampered_rows)
    ]
    assert non_test_predictions[0] == pytest.approx(non_test_predictions[1], rel=1e-9)


def test_genre_model_beats_majority_baseline_without_leakage(
    spark, data_dir, tampered_dir
):
    predictions_df = estimates.genre_imputation(spark, data_dir)
    rows = collect_sorted_rows(predictions_df)
    movies_by_id = {m["movie_id"]: m for m in clean_movies_with_sql(data_dir)}
    main_genres = {
        movie_id: next(iter(parse_tags(m["genres"])), None)
        for movie_id, m in sorted(movies_by_id.items())
    }
    assert [row[:3] for row in rows] == [
        (movie_id, get_expected_role(movie_id, genre, "unlabelled"), genre)
        for movie_id, genre in main_genres.items()
    ]
    train_genre_counts = Counter(genre for _, role, genre, _ in rows if role == "train")
    summary_predictions = {
        (movies_by_id[movie_id]["summary"], predicted)
        for movie_id, *_, predicted in rows
    }
    assert len(summary_predictions) == len(dict(summary_predictions))
    assert {predicted for _, predicted in summary_predictions} <= set(
        train_genre_counts
    )

    actual, predicted = np.array([row[2:] for row in rows if row[1] == "test"]).T
    model_accuracy = np.mean(actual == predicted)
    baseline_accuracy = np.mean(actual == train_genre_counts.most_common(1)[0][0])
    assert model_accuracy > 0.9 > 0.5 > baseline_accuracy
    report = main_genre.held_out_accuracy(predictions_df).first()
    assert report == pytest.approx((len(actual), model_accuracy, baseline_accuracy))

    tampered_rows = collect_sorted_rows(estimates.genre_imputation(spark, tampered_dir))
    assert [row[3] for row in tampered_rows] == [row[3] for row in rows]


def test_genre_model_predicts_all_100_classes(spark, tmp_path):
    genres = [n // 10 for n in range(1000)]
    movies = [
        make_movie(
            n,
            genres=f"Genre {genre}",
            summary=f"the {make_word(genre)} of {make_word(1000 + n)}",
        )
        for n, genre in enumerate(genres)
    ]
    rows = collect_sorted_rows(
        estimates.genre_imputation(spark, write_catalogue(tmp_path, movies))
    )
    assert [row[3] for row in rows] == [row[2] for row in rows]


def test_term_shared_by_all_genres_does_not_cause_row_explosion(spark, tmp_path):
    movies = [
        make_movie(n, genres=f"Genre {n // 20}", summary=f"the {make_word(n // 20)}")
        for n in range(2000)
    ]
    with finished_stages(spark) as stages:
        rows = collect_sorted_rows(
            estimates.genre_imputation(spark, write_catalogue(tmp_path, movies))
        )
    assert [row[3] for row in rows] == [m["genres"] for m in movies]
    records_written = sum(
        stage.outputRecords() + stage.shuffleWriteRecords() for stage in stages
    )
    assert records_written < 10 * len(movies)


@pytest.mark.usefixtures("as_if_large")
def test_batched_genre_predictions_match_reference_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(main_genre, "_BUNDLE_BYTES", 2000)
    monkeypatch.setattr(main_genre, "_NUMBERS_AT_ONCE", 50)
    rng, movies = random.Random(2), []
    for n in range(500):
        genre = rng.randrange(8)
        words = (
            make_word(rng.randrange(10 * genre + 30)) for _ in range(rng.randrange(20))
        )
        movies.append(
            make_movie(
                n, genres=f"Genre {genre}" if genre else None, summary=" ".join(words)
            )
        )
    movies += [
        make_movie(501, genres="Tie B", summary="xx"),
        make_movie(502, genres="Tie A", summary="xx"),
    ]
    movies += [
        make_movie(503, genres="Silent", summary=""),
        make_movie(505, genres="New", summary="yy"),
    ]
    rows = collect_sorted_rows(
        estimates.genre_imputation(spark, write_catalogue(tmp_path, movies))
    )
    assert [row[3] for row in rows] == predict_naive_bayes(movies)


def test_score_model_uses_all_tags_and_directors(spark, tmp_path):
    rng, movies = random.Random(1), []
    for n in range(14_000):
        country = rng.randrange(700)
        director = rng.randrange(50)
        score = str(3 + 2 * (country % 2) + 2 * (director % 2))
        tags = {"countries": str(country), "directors": f"Studio/{director}"}
        movies.append(make_movie(n, rating_score=score, **tags))
    predictions_df = estimates.score_imputation(
        spark, write_catalogue(tmp_path, movies)
    )
    metrics = scores.held_out_rmse(predictions_df).first()
    assert metrics.model_rmse < 0.45 * metrics.train_mean_rmse


def test_models_fit_on_single_training_movie(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path, [make_movie(1, genres="Sea"), make_movie(2, rating_score="0")]
    )
    assert [
        row[3]
        for row in collect_sorted_rows(estimates.score_imputation(spark, data_dir))
    ] == [7.0, 7.0]
    assert [
        row[3]
        for row in collect_sorted_rows(estimates.genre_imputation(spark, data_dir))
    ] == ["Sea"] * 2


def test_empty_training_set_predicts_default_score_and_null_genre(spark, tmp_path):
    data_dir = write_catalogue(tmp_path, [make_movie(5, genres="Sea")])
    assert collect_sorted_rows(estimates.score_imputation(spark, data_dir)) == [
        (5, "test", 7.0, 5.0)
    ]
    assert collect_sorted_rows(estimates.genre_imputation(spark, data_dir)) == [
        (5, "test", "Sea", None)
    ]


def test_score_model_predicts_mean_for_identical_features(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path, [make_movie(1, rating_score="4"), make_movie(2, rating_score="8")]
    )
    predicted = [
        row[3]
        for row in collect_sorted_rows(estimates.score_imputation(spark, data_dir))
    ]
    assert predicted == pytest.approx([6.0, 6.0], abs=1e-4)


@pytest.mark.usefixtures("as_if_large")
def test_director_effects_match_penalised_least_squares(spark, data_dir):
    observations = [
        (parse_tags(m["directors"])[0], m["year"] // 10, m["rating_score"])
        for m in clean_movies_with_sql(data_dir)
        if m["rating_score"] > 0 and parse_tags(m["directors"])
    ]
    director, decade, score = map(np.array, zip(*observations, strict=True))
    names = np.unique(director)
    design = np.hstack(
        [director[:, None] == names, decade[:, None] == np.unique(decade)]
    )
    penalty = np.sqrt(5) * np.eye(len(names), design.shape[1])
    effects = np.linalg.lstsq(
        np.vstack([design, penalty]), np.pad(score, (0, len(names)))
    )[0]
    expected = [
        pytest.approx(
            (name, sum(director == name), score[director == name].mean(), adjusted)
        )
        for name, adjusted in zip(names.tolist(), effects + score.mean(), strict=False)
    ]
    assert (
        collect_sorted_rows(estimates.director_decade_effects(spark, data_dir))
        == expected
    )


def test_segments_converge_and_report_distance_to_centroid(spark, data_dir):
    cleaned = sorted(clean_movies_with_sql(data_dir), key=lambda m: m["movie_id"])
    feature_columns = ("year", "rating_score", "rating_count", "collect_count")
    points = np.array(
        [[m[column] for column in feature_columns] for m in cleaned], dtype=float
    )
    points[:, 2:] = np.log1p(points[:, 2:].clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    ids, segment, distance = map(
        np.array, zip(*collect_sorted_rows(estimates.movie_segments(spark, data_dir)))
    )
    assert ids.tolist() == [m["movie_id"] for m in cleaned]
    assert set(segment) == set(range(8))
    centroids = np.array(
        [points[segment == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distance == pytest.approx(
        centroid_distances[np.arange(len(points)), segment]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segment) >= 0.98
    assert np.sum(distance**2) <= 0.25 * np.sum(points**2)


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_few_distinct_points_each_get_a_segment(spark, tmp_path, distinct):
    years = [2000] * 500 + list(range(2000, 2000 + distinct))
    data_dir = write_catalogue(
        tmp_path, [make_movie(n, year=str(year)) for n, year in enumerate(years)]
    )
    _, segment, distance = zip(
        *collect_sorted_rows(estimates.movie_segments(spark, data_dir)), strict=True
    )
    assert set(segment) == set(range(distinct))
    assert max(distance) < 1e-9


def test_topic_model_recovers_synthetic_topics(spark, data_dir):
    topics = estimates.summary_topics(spark, data_dir).collect()
    movie_counts = Counter()
    shares = defaultdict(float)
    for row in topics:
        movie_counts[row.decade] += row.movie_count
        shares[row.decade] += row.decade_share
    assert movie_counts == Counter(
        m["year"] // 10 * 10 for m in clean_movies_with_sql(data_dir)
    )
    assert list(shares.values()) == pytest.approx([1] * len(movie_counts))

    synthetic_topics = [row for row in topics if row.main_genre in GENRES]
    assert {row.main_genre for row in synthetic_topics} == set(GENRES)
    for row in synthetic_topics:
        assert row.top_terms.split()[0] in GENRES[row.main_genre][1]


def test_topic_model_finds_rare_topic_in_large_vocabulary(spark, tmp_path):
    rng = random.Random(2)
    common_terms = [
        [make_word(2500 * topic + n) for n in range(2500)] for topic in range(2)
    ]
    rare_terms = [f"z{make_word(n)}" for n in range(100)]
    summaries = [("Common", rng.sample(common_terms[n % 2], 100)) for n in range(2000)]
    summaries += [("Rare", rng.sample(rare_terms, 15)) for _ in range(100)]
    movies = [
        make_movie(n, genres=g, summary=" ".join(words))
        for n, (g, words) in enumerate(summaries)
    ]
    topics = estimates.summary_topics(
        spark, write_catalogue(tmp_path, movies)
    ).collect()
    assert all(row.topic is not None for row in topics)
    assert any(set(row.top_terms.split()) <= set(rare_terms) for row in topics)


def test_fit_mixture_warns_when_not_converged(spark):
    documents_df = spark.range(20).select(
        build_features(F.array(F.col("id") % 2), F.lit(0))
    )
    with pytest.warns(RuntimeWarning, match="not settled in 1 passes"):
        assert not fit_mixture(documents_df, groups=1, clusters=2, max_passes=1).settled
    assert fit_mixture(documents_df, groups=1, clusters=2).settled


def test_movies_without_summaries_have_no_topic(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path, [make_movie(1), make_movie(2, summary="12 34")]
    )
    expected = [(None, 2000, 2, 1.0, None, None, None)]
    assert collect_sorted_rows(estimates.summary_topics(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        estimates.score_imputation,
        estimates.genre_imputation,
        estimates.director_decade_effects,
        estimates.movie_segments,
        estimates.summary_topics,
    ],
)
def test_empty_catalogue_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []

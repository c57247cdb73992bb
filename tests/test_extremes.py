"""Tests that rows with extreme values do not cause job failures."""

from datetime import date, datetime

from reeltally.queries.catalogue import genre_stats_refresh
from reeltally.queries.load_tests import request_peak_concurrency
from reeltally.queries.reports import decade_trend, genre_stats
from tests.support import make_movie, collect_sorted_rows, write_catalogue, write_tables

MAX_LONG = 2**63 - 1


def test_count_overflow_preserves_mean_and_returns_null_total(spark, tmp_path):
    movies = [
        make_movie(n, rating_count=str(MAX_LONG), genres="A")
        for n in (MAX_LONG, -MAX_LONG - 1)
    ]
    data_dir = write_catalogue(tmp_path, movies)
    assert collect_sorted_rows(decade_trend(spark, data_dir)) == [
        (2000, 2, 7.0, MAX_LONG)
    ]
    assert collect_sorted_rows(genre_stats(spark, data_dir)) == [("A", 2, 7.0, None, 1)]


def test_handles_min_and_max_update_timestamps(spark, tmp_path):
    updates = [
        {"update_id": update_id, "fetched_at": fetched_at, **make_movie(1, genres="A")}
        for update_id, fetched_at in enumerate([datetime.min, datetime.max])
    ]
    data_dir = write_tables(tmp_path, movie_rows=[], movie_updates=updates)
    months = [
        row[0] for row in collect_sorted_rows(genre_stats_refresh(spark, data_dir))
    ]
    assert months == [date(1, 1, 1), date(9999, 12, 1)]


def test_handles_huge_infinite_and_nan_durations(spark, tmp_path):
    common_fields = {"test_id": 1, "finished_at": datetime(1969, 1, 1)}
    durations = [1e308, 1e13, float("inf"), float("nan")]
    requests = [
        {"request_id": n, "duration_seconds": d, **common_fields}
        for n, d in enumerate(durations)
    ]
    data_dir = write_tables(tmp_path, load_tests=[], load_requests=requests)
    assert collect_sorted_rows(request_peak_concurrency(spark, data_dir)) == [
        (1, 2, datetime.min, None)
    ]

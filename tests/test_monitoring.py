"""Tests that monitoring reports detect injected anomalies, using manually verified values."""

from datetime import datetime, timedelta

import pytest

from reeltally.queries.benchmarks import bench_break_even
from reeltally.queries.exports import movie_csv_gaps
from reeltally.queries.load_tests import load_latency_drift
from tests.awkward import HEADER
from tests.support import collect_sorted_rows, write_tables


def test_export_with_missing_titles_is_an_outlier(spark, tmp_path):
    files = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.csv",
            "content": f"{HEADER}\n" + record * 100,
        }
        for file_id, record in enumerate(["1,Title\n", "2, \n", ""])
    ]
    missing_rates_df = movie_csv_gaps(spark, write_tables(tmp_path, movie_files=files))
    assert collect_sorted_rows(missing_rates_df.filter("z_score IS NOT NULL")) == [
        (0, "title", 100, 0, 0.0, 50.0, pytest.approx(-10)),
        (1, "title", 100, 100, 100.0, 50.0, pytest.approx(10)),
    ]


def test_break_even_requires_beating_baseline_in_most_trials(spark, tmp_path):
    trials = [
        {0: 8.0, 1: 16.0, 2: 4.0, 4: 4.0},
        {0: 8.0, 1: 16.0, 2: 16.0, 4: 1.0},
        {1: 0.1},
    ]
    timings = [
        {
            "record_id": trial_id * 10 + executors,
            "trial_id": trial_id,
            "workload": "genres",
            "executors": executors,
            "runs_seconds": [seconds, None],
        }
        for trial_id, seconds_by_executors in enumerate(trials)
        for executors, seconds in seconds_by_executors.items()
    ]
    assert collect_sorted_rows(
        bench_break_even(spark, write_tables(tmp_path, bench_timings=timings * 2))
    ) == [
        ("genres", executors, 2, wins, pytest.approx(speedup), 4)
        for executors, wins, speedup in [(1, 0, 0.5), (2, 1, 1.0), (4, 2, 4.0)]
    ]


def test_latency_drift_ignores_failures_and_requires_two_distinct_timestamps(
    spark, tmp_path
):
    start = datetime(2025, 1, 1)
    load_tests = [
        {"test_id": test_id, "url": "/ping", "started_at": start}
        for test_id in (1, 2, 3)
    ]
    outcomes = [
        (1, 1, 200, 1.0),
        (1, 2, 200, 1.5),
        (1, 3, 200, 2.0),
        (1, 4, None, 30.0),
    ]
    outcomes += [
        (1, 5, 200, float("nan")),
        (2, 1, 200, 1.0),
        (2, 1, 200, 3.0),
        (9, 1, 200, 1.0),
    ]
    requests = [
        {
            "request_id": request_id,
            "test_id": test_id,
            "finished_at": start + timedelta(minutes=minute),
            "status": status,
            "duration_seconds": seconds,
        }
        for request_id, (test_id, minute, status, seconds) in enumerate(outcomes)
    ]
    data_dir = write_tables(
        tmp_path, load_tests=load_tests, load_requests=requests + requests[:1]
    )
    assert collect_sorted_rows(load_latency_drift(spark, data_dir)) == [
        pytest.approx((1, "/ping", 3, 1.5, 0.5, 1.0)),
        (2, "/ping", 2, 2.0, None, None),
    ]

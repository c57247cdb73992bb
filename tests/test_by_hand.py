"""Tests for reports on small synthetic datasets against hand-computed results."""

from datetime import datetime, timedelta

import pytest

from reeltally.queries import benchmarks, catalogue, exports, load_tests
from reeltally.sources.result_records import format_marker_line
from tests.awkward import BOM, HEADER, START
from tests.support import (
    assert_matches_sql,
    make_movie,
    collect_sorted_rows,
    write_tables,
)


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def load_test(test_id):
    config = {
        "url": "u",
        "planned_requests": 1200,
        "concurrency": 4,
        "timeout_seconds": 5.0,
    }
    return {"test_id": test_id, "started_at": START, **config}


def make_request(request_id, end_offset, status=200, duration=0.25, test_id=1):
    outcome = {
        "finished_at": timestamp_at(end_offset),
        "status": status,
        "duration_seconds": duration,
    }
    return {"request_id": request_id, "test_id": test_id, **outcome}


def make_log_rows(*contents):
    return [
        {"file_id": n, "file_name": "a.log", "content": log}
        for n, log in enumerate(contents)
    ]


def test_load_test_summary_and_progress(spark, tmp_path):
    # Ten requests finish per second, every fourth is a slow failure, and three are duplicated.
    rows = [
        make_request(n, n / 10, *((200, 0.25) if n % 4 else (503, 1.25)))
        for n in range(1, 1101)
    ]
    tests = [load_test(1), load_test(2)]
    data_dir = write_tables(
        tmp_path, load_tests=tests, load_requests=rows[::-1] + rows[:3]
    )
    assert collect_sorted_rows(load_tests.load_test_summary(spark, data_dir)) == [
        (1, "u", 1200, 4, 1100, 825, 275, 110.0, 10.0, 0.5),
        (2, "u", 1200, 4, 0, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert collect_sorted_rows(load_tests.load_test_progress(spark, data_dir)) == [
        (1, 500, 1200, 375, 50.0),
        (1, 1000, 1200, 750, 100.0),
        (1, 1100, 1200, 825, 110.0),
    ]


def test_classifies_failure_causes(spark, tmp_path):
    outcomes = [
        (None, 5.0),
        (None, 6.0),
        (None, 4.5),
        (404, 1.0),
        (500, 2.0),
        (200, 9.0),
    ]
    rows = [make_request(n, n, *outcome) for n, outcome in enumerate(outcomes)]
    data_dir = write_tables(tmp_path, load_tests=[load_test(1)], load_requests=rows)
    assert collect_sorted_rows(load_tests.load_failure_causes(spark, data_dir)) == [
        ("u", "client_error", 1, 1, 1.0, 0.2),
        ("u", "no_connection", 1, 1, 4.5, 0.2),
        ("u", "server_error", 1, 1, 2.0, 0.2),
        ("u", "timeout", 2, 1, 5.5, 0.4),
    ]


def test_detects_latency_change_point(spark, tmp_path):
    durations_by_test = {1: [2.0] * 25 + [0.5] * 35, 2: [0.1] * 50, 3: [1.0] * 39}
    rows = [
        make_request(
            100 * test_id + start_offset,
            start_offset + duration,
            200,
            duration,
            test_id,
        )
        for test_id, durations in durations_by_test.items()
        for start_offset, duration in enumerate(durations)
    ]
    rows += [make_request(1, 1, 500, 99.0), make_request(2, 1, 200, 0.0, 3), rows[0]]
    data_dir = write_tables(
        tmp_path, load_tests=map(load_test, (1, 2, 3, 4)), load_requests=rows
    )
    assert collect_sorted_rows(load_tests.load_scale_out_job(spark, data_dir)) == [
        (1, "u", 60, 25, 25.0, 2.0, 0.5, 4.0),
        pytest.approx((2, "u", 50, 20, 20.0, 0.1, 0.1, 1.0)),
        (3, "u", 39, None, None, None, None, None),
        (4, "u", 0, None, None, None, None, None),
    ]


def test_speedups_and_amdahl_fractions(spark, tmp_path):
    runs = [
        (0, [3.0, 1.0]),
        (1, [99.0]),
        (1, [12.0, 4.0]),
        (2, [5.0]),
        (4, [10.0]),
        (8, [0.5]),
    ]
    timings = [
        {
            "record_id": n,
            "trial_id": 1,
            "engine": "e",
            "executors": executors,
            "runs_seconds": durations,
        }
        for n, (executors, durations) in enumerate(runs)
    ]
    data_dir = write_tables(tmp_path, bench_timings=timings)
    speedups_df = benchmarks.bench_speedup(spark, data_dir).select(
        "executors", "speedup"
    )
    assert collect_sorted_rows(speedups_df) == [
        (0, 1.0),
        (1, 0.25),
        (2, 0.4),
        (4, 0.2),
        (8, 4.0),
    ]
    assert collect_sorted_rows(benchmarks.bench_amdahl(spark, data_dir)) == [
        (1, 2, 1.6, 0.8, 0.75, 1.6),
        (1, 4, 0.8, 0.2, 0.0, 1.0),
        (1, 8, 16.0, 2.0, 1.0, 8.0),
    ]


def test_groups_alerts_with_numbers_masked(spark, tmp_path):
    files = make_log_rows(
        "25/01/01 00:00:01 WARN Pool: lost 3 of 12\n25/01/01 00:00:09 WARN Pool: lost 1 of 9\n",
        "25/01/01 00:00:05 WARN Pool: lost 2 of 4\r\n25/01/01 00:00:06 INFO Pool: fine",
    )
    first_seen = datetime(2025, 1, 1, 0, 0, 1)
    last_seen = datetime(2025, 1, 1, 0, 0, 9)
    actual = collect_sorted_rows(
        benchmarks.log_alert_patterns(spark, write_tables(tmp_path, bench_files=files))
    )
    assert actual == [("WARN", "Pool: lost # of #", 3, 2, first_seen, last_seen)]


def test_recovers_run_times_from_progress_lines(spark, tmp_path):
    def make_marker_line(*seconds):
        return format_marker_line({"runs_seconds": seconds})

    cases = {
        "": ([], None, "no_runs"),
        f"Run 1: 2 s\nrun 1: 2. s\nrun 1: 2 s \n{make_marker_line(2)}": (
            [],
            None,
            "no_runs",
        ),
        BOM
        + "run 1: 9 s\nrun 2: 9 s\rrerun 01: 3 s\r\npass 11: 0 s": (
            [3, 0],
            1.5,
            "recovered",
        ),
        f"pass 2: 1.5 s\npass 3: 2.5 s\n{make_marker_line(1.5001, 2.5)}": (
            [1.5, 2.5],
            2,
            "confirmed",
        ),
        f"run 1: 1.5 s\n{make_marker_line(1.5002)}": ([1.5], 1.5, "conflict"),
        f"run 1: 1.5 s\n{make_marker_line(1.5, 1.5)}": ([1.5], 1.5, "conflict"),
        f"run 1: 1.5 s\n{make_marker_line(None)}": ([1.5], 1.5, "conflict"),
    }
    data_dir = write_tables(tmp_path, bench_files=make_log_rows(*cases))
    recovered_df = benchmarks.bench_run_recovery(spark, data_dir)
    assert [row[2:] for row in collect_sorted_rows(recovered_df)] == list(
        cases.values()
    )
    assert_matches_sql(recovered_df, data_dir, "bench_run_recovery")


def test_audits_csv_exports(spark, tmp_path):
    export_csv = f'{HEADER}\n1,"two\nlines"{"," * 9}\n2,short\n{"," * 11}\n'
    contents = [export_csv, "a,b\n1,2\n", export_csv, ""]
    files = [{"file_id": n, "content": content} for n, content in enumerate(contents)]
    assert collect_sorted_rows(
        exports.movie_csv_audit(spark, write_tables(tmp_path, movie_files=files))
    ) == [
        (0, True, 3, 1, 1, 1, None),
        (1, False, 1, 0, 0, 0, None),
        (2, True, 3, 1, 1, 1, 0),
        (3, False, 0, 0, 0, 0, None),
    ]


def test_tracks_movie_history_across_out_of_order_updates(spark, tmp_path):
    fetches = [(10, "7.0", "A"), (40, "7.0", "B"), (20, "7", "A"), (30, "8.0", "A")]
    updates = [
        {
            "update_id": n,
            "fetched_at": timestamp_at(offset),
            **make_movie(1, rating_score=score, genres=genres),
        }
        for n, (offset, score, genres) in enumerate(fetches)
    ]
    data_dir = write_tables(tmp_path, movie_updates=updates + updates[:1])
    assert collect_sorted_rows(catalogue.movie_score_history(spark, data_dir)) == [
        (1, 1, 7.0, timestamp_at(10), timestamp_at(30), 2),
        (1, 2, 8.0, timestamp_at(30), timestamp_at(40), 1),
        (1, 3, 7.0, timestamp_at(40), None, 1),
    ]
    changes = collect_sorted_rows(
        catalogue.movie_field_changes(spark, data_dir).filter("changes > 0")
    )
    assert changes == [("genres", 3, 1, 1 / 3), ("rating_score", 3, 2, 2 / 3)]

"""Test that streaming jobs match batch results in any arrival order and recover from failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reeltally.queries import streams
from reeltally.sources.batch_table import BatchTable, Layout
from reeltally.streaming.benchmarks import Speedups
from reeltally.streaming.catalogue import DecadeLeaders, MovieIngest
from reeltally.streaming.deliveries import first_deliveries
from reeltally.streaming.load_tests import OutageSessions
from tests import awkward
from tests.awkward import HEADER, START
from tests.support import (
    assert_matches_sql,
    finished_stages,
    make_movie,
    collect_sorted_rows,
    settings,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    streams.stream_movie_ingest: "movie_files",
    streams.stream_decade_top3: "movie_updates",
    streams.stream_missing_monitor: "movie_updates",
    streams.stream_word_count: "text_lines",
    streams.stream_request_windows: "load_requests",
    streams.stream_outage_sessions: "load_requests",
    streams.stream_bench_speedup: "bench_files",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def append_and_process(job, base_dir, *rows):
    """Append one file to the job's source table, process pending input and return the result."""
    return job.catch_up(write_tables(base_dir / "data", **{job.table: rows}))


@pytest.mark.parametrize("query", SOURCE_TABLE_BY_JOB)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, tmp_path, monkeypatch, query
):
    table_name = SOURCE_TABLE_BY_JOB[query]
    output_dir = str(tmp_path / "job")
    rows = awkward.generate_tables()[table_name]
    original_append = BatchTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("the machine is gone")

    data_dir = write_tables(tmp_path / "data", **{table_name: rows[0::3]})
    assert_matches_sql(query(spark, data_dir, output_dir), data_dir, query.__name__)

    write_tables(data_dir, **{table_name: rows[1::3]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(BatchTable, "append", append_and_crash)
        query(spark, data_dir, output_dir)

    write_tables(data_dir, **{table_name: rows[2::3]})
    assert_matches_sql(query(spark, data_dir, output_dir), data_dir, query.__name__)


@pytest.mark.parametrize("reserve", [4, 1000])
def test_leaderboard_replaces_demoted_or_removed_movies(
    spark, tmp_path, monkeypatch, reserve
):
    job = DecadeLeaders(spark, str(tmp_path / "job"))
    job.reserve = reserve
    if reserve > 5:
        monkeypatch.setattr(
            BatchTable, "read", lambda table: pytest.fail("read all movies")
        )

    def ingest_and_rank(*updates):
        rows = [
            {"update_id": update_id, "fetched_at": START, **movie}
            for update_id, movie in updates
        ]
        return [
            row[2]
            for row in collect_sorted_rows(append_and_process(job, tmp_path, *rows))
        ]

    assert ingest_and_rank(
        *((n, make_movie(n, rating_score=str(n))) for n in range(1, 6))
    ) == [5, 4, 3]
    assert ingest_and_rank(
        (9, make_movie(4, rating_score="9")), (0, make_movie(5, year="1900"))
    ) == [4, 5, 3]
    assert ingest_and_rank((10, make_movie(4, rating_score="0.5"))) == [5, 3, 2]
    assert ingest_and_rank(
        (11, make_movie(5, rating_score="10", rating_count="999"))
    ) == [3, 2, 1]
    assert ingest_and_rank((12, make_movie(3, rating_score="10", year="2010"))) == [
        2,
        1,
        4,
        3,
    ]


def test_dedup_of_late_duplicate_reads_only_dates_in_batch(spark, tmp_path):
    def deduplicate_ids(batch_df, batch_no):
        date_col = F.date_from_unix_date((F.col("id") / 1000).cast("int"))
        with first_deliveries(
            batch_df, batch_no, "id", date_col, str(tmp_path)
        ) as deduplicated_df:
            return [row.id for row in deduplicated_df.collect()]

    for batch_no in range(4):
        assert (
            len(
                deduplicate_ids(
                    spark.range(5000 * batch_no, 5000 * (batch_no + 1)), batch_no
                )
            )
            == 5000
        )
    with finished_stages(spark) as stages:
        assert deduplicate_ids(
            spark.sql("VALUES 7L, 19999L, 20000L AS batch(id)"), 4
        ) == [20_000]
    assert sum(stage.inputRecords() for stage in stages) < 2100


def test_read_near_prunes_files_by_key_range(spark, tmp_path):
    layout = Layout.by_ranges_of("id")
    table = BatchTable(spark, str(tmp_path), "id bigint", lambda df: df, 2, layout)
    for batch_no in range(4):
        table.append(spark.range(4096 * batch_no, 4096 * (batch_no + 1)))
    pruned_df = table.read_near(spark.range(5, 16_006, 16_000))
    assert collect_sorted_rows(pruned_df) == [(5,), (16_005,)]
    assert (len(pruned_df.inputFiles()), len(table.read().inputFiles())) == (2, 16)


def test_late_failed_request_merges_two_sessions(spark, tmp_path):
    job = OutageSessions(spark, str(tmp_path / "job"))

    def make_timestamp(offset_seconds):
        return START + timedelta(seconds=offset_seconds)

    def ingest_failures(*seconds):
        rows = [
            {"request_id": n, "test_id": 1, "finished_at": make_timestamp(n)}
            for n in seconds
        ]
        return [
            row[1:4]
            for row in collect_sorted_rows(append_and_process(job, tmp_path, *rows))
        ]

    assert ingest_failures(0, 1, 11, 12, 13, 30) == [
        (make_timestamp(11), make_timestamp(13), 3)
    ]
    assert (
        ingest_failures()
        == ingest_failures(12, 12)
        == [(make_timestamp(11), make_timestamp(13), 3)]
    )
    assert ingest_failures(6) == [(make_timestamp(0), make_timestamp(13), 6)]


def test_late_export_replaces_movie_and_invalid_records_are_quarantined(
    spark, tmp_path
):
    job = MovieIngest(spark, str(tmp_path / "job"))
    append_and_process(
        job,
        tmp_path,
        {"file_id": 9, "content": f"{HEADER}\n1,Later,,2000,7\n2,Two,,2000,7"},
    )
    earlier_export = {
        "file_id": 3,
        "content": f"{HEADER}\n1,Earlier,,2000,7\n2,Ancient,,1700,7",
    }
    assert collect_sorted_rows(
        append_and_process(job, tmp_path, earlier_export).select("title")
    ) == [("Earlier",), ("Two",)]
    invalid_df = job.invalid.read().select("file_id", "record_no", "year", "reason")
    assert collect_sorted_rows(invalid_df) == [(3, 2, "1700", "year_out_of_range")]


def test_late_baseline_updates_speedups_and_malformed_files_are_quarantined(
    spark, tmp_path
):
    job = Speedups(spark, str(tmp_path / "job"))

    def make_result_file(file_id, executors, seconds):
        content = f'{{"executors": {executors}, "average_seconds": {seconds}}}'
        return {
            "file_id": file_id,
            "trial_id": 1,
            "file_name": "r.json",
            "content": content,
        }

    def ingest_results(*files):
        return collect_sorted_rows(
            append_and_process(job, tmp_path, *files).select(
                "baseline_file_id", "speedup"
            )
        )

    assert ingest_results(
        make_result_file(1, 2, 2.0), make_result_file(2, 0, "garbled")
    ) == [(None, None)]
    assert ingest_results(make_result_file(8, 0, 6.0)) == [(8, 3.0)]
    assert ingest_results(make_result_file(5, 0, 1.0)) == [(8, 3.0)]
    assert collect_sorted_rows(job.rejected.read()) == [(2, 1, "r.json", "bad_json")]

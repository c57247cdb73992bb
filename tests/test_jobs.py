"""End-to-end CLI tests for jobs that read raw files. All file contents are synthetic."""

import json
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from reeltally import cli
from reeltally.jobs import analysis, genre_benchmark, genre_refresh
from reeltally.jobs.catalogue_store import CatalogueStore
from reeltally.queries.catalogue import genre_stats_refresh
from reeltally.queries.inputs import read_cleaned_movies
from reeltally.queries.registry import QUERIES
from reeltally.sources.result_records import RESULT_MARKER, format_marker_line
from reeltally.sources.tables import MOVIE_FIELDS, read_table
from reeltally.sources.versions import get_current_path, publish, read_published
from tests import awkward
from tests.awkward import BOM, HEADER
from tests.support import (
    assert_matches_sql,
    make_movie,
    collect_sorted_rows,
    write_catalogue,
    write_tables,
)

EXPORT_CSV = f'''{HEADER}
1,A,,1994,9.7,5000,10,drama/crime,US,X,"line1
line2 ""q"""
1,A again,,1994,9.6,4000,10,drama,US,X,s
2,B,  ,1999,8.0,999,,drama / action/,,,
3,C,o,2001,7.0,,5,Unknown,UK,Y,s
4,D,o,2005,,3000,5,drama/drama,UK,Y,s
5,,o,2005,5.5,3000,5,\tcomedy,UK,Y,s
6,   ,o,1700,5.5,3000,5,comedy,UK,Y,s
7,G,o,2011,11,3000,5,comedy/comedy,UK,Y,s
8,H,o,2011,6.05,3000,5,comedy/comedy,UK,Y,s
9,I,o,2012,6.05,1500.7,5,NA,UK,Y,s
'''


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def write_files(directory, contents) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_published_rows(spark, path):
    return collect_sorted_rows(read_published(spark, str(path)))


def read_published_json(spark, path):
    part_files = Path(get_current_path(spark, str(path))).glob("*.json")
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]


def test_cleaning_job(spark, run, tmp_path):
    stdout = run("clean", write_files(tmp_path / "in", {"a.csv": EXPORT_CSV}), tmp_path)
    inferred_types = dict(re.findall(r"-- (\w+): (\w+)\n", stdout))
    assert {
        "year": "int",
        "rating_count": "double",
        "title": "string",
    }.items() <= inferred_types.items()
    assert "year: integer" in stdout
    report = {
        row[:2]: row[2] for row in read_published_rows(spark, tmp_path / "report")
    }
    assert len(report) == 45
    assert [report["rows", metric] for metric in ("before", "after", "removed")] == [
        10,
        7,
        3,
    ]
    assert [report[name, "missing"] for name in MOVIE_FIELDS] == [
        0,
        2,
        3,
        0,
        1,
        1,
        1,
        0,
        1,
        1,
        1,
    ]
    assert (report["year", "min"], report["rating_count", "count"]) == (1700, 6)
    assert read_published_rows(spark, tmp_path / "movies")[:2] == [
        (
            1,
            "A",
            "未知",
            1994,
            9.7,
            5000,
            10,
            "drama/crime",
            "US",
            "X",
            'line1\nline2 "q"',
        ),
        (
            2,
            "B",
            "  ",
            1999,
            8.0,
            999,
            None,
            "drama / action/",
            "未知",
            "未知",
            "暂无简介",
        ),
    ]


def test_analysis_job(spark, run, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.csv": EXPORT_CSV, "resent.csv": EXPORT_CSV}
    )
    stdout = run("analyse", source, tmp_path)
    for name in analysis.REPORTS:
        assert f"{name}: {get_current_path(spark, str(tmp_path / name))}\n+-" in stdout
    assert f"Published {get_current_path(spark, str(tmp_path / 'movies'))}" in stdout
    assert collect_sorted_rows(spark.sql("SELECT movie_id FROM movies")) == [
        (1,),
        (2,),
        (3,),
        (8,),
        (9,),
    ]
    assert read_published_rows(spark, tmp_path / "genre_stats") == [
        ("NA", 1, 6.05, 1500, 4),
        ("action", 1, 8.0, 999, 3),
        ("comedy", 1, 6.05, 6000, 5),
        ("crime", 1, 9.7, 5000, 2),
        ("drama", 2, 8.85, 5999, 1),
    ]
    assert read_published_rows(spark, tmp_path / "decade_trend") == [
        (1990, 2, 8.85, 3000),
        (2000, 1, 7.0, 0),
        (2010, 2, 6.05, 2250),
    ]
    assert [row[2] for row in read_published_rows(spark, tmp_path / "top_rated")] == [
        "A",
        "H",
        "I",
    ]
    top_by_decade = [
        row[:3] for row in read_published_rows(spark, tmp_path / "decade_top3")
    ]
    assert top_by_decade == [(1990, 1, 1), (2010, 1, 8), (2010, 2, 9)]
    top_margin_row = read_published_rows(spark, tmp_path / "above_decade_avg")[0]
    assert top_margin_row == (1, 1, "A", 1994, 1990, 9.7, 8.85, 0.85, 5000)


def test_csv_directory_and_archive_produce_same_reports(spark, awkward_dir, tmp_path):
    files = {
        f"{row['file_id']:03}.csv": row["content"]
        for row in awkward.generate_tables()["movie_files"]
    }
    summary_df = analysis.run(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_matches_sql(summary_df, awkward_dir, "movie_analysis_job")


def test_resolves_columns_by_header(run, tmp_path):
    header = ",".join(["link", *reversed(MOVIE_FIELDS)])
    files = {
        "reversed.csv": f"{header}\nx,,,,,,,8.5,1994,,Found,1\n",
        "few.csv": "title\nA\n",
    }
    source = write_files(tmp_path, files)
    query = "SELECT title, year FROM movies"
    assert "|Found|1994|" in run("sql", f"{source}/reversed.csv", query, "--by-header")
    with pytest.raises(
        SparkRuntimeException, match="few.csv lacks the columns movie_id"
    ):
        run("sql", f"{source}/few.csv", query, "--by-header")


ARBITRARY_SCHEMA_FILES = {
    "any.csv": 'id,a.b,,ID,note\n1,2.5,3000000000,,7\n2,-3,4,," "\n',
    "turned.csv": "note,id\nx,6\n",
}


def test_convert_infers_schema_for_arbitrary_columns(spark, run, tmp_path):
    run(
        "convert",
        write_files(tmp_path / "in", ARBITRARY_SCHEMA_FILES),
        tmp_path / "table",
    )
    converted_df = read_published(spark, str(tmp_path / "table"))
    assert converted_df.columns == ["id", "a.b", "_c2", "_c3", "note"]
    assert [dtype for _, dtype in converted_df.dtypes] == [
        "int",
        "double",
        "bigint",
        "string",
        "string",
    ]
    assert collect_sorted_rows(converted_df) == [
        (1, 2.5, 3000000000, None, "7"),
        (2, -3.0, 4, None, " "),
        (6, None, None, None, "x"),
    ]


def test_profile_uses_per_file_headers(spark, run, tmp_path):
    run("profile", write_files(tmp_path / "in", ARBITRARY_SCHEMA_FILES), tmp_path)
    assert read_published_rows(spark, tmp_path / "profile") == [
        ("ID", 1, 2, 2, 100.0, "string", 0, None, None, None, None),
        (
            "a.b",
            1,
            2,
            0,
            0.0,
            "double",
            2,
            -0.25,
            pytest.approx(5.5 / 2**0.5),
            -3.0,
            2.5,
        ),
        ("id", 2, 3, 0, 0.0, "int", 3, 3.0, pytest.approx(7**0.5), 1.0, 6.0),
        ("note", 2, 3, 1, 33.33, "string", 1, 7.0, None, 7.0, 7.0),
    ]


@pytest.mark.parametrize("command", ["profile", "convert"])
def test_rejects_files_without_header(run, tmp_path, command):
    with pytest.raises(ValueError, match="no CSV file with a header"):
        run(command, write_files(tmp_path / "in", {"blank.csv": "\n"}), tmp_path)


def test_benchmark_job_matches_pandas_and_emits_result_record(spark, run, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": EXPORT_CSV})
    pdf = pd.read_csv(f"{source}/a.csv", keep_default_na=False, na_values=[""])
    pdf = pdf.dropna(subset=["rating_score", "genres"]).drop_duplicates("movie_id")
    pdf = pdf.assign(genre=pdf.genres.str.split(" */ *")).explode("genre")
    groups = pdf[~pdf.genre.isin(["", "Unknown"])].groupby("genre")
    expected = [
        (name, g.movie_id.nunique(), g.rating_score.mean()) for name, g in groups
    ]
    expected.sort(key=lambda row: row[1:], reverse=True)
    assert genre_benchmark.query(spark, source).collect() == list(
        map(pytest.approx, expected)
    )

    stdout = run("benchmark", source, "--runs", 2, "--output", tmp_path / "record")
    record = json.loads(stdout.splitlines()[0].removeprefix(RESULT_MARKER))
    assert (record["engine"], record["result_rows"]) == ("pyspark", len(expected))
    assert record["average_seconds"] == pytest.approx(sum(record["runs_seconds"]) / 2)
    assert read_published_json(spark, tmp_path / "record") == [record]


def test_summary_job(spark, run, tmp_path):
    def make_record(executors, seconds):
        return {"engine": "群集", "executors": executors, "average_seconds": seconds}

    files = {
        "partial/two.log": format_marker_line(make_record(2, 1.0)),
        "partial/crashed.log": "no result",
    }
    for trial, seconds in {
        "faster": (5.0, 10.0, 6.25),
        "slower": (0.5, 4.0, 5.0),
    }.items():
        baseline, one_executor, two_executors = (
            make_record(*timing) for timing in enumerate(seconds)
        )
        files[f"{trial}/baseline.JSON"] = BOM + json.dumps(baseline, indent=2)
        files[f"{trial}/one.log"] = (
            f"{format_marker_line(make_record(1, 99.0))}\r\n{format_marker_line(one_executor)}\r\n"
        )
        files[f"{trial}/two.log"] = (
            f"starting\n{format_marker_line(two_executors)}\n{RESULT_MARKER}{{cut off"
        )
    run("summarise", write_files(tmp_path / "in", files), tmp_path)

    summaries = sorted(
        read_published_json(spark, tmp_path / "summaries"), key=lambda s: s["trial_id"]
    )
    metrics = ("speedup_1_to_2", "parallel_fraction", "amdahl_speedup")
    assert [[s[name] for name in metrics] for s in summaries] == [
        [1.6, 0.75, 1.6],
        [0.8, 0, 1],
    ]
    assert summaries[0]["results"][2] == {**make_record(2, 6.25), "speedup": 0.8}
    (incomplete,) = read_published_json(spark, tmp_path / "incomplete_trials")
    assert incomplete["trial_id"].endswith("/partial") and incomplete[
        "missing_executors"
    ] == [0, 1]
    (rejected,) = read_published_json(spark, tmp_path / "rejected_files")
    assert (rejected["file_name"], rejected["reason"]) == ("crashed.log", "no_result")


def test_summary_job_rejects_zero_byte_files(spark, run, tmp_path):
    files = {
        "a trial/crashed 1.log": "",
        "a trial/empty.json": "",
        "a trial/ok é.json": "{}",
    }
    run("summarise", write_files(tmp_path / "in", files), tmp_path)
    rejected = read_published_json(spark, tmp_path / "rejected_files")
    reasons = sorted((row["file_name"], row["reason"]) for row in rejected)
    assert reasons == [("crashed%201.log", "no_result"), ("empty.json", "bad_json")]
    assert len(read_published_json(spark, tmp_path / "incomplete_trials")) == 1


def test_compare_accepts_files_from_different_directories(spark, run, tmp_path):
    files = {
        "solo/result.json": json.dumps({"average_seconds": 5.0}),
        "logs/one.log": format_marker_line({"executors": 1, "average_seconds": 10.0}),
        "elsewhere/two.log": format_marker_line(
            {"executors": 1, "average_seconds": 6.25}
        ),
    }
    write_files(tmp_path, {**files, "crashed.log": ""})
    paths = [tmp_path / name for name in files]
    run("compare", *paths, tmp_path / "out")
    (summary,) = read_published_json(spark, tmp_path / "out" / "summaries")
    assert [result["speedup"] for result in summary["results"]] == [1.0, 0.5, 0.8]
    assert (summary["speedup_1_to_2"], summary["parallel_fraction"]) == (1.6, 0.75)
    with pytest.raises(ValueError, match="crashed.log has no usable result record"):
        run("compare", *paths[:2], tmp_path / "crashed.log", tmp_path / "out")


def test_word_count_job(spark, run, tmp_path):
    files = {"a.txt": "red fish\n\nblue  fish\n", "deeper/b.txt": "Fish,\tred fish"}
    run("count-words", write_files(tmp_path / "in", files), tmp_path / "out")
    lines = [line for text in files.values() for line in text.splitlines()]
    expected = Counter(word for line in lines for word in line.split(" "))
    assert dict(read_published_rows(spark, tmp_path / "out")) == expected


def test_cli_runs_named_queries_and_streams(spark, run, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    run("query", "top_rated", awkward_dir, "--output", tmp_path / "top")
    assert_matches_sql(
        read_published(spark, str(tmp_path / "top")), awkward_dir, "top_rated"
    )
    run(
        "query", "rejected_movie_rows", awkward_dir, "--output", tmp_path / "quarantine"
    )
    quarantine_df = read_published(spark, str(tmp_path / "quarantine"))
    assert quarantine_df.columns == ["row_no", *MOVIE_FIELDS, "reason", "kept_row_no"]
    assert "first_line_no" in run(
        "stream", "word-counts", awkward_dir, tmp_path / "words"
    )


def test_catalogue_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    store = CatalogueStore(spark, str(tmp_path))
    updates_df = read_table(spark, awkward_dir, "movie_updates")
    with pytest.raises(RuntimeError, match="initialise"):
        store.merge(updates_df)
    store.initialise(read_cleaned_movies(spark, awkward_dir))
    for batch_filter in ("update_id >= 250", "update_id < 250", "update_id >= 250"):
        store.merge(updates_df.where(batch_filter))
    merged_df = store.movies().drop(
        "original_title", "countries", "directors", "summary"
    )
    assert_matches_sql(merged_df, awkward_dir, "movie_upsert")
    null_timestamp_df = (
        store.invalid_updates().where("reason = 'null_fetched_at'").drop("reason")
    )
    assert collect_sorted_rows(null_timestamp_df) == collect_sorted_rows(
        updates_df.where("fetched_at IS NULL").distinct()
    )


def test_refresh_recomputes_only_incomplete_and_changed_months(
    spark, tmp_path, monkeypatch
):
    def make_update(update_id, month, genres):
        fetched_at = datetime(2025, month, 15)
        return {
            "update_id": update_id,
            "fetched_at": fetched_at,
            **make_movie(1, genres=genres),
        }

    def track_publish_and_fail_once(df, location):
        attempted_months.append(location[-2:])
        if len(attempted_months) == 2:
            raise OSError("the machine is gone")
        return publish(df, location)

    attempted_months = []
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(genre_refresh, "publish", track_publish_and_fail_once)
    data_dir = write_catalogue(
        tmp_path, [make_movie(1, genres="A"), make_movie(2, genres="A")]
    )
    write_tables(
        data_dir,
        movie_updates=[
            make_update(1, 1, "B"),
            make_update(2, 2, "C"),
            make_update(3, 4, "A"),
        ],
    )
    with pytest.raises(OSError, match="is gone"):
        genre_stats_refresh(spark, data_dir, output_dir)
    resumed_df = genre_stats_refresh(spark, data_dir, output_dir)
    assert attempted_months == ["01", "02", "02", "04"]
    assert_matches_sql(resumed_df, data_dir, "genre_stats_refresh")

    write_tables(data_dir, movie_updates=[make_update(4, 2, "Late")])
    corrected_df = genre_stats_refresh(spark, data_dir, output_dir)
    assert attempted_months[4:] == ["02", "04"]
    assert_matches_sql(corrected_df, data_dir, "genre_stats_refresh")

    write_tables(data_dir, movie_updates=[make_update(1, 1, "B")])
    genre_stats_refresh(spark, data_dir, output_dir)
    assert attempted_months[6:] == []

    write_tables(data_dir, movie_rows=[{"row_no": 9, **make_movie(3, genres="New")}])
    extended_df = genre_stats_refresh(spark, data_dir, output_dir)
    assert_matches_sql(extended_df, data_dir, "genre_stats_refresh")
    assert attempted_months[6:] == ["01", "02", "04"]

"""Streaming jobs that process all available input, then stop. Reuse ``output`` to resume a job."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.catalogue import NUMERIC_TYPES
from reeltally.sources.scratch import new_scratch_location
from reeltally.streaming.benchmarks import Speedups
from reeltally.streaming.catalogue import (
    DecadeLeaders,
    MissingValueMonitor,
    MovieIngest,
)
from reeltally.streaming.load_tests import OutageSessions, RequestWindows
from reeltally.streaming.words import WordCounts


def stream_movie_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming CSV exports into the cleaned movie table."""
    movies = MovieIngest(
        spark, output or new_scratch_location(spark, "ingest")
    ).catch_up(data_dir)
    return movies.select("movie_id", "file_id", "title", *NUMERIC_TYPES, "genres")


def stream_decade_top3(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top three movies per decade as updates change their rank or decade."""
    job = DecadeLeaders(spark, output or new_scratch_location(spark, "leaders"))
    return job.catch_up(data_dir).drop("year")


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a daily missing-value profile of fetched movie records."""
    return MissingValueMonitor(
        spark, output or new_scratch_location(spark, "missing")
    ).catch_up(data_dir)


def stream_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running word counts as text lines arrive."""
    return WordCounts(spark, output or new_scratch_location(spark, "words")).catch_up(
        data_dir
    )


def stream_request_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each load test's request rate, failures and latency in ten-second windows."""
    return RequestWindows(
        spark, output or new_scratch_location(spark, "periods")
    ).catch_up(data_dir)


def stream_outage_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect outages during load tests as bursts of three or more failed requests."""
    return OutageSessions(
        spark, output or new_scratch_location(spark, "outages")
    ).catch_up(data_dir)


def stream_bench_speedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join benchmark results to their trial's baseline, regardless of arrival order."""
    return Speedups(spark, output or new_scratch_location(spark, "speedups")).catch_up(
        data_dir
    )

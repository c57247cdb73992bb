"""Benchmark the genre query end to end, from reading CSV to materialising the result."""

import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.plans import exports, genres
from reeltally.plans.catalogue import BENCHMARK_RULES
from reeltally.sources.result_records import RESULT_SCHEMA, format_marker_line
from reeltally.sources.scratch import checkpoint_rows
from reeltally.sources.versions import publish


class BenchmarkResult(NamedTuple):
    """The query output of the last run and the result record covering all runs."""

    genres: DataFrame
    record: dict


def query(spark: SparkSession, source: str, by_header: bool = False) -> DataFrame:
    """Return the movie count and mean rating per genre in ``source``, by descending count."""
    raw_df = exports.read_exports(
        spark, source, by_header, fields=BENCHMARK_RULES.required
    )
    movies = exports.clean(raw_df, BENCHMARK_RULES)
    return genres.compute_counts_and_means(movies).orderBy(
        F.desc("movie_count"), F.desc("avg_rating")
    )


def run(
    spark: SparkSession,
    source: str,
    runs: int = 3,
    output: str | None = None,
    by_header: bool = False,
) -> BenchmarkResult:
    """Run the query ``runs`` times from scratch and print the result record as a marker line.

    The summary job parses that line from the log. It can also read the JSON file that is published
    when ``output`` is set.
    """
    if runs < 1:
        raise ValueError(f"a benchmark needs at least one run, not {runs}")
    durations = []
    for _ in range(runs):
        start = time.perf_counter()
        result_df = checkpoint_rows(query(spark, source, by_header))
        durations.append(time.perf_counter() - start)
    record = {
        "engine": "pyspark",
        "executors": int(spark.conf.get("spark.executor.instances", "1")),
        "runs_seconds": durations,
        "average_seconds": sum(durations) / runs,
        "result_rows": result_df.count(),
    }
    print(format_marker_line(record))
    if output:
        publish(
            spark.createDataFrame([record], RESULT_SCHEMA).coalesce(1), output, "json"
        )
    return BenchmarkResult(result_df, record)

"""Compute per-trial speedups from benchmark result files and Spark logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.plans import benchmark_files
from reeltally.sources.result_records import (
    extract_results,
    read_result_files,
    rejected_files,
)
from reeltally.sources.versions import publish, publish_table


def extract(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Read each file at ``source`` once, in full, and return its status and result record.

    Publishes ``results`` and a JSON list of ``rejected_files`` under ``output``.
    """
    results = publish_table(
        extract_results(read_result_files(spark, source)), f"{output}/results"
    )
    publish(rejected_files(results), f"{output}/rejected_files", "json")
    return results


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Summarise each trial that has a baseline, a one-executor run and a two-executor run.

    Publishes the outputs of ``extract``, plus ``summaries`` and ``incomplete_trials`` as JSON.
    Returns the summary metrics as a flat table.
    """
    return _publish_summaries(extract(spark, source, output), output)


def compare(
    spark: SparkSession, baseline: str, one: str, two: str, output: str
) -> DataFrame:
    """Compare the result files of a baseline, a one-executor run and a two-executor run.

    Each file's setup is determined by its argument position, regardless of its location. Raises
    ``ValueError`` naming the file if one has no positive average time.
    """
    setup_dfs = (
        extract_results(read_result_files(spark, path)).withColumns(
            {"trial_id": F.lit(baseline), "executors": F.lit(executors)}
        )
        for executors, path in zip(
            benchmark_files.SETUPS, (baseline, one, two), strict=True
        )
    )
    results = publish_table(reduce(DataFrame.union, setup_dfs), f"{output}/results")
    if invalid := results.filter(
        ~benchmark_files.is_comparable().eqNullSafe(True)
    ).first():
        raise ValueError(
            f"{invalid.file_id} has no usable result record ({invalid.status})"
        )
    return _publish_summaries(results, output)


def _publish_summaries(results: DataFrame, output: str) -> DataFrame:
    setups = benchmark_files.pivot_trial_setups(results)
    publish(
        benchmark_files.incomplete_trials(setups), f"{output}/incomplete_trials", "json"
    )
    summaries = benchmark_files.summarise_trials(setups)
    return benchmark_files.flatten_summaries(
        publish_table(summaries, f"{output}/summaries", "json")
    )

"""Analyses of historical benchmark timings.

A trial compares setups on one workload; 0 executors denotes its single-machine baseline. Rows with
the same ``record_id`` are duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import evaluate_once
from reeltally.functions.numbers import is_finite, integer_divide
from reeltally.functions.timings import (
    amdahl_speedup,
    array_mean,
    filter_finite,
    parallel_fraction,
)
from reeltally.operators import distribution
from reeltally.operators.cleaning import require
from reeltally.operators.ordered import SlicedWindow
from reeltally.operators.ranking import first_per_key
from reeltally.sources.result_records import RESULT_MEMBERS


def build_result_records(timings: DataFrame) -> DataFrame:
    """Return each record's finite run times and their mean, including the cold run.

    Records without a finite run time are dropped.
    """
    return (
        timings.select(
            "record_id", "engine", "executors", "runs_seconds", "result_rows"
        )
        .transform(first_per_key, ["record_id"], ["record_id"])
        .withColumn("runs_seconds", filter_finite("runs_seconds"))
        .withColumn("average_seconds", array_mean("runs_seconds"))
        .filter(F.size("runs_seconds") > 0)
        .select("record_id", *RESULT_MEMBERS)
    )


def speedups(timings: DataFrame) -> DataFrame:
    """Return the latest record per trial and setup with its speedup over the baseline, if any."""
    return (
        _get_latest_per_setup(timings)
        .select("trial_id", "executors", "record_id", "engine", "average_seconds")
        .withColumn("baseline_seconds", _trial_setup_time(executors=0))
        .withColumn("speedup", F.col("baseline_seconds") / F.col("average_seconds"))
    )


def compute_break_even(timings: DataFrame) -> DataFrame:
    """Compare each cluster size of a workload with the baselines from the same trials.

    ``wins`` counts the trials in which the cluster was faster. ``typical_speedup`` is the geometric
    mean, so 2x and 0.5x cancel out. ``break_even_executors`` is the workload's smallest cluster
    size that was faster in a majority of its trials, or null if there is none.
    """
    seconds = F.col("average_seconds")
    baseline = F.col("baseline_seconds")
    faster_size = F.when(F.col("wins") * 2 > F.col("trials"), F.col("executors"))
    return (
        _get_latest_per_setup(timings)
        .withColumn("baseline_seconds", _trial_setup_time(executors=0))
        .transform(require, ["workload", "baseline_seconds"])
        .filter(F.col("executors") >= 1)
        .groupBy("workload", "executors")
        .agg(
            F.count("*").alias("trials"),
            F.count_if(seconds < baseline).alias("wins"),
            F.exp(F.avg(F.log(baseline) - F.log(seconds))).alias("typical_speedup"),
        )
        .withColumn(
            "break_even_executors",
            F.min(faster_size).over(Window.partitionBy("workload")),
        )
    )


def compute_scaling_metrics(timings: DataFrame) -> DataFrame:
    """Compute speedup over one executor, efficiency and Amdahl fit per multi-executor setup."""
    executors = F.col("executors")
    speedup = F.col("speedup")
    return (
        _get_latest_per_setup(timings.filter(executors >= 1))
        .withColumn(
            "speedup", _trial_setup_time(executors=1) / F.col("average_seconds")
        )
        .filter((executors >= 2) & speedup.isNotNull())
        .select(
            "trial_id",
            "executors",
            "speedup",
            (speedup / executors).alias("efficiency"),
            parallel_fraction(speedup, executors).alias("parallel_fraction"),
        )
        .withColumn(
            "amdahl_speedup", amdahl_speedup(F.col("parallel_fraction"), executors)
        )
    )


def compare_cold_and_warm_runs(timings: DataFrame) -> DataFrame:
    """Compute exact median times of cold (first) and warm (later) runs per workload and setup."""
    group_keys = ["workload", "executors"]
    runs = (
        require(timings, ["workload"])
        .transform(first_per_key, ["record_id"], ["record_id"])
        .select(*group_keys, F.posexplode("runs_seconds").alias("index", "seconds"))
        .filter(is_finite(F.col("seconds")) & (F.col("seconds") > 0))
        .withColumn("phase", F.when(F.col("index") == 0, "cold").otherwise("warm"))
    )
    return (
        distribution.build_cumulative_frequencies(
            runs, [*group_keys, "phase"], "seconds"
        )
        .groupBy(*group_keys, "phase")
        .agg(F.sum("ties").alias("runs"), distribution.median().alias("median"))
        .groupBy(*group_keys)
        .pivot("phase", ["cold", "warm"])
        .agg(F.max("runs").alias("runs"), F.max("median").alias("median"))
        .select(*group_keys, "cold_runs", "warm_runs", "cold_median", "warm_median")
        .fillna(0, ["cold_runs", "warm_runs"])
        .withColumn("cold_ratio", F.col("cold_median") / F.col("warm_median"))
    )


def check_row_count_consistency(timings: DataFrame) -> DataFrame:
    """Check that all records of a trial report the same row count, so their times are comparable.

    ``odd_records`` counts the records that differ from the trial's most frequent row count.
    """
    frequencies = (
        require(timings, ["trial_id"])
        .groupBy("trial_id", "result_rows")
        .agg(F.count_distinct("record_id").alias("votes"))
    )
    checked_count = F.when(F.col("result_rows").isNotNull(), F.col("votes")).otherwise(
        0
    )
    min_rows = F.min("result_rows")
    max_rows = F.max("result_rows")
    verdict = F.when(F.sum(checked_count) < 2, "unchecked").when(
        min_rows == max_rows, "agree"
    )
    return frequencies.groupBy("trial_id").agg(
        F.sum("votes").alias("records"),
        F.sum(checked_count).alias("checked"),
        min_rows.alias("min_rows"),
        max_rows.alias("max_rows"),
        verdict.otherwise("differ").alias("verdict"),
        (F.sum(checked_count) - F.max(checked_count)).alias("odd_records"),
    )


def detect_regressions(
    timings: DataFrame, factor: float = 1.5, lookback: int = 5, min_history: int = 3
) -> DataFrame:
    """Return records slower than ``factor`` times the median of the previous ``lookback`` records.

    Records are compared within a workload and setup, once there are ``min_history`` earlier ones.
    """
    records = (
        _filter_valid_timings(require(timings, ["workload", "recorded_at"]))
        .select("record_id", "workload", "executors", "recorded_at", "average_seconds")
        .distinct()
    )
    window = SlicedWindow.of(
        records, ["workload", "executors"], ["recorded_at", "record_id"]
    )
    prior_times = F.sort_array("earlier")
    lower, upper = (
        F.get(prior_times, integer_divide(F.size(prior_times) - n, 2)) for n in (1, 0)
    )
    seconds = F.col("average_seconds")
    rolling_median = F.col("usual_seconds")
    return (
        window.preceding("earlier", "average_seconds", lookback)
        .rows.withColumn(
            "usual_seconds",
            F.when(F.size("earlier") >= min_history, (lower + upper) / 2),
        )
        .filter(seconds > factor * rolling_median)
        .select(
            *records.columns,
            rolling_median,
            (seconds / rolling_median).alias("slowdown"),
        )
    )


def fit_scaling_model(timings: DataFrame, target_executors: int = 32) -> DataFrame:
    """Fit ``time = serial + parallel / executors`` by least squares for each workload.

    Workloads that ran on only one cluster size are omitted.
    """
    seconds = F.col("average_seconds")
    inverse_executors = 1 / F.col("executors")
    predicted = F.col("serial_seconds") + F.col("parallel_seconds") / target_executors
    return (
        _filter_valid_timings(
            require(timings, ["workload"]).filter(F.col("executors") >= 1)
        )
        .select("record_id", "workload", "executors", "average_seconds")
        .distinct()
        .groupBy("workload")
        .agg(
            F.count("*").alias("records"),
            F.regr_intercept(seconds, inverse_executors).alias("serial_seconds"),
            F.regr_slope(seconds, inverse_executors).alias("parallel_seconds"),
            (F.min("executors") < F.max("executors")).alias("varied"),
        )
        .filter("varied")
        .drop("varied")
        .withColumn(f"predicted_seconds_{target_executors}", predicted)
    )


def _filter_valid_timings(timings: DataFrame) -> DataFrame:
    """Add ``average_seconds``, the mean of the finite runs, and keep rows where it is positive."""
    seconds = evaluate_once(array_mean(filter_finite("runs_seconds")))
    return timings.withColumn("average_seconds", seconds).filter(
        F.col("average_seconds") > 0
    )


def _get_latest_per_setup(timings: DataFrame) -> DataFrame:
    """Return the latest valid record per trial and executor count, so reruns take precedence."""
    valid_timings = _filter_valid_timings(require(timings, ["trial_id"]))
    return first_per_key(
        valid_timings, ["trial_id", "executors"], [F.desc("record_id")]
    )


def _trial_setup_time(executors: int) -> Column:
    """Return the trial's average time for the given executor count.

    Expects the output of ``_get_latest_per_setup``, so the window holds one row per cluster size.
    """
    seconds = F.when(F.col("executors") == executors, F.col("average_seconds"))
    return F.max(seconds).over(Window.partitionBy("trial_id"))

"""Queries over benchmark result files and timing history."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import benchmark_summary
from reeltally.plans import benchmark_files, benchmark_history
from reeltally.sources.scratch import new_scratch_location
from reeltally.sources.tables import read_table, table_path
from reeltally.sources.versions import publish_table


def bench_summary_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each trial's result files as speedups and an Amdahl estimate, saved as JSON."""
    source_path = table_path(data_dir, "bench_files")
    return benchmark_summary.run(
        spark, source_path, output or new_scratch_location(spark, "summaries")
    )


def bench_log_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the result record from each JSON file and log, and list the files without one."""
    source_path = table_path(data_dir, "bench_files")
    results = benchmark_summary.extract(
        spark, source_path, output or new_scratch_location(spark, "results")
    )
    return results.drop("file_name")


def driver_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise wall time, warnings and errors from each benchmark run's log."""
    return benchmark_files.summarise_logs(read_table(spark, data_dir, "bench_files"))


def bench_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover run times from log progress lines and validate result records against them."""
    return benchmark_files.recover_run_times(read_table(spark, data_dir, "bench_files"))


def log_alert_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring warnings and errors across benchmark runs, with numeric values masked."""
    return benchmark_files.aggregate_alert_patterns(
        read_table(spark, data_dir, "bench_files")
    )


def bench_record_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish measured run times as JSON result records and read them back."""
    records = benchmark_history.build_result_records(
        read_table(spark, data_dir, "bench_timings")
    )
    location = output or new_scratch_location(spark, "records")
    return publish_table(records, location, "json", ignoreNullFields=False)


def bench_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each setup's speedup over its trial's single-machine baseline."""
    return benchmark_history.speedups(read_table(spark, data_dir, "bench_timings"))


def bench_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest cluster that usually outperforms a single machine for each workload."""
    return benchmark_history.compute_break_even(
        read_table(spark, data_dir, "bench_timings")
    )


def bench_amdahl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling speedup, efficiency and parallel fraction for any executor count."""
    return benchmark_history.compute_scaling_metrics(
        read_table(spark, data_dir, "bench_timings")
    )


def bench_cold_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median cold and warm run times, which an overall average would conflate."""
    return benchmark_history.compare_cold_and_warm_runs(
        read_table(spark, data_dir, "bench_timings")
    )


def bench_result_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all setups in a trial returned the same row count."""
    return benchmark_history.check_row_count_consistency(
        read_table(spark, data_dir, "bench_timings")
    )


def bench_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect performance regressions against recent records of the same workload and setup."""
    return benchmark_history.detect_regressions(
        read_table(spark, data_dir, "bench_timings")
    )


def bench_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Amdahl's law to each workload's history and predict its run time on 32 executors."""
    return benchmark_history.fit_scaling_model(
        read_table(spark, data_dir, "bench_timings")
    )

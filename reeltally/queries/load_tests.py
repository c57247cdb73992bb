"""Reports on HTTP load tests."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import load_tests
from reeltally.queries.inputs import read_tests_and_requests
from reeltally.sources.tables import read_table


def load_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise successes, failures, total time, request rate and mean latency per test."""
    return load_tests.summarise_tests(*read_tests_and_requests(spark, data_dir))


def load_test_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test's running totals every 500 completed requests and at the last request."""
    return load_tests.compute_progress(*read_tests_and_requests(spark, data_dir))


def load_test_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile planned and recorded request counts, reporting unlisted tests and duplicates."""
    return load_tests.reconcile_requests(*read_tests_and_requests(spark, data_dir))


def load_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, failure rate and latency per target and concurrency level."""
    return load_tests.compute_capacity_curve(*read_tests_and_requests(spark, data_dir))


def load_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each target's failures as timeouts, connection failures or error statuses."""
    return load_tests.summarise_failure_causes(
        *read_tests_and_requests(spark, data_dir)
    )


def load_latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency drift of successful requests over the course of each test."""
    return load_tests.fit_latency_drift(*read_tests_and_requests(spark, data_dir))


def load_scale_out_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each test's latency change point and the speedup after it."""
    return load_tests.detect_latency_change_points(
        *read_tests_and_requests(spark, data_dir)
    )


def request_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of in-flight requests observed in each test."""
    return load_tests.compute_peak_concurrency(
        *read_tests_and_requests(spark, data_dir)
    )


def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per test, separately for successful and failed requests."""
    return load_tests.compute_latency_percentiles(
        read_table(spark, data_dir, "load_requests")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per target across all its tests."""
    return load_tests.estimate_latency_percentiles(
        *read_tests_and_requests(spark, data_dir)
    )

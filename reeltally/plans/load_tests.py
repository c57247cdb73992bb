"""Analysis of HTTP load tests and their requests.

Rows with the same ``request_id`` are duplicates and count once. A single soak test can heavily
skew the data, so none of these plans shuffles all of a test's requests into one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import is_finite
from reeltally.functions.times import (
    MICROS_PER_SECOND,
    from_micros,
    micros_between,
    seconds_between,
    to_micros,
)
from reeltally.operators import distribution
from reeltally.operators.intervals import compute_peak_overlap
from reeltally.operators.ordered import SlicedWindow
from reeltally.operators.skew import join_lookup

# Approximate percentiles have a relative rank error of at most 1/accuracy.
_QUANTILE_ACCURACY = 4000


def is_ok() -> Column:
    """Return whether the request has a 2xx status. A null status (no response) is a failure."""
    return F.col("status").between(200, 299).eqNullSafe(True)


def summarise_tests(tests: DataFrame, requests: DataFrame) -> DataFrame:
    """Return successes, failures, total time, request rate and mean latency per row of ``tests``.

    Metrics are zero for a test without requests. The rate is also zero unless the total time is
    positive.
    """
    total_seconds = F.col("total_seconds")
    return (
        _join_request_totals(tests, requests, "left")
        .fillna(0, ["completed", "ok", "total_seconds"])
        .select(
            "test_id",
            "url",
            "planned_requests",
            "concurrency",
            "completed",
            "ok",
            (F.col("completed") - F.col("ok")).alias("failed"),
            "total_seconds",
            F.when(total_seconds > 0, F.col("completed") / total_seconds)
            .otherwise(0.0)
            .alias("requests_per_second"),
            F.coalesce(F.try_divide("latency", "completed"), F.lit(0.0)).alias(
                "avg_latency_seconds"
            ),
        )
    )


def compute_progress(
    tests: DataFrame, requests: DataFrame, interval: int = 500
) -> DataFrame:
    """Return running totals per test in ``tests``, every ``interval`` requests and at the last."""
    outcomes = _deduplicate_requests(
        requests, "finished_at", is_ok().cast("int").alias("is_ok")
    )
    running_totals = SlicedWindow.of(
        outcomes, ["test_id"], ["finished_at", "request_id"]
    ).accumulate(
        sums_before={"before": F.lit(1), "ok_before": F.col("is_ok")},
        group_sums={"total": F.lit(1)},
    )
    completed = F.col("before") + 1
    return (
        running_totals.rows.filter(
            (completed % interval == 0) | (completed == F.col("total"))
        )
        .join(tests, "test_id")
        .select(
            "test_id",
            completed.alias("completed"),
            "planned_requests",
            (F.col("ok_before") + F.col("is_ok")).alias("ok"),
            seconds_between("started_at", "finished_at").alias("elapsed_seconds"),
        )
    )


def compute_latency_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles per test and outcome (``ok``/``failed``)."""
    outcome = F.when(is_ok(), "ok").otherwise("failed").alias("outcome")
    durations = _deduplicate_requests(
        requests, outcome, F.col("duration_seconds").alias("seconds")
    )
    return (
        distribution.build_cumulative_frequencies(
            durations, ["test_id", "outcome"], "seconds", key="request_id"
        )
        .groupBy("test_id", "outcome")
        .agg(
            F.sum("ties").alias("requests"),
            *(
                distribution.percentile(percent).alias(f"p{percent}")
                for percent in percentiles
            ),
            F.max("value").alias("max_seconds"),
        )
    )


def estimate_latency_percentiles(
    tests: DataFrame, requests: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles per ``url`` across all its tests, without a full sort."""
    quantiles = [percent / 100 for percent in percentiles]
    latencies = F.percentile_approx("duration_seconds", quantiles, _QUANTILE_ACCURACY)
    latency_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "latencies")
    return (
        _join_tests(requests, tests.select("test_id", "url"))
        .groupBy("url")
        .agg(F.count("*").alias("requests"), latencies.alias("latencies"))
        .select(
            "*", F.explode(latency_by_percentile).alias("percentile", "latency_seconds")
        )
        .select("url", "percentile", "requests", "latency_seconds")
    )


def compute_peak_concurrency(tests: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each test's peak in-flight request count, peak time and configured concurrency."""
    duration_seconds = F.col("duration_seconds")
    duration_micros = _duration_micros()
    intervals = _deduplicate_requests(
        requests.filter(is_finite(duration_seconds) & (duration_micros > 0)),
        to_micros("finished_at").alias("end"),
        duration_micros.alias("length"),
    )
    end = F.col("end")
    peaks = compute_peak_overlap(
        intervals, ["test_id"], "request_id", end - F.col("length"), end
    )
    return peaks.join(tests, "test_id", "left").select(
        "test_id",
        F.col("peak").alias("peak_in_flight"),
        from_micros("at").alias("peak_at"),
        "concurrency",
    )


def reconcile_requests(tests: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare planned and recorded request counts for every test in either table."""
    completed = F.col("completed")
    planned = F.col("planned_requests")
    request_counts = requests.groupBy("test_id").agg(
        F.count_distinct("request_id").alias("completed"),
        (F.count("*") - F.count_distinct("request_id")).alias("copies"),
    )
    state = (
        F.when(planned.isNull(), "unlisted")
        .when(completed == 0, "empty")
        .when(completed < planned, "short")
        .when(completed > planned, "over")
        .otherwise("complete")
    )
    return (
        tests.select("test_id", "planned_requests")
        .join(request_counts, "test_id", "full")
        .fillna(0, ["completed", "copies"])
        .withColumn("state", state)
    )


def compute_capacity_curve(tests: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute throughput, failure rate and latency per ``url`` and concurrency level.

    Only tests with a positive duration are included. ``gain`` is the ratio of throughput to that
    of the next lower concurrency level; a value near 1 means the target has stopped scaling.
    """
    completed = F.sum("completed")
    concurrency_stats = (
        _join_request_totals(tests, requests, "inner")
        .filter(F.col("total_seconds") > 0)
        .groupBy("url", "concurrency")
        .agg(
            F.count("*").alias("tests"),
            completed.alias("completed"),
            ((completed - F.sum("ok")) / completed).alias("failure_rate"),
            (F.sum("latency") / completed).alias("avg_latency_seconds"),
            (F.sum("ok") / F.sum("total_seconds")).alias("ok_per_second"),
        )
    )
    previous_throughput = F.lag("ok_per_second").over(
        Window.partitionBy("url").orderBy("concurrency")
    )
    return concurrency_stats.withColumn(
        "gain", F.try_divide("ok_per_second", previous_throughput)
    )


def summarise_failure_causes(tests: DataFrame, requests: DataFrame) -> DataFrame:
    """Count failures per ``url`` and cause, with each cause's ``share`` of the URL's failures.

    A request with no response is a ``timeout`` if its duration reached the test's timeout.
    """
    status = F.col("status")
    cause = (
        F.when(
            status.isNull() & (F.col("duration_seconds") >= F.col("timeout_seconds")),
            "timeout",
        )
        .when(status.isNull(), "no_connection")
        .when(status.between(400, 499), "client_error")
        .when(status.between(500, 599), "server_error")
        .otherwise("other_status")
    )
    return (
        _join_tests(
            requests.filter(~is_ok()), tests.select("test_id", "url", "timeout_seconds")
        )
        .groupBy("url", cause.alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("test_id").alias("tests"),
            F.avg("duration_seconds").alias("avg_latency_seconds"),
        )
        .withColumn(
            "share",
            F.col("failures") / F.sum("failures").over(Window.partitionBy("url")),
        )
    )


def fit_latency_drift(tests: DataFrame, requests: DataFrame) -> DataFrame:
    """Fit a linear regression of latency on completion time for each test's successful requests.

    ``drift_per_minute`` is the latency increase in seconds per minute of load, and ``total_drift``
    is the fitted increase from the first success to the last. This reveals a growing queue that
    the mean can hide. Both are null if all successful requests finished at the same time.
    """
    latency = F.col("duration_seconds")
    elapsed = F.col("elapsed")
    time_span = F.max(elapsed) - F.min(elapsed)
    slope = F.when(time_span > 0, F.regr_slope(latency, elapsed))
    successful_requests = requests.filter(is_ok() & is_finite(latency))
    return (
        _join_tests(
            successful_requests,
            tests.select("test_id", "url", "started_at"),
            "finished_at",
        )
        .withColumn("elapsed", seconds_between("started_at", "finished_at"))
        .groupBy("test_id", "url")
        .agg(
            F.count("*").alias("ok"),
            F.avg(latency).alias("avg_latency_seconds"),
            (slope * 60).alias("drift_per_minute"),
            (slope * time_span).alias("total_drift"),
        )
    )


def detect_latency_change_points(
    tests: DataFrame, requests: DataFrame, min_segment_size: int = 20
) -> DataFrame:
    """Detect the latency change point of each test in ``tests`` and the speedup after it.

    Successful requests are ordered by send time and split into two segments of at least
    ``min_segment_size`` requests, minimising the within-segment sum of squared errors. Ties go to
    the earliest split. This is equivalent to maximising the between-segment variance, which
    running sums give for all candidate splits at once. A test with too few requests gets a request
    count and null change point metrics.
    """
    duration_seconds = F.col("duration_seconds")
    valid_requests = requests.filter(
        is_ok() & is_finite(duration_seconds) & (duration_seconds > 0)
    )
    sent_micros = (to_micros("finished_at") - _duration_micros()).alias("sent")
    window = SlicedWindow.of(
        _deduplicate_requests(valid_requests, sent_micros, duration_seconds),
        ["test_id"],
        ["sent", "request_id"],
    )
    window = window.accumulate(
        sums_before={"before": F.lit(1), "time_before": duration_seconds},
        group_sums={"requests": F.lit(1), "time": duration_seconds},
    )
    count_before = F.col("before")
    count_after = F.col("requests") - F.col("before")
    mean_before = F.try_divide("time_before", count_before)
    mean_after = F.try_divide(F.col("time") - F.col("time_before"), count_after)
    # Normalise by the test's summed latency and round, so floating-point error does not break ties.
    split_score = F.round(
        F.abs(mean_before - mean_after)
        * F.sqrt(count_before)
        * F.sqrt(count_after)
        / F.col("time"),
        12,
    )
    sort_key = F.when(
        F.least(count_before, count_after) >= min_segment_size,
        F.struct(split_score, -count_before),
    )
    split = F.struct(
        "before", "sent", mean_before.alias("earlier"), mean_after.alias("later")
    )
    best_splits = window.rows.groupBy("test_id", "requests").agg(
        F.max_by(split, sort_key).alias("cut")
    )
    return tests.join(best_splits, "test_id", "left").select(
        "test_id",
        "url",
        F.zeroifnull("requests").alias("requests"),
        F.col("cut.before").alias("before_requests"),
        ((F.col("cut.sent") - to_micros("started_at")) / MICROS_PER_SECOND).alias(
            "change_seconds"
        ),
        F.col("cut.earlier").alias("before_latency_seconds"),
        F.col("cut.later").alias("after_latency_seconds"),
        F.try_divide("cut.earlier", "cut.later").alias("speedup"),
    )


def _duration_micros() -> Column:
    """Return the duration in microseconds, capped at the time since year 1 to avoid overflow."""
    max_duration = micros_between(F.expr("TIMESTAMP_NTZ '0001-01-01'"), "finished_at")
    return F.least(
        F.floor(F.col("duration_seconds") * MICROS_PER_SECOND + 0.5), max_duration
    )


def _deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the request id, test id and ``columns``, then drop duplicate rows."""
    return requests.select("request_id", "test_id", *columns).distinct()


def _join_tests(
    requests: DataFrame, tests: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner-join deduplicated requests (ids, status, duration, ``extra_columns``) to ``tests``."""
    outcomes = _deduplicate_requests(
        requests, "status", "duration_seconds", *extra_columns
    )
    request_counts = requests.groupBy("test_id").count()
    return join_lookup(
        outcomes, tests, ["test_id"], spread=["request_id"], sizes=request_counts
    )


def _join_request_totals(tests: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    """Join ``completed``, ``ok``, summed ``latency`` and ``total_seconds`` onto ``tests``."""
    totals = (
        _deduplicate_requests(
            requests, "finished_at", "duration_seconds", is_ok().alias("is_ok")
        )
        .groupBy("test_id")
        .agg(
            F.count("*").alias("completed"),
            F.count_if("is_ok").alias("ok"),
            F.sum("duration_seconds").alias("latency"),
            F.max("finished_at").alias("ended_at"),
        )
    )
    return tests.join(totals, "test_id", how).withColumn(
        "total_seconds", seconds_between("started_at", "ended_at")
    )

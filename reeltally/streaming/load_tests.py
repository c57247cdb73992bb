"""Streaming jobs for completed load test requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import bucket_start
from reeltally.functions.times import (
    MICROS_PER_SECOND,
    from_micros,
    period_start,
    to_micros,
)
from reeltally.operators.intervals import merge_intervals
from reeltally.operators.skew import join_lookup
from reeltally.plans.load_tests import is_ok
from reeltally.sources.batch_table import BatchTable, Layout
from reeltally.streaming.deliveries import first_deliveries
from reeltally.streaming.job import StreamJob


class RequestWindows(StreamJob):
    """Aggregates request rate, failures and latency per test in ten-second tumbling windows.

    A late request is added to the stored totals of its event-time window.
    """

    table = "load_requests"
    period_seconds = 10

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.periods = BatchTable(
            spark,
            f"{location}/periods",
            "test_id bigint, window_start timestamp_ntz, "
            "completed bigint, ok bigint, latency double",
            self._add_up,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "request_id",
            "test_id",
            period_start("finished_at", self.period_seconds).alias("window_start"),
            is_ok().cast("int").alias("ok"),
            F.col("duration_seconds").alias("latency"),
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        event_date = F.col("window_start").cast("date")
        seen_keys_path = f"{self.location}/seen"
        with first_deliveries(
            batch_df, batch_no, "request_id", event_date, seen_keys_path
        ) as deduped_df:
            self.periods.append(
                self._add_up(deduped_df.withColumn("completed", F.lit(1))), batch_no
            )

    def result(self) -> DataFrame:
        completed = F.col("completed")
        return self.periods.read().select(
            "test_id",
            "window_start",
            "completed",
            "ok",
            (completed - F.col("ok")).alias("failed"),
            (completed / self.period_seconds).alias("requests_per_second"),
            (F.col("latency") / completed).alias("avg_latency_seconds"),
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("completed", "ok", "latency"))
        return df.groupBy("test_id", "window_start").agg(*sum_exprs)


class OutageSessions(StreamJob):
    """Sessionises each test's failed requests with a maximum gap of five seconds.

    A late failure can extend a session or merge two, so sessions below the outage threshold are
    stored as well. Each batch appends a changelog in which ``sign`` 1 inserts a new session and
    ``sign`` -1 retracts a superseded one.
    """

    table = "load_requests"
    gap_micros = 5 * MICROS_PER_SECOND
    min_failures = 3

    _COUNTS = ("failures", "unanswered")

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.bursts = BatchTable(
            spark,
            f"{location}/bursts",
            "test_id bigint, first bigint, last bigint, "
            "failures bigint, unanswered bigint, sign bigint",
            self._net,
            layout=Layout.by_ranges_of("test_id"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(~is_ok()).select(
            "request_id", "test_id", to_micros("finished_at").alias("at"), "status"
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        event_date = from_micros("at").cast("date")
        seen_keys_path = f"{self.location}/seen"
        with first_deliveries(
            batch_df, batch_no, "request_id", event_date, seen_keys_path
        ) as deduped_df:
            sessions_df = self.bursts.read_near(deduped_df, before=batch_no)
            self.bursts.append(self._changes(sessions_df, deduped_df), batch_no)

    def result(self) -> DataFrame:
        return (
            self.bursts.read()
            .filter(F.col("failures") >= self.min_failures)
            .select(
                "test_id",
                from_micros("first").alias("first_failure_at"),
                from_micros("last").alias("last_failure_at"),
                *self._COUNTS,
            )
        )

    def _changes(self, sessions_df: DataFrame, failures_df: DataFrame) -> DataFrame:
        # Pre-aggregate into gap-sized buckets, since failures in one bucket always share a session.
        partial_sessions_df = (
            failures_df.groupBy(
                "test_id", bucket_start("at", self.gap_micros).alias("period")
            )
            .agg(
                F.min("at").alias("first"),
                F.max("at").alias("last"),
                F.count("*").alias("failures"),
                F.count_if(F.col("status").isNull()).alias("unanswered"),
            )
            .drop("period")
        )
        affected_df = self._net(self._within_reach(sessions_df, failures_df))
        merged_df = merge_intervals(
            partial_sessions_df.unionByName(affected_df.drop("sign")),
            ["test_id"],
            "first",
            "last",
            self.gap_micros,
            self._COUNTS,
        )
        changelog_df = merged_df.withColumn("sign", F.lit(1)).unionByName(
            affected_df.withColumn("sign", F.lit(-1))
        )
        return self._net(changelog_df)

    def _within_reach(
        self, sessions_df: DataFrame, failures_df: DataFrame
    ) -> DataFrame:
        """Return the sessions within one gap of the time range of their test's new failures."""
        time_ranges_df = failures_df.groupBy("test_id").agg(
            (F.min("at") - self.gap_micros).alias("earliest"),
            (F.max("at") + self.gap_micros).alias("latest"),
        )
        # This filter is pushed down to the scan, which skips the older sessions of a long test.
        recent_df = sessions_df.filter(
            F.col("last") >= time_ranges_df.agg(F.min("earliest")).first()[0]
        )
        return (
            join_lookup(recent_df, time_ranges_df, ["test_id"], spread=["first"])
            .filter(
                (F.col("last") >= F.col("earliest"))
                & (F.col("first") <= F.col("latest"))
            )
            .select(*sessions_df.columns)
        )

    @classmethod
    def _net(cls, changelog_df: DataFrame) -> DataFrame:
        return (
            changelog_df.groupBy("test_id", "first", "last", *cls._COUNTS)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )

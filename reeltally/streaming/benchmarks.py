"""Streaming job for benchmark result files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.ranking import first_per_key
from reeltally.operators.skew import join_lookup
from reeltally.plans.benchmark_files import is_comparable
from reeltally.sources.batch_table import BatchTable, Layout
from reeltally.sources.result_records import extract_results, rejected_files
from reeltally.sources.scratch import cached
from reeltally.streaming.job import StreamJob

_RUN_COLUMNS = ("file_id", "trial_id", "executors", "average_seconds")


class Speedups(StreamJob):
    """Joins each cluster run to its trial's latest baseline, regardless of arrival order.

    A run is written immediately, with a speedup if its baseline is available. When a baseline
    arrives, its trial's stored runs are recomputed and appended, and reads keep the row with the
    latest baseline. Each batch scans only the relevant ``trial_id`` ranges. Files without a
    parseable record are written to ``rejected``.
    """

    table = "bench_files"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.baselines = BatchTable(
            spark,
            f"{location}/baselines",
            "trial_id bigint, baseline_file_id bigint, baseline_seconds double",
            lambda df: _get_latest_baseline(df, "trial_id"),
            layout=Layout.by_ranges_of("trial_id"),
        )
        self.speedups = BatchTable(
            spark,
            f"{location}/speedups",
            "file_id bigint, trial_id bigint, executors int, average_seconds double, "
            "baseline_file_id bigint, speedup double",
            lambda df: _get_latest_baseline(df, "file_id"),
            layout=Layout.by_ranges_of("trial_id"),
        )
        self.rejected = BatchTable(
            spark,
            f"{location}/rejected_files",
            "file_id bigint, trial_id bigint, file_name string, reason string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extract_results(stream_df).select(*_RUN_COLUMNS, "file_name", "status")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        comparable_df = batch_df.filter(is_comparable())
        runs_df = comparable_df.filter(F.col("executors") >= 1).select(*_RUN_COLUMNS)
        baselines_df = comparable_df.filter(F.col("executors") == 0).select(
            "trial_id",
            F.col("file_id").alias("baseline_file_id"),
            F.col("average_seconds").alias("baseline_seconds"),
        )
        with cached(batch_df):
            self.rejected.append(rejected_files(batch_df), batch_no)
            self.baselines.append(baselines_df, batch_no)
            trial_ids_df = (
                self.baselines.read_batch(batch_no).select("trial_id").distinct()
            )
            stored_df = self.speedups.read_near(trial_ids_df, before=batch_no).select(
                *_RUN_COLUMNS
            )
            stale_df = join_lookup(
                stored_df, trial_ids_df, ["trial_id"], spread=["file_id"]
            ).distinct()
            latest_baselines_df = _get_latest_baseline(
                self.baselines.read_near(comparable_df), "trial_id"
            )
            self.speedups.append(
                _join_baselines(runs_df.unionByName(stale_df), latest_baselines_df),
                batch_no,
            )

    def result(self) -> DataFrame:
        return self.speedups.read()


def _join_baselines(runs_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        runs_df, baselines_df, ["trial_id"], ["file_id"], how="left"
    )
    speedup = F.col("baseline_seconds") / F.col("average_seconds")
    return joined_df.select(*_RUN_COLUMNS, "baseline_file_id", speedup.alias("speedup"))


def _get_latest_baseline(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df, [key], [F.desc("baseline_file_id")])

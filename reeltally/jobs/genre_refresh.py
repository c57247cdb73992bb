"""Incrementally refresh month-end snapshots of genre statistics."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import to_decimal
from reeltally.operators.tags import explode_mentions
from reeltally.plans.updates import UPDATE_RULES, newest_versions
from reeltally.sources.scratch import Workspace
from reeltally.sources.versions import (
    get_current_path,
    get_latest_version,
    publish,
    read_folders,
)

_SCHEMA = (
    "month_start date, genre string, movie_count bigint, avg_rating double, "
    "total_rating_count bigint"
)
_STATS_INPUT_COLUMNS = ("movie_id", "genres", "rating_score", "rating_count")


def run(movies: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Publish a snapshot for each month that has a valid update, and return all snapshots.

    Each snapshot stores a fingerprint of the catalogue and update deltas through month end. Months
    are published sequentially, skipping those whose fingerprint is unchanged. An interrupted run
    therefore resumes where it stopped, and a new or late-arriving update rebuilds its month and
    all later ones. The inputs are aggregated once, however many months need refreshing.
    """
    spark = movies.sparkSession
    valid_df = UPDATE_RULES.valid_rows(updates).withColumn(
        "month", F.trunc("fetched_at", "month")
    )
    months = sorted(row.month for row in valid_df.select("month").distinct().collect())
    stored_fingerprints = _read_stored_fingerprints(spark, output, months)
    with Workspace(spark, "refresh") as workspace:
        changes = workspace.save(_compute_monthly_deltas(movies, valid_df))
        for month, fingerprint in _compute_fingerprints(changes, months).items():
            if stored_fingerprints.get(month) != fingerprint:
                snapshot_df = _aggregate_as_of(changes, month).withColumn(
                    "fingerprint", F.lit(fingerprint)
                )
                publish(snapshot_df, month_location(output, month))
    paths = [get_current_path(spark, month_location(output, month)) for month in months]
    return read_folders(spark, _SCHEMA, paths)


def month_location(output: str, month: date) -> str:
    """Return the output path for a month's snapshot."""
    return f"{output}/{month.year:04}-{month.month:02}"


def _compute_fingerprints(changes: DataFrame, months: list[date]) -> dict[date, str]:
    """Compute a cumulative hash for each month, covering its deltas and all earlier ones."""
    hashes = dict(
        changes.groupBy("effective").agg(F.bit_xor(F.xxhash64("*"))).collect()
    )
    digest = hashlib.sha256(repr(hashes.get(None)).encode())
    fingerprints = {}
    for month in months:
        digest.update(f"{month} {hashes.get(month)}".encode())
        fingerprints[month] = digest.hexdigest()
    return fingerprints


def _read_stored_fingerprints(
    spark: SparkSession, output: str, months: list[date]
) -> dict[date, str]:
    versions = (
        get_latest_version(spark, month_location(output, month)) for month in months
    )
    paths = [version.path for version in versions if version]
    fingerprints_df = read_folders(spark, "month_start date, fingerprint string", paths)
    return dict(fingerprints_df.distinct().collect())


def _compute_monthly_deltas(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute monthly deltas of each genre's totals. The base catalogue has a null month.

    A movie version is added in its own month and retracted in the month it is superseded. Only the
    latest version in a month matters, so each window partition has at most one row per month.
    """
    latest_per_month = newest_versions(updates, per=["month"])
    versions = movies.select(*_STATS_INPUT_COLUMNS).unionByName(
        latest_per_month.select(*_STATS_INPUT_COLUMNS, "month"),
        allowMissingColumns=True,
    )
    delta_entries = F.array(
        F.struct(F.col("month").alias("effective"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("effective"), F.lit(-1).alias("sign")),
    )
    sign = F.col("sign")
    return (
        versions.withColumn(
            "until",
            F.lead("month").over(Window.partitionBy("movie_id").orderBy("month")),
        )
        .select("*", to_decimal("rating_score").alias("score"), F.inline(delta_entries))
        .filter((sign > 0) | F.col("effective").isNotNull())
        .transform(explode_mentions, "genres", "genre")
        .groupBy("effective", "genre")
        .agg(
            F.sum(F.when(F.col("first_mention"), sign)).alias("movies"),
            F.sum(sign).alias("mentions"),
            F.sum(F.when(sign > 0, F.col("score")).otherwise(-F.col("score"))).alias(
                "scores"
            ),
            F.sum(sign * F.col("rating_count").cast("decimal(19,0)")).alias("ratings"),
        )
    )


def _aggregate_as_of(changes: DataFrame, month: date) -> DataFrame:
    month_start = F.lit(month.isoformat()).cast("date")
    return (
        changes.filter(
            F.col("effective").isNull() | (F.col("effective") <= month_start)
        )
        .groupBy(month_start.alias("month_start"), "genre")
        .agg(
            F.sum("movies").alias("movie_count"),
            F.try_divide(F.sum("scores").cast("double"), F.sum("mentions")).alias(
                "avg_rating"
            ),
            F.sum("ratings").try_cast("bigint").alias("total_rating_count"),
        )
        .filter(F.col("movie_count") > 0)
    )

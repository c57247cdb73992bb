"""Streaming jobs for catalogue exports and movie updates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import percentage
from reeltally.functions.text import is_missing
from reeltally.operators.cleaning import require
from reeltally.operators.profiling import aggregate_per_field
from reeltally.operators.ranking import first_per_key, top_n_per_group
from reeltally.plans import exports
from reeltally.plans.catalogue import (
    ANALYSIS_RULES,
    MOVIE_SCHEMA,
    ranking_order,
    decade,
    is_popular,
)
from reeltally.plans.updates import VERSION_ORDER, UPDATE_RULES, newest_versions
from reeltally.sources.batch_table import BatchTable
from reeltally.sources.quoted_csv import split_records
from reeltally.sources.scratch import cached
from reeltally.sources.tables import MOVIE_FIELDS, RAW_MOVIE_SCHEMA
from reeltally.sources.versions import get_latest_version, read_folders, write_version
from reeltally.streaming.deliveries import first_deliveries
from reeltally.streaming.job import StreamJob, store_changes


class MovieIngest(StreamJob):
    """Incrementally ingests CSV exports into the cleaned movie table.

    Movies are deduplicated to their first valid record by ``file_id`` and position, so a late file
    can replace a stored row. Invalid records are written to ``invalid`` with the rejection reason.
    """

    table = "movie_files"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        provenance_schema = "file_id bigint, record_no bigint"
        self.movies = BatchTable(
            spark,
            f"{location}/movies",
            f"{provenance_schema}, {MOVIE_SCHEMA}",
            lambda df: first_per_key(df, ["movie_id"], exports.FILE_ORDER),
        )
        self.invalid = BatchTable(
            spark,
            f"{location}/invalid_records",
            f"{provenance_schema}, {RAW_MOVIE_SCHEMA}, reason string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("file_id", "content")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        records_df = split_records(batch_df)
        with cached(exports.parse_raw_movies(records_df).drop("ragged")) as raw_df:
            self.invalid.append(ANALYSIS_RULES.invalid_rows(raw_df), batch_no)
            self.movies.append(
                ANALYSIS_RULES.clean(raw_df, exports.FILE_ORDER), batch_no
            )

    def result(self) -> DataFrame:
        return self.movies.read()


class DecadeLeaders(StreamJob):
    """Maintains the top three popular movies per decade as updates arrive.

    The state store holds each movie's latest version, so batches contain only current versions.
    These are ranked against a stored list of the top ``reserve`` movies per decade, so the cost of
    a batch is independent of catalogue size (Yi et al., "Efficient Maintenance of Materialized
    Top-k Views", 2003). The last entry of a full list is its cutoff (``is_floor``): no movie outside
    the list ranks above it. The ranking is recomputed from the full movie table only when enough
    movies drop out for a cutoff to reach the top three.
    """

    table = "movie_updates"
    stateful = True
    leaders = 3
    reserve = 1000

    _SHOWN = "movie_id bigint, title string, year int, rating_score double, rating_count bigint"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._ranking = f"{location}/ranking"
        self.movies = BatchTable(
            spark,
            f"{location}/movies",
            f"{self._SHOWN}, fetched_at timestamp_ntz, update_id bigint",
            newest_versions,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        version = F.struct(
            *VERSION_ORDER, "title", "year", "rating_score", "rating_count"
        )
        return (
            UPDATE_RULES.valid_rows(stream_df)
            .groupBy("movie_id")
            .agg(F.max(version).alias("newest"))
            .select("movie_id", "newest.*")
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        changes_df = store_changes(self.movies, batch_df, batch_no)
        latest_version = get_latest_version(self.spark, self._ranking)
        if latest_version is None or latest_version.number < batch_no:
            stale_keys_df = changes_df.select(
                "movie_id", F.lit(False).alias("is_floor")
            )
            unchanged_df = (
                self._listed()
                .drop("place")
                .join(stale_keys_df, stale_keys_df.columns, "left_anti")
            )
            with cached(
                self._ranked(self._entries(changes_df).unionByName(unchanged_df))
            ) as ranked_df:
                if not ranked_df.filter(
                    F.col("is_floor") & (F.col("place") <= self.leaders)
                ).isEmpty():
                    ranked_df = self._ranked(self._entries(self.movies.read()))
                write_version(
                    ranked_df.write.format("parquet"), self._ranking, batch_no
                )

    def result(self) -> DataFrame:
        top_movies_df = self._listed().filter(F.col("place") <= self.leaders)
        return top_movies_df.drop("is_floor").withColumnRenamed(
            "place", "rank_in_decade"
        )

    def _listed(self) -> DataFrame:
        latest_version = get_latest_version(self.spark, self._ranking)
        schema = f"decade int, place int, {self._SHOWN}, is_floor boolean"
        return read_folders(
            self.spark, schema, [latest_version.path] if latest_version else []
        )

    @staticmethod
    def _entries(movies_df: DataFrame) -> DataFrame:
        popular_df = movies_df.filter(is_popular()).drop("fetched_at", "update_id")
        return popular_df.select("*", decade(), F.lit(False).alias("is_floor"))

    def _ranked(self, candidates_df: DataFrame) -> DataFrame:
        """Rank candidates per decade and truncate at the cutoff, or at a new one if the list is full."""
        order_by = [*ranking_order(), "is_floor"]
        rank = F.col("place")
        cutoff_rank = F.min(F.when(F.col("is_floor"), rank)).over(
            Window.partitionBy("decade")
        )
        return (
            top_n_per_group(candidates_df, ["decade"], order_by, self.reserve, "place")
            .withColumn("floor", F.coalesce(cutoff_rank, F.lit(self.reserve)))
            .filter(rank <= F.col("floor"))
            .withColumn("is_floor", rank == F.col("floor"))
            .drop("floor")
        )


class MissingValueMonitor(StreamJob):
    """Maintains a missing-value profile per fetch date, updating it when late records arrive."""

    table = "movie_updates"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.profile = BatchTable(
            spark,
            f"{location}/profile",
            "fetch_date date, field string, updates bigint, missing bigint",
            lambda df: df.groupBy("fetch_date", "field").agg(
                F.sum("updates").alias("updates"), F.sum("missing").alias("missing")
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return require(stream_df, ["fetched_at"]).select(
            "update_id",
            F.col("fetched_at").cast("date").alias("fetch_date"),
            *(is_missing(name).alias(name) for name in MOVIE_FIELDS),
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        event_date = F.col("fetch_date")
        seen_keys_path = f"{self.location}/seen"
        with first_deliveries(
            batch_df, batch_no, "update_id", event_date, seen_keys_path
        ) as deduped_df:
            counts_df = aggregate_per_field(
                deduped_df,
                MOVIE_FIELDS,
                lambda missing_flag: {
                    "updates": F.count("*"),
                    "missing": F.count_if(missing_flag),
                },
                by=["fetch_date"],
            )
            self.profile.append(counts_df, batch_no)

    def result(self) -> DataFrame:
        missing_pct = percentage(F.col("missing"), F.col("updates"))
        return self.profile.read().withColumn("missing_pct", missing_pct)

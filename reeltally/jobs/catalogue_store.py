"""Persistent store for the cleaned catalogue, with upserts of fetched updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.plans.catalogue import MOVIE_SCHEMA
from reeltally.plans.updates import UPDATE_RULES, newest_versions
from reeltally.sources.batch_table import BatchTable
from reeltally.sources.tables import MOVIE_FIELDS, SCHEMAS


class CatalogueStore:
    """A movie table that resolves each movie to its latest valid update.

    Each merge writes only its own batch and commits atomically, so an interrupted merge leaves the
    table unchanged. Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._originals = BatchTable(spark, f"{location}/originals", MOVIE_SCHEMA)
        self._changed = BatchTable(
            spark,
            f"{location}/changed",
            f"{MOVIE_SCHEMA}, fetched_at timestamp_ntz, update_id bigint",
            newest_versions,
        )
        self._invalid = BatchTable(
            spark,
            f"{location}/invalid_updates",
            f"{SCHEMAS['movie_updates']}, reason string",
            lambda df: df.distinct(),
        )

    def initialise(self, movies: DataFrame) -> None:
        """Store the cleaned catalogue, unless the store is already initialised."""
        self._originals.append(movies, batch_no=0)

    def merge(self, updates: DataFrame) -> None:
        """Upsert valid raw updates and quarantine invalid ones."""
        if self._originals.next_batch_no() == 0:
            raise RuntimeError("initialise the store before merging updates into it")
        self._invalid.append(UPDATE_RULES.invalid_rows(updates))
        self._changed.append(newest_versions(UPDATE_RULES.valid_rows(updates)))

    def movies(self) -> DataFrame:
        """Return the current movies with the latest applied ``update_id`` and its ``action``.

        Unchanged rows are not shuffled as long as Spark can broadcast the changed ids.
        """
        original_df = self._originals.read()
        changed_df = self._changed.read()
        changed_ids = self._changed.read_unmerged().select("movie_id")
        unchanged_df = original_df.join(changed_ids, "movie_id", "left_anti")
        updated_ids = original_df.select("movie_id").join(
            changed_ids, "movie_id", "left_semi"
        )
        return (
            changed_df.join(
                updated_ids.withColumn("action", F.lit("updated")), "movie_id", "left"
            )
            .fillna("inserted", ["action"])
            .select(*MOVIE_FIELDS, "update_id", "action")
            .unionByName(
                unchanged_df.withColumn("action", F.lit("kept")),
                allowMissingColumns=True,
            )
        )

    def invalid_updates(self) -> DataFrame:
        """Return the quarantined raw updates, deduplicated, with their rejection ``reason``."""
        return self._invalid.read()

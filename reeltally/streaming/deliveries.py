"""Deduplicate records across micro-batches, no matter how late a duplicate arrives."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.batch_table import BatchTable, Layout
from reeltally.sources.scratch import cached


def open_seen_keys_table(spark: SparkSession, key: str, location: str) -> BatchTable:
    """Open the table of previously seen keys, each stored with its event ``day``."""
    layout = Layout(key, F.col("day"))
    return BatchTable(
        spark, location, f"{key} bigint, day int", lambda df: df, 128, layout
    )


@contextmanager
def first_deliveries(
    batch: DataFrame, batch_no: int, key: str, date: Column, location: str
) -> Iterator[DataFrame]:
    """Yield the batch's distinct rows whose ``key`` did not appear in an earlier batch.

    Rows with the same key are assumed to be exact duplicates. Seen keys are stored in a table at
    ``location``, because streaming ``dropDuplicates`` would keep every key in executor state
    indefinitely and send all duplicates of a row to one task. A duplicate has the same event
    ``date`` as its original, so only the batch's days and key ranges are scanned. These are then
    semi-joined with the batch's keys, so the history is not shuffled if the batch is small enough
    to broadcast.
    """
    seen_keys_table = open_seen_keys_table(batch.sparkSession, key, location)
    key_cols = [key, F.unix_date(date).alias("day")]
    deduped_df = batch.distinct()
    if batch_no > 0:
        seen_keys_df = seen_keys_table.read_near(
            batch.select(*key_cols), before=batch_no
        )
        duplicate_keys_df = seen_keys_df.select(key).join(
            batch.select(key).distinct(), key, "left_semi"
        )
        deduped_df = deduped_df.join(duplicate_keys_df, key, "left_anti")
    with cached(deduped_df):
        seen_keys_table.append(deduped_df.select(*key_cols), batch_no)
        yield deduped_df

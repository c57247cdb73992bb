"""Tests that skew handling spreads hot keys across tasks without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reeltally.operators import distribution, skew
from reeltally.operators.ordered import SlicedWindow
from reeltally.sources.quoted_csv import split_records
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return skewed rows: half with key 7, a quarter with a null key, the rest in small groups."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 7).when(row_id % 4 == 1, row_id % 101)
    return spark.range(4000).withColumns({"key": key, "value": F.xxhash64("id") % 1000})


def get_largest_task_share(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_sliced_window_matches_native_window(rows):
    value = F.col("value")
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(F.desc("id"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    native_df = rows.withColumns(
        {
            "sum": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
            "highest": F.max(value).over(preceding_window),
            "total": F.sum(value).over(key_window),
            "recent": F.collect_list(value).over(ordered_window.rowsBetween(-3, -1)),
        }
    )
    sliced_df = (
        SlicedWindow.of(rows, ["key"], [F.desc("id")])
        .accumulate({"sum": value}, {"highest": value}, {"total": value})
        .preceding("recent", "value", 3)
        .rows
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(native_df)
    assert (
        get_largest_task_share(sliced_df)
        < 0.2
        < 0.5
        <= get_largest_task_share(native_df)
    )


def test_preceding_values_span_multiple_small_slices(spark):
    actual_df = (
        SlicedWindow.of(spark.range(12), [], ["id"]).preceding("recent", "id", 5).rows
    )
    assert collect_sorted_rows(actual_df) == [
        (n, list(range(max(n - 5, 0), n))) for n in range(12)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_df = (
        rows.filter("key < 50").groupBy("key").agg(F.max("value").alias("highest"))
    )
    unsalted_df = rows.join(lookup_df, "key", how)
    salted_df = skew.join_lookup(rows, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        get_largest_task_share(salted_df)
        < 0.2
        < 0.5
        <= get_largest_task_share(unsalted_df)
    )


def test_keys_beyond_hot_key_limit_are_still_joined(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    lookup_df = rows.groupBy("key").count()
    salted_df = skew.join_lookup(rows, lookup_df, ["key"], ["id"], sizes="count")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        rows.join(lookup_df, "key")
    )


def test_oversized_archived_file_is_split_across_tasks(spark, tmp_path):
    contents = [(0, '"a\nb",c\n' * 50_000), *((n, "d,e\n" * 10) for n in range(1, 20))]
    archive_path = str(tmp_path / "archive.parquet")
    spark.createDataFrame(contents, "file_id int, content string").write.parquet(
        archive_path
    )
    records_df = split_records(spark.read.parquet(archive_path))
    counts = collect_sorted_rows(records_df.groupBy("fields").count())
    assert counts == [(["a\nb", "c"], 50_000), (["d", "e"], 190)]
    assert get_largest_task_share(records_df) < 0.2


def test_constant_column_has_null_correlation_regardless_of_partitioning(rows):
    constant_df = rows.withColumn("flat", F.lit(7.3))
    actual = collect_sorted_rows(
        distribution.compute_correlations(constant_df, "id", ["value", "flat"])
    )
    assert actual == [("value", "flat", 4000, None, None)]

"""Tests for versioned outputs, batch tables and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reeltally.sources import scratch
from reeltally.sources.batch_table import BatchTable
from reeltally.sources.versions import publish, read_published
from tests.support import collect_sorted_rows


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, location)
    publish(spark.range(2), location)
    failing_df = spark.range(50).select(
        F.when(F.col("id") == 49, F.raise_error("gone")).otherwise(1)
    )
    with pytest.raises(Exception, match="gone"):
        publish(failing_df, location)
    assert collect_sorted_rows(read_published(spark, location)) == [(0,), (1,)]
    publish(spark.range(7, 8), location)
    assert collect_sorted_rows(read_published(spark, location)) == [(7,)]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for row_count in (3, 1):
        publish(spark.range(row_count), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_batch_append_is_idempotent_and_snapshots_preserve_results(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = BatchTable(spark, str(tmp_path), "id bigint", sum_ids, snapshot_every=2)
    appended = [
        table.append(spark.range(10**n, 10**n + 1), n) for n in (0, 1, 1, 2, 0, 3)
    ]
    assert appended == [True, True, False, True, False, True]
    assert collect_sorted_rows(table.read_unmerged()) == [(111,), (1000,)]
    assert [table.read(before=n).first().id for n in range(5)] == [
        None,
        1,
        11,
        111,
        1111,
    ]
    assert collect_sorted_rows(table.read_batch(1)) == [(10,)]


def test_iterate_keeps_only_final_table(spark):
    def double_ids(df):
        return df.select((F.col("id") * 2).alias("id"))

    result_df = scratch.iterate(
        spark.range(1, 2), double_ids, until=lambda df: df.first().id > 5
    )
    assert collect_sorted_rows(result_df) == [(8,)]
    table_dir = Path(urlparse(result_df.inputFiles()[0]).path).parent
    assert list(table_dir.parent.iterdir()) == [table_dir]
    with pytest.raises(RuntimeError, match="did not settle"):
        scratch.iterate(result_df, double_ids, until=lambda df: False, max_steps=2)


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(OSError, match="gone"), scratch.Workspace(
        spark, "test"
    ) as workspace:
        saved_df = workspace.save(spark.range(3))
        result_df = scratch.materialise(saved_df)
        saved_file = Path(urlparse(saved_df.inputFiles()[0]).path)
        with pytest.raises(KeyError):
            workspace.release(result_df)
        raise OSError("the machine is gone")
    assert not saved_file.exists() and result_df.count() == 3


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_uses_configured_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    scratch.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_configured_checkpoint_dir_overrides_existing_temp_dir(spark, tmp_path):
    scratch.get_shared_folder(spark)
    session = Mock(sparkContext=spark.sparkContext, _jvm=spark._jvm, _jsc=spark._jsc)
    session.conf = {"spark.checkpoint.dir": str(tmp_path)}
    first_dir = scratch.get_shared_folder(session)
    second_dir = scratch.get_shared_folder(session)
    assert first_dir == second_dir and Path(urlparse(first_dir).path).parent == tmp_path


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))

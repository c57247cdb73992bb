"""Tests for the physical plan properties that the queries rely on at scale."""

import re

import pytest

from reeltally.plans.exports import read_exports
from reeltally.queries import load_tests, quality, reports
from reeltally.sources.tables import read_table, table_path
from tests.support import executed_plan, finished_stages, initial_plan


def test_not_null_filters_and_column_pruning_are_pushed_down(spark, awkward_dir):
    plan = executed_plan(reports.decade_trend(spark, awkward_dir))
    ((pushed_filters, read_schema),) = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    required_columns = ["movie_id", "title", "year", "rating_score"]
    assert re.findall(r"IsNotNull\((\w+)\)", pushed_filters) == required_columns
    assert re.findall(r"(\w+):", read_schema) == [
        "row_no",
        *required_columns,
        "rating_count",
    ]


def test_top_rated_avoids_global_sort(spark, awkward_dir):
    plan = executed_plan(reports.top_rated(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_dedup_and_top3_window_limits_apply_before_shuffle(spark, awkward_dir):
    plan = executed_plan(reports.decade_top3(spark, awkward_dir))
    assert re.findall(r"row_number\(\), (\d), Partial", plan) == ["1", "3"]


@pytest.mark.usefixtures("as_if_large")
def test_only_decade_averages_are_broadcast(spark, awkward_dir):
    plan = executed_plan(reports.above_decade_avg(spark, awkward_dir))
    assert re.findall(r"\) (\w+Join)", plan) == ["BroadcastHashJoin"]
    assert "Broadcast" not in executed_plan(
        load_tests.load_test_summary(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.missing_profile,
        quality.clean_rule_report,
        reports.above_decade_avg,
        reports.above_peer_avg,
        reports.country_stats,
        reports.genre_pairs,
        reports.weighted_top_rated,
    ],
)
def test_catalogue_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, awkward_dir, query
):
    plan = executed_plan(query(spark, awkward_dir))
    assert plan.count(") Scan parquet") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by_header", [False, True])
def test_read_exports_scans_source_once(spark, awkward_dir, by_header):
    raw_df = read_exports(spark, table_path(awkward_dir, "movie_files"), by_header)
    assert initial_plan(raw_df).count(") Scan parquet") == 1


@pytest.mark.usefixtures("as_if_large")
def test_load_test_progress_shuffles_requests_only_twice(spark, awkward_dir):
    request_count = read_table(spark, awkward_dir, "load_requests").count()
    with finished_stages(spark) as stages:
        load_tests.load_test_progress(spark, awkward_dir).collect()
    assert sum(stage.shuffleWriteRecords() > request_count / 2 for stage in stages) == 2

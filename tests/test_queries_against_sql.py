"""Compare every query that has a SQL equivalent against the DuckDB result."""

import pytest

from reeltally.queries.registry import QUERIES
from reeltally.queries.statements import list_sql_queries
from tests.support import assert_matches_sql, settings

pytestmark = pytest.mark.parametrize("name", list_sql_queries())


def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, name)


@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name)


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, name)

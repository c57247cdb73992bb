"""Helpers for building small test tables and comparing results."""

import io
import math
import re
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reeltally.queries.statements import load_sql
from reeltally.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def write_tables(data_dir, **tables) -> str:
    """Append dict rows to each named raw table as one Parquet file. Missing keys become null."""
    for name, rows in tables.items():
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        table_dir = Path(table_path(data_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)
    return str(data_dir)


def make_movie(movie_id, **fields) -> dict:
    """Build a raw movie record with valid defaults, overridden by ``fields``."""
    defaults = {"title": f"Movie {movie_id}", "year": "2000", "rating_score": "7.0"}
    return {"movie_id": movie_id, **defaults, "rating_count": "1000", **fields}


def write_catalogue(data_dir, movies) -> str:
    """Write raw movie records to ``movie_rows``, numbered in input order."""
    return write_tables(
        data_dir, movie_rows=[{"row_no": n, **m} for n, m in enumerate(movies, 1)]
    )


def query_duckdb(data_dir, sql) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def clean_movies_with_sql(data_dir) -> list[dict]:
    """Clean the catalogue without Spark, as input for brute-force reference implementations."""
    return query_duckdb(data_dir, load_sql("clean_movies")).to_pylist()


def parse_tags(text) -> list[str]:
    """Split a slash-delimited field into distinct tags in order, skipping blanks and "Unknown"."""
    tags = (tag.strip(" ") for tag in text.split("/"))
    return list(dict.fromkeys(tag for tag in tags if tag not in ("", "Unknown")))


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def assert_matches_sql(df, data_dir, query_name) -> None:
    """Assert that columns and rows match the query's reference SQL, ignoring row order."""
    actual = df.toArrow()
    expected = query_duckdb(data_dir, load_sql(query_name))
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def initial_plan(df) -> str:
    """Return a DataFrame's formatted physical plan before adaptive execution rewrites it."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with metrics for every stage run in the block."""
    sc, stages = spark.sparkContext, []
    sc.setJobGroup(group_id := uuid.uuid4().hex, "measured by a test")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # In a long session, Spark quickly evicts skipped stages from the status store.
    retained_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages += map(store.lastStageAttempt, retained_ids)


def executed_plan(df) -> str:
    """Execute a DataFrame and return the operator details of its final adaptive plan."""
    df.collect()
    plan = initial_plan(df)
    final_trees = re.findall(r"(?s)== Final Plan ==(.*?)== Initial Plan ==", plan)
    operator_ids = set(re.findall(r"\(\d+\)", "".join(final_trees)))
    return "\n".join(
        section
        for section in plan.split("\n\n")
        if section.strip().split(" ")[0] in operator_ids
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Floating-point columns are subject to rounding error, so use them only as tiebreakers.
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value):
    return (value is not None, repr(value) if isinstance(value, list | dict) else value)


def _values_equal(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (a != a and b != b)
    return type(a) is type(b) and a == b

"""Raw table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

# Movie record fields, in the column order of the catalogue exports.
MOVIE_FIELDS = (
    "movie_id",
    "title",
    "original_title",
    "year",
    "rating_score",
    "rating_count",
    "collect_count",
    "genres",
    "countries",
    "directors",
    "summary",
)

RAW_MOVIE_SCHEMA = ", ".join(
    ["movie_id bigint", *(f"{name} string" for name in MOVIE_FIELDS[1:])]
)
ARCHIVE_SCHEMA = "file_id bigint, file_name string, content string"

SCHEMAS = {
    "movie_files": ARCHIVE_SCHEMA,
    "movie_rows": f"row_no bigint, {RAW_MOVIE_SCHEMA}",
    "movie_updates": f"update_id bigint, fetched_at timestamp_ntz, {RAW_MOVIE_SCHEMA}",
    "bench_files": "file_id bigint, trial_id bigint, file_name string, content string",
    "bench_timings": (
        "record_id bigint, trial_id bigint, workload string, engine string, executors int, "
        "runs_seconds array<double>, result_rows bigint, recorded_at timestamp_ntz"
    ),
    "load_tests": (
        "test_id bigint, url string, planned_requests bigint, concurrency int, "
        "timeout_seconds double, started_at timestamp_ntz"
    ),
    "load_requests": (
        "request_id bigint, test_id bigint, finished_at timestamp_ntz, status int, "
        "duration_seconds double"
    ),
    "text_lines": "line_no bigint, file_name string, line_text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def is_table(location: str) -> bool:
    """Check whether a location refers to a Parquet table rather than plain files."""
    return location.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_table_as_stored(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for profiling."""
    return spark.read.parquet(table_path(data_dir, table_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Read a raw table as a stream of its existing and newly added files."""
    # The braces make the path a glob, which lets the streaming source accept a single file too.
    glob_pattern = table_path(data_dir, "{" + table_name + "}")
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(glob_pattern)
    )

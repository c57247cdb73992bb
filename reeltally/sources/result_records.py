"""Read benchmark result records from JSON files or marker lines in Spark logs."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.columns import evaluate_once
from reeltally.functions.text import strip_byte_order_mark
from reeltally.sources.files import read_whole_files
from reeltally.sources.sizing import repartition_for_parallelism
from reeltally.sources.tables import SCHEMAS, is_table

# The prefix that marks a result record in a log, and the record's fields.
RESULT_MARKER = "A3_RESULT_JSON="
RESULT_MEMBERS = (
    "engine",
    "executors",
    "runs_seconds",
    "average_seconds",
    "result_rows",
)

OK = "ok"
NO_RESULT = "no_result"
BAD_JSON = "bad_json"

# JSON type names as reported by schema_of_variant.
_NUMERIC = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
_MEMBER_TYPES = {
    "engine": ("string", "STRING"),
    "executors": ("int", "BIGINT"),
    "runs_seconds": ("array<double>", f"ARRAY<(?:{_NUMERIC}|VOID)>"),
    "average_seconds": ("double", _NUMERIC),
    "result_rows": ("bigint", "BIGINT"),
}
RESULT_SCHEMA = ", ".join(f"{name} {types[0]}" for name, types in _MEMBER_TYPES.items())

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def format_marker_line(record: dict) -> str:
    """Serialise a result record as a log line prefixed with the result marker."""
    return RESULT_MARKER + json.dumps(record, ensure_ascii=False)


def is_json_file() -> Column:
    """Check whether ``file_name`` denotes a single-record JSON file; all other files are logs."""
    return F.col("file_name").rlike(r"(?i)\.json\z")


def read_result_files(spark: SparkSession, location: str) -> DataFrame:
    """Read whole result files with their ``trial_id``. Plain files use their directory as the ID."""
    if is_table(location):
        return repartition_for_parallelism(
            spark.read.schema(SCHEMAS["bench_files"]).parquet(location), "file_id"
        )
    parent_dir = F.regexp_replace("file_id", r"/[^/]*\z", "")
    return read_whole_files(spark, location).withColumn("trial_id", parent_dir)


def extract_results(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with a ``status`` and the fields of its result record.

    Only the last marker line of a log is parsed, with no fallback if it is malformed. Missing or
    wrongly typed fields are null, and all fields are null unless the status is ``ok``.
    """
    marker_matches = F.regexp_extract_all(
        "content", F.lit(RESULT_MARKER + r"(\{[^\r\n]*\})")
    )
    json_text = F.when(is_json_file(), strip_byte_order_mark("content")).otherwise(
        F.try_element_at(marker_matches, F.lit(-1))
    )
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    parsed_df = (
        files_df.select(*passthrough_cols, json_text.alias("text"))
        .withColumn("envelope", evaluate_once(_parse_json_with_sentinel(F.col("text"))))
        .select("*", "envelope.*")
    )
    is_valid = (
        F.col("record").isNotNull()
        & F.col("corrupt").isNull()
        & (F.col("seal") == F.xxhash64("text"))
    )
    status = (
        F.when(F.col("text").isNull(), NO_RESULT).when(is_valid, OK).otherwise(BAD_JSON)
    )
    fields = [
        F.when(is_valid, _extract_member(name)).alias(name) for name in RESULT_MEMBERS
    ]
    return parsed_df.select(*passthrough_cols, status.alias("status"), *fields)


def rejected_files(results_df: DataFrame) -> DataFrame:
    """Return the files that ``extract_results`` could not parse, with the rejection reason."""
    return results_df.filter(F.col("status") != OK).select(
        "file_id", "trial_id", "file_name", F.col("status").alias("reason")
    )


def _parse_json_with_sentinel(json_text: Column) -> Column:
    """Parse JSON wrapped in an envelope that ends with the text's hash as a sentinel.

    Spark ignores trailing content after the first JSON value. It reaches the sentinel only if the
    text contains exactly one value.
    """
    fields = ", ".join(f"{name}: variant" for name in RESULT_MEMBERS)
    sentinel = F.xxhash64(json_text).cast("string")
    envelope = F.concat(
        F.lit('{"record":'), json_text, F.lit(',"seal":'), sentinel, F.lit("}")
    )
    schema = f"record struct<{fields}>, seal bigint, corrupt string"
    return F.from_json(envelope, schema, _STRICT_JSON)


def _extract_member(name: str) -> Column:
    data_type, type_pattern = _MEMBER_TYPES[name]
    value = F.col("record")[name]
    has_expected_type = F.schema_of_variant(value).rlike(rf"\A(?:{type_pattern})\z")
    return F.when(has_expected_type, F.try_variant_get(value, "$", data_type))

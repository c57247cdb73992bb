"""Read, load and validate CSV exports of the catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.numbers import percentage, to_identifier
from reeltally.operators.cleaning import CleaningRules
from reeltally.operators.profiling import profile_missing_values, type_evidence
from reeltally.operators.skew import join_lookup
from reeltally.sources import quoted_csv
from reeltally.sources.batch_table import BatchTable
from reeltally.sources.scratch import materialise
from reeltally.sources.tables import MOVIE_FIELDS, RAW_MOVIE_SCHEMA

FILE_ORDER = ("file_id", "record_no")


def parse_raw_movies(
    records: DataFrame, fields: Sequence[str] = MOVIE_FIELDS
) -> DataFrame:
    """Parse CSV records into raw movies: ``file_id``, ``record_no``, the ``fields`` and ``ragged``.

    Fields are resolved by name if the records have a ``header``, otherwise by default position.
    Missing fields are null and extra fields are ignored; either marks the record as ``ragged``.
    Only ``movie_id`` is cast.
    """
    if "header" in records.columns:
        records = records.filter(_validate_header(fields))
        values, expected_width = map(quoted_csv.named_field, fields), F.size("header")
    else:
        values = (F.get("fields", MOVIE_FIELDS.index(name)) for name in fields)
        expected_width = len(MOVIE_FIELDS)
    columns = (value.alias(name) for value, name in zip(values, fields, strict=True))
    return (
        records.filter(F.col("record_no") > 0)
        .select(
            *FILE_ORDER, *columns, (F.size("fields") != expected_width).alias("ragged")
        )
        .withColumn("movie_id", to_identifier("movie_id"))
    )


def read_exports(
    spark: SparkSession,
    source: str,
    by_header: bool = False,
    fields: Sequence[str] = MOVIE_FIELDS,
) -> DataFrame:
    """Read raw movies from a CSV file, directory or glob, a published export or an archive table.

    With ``by_header``, columns are resolved from each file's header, allowing any order and extra
    columns. A header missing one of the ``fields`` then raises an error that names the file.
    """
    return parse_raw_movies(quoted_csv.read_records(spark, source, by_header), fields)


def clean(raw_movies: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the fields of each movie's first valid record, ordered by file and record number."""
    return rules.clean(raw_movies, FILE_ORDER).drop(*FILE_ORDER, "ragged")


def load(files: DataFrame, location: str) -> DataFrame:
    """Append whole files to the raw table at ``location`` and return the full table.

    Loading is idempotent: a ``file_id`` already in the table is skipped without being parsed.
    """
    id_type = dict(files.dtypes)["file_id"]
    schema = f"file_id {id_type}, record_no bigint, {RAW_MOVIE_SCHEMA}, ragged boolean"
    table = BatchTable(files.sparkSession, location, schema)
    if table.next_batch_no() > 0:
        files = files.join(
            table.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    table.append(
        parse_raw_movies(quoted_csv.split_records(files.select("file_id", "content")))
    )
    return table.read()


def audit_files(files: DataFrame) -> DataFrame:
    """Check each whole file for an invalid header, malformed records and duplicate content.

    Records are short or long relative to the file's own header. ``copy_of`` is the first file
    with the same content, matched by SHA-256 digest.
    """
    hashed = files.select(
        "file_id", "content", F.unhex(F.sha2("content", 256)).alias("digest")
    )
    is_header = F.col("record_no") == 0
    width = F.col("width")
    counts_by_width = (
        quoted_csv.split_records(hashed, keep_empty_files=True)
        .groupBy("file_id", "digest", F.array_size("fields").alias("width"))
        .agg(
            F.max(is_header).alias("is_header_width"),
            F.max(
                is_header & F.col("fields").eqNullSafe(F.lit(list(MOVIE_FIELDS)))
            ).alias("ok"),
            F.count_if(~is_header).alias("records"),
            F.count_if(~is_header & F.array_join("fields", "").contains("\n")).alias(
                "multiline"
            ),
        )
    )
    expected = F.max(F.when(F.col("is_header_width"), width)).over(
        Window.partitionBy("file_id")
    )
    metrics = {
        "records": F.col("records"),
        "short_records": F.when(width < F.col("expected"), F.col("records")).otherwise(
            0
        ),
        "long_records": F.when(width > F.col("expected"), F.col("records")).otherwise(
            0
        ),
        "multiline_records": F.col("multiline"),
    }
    counts = materialise(
        counts_by_width.withColumn("expected", expected)
        .groupBy("file_id", "digest")
        .agg(
            F.max("ok").alias("header_ok"),
            *(F.sum(metrics[name]).alias(name) for name in metrics),
        )
    )
    duplicate_digests = (
        counts.groupBy("digest")
        .agg(F.min("file_id").alias("original"), F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )
    copy_of = F.nullif(F.col("original"), F.col("file_id")).alias("copy_of")
    return join_lookup(
        counts,
        duplicate_digests,
        ["digest"],
        spread=["file_id"],
        how="left",
        sizes="deliveries",
    ).select("file_id", "header_ok", *metrics, copy_of)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each header column in every whole file, with supporting statistics."""
    is_header = F.col("record_no") == 0
    text = F.col("text")
    type_metrics = type_evidence(F.when(~is_header, text))
    return (
        quoted_csv.split_records(files.select("file_id", "content"), with_header=True)
        .select("*", F.posexplode("header").alias("index", "column_name"))
        .withColumn("text", F.get("fields", F.col("index")))
        .groupBy("file_id", (F.col("index") + 1).alias("column_no"), "column_name")
        .agg(*(metric.alias(name) for name, metric in type_metrics.items()))
    )


def profile_missing_by_file(raw_movies: DataFrame) -> DataFrame:
    """Compare each file's missing-value rate per field with the overall rate, ``usual_pct``.

    ``z_score`` is the number of standard errors by which the file exceeds that rate, which tells a
    broken export from sampling noise in a small one. It is null if the overall rate is 0% or 100%.
    """
    counts = materialise(
        profile_missing_values(
            raw_movies.select("file_id", *MOVIE_FIELDS), by=["file_id"]
        )
    )
    record_count = F.col("total_rows")
    missing_count = F.col("missing")
    rate = F.col("rate")
    # Safe to broadcast: one row for each of the eleven fields.
    overall_rates = counts.groupBy("field").agg(
        percentage(F.sum(missing_count), F.sum(record_count)).alias("usual_pct"),
        (F.sum(missing_count) / F.sum(record_count)).alias("rate"),
    )
    standard_error = F.sqrt(rate * (1 - rate) / record_count)
    return counts.join(F.broadcast(overall_rates), "field").select(
        "file_id",
        "field",
        record_count.alias("records"),
        "missing",
        "missing_pct",
        "usual_pct",
        F.try_divide(missing_count / record_count - rate, standard_error).alias(
            "z_score"
        ),
    )


def _validate_header(fields: Sequence[str]) -> Column:
    """Return a predicate that is true if ``header`` has all the fields and raises otherwise."""
    missing_fields = F.array_join(F.array_except(F.lit(list(fields)), "header"), ", ")
    message = F.format_string(
        "the export %s lacks the columns %s", "file_id", missing_fields
    )
    return F.assert_true(missing_fields == "", message).isNull()

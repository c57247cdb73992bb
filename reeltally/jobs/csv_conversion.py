"""Convert arbitrary CSV files to a single Parquet table with inferred column types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators import profiling
from reeltally.operators.cleaning import cast_numeric_fields
from reeltally.sources.quoted_csv import named_field, read_records
from reeltally.sources.scratch import Workspace
from reeltally.sources.versions import publish_table

# Input with more distinct column names than this is assumed to have no headers and is rejected.
MAX_COLUMNS = 10_000


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish and return the records at ``source`` with the union of all header columns.

    Fields are resolved against each file's header. As in Spark, names are case-insensitive; empty
    or duplicate names are replaced by positional ones. Types are inferred from all values, so no
    value is lost in casting.
    """
    with Workspace(spark, "conversion") as workspace:
        records = read_records(spark, source, with_header=True)
        records = workspace.save(
            records.withColumn("header", _sanitize_column_names(F.col("header")))
        )
        columns = [
            named_field(key).alias(name) for key, name in _collect_column_names(records)
        ]
        data_df = records.filter(F.col("record_no") > 0)
        untyped_df = data_df.withColumn(
            "header", _lowercase_names(F.col("header"))
        ).select(*columns)
        numeric_fields = profiling.infer_types(untyped_df).filter(
            "inferred_type != 'string'"
        )
        numeric_types = dict(numeric_fields.select("field", "inferred_type").collect())
        return publish_table(cast_numeric_fields(untyped_df, numeric_types), output)


def _lowercase_names(names: Column) -> Column:
    return F.transform(names, lambda name: F.lower(name))


def _sanitize_column_names(header: Column) -> Column:
    def sanitize_name(name, index):
        is_first = (
            F.array_position(_lowercase_names(header), F.lower(name)) == index + 1
        )
        return F.when(is_first, name).otherwise(
            F.concat(F.lit("_c"), index.cast("string"))
        )

    return F.transform(header, sanitize_name)


def _collect_column_names(records: DataFrame) -> list[tuple[str, str]]:
    """Return (lowercase name, first-seen spelling) pairs in order of first occurrence."""
    headers = records.filter(F.col("record_no") == 0)
    names = headers.select("file_id", F.posexplode("header").alias("index", "name"))
    first_seen = names.groupBy(F.lower("name").alias("key")).agg(
        F.min(F.struct("*")).alias("first")
    )
    column_names = (
        first_seen.orderBy("first").select("key", "first.name").take(MAX_COLUMNS + 1)
    )
    if not column_names:
        raise ValueError("there is no CSV file with a header")
    if len(column_names) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} columns")
    return column_names

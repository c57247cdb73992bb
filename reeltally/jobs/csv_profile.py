"""Profile the column types, missing values and statistics of CSV files with any schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.columns import evaluate_once
from reeltally.functions.numbers import percentage, to_number
from reeltally.functions.text import is_missing
from reeltally.operators.profiling import type_evidence
from reeltally.sources.quoted_csv import read_records
from reeltally.sources.tables import is_table
from reeltally.sources.versions import publish_table

_MAX_DISPLAY_COLUMNS = 1000


def run(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish and return the ``profile`` of the CSV files at ``source``, and print a summary."""
    records = read_records(spark, source, with_header=True)
    profile_df = publish_table(profile(records), f"{output}/profile")
    if not is_table(source) and profile_df.isEmpty():
        raise ValueError("there is no CSV file with a header")
    summary_df = profile_df.select(
        "column_name", "inferred_type", "missing", "missing_pct"
    )
    summary_df.orderBy("column_name").show(_MAX_DISPLAY_COLUMNS, truncate=40)
    return profile_df


def profile(records: DataFrame) -> DataFrame:
    """Return one row per ``column_name``, aggregated in one pass over all files that contain it.

    Columns are resolved against each file's header by exact name. Unnamed columns, later duplicates
    of a name and fields beyond the header are ignored. Statistics cover a column's numeric values,
    even if its other values cause it to be inferred as a string.
    """
    name, index, value, number = map(F.col, ("column_name", "index", "value", "number"))
    is_data_row = F.col("record_no") > 0
    total = F.count_if(is_data_row)
    missing = F.count_if(is_data_row & is_missing(value))
    return (
        records.select("*", F.posexplode("header").alias("index", "column_name"))
        .filter(F.array_position("header", name) == index + 1)
        .select(
            name,
            "record_no",
            F.when(is_data_row, F.get("fields", index)).alias("value"),
        )
        .withColumn("number", evaluate_once(to_number(value, "double")))
        .groupBy(name)
        .agg(
            F.count_if(~is_data_row).alias("files"),
            total.alias("records"),
            missing.alias("missing"),
            percentage(missing, total).alias("missing_pct"),
            type_evidence(value)["inferred_type"].alias("inferred_type"),
            F.count(number).alias("numbers"),
            F.avg(number).alias("mean"),
            F.stddev_samp(number).alias("stddev"),
            F.min(number).alias("minimum"),
            F.max(number).alias("maximum"),
        )
    )

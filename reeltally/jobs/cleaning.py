"""Profile CSV exports, apply light cleaning and report data quality metrics."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators import profiling
from reeltally.plans import exports
from reeltally.plans.catalogue import LIGHT_RULES, LIST_FIELDS, NUMERIC_TYPES
from reeltally.sources.tables import MOVIE_FIELDS
from reeltally.sources.versions import publish_table


def run(
    spark: SparkSession, source: str, output: str, by_header: bool = False
) -> DataFrame:
    """Clean the exports at ``source`` and return the data quality report.

    Publishes ``raw``, ``movies`` and ``report`` under ``output``, and prints the inferred schema
    and sample records from before and after cleaning. The CSV is parsed only once.
    """
    raw_df = publish_table(
        exports.read_exports(spark, source, by_header), f"{output}/raw"
    )
    raw_movies = raw_df.select(*MOVIE_FIELDS)
    with ThreadPoolExecutor(1) as pool:
        types_future = pool.submit(
            inheritable_thread_target(spark)(_infer_types), raw_movies
        )
        movies = publish_table(exports.clean(raw_df, LIGHT_RULES), f"{output}/movies")
        report_df = publish_table(report(raw_movies, movies), f"{output}/report")

    print("Raw records, with the types that their values would fit")
    for name in MOVIE_FIELDS:
        print(f" |-- {name}: {types_future.result().get(name, 'string')}")
    raw_movies.show(5, truncate=40)
    print("Cleaned movies")
    movies.printSchema()
    movies.select("movie_id", "title", "year", "rating_score", *LIST_FIELDS).show(
        10, truncate=30
    )
    return report_df


def report(raw_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a long-format report with one ``value`` per ``subject`` and ``measure``.

    Includes row counts before and after cleaning, missing values for each raw field, and summary
    statistics for each cleaned numeric field.
    """
    count_before = raw_df.select(F.count("*")).scalar()
    count_after = F.col("after")
    counts_df = movies.select(F.count("*").alias("after")).select(
        F.lit("rows").alias("field"),
        count_before.alias("before"),
        count_after,
        (count_before - count_after).alias("removed"),
    )
    missing_df = profiling.profile_missing_values(raw_df).select(
        "field", "missing", "missing_pct"
    )
    stats_df = profiling.describe(movies, list(NUMERIC_TYPES)).withColumnsRenamed(
        {"value_count": "count", "minimum": "min", "maximum": "max"}
    )
    return (
        _unpivot_measures(counts_df)
        .union(_unpivot_measures(missing_df))
        .union(_unpivot_measures(stats_df))
    )


def _infer_types(rows: DataFrame) -> dict[str, str]:
    long_df = rows.unpivot(
        [], [F.col(name).cast("string") for name in rows.columns], "field", "text"
    )
    inferred_type = profiling.type_evidence("text")["inferred_type"]
    return dict(long_df.groupBy("field").agg(inferred_type).collect())


def _unpivot_measures(table: DataFrame) -> DataFrame:
    measures = [F.col(name).cast("double") for name in table.columns if name != "field"]
    return table.unpivot(F.col("field").alias("subject"), measures, "measure", "value")

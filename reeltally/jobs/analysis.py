"""Clean CSV exports once and publish five analysis reports on the result."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.plans import exports, genres, rankings, trends
from reeltally.plans.catalogue import ANALYSIS_RULES, VIEW_NAME
from reeltally.sources.versions import get_current_path, publish_table, read_published


class Report(NamedTuple):
    """A report's plan and the columns it contributes to the job summary.

    Reports without a ``position`` column have only a few rows per decade. Their row numbers come
    from sorting by the ``descending`` columns, then the ``ascending`` columns.
    """

    plan: Callable[[DataFrame], DataFrame]
    label: str
    score: str
    amount: str
    descending: Sequence[str] = ()
    ascending: Sequence[str] = ()


REPORTS = {
    "genre_stats": Report(genres.statistics, "genre", "avg_rating", "movie_count"),
    "top_rated": Report(rankings.best_overall, "title", "rating_score", "rating_count"),
    "decade_trend": Report(
        trends.per_decade, "decade", "avg_rating", "movie_count", ascending=["decade"]
    ),
    "decade_top3": Report(
        rankings.best_per_decade,
        "title",
        "rating_score",
        "rating_count",
        descending=["decade"],
        ascending=["rank_in_decade"],
    ),
    "above_decade_avg": Report(
        rankings.best_margins, "title", "rating_above_decade_avg", "rating_count"
    ),
}


def run(
    spark: SparkSession, source: str, output: str, by_header: bool = False
) -> DataFrame:
    """Analyse the exports at ``source`` and return a summary of all reports.

    Publishes the cleaned ``movies`` and each of ``REPORTS`` under ``output``, and registers the
    movies as a temporary view. Each report reads only the columns it needs from the stored table.
    Reports run concurrently so that their small final stages do not leave the cluster idle.
    """
    cleaned_df = exports.clean(
        exports.read_exports(spark, source, by_header), ANALYSIS_RULES
    )
    movies = publish_table(cleaned_df, f"{output}/movies")
    movies.createOrReplaceTempView(VIEW_NAME)

    def run_report(name):
        return _build_digest(
            name, publish_table(REPORTS[name].plan(movies), f"{output}/{name}")
        )

    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_report), name)
            for name in REPORTS
        ]
    count_df = movies.select(
        F.lit("dataset").alias("report"),
        F.lit(1).alias("position"),
        F.lit("movies").alias("label"),
        F.lit(None).cast("double").alias("score"),
        F.count("*").alias("amount"),
    )
    return reduce(
        DataFrame.unionByName, (future.result() for future in futures), count_df
    )


def show_reports(
    spark: SparkSession, output: str, rows: int = 100, width: int = 40
) -> None:
    """Print the path and sorted rows of each report that ``run`` published under ``output``."""
    for name in REPORTS:
        print(f"{name}: {get_current_path(spark, f'{output}/{name}')}")
        report_df = _add_position(name, read_published(spark, f"{output}/{name}"))
        report_df.orderBy("position").drop("position").show(rows, truncate=width)


def _add_position(name: str, rows: DataFrame) -> DataFrame:
    if "position" in rows.columns:
        return rows
    window = Window.orderBy(
        *map(F.desc, REPORTS[name].descending), *REPORTS[name].ascending
    )
    return rows.withColumn("position", F.row_number().over(window))


def _build_digest(name: str, rows: DataFrame) -> DataFrame:
    report = REPORTS[name]
    rows = _add_position(name, rows)
    return rows.select(
        F.lit(name).alias("report"),
        "position",
        F.col(report.label).cast("string").alias("label"),
        F.col(report.score).alias("score"),
        F.col(report.amount).alias("amount"),
    )

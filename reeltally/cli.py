"""Command-line interface for running jobs, streams, named queries and ad hoc SQL."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import (
    analysis,
    benchmark_summary,
    cleaning,
    csv_conversion,
    csv_profile,
    genre_benchmark,
    word_count,
)
from reeltally.plans import catalogue, exports
from reeltally.queries.registry import QUERIES
from reeltally.session import build_session
from reeltally.sources.versions import get_current_paths, publish_table
from reeltally.streaming.benchmarks import Speedups
from reeltally.streaming.catalogue import (
    DecadeLeaders,
    MissingValueMonitor,
    MovieIngest,
)
from reeltally.streaming.load_tests import OutageSessions, RequestWindows
from reeltally.streaming.words import WordCounts

STREAMS = {
    "movie-ingest": MovieIngest,
    "decade-leaders": DecadeLeaders,
    "missing-monitor": MissingValueMonitor,
    "word-counts": WordCounts,
    "request-windows": RequestWindows,
    "outage-sessions": OutageSessions,
    "speedups": Speedups,
}

# Arguments shared by several subcommands. Each maps to the handler parameter of the same name.
_ARGUMENTS = {
    "source": {
        "help": "a file, folder or glob, or a .parquet table that archives such files"
    },
    "data_dir": {"help": "the folder that holds the raw tables as <name>.parquet"},
    "output": {"help": "the job's own folder, in which it publishes its results"},
    "--output": {"help": "where to publish the result"},
    "--by-header": {
        "action": "store_true",
        "help": "find the fields by name, not by position",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_doc_summary(query)}")
        return
    handler, rows, width = (options.pop(name) for name in ("run", "rows", "width"))
    spark = build_session(f"reeltally {command}")
    result_df = handler(spark, **options)
    if handler is analysis.run:
        analysis.show_reports(spark, options["output"], rows, width)
    else:
        result_df.show(rows, truncate=width)
    if options["output"]:
        for path in get_current_paths(spark, options["output"]):
            print(f"Published {path}")


def _run_benchmark(spark: SparkSession, **options) -> DataFrame:
    return genre_benchmark.run(spark, **options).genres


def _run_question(
    spark: SparkSession, source: str, question: str, output: str | None, by_header: bool
) -> DataFrame:
    movies = exports.clean(
        exports.read_exports(spark, source, by_header), catalogue.ANALYSIS_RULES
    )
    return _publish_if_requested(catalogue.run_movies_sql(movies, question), output)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    query = QUERIES[name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, data_dir, output)
    return _publish_if_requested(query(spark, data_dir), output)


def _run_stream(
    spark: SparkSession, name: str, data_dir: str, output: str, interval: str | None
) -> DataFrame:
    job = STREAMS[name](spark, output)
    job.start(data_dir, interval).awaitTermination()
    return job.result()


def _publish_if_requested(rows: DataFrame, output: str | None) -> DataFrame:
    return publish_table(rows, output) if output else rows


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--rows", type=int, default=50, help="how many result rows to show"
        )
        command.add_argument(
            "--width", type=int, default=40, help="characters shown of each cell"
        )
        command.set_defaults(run=handler)
        return command

    def add_arguments(command: argparse.ArgumentParser, *names: str) -> None:
        for name in names:
            command.add_argument(name, **_ARGUMENTS[name])

    for name, job, flags in [
        ("profile", csv_profile, []),
        ("convert", csv_conversion, []),
        ("clean", cleaning, ["--by-header"]),
        ("analyse", analysis, ["--by-header"]),
        ("summarise", benchmark_summary, []),
        ("count-words", word_count, []),
    ]:
        add_arguments(
            add_command(name, job.run, _get_doc_summary(job)),
            "source",
            "output",
            *flags,
        )

    command = add_command(
        "compare",
        benchmark_summary.compare,
        _get_doc_summary(benchmark_summary.compare),
    )
    command.add_argument(
        "baseline", help="the result file or log of the single machine"
    )
    command.add_argument("one", help="that of the run on one executor")
    command.add_argument("two", help="that of the run on two executors")
    add_arguments(command, "output")

    command = add_command(
        "benchmark", _run_benchmark, _get_doc_summary(genre_benchmark)
    )
    add_arguments(command, "source", "--output", "--by-header")
    command.add_argument(
        "--runs", type=int, default=3, help="how often to run the query"
    )

    command = add_command(
        "sql", _run_question, "Answer SQL over the cleaned exports, named movies."
    )
    add_arguments(command, "source", "--output", "--by-header")
    command.add_argument("question", help="the SQL text")

    command = add_command("query", _run_query, "Run a named query.")
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    add_arguments(command, "data_dir", "--output")

    command = add_command(
        "stream", _run_stream, "Keep a result current as a raw table grows."
    )
    command.add_argument("name", choices=STREAMS)
    add_arguments(command, "data_dir", "output")
    command.add_argument(
        "--interval", help='keep looking for new files, such as "1 minute"'
    )
    return parser

"""Summarise benchmark trials from result files and Spark logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import all_of
from reeltally.functions.text import strip_byte_order_mark
from reeltally.functions.times import seconds_between
from reeltally.functions.timings import amdahl_speedup, array_mean, parallel_fraction
from reeltally.sources.result_records import (
    RESULT_MEMBERS,
    extract_results,
    is_json_file,
)

# The setups required for a complete trial, keyed by executor count.
SETUPS = {0: "baseline", 1: "one", 2: "two"}

# Matches a line that starts with "yy/MM/dd HH:mm:ss LEVEL ".
_LOG_ENTRY = r"[\r\n](\d\d/\d\d/\d\d \d\d:[0-5]\d:[0-5]\d [A-Z]++ [^\r\n]*+)"
_TIMESTAMP_LENGTH = len("yy/MM/dd HH:mm:ss")

# Captures "N: T" from a line that ends with "run N: T s" or "pass N: T s".
_TIMING = r"(?:run|pass) ([0-9]++: [0-9]++(?:\.[0-9]++)?) s(?![^\r\n])"
# Progress lines report times to four decimal places.
_LOGGED_PRECISION = 1e-4


def is_comparable() -> Column:
    """Return whether an extracted result has a trial id, an executor count and a positive time."""
    has_keys = F.col("trial_id").isNotNull() & F.col("executors").isNotNull()
    return has_keys & (F.col("average_seconds") > 0)


def pivot_trial_setups(results: DataFrame) -> DataFrame:
    """Pivot to one row per trial with the latest file's record for each of ``SETUPS``, or null."""

    def get_latest_result(executors):
        is_candidate = is_comparable() & (F.col("executors") == executors)
        return F.max_by(
            F.struct(*RESULT_MEMBERS), F.when(is_candidate, F.col("file_id"))
        )

    return (
        results.filter(F.col("trial_id").isNotNull())
        .groupBy("trial_id")
        .agg(
            *(
                get_latest_result(executors).alias(name)
                for executors, name in SETUPS.items()
            )
        )
    )


def incomplete_trials(setups: DataFrame) -> DataFrame:
    """Return the incomplete trials from ``pivot_trial_setups`` with their missing setups."""
    missing = (
        F.when(F.col(name).isNull(), executors) for executors, name in SETUPS.items()
    )
    return setups.select(
        "trial_id", F.array_compact(F.array(*missing)).alias("missing_executors")
    ).filter(F.size("missing_executors") > 0)


def summarise_trials(setups: DataFrame) -> DataFrame:
    """Return each complete trial's three ``results`` with speedups, and its Amdahl estimate."""
    seconds = {name: F.col(name)["average_seconds"] for name in SETUPS.values()}
    results = (
        F.col(name).withField("speedup", seconds["baseline"] / seconds[name])
        for name in seconds
    )
    speedup = seconds["one"] / seconds["two"]
    return (
        setups.filter(all_of(F.col(name).isNotNull() for name in seconds))
        .select(
            "trial_id",
            F.array(*results).alias("results"),
            speedup.alias("speedup_1_to_2"),
            parallel_fraction(speedup, 2).alias("parallel_fraction"),
        )
        .withColumn("amdahl_speedup", amdahl_speedup(F.col("parallel_fraction"), 2))
    )


def flatten_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten the metrics from ``summarise_trials`` into top-level columns."""
    results = {
        name: F.col("results")[index] for index, name in enumerate(SETUPS.values())
    }
    return summaries.select(
        "trial_id",
        *(
            result["average_seconds"].alias(f"{name}_seconds")
            for name, result in results.items()
        ),
        *(results[name]["speedup"].alias(f"speedup_{name}") for name in ("one", "two")),
        "speedup_1_to_2",
        "parallel_fraction",
        "amdahl_speedup",
    )


def summarise_logs(files: DataFrame) -> DataFrame:
    """Compute entry, warning and error counts and wall time per log. Entries may be unordered."""

    def count_level(level):
        return F.count(F.when(F.col("level") == level, F.col("at")))

    return (
        _parse_log_entries(files)
        .groupBy("file_id")
        .agg(
            F.count("at").alias("entries"),
            count_level("WARN").alias("warnings"),
            count_level("ERROR").alias("errors"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        .withColumn(
            "wall_seconds", seconds_between("first_at", "last_at").cast("bigint")
        )
    )


def aggregate_alert_patterns(files: DataFrame) -> DataFrame:
    """Group warnings and errors across all logs by message, with each number masked as ``#``.

    Many ``occurrences`` in few ``logs`` suggest isolated bad runs; many logs suggest a persistent
    problem.
    """
    pattern = F.regexp_replace("message", "[0-9]+", "#").alias("pattern")
    return (
        _parse_log_entries(files)
        .filter(F.col("level").isin("WARN", "ERROR") & F.col("at").isNotNull())
        .groupBy("level", pattern)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_id").alias("logs"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


def recover_run_times(files: DataFrame) -> DataFrame:
    """Extract run times from each log's progress lines and reconcile them with its result record.

    Only the last attempt is used, starting at the last run numbered 1. The ``verdict`` is
    ``recovered`` if the log has no record with run times, ``confirmed`` if the record matches and
    ``conflict`` if it does not. A log without progress lines gets ``no_runs``.
    """
    timings = F.regexp_extract_all("content", F.lit(_TIMING))
    logs = extract_results(files.filter(~is_json_file()).withColumn("timings", timings))
    restarts = F.transform(
        "timings", lambda timing, index: F.when(timing.rlike("^0*1:"), index)
    )
    attempt = F.slice(
        "timings", F.zeroifnull(F.array_max(restarts)) + 1, F.size("timings")
    )
    times = F.transform(
        attempt, lambda timing: F.substring_index(timing, " ", -1).cast("double")
    )

    def is_within_tolerance(logged, recorded):
        # Round so floating-point error cannot push a difference equal to the tolerance above it.
        return F.round(F.abs(logged - recorded), 10) <= _LOGGED_PRECISION

    matches = F.zip_with("logged_seconds", "runs_seconds", is_within_tolerance)
    verdict = (
        F.when(F.size("logged_seconds") == 0, "no_runs")
        .when(F.col("runs_seconds").isNull(), "recovered")
        .when(F.forall(matches, lambda is_match: is_match), "confirmed")
        .otherwise("conflict")
    )
    return logs.withColumn("logged_seconds", times).select(
        "file_id",
        "trial_id",
        "logged_seconds",
        array_mean("logged_seconds").alias("logged_average"),
        verdict.alias("verdict"),
    )


def _parse_log_entries(files: DataFrame) -> DataFrame:
    """Parse each timestamped log line into ``at``, ``level`` and ``message``.

    A log without such lines yields one placeholder row. Only rows with a valid ``at`` are entries.
    """
    text = F.concat(F.lit("\n"), strip_byte_order_mark("content"))
    lines = F.regexp_extract_all(text, F.lit(_LOG_ENTRY))
    timestamp = F.replace(
        F.substring("line", 1, _TIMESTAMP_LENGTH), F.lit("/"), F.lit("-")
    )
    body = F.substr("line", F.lit(_TIMESTAMP_LENGTH + 2))
    return (
        files.filter(~is_json_file())
        .select("file_id", F.explode_outer(lines).alias("line"))
        .select(
            "file_id",
            F.concat(F.lit("20"), timestamp).try_cast("timestamp_ntz").alias("at"),
            F.substring_index(body, " ", 1).alias("level"),
            F.substr(body, F.instr(body, " ") + 1).alias("message"),
        )
    )

"""Full-record movie updates, which may be late-arriving or duplicated."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.ordered import SlicedWindow
from reeltally.operators.profiling import aggregate_per_field
from reeltally.operators.ranking import first_per_key
from reeltally.plans.catalogue import ANALYSIS_RULES
from reeltally.sources.tables import MOVIE_FIELDS

# Updates use the catalogue's cleaning rules and also require a fetch timestamp.
UPDATE_RULES = replace(
    ANALYSIS_RULES, required=("fetched_at", *ANALYSIS_RULES.required)
)

# Sorting ascending by these columns orders a movie's updates from oldest to newest.
VERSION_ORDER = ("fetched_at", "update_id")


def newest_versions(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest row for each movie, optionally also grouped by the ``per`` columns."""
    return first_per_key(
        versions, ["movie_id", *per], [F.desc(name) for name in VERSION_ORDER]
    )


def build_score_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each movie's score.

    Consecutive valid updates with the same score form one version, valid from its first fetch
    until that of the next version. The current version has a null ``valid_to``.
    """
    valid_updates = (
        UPDATE_RULES.valid_rows(updates)
        .select("movie_id", *VERSION_ORDER, "rating_score")
        .distinct()
    )
    score_changed = ~F.get("before", 0).eqNullSafe(F.col("rating_score"))
    versioned = (
        SlicedWindow.of(valid_updates, ["movie_id"], VERSION_ORDER)
        .preceding("before", "rating_score", 1)
        .accumulate(sums_before={"versions_before": score_changed.cast("int")})
    )
    # Also emit each score change under the version it closes, to get valid_to without a self-join.
    previous_version = F.col("versions_before")
    row_version = previous_version + score_changed.cast("int")
    belongs_to_version = F.col("version_no") == row_version
    return (
        versioned.rows.withColumn(
            "version_no", F.explode(F.sequence(previous_version, row_version))
        )
        .filter(F.col("version_no") > 0)
        .groupBy("movie_id", "version_no")
        .agg(
            F.min(F.when(belongs_to_version, F.col("rating_score"))).alias(
                "rating_score"
            ),
            F.min("fetched_at").alias("valid_from"),
            F.min(F.when(~belongs_to_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(belongs_to_version).alias("fetches"),
        )
    )


def count_field_changes(updates: DataFrame) -> DataFrame:
    """Count how often each cleaned field changes between a movie's consecutive valid updates.

    Fields that rarely change need not be refetched. Values are shuffled as 64-bit hashes.
    """
    fields = MOVIE_FIELDS[1:]
    hashes = F.array(*map(F.xxhash64, fields)).alias("hashes")
    valid_updates = (
        UPDATE_RULES.valid_rows(updates)
        .select("movie_id", *VERSION_ORDER, hashes)
        .distinct()
    )
    lagged = SlicedWindow.of(valid_updates, ["movie_id"], VERSION_ORDER).preceding(
        "before", "hashes", 1
    )
    previous_hashes = F.get("before", 0)
    current_hashes = F.col("hashes")
    change_flags = lagged.rows.withColumns(
        {name: previous_hashes[i] != current_hashes[i] for i, name in enumerate(fields)}
    )
    change_counts = aggregate_per_field(
        change_flags,
        fields,
        lambda flag: {"refetches": F.count(flag), "changes": F.count_if(flag)},
    )
    return change_counts.withColumn("change_rate", F.try_divide("changes", "refetches"))

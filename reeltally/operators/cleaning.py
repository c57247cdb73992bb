"""Declarative data cleaning rules and reporting on rejected rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reeltally.functions.columns import ColumnOrName, all_of, as_column, evaluate_once
from reeltally.functions.numbers import to_number
from reeltally.operators.ranking import first_per_key
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import materialise

ANY_NUMBER = (float("-inf"), float("inf"))
REPEATED_ID = "repeated_id"


def require(rows: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``fields``. Unlike ``dropna``, the filter is pushed down."""
    return rows.filter(all_of(as_column(name).isNotNull() for name in fields))


def cast_numeric_fields(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast fields to the given numeric types; invalid values become null."""
    return rows.withColumns(
        {name: to_number(name, type_) for name, type_ in types.items()}
    )


def filter_by_ranges(
    rows: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Keep rows whose fields are within their inclusive ranges; nulls never match."""
    return rows.filter(
        all_of(as_column(name).between(*bounds) for name, bounds in ranges.items())
    )


def fill_nulls(rows: DataFrame, values: Mapping[str, str | int | float]) -> DataFrame:
    """Replace nulls, raising ``TypeError`` for a string fill in a numeric field or vice versa."""
    schema = rows.schema
    for name, value in values.items():
        if isinstance(value, str) != isinstance(schema[name].dataType, StringType):
            raise TypeError(f"cannot fill {schema[name].simpleString()} with {value!r}")
    return rows.fillna(dict(values)) if values else rows


@dataclass(frozen=True)
class CleaningRules:
    """Validation and cleaning rules for a table, applied in attribute order.

    Attributes:
        required: Fields whose raw value must not be null. Blank strings do not count as null.
        numbers: Target type of each numeric field.
        ranges: Allowed ranges for the ``numbers`` fields that must parse successfully.
        fills: Replacement values for nulls, including nulls from failed numeric casts.
        key: Deduplication key. Validation runs first, so an invalid row never replaces a valid one.
        labels: Short field aliases used in the names of the numeric and range rules.
    """

    required: Sequence[str]
    numbers: Mapping[str, str]
    ranges: Mapping[str, tuple[float, float]]
    fills: Mapping[str, str | int | float]
    key: str
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        untyped = sorted(set(self.ranges) - set(self.numbers))
        if untyped:
            raise ValueError(f"fields with a range need a numeric type: {untyped}")
        if self.key not in self.required:
            raise ValueError(f"the key {self.key} must be a required field")

    def valid_rows(self, raw: DataFrame) -> DataFrame:
        """Return the valid rows, cast and null-filled but not yet deduplicated."""
        rows = require(raw, self.required).withColumns(self._conversions)
        return fill_nulls(filter_by_ranges(rows, self.ranges), self.fills)

    def clean(self, raw: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
        """Return the first valid row per key according to ``order_by``, cast and null-filled."""
        return first_per_key(self.valid_rows(raw), [self.key], order_by)

    @cached_property
    def violations(self) -> dict[str, Column]:
        """Ordered mapping of each rule name to a predicate matching raw rows that violate it."""
        predicates = {
            f"null_{name}": as_column(name).isNull() for name in self.required
        }
        for name, bounds in self.ranges.items():
            label = self.labels.get(name, name)
            parsed = to_number(name, self.numbers[name])
            predicates[f"{label}_not_number"] = (
                as_column(name).isNotNull() & parsed.isNull()
            )
            predicates[f"{label}_out_of_range"] = parsed.between(*bounds).eqNullSafe(
                False
            )
        return predicates

    def first_violation(self) -> Column:
        """Return the name of the first rule a raw row violates, or null if the row is valid."""
        return F.coalesce(
            *(F.when(violated, rule) for rule, violated in self.violations.items())
        )

    def invalid_rows(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that fail validation, with their ``reason``."""
        return raw.withColumn("reason", self.first_violation()).filter(
            F.col("reason").isNotNull()
        )

    @cached_property
    def _conversions(self) -> dict[str, Column]:
        """The casts of ``cast_numeric_fields``, without reparsing a value for each range bound."""
        casts = {name: to_number(name, type_) for name, type_ in self.numbers.items()}
        return {**casts, **{name: evaluate_once(casts[name]) for name in self.ranges}}


def find_rejected_rows(
    raw: DataFrame, rules: CleaningRules, order_col: str
) -> DataFrame:
    """Return every raw row that ``rules.clean`` drops, including duplicates of a key.

    ``reason`` is the first rule violated. ``kept_<order_col>`` identifies the row retained for the
    same key, if any. The values of ``order_col`` must be unique.
    """
    kept_col = f"kept_{order_col}"
    validated = raw.withColumn("reason", rules.first_violation())
    duplicate_keys = materialise(
        validated.groupBy(rules.key)
        .agg(
            F.min(F.when(F.col("reason").isNull(), F.col(order_col))).alias(kept_col),
            F.count("*").alias("_rows"),
        )
        .filter(F.col(kept_col).isNotNull() & (F.col("_rows") > 1))
    )
    reason = F.coalesce(
        "reason", F.when(F.col(order_col) != F.col(kept_col), REPEATED_ID)
    )
    return (
        join_lookup(
            validated,
            duplicate_keys,
            [rules.key],
            spread=[order_col],
            how="left",
            sizes="_rows",
        )
        .select(*map(as_column, raw.columns), reason.alias("reason"), kept_col)
        .filter(F.col("reason").isNotNull())
    )


def build_rule_report(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build a data quality report with one row per rule, in a single scan.

    ``violations`` counts the rows that violate the rule, ``removed`` those of them that violate no
    earlier rule, and ``remaining`` the rows left after applying it.
    """
    violations = rules.violations
    is_valid = all_of(~as_column(rule) for rule in violations)
    # Aggregate to one row per observed combination of violations.
    violation_counts = (
        raw.select(
            rules.key, *(violated.alias(rule) for rule, violated in violations.items())
        )
        .groupBy(*map(as_column, violations))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.when(is_valid, F.col(rules.key))).alias("kept"),
        )
    )
    row_count = F.col("rows")
    passed = F.lit(True)
    entries = []
    for rule in violations:
        violated = as_column(rule)
        conditions = (violated, passed & violated, passed & ~violated)
        entries.append(
            (rule, *(F.when(condition, row_count) for condition in conditions))
        )
        passed = passed & ~violated
    duplicate_count = F.when(passed, row_count - F.col("kept"))
    entries.append((REPEATED_ID, duplicate_count, duplicate_count, F.col("kept")))
    report = F.array(
        *(
            _build_report_row(rule_no, *entry)
            for rule_no, entry in enumerate(entries, 1)
        )
    )
    return violation_counts.agg(report.alias("report")).select(F.inline("report"))


def _build_report_row(
    rule_no: int, rule: str, violations: Column, removed: Column, remaining: Column
) -> Column:
    counts = {"violations": violations, "removed": removed, "remaining": remaining}
    totals = (
        F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in counts.items()
    )
    return F.struct(F.lit(rule_no).alias("rule_no"), F.lit(rule).alias("rule"), *totals)

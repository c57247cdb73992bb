"""Numeric parsing for dirty text, and arithmetic that does not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column

# Stricter than a cast, which also accepts exponents, "NaN", "7d" and surrounding tabs.
NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"

# A scale of 15 preserves the precision of a double for values of roughly 1 to 10.
_VALUE_DECIMAL_TYPE = "decimal(22,15)"
_TOTAL_DECIMAL_TYPE = "decimal(32,15)"


def is_number(text: ColumnOrName) -> Column:
    """Check for ASCII digits with an optional sign and fraction, ignoring surrounding spaces."""
    return as_column(text).rlike(NUMBER_PATTERN)


def to_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as ``double``, ``int`` or ``bigint``.

    Integer types truncate toward zero. Non-numeric or overflowing values become null regardless
    of the session's ANSI mode.
    """
    text = as_column(text).cast("string")
    if data_type == "double":
        value = text.try_cast("double")
        return F.when(
            is_number(text) & ((F.octet_length(text) < 309) | is_finite(value)), value
        )
    return F.when(is_number(text), F.substring_index(text, ".", 1).try_cast(data_type))


def to_identifier(text: ColumnOrName) -> Column:
    """Parse text as a ``bigint`` id. Unlike counts, ids with a fractional part become null."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_plain_text(value: ColumnOrName) -> Column:
    """Format a double without scientific notation so it round-trips through ``to_number``."""
    value = as_column(value)
    default_text = value.cast("string")
    fixed_point = F.regexp_replace(
        F.format_string("%.340f", value), r"(?<=[0-9])0+\z", ""
    )
    return F.when(default_text.contains("E"), fixed_point).otherwise(default_text)


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN (which Spark sorts above infinity)."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``low..high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate toward zero without converting to floating point."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_percent_of(count: Column, percent: int) -> Column:
    """Compute ``ceil(count * percent / 100)`` for a non-negative count in integer arithmetic."""
    return integer_divide(count * percent + 99, 100)


def bucket_start(value: ColumnOrName, width: int) -> Column:
    """Floor an integer to a multiple of ``width``: 1994 gives 1990 for a width of 10."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(width))


def to_decimal(value: ColumnOrName) -> Column:
    """Cast a double below ten million to the decimal matching its string representation.

    Floating-point sums depend on the order of addition, so a mean of 5.225 can round to either
    5.22 or 5.23. Decimal sums are order-independent, and additions can be reversed exactly.
    """
    return as_column(value).cast(_VALUE_DECIMAL_TYPE)


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide an integer or decimal by a positive count and round to the nearest ``bigint``.

    Ties round away from zero. Returns null if the count is 0.
    """
    offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return integer_divide(numerator * 2 + offset, F.nullif(denominator, F.lit(0)) * 2)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide like ``rounded_quotient``, but return a double rounded to two decimal places."""
    return (
        rounded_quotient(numerator.cast(_TOTAL_DECIMAL_TYPE) * 100, denominator) / 100
    )


def rounded_diff_from_mean(value: ColumnOrName, total: Column, count: Column) -> Column:
    """Compute ``value - total / count`` for a ``to_decimal`` sum, rounding once to two places."""
    return rounded_ratio(to_decimal(value) * count.cast("decimal(14,0)") - total, count)


def percentage(count: Column, total: Column) -> Column:
    """Compute ``100 * count / total``, rounded half up to two places; null if ``total`` is 0."""
    return rounded_quotient(count * 10_000, total) / 100

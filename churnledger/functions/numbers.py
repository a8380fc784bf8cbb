"""Column helpers for number parsing, NaN handling and common numeric operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnan, least, lit, stddev_pop, when

# Stricter than Spark's built-in casts, which also accept 'NaN', '1d' and tab padding.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number and propagates it through sums."""
    return when(~isnan(value), value)


def parse_int(text: Column) -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces. Return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent, ignoring surrounding spaces. Return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def spread(column: Column | str) -> Column:
    """Return the population standard deviation, or null for a constant column, where rounding error could make it nonzero."""
    return when(F.min(column) < F.max(column), stddev_pop(column))


def probability_bin(score: Column, n_bins: int) -> Column:
    """Return the zero-based index of a probability's equal-width bin. A score of 1 falls in the last bin."""
    return least(floor(score * n_bins), lit(n_bins - 1)).cast("int")

"""Expressions for null handling, numeric parsing, weighted means and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts '1d', '0x1p3', 'NaN' and 'inf'.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def parse_number(text: str) -> Column:
    """Parse a decimal string with optional whitespace, sign and exponent as a double. Returns null if invalid."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    )


def parse_integer(text: str, data_type: str = "BIGINT") -> Column:
    """Parse a string as an integer. Returns null if it is invalid or overflows ``data_type``."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS {data_type}) END"
    )


def total(value: str) -> Column:
    """Sum the values in a group, returning 0 rather than null if all are null."""
    return F.expr(f"coalesce(sum({value}), 0)")


def weighted_mean(value: str, weight: str) -> Column:
    """Compute a group's weighted mean, or null if its total weight is zero or null.

    Null values are treated as 0, and their weights still count.
    """
    return F.expr(
        f"try_divide(coalesce(sum(({value}) * ({weight})), 0), sum({weight}))"
    )


def round_to_tenth(value: str) -> Column:
    """Round half to even at one decimal place.

    Values within 1e-9 of a midpoint are treated as ties, so floating-point summation order cannot change a
    published figure. Adding zero normalises negative zero.
    """
    tenths = f"(({value}) * 10)"
    midpoint = f"(rint({tenths} - 0.5D) + 0.5D)"
    return F.expr(
        f"rint(IF(abs({tenths} - {midpoint}) <= 1e-8, {midpoint}, {tenths})) / 10 + 0D"
    )

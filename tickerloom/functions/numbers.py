"""Guards against NaN, infinite and out-of-range numbers in provider data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

_INFINITY = float("inf")
_BIGINT_BOUND = 2.0**63


def is_finite(col_name: str) -> Column:
    """Return whether the value is finite, or null for null. Spark orders NaN above infinity."""
    return F.abs(col_name) < _INFINITY


def is_positive(col_name: str) -> Column:
    """Return whether the value is finite and positive, or null for null."""
    value = col(col_name)
    return (value > 0) & (value < _INFINITY)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def fits_bigint(value: Column) -> Column:
    """Return whether the integer part of a double fits in a bigint, or null for null."""
    return (value >= -_BIGINT_BOUND) & (value < _BIGINT_BOUND)


def relative_difference(value_col: str, base_col: str) -> Column:
    """Return `value_col / base_col - 1`, or null unless both are finite and positive."""
    return when(
        is_positive(value_col) & is_positive(base_col),
        try_divide(value_col, base_col) - 1,
    )

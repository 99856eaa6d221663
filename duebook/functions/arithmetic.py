"""Integer arithmetic for points and monetary amounts."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def points_if(condition: Column, points: int) -> Column:
    """Return ``points`` where the condition is true, otherwise 0."""
    return F.when(condition, points).otherwise(0).cast("long")


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Clamp ``value`` to an inclusive range."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or sum with 0."""
    return F.coalesce(value, F.lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)

"""Exact arithmetic for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to three decimal places, with ties away from zero."""
    return (numerator.cast("decimal(20,0)") / denominator).cast("decimal(13,3)")


def rounded_mean(column: str) -> Column:
    """Return the mean of an integer column, rounded to three decimal places.

    Avoids `avg`, which returns a float for integer input and rounds twice for decimal input.
    """
    return rounded_ratio(F.sum(column), F.count(column))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def parse_performance_index(column: str) -> Column:
    """Parse a performance index string, such as "12.4", as a decimal. Invalid values become 0."""
    index = F.col(column)
    is_valid = index.rlike(r"\A-?[0-9]{1,9}(\.[0-9])?\z")
    return F.when(is_valid, index).otherwise("0").cast("decimal(18,1)")

"""Column expressions for arrays parsed from JSON, where both arrays and elements may be null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.numbers import or_zero


def coalesce_array(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def array_length(items: Column | str) -> Column:
    """Return the number of elements as a bigint, or 0 for a null array."""
    return or_zero(F.array_size(items)).cast("bigint")


def fill_nulls_with_zero(numbers: Column | str) -> Column:
    """Replace null array elements with 0."""
    return F.transform(coalesce_array(numbers), or_zero)


def array_sum(numbers: Column | str) -> Column:
    """Return the sum of the elements, or 0 for a null or empty array."""
    return F.aggregate(
        coalesce_array(numbers),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + or_zero(x),
    )


def join_with_commas(numbers: Column | str) -> Column:
    """Join the elements in order into a comma-separated string, such as "7,0,12"."""
    return F.array_join(
        coalesce_array(numbers).cast("array<string>"), ",", null_replacement="0"
    )


def first_item(numbers: Column) -> Column:
    """Return the first element (0 if it is null), or null for a null or empty array."""
    return F.when(array_length(numbers) > 0, or_zero(F.get(numbers, 0)))

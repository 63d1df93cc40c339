"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls with 0, '' or false according to column type. Null timestamps stay null."""
    return df.na.fill(0).na.fill("").na.fill(False)

"""Expressions over the `gameweek` column."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def is_within_horizon(horizon: int) -> Column:
    """Check that the gameweek is from 1 to `horizon`. Supports Parquet predicate pushdown."""
    return F.col("gameweek").between(1, horizon)


def gameweek_series(horizon: int) -> Column:
    """The list 1, 2, ... `horizon`; empty before the season, where `sequence` would count down."""
    series = F.sequence(F.lit(1), F.lit(horizon)) if horizon >= 1 else F.array()
    return series.cast("array<bigint>")


def latest_gameweek(df: DataFrame) -> Column:
    """Return the maximum gameweek in `df` as a scalar subquery."""
    return df.agg(F.max("gameweek")).scalar()


def season_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by `partition_cols` and ordered by gameweek.

    The input must have one row per partition key and gameweek.
    """
    return Window.partitionBy(*partition_cols).orderBy("gameweek")


def previous_gameweek_value(column: Column | str, window: WindowSpec) -> Column:
    """Return the value of `column` at `gameweek - 1`, or null if that gameweek has no row."""
    is_consecutive = F.lag("gameweek").over(window) == F.col("gameweek") - 1
    return F.when(is_consecutive, F.lag(column).over(window))


def next_gameweek_value(column: Column | str, window: WindowSpec) -> Column:
    """Return the value of `column` at `gameweek + 1`, or null if that gameweek has no row."""
    is_consecutive = F.lead("gameweek").over(window) == F.col("gameweek") + 1
    return F.when(is_consecutive, F.lead(column).over(window))

"""Compute ranks and gaps from per-score counts, avoiding windows over manager rows.

Points are small integers with at most a few thousand distinct values, regardless of the number of
managers. Rows are aggregated into one score group per distinct score, windows run over those
groups, and the ranks are joined back to managers. Both sides of that join come directly from a
shuffle, so Spark broadcasts the score groups if they are small and otherwise splits skewed scores
across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.numbers import or_zero
from touchline.operators.ordering import preceding_rows_window


def descending_score_window(
    score_col: str, partition_by: Sequence[str] = ()
) -> WindowSpec:
    """Return a window that orders each partition by descending score."""
    return Window.partitionBy(*partition_by).orderBy(F.desc(score_col))


def rank_score_groups(
    df: DataFrame, score_col: str, partition_by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return one ranked row per partition and distinct score, including any `extra_aggs`.

    `tied` is the score group's row count and `size` is the partition's. `pos` is the competition
    rank (1, 1, 3), and `behind` is the score minus the partition's maximum.
    """
    score_window = descending_score_window(score_col, partition_by)
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    score_groups = df.groupBy(*partition_by, score_col).agg(
        F.count("*").alias("tied"), *extra_aggs
    )
    return score_groups.withColumns(
        {
            "pos": or_zero(F.sum("tied").over(preceding_rows_window(score_window))) + 1,
            "size": F.sum("tied").over(full_window),
            "behind": F.col(score_col) - F.max(score_col).over(full_window),
        }
    )


def standings_order() -> list[Column]:
    """Return the standings sort order: most points, then fewest gameweek points, then manager id."""
    return [F.desc("pts"), F.asc("gw_points"), F.asc("manager_id")]


def first_in_score_group(condition: Column | None = None) -> Column:
    """Return the `opener` aggregate: the first manager in standings order matching `condition`."""
    tie_break = F.struct("gw_points", "manager_id")
    return F.min(
        tie_break if condition is None else F.when(condition, tie_break)
    ).alias("opener")


def with_score_group_gaps(
    score_groups: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `step`: `pts` minus the next higher score with a non-null `opener`, or 0 if none."""
    opener_points = F.when(F.isnotnull("opener"), F.col("pts"))
    higher_scores = descending_score_window("pts", partition_by).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return score_groups.withColumn(
        "step", or_zero(F.col("pts") - F.min(opener_points).over(higher_scores))
    )


def points_gap() -> Column:
    """Return a manager's points minus the previous row's: `step` for the `opener`, otherwise 0."""
    return F.when(
        F.col("manager_id") == F.col("opener.manager_id"), F.col("step")
    ).otherwise(0)

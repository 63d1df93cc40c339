"""Approximate aggregations using fixed-size sketches that are built per task and merged cheaply."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import season_window
from touchline.operators.form import get_gameweek_scores
from touchline.operators.players import PLAYER_WEEK_KEY
from touchline.operators.squads import filter_filled_slots


def estimate_score_percentiles(
    history: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate score `percentiles` per gameweek, within a relative rank error of 1 / `accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    weekly = (
        get_gameweek_scores(history)
        .groupBy("gameweek")
        .agg(
            F.count("*").alias("managers"),
            F.percentile_approx("points", fractions, accuracy).alias("points"),
        )
        .withColumn("percent", F.lit(list(percentiles)).cast("array<bigint>"))
    )
    exploded = weekly.select(
        "gameweek", "managers", F.inline(F.arrays_zip("percent", "points"))
    )
    return exploded.select("gameweek", "percent", "managers", "points")


def estimate_player_reach(allocation: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate the cumulative number of distinct managers who have owned each player, by gameweek.

    The HyperLogLog sketches have 2 ** `precision` registers; the default gives about 1.6% error.
    """
    weekly = (
        filter_filled_slots(allocation)
        .groupBy(*PLAYER_WEEK_KEY)
        .agg(
            F.count("*").alias("picks"),
            F.hll_sketch_agg("manager_id", precision).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(season_window("player_id"))
    return weekly.select(
        *PLAYER_WEEK_KEY,
        "picks",
        F.hll_sketch_estimate(cumulative_sketch).alias("reach"),
    )

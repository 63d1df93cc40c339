"""Flatten player statistics from live responses and join them to managers' picks.

The statistics have one row per player and gameweek regardless of the number of managers. Joins rely
on Spark to broadcast them based on their measured size, which avoids shuffling picks by player.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import parse_performance_index, or_zero
from touchline.operators.frames import fill_defaults
from touchline.schemas import PLAYER_STATS

SQUAD_MEASURES = ("minutes", "goals_scored", "assists", "clean_sheets", "total_points")
PLAYER_WEEK_KEY = ["player_id", "gameweek"]


def flatten_live_responses(live: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten each response to one row per player, with `extra_cols` followed by all statistics."""
    exploded = live.select(
        *extra_cols, "gameweek", F.explode("elements").alias("player")
    )
    return fill_defaults(
        exploded.selectExpr(
            *extra_cols, "player.id AS player_id", "gameweek", "player.stats.*"
        )
    )


def extract_stats_rows(latest_live: DataFrame) -> DataFrame:
    """Extract rows for the player statistics table."""
    return flatten_live_responses(latest_live).select(PLAYER_STATS.columns)


def extract_points_breakdown(latest_live: DataFrame) -> DataFrame:
    """Sum value and points by gameweek, player, fixture and scoring category."""
    breakdown = (
        latest_live.selectExpr("gameweek", "explode(elements) AS player")
        .selectExpr(
            "gameweek", "player.id AS player_id", "explode(player.explain) AS game"
        )
        .selectExpr(
            "gameweek", "player_id", "game.fixture AS fixture_id", "inline(game.stats)"
        )
    )
    return (
        fill_defaults(breakdown)
        .groupBy("gameweek", "player_id", "fixture_id", "identifier")
        .agg(F.sum("value").alias("value"), F.sum("points").alias("points"))
    )


def get_drafted_player_stats(stats: DataFrame, allocation: DataFrame) -> DataFrame:
    """Return statistics for players who were picked at least once."""
    return stats.join(
        allocation.select("player_id").distinct(), "player_id", "left_semi"
    )


def join_player_week(df: DataFrame, stats: DataFrame, how: str = "inner") -> DataFrame:
    """Join `stats` on player and gameweek (inner or left). This is the hot path of most reports.

    Spark looks up a single bigint key about twice as fast as a composite key, so both columns are
    packed into one. Matching on the packed key and the player implies equal gameweeks, which keeps
    the join exact. Players are compared with XOR because Spark would add an equality predicate back
    into the join key.
    """
    packed_key = F.expr("shiftleft(player_id, 6) ^ gameweek")
    lookup = stats.withColumns(
        {"_key": packed_key, "_player": F.col("player_id")}
    ).drop(*PLAYER_WEEK_KEY)
    join_condition = (packed_key == F.col("_key")) & F.expr("player_id ^ _player = 0")
    return df.join(lookup, join_condition, how).drop("_key", "_player")


def get_owned_player_stats(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner join all picks, including the bench, to the player's statistics for that gameweek."""
    return join_player_week(allocation, stats).select(
        *allocation.columns, *SQUAD_MEASURES
    )


def squad_totals(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute season totals for each manager's picks. Duplicate picks are counted each time."""
    parsed_stats = stats.withColumn("ict_index", parse_performance_index("ict_index"))
    sums = (F.sum(measure).alias(measure) for measure in (*SQUAD_MEASURES, "ict_index"))
    pick_stats = join_player_week(allocation, parsed_stats)
    return pick_stats.groupBy("manager_id").agg(F.count("*").alias("picks"), *sums)


def with_points(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add `points` for each row's player and gameweek, defaulting to 0 if statistics are missing."""
    points = stats.select(*PLAYER_WEEK_KEY, F.col("total_points").alias("points"))
    return join_player_week(df, points, "left").withColumn("points", or_zero("points"))

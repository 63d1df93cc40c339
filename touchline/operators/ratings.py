"""Elo-style ratings, updated each gameweek against the other managers in the same league.

An update needs only one league-level value: the sum of the participating managers' ratings. Small
leagues compute it with a window, so their whole season runs in one stage. Leagues too large for one
task stay distributed and use one aggregation per gameweek. Their ids and sums are materialized so
that Spark knows their size and can either broadcast them or use a skew join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.competition import compute_weekly_results
from touchline.operators.skew import ROWS_PER_TASK
from touchline.session import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 32
RATING_SCALE = 400


def manager_ratings(
    managers: DataFrame, history: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute each manager's rating after the last gameweek and the number of updates applied."""
    seasons = materialize(_seasons(compute_weekly_results(managers, history)))
    played_gameweeks = seasons.select(F.explode(F.map_keys("games")).alias("gameweek"))
    gameweeks = sorted(played_gameweeks.agg(F.collect_set("gameweek")).first()[0])
    large_leagues = materialize(
        seasons.groupBy("league_id").count().filter(F.col("count") > rows_per_task)
    )

    small_league_rows = seasons.join(large_leagues, "league_id", "left_anti")
    rated = _apply_rating_updates(small_league_rows, gameweeks, _with_total_by_window)
    if not large_leagues.isEmpty():
        large_league_rows = seasons.join(large_leagues, "league_id", "left_semi")
        rated = rated.unionByName(
            _apply_rating_updates(
                large_league_rows, gameweeks, _with_total_by_aggregate
            )
        )
    return rated.selectExpr(
        "manager_id", "league_id", "bigint(size(games)) AS rounds", "rating"
    )


def _seasons(results: DataFrame) -> DataFrame:
    """Return one row per manager, mapping each gameweek that had opponents to its result."""
    opponents = F.col("wins") + F.col("draws") + F.col("losses")
    actual_score = F.try_divide(F.col("wins") + F.col("draws") / 2, opponents)
    game = F.struct(opponents.alias("opponents"), actual_score.alias("actual"))
    games = F.map_from_entries(
        F.collect_list(F.when(opponents > 0, F.struct("gameweek", game)))
    )
    return results.groupBy("manager_id", "league_id").agg(games.alias("games"))


def _with_total_by_window(rated: DataFrame, stake: Column) -> DataFrame:
    return rated.withColumn("total", F.sum(stake).over(Window.partitionBy("league_id")))


def _with_total_by_aggregate(rated: DataFrame, stake: Column) -> DataFrame:
    rated = materialize(rated)
    totals = rated.groupBy("league_id").agg(F.sum(stake).alias("total"))
    return rated.join(materialize(totals), "league_id")


def _apply_rating_updates(
    seasons: DataFrame,
    gameweeks: list[int],
    with_total: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    rating = F.col("rating")
    active_rating = F.when(F.isnotnull("game"), rating)
    avg_opponent_rating = (F.col("total") - rating) / F.col("game.opponents")
    expected_score = 1 / (
        1 + F.pow(10.0, (avg_opponent_rating - rating) / RATING_SCALE)
    )
    updated_rating = F.coalesce(
        rating + K_FACTOR * (F.col("game.actual") - expected_score), rating
    )

    rated = seasons.withColumn("rating", F.lit(INITIAL_RATING))
    for gameweek in gameweeks:
        gameweek_rows = with_total(
            rated.selectExpr("*", f"games[{gameweek}] AS game"), active_rating
        )
        rated = gameweek_rows.select(*seasons.columns, updated_rating.alias("rating"))
    return rated

"""Compare managers within their league, and leagues with each other.

One open league can hold a large share of all managers. To avoid that skew, managers are compared
through the score groups of `ranking` instead of windows or self-joins over a league. Small rank
tables are materialized so that Spark knows their size and broadcasts them without first shuffling
all rows by score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import season_window, previous_gameweek_value
from touchline.functions.numbers import rounded_ratio
from touchline.operators import ranking
from touchline.operators.form import get_gameweek_scores
from touchline.operators.leagues import get_league_names
from touchline.operators.managers import get_current_profiles, get_primary_leagues
from touchline.operators.ordering import with_row_number
from touchline.operators.skew import salted_join
from touchline.session import materialize

_LEAGUE_WEEK_KEYS = ["league_id", "gameweek"]


def league_tables(managers: DataFrame) -> DataFrame:
    """Return each manager's league rank and overall rank."""
    profiles = get_current_profiles(managers)
    league_ranks = ranking.rank_score_groups(
        profiles, "pts", ["league_id"], ranking.first_in_score_group()
    )
    overall_ranks = ranking.rank_score_groups(profiles, "pts").selectExpr(
        "pts", "pos AS overall_pos"
    )
    return (
        profiles.join(
            ranking.with_score_group_gaps(league_ranks, ["league_id"]),
            ["league_id", "pts"],
        )
        .join(materialize(overall_ranks), "pts")
        .withColumn("dif", ranking.points_gap())
        .selectExpr(
            "manager_id",
            "league_id",
            "pts",
            "size AS league_size",
            "pos AS league_pos",
            "overall_pos",
            "behind",
            "dif",
        )
    )


def compute_standings_by_gameweek(history: DataFrame) -> DataFrame:
    """Compute the overall standings after each gameweek; `movement` is positive if rank improved."""
    totals = get_gameweek_scores(history, "total_points")
    score_ranks = ranking.rank_score_groups(totals, "total_points", ["gameweek"])
    movement = previous_gameweek_value("pos", season_window("manager_id")) - F.col(
        "pos"
    )
    ranked = totals.join(materialize(score_ranks), ["gameweek", "total_points"])
    return ranked.select(*totals.columns, "pos", "behind", movement.alias("movement"))


def _points_at_position(position: Column) -> Column:
    """Aggregate ranked score groups to the points of the manager at the given position."""
    return F.min(F.when(F.col("pos") <= position, F.col("pts")))


def compute_league_strength(managers: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compute the maximum, mean and exact median season points per league, ranked by the mean."""
    median_position = (F.col("size") + 1) / 2
    middle_pair_sum = _points_at_position(
        F.floor(median_position)
    ) + _points_at_position(F.ceil(median_position))
    league_stats = (
        ranking.rank_score_groups(get_current_profiles(managers), "pts", ["league_id"])
        .groupBy("league_id")
        .agg(
            F.sum("tied").alias("managers"),
            F.max("pts").alias("top_pts"),
            rounded_ratio(F.sum(F.col("pts") * F.col("tied")), F.sum("tied")).alias(
                "mean_pts"
            ),
            rounded_ratio(middle_pair_sum, F.lit(2)).alias("median_pts"),
        )
    )
    with_names = league_stats.join(
        get_league_names(leagues), "league_id", "left"
    ).na.fill("")

    # Means have too many distinct values to rank as score groups, so assign row numbers and give
    # tied leagues the minimum.
    numbered = with_row_number(with_names, [F.desc("mean_pts"), "league_id"], "place")
    ranks = numbered.groupBy("mean_pts").agg(F.min("place").alias("strength_pos"))
    return salted_join(numbered, ranks, "mean_pts").select(
        "league_id",
        "league_name",
        "managers",
        "top_pts",
        "mean_pts",
        "median_pts",
        "strength_pos",
    )


def _get_league_scores(managers: DataFrame, history: DataFrame) -> DataFrame:
    return get_gameweek_scores(history).join(
        get_primary_leagues(managers), "manager_id"
    )


def find_gameweek_winners(managers: DataFrame, history: DataFrame) -> DataFrame:
    """Find the top scorers per league and gameweek, with their margin over the next lower score."""
    weekly_scores = materialize(_get_league_scores(managers, history))
    runner_up_points = F.lead("points").over(
        ranking.descending_score_window("points", _LEAGUE_WEEK_KEYS)
    )
    top_scores = materialize(
        ranking.rank_score_groups(weekly_scores, "points", _LEAGUE_WEEK_KEYS)
        .withColumn("margin", F.col("points") - runner_up_points)
        .filter("pos = 1")
    )
    overall_top_scores = materialize(
        top_scores.groupBy("gameweek").agg(F.max("points").alias("record"))
    )
    return (
        weekly_scores.join(top_scores, [*_LEAGUE_WEEK_KEYS, "points"])
        .join(overall_top_scores, "gameweek")
        .selectExpr(
            *_LEAGUE_WEEK_KEYS,
            "manager_id",
            "points",
            "tied AS winners",
            "margin",
            "points = record AS overall_best",
        )
    )


def compute_weekly_results(managers: DataFrame, history: DataFrame) -> DataFrame:
    """Count the league opponents with lower, equal and higher scores per manager and gameweek."""
    weekly_scores = _get_league_scores(managers, history)
    score_ranks = ranking.rank_score_groups(weekly_scores, "points", _LEAGUE_WEEK_KEYS)
    return weekly_scores.join(score_ranks, [*_LEAGUE_WEEK_KEYS, "points"]).selectExpr(
        "manager_id",
        *_LEAGUE_WEEK_KEYS,
        "size - tied - (pos - 1) AS wins",
        "tied - 1 AS draws",
        "pos - 1 AS losses",
    )


def all_play_records(managers: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each manager's record as if they played every league opponent in every gameweek."""
    outcome_totals = (
        F.sum(outcome).alias(outcome) for outcome in ("wins", "draws", "losses")
    )
    by_manager = compute_weekly_results(managers, history).groupBy(
        "manager_id", "league_id"
    )
    return by_manager.agg(F.count("*").alias("weeks"), *outcome_totals)

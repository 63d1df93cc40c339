"""Queries that compare managers within their leagues and over time."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import competition, form, matchday, ratings, sketches
from touchline.plans.loads import read_landed_calendar
from touchline.schemas import LEAGUE, LEAGUE_MEMBER, MANAGER, MANAGER_HISTORY
from touchline.sources.folder import TableFolder
from touchline.sources.resources import FIXTURES, LIVE, PICKS
from touchline.sources.responses import read_latest


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings alongside the managers' overall ranks."""
    return competition.league_tables(TableFolder(spark, data_dir).read(MANAGER))


def standings_by_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall standings after each gameweek, with each manager's rank change."""
    return competition.compute_standings_by_gameweek(
        TableFolder(spark, data_dir).read(MANAGER_HISTORY)
    )


def league_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leagues by their managers' season points."""
    source = TableFolder(spark, data_dir)
    return competition.compute_league_strength(
        source.read(MANAGER), source.read(LEAGUE)
    )


def gameweek_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top scorers per league and gameweek, with the winning margin."""
    source = TableFolder(spark, data_dir)
    return competition.find_gameweek_winners(
        source.read(MANAGER), source.read(MANAGER_HISTORY)
    )


def all_play_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's record as if they played every league opponent in every gameweek."""
    source = TableFolder(spark, data_dir)
    return competition.all_play_records(
        source.read(MANAGER), source.read(MANAGER_HISTORY)
    )


def manager_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo-style ratings for managers against their league opponents."""
    source = TableFolder(spark, data_dir)
    return ratings.manager_ratings(source.read(MANAGER), source.read(MANAGER_HISTORY))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-gameweek rolling mean and above-average streak after each gameweek."""
    return form.compute_rolling_form(TableFolder(spark, data_dir).read(MANAGER_HISTORY))


def points_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each manager's scores to show who is improving."""
    return form.fit_points_trend(TableFolder(spark, data_dir).read(MANAGER_HISTORY))


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles for each gameweek."""
    return sketches.estimate_score_percentiles(
        TableFolder(spark, data_dir).read(MANAGER_HISTORY)
    )


def matchday_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's leaderboard for the current gameweek, with the starters yet to play."""
    source = TableFolder(spark, data_dir)
    is_current = f"gameweek = {read_landed_calendar(source).current_gameweek}"
    return matchday.build_leaderboard(
        read_latest(source, PICKS, "picks").filter(is_current),
        read_latest(source, LIVE).filter(is_current),
        read_latest(source, FIXTURES).filter(is_current),
        source.read(LEAGUE_MEMBER),
    )

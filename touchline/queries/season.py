"""Queries for fixtures and the season calendar derived from them."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import calendar
from touchline.sources.folder import TableFolder
from touchline.sources.resources import FIXTURES
from touchline.sources.responses import read_valid, read_latest


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and completed gameweeks, in-progress flag, and load and gap horizons."""
    return calendar.season_calendar(read_latest(TableFolder(spark, data_dir), FIXTURES))


def flatten_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest fixture list to one row per match."""
    return calendar.explode_fixtures(
        read_latest(TableFolder(spark, data_dir), FIXTURES)
    )


def fixture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, started, not started and finished matches per gameweek."""
    return calendar.fixture_counts(read_latest(TableFolder(spark, data_dir), FIXTURES))


def in_progress_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether play was in progress and whether a refresh was due at each fixture poll."""
    return calendar.play_timeline(read_valid(TableFolder(spark, data_dir), FIXTURES))


def calendar_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current gameweek and load horizon as of each fixture poll."""
    return calendar.calendar_timeline(
        read_valid(TableFolder(spark, data_dir), FIXTURES)
    )

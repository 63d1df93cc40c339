"""Data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import audits, history
from touchline.plans.loads import read_landed_calendar
from touchline.schemas import (
    LEAGUE_MEMBER,
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    PLAYER_STATS,
    SQUAD_SIZE,
    STORED_TABLES,
)
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import LEAGUES
from touchline.sources.responses import read_latest


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six stored tables: row count, emptiness, distinct keys and latest gameweek."""
    source = TableFolder(spark, data_dir)
    return audits.profile_tables({table: source.read(table) for table in STORED_TABLES})


def missing_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gameweeks missing from each registered manager's history."""
    source = TableFolder(spark, data_dir)
    horizon = read_landed_calendar(source).gap_horizon
    return history.missing_gameweeks(
        source.read(MANAGER_HISTORY), source.read(LEAGUE_MEMBER), horizon
    )


def managers_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers with fewer history rows than gameweeks played, sorted by ascending row count."""
    source = TableFolder(spark, data_dir)
    return history.find_managers_with_gaps(
        source.read(MANAGER_HISTORY), read_landed_calendar(source).gap_horizon
    )


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary showing whether the history needs a backfill."""
    source = TableFolder(spark, data_dir)
    horizon = read_landed_calendar(source).gap_horizon
    return history.summarize_gaps(
        source.read(MANAGER_HISTORY), source.read(LEAGUE_MEMBER), horizon
    )


def dropped_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered managers excluded from the standings, with the reason for each."""
    inputs = (LEAGUE_MEMBER, MANAGER, MANAGER_HISTORY, PLAYER_ALLOCATION, PLAYER_STATS)
    return audits.find_excluded_managers(
        *map(TableFolder(spark, data_dir).read, inputs)
    )


def reconcile_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each manager's season points with the sum of their gameweek scores."""
    source = TableFolder(spark, data_dir)
    return audits.reconcile_season_points(
        source.read(MANAGER), source.read(MANAGER_HISTORY)
    )


def reconcile_squad_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gameweek scores that do not match the sum of the starters' stored points."""
    inputs = (MANAGER_HISTORY, PLAYER_ALLOCATION, PLAYER_STATS)
    return audits.reconcile_squad_points(
        *map(TableFolder(spark, data_dir).read, inputs)
    )


def reconcile_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the league standings reported by the API and the stored managers."""
    source = TableFolder(spark, data_dir)
    latest_leagues = materialize(
        read_latest(source, LEAGUES, "league_entries", "standings")
    )
    return audits.reconcile_league_tables(latest_leagues, source.read(MANAGER))


def squad_audit(
    spark: SparkSession, data_dir: str, squad_size: int = SQUAD_SIZE
) -> DataFrame:
    """Find stored squads that are incomplete, contain duplicates or reference missing statistics."""
    source = TableFolder(spark, data_dir)
    return audits.find_invalid_squads(
        source.read(PLAYER_ALLOCATION), source.read(PLAYER_STATS), squad_size
    )

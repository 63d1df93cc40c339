"""Queries that validate fetched responses and flatten them into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import calendar, history, leagues, managers, picks, players
from touchline.plans import intake
from touchline.schemas import LEAGUE
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, FIXTURES, LEAGUES, LIVE, PICKS
from touchline.sources.responses import read_decoded, read_valid, read_latest
from touchline.sources.warehouse import Warehouse


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every fetched manager profile as typed columns."""
    return managers.flatten_entry_responses(
        read_decoded(TableFolder(spark, data_dir), ENTRIES)
    )


def read_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every fetched version of each league's settings, with the lengths of its arrays."""
    source = TableFolder(spark, data_dir)
    return leagues.flatten_league_responses(
        read_valid(source, LEAGUES, *LEAGUES.stored, "standings")
    )


def read_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every fetched squad, with its captaincy, multipliers and substitutions."""
    source = TableFolder(spark, data_dir)
    return picks.flatten_picks_responses(
        read_valid(source, PICKS, "picks", "players", "subs")
    )


def read_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each match as of each poll, for tracking scores and postponements."""
    polls = read_valid(TableFolder(spark, data_dir), FIXTURES).dropDuplicates(["seq"])
    return calendar.explode_fixtures(polls, "seq", "fetched_at")


def read_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read player statistics from every fetched snapshot: in play, final or corrected."""
    snapshots = read_valid(TableFolder(spark, data_dir), LIVE).dropDuplicates(["seq"])
    return players.flatten_live_responses(snapshots, "seq", "fetched_at")


def manager_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile and league name of each valid manager, registered or not."""
    source = TableFolder(spark, data_dir)
    entries = materialize(read_latest(source, ENTRIES, "entry", "first_league"))
    return managers.build_manager_rows(entries, source.read(LEAGUE))


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the gameweek scores in the latest profile of each valid manager, registered or not."""
    return history.extract_history_rows(
        read_latest(TableFolder(spark, data_dir), ENTRIES, "history")
    )


def flatten_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each fetched squad's latest picks, without filtering by registry or load horizon."""
    return picks.extract_allocation_rows(
        read_latest(TableFolder(spark, data_dir), PICKS)
    )


def flatten_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each fetched gameweek's latest player statistics, without filtering by load horizon."""
    return players.extract_stats_rows(read_latest(TableFolder(spark, data_dir), LIVE))


def league_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest settings of each fetched league."""
    return leagues.extract_league_rows(
        read_latest(TableFolder(spark, data_dir), LEAGUES, "league")
    )


def flatten_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current memberships of each fetched league."""
    return leagues.extract_member_rows(
        read_latest(TableFolder(spark, data_dir), LEAGUES, "league_entries")
    )


def league_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct manager ids currently listed in each fetched league."""
    return leagues.extract_member_ids(
        read_latest(TableFolder(spark, data_dir), LEAGUES, "league_entries")
    )


def reported_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings reported by the API, with memberships resolved to managers."""
    source = TableFolder(spark, data_dir)
    return leagues.extract_reported_standings(
        read_latest(source, LEAGUES, "league_entries", "standings")
    )


def points_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down player points by match and scoring category."""
    return players.extract_points_breakdown(
        read_latest(TableFolder(spark, data_dir), LIVE)
    )


def validate_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity and first league of each fetched manager id."""
    return managers.compute_manager_validity(
        read_decoded(TableFolder(spark, data_dir), ENTRIES)
    )


def manager_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a manager's team name and first league, with its validity period."""
    return managers.build_profile_versions(
        read_valid(TableFolder(spark, data_dir), ENTRIES)
    )


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores for closed gameweeks that changed between two fetches."""
    return history.find_score_corrections(
        read_valid(TableFolder(spark, data_dir), ENTRIES)
    )


def reject_failed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid responses and return them with their rejection reasons."""
    source = TableFolder(spark, data_dir)
    return intake.quarantine_failures(source, Warehouse.scratch(source, ())).drop(
        "body"
    )


def latest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact responses to the latest valid one per request key and return the result."""
    source = TableFolder(spark, data_dir)
    return intake.compact_responses(source, Warehouse.scratch(source, ())).drop("body")

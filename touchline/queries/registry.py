"""Queries for report requests, the league registry and onboarding."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import leagues, networks, registry, requests
from touchline.plans import onboarding, reports
from touchline.schemas import (
    LEAGUE,
    LEAGUE_MEMBER,
    LEAGUE_RESPONSES,
    MANAGER,
    REPORT_REQUESTS,
)
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, LEAGUES
from touchline.sources.responses import read_valid, read_latest
from touchline.sources.warehouse import Warehouse


def parse_manager_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each id in a request into a number or a rejection reason."""
    return requests.parse_requested_ids(
        TableFolder(spark, data_dir).read(REPORT_REQUESTS)
    )


def resolve_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested manager's registration status, their league and whether it is stored."""
    source = TableFolder(spark, data_dir)
    report_requests = source.read(REPORT_REQUESTS)
    entries = reports.read_requested_entries(source, report_requests)
    return requests.resolve_leagues(
        report_requests, entries, source.read(LEAGUE_MEMBER), source.read(LEAGUE)
    )


def request_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each requested manager's profile at request time."""
    source = TableFolder(spark, data_dir)
    report_requests = source.read(REPORT_REQUESTS)
    entries = read_valid(
        source, ENTRIES, needed=requests.get_requested_managers(report_requests)
    )
    return requests.compute_profile_freshness(report_requests, entries)


def frequent_requested_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently requested managers, whose reports are worth precomputing."""
    return requests.find_frequent_managers(
        TableFolder(spark, data_dir).read(REPORT_REQUESTS)
    )


def manager_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of all registered managers. Every refresh loads these managers."""
    return registry.get_registered_manager_ids(
        TableFolder(spark, data_dir).read(LEAGUE_MEMBER)
    )


def league_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each known league is stored, with its registered manager count."""
    source = TableFolder(spark, data_dir)
    return registry.get_league_status(
        *map(source.read, (LEAGUE, LEAGUE_MEMBER, LEAGUE_RESPONSES))
    )


def new_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings of fetched leagues that are not yet stored."""
    source = TableFolder(spark, data_dir)
    latest_leagues = read_latest(source, LEAGUES, "league")
    return leagues.extract_league_rows(
        registry.filter_new_leagues(latest_leagues, source.read(LEAGUE))
    )


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers who joined or left a league after it was stored."""
    source = TableFolder(spark, data_dir)
    latest_leagues = materialize(read_latest(source, LEAGUES, "league_entries"))
    return registry.find_registry_drift(
        source.read(LEAGUE), source.read(LEAGUE_MEMBER), latest_leagues
    )


def register_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all fetched leagues not yet stored and return the updated registry."""
    source = TableFolder(spark, data_dir)
    return onboarding.register_leagues(source, Warehouse.scratch(source))


def onboarding_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the profiles, leagues and picks needed to serve the requests, with their fetch status."""
    source = TableFolder(spark, data_dir)
    return onboarding.write_fetch_list(source, Warehouse.scratch(source))


def onboard_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard requested managers' new leagues and summarize the data loaded per new member."""
    source = TableFolder(spark, data_dir)
    return onboarding.onboard(source, Warehouse.scratch(source)).summary()


def onboard_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard requested managers' new leagues and return the standings for each request."""
    source = TableFolder(spark, data_dir)
    return onboarding.onboard(source, Warehouse.scratch(source)).answers()


def onboarding_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the leagues that onboarding would reach by traversing every member's leagues."""
    source = TableFolder(spark, data_dir)
    return networks.find_reachable_leagues(
        source.read(REPORT_REQUESTS),
        read_latest(source, ENTRIES, "entry", "first_league"),
        read_latest(source, LEAGUES, "league_entries"),
        source.read(LEAGUE),
    )


def league_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of leagues that users request together."""
    source = TableFolder(spark, data_dir)
    return networks.find_league_clusters(
        source.read(REPORT_REQUESTS), source.read(MANAGER)
    )

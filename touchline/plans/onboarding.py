"""Register new leagues and load their members' data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.gameweeks import gameweek_series
from touchline.operators import leagues, manifest, registry, requests
from touchline.operators.frames import union_by_name
from touchline.operators.managers import build_manager_rows
from touchline.operators.standings import build_request_standings
from touchline.plans import loads, reports
from touchline.plans.intake import LatestResponses, take_in
from touchline.schemas import (
    FETCH_ORDER,
    LEAGUE,
    LEAGUE_MEMBER,
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    REJECTED_IDS,
    REPORT_REQUESTS,
    define_table,
)
from touchline.session import run_concurrently, materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, FIXTURES, LEAGUES, PICKS, Resource
from touchline.sources.responses import get_latest_records, read_decoded
from touchline.sources.warehouse import Transaction, Snapshot, Warehouse

ONBOARDING_MANIFEST = define_table(
    "onboarding_manifest",
    """path string, resource string, manager_id bigint, league_id bigint, gameweek bigint,
    attempts bigint, landed boolean""",
    key="path",
)


@dataclass(frozen=True)
class OnboardingResult:
    """The result of an onboarding run. `newcomers` holds the members of the leagues it added."""

    tables: Snapshot
    asked: DataFrame
    latest_entries: DataFrame
    newcomers: DataFrame

    def summary(self) -> DataFrame:
        """Summarize the data loaded for each new member."""
        gameweeks = F.array_distinct(lists.fill_nulls_with_zero("history.event"))
        profiles = self.latest_entries.select(
            "manager_id",
            F.col("first_league").alias("league_id"),
            F.col("entry.overall_points").alias("pts"),
            lists.array_length(gameweeks).alias("history_weeks"),
        )
        allocation = self.tables.read(PLAYER_ALLOCATION)
        pick_counts = allocation.groupBy("manager_id").agg(F.count("*").alias("picks"))
        return (
            self.newcomers.join(profiles.na.fill(0), "manager_id", "left")
            .join(pick_counts, "manager_id", "left")
            .na.fill(0, ["history_weeks", "picks"])
        )

    def answers(self) -> DataFrame:
        """Return the standings for each request, using the snapshot this run produced."""
        report, request_leagues = run_concurrently(
            self.tables.spark,
            lambda: reports.build_standings(self.tables),
            lambda: reports.materialize_request_leagues(
                self.asked, self.latest_entries
            ),
        )
        return build_request_standings(report, request_leagues)


def add_leagues(txn: Transaction, latest_leagues: DataFrame) -> DataFrame:
    """Append new leagues and their memberships, and return the added membership rows.

    Both are committed in one version, so readers never see a league without its members.
    """
    new_leagues = materialize(
        registry.filter_new_leagues(latest_leagues, txn.read(LEAGUE))
    )
    _, memberships = run_concurrently(
        txn.spark,
        lambda: txn.append(LEAGUE, leagues.extract_league_rows(new_leagues)),
        lambda: txn.append(LEAGUE_MEMBER, leagues.extract_member_rows(new_leagues)),
    )
    return memberships


def get_unregistered_manager_leagues(
    latest_entries: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the first league of each valid, unregistered manager. Only these trigger onboarding."""
    registered_ids = registry.get_registered_manager_ids(members)
    return requests.get_first_leagues(latest_entries).join(
        registered_ids, "manager_id", "left_anti"
    )


def find_leagues_to_onboard(
    report_requests: DataFrame, latest: LatestResponses, members: DataFrame
) -> DataFrame:
    """Return the latest responses for the leagues of requested, unregistered managers."""
    requested_leagues = requests.get_requested_leagues(
        report_requests, get_unregistered_manager_leagues(latest[ENTRIES], members)
    )
    return latest[LEAGUES].join(requested_leagues, "league_id", "left_semi")


def load_profiles(
    txn: Transaction, latest_entries: DataFrame, new_members: DataFrame
) -> None:
    """Upsert a manager row for each new member with a valid profile."""
    member_entries = latest_entries.join(new_members, "manager_id", "left_semi")
    updates = materialize(build_manager_rows(member_entries, txn.read(LEAGUE)))
    unchanged = txn.read(MANAGER).join(updates, "manager_id", "left_anti")
    txn.replace(MANAGER, unchanged.unionByName(updates))


def register_leagues(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Register all fetched leagues not yet stored and return the registry with an `is_new` flag."""
    with warehouse.change() as txn:
        existing = txn.read(LEAGUE_MEMBER).withColumn("is_new", F.lit(False))
        added = add_leagues(txn, take_in(landing, txn, LEAGUES)[LEAGUES])
    return existing.unionByName(added.withColumn("is_new", F.lit(True)))


def onboard(landing: TableFolder, warehouse: Warehouse) -> OnboardingResult:
    """Register the new leagues of requested, unregistered managers and load their members.

    History is always synced. The picks responses, by far the largest input, are read only if
    there are new members.
    """
    report_requests = landing.read(REPORT_REQUESTS)
    with warehouse.change() as txn:
        latest = take_in(landing, txn, ENTRIES, LEAGUES, FIXTURES)
        entries = latest[ENTRIES]
        calendar = latest.calendar()

        new_memberships = add_leagues(
            txn,
            find_leagues_to_onboard(report_requests, latest, txn.read(LEAGUE_MEMBER)),
        )
        new_league_count = F.count_distinct("league_id").alias("new_leagues")
        new_members = new_memberships.groupBy("manager_id").agg(new_league_count)

        def reload_picks() -> None:
            latest_picks = take_in(landing, txn, PICKS)
            txn.replace(
                PLAYER_ALLOCATION,
                loads.build_fresh_allocation(txn, latest_picks, calendar),
            )

        new_member_tasks = [
            reload_picks,
            lambda: load_profiles(txn, entries, new_members),
        ]
        run_concurrently(
            txn.spark,
            *([] if new_memberships.isEmpty() else new_member_tasks),
            lambda: txn.replace(
                MANAGER_HISTORY, loads.build_synced_history(txn, latest, calendar)
            ),
            lambda: txn.replace(
                REJECTED_IDS, requests.rejected_ids(report_requests, entries)
            ),
        )
    return OnboardingResult(txn, report_requests, entries, new_members)


def write_fetch_list(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Write and return the manifest of responses needed to serve the report requests.

    The manifest grows as a fetcher processes it: a profile references a league, and that league's
    response lists the new members, whose profiles and picks must then be fetched.
    """

    def read_fetch_attempts(
        resource: Resource, *columns: str, needed: DataFrame | None = None
    ) -> DataFrame:
        decoded = read_decoded(landing, resource, needed)
        landed_expr = "reason IS NULL AS landed"
        return materialize(
            decoded.selectExpr(*resource.key, *FETCH_ORDER, landed_expr, *columns)
        )

    report_requests = landing.read(REPORT_REQUESTS)
    with warehouse.change() as txn:
        entry_attempts = read_fetch_attempts(ENTRIES, "first_league")
        entries = get_latest_records(entry_attempts.filter("landed"), ENTRIES.key)
        unregistered_managers = get_unregistered_manager_leagues(
            entries, txn.read(LEAGUE_MEMBER)
        )
        requested_leagues = materialize(
            requests.get_requested_leagues(report_requests, unregistered_managers)
        )

        league_attempts = read_fetch_attempts(
            LEAGUES, "league_entries", needed=requested_leagues
        )
        latest_leagues = get_latest_records(
            league_attempts.filter("landed"), LEAGUES.key
        )
        new_leagues = registry.filter_new_leagues(latest_leagues, txn.read(LEAGUE))
        new_members = materialize(
            leagues.extract_member_ids(new_leagues).select("manager_id").distinct()
        )
        requested_managers = requests.get_requested_managers(report_requests).select(
            "manager_id"
        )
        gameweeks = F.explode(
            gameweek_series(loads.read_landed_calendar(landing).load_horizon)
        )
        picks_keys = new_members.withColumn("gameweek", gameweeks)

        fetch_specs = (
            (ENTRIES, requested_managers.union(new_members).distinct(), entry_attempts),
            (LEAGUES, requested_leagues, league_attempts),
            (PICKS, picks_keys, read_fetch_attempts(PICKS, needed=picks_keys)),
        )
        manifest_rows = union_by_name(
            manifest.compute_fetch_progress(resource.name, keys, attempts)
            for resource, keys, attempts in fetch_specs
        )
        run_concurrently(
            txn.spark,
            lambda: txn.replace(ONBOARDING_MANIFEST, manifest_rows),
            lambda: txn.replace(
                REJECTED_IDS, requests.rejected_ids(report_requests, entries)
            ),
        )
    return txn.read(ONBOARDING_MANIFEST)

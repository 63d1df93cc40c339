"""Compute the standings from stored tables, publish them, and serve report requests."""

from pyspark.sql import DataFrame

from touchline.operators import requests, standings
from touchline.operators.ranking import standings_order
from touchline.schemas import (
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    PLAYER_STATS,
    REJECTED_IDS,
    REPORT_REQUESTS,
    STANDINGS,
)
from touchline.session import run_concurrently, materialize
from touchline.sources.folder import TableFolder, TableSource
from touchline.sources.report_csv import write_report
from touchline.sources.resources import ENTRIES
from touchline.sources.responses import read_latest
from touchline.sources.warehouse import Transaction, Snapshot, Warehouse

CSV_EXPORT = "standings_csv"


def build_standings(tables: TableSource) -> DataFrame:
    """Build the combined standings from the stored tables."""
    inputs = (MANAGER, MANAGER_HISTORY, PLAYER_ALLOCATION, PLAYER_STATS)
    return standings.build_combined_standings(*(tables.read(table) for table in inputs))


def write_standings(txn: Transaction) -> None:
    """Build the standings from the transaction's tables and stage them as a table and a CSV export."""
    report = build_standings(txn)
    folder = txn.new_folder(CSV_EXPORT)
    run_concurrently(
        txn.spark,
        lambda: txn.replace(STANDINGS, report),
        lambda: write_report(report.orderBy(*standings_order()), folder),
    )
    txn.folders[CSV_EXPORT] = [folder]


def get_export_folder(snapshot: Snapshot) -> str:
    """Return the folder containing the snapshot's CSV export."""
    return snapshot.folders[CSV_EXPORT][0]


def export_standings(warehouse: Warehouse) -> str:
    """Replace the published standings and return the CSV export folder.

    Each export is written to its own folder, so downloads in progress are unaffected.
    """
    with warehouse.change() as txn:
        write_standings(txn)
    return get_export_folder(txn)


def read_requested_entries(
    landing: TableFolder, report_requests: DataFrame
) -> DataFrame:
    """Read the first league from each requested manager's latest valid profile."""
    return read_latest(
        landing,
        ENTRIES,
        "first_league",
        needed=requests.get_requested_managers(report_requests),
    )


def materialize_request_leagues(
    report_requests: DataFrame, latest_entries: DataFrame
) -> DataFrame:
    """Resolve requests to distinct (request_id, league_id) pairs and materialize them for reuse."""
    request_leagues = requests.map_requests_to_leagues(
        report_requests, requests.get_first_leagues(latest_entries)
    )
    return materialize(request_leagues.drop("requested_at"))


def build_standings_and_request_leagues(source: TableFolder) -> list[DataFrame]:
    """Build the standings and the request-to-league mapping from a table folder."""
    report_requests = source.read(REPORT_REQUESTS)
    return run_concurrently(
        source.spark,
        lambda: build_standings(source),
        lambda: materialize_request_leagues(
            report_requests, read_requested_entries(source, report_requests)
        ),
    )


def answer_requests(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Build each request's standings from the stored tables. Write invalid ids to `rejected_ids`."""
    report_requests = landing.read(REPORT_REQUESTS)

    def resolve_ids() -> DataFrame:
        entries = materialize(read_requested_entries(landing, report_requests))
        _, request_leagues = run_concurrently(
            txn.spark,
            lambda: txn.replace(
                REJECTED_IDS, requests.rejected_ids(report_requests, entries)
            ),
            lambda: materialize_request_leagues(report_requests, entries),
        )
        return request_leagues

    with warehouse.change() as txn:
        report, request_leagues = run_concurrently(
            txn.spark, lambda: build_standings(txn), resolve_ids
        )
    return standings.build_request_standings(report, request_leagues)

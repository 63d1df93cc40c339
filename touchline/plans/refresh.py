"""Full refresh: rebuild four warehouse tables and the report from landed responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.history import OnConflict
from touchline.operators.players import with_points
from touchline.operators.registry import get_registered_manager_ids
from touchline.plans import loads
from touchline.plans.intake import take_in
from touchline.plans.reports import write_standings
from touchline.schemas import (
    LEAGUE_MEMBER,
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    PLAYER_STATS,
    Table,
)
from touchline.session import run_concurrently
from touchline.sources.folder import TableFolder, TableSource
from touchline.sources.resources import ENTRIES, FIXTURES, LIVE, PICKS
from touchline.sources.warehouse import Snapshot, Warehouse

REFRESH_RESOURCES = (ENTRIES, PICKS, LIVE, FIXTURES)


def refresh(
    landing: TableFolder,
    warehouse: Warehouse,
    report: bool = True,
    on_conflict: OnConflict = "update",
) -> Snapshot:
    """Refresh all tables against the same calendar state and commit them as one version.

    If `report` is true, that version also includes the standings and their CSV export.
    """
    with warehouse.change() as txn:
        latest = take_in(landing, txn, *REFRESH_RESOURCES)
        calendar = latest.calendar()
        builders = {
            PLAYER_ALLOCATION: lambda: loads.build_fresh_allocation(
                txn, latest, calendar
            ),
            MANAGER_HISTORY: lambda: loads.build_synced_history(
                txn, latest, calendar, on_conflict
            ),
            MANAGER: lambda: loads.build_fresh_managers(txn, latest),
            PLAYER_STATS: lambda: loads.build_fresh_player_stats(latest, calendar),
        }

        def rebuild_table(table: Table) -> None:
            txn.replace(table, builders[table]())

        run_concurrently(
            txn.spark, *(partial(rebuild_table, table) for table in builders)
        )
        if report:
            write_standings(txn)
    return txn


def compute_manager_coverage(tables: TableSource) -> DataFrame:
    """Summarize the stored data for each registered manager, for validating a refresh."""
    profiles = tables.read(MANAGER).select(
        "manager_id", "league_id", "league_name", "pts"
    )
    history_totals = (
        tables.read(MANAGER_HISTORY)
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("history_weeks"), F.sum("points").alias("history_points")
        )
    )
    # A snapshot may list a player twice, so aggregate before joining to avoid double-counting picks.
    grouped_stats = tables.read(PLAYER_STATS).groupBy(*PLAYER_STATS.key)
    stats = grouped_stats.agg(F.sum("total_points").alias("total_points"))
    squad_totals = (
        with_points(tables.read(PLAYER_ALLOCATION), stats)
        .groupBy("manager_id")
        .agg(F.count("*").alias("picks"), F.sum("points").alias("squad_points"))
    )
    return (
        get_registered_manager_ids(tables.read(LEAGUE_MEMBER))
        .join(profiles, "manager_id", "left")
        .join(history_totals, "manager_id", "left")
        .join(squad_totals, "manager_id", "left")
        .na.fill(0, ["history_weeks", "history_points", "picks", "squad_points"])
    )

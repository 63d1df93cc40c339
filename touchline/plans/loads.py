"""Load individual warehouse tables from the landed responses.

Each job is idempotent and publishes one warehouse version. The `build_fresh_*` and
`build_synced_history` functions define the table contents and are shared with the larger jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.gameweeks import is_within_horizon
from touchline.operators import history, manifest, picks, players
from touchline.operators.calendar import Calendar
from touchline.operators.managers import build_manager_rows
from touchline.operators.registry import filter_registered
from touchline.plans.intake import LatestResponses, take_in
from touchline.schemas import (
    LEAGUE,
    LEAGUE_MEMBER,
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    PLAYER_STATS,
    Table,
    define_table,
)
from touchline.session import materialize
from touchline.sources.folder import TableFolder, TableSource
from touchline.sources.resources import ENTRIES, FIXTURES, LIVE, PICKS
from touchline.sources.responses import read_valid, read_latest
from touchline.sources.stats_files import read_stats_files
from touchline.sources.warehouse import Warehouse, collect_week_partitions

FETCH_MANIFEST = define_table(
    "fetch_manifest",
    "path string, resource string, manager_id bigint, gameweek bigint, landed boolean",
    key="path",
)
STATS_FILE_ROWS = Table("stats_file_rows", (("seq", "bigint"), *PLAYER_STATS.fields))
STATS_FILE_LOG = define_table(
    "stats_file_log",
    """file_name string, reason string, seq bigint, gameweek bigint, loaded boolean,
    players bigint, minutes bigint, goals_scored bigint, total_points bigint""",
    key="file_name",
)

# The history table with an extra `action` column, which other readers ignore.
_SYNCED_HISTORY = Table(
    MANAGER_HISTORY.name, (*MANAGER_HISTORY.fields, ("action", "string"))
)


def read_landed_calendar(landing: TableFolder) -> Calendar:
    """Build the season calendar from the landed fixture responses."""
    return Calendar.of(read_latest(landing, FIXTURES))


def build_fresh_managers(tables: TableSource, latest: LatestResponses) -> DataFrame:
    """Build one row per registered manager with a valid profile."""
    entries = filter_registered(latest[ENTRIES], tables.read(LEAGUE_MEMBER))
    return build_manager_rows(entries, tables.read(LEAGUE))


def build_fresh_history(tables: TableSource, latest: LatestResponses) -> DataFrame:
    """Extract history rows from the latest profiles of registered managers."""
    return history.extract_history_rows(
        filter_registered(latest[ENTRIES], tables.read(LEAGUE_MEMBER))
    )


def build_fresh_allocation(
    tables: TableSource, latest: LatestResponses, calendar: Calendar
) -> DataFrame:
    """Extract the picks of registered managers up to the load horizon.

    Rows are clustered by gameweek so that single-gameweek reads can skip unrelated Parquet pages.
    """
    squads = latest[PICKS].filter(is_within_horizon(calendar.load_horizon))
    registered = filter_registered(squads, tables.read(LEAGUE_MEMBER))
    return picks.extract_allocation_rows(
        registered.sortWithinPartitions("gameweek", "manager_id")
    )


def build_fresh_player_stats(latest: LatestResponses, calendar: Calendar) -> DataFrame:
    """Extract statistics for all players up to the load horizon."""
    return players.extract_stats_rows(
        latest[LIVE].filter(is_within_horizon(calendar.load_horizon))
    )


def build_synced_history(
    tables: TableSource,
    latest: LatestResponses,
    calendar: Calendar,
    on_conflict: history.OnConflict = "update",
) -> DataFrame:
    """Merge incoming rows into the stored history, recording each row's `action`.

    While play is in progress or on the initial load, all incoming rows are upserted. Otherwise,
    only missing rows up to the gap horizon are inserted.
    """
    existing = tables.read(MANAGER_HISTORY)
    incoming = build_fresh_history(tables, latest)
    if calendar.in_progress or existing.isEmpty():
        return history.upsert_history(existing, incoming, on_conflict)
    return history.upsert_history(
        existing, incoming.filter(is_within_horizon(calendar.gap_horizon)), "ignore"
    )


def load_managers(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the manager table."""
    with warehouse.change() as txn:
        txn.replace(MANAGER, build_fresh_managers(txn, take_in(landing, txn, ENTRIES)))
    return txn.read(MANAGER)


def load_player_allocation(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the picks table."""
    with warehouse.change() as txn:
        latest = take_in(landing, txn, PICKS, FIXTURES)
        txn.replace(
            PLAYER_ALLOCATION, build_fresh_allocation(txn, latest, latest.calendar())
        )
    return txn.read(PLAYER_ALLOCATION)


def load_player_stats(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the player statistics table."""
    with warehouse.change() as txn:
        latest = take_in(landing, txn, LIVE, FIXTURES)
        txn.replace(PLAYER_STATS, build_fresh_player_stats(latest, latest.calendar()))
    return txn.read(PLAYER_STATS)


def load_history(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Append history rows not yet stored (all rows on the initial load) and return the table."""
    with warehouse.change() as txn:
        incoming = build_fresh_history(txn, take_in(landing, txn, ENTRIES))
        txn.append_missing(MANAGER_HISTORY, incoming)
    return txn.read(MANAGER_HISTORY)


def backfill_history(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Backfill missing gameweeks up to the gap horizon and return the inserted rows."""
    with warehouse.change() as txn:
        latest = take_in(landing, txn, ENTRIES, FIXTURES)
        gaps = history.missing_gameweeks(
            txn.read(MANAGER_HISTORY),
            txn.read(LEAGUE_MEMBER),
            latest.calendar().gap_horizon,
        )
        return txn.append(
            MANAGER_HISTORY, history.get_backfill_rows(gaps, latest[ENTRIES])
        )


def sync_history(
    landing: TableFolder,
    warehouse: Warehouse,
    on_conflict: history.OnConflict = "update",
) -> DataFrame:
    """Upsert incoming history and return the resulting table with each row's `action`.

    With `on_conflict="ignore"`, a stored score is kept even if it has since changed upstream.
    """
    with warehouse.change() as txn:
        latest = take_in(landing, txn, ENTRIES, FIXTURES)
        synced = build_synced_history(txn, latest, latest.calendar(), on_conflict)
        txn.replace(_SYNCED_HISTORY, synced)
    return txn.read(_SYNCED_HISTORY)


def merge_squads(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Upsert whole squads into the picks table and return each squad's merge action.

    Only gameweeks containing changed or duplicated squads are rewritten.
    """
    with warehouse.change() as txn:
        incoming = filter_registered(
            take_in(landing, txn, PICKS)[PICKS], txn.read(LEAGUE_MEMBER)
        )
        merged = materialize(picks.merge_squads(txn.read(PLAYER_ALLOCATION), incoming))
        changed = merged.filter(
            ~F.col("action").isin("kept", "unchanged") | F.col("repeated")
        )
        txn.replace_gameweeks(
            PLAYER_ALLOCATION,
            picks.explode_merged_squads(merged),
            collect_week_partitions(changed),
        )
    return merged.drop("slots", "repeated")


def load_stats_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Load player rows from all valid files in a folder and return a log with one row per file."""
    files = materialize(read_stats_files(warehouse.spark, folder))
    measures = ("minutes", "goals_scored", "total_points")
    load_log = files.withColumns(
        {
            "loaded": F.isnull("reason"),
            "players": lists.array_length("elements"),
            **{
                measure: lists.array_sum(f"elements.stats.{measure}")
                for measure in measures
            },
        }
    )
    with warehouse.change() as txn:
        txn.replace(STATS_FILE_ROWS, players.flatten_live_responses(files, "seq"))
        txn.replace(STATS_FILE_LOG, load_log)
    return txn.read(STATS_FILE_LOG)


def write_fetch_manifest(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Write and return the manifest of responses required for a full refresh."""
    valid_responses = (
        read_valid(landing, resource) for resource in (ENTRIES, PICKS, LIVE)
    )
    horizon = read_landed_calendar(landing).load_horizon
    with warehouse.change() as txn:
        fetch_manifest = manifest.build_fetch_manifest(
            txn.read(LEAGUE_MEMBER), *valid_responses, horizon
        )
        txn.replace(FETCH_MANIFEST, fetch_manifest)
    return txn.read(FETCH_MANIFEST)

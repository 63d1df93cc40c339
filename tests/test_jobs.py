"""Tests for the tables that batch jobs write to the warehouse. The malformed files are synthetic."""

import json
from contextlib import contextmanager

import pytest

from tests.awkward import EdgeCaseSeason
from tests.support import (
    assert_same_rows,
    make_fixtures_body,
    land,
    make_pick_rows,
    make_profile_body,
    make_response,
    make_squad_body,
    run_reference_query,
    make_stats_body,
    collect_sorted,
    write_tables,
)
from touchline import schemas
from touchline.plans import intake, loads, onboarding, refresh
from touchline.session import run_concurrently
from touchline.sources.database import Database
from touchline.sources.folder import TableFolder
from touchline.sources.stats_files import FILE_NAME_TEMPLATE
from touchline.sources.warehouse import Transaction, Warehouse

pytestmark = pytest.mark.usefixtures("side_by_side")

OUTPUT_TABLES = (
    *schemas.STORED_TABLES,
    schemas.QUARANTINE,
    schemas.REJECTED_IDS,
    schemas.STANDINGS,
)


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("season"), EdgeCaseSeason(0).tables())


class FailingWarehouse(Warehouse):
    """A warehouse at the same root that raises InterruptedError just before writing the given table."""

    def __init__(self, warehouse, table):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table

    @contextmanager
    def change(self):
        def new_folder_or_fail(name):
            if name == self._table.name:
                raise InterruptedError
            return Transaction.new_folder(transaction, name)

        with super().change() as transaction:
            transaction.new_folder = new_folder_or_fail
            yield transaction


def create_landing_and_warehouse(spark, data_dir):
    landing = TableFolder(spark, str(data_dir))
    return landing, Warehouse.scratch(landing)


def collect_output_tables(warehouse):
    snapshot = warehouse.snapshot()
    return run_concurrently(
        snapshot.spark,
        *(lambda t=t: collect_sorted(snapshot.read(t)) for t in OUTPUT_TABLES)
    )


@pytest.mark.parametrize(
    "job",
    [
        refresh.refresh,
        onboarding.onboard,
        onboarding.register_leagues,
        loads.load_history,
        loads.backfill_history,
        loads.sync_history,
        loads.merge_squads,
    ],
)
def test_job_is_idempotent(spark, season, job):
    landing, warehouse = create_landing_and_warehouse(spark, season)
    initial_state = collect_output_tables(warehouse)
    job(landing, warehouse)
    after_first_run = collect_output_tables(warehouse)
    job(landing, warehouse)
    assert initial_state != after_first_run == collect_output_tables(warehouse)


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (refresh.refresh, schemas.STANDINGS),
        (onboarding.register_leagues, schemas.LEAGUE_MEMBER),
    ],
)
def test_interrupted_job_commits_nothing_and_can_be_retried(
    spark, season, job, last_table
):
    landing, warehouse = create_landing_and_warehouse(spark, season)
    initial_snapshot = warehouse.snapshot()
    with pytest.raises(InterruptedError):
        job(landing, FailingWarehouse(warehouse, last_table))
    assert warehouse.snapshot().manifest == initial_snapshot.manifest
    job(landing, warehouse)
    assert (
        warehouse.read(last_table).count() > initial_snapshot.read(last_table).count()
    )


def test_onboarding_writes_leagues_profiles_and_quarantine(spark, season):
    tables = onboarding.onboard(*create_landing_and_warehouse(spark, season)).tables
    assert_same_rows(
        tables.read(schemas.LEAGUE), run_reference_query(season, "onboarded_league")
    )
    assert_same_rows(
        tables.read(schemas.MANAGER), run_reference_query(season, "onboarded_profiles")
    )
    columns = ("resource", "seq", "reason", "body")
    validation_results = collect_sorted(
        run_reference_query(season, "response_verdicts"), *columns
    )
    invalid_rows = [row for row in validation_results if row[2] and row[0] != "live"]
    assert collect_sorted(tables.read(schemas.QUARANTINE), *columns) == invalid_rows


def test_onboarding_existing_league_adds_no_members_and_preserves_picks(
    spark, tmp_path
):
    league_body = {"league_entries": [{"entry_id": 1}, {"entry_id": 2}]}
    tables = {
        schemas.LEAGUE: [{"league_id": 10}],
        schemas.LEAGUE_MEMBER: [{"league_id": 10, "manager_id": 1}],
        schemas.PLAYER_ALLOCATION: make_pick_rows(1, 1, [5]),
        schemas.REPORT_REQUESTS: [{"manager_ids": ["2"]}],
        schemas.LEAGUE_RESPONSES: [make_response(1, league_body, league_id=10)],
        schemas.ENTRY_RESPONSES: [
            make_response(manager, make_profile_body([10], {1: 30}), manager_id=manager)
            for manager in (1, 2)
        ],
    }
    result = onboarding.onboard(
        *create_landing_and_warehouse(spark, write_tables(tmp_path, tables))
    )
    assert collect_sorted(result.summary()) == []
    assert collect_sorted(result.tables.read(schemas.PLAYER_ALLOCATION)) == [
        (5, 1, 1, 1)
    ]
    assert collect_sorted(
        result.tables.read(schemas.MANAGER_HISTORY), "manager_id", "points"
    ) == [(1, 30)]


@pytest.mark.parametrize(
    ("third_week", "stored", "on_conflict", "expected"),
    [
        (
            "L",
            True,
            "update",
            [(1, 47, "updated"), (2, 20, "inserted"), (3, 5, "inserted")],
        ),
        (
            "L",
            True,
            "ignore",
            [(1, 40, "kept"), (2, 20, "inserted"), (3, 5, "inserted")],
        ),
        ("N", True, "update", [(1, 40, "kept"), (2, 20, "inserted")]),
        (
            "N",
            False,
            "update",
            [(1, 47, "inserted"), (2, 20, "inserted"), (3, 5, "inserted")],
        ),
    ],
)
def test_sync_runs_full_merge_only_during_live_gameweek_or_initial_load(
    spark, tmp_path, third_week, stored, on_conflict, expected
):
    existing_rows = [
        {"manager_id": 1, "gameweek": 1, "points": points} for points in (12, 40)
    ]
    tables = {
        schemas.LEAGUE_MEMBER: [{"manager_id": 1}],
        schemas.MANAGER_HISTORY: existing_rows if stored else [],
        schemas.ENTRY_RESPONSES: [
            make_response(
                1, make_profile_body([10], {3: 5, 2: 20, 1: 47}), manager_id=1
            )
        ],
        schemas.FIXTURE_RESPONSES: [
            make_response(1, make_fixtures_body(3, third_week), gameweek=3)
        ],
    }
    landing, warehouse = create_landing_and_warehouse(
        spark, write_tables(tmp_path, tables)
    )
    synced_df = loads.sync_history(landing, warehouse, on_conflict)
    assert collect_sorted(synced_df, "gameweek", "points", "action") == expected
    assert_same_rows(warehouse.read(schemas.MANAGER_HISTORY), synced_df.drop("action"))


def test_merge_squads_replaces_whole_squads(spark, tmp_path):
    def make_picks_responses(base_seq, squads):
        return [
            make_response(
                base_seq + week, make_squad_body(*players), manager_id=1, gameweek=week
            )
            for week, players in squads.items()
        ]

    tables = {
        schemas.LEAGUE_MEMBER: [{"manager_id": 1}],
        schemas.PLAYER_ALLOCATION: [
            p for w in (1, 2, 2, 3, 4) for p in make_pick_rows(1, w, [5, 6])
        ],
        schemas.PICKS_RESPONSES: make_picks_responses(
            0, {2: [5, 6], 3: [5, 7], 4: [], 5: [8]}
        ),
    }
    landing, warehouse = create_landing_and_warehouse(
        spark, write_tables(tmp_path, tables)
    )
    assert [
        row[2:] for row in collect_sorted(loads.merge_squads(landing, warehouse))
    ] == [
        ("kept", 2, 0, 0),
        ("unchanged", 2, 0, 0),
        ("replaced", 2, 1, 1),
        ("deleted", 0, 0, 2),
        ("inserted", 1, 1, 0),
    ]
    land(tmp_path, schemas.PICKS_RESPONSES, make_picks_responses(10, {2: [9], 5: []}))
    loads.merge_squads(landing, warehouse)
    picks = collect_sorted(
        warehouse.read(schemas.PLAYER_ALLOCATION), "gameweek", "player_id"
    )
    assert picks == [(1, 5), (1, 6), (2, 9), (3, 5), (3, 7)]


def test_merge_squads_reported_count_matches_rows_written(spark, tmp_path):
    tables = {schemas.PLAYER_ALLOCATION: make_pick_rows(1, 1, [5, 6]) * 2}
    landing, warehouse = create_landing_and_warehouse(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted(
        loads.merge_squads(landing, warehouse), "action", "picks"
    ) == [("kept", 2)]
    assert warehouse.read(schemas.PLAYER_ALLOCATION).count() == 2


@pytest.mark.parametrize("words_per_pass", [intake.BITMAP_WORDS_PER_PASS, 8])
def test_compaction_preserves_latest_bodies_byte_for_byte(
    spark, season, words_per_pass
):
    compacted_df = intake.compact_responses(
        *create_landing_and_warehouse(spark, season), words_per_pass
    )
    latest_keys = collect_sorted(
        run_reference_query(season, "latest_payloads"), "resource", "seq"
    )
    raw_responses = collect_sorted(
        run_reference_query(season, "all_responses"), "resource", "seq", "body"
    )
    bodies = {(resource, seq): body for resource, seq, body in raw_responses}
    actual = collect_sorted(compacted_df.selectExpr("resource", "seq", "binary(body)"))
    assert actual == [(*key, bodies[key].encode()) for key in latest_keys]


def test_malformed_stats_files_are_logged_without_failing_the_load(spark, tmp_path):
    valid_json = json.dumps(make_stats_body({7: 2, 8: -1}), indent=2)
    files = {
        FILE_NAME_TEMPLATE.format(gameweek=3, seq=1): valid_json,
        FILE_NAME_TEMPLATE.format(gameweek=4, seq=2): valid_json[:-5],
        FILE_NAME_TEMPLATE.format(gameweek=4, seq=3): valid_json.replace("-1", '"-1"'),
        FILE_NAME_TEMPLATE.format(gameweek=5, seq=4): "{}",
        "stray.json": valid_json,
    }
    (tmp_path / "downloads").mkdir()
    for name, text in files.items():
        (tmp_path / "downloads" / name).write_text(text)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    log_df = loads.load_stats_files(str(tmp_path / "downloads"), warehouse)
    assert collect_sorted(
        log_df, "seq", "gameweek", "reason", "players", "total_points"
    ) == [
        (None, None, "bad_file_name", 0, 0),
        (1, 3, None, 2, 1),
        (2, 4, "undecodable", 0, 0),
        (3, 4, "undecodable", 0, 0),
        (4, 5, None, 0, 0),
    ]
    rows = collect_sorted(
        warehouse.read(loads.STATS_FILE_ROWS), "gameweek", "player_id", "total_points"
    )
    assert rows == [(3, 7, 2), (3, 8, -1)]


def test_detects_duplicate_inserts_from_task_retries(spark, season):
    pending_retries = []

    class RetryingDatabase(Database):
        def _insert(self, table, df, mode):
            super()._insert(table, df, mode)
            if pending_retries and not df.isEmpty():
                super()._insert(table, pending_retries.pop(), "append")

    database = RetryingDatabase.configured(spark)
    leagues_df = TableFolder(spark, str(season)).read(schemas.LEAGUE)
    pending_retries.append(leagues_df)
    with pytest.raises(RuntimeError, match="after the append"):
        database.append(schemas.LEAGUE, leagues_df)
    pending_retries.append(leagues_df)
    database.replace(schemas.LEAGUE, leagues_df)
    assert_same_rows(database.read(schemas.LEAGUE), leagues_df)

"""Test that streams match batch results regardless of batching, ordering, replays or restarts."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.awkward import EdgeCaseSeason
from tests.support import (
    assert_same_rows,
    make_fixtures_body,
    create_df,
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
from touchline.plans import loads
from touchline.plans.onboarding import write_fetch_list
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ALL_RESOURCES
from touchline.sources.warehouse import Warehouse
from touchline.streaming import monitors, onboarding, serving, squad_points, upserts
from touchline.streaming.live import LiveStandings, LiveState
from touchline.streaming.runner import start_stream

pytestmark = pytest.mark.usefixtures("side_by_side")

STREAMS = {
    "stream_latest_payloads": (upserts.track_squads, upserts.LATEST_SQUADS),
    "stream_history_upsert": (upserts.track_history, upserts.LATEST_HISTORY),
    "stream_in_progress": (monitors.track_play, monitors.PLAY_STATE),
    "stream_fetch_health": (monitors.track_fetch_health, monitors.FETCH_HEALTH),
    "stream_squad_points": (
        squad_points.track_squad_points,
        squad_points.LIVE_SQUAD_POINTS,
    ),
    "stream_serve_requests": (serving.serve_requests, serving.REQUEST_ANSWERS),
}


def run_with_restarts(spark, folder, run_job, streamed_tables=schemas.LANDED_TABLES):
    """Land the shuffled season in three chunks, restarting the job after each.

    After the first chunk, delete the checkpoint's commit files to force a batch replay, simulating
    a crash right after the warehouse write. The last chunk's files are backdated by 30 days.
    """
    tables = EdgeCaseSeason(0).tables()
    write_tables(
        folder,
        {table: rows for table, rows in tables.items() if table not in streamed_tables},
    )
    landing = TableFolder(spark, str(folder))
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    warehouse.adopt(landing)
    for chunk in range(3):
        for table in streamed_tables:
            land(folder, table, tables[table][chunk::3], age_days=30 * (chunk == 2))
        run_job(landing, warehouse)
        if chunk == 0:
            commit_files = list(
                Path(urlparse(warehouse.root).path).glob("streams/*/commits/*")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
            run_job(landing, warehouse)
    return warehouse


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result(spark, tmp_path, name):
    job, table = STREAMS[name]
    warehouse = run_with_restarts(
        spark, tmp_path, lambda *args: job(*args).awaitTermination()
    )
    expected = run_reference_query(tmp_path, name)
    assert_same_rows(warehouse.read(table).select(expected.column_names), expected)


def test_each_requested_league_is_registered_once(spark, tmp_path):
    def run_onboarding(landing, warehouse):
        onboarding.onboard_requests(landing, warehouse).awaitTermination()

    warehouse = run_with_restarts(
        spark, tmp_path, run_onboarding, [schemas.REPORT_REQUESTS]
    )
    onboarded = run_reference_query(tmp_path, "stream_onboarding")
    assert_same_rows(warehouse.read(onboarding.ONBOARDED_LEAGUES), onboarded)
    assert_same_rows(
        warehouse.read(schemas.LEAGUE),
        run_reference_query(tmp_path, "onboarded_league"),
    )

    initial_member_count = (
        TableFolder(spark, str(tmp_path)).read(schemas.LEAGUE_MEMBER).count()
    )
    new_member_count = sum(onboarded["members"].to_pylist())
    assert (
        warehouse.read(schemas.LEAGUE_MEMBER).count()
        == initial_member_count + new_member_count
    )
    assert_same_rows(
        warehouse.read(schemas.REJECTED_IDS),
        run_reference_query(tmp_path, "rejected_ids"),
    )


def test_onboarding_reads_responses_landed_after_stream_start(spark, tmp_path):
    landing = TableFolder(spark, str(write_tables(tmp_path, {})))
    warehouse = Warehouse.scratch(landing)
    query = onboarding.onboard_requests(landing, warehouse, period_seconds=0.2)
    try:
        league_body = {"league_entries": [{"entry_id": 1}, {"entry_id": 2}]}
        land(
            tmp_path,
            schemas.ENTRY_RESPONSES,
            [make_response(1, make_profile_body([9]), manager_id=1)],
        )
        land(
            tmp_path,
            schemas.LEAGUE_RESPONSES,
            [make_response(1, league_body, league_id=9)],
        )
        land(tmp_path, schemas.REPORT_REQUESTS, [{"manager_ids": ["1"]}])
        query.processAllAvailable()
    finally:
        query.stop()
    members_df = warehouse.read(schemas.LEAGUE_MEMBER)
    assert collect_sorted(members_df, "league_id", "manager_id") == [(9, 1), (9, 2)]


def test_live_standings_match_batch_result(spark, tmp_path):
    warehouse = run_with_restarts(
        spark, tmp_path, lambda *args: LiveStandings(*args).catch_up()
    )
    assert_same_rows(
        warehouse.read(schemas.STANDINGS),
        run_reference_query(tmp_path, "live_standings"),
    )
    failures = collect_sorted(run_reference_query(tmp_path, "reject_failed_payloads"))
    quarantined = collect_sorted(warehouse.read(schemas.QUARANTINE).drop("body"))
    assert quarantined == [row for row in failures if row[0] != "league"]


class SingleManagerScenario:
    """Live refresh test harness with one manager who finished gameweek 1 with 10 points."""

    def __init__(self, spark, folder):
        tables = {
            schemas.LEAGUE_MEMBER: [{"manager_id": 1}],
            schemas.ENTRY_RESPONSES: [
                make_response(0, make_profile_body([9], {1: 10}), manager_id=1)
            ],
            schemas.PICKS_RESPONSES: [
                make_response(0, make_squad_body(7), manager_id=1, gameweek=1)
            ],
            schemas.LIVE_RESPONSES: [
                make_response(0, make_stats_body({7: 2}), gameweek=1)
            ],
            schemas.FIXTURE_RESPONSES: [
                make_response(0, make_fixtures_body(1, "F"), gameweek=1)
            ],
        }
        self._folder = write_tables(folder, tables)
        self._numbers = count(1)
        self.landing = TableFolder(spark, str(folder))
        self.warehouse = Warehouse.scratch(self.landing)
        self.job = LiveStandings(self.landing, self.warehouse)

    def land(self, table, body, **key):
        land(self._folder, table, [make_response(next(self._numbers), body, **key)])

    def poll(self, state):
        self.land(schemas.FIXTURE_RESPONSES, make_fixtures_body(2, state), gameweek=2)

    def score(self, points):
        self.land(schemas.ENTRY_RESPONSES, make_profile_body([9], points), manager_id=1)

    def run_once(self):
        self.job.start(period_seconds=None).awaitTermination()

    @contextmanager
    def running(self):
        query = self.job.start(period_seconds=0.2)
        try:
            query.processAllAvailable()
            yield query.processAllAvailable
        finally:
            query.stop()

    def shown(self):
        """Return the manager's points in the standings and the refresh count."""
        snapshot = self.warehouse.snapshot()
        return (
            snapshot.read(schemas.STANDINGS).first().pts,
            LiveState.of(snapshot).refreshes,
        )


def test_live_standings_refresh_on_startup_during_play_and_once_after(spark, tmp_path):
    scenario = SingleManagerScenario(spark, tmp_path)
    observed = []
    with scenario.running() as process_available:
        for event in [{1: 11}, "N", "L", "N", "F", "F", {1: 12}]:
            (scenario.poll if isinstance(event, str) else scenario.score)(event)
            process_available()
            observed.append(scenario.shown())
    assert observed == [(10, 1), (10, 1), (11, 2), (11, 3), (11, 4), (11, 4), (11, 4)]
    scenario.job.catch_up()
    scenario.job.catch_up()
    assert scenario.shown() == (12, 5)


@pytest.mark.parametrize("polls", ["LF", "F"])
def test_restart_backfills_missed_gameweek(spark, tmp_path, polls):
    scenario = SingleManagerScenario(spark, tmp_path)
    scenario.run_once()
    for state in polls:
        scenario.poll(state)
    scenario.score({1: 10, 2: 50})
    scenario.run_once()
    assert scenario.shown() == (60, 2)


def test_play_starting_and_ending_in_one_batch_triggers_refresh(spark, tmp_path):
    scenario = SingleManagerScenario(spark, tmp_path)
    with scenario.running() as process_available:
        scenario.score({1: 10, 2: 50})
        process_available()
        polls = [
            make_response(seq, make_fixtures_body(2, state), gameweek=2)
            for seq, state in enumerate("LF", 7)
        ]
        land(tmp_path, schemas.FIXTURE_RESPONSES, polls)
        process_available()
    assert scenario.shown() == (60, 2)


def test_live_refresh_preserves_history_written_by_another_job(spark, tmp_path):
    scenario = SingleManagerScenario(spark, tmp_path)
    scenario.run_once()
    scenario.poll("F")
    scenario.score({1: 10, 2: 20})
    loads.backfill_history(scenario.landing, scenario.warehouse)
    scenario.score({1: 11, 3: 30})
    scenario.run_once()
    history_df = scenario.warehouse.read(schemas.MANAGER_HISTORY)
    assert collect_sorted(history_df, "gameweek", "points") == [
        (1, 11),
        (2, 20),
        (3, 30),
    ]


def test_live_refresh_rewrites_only_changed_data(spark, tmp_path):
    scenario = SingleManagerScenario(spark, tmp_path)
    scenario.poll("L")
    folders_before = scenario.job.catch_up().folders
    scenario.land(schemas.PICKS_RESPONSES, make_squad_body(8), manager_id=1, gameweek=2)
    snapshot = scenario.job.catch_up()
    assert collect_sorted(snapshot.read(schemas.PLAYER_ALLOCATION), "player_id") == [
        (7,),
        (8,),
    ]
    rewritten = {
        name
        for name in folders_before
        if not set(folders_before[name]) <= set(snapshot.folders[name])
    }
    assert rewritten == {"player_stats", "standings", "standings_csv"}

    scenario.poll("FN")
    assert collect_sorted(
        scenario.job.catch_up().read(schemas.PLAYER_ALLOCATION), "player_id"
    ) == [(7,)]


@pytest.mark.parametrize("name", ["stream_latest_payloads", "stream_history_upsert"])
def test_upsert_writes_only_latest_records_from_current_batch(spark, tmp_path, name):
    for seq, manager_ids in [(0, range(5)), (9, [2])]:
        profiles = [
            make_response(seq + m, make_profile_body([9], {1: seq}), manager_id=m)
            for m in manager_ids
        ]
        picks = [
            make_response(seq + m, make_squad_body(seq), manager_id=m, gameweek=1)
            for m in manager_ids
        ]
        write_tables(
            tmp_path,
            {schemas.ENTRY_RESPONSES: profiles, schemas.PICKS_RESPONSES: picks},
        )
    (job, table), landing = STREAMS[name], TableFolder(
        spark, str(tmp_path), files_per_batch=1
    )
    warehouse = Warehouse.scratch(landing)
    job(landing, warehouse).awaitTermination()

    folders = warehouse.snapshot().folders[table.name]
    assert sorted(spark.read.parquet(folder).count() for folder in folders) == [1, 5]
    assert collect_sorted(warehouse.read(table), "seq") == [
        (0,),
        (1,),
        (3,),
        (4,),
        (11,),
    ]


def test_onboarding_does_not_reread_responses(spark, tmp_path):
    tables = {
        schemas.ENTRY_RESPONSES: [
            make_response(0, make_profile_body([9]), manager_id=1)
        ],
        schemas.LEAGUE_RESPONSES: [
            make_response(0, {"league_entries": [{"entry_id": 1}]}, league_id=9)
        ],
    }
    landing = TableFolder(spark, str(write_tables(tmp_path, tables)))
    warehouse = Warehouse.scratch(landing)
    onboarding.onboard_requests(landing, warehouse).awaitTermination()

    for processed_file in tmp_path.glob("*_responses.parquet/*"):
        processed_file.write_text("deliberately made unreadable for the test")
    land(tmp_path, schemas.REPORT_REQUESTS, [{"manager_ids": ["1"]}])
    onboarding.onboard_requests(landing, warehouse).awaitTermination()
    assert collect_sorted(
        warehouse.read(schemas.LEAGUE_MEMBER), "league_id", "manager_id"
    ) == [(9, 1)]


def test_new_request_is_served_after_fetching_listed_resources(spark, tmp_path):
    api_responses = {
        "entry/1/history": make_profile_body([9], {1: 30}),
        "entry/2/history": make_profile_body([9], {1: 45}),
        "league/9/details": {"league_entries": [{"entry_id": 1}, {"entry_id": 2}]},
        "entry/1/event/1": make_squad_body(7),
        "entry/2/event/1": make_squad_body(7),
    }
    tables = {
        schemas.REPORT_REQUESTS: [{"request_id": 1, "manager_ids": ["1"]}],
        schemas.FIXTURE_RESPONSES: [
            make_response(0, make_fixtures_body(1, "F"), gameweek=1)
        ],
        schemas.PLAYER_STATS: [{"player_id": 7, "gameweek": 1}],
    }
    landing = TableFolder(spark, str(write_tables(tmp_path, tables)))
    warehouse = Warehouse.scratch(landing)
    seq_counter = count(1)
    resources = {resource.name: resource for resource in ALL_RESOURCES}

    def fetch_pending():
        pending = write_fetch_list(landing, warehouse).filter("NOT landed").collect()
        for row in pending:
            resource = resources[row.resource]
            key = {name: row[name] for name in resource.key}
            land(
                tmp_path,
                resource.table,
                [make_response(next(seq_counter), api_responses[row.path], **key)],
            )
        return sorted(row.path for row in pending)

    def run_serving():
        serving.serve_requests(landing, warehouse).awaitTermination()
        results_df = warehouse.read(serving.REQUEST_ANSWERS)
        return collect_sorted(
            results_df, "request_id", "line", "status", "manager_id", "dif"
        )

    assert fetch_pending() == ["entry/1/history"]
    assert run_serving() == [(1, 0, "waiting", None, None)]
    assert fetch_pending() == ["league/9/details"]
    assert fetch_pending() == ["entry/1/event/1", "entry/2/event/1", "entry/2/history"]
    expected_rows = [(1, "served", 2, 0), (2, "served", 1, -15)]
    assert run_serving() == [(1, *row) for row in expected_rows]
    assert fetch_pending() == []

    folders_before = warehouse.snapshot().folders
    new_requests = [
        {"request_id": 2, "manager_ids": ["2"]},
        {"request_id": 3, "manager_ids": ["two"]},
    ]
    land(tmp_path, schemas.REPORT_REQUESTS, new_requests)
    assert run_serving()[2:] == [
        *((2, *row) for row in expected_rows),
        (3, 0, "rejected", None, None),
    ]
    folders_after = warehouse.snapshot().folders
    assert all(
        set(folders) <= set(folders_after[name])
        for name, folders in folders_before.items()
    )


def test_running_stream_reflects_corrections_and_reloaded_picks(spark, tmp_path):
    picks = (
        make_pick_rows(1, 1, [7, 7])
        + make_pick_rows(1, 2, [7])
        + make_pick_rows(2, 1, [8])
    )
    landing = TableFolder(
        spark, str(write_tables(tmp_path, {schemas.PLAYER_ALLOCATION: picks}))
    )
    warehouse = Warehouse.scratch(landing)
    query = squad_points.track_squad_points(landing, warehouse, period_seconds=0.2)

    def ingest_and_get_totals(seq, week, points):
        land(
            tmp_path,
            schemas.LIVE_RESPONSES,
            [make_response(seq, make_stats_body(points), gameweek=week)],
        )
        query.processAllAvailable()
        totals_df = warehouse.read(squad_points.LIVE_SQUAD_POINTS)
        return collect_sorted(totals_df, "manager_id", "weeks", "total_points")

    try:
        assert ingest_and_get_totals(5, 1, {7: 1, 8: 3}) == [(1, 1, 2), (2, 1, 3)]
        assert ingest_and_get_totals(6, 2, {7: 10}) == [(1, 2, 12), (2, 1, 3)]
        assert ingest_and_get_totals(7, 1, {7: 4}) == [(1, 2, 18)]
        with warehouse.change() as txn:
            txn.append(
                schemas.PLAYER_ALLOCATION,
                create_df(spark, schemas.PLAYER_ALLOCATION, picks),
            )
        assert ingest_and_get_totals(1, 1, {8: 99}) == [(1, 2, 36)]
    finally:
        query.stop()


def test_batch_is_retried_on_latest_snapshot_after_write_conflict(spark, tmp_path):
    landing = TableFolder(
        spark, str(write_tables(tmp_path, {schemas.LEAGUE: [{"league_id": 1}]}))
    )
    warehouse = Warehouse.scratch(landing, ())
    concurrent_rows = [{"league_id": 2}]

    def apply_batch(batch_df, txn):
        txn.append(schemas.LEAGUE, batch_df)
        if concurrent_rows:
            with warehouse.change() as concurrent_txn:
                concurrent_txn.append(
                    schemas.LEAGUE,
                    create_df(spark, schemas.LEAGUE, [concurrent_rows.pop()]),
                )

    start_stream(
        landing.stream(schemas.LEAGUE), warehouse, "copy", apply_batch
    ).awaitTermination()
    assert collect_sorted(warehouse.read(schemas.LEAGUE), "league_id") == [(1,), (2,)]


def test_onboarding_and_live_refresh_share_a_warehouse(spark, tmp_path):
    tables = {
        schemas.REPORT_REQUESTS: [{"manager_ids": ["1"]}],
        schemas.LEAGUE_RESPONSES: [
            make_response(0, {"league_entries": [{"entry_id": 1}]}, league_id=9)
        ],
        schemas.ENTRY_RESPONSES: [
            make_response(0, make_profile_body([9], {1: 30}), manager_id=1)
        ],
        schemas.PICKS_RESPONSES: [
            make_response(0, make_squad_body(7), manager_id=1, gameweek=1)
        ],
        schemas.LIVE_RESPONSES: [make_response(0, make_stats_body({7: 2}), gameweek=1)],
    }
    landing = TableFolder(spark, str(write_tables(tmp_path, tables)))
    warehouse = Warehouse.scratch(landing)
    live_job = LiveStandings(landing, warehouse)
    for query in [
        live_job.start(None),
        onboarding.onboard_requests(landing, warehouse),
    ]:
        query.awaitTermination()

    land(
        tmp_path,
        schemas.FIXTURE_RESPONSES,
        [make_response(1, make_fixtures_body(1, "L"), gameweek=1)],
    )
    assert collect_sorted(
        live_job.catch_up().read(schemas.STANDINGS), "manager_id", "pts"
    ) == [(1, 30)]


def test_serving_and_live_refresh_do_not_reload_each_others_picks(spark, tmp_path):
    scenario = SingleManagerScenario(spark, tmp_path)
    scenario.land(
        schemas.ENTRY_RESPONSES, make_profile_body([8], {1: 70}), manager_id=2
    )
    scenario.land(
        schemas.LEAGUE_RESPONSES, {"league_entries": [{"entry_id": 2}]}, league_id=8
    )
    scenario.land(schemas.PICKS_RESPONSES, make_squad_body(7), manager_id=2, gameweek=1)
    assert collect_sorted(
        scenario.job.catch_up().read(schemas.STANDINGS), "manager_id"
    ) == [(1,)]
    land(tmp_path, schemas.REPORT_REQUESTS, [{"manager_ids": ["2"]}])
    serving.serve_requests(scenario.landing, scenario.warehouse).awaitTermination()

    after_serving = scenario.warehouse.snapshot()
    after_refresh = scenario.job.catch_up()
    assert collect_sorted(
        after_refresh.read(schemas.STANDINGS), "manager_id", "pts"
    ) == [(1, 10), (2, 70)]
    assert (
        after_refresh.folders["player_allocation"]
        == after_serving.folders["player_allocation"]
    )


def test_newer_profile_reverts_league_registration(spark, tmp_path):
    tables = {
        schemas.PLAYER_ALLOCATION: make_pick_rows(5, 1, [7]),
        schemas.REPORT_REQUESTS: [{"manager_ids": ["1"]}],
        schemas.ENTRY_RESPONSES: [
            make_response(0, make_profile_body([9], {1: 30}), manager_id=1)
        ],
        schemas.LEAGUE_RESPONSES: [
            make_response(0, {"league_entries": [{"entry_id": 1}]}, league_id=9)
        ],
    }
    landing = TableFolder(spark, str(write_tables(tmp_path, tables)))
    warehouse = Warehouse.scratch(landing)
    serving.serve_requests(landing, warehouse).awaitTermination()
    assert collect_sorted(warehouse.read(schemas.LEAGUE), "league_id") == [(9,)]

    land(
        tmp_path,
        schemas.ENTRY_RESPONSES,
        [make_response(1, make_profile_body([8]), manager_id=1)],
    )
    serving.serve_requests(landing, warehouse).awaitTermination()
    assert collect_sorted(warehouse.read(serving.REQUEST_ANSWERS), "status") == [
        ("waiting",)
    ]
    for table in schemas.STORED_TABLES:
        assert_same_rows(warehouse.read(table), landing.read(table))

"""Serve requests as they arrive: onboard their leagues, load new members, and write answers.

A new user's request usually arrives before the responses it depends on. It stays pending until a
later batch delivers them. After every batch, the tables and answers match the result of onboarding
all requests at once, so late-arriving responses also update earlier registrations and answers.
Each batch recomputes only the steps whose inputs have changed.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import leagues, registry, requests, views
from touchline.operators.standings import build_request_standings
from touchline.plans import loads, onboarding, reports
from touchline.plans.intake import LatestResponses
from touchline.schemas import (
    LEAGUE,
    LEAGUE_MEMBER,
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    REJECTED_IDS,
    REPORT_REQUESTS,
    STANDINGS,
    STORED_TABLES,
    Table,
    define_table,
)
from touchline.session import run_concurrently, materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, FIXTURES, LEAGUES, PICKS
from touchline.sources.warehouse import Transaction, Warehouse
from touchline.streaming.landed import (
    LandedResponses,
    News,
    ExternalWriteTracker,
    update_picks,
)
from touchline.streaming.runner import start_stream

_STREAM_NAME = "request_answers"

REQUEST_ANSWERS = define_table(
    _STREAM_NAME,
    f"request_id bigint, line bigint, status string, {STANDINGS.ddl}",
    key="request_id line",
)
_RECEIVED_REQUESTS = Table(f"{_STREAM_NAME}.requests", REPORT_REQUESTS.fields)
_REGISTERED_LEAGUES = define_table(
    f"{_STREAM_NAME}.registered", "league_id bigint, seq bigint"
)
_REPORT = Table(f"{_STREAM_NAME}.standings", STANDINGS.fields)
_CALENDAR_KEY = f"{_STREAM_NAME}.calendar"


def serve_requests(
    landing: TableFolder, warehouse: Warehouse, period_seconds: float | None = None
) -> StreamingQuery:
    """Maintain `request_answers`, which holds each request's status and numbered standings rows."""
    landed = LandedResponses(_STREAM_NAME, landing, (ENTRIES, LEAGUES, PICKS, FIXTURES))
    stream_df = landed.with_requests(landing)
    return start_stream(
        stream_df,
        warehouse,
        _STREAM_NAME,
        partial(_serve_batch, landed),
        period_seconds,
    )


def _serve_batch(
    landed: LandedResponses, batch: DataFrame, change: Transaction
) -> None:
    write_tracker = ExternalWriteTracker(_STREAM_NAME, change)
    prev_folders = dict(change.folders)
    ingested = landed.take_in(batch, change)
    new_requests = change.append(_RECEIVED_REQUESTS, ingested.requests)
    latest = landed.latest(change)
    updates = ingested.news

    _apply_onboarding(change, write_tracker, latest, updates)
    tables_changed = any(
        change.folders.get(t.name) != prev_folders.get(t.name) for t in STORED_TABLES
    )
    report_is_stale = tables_changed or write_tracker.wrote(*STORED_TABLES)
    if report_is_stale:
        change.replace(_REPORT, reports.build_standings(change))

    # Positions are ranked across all leagues, so any change to the report can affect every answer.
    requests_df, write = new_requests, change.append
    if report_is_stale or ENTRIES in updates or LEAGUES in updates:
        requests_df, write = change.read(_RECEIVED_REQUESTS), change.replace
    run_concurrently(
        change.spark,
        lambda: write(
            REQUEST_ANSWERS, _build_answers(requests_df, change, write_tracker, latest)
        ),
        lambda: write(
            REJECTED_IDS, requests.rejected_ids(requests_df, latest[ENTRIES])
        ),
    )
    write_tracker.settle(*STORED_TABLES)


def _apply_onboarding(
    change: Transaction,
    write_tracker: ExternalWriteTracker,
    latest: LatestResponses,
    updates: News,
) -> None:
    """Apply onboarding on top of the stored tables as of their last external write."""
    baseline = write_tracker.left(*STORED_TABLES)
    leagues_to_onboard = onboarding.find_leagues_to_onboard(
        change.read(_RECEIVED_REQUESTS), latest, baseline.read(LEAGUE_MEMBER)
    )
    leagues_to_onboard = materialize(
        registry.filter_new_leagues(leagues_to_onboard, baseline.read(LEAGUE))
    )
    league_versions = change.read(_REGISTERED_LEAGUES).union(
        leagues_to_onboard.select(_REGISTERED_LEAGUES.columns)
    )
    symmetric_diff = (
        league_versions.groupBy(_REGISTERED_LEAGUES.columns).count().filter("count = 1")
    )

    registry_changed = (
        write_tracker.wrote(LEAGUE, LEAGUE_MEMBER) or not symmetric_diff.isEmpty()
    )
    if registry_changed:
        write_tracker.restore(LEAGUE, LEAGUE_MEMBER, PLAYER_ALLOCATION)
        change.replace(_REGISTERED_LEAGUES, leagues_to_onboard)
        onboarding.add_leagues(change, leagues_to_onboard)

    calendar = latest.calendar()
    prev_calendar = change.notes.get(_CALENDAR_KEY)
    change.notes[_CALENDAR_KEY] = asdict(calendar)
    new_member_ids = (
        leagues.extract_member_ids(leagues_to_onboard).select("manager_id").distinct()
    )

    def load_profiles() -> None:
        inputs_changed = (
            registry_changed or ENTRIES in updates or prev_calendar != asdict(calendar)
        )
        if inputs_changed or write_tracker.wrote(MANAGER, MANAGER_HISTORY):
            write_tracker.restore(MANAGER, MANAGER_HISTORY)
            onboarding.load_profiles(change, latest[ENTRIES], new_member_ids)
            change.replace(
                MANAGER_HISTORY, loads.build_synced_history(change, latest, calendar)
            )

    def load_picks() -> None:
        if not new_member_ids.isEmpty():
            update_picks(change, latest, calendar, updates)

    run_concurrently(change.spark, load_profiles, load_picks)


def _build_answers(
    requests_df: DataFrame,
    change: Transaction,
    write_tracker: ExternalWriteTracker,
    latest: LatestResponses,
) -> DataFrame:
    baseline = write_tracker.left(LEAGUE, LEAGUE_MEMBER)
    entries = latest[ENTRIES]
    statuses = requests.compute_request_statuses(
        requests_df,
        entries,
        latest[LEAGUES],
        baseline.read(LEAGUE_MEMBER),
        baseline.read(LEAGUE),
    )
    standings = build_request_standings(
        change.read(_REPORT), reports.materialize_request_leagues(requests_df, entries)
    )
    return views.build_answer_lines(standings, materialize(statuses))

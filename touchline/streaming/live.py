"""Refresh the stored tables and standings while a gameweek is in progress.

Every batch appends its valid responses to those already ingested. A refresh runs on each startup,
during play, and once more afterwards to capture the final scores. It rewrites only the tables (and,
for picks, only the gameweek partitions) whose inputs have changed since the previous refresh.
"""

import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import history
from touchline.operators.calendar import Calendar, summarize_polls
from touchline.plans import loads
from touchline.plans.intake import LatestResponses
from touchline.plans.refresh import REFRESH_RESOURCES
from touchline.plans.reports import write_standings
from touchline.schemas import (
    LEAGUE,
    LEAGUE_MEMBER,
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_STATS,
    REFRESH_SECONDS,
    STORED_TABLES,
)
from touchline.session import run_concurrently
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, FIXTURES
from touchline.sources.warehouse import Transaction, Snapshot, Warehouse
from touchline.streaming.landed import (
    LandedResponses,
    News,
    ExternalWriteTracker,
    update_picks,
)
from touchline.streaming.runner import commit_with_retry, start_stream

_STREAM_NAME = "live_standings"


@dataclass(frozen=True)
class LiveState:
    """Job state persisted between batches and committed together with the tables.

    Attributes:
        run: ID of the job run that processed the last batch.
        live_gameweek: The gameweek that was in progress after the last batch, if any.
        waiting: Pending updates ingested since the last refresh.
    """

    refreshes: int = 0
    run: str = ""
    live_gameweek: int | None = None
    waiting: News = field(default_factory=News)

    @classmethod
    def of(cls, snapshot: Snapshot) -> "LiveState":
        saved_state = snapshot.notes.get(_STREAM_NAME, {})
        return cls(**saved_state | {"waiting": News(**saved_state.get("waiting", {}))})

    def update(self, change: Transaction, **values: object) -> None:
        change.notes[_STREAM_NAME] = asdict(replace(self, **values))


class LiveStandings:
    """Streams the four response tables to refresh the stored tables, standings and export."""

    def __init__(self, landing: TableFolder, warehouse: Warehouse):
        self._warehouse = warehouse
        self._landed = LandedResponses(_STREAM_NAME, landing, REFRESH_RESOURCES)

    def start(self, period_seconds: float | None = REFRESH_SECONDS) -> StreamingQuery:
        """Refresh stale tables, then poll for new responses every `period_seconds` until stopped."""
        commit_with_retry(self._warehouse, self._refresh_if_stale)
        apply_batch = partial(self._land, uuid.uuid4().hex)
        return start_stream(
            self._landed.stream,
            self._warehouse,
            _STREAM_NAME,
            apply_batch,
            period_seconds,
        )

    def catch_up(self) -> Snapshot:
        """Process all available input, refresh again if the tables are still stale, and stop."""
        self.start(period_seconds=None).awaitTermination()
        return commit_with_retry(self._warehouse, self._refresh_if_stale)

    def _refresh_if_stale(self, change: Transaction) -> None:
        state = LiveState.of(change)
        write_tracker = ExternalWriteTracker(_STREAM_NAME, change)
        if state.refreshes and (
            state.waiting.resources or write_tracker.wrote(*STORED_TABLES)
        ):
            self._refresh(change, self._landed.latest(change).calendar())

    def _land(self, run_id: str, batch: DataFrame, change: Transaction) -> None:
        ingested = self._landed.take_in(batch, change)
        prev_state = LiveState.of(change)
        latest = self._landed.latest(change)
        calendar = latest.calendar()
        live_gameweek = _get_live_gameweek(calendar, latest, prev_state.live_gameweek)
        prev_state.update(
            change,
            run=run_id,
            live_gameweek=live_gameweek,
            waiting=prev_state.waiting | ingested.news,
        )
        if (
            prev_state.run != run_id
            or live_gameweek is not None
            or prev_state.live_gameweek is not None
            or not summarize_polls(ingested.polls).filter("says_live").isEmpty()
        ):
            self._refresh(change, calendar)

    def _refresh(self, change: Transaction, calendar: Calendar) -> None:
        state = LiveState.of(change)
        write_tracker = ExternalWriteTracker(_STREAM_NAME, change)
        latest = self._landed.latest(change)

        def load_picks() -> None:
            update_picks(change, latest, calendar, state.waiting)

        def load_stats() -> None:
            change.replace(
                PLAYER_STATS, loads.build_fresh_player_stats(latest, calendar)
            )

        def load_managers() -> None:
            change.replace(MANAGER, loads.build_fresh_managers(change, latest))

        def load_history() -> None:
            # Upserting into the previous refresh would retain gameweeks found only in a superseded
            # profile, making the result depend on batch boundaries.
            baseline_df = write_tracker.left(MANAGER_HISTORY).read(MANAGER_HISTORY)
            fresh_df = loads.build_fresh_history(change, latest)
            change.replace(
                MANAGER_HISTORY, history.upsert_history(baseline_df, fresh_df)
            )

        steps = [load_picks, load_stats]
        profile_tables = (LEAGUE, LEAGUE_MEMBER, MANAGER, MANAGER_HISTORY)
        if ENTRIES in state.waiting or write_tracker.wrote(*profile_tables):
            steps += [load_managers, load_history]
        run_concurrently(change.spark, *steps)
        write_standings(change)
        write_tracker.settle(*STORED_TABLES)
        state.update(change, refreshes=state.refreshes + 1, waiting=News())


def _get_live_gameweek(
    calendar: Calendar, latest: LatestResponses, prev_live_gameweek: int | None
) -> int | None:
    """Return the gameweek in progress. A stale poll with no started fixtures does not end it."""
    if calendar.in_progress:
        return calendar.current_gameweek
    if prev_live_gameweek is None:
        return None
    last_poll = (
        summarize_polls(latest[FIXTURES])
        .filter(F.col("gameweek") == prev_live_gameweek)
        .first()
    )
    return None if last_poll.says_live is False else prev_live_gameweek

"""State that streaming jobs persist between micro-batches for incremental processing."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.calendar import Calendar
from touchline.operators.frames import union_by_name
from touchline.plans.intake import (
    LatestResponses,
    of_resource,
    normalize_responses,
    deduplicate_responses,
)
from touchline.plans.loads import build_fresh_allocation
from touchline.schemas import (
    LEAGUE_MEMBER,
    PLAYER_ALLOCATION,
    QUARANTINE,
    REPORT_REQUESTS,
    Table,
)
from touchline.session import run_concurrently
from touchline.sources.folder import TableFolder
from touchline.sources.resources import FIXTURES, PICKS, Resource
from touchline.sources.responses import get_latest_records
from touchline.sources.warehouse import (
    ALL_WEEKS,
    Transaction,
    Snapshot,
    week_partition,
    get_weeks_between_horizons,
)
from touchline.streaming.runner import stream_decoded

_REQUEST = "request"
_LOADED_PICKS = "loaded_picks"


@dataclass(frozen=True)
class News:
    """The resources with new valid responses, and the gameweeks with new picks."""

    resources: list[str] = field(default_factory=list)
    pick_weeks: list[int] = field(default_factory=list)

    def __contains__(self, resource: Resource) -> bool:
        return resource.name in self.resources

    def __or__(self, other: "News") -> "News":
        resources = sorted({*self.resources, *other.resources})
        return News(resources, sorted({*self.pick_weeks, *other.pick_weeks}))


@dataclass(frozen=True)
class BatchArrivals:
    """The valid rows of one micro-batch and a summary of what they update."""

    rows: DataFrame
    news: News

    @property
    def polls(self) -> DataFrame:
        """All valid fixture responses, including those superseded within the same batch."""
        return of_resource(self.rows, FIXTURES)

    @property
    def requests(self) -> DataFrame:
        return self.rows.filter(F.col("resource") == _REQUEST).select(f"{_REQUEST}.*")


class LandedResponses:
    """A response stream and the per-job tables that store its latest valid responses."""

    def __init__(
        self, job_name: str, landing: TableFolder, resources: Sequence[Resource]
    ):
        self._resources = resources
        self.stream = union_by_name(
            normalize_responses(stream_decoded(landing, r), r) for r in resources
        )
        self._tables = {
            resource.name: Table(
                f"{job_name}.{resource.table.name}",
                tuple(of_resource(self.stream, resource).dtypes),
                tuple(resource.key),
                newest_wins=True,
            )
            for resource in resources
        }

    def with_requests(self, landing: TableFolder) -> DataFrame:
        """Return the union of the request and response streams.

        Spark lists the request files first, so it never sees a request without the responses that
        landed before it.
        """
        requests = landing.stream(REPORT_REQUESTS).selectExpr(
            f"'{_REQUEST}' AS resource", "request_id AS seq", f"struct(*) AS {_REQUEST}"
        )
        return union_by_name([requests, self.stream])

    def take_in(self, batch: DataFrame, change: Transaction) -> BatchArrivals:
        """Quarantine invalid responses and append the latest valid one per key.

        Existing rows are not rewritten.
        """
        deduped_df = deduplicate_responses(
            batch, every_row_of=[FIXTURES.name, _REQUEST]
        )
        valid_df = deduped_df.filter("reason IS NULL")
        invalid_df = deduped_df.filter("reason IS NOT NULL")
        pick_week = F.when(F.col("resource") == PICKS.name, week_partition())
        resource_names, weeks = valid_df.agg(
            F.collect_set("resource"), F.collect_set(pick_week)
        ).first()
        updates = News(sorted(set(resource_names) - {_REQUEST}), sorted(weeks))

        def append_latest(resource: Resource) -> None:
            resource_df = of_resource(valid_df, resource)
            latest_df = (
                get_latest_records(resource_df, resource.key)
                if resource is FIXTURES
                else resource_df
            )
            change.append(self._tables[resource.name], latest_df)

        run_concurrently(
            change.spark,
            lambda: change.append_missing(QUARANTINE, invalid_df),
            *(
                partial(append_latest, resource)
                for resource in self._resources
                if resource in updates
            ),
        )
        return BatchArrivals(valid_df, updates)

    def latest(self, snapshot: Snapshot) -> LatestResponses:
        return LatestResponses(
            lambda resource: snapshot.read(self._tables[resource.name])
        )


def update_picks(
    change: Transaction, latest: LatestResponses, calendar: Calendar, updates: News
) -> None:
    """Update the picks table with the latest squads of the registered managers.

    The load is incremental if this function last wrote the table (from any stream) and the registry
    is unchanged. In that case, only gameweeks with new responses and those between the previous and
    current load horizons are overwritten.
    """

    def get_table_folders() -> list[list[str]]:
        return [
            change.folders.get(table.name, [])
            for table in (LEAGUE_MEMBER, PLAYER_ALLOCATION)
        ]

    last_load = change.notes.get(_LOADED_PICKS)
    weeks = ALL_WEEKS
    if last_load and last_load["folders"] == get_table_folders():
        weeks = {
            *updates.pick_weeks,
            *get_weeks_between_horizons(last_load["horizon"], calendar.load_horizon),
        }
    change.replace_gameweeks(
        PLAYER_ALLOCATION, build_fresh_allocation(change, latest, calendar), weeks
    )
    change.notes[_LOADED_PICKS] = {
        "folders": get_table_folders(),
        "horizon": calendar.load_horizon,
    }


class ExternalWriteTracker:
    """Tracks which tables other jobs have written since this job last called `settle`."""

    def __init__(self, job_name: str, change: Transaction):
        self._job = job_name
        self._change = change
        self._found = dict(change.folders)
        self._settled = change.notes.get(f"{job_name}.settled", {})

    def wrote(self, *tables: Table) -> bool:
        """Return whether another job modified any of the tables. True until the first `settle`."""
        return any(
            self._settled.get(t.name) != self._found.get(t.name, []) for t in tables
        )

    def left(self, *tables: Table) -> Snapshot:
        """Return a zero-copy snapshot of the tables as of their last external write."""
        for table in filter(self.wrote, tables):
            self._change.folders[f"{self._job}.{table.name}"] = self._found.get(
                table.name, []
            )
        folders = {
            t.name: self._change.folders[f"{self._job}.{t.name}"] for t in tables
        }
        return Snapshot(self._change.spark, {"folders": folders})

    def restore(self, *tables: Table) -> None:
        """Roll back this job's own writes to the tables."""
        self._change.folders.update(self.left(*tables).folders)

    def settle(self, *tables: Table) -> None:
        folders = {
            table.name: self._change.folders.get(table.name, []) for table in tables
        }
        self._change.notes[f"{self._job}.settled"] = folders

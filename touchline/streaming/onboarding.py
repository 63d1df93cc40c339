"""Register leagues as the requests for them arrive."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions import lists
from touchline.operators import registry, requests
from touchline.operators.frames import union_by_name
from touchline.plans.onboarding import add_leagues, get_unregistered_manager_leagues
from touchline.schemas import LEAGUE, LEAGUE_MEMBER, REJECTED_IDS, define_table
from touchline.session import run_concurrently, materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, LEAGUES
from touchline.sources.warehouse import Transaction, Warehouse
from touchline.streaming.landed import LandedResponses
from touchline.streaming.runner import start_stream

_STREAM_NAME = "onboarded_leagues"
_FIRST_LEAGUE_RESOURCE = replace(ENTRIES, stored=("first_league",))

ONBOARDED_LEAGUES = define_table(
    _STREAM_NAME,
    """league_id bigint, league_name string, members bigint, requests bigint,
    first_request_id bigint, first_requested_at timestamp""",
    key="league_id",
)


def onboard_requests(
    landing: TableFolder, warehouse: Warehouse, period_seconds: float | None = None
) -> StreamingQuery:
    """Append each league requested by an unregistered manager, and its members, exactly once.

    `onboarded_leagues` counts the requests per league. Registration is checked against the stream's
    initial snapshot of the registry, so the counts do not depend on batch boundaries.

    Each response is parsed once, into tables of managers' first leagues and of the latest league
    responses. Each request is evaluated once, against all responses ingested so far. Use `serving`
    to also wait for late-arriving responses.
    """
    unthrottled_landing = replace(landing, files_per_batch=None)
    landed = LandedResponses(
        _STREAM_NAME, unthrottled_landing, (_FIRST_LEAGUE_RESOURCE, LEAGUES)
    )
    stream_df = landed.with_requests(landing)
    return start_stream(
        stream_df,
        warehouse,
        _STREAM_NAME,
        partial(_apply_batch, landed),
        period_seconds,
    )


def _apply_batch(
    landed: LandedResponses, batch: DataFrame, change: Transaction
) -> None:
    requests_df = landed.take_in(batch, change).requests
    latest = landed.latest(change)
    if requests_df.isEmpty():
        return
    manager_ids = (
        requests.get_requested_managers(requests_df).select("manager_id").distinct()
    )
    entries = materialize(latest[ENTRIES].join(manager_ids, "manager_id", "left_semi"))
    unregistered_df = get_unregistered_manager_leagues(
        entries, change.as_first_seen(LEAGUE_MEMBER, by=_STREAM_NAME)
    )
    league_requests = requests.map_requests_to_leagues(
        requests_df, unregistered_df
    ).selectExpr(
        "league_id",
        "1L AS requests",
        "request_id AS first_request_id",
        "requested_at AS first_requested_at",
    )
    existing_leagues = change.as_first_seen(LEAGUE, by=_STREAM_NAME)
    new_leagues = materialize(
        registry.filter_new_leagues(
            _aggregate_league_requests(league_requests), existing_leagues
        )
    )
    leagues_to_onboard = materialize(latest[LEAGUES].join(new_leagues, "league_id"))

    detail_cols = {
        "league_name": F.coalesce("league.name", F.lit("")),
        "members": lists.array_length("league_entries"),
    }
    all_requests = union_by_name(
        [change.read(ONBOARDED_LEAGUES), leagues_to_onboard.withColumns(detail_cols)]
    )
    run_concurrently(
        change.spark,
        lambda: add_leagues(change, leagues_to_onboard),
        lambda: change.replace(
            ONBOARDED_LEAGUES, _aggregate_league_requests(all_requests, *detail_cols)
        ),
        lambda: change.append_missing(
            REJECTED_IDS, requests.rejected_ids(requests_df, entries)
        ),
    )


def _aggregate_league_requests(
    league_requests: DataFrame, *detail_cols: str
) -> DataFrame:
    """Return each league's total request count and its earliest request, with `detail_cols`."""
    earliest_request = F.min(
        F.struct("first_requested_at", "first_request_id", *detail_cols)
    ).alias("ask")
    totals = league_requests.groupBy("league_id").agg(
        F.sum("requests").alias("requests"), earliest_request
    )
    return totals.select("league_id", "requests", "ask.*")

"""Schemas and validation rules for the five JSON document types returned by the game API."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.lists import coalesce_array
from touchline.functions.text import parse_rfc3339

REQUEST_COLUMNS = ("manager_id", "league_id", "gameweek")

_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class Resource:
    """An API document type and the landing table for its responses.

    Attributes:
        shape: DDL schema of the document's top-level fields. Timestamps are declared as strings
            because Spark would otherwise accept numbers and partial dates.
        stored: Decoded columns used to build the stored tables.
        shortcuts: SQL expressions that extract narrow columns to avoid shuffling whole documents.
        times: Returns an array of the document's strings that must be RFC 3339 timestamps.
        bare_list: The field name in `shape` to use if the document is a top-level JSON array.
        unusable: SQL expression giving the rejection reason, if any, for a well-formed document.
    """

    name: str
    table: schemas.Table
    shape: str
    stored: tuple[str, ...]
    shortcuts: tuple[str, ...] = ()
    times: Callable[[Column], Column] | None = None
    bare_list: str | None = None
    unusable: str = "NULL"

    @property
    def key(self) -> list[str]:
        """The request key columns."""
        return [column for column in REQUEST_COLUMNS if column in self.table.columns]

    @cached_property
    def document(self) -> Column:
        """The parsed response body, or null if the fetch failed or the body is blank."""
        # A leading trim stops at the first non-blank character; a trailing trim scans the whole body.
        has_payload = F.expr(
            r"status = 200 AND trim(LEADING ' \t\n\r' FROM body) != ''"
        )
        body = F.when(has_payload, F.col("body"))
        if self.bare_list:
            # Wrap the array, since Spark only reports type mismatches for top-level objects.
            body = F.concat(F.lit(f'{{"{self.bare_list}":'), body, F.lit("}"))
        return F.from_json(
            body, f"{self.shape}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
        )

    @cached_property
    def reason(self) -> Column:
        """The rejection reason based on `status` and `document`, or null for a valid response."""
        document = F.col("document")
        is_malformed = document[_CORRUPT_RECORD_COLUMN].isNotNull()
        if self.bare_list:
            is_malformed |= document[self.bare_list].isNull()
        if self.times:
            raw_timestamps = coalesce_array(self.times(document))
            is_malformed |= F.exists(
                raw_timestamps, lambda ts: ts.isNotNull() & parse_rfc3339(ts).isNull()
            )
        return (
            F.when(F.isnull("status"), "no_answer")
            .when(F.col("status") != 200, "http_error")
            .when(document.isNull(), "empty_body")
            .when(is_malformed, "undecodable")
            .otherwise(F.expr(self.unusable))
        )


# The schemas below use the API's original field names.

ENTRIES = Resource(
    name="entry",
    table=schemas.ENTRY_RESPONSES,
    shape="""
        history array<struct<id: bigint, points: bigint, total_points: bigint,
            event_transfers: bigint, points_on_bench: bigint, entry: bigint, event: bigint>>,
        entry struct<event_points: bigint, favourite_team: bigint, id: bigint,
            league_set: array<bigint>, name: string, overall_points: bigint,
            player_first_name: string, player_last_name: string, region_name: string,
            region_code_short: string, region_code_long: string, started_event: bigint,
            transactions_event: bigint, transactions_total: bigint>""",
    stored=("entry", "history", "first_league"),
    shortcuts=(
        "if(size(entry.league_set) > 0, coalesce(entry.league_set[0], 0), NULL) AS first_league",
    ),
    unusable="if(first_league IS NULL, 'no_league', NULL)",
)

LEAGUES = Resource(
    name="league",
    table=schemas.LEAGUE_RESPONSES,
    shape="""
        league struct<admin_entry: bigint, closed: boolean, draft_dt: string,
            draft_pick_time_limit: bigint, draft_status: string, draft_tz_show: string, id: bigint,
            ko_rounds: bigint, make_code_public: boolean, max_entries: bigint, min_entries: bigint,
            name: string, scoring: string, start_event: bigint, stop_event: bigint, trades: string,
            transaction_mode: string, variety: string>,
        league_entries array<struct<entry_id: bigint, entry_name: string, id: bigint,
            joined_time: string, player_first_name: string, player_last_name: string,
            short_name: string, waiver_pick: bigint>>,
        standings array<struct<event_total: bigint, last_rank: bigint, league_entry: bigint,
            rank: bigint, rank_sort: bigint, total: bigint>>""",
    stored=("league", "league_entries"),
    times=lambda document: F.array_append(
        coalesce_array(document["league_entries"]["joined_time"]),
        document["league"]["draft_dt"],
    ),
)

PICKS = Resource(
    name="picks",
    table=schemas.PICKS_RESPONSES,
    shape="""
        picks array<struct<element: bigint, position: bigint, is_captain: boolean,
            is_vice_captain: boolean, multiplier: bigint>>,
        subs array<string>""",
    stored=("players", "positions"),
    shortcuts=("picks.element AS players", "picks.position AS positions"),
)

FIXTURES = Resource(
    name="fixtures",
    table=schemas.FIXTURE_RESPONSES,
    shape="""
        fixtures array<struct<code: bigint, event: bigint, finished: boolean,
            finished_provisional: boolean, id: bigint, kickoff_time: string, minutes: bigint,
            provisional_start_time: boolean, started: boolean, team_a: bigint, team_a_score: bigint,
            team_h: bigint, team_h_score: bigint,
            stats: array<struct<identifier: string, a: array<string>,
                h: array<struct<value: bigint, element: bigint>>>>,
            team_h_difficulty: bigint, team_a_difficulty: bigint, pulse_id: bigint>>""",
    stored=("fixtures",),
    times=lambda document: document["fixtures"]["kickoff_time"],
    bare_list="fixtures",
)

_MEASURES_DDL = ", ".join(
    f"{name}: {data_type}"
    for name, data_type in schemas.PLAYER_STATS.fields
    if name not in schemas.PLAYER_STATS.key
)

LIVE = Resource(
    name="live",
    table=schemas.LIVE_RESPONSES,
    shape=f"""
        elements array<struct<id: bigint, stats: struct<{_MEASURES_DDL}, in_dreamteam: boolean>,
            explain: array<struct<fixture: bigint,
                stats: array<struct<identifier: string, points: bigint, value: bigint>>>>>>""",
    stored=("elements",),
)

ALL_RESOURCES = (ENTRIES, LEAGUES, PICKS, FIXTURES, LIVE)

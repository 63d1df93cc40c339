"""Game constants and table definitions: name, schema and logical key.

Keys are not enforced: landing and stored tables may contain duplicates. Operators rely on two
bounds that are independent of the number of managers: a season has 38 gameweeks, and there are
only a few hundred real players.
"""

from dataclasses import dataclass

# Season length, squad size, starting line-up size and refresh interval.
SEASON_GAMEWEEKS = 38
SQUAD_SIZE = 15
STARTERS = 11
REFRESH_SECONDS = 900

# Sentinel values: the player id of an empty pick and the manager id of a vacant league slot.
EMPTY_SLOT = 0
VACANT_SEAT = 0


@dataclass(frozen=True)
class Table:
    """A table definition with its schema as (column name, SQL type) pairs.

    If `newest_wins` is set, appends act as upserts: warehouse readers see only the most recently
    fetched row for each key. A single append must not contain duplicate keys.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    newest_wins: bool = False

    @property
    def columns(self) -> list[str]:
        return [column for column, _ in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {data_type}" for column, data_type in self.fields)


def define_table(
    name: str, ddl: str, key: str = "", newest_wins: bool = False
) -> Table:
    """Define a table from a `column type, ...` DDL string and space-separated key columns."""
    tokens = [token.rstrip(",") for token in ddl.split()]
    fields = tuple(zip(tokens[::2], tokens[1::2], strict=True))
    return Table(name, fields, tuple(key.split()), newest_wins)


def _define_response_table(name: str, request_key_ddl: str) -> Table:
    ddl = f"seq bigint, {request_key_ddl}, fetched_at timestamp, status bigint, body string"
    return define_table(name, ddl, key="seq")


# Landing tables: one row per fetch from the game API, and one per submitted report form.

# Responses are ordered by fetch time, with the ingestion sequence number as a tiebreaker.
FETCH_ORDER = ("fetched_at", "seq")

ENTRY_RESPONSES = _define_response_table("entry_responses", "manager_id bigint")
LEAGUE_RESPONSES = _define_response_table("league_responses", "league_id bigint")
PICKS_RESPONSES = _define_response_table(
    "picks_responses", "manager_id bigint, gameweek bigint"
)
FIXTURE_RESPONSES = _define_response_table("fixture_responses", "gameweek bigint")
LIVE_RESPONSES = _define_response_table("live_responses", "gameweek bigint")

REPORT_REQUESTS = define_table(
    "report_requests",
    "request_id bigint, requested_at timestamp, manager_ids array<string>",
    key="request_id",
)

# Stored tables: written by load jobs and read by reports.

LEAGUE = define_table(
    "league",
    """league_id bigint, league_name string, admin_entry bigint, closed boolean,
    draft_dt timestamp, draft_pick_time_limit bigint, draft_status string, draft_tz_show string,
    ko_rounds bigint, make_code_public boolean, max_entries bigint, min_entries bigint,
    scoring string, start_event bigint, stop_event bigint, trades string,
    transaction_mode string""",
    key="league_id",
)

LEAGUE_MEMBER = define_table(
    "league_member",
    """manager_id bigint, team_name string, member_id bigint, joined_time timestamp,
    first_name string, last_name string, short_name string, waiver_pick bigint, league_id bigint""",
    key="league_id manager_id",
)

MANAGER = define_table(
    "manager",
    """manager_id bigint, league_name string, team_name string, first_name string,
    last_name string, pts bigint, gw_points bigint, league_id bigint, transactions_event bigint,
    transactions_total bigint""",
    key="manager_id",
)

MANAGER_HISTORY = define_table(
    "manager_history",
    """history_id bigint, points bigint, total_points bigint, event_transfers bigint,
    points_on_bench bigint, manager_id bigint, gameweek bigint""",
    key="manager_id gameweek",
)

PLAYER_ALLOCATION = define_table(
    "player_allocation",
    "player_id bigint, manager_id bigint, gameweek bigint, squad_position bigint",
    key="manager_id gameweek player_id",
)

PLAYER_STATS = define_table(
    "player_stats",
    """player_id bigint, gameweek bigint, minutes bigint, goals_scored bigint, assists bigint,
    clean_sheets bigint, goals_conceded bigint, own_goals bigint, penalties_saved bigint,
    penalties_missed bigint, yellow_cards bigint, red_cards bigint, saves bigint, bonus bigint,
    bps bigint, influence string, creativity string, threat string, ict_index string,
    total_points bigint""",
    key="player_id gameweek",
)

LANDED_TABLES = (
    ENTRY_RESPONSES,
    LEAGUE_RESPONSES,
    PICKS_RESPONSES,
    FIXTURE_RESPONSES,
    LIVE_RESPONSES,
    REPORT_REQUESTS,
)
STORED_TABLES = (
    LEAGUE,
    LEAGUE_MEMBER,
    MANAGER,
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    PLAYER_STATS,
)

# Output tables written by multiple jobs.

STANDINGS = define_table(
    "standings",
    """manager_id bigint, league_id bigint, pos bigint, league_name string, team_name string,
    manager string, gw_points bigint, pts bigint, dif bigint, minutes bigint, goals_scored bigint,
    assists bigint, clean_sheets bigint, best_gw bigint, worst_gw bigint, avg_gw decimal(13,3)""",
    key="manager_id",
)

QUARANTINE = define_table(
    "quarantine",
    """resource string, seq bigint, manager_id bigint, league_id bigint, gameweek bigint,
    fetched_at timestamp, status bigint, reason string, body string""",
    key="resource seq",
)

REJECTED_IDS = define_table(
    "rejected_ids",
    "request_id bigint, ordinal bigint, typed string, reason string",
    key="request_id ordinal",
)

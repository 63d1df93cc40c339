"""Test queries against hand-calculated results for a small season partway through gameweek 3."""

from decimal import Decimal

import pytest

from tests.support import (
    season_timestamp,
    make_fixtures_body,
    make_profile_body,
    make_response,
    make_stats_body,
    collect_sorted,
    write_tables,
)
from touchline import schemas
from touchline.queries.catalog import QUERIES

pytestmark = pytest.mark.usefixtures("side_by_side")


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_picks_body(*picks: tuple) -> dict:
    return {"picks": rows("element position is_captain", *picks)}


def make_player_stats(player_id: int, points: int, *fixtures: tuple) -> dict:
    explain = [
        {"fixture": fixture_id, "stats": rows("identifier value points", *stats)}
        for fixture_id, *stats in fixtures
    ]
    return {"id": player_id, "stats": {"total_points": points}, "explain": explain}


LEAGUE_TEN_BODY = {
    "league_entries": rows(
        "id entry_id", *((100 + m, m) for m in (1, 2, 3, 4, 8)), (1, None)
    ),
    "standings": rows(
        "league_entry rank event_total total",
        *[(101, 1, 30, 100), (102, 2, 20, 100), (104, 3, 40, 70)],
        *[(108, 4, 0, 50), (103, 5, 0, 40), (199, 6, 0, 1)],
    ),
}
WEEK_3_FIXTURES = rows(
    "id event started finished",
    (1, 3, True, False),
    (2, 3, False, False),
    (3, 3, True, True),
)
WEEK_3_PLAYERS = [
    make_player_stats(7, 3, (1, ("goals", 1, 2), ("goals", 1, 1))),
    make_player_stats(8, 0, (3,), (2,)),
    make_player_stats(9, 2, (3, ("minutes", 90, 2)), (77,)),
    make_player_stats(6, 9),
    make_player_stats(7, 50),
]

SEASON = {
    schemas.LEAGUE: rows("league_id league_name", (10, "Ten")),
    schemas.LEAGUE_MEMBER: rows(
        "league_id manager_id", *((10, m) for m in (1, 2, 3, 5)), (20, 4)
    ),
    schemas.MANAGER: rows(
        "manager_id league_id pts gw_points team_name",
        *[(1, 10, 90, 0, "old"), (1, 10, 100, 30, "Red Star"), (2, 10, 100, 20, "")],
        *[(3, 10, 45, 0, ""), (4, 20, 70, 40, "Starlings")],
    ),
    schemas.MANAGER_HISTORY: rows(
        "manager_id gameweek points total_points",
        *[(1, 1, 40, 40), (1, 2, 30, 70), (1, 3, 10, 80), (1, 3, 30, 100)],
        *[(2, 1, 20, 20), (2, 2, 60, 80), (2, 3, 20, 100)],
        *[(3, 1, 40, 40), (3, 3, 0, 40)],
        *[(4, 1, 30, 30), (4, 1, 30, 30), (4, 3, 40, 70)],
    ),
    schemas.PLAYER_ALLOCATION: rows(
        "manager_id gameweek player_id squad_position",
        *[
            (1, 1, 7, 1),
            (1, 1, 8, 12),
            (1, 2, 7, 1),
            (1, 2, 9, 12),
            (1, 3, 7, 1),
            (1, 3, 8, 2),
        ],
        *[(4, 3, 9, 1), (4, 3, 9, 1)],
    ),
    schemas.PLAYER_STATS: rows(
        "gameweek player_id total_points",
        *[(1, 6, 0), (1, 7, 5), (1, 8, 2), (1, 9, 1)],
        *[(2, 7, 1), (2, 8, 4), (2, 9, 6)],
        *[(3, 6, 9), (3, 7, 3), (3, 8, 0), (3, 9, 2)],
    ),
    schemas.REPORT_REQUESTS: rows(
        "request_id requested_at manager_ids",
        *[
            (1, season_timestamp(250), ["1", "2", "5", "x"]),
            (2, season_timestamp(1201), ["+1", "6"]),
            (3, season_timestamp(50), ["7"]),
        ],
    ),
    schemas.ENTRY_RESPONSES: [
        make_response(1, make_profile_body([10], {1: 38, 2: 10}), 100, manager_id=1),
        make_response(2, make_profile_body([10], {1: 40, 2: 30}), 200, manager_id=1),
        make_response(
            3, make_profile_body([20], {1: 40, 2: 30, 3: 30}), 300, manager_id=1
        ),
        make_response(4, make_profile_body([10]), 100, manager_id=2, status=500),
        make_response(5, make_profile_body([10]), 100, manager_id=5),
        make_response(6, make_profile_body([30], {3: 5}), 100, manager_id=6),
        make_response(7, make_profile_body([40]), 100, manager_id=7),
    ],
    schemas.LEAGUE_RESPONSES: [
        make_response(1, LEAGUE_TEN_BODY, league_id=10),
        make_response(2, {}, league_id=20),
        make_response(3, None, league_id=30),
        make_response(
            4, {"league_entries": rows("entry_id", (6,), (9,))}, league_id=30
        ),
    ],
    schemas.PICKS_RESPONSES: [
        make_response(
            1, make_picks_body((7, 1, True), (9, 2, True)), manager_id=1, gameweek=2
        ),
        make_response(
            2,
            make_picks_body((7, 1, False), (8, 2, True), (6, 12, False)),
            manager_id=1,
            gameweek=3,
        ),
        make_response(
            3,
            make_picks_body((9, 1, False), (5, 2, False), (7, 3, False)),
            manager_id=2,
            gameweek=3,
        ),
        make_response(4, make_picks_body((7, 1, True)), manager_id=3, gameweek=1),
        make_response(
            5, make_picks_body((0, 1, True), (7, 2, True)), manager_id=6, gameweek=3
        ),
    ],
    schemas.LIVE_RESPONSES: [
        make_response(1, make_stats_body({7: 1, 9: 6}), gameweek=2),
        make_response(2, {"elements": WEEK_3_PLAYERS}, gameweek=3),
    ],
    schemas.FIXTURE_RESPONSES: [
        make_response(2, make_fixtures_body(2, "F"), gameweek=2),
        make_response(3, WEEK_3_FIXTURES, gameweek=3),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = str(write_tables(tmp_path_factory.mktemp("worked"), SEASON))
    return lambda name, **options: QUERIES[name](spark, folder, **options)


def round_numeric(value):
    return round(float(value), 3) if isinstance(value, float | Decimal) else value


def test_squad_audit_flags_invalid_size_or_positions(run):
    invalid_squads = [(1, 1, 2, 2, 1, 0), (1, 2, 2, 2, 1, 0), (4, 3, 2, 1, 1, 0)]
    assert collect_sorted(run("squad_audit", squad_size=2)) == invalid_squads


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "STAR",
            [(1, 1, 1, 2, 2, 4, -30), (1, 2, 2, 2, 2, 1, 0), (2, 1, 1, 1, 1, 4, 0)],
        ),
        ("-30 star", [(1, 1, 1, 1, 2, 4, -30)]),
    ],
)
def test_search_sort_and_pagination_apply_per_request(run, text, expected):
    columns = (
        "request_id",
        "page",
        "display_rank",
        "hits",
        "table_rows",
        "manager_id",
        "dif",
    )
    assert (
        collect_sorted(run("browse_request_tables", text=text, size=1), *columns)
        == expected
    )

from dataclasses import astuple

import pytest

from tests.support import make_fixtures_body, create_df, make_response, collect_sorted
from touchline.operators.calendar import Calendar, calendar_timeline, play_timeline
from touchline.sources.resources import FIXTURES
from touchline.sources.responses import decode, select_valid

pytestmark = pytest.mark.usefixtures("side_by_side")


def polls(spark, *states: tuple[int, str]):
    rows = [
        make_response(seq, make_fixtures_body(*state), gameweek=state[0])
        for seq, state in enumerate(states)
    ]
    return select_valid(
        decode(create_df(spark, FIXTURES.table, rows), FIXTURES), FIXTURES
    )


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        pytest.param("NN", "NN", (0, 1, False, False, 0, 0), id="before the season"),
        pytest.param("LN", "NN", (0, 1, True, True, 1, 1), id="first match live"),
        pytest.param("FF", "NN", (1, 2, False, False, 1, 1), id="between gameweeks"),
        pytest.param("FF", "FN", (1, 2, False, True, 1, 2), id="between matches"),
        pytest.param("FF", "NL", (1, 2, False, True, 1, 2), id="list order counts"),
        pytest.param("FN", "FF", (0, 1, False, True, 0, 1), id="postponed match"),
        pytest.param("FF", "FF", (2, 2, True, False, 2, 2), id="season over"),
        pytest.param("FF", "", (1, 1, True, False, 1, 1), id="blank last gameweek"),
        pytest.param("", "", (0, 0, True, False, 0, 0), id="no fixtures"),
    ],
)
def test_calendar(spark, first, second, expected):
    assert (
        astuple(Calendar.of(polls(spark, (1, first), (2, second), (39, "L"))))
        == expected
    )


def test_play_timeline_ignores_stale_poll_and_refreshes_once_after_play_ends(spark):
    timeline = play_timeline(
        polls(spark, *((1, s) for s in ["NN", "NN", "LN", "NN", "FF", "NN"]))
    )
    assert [
        row[1:] for row in collect_sorted(timeline, "seq", "in_progress", "refresh_due")
    ] == [
        (False, True),
        (False, False),
        (True, True),
        (True, True),
        (False, True),
        (False, False),
    ]


def test_load_horizon_reverts_between_matches(spark):
    timeline = calendar_timeline(
        polls(spark, (2, "N"), (1, "LN"), (1, "FN"), (1, "FF"), (2, "F"))
    )
    assert collect_sorted(timeline, "seq", "current_gameweek", "load_horizon") == [
        (0, 2, 1),
        (1, 1, 1),
        (2, 1, 0),
        (3, 2, 1),
        (4, 2, 2),
    ]

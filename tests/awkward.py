"""Generate a small season of test data that covers as many edge cases as possible.

All names, ids and malformed bodies are synthetic. Values are drawn from short lists so that ties,
duplicates and collisions are common; any JSON field or list item may be null or missing.
"""

import json
import random

from tests.support import season_timestamp, make_fixtures_body
from touchline import schemas

MANAGER_IDS = [0, 1, 1, 1, *range(2, 22), -7, 2**53 + 1, 2**63 - 1]
LEAGUE_IDS = [0, 1, 1, 1, *range(2, 10), -4, 2**62 + 1]
PLAYER_IDS = [*range(1, 22), -3, 2**53 + 1]
GAMEWEEKS = [1, 2, 3, 4, 5, 6]

# The state of each gameweek's matches as of the latest poll.
CALENDARS = {
    "live": ["FF", "FF", "", "FF", "FLN", "NN"],
    "between_matches": ["FF", "FF", "FF", "FFN", "NN", "NN"],
    "idle": ["FF", "FF", "FF", "FF", "NN", "NN"],
    "over": ["FF", "FF", "FF", "FF", "FF", ""],
    "not_begun": ["NN", "NN", "NN", "NN", "NN", "NN"],
}

_TEXTS = [
    "",
    " ",
    "Rovers 7",
    "ROVERS",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "tab\t7",
    "#hash",
    "Éov",
    "𠮷ov",
    "Ｚ",
    "null",
]
_TIMESTAMPS = [
    "2025-08-01T10:00:00Z",
    "2025-08-01T10:00:00.123456+05:30",
    "2025-12-31T23:59:59-08:00",
]
_RAW_ID_INPUTS = [
    None,
    "",
    " 3",
    "3 ",
    "3\n",
    "3.0",
    "1e3",
    "３",
    "abc",
    "+",
    "404",
    "9" * 20,
    f"-{2**64}",
]
_MALFORMED_BODIES = [None, "", " \r\n\t", "<html>", '"text"', "null", "7", "\f"]


class EdgeCaseSeason:
    """Builds all twelve tables from a seed."""

    def __init__(self, seed: int, calendar: str = "live"):
        self._random = random.Random(seed)
        self._calendar = CALENDARS[calendar]

    def tables(self) -> dict[schemas.Table, list[dict]]:
        gameweeks = [0, *GAMEWEEKS, 39]
        return {
            schemas.ENTRY_RESPONSES: self._responses(
                self._entry, manager_id=MANAGER_IDS
            ),
            schemas.LEAGUE_RESPONSES: self._responses(
                self._league, league_id=LEAGUE_IDS
            ),
            schemas.PICKS_RESPONSES: self._responses(
                self._picks, manager_id=MANAGER_IDS, gameweek=gameweeks
            ),
            schemas.FIXTURE_RESPONSES: self._polls(gameweeks),
            schemas.LIVE_RESPONSES: self._responses(self._live, gameweek=gameweeks),
            schemas.REPORT_REQUESTS: [self._request(index) for index in range(-2, 40)],
            schemas.LEAGUE: self._stored(schemas.LEAGUE, 6),
            schemas.LEAGUE_MEMBER: self._stored(schemas.LEAGUE_MEMBER, 25),
            schemas.MANAGER: self._stored(schemas.MANAGER, 70),
            schemas.MANAGER_HISTORY: self._stored(schemas.MANAGER_HISTORY, 220),
            schemas.PLAYER_ALLOCATION: self._allocation(),
            schemas.PLAYER_STATS: self._stats(),
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, values: list, max_count: int) -> list:
        return self._random.choices(values, k=self._random.randint(0, max_count))

    def _number(self) -> int:
        return self._random.randint(-2, 7)

    def _value(self, name: str, data_type: str) -> object:
        values_by_column = {
            "manager_id": MANAGER_IDS,
            "league_id": LEAGUE_IDS,
            "player_id": [0, 99, *PLAYER_IDS],
            "gameweek": [-1, 0, *GAMEWEEKS, *GAMEWEEKS, 6, 6],
            "squad_position": [0, 1, 11, 12, 15, 16],
            "ict_index": [
                None,
                "",
                "1.5",
                "-0.4",
                "12",
                "1.25",
                "1.",
                " 1",
                "1\n",
                "1234567890",
            ],
        }
        values_by_type = {
            "string": [None, *_TEXTS],
            "boolean": [True, False],
            "timestamp": [None, season_timestamp(1)],
        }
        choices = values_by_column.get(name) or values_by_type.get(data_type)
        return self._random.choice(choices) if choices else self._number()

    def _row(self, table: schemas.Table) -> dict:
        return {name: self._value(name, data_type) for name, data_type in table.fields}

    def _repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + [row for row in rows if self._chance(0.15)]
        self._random.shuffle(rows)
        return rows

    def _stored(self, table: schemas.Table, num_rows: int) -> list[dict]:
        return self._repeated([self._row(table) for _ in range(num_rows)])

    def _stats(self) -> list[dict]:
        return [
            self._row(schemas.PLAYER_STATS)
            | {"player_id": player_id, "gameweek": gameweek}
            for player_id in [0, 77, 78, *PLAYER_IDS]
            for gameweek in [0, *GAMEWEEKS]
            if self._chance(0.9)
        ]

    def _allocation(self) -> list[dict]:
        rows = [self._row(schemas.PLAYER_ALLOCATION) for _ in range(40)]
        for manager_id in self._random.sample(MANAGER_IDS, len(MANAGER_IDS) - 3):
            squad_size = self._random.choice([2, 3, 5, 11, 12, 15, 15])
            player_pool = PLAYER_IDS[-squad_size - 2 :]
            for gameweek in [0, *GAMEWEEKS]:
                players = self._random.sample(
                    player_pool, squad_size if self._chance(0.9) else 0
                )
                key = {"manager_id": manager_id, "gameweek": gameweek}
                rows += [
                    key | {"player_id": p, "squad_position": n}
                    for n, p in enumerate(players)
                ]
        return self._repeated(rows)

    def _request(self, index: int) -> dict:
        formatted_ids = [
            fmt.format(m) for m in MANAGER_IDS for fmt in ("{}", "{:+}", "{:04}")
        ]
        return {
            "request_id": index * 2**40,
            "requested_at": season_timestamp(
                self._random.randint(0, 8) * 900 + self._random.choice([0, 0.5, 1])
            ),
            "manager_ids": (
                None
                if self._chance(0.05)
                else self._some(formatted_ids + _RAW_ID_INPUTS, 3)
            ),
        }

    def _weathered(self, value: object) -> object:
        """Recursively drop random fields from a JSON value and null out random fields and items."""
        if isinstance(value, dict):
            retained = {
                name: field for name, field in value.items() if self._chance(0.97)
            }
            return dict(
                zip(retained, self._weathered(list(retained.values())), strict=True)
            )
        if isinstance(value, list):
            return [
                self._weathered(item) if self._chance(0.97) else None for item in value
            ]
        return value

    def _body(self, payload: object) -> str | None:
        text = json.dumps(self._weathered(payload), ensure_ascii=self._chance(0.5))
        malformed_bodies = [
            self._random.choice(_MALFORMED_BODIES),
            text[: len(text) // 2],
            text.replace(": 1,", ': "1",', 1),
            text.replace(": 2,", ": 2.5,", 1),
            text.replace(": true", ": 1", 1),
            text.replace(":00Z", "", 1),
        ]
        return self._random.choice(malformed_bodies) if self._chance(0.15) else text

    def _responses(self, make_payload, **keys: list[int]) -> list[dict]:
        num_rows = 4
        for values in keys.values():
            num_rows *= len(values)
        rows = [
            {
                **{name: self._random.choice(values) for name, values in keys.items()},
                "seq": seq,
                "fetched_at": season_timestamp(self._random.randint(0, 12) * 450),
                "status": (
                    self._random.choice([404, None]) if self._chance(0.1) else 200
                ),
                "body": self._body(make_payload()),
            }
            for seq in range(num_rows)
        ]
        return self._repeated(rows)

    def _fields(self, int_fields: str = "", string_fields: str = "") -> dict:
        string_values = {
            name: self._random.choice(_TEXTS) for name in string_fields.split()
        }
        return {name: self._number() for name in int_fields.split()} | string_values

    def _entry(self) -> dict:
        history_fields = "id points total_points event_transfers points_on_bench"
        entry = self._fields(
            "id overall_points event_points favourite_team transactions_event transactions_total",
            "player_first_name player_last_name region_name",
        )
        gameweeks = self._some([*GAMEWEEKS, 6], 9)
        return {
            "entry": entry
            | {
                "name": self._random.choice(_TEXTS[2:4]),
                "league_set": self._some(LEAGUE_IDS, 3),
            },
            "history": [
                self._fields(history_fields) | {"event": w, "rank": [{}]}
                for w in gameweeks
            ],
        }

    def _league(self) -> dict:
        name_fields = "entry_name player_first_name player_last_name short_name"
        entries = [
            self._fields("id waiver_pick", name_fields)
            | {"entry_id": manager_id, "joined_time": self._random.choice(_TIMESTAMPS)}
            for manager_id in self._some(MANAGER_IDS, 4)
        ]
        return {
            "league": self._fields(
                "admin_entry ko_rounds max_entries", "name scoring variety"
            )
            | {"closed": True, "draft_dt": self._random.choice(_TIMESTAMPS)},
            "league_entries": entries,
            "standings": [
                self._fields("league_entry rank last_rank total") for _ in entries * 2
            ],
        }

    def _picks(self) -> dict:
        picks = [
            self._fields("position multiplier")
            | {
                "element": p,
                "is_captain": self._chance(0.3),
                "is_vice_captain": self._chance(0.3),
            }
            for p in self._some(PLAYER_IDS, 6)
        ]
        return {"picks": picks, "subs": self._some([1, "x", {"in": 3}, []], 2)}

    def _live(self) -> dict:
        def make_player(player_id: int) -> dict:
            stats = self._row(schemas.PLAYER_STATS) | {
                "in_dreamteam": self._chance(0.1)
            }
            points_breakdown = [
                self._fields("points value") | {"identifier": stat}
                for stat in ("a", "A", "a")
            ]
            fixtures = [
                {"fixture": fixture_id, "stats": points_breakdown}
                for fixture_id in self._some([1, 2], 2)
            ]
            return {"id": player_id, "stats": stats, "explain": fixtures}

        return {
            "elements": [
                make_player(player_id)
                for player_id in self._random.choices(PLAYER_IDS, k=25)
            ]
        }

    def _fixture_list(self) -> list[dict]:
        states = "".join(self._some(list("FFFLN"), 3))
        details = {
            "kickoff_time": self._random.choice(_TIMESTAMPS),
            "stats": [{"a": ["x"], "h": []}],
        }
        fixtures = make_fixtures_body(self._random.choice(GAMEWEEKS), states)
        return [
            fixture | self._fields("id team_h team_a team_h_score") | details
            for fixture in fixtures
        ]

    def _polls(self, gameweeks: list[int]) -> list[dict]:
        latest_polls = [
            {
                "seq": 1000 + gameweek,
                "gameweek": gameweek,
                "fetched_at": season_timestamp(9000),
                "status": 200,
            }
            | {"body": json.dumps(make_fixtures_body(gameweek, states))}
            for gameweek, states in zip(GAMEWEEKS, self._calendar, strict=True)
        ]
        return self._repeated(
            latest_polls + self._responses(self._fixture_list, gameweek=gameweeks * 2)
        )

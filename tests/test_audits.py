from itertools import product

import pytest

from tests.support import create_df, collect_sorted
from touchline.operators.audits import profile_tables
from touchline.schemas import PLAYER_ALLOCATION, STORED_TABLES

pytestmark = pytest.mark.usefixtures("side_by_side")

parametrize_tables = pytest.mark.parametrize(
    "table", STORED_TABLES, ids=lambda table: table.name
)


def collect_table_profile(spark, table, keys):
    df = create_df(
        spark, table, [dict(zip(table.key, key, strict=True)) for key in keys]
    )
    return collect_sorted(profile_tables({table: df.repartition(3)}))


@parametrize_tables
def test_profile_counts_null_zero_and_duplicate_keys(spark, table):
    keys = list(product([None, -(2**63), 0, 7, 2**63 - 1], repeat=len(table.key)))
    latest_gameweek = 2**63 - 1 if "gameweek" in table.key else None
    assert collect_table_profile(spark, table, keys * 2) == [
        (table.name, 2 * len(keys), False, len(keys), latest_gameweek)
    ]


@parametrize_tables
def test_profile_counts_all_null_key(spark, table):
    assert collect_table_profile(spark, table, [[None] * len(table.key)] * 2) == [
        (table.name, 2, False, 1, None)
    ]


@parametrize_tables
def test_profile_handles_empty_table(spark, table):
    assert collect_table_profile(spark, table, []) == [(table.name, 0, True, 0, None)]


def test_profile_counts_all_players_regardless_of_squad_size(spark):
    keys = [(manager, 3, player) for manager in range(200) for player in range(manager)]
    assert collect_table_profile(spark, PLAYER_ALLOCATION, keys) == [
        ("player_allocation", len(keys), False, len(keys), 3)
    ]

"""Tests that the distributed replacements for window functions match a sequential scan of sorted rows."""

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, create_bigint_df, settings, collect_sorted
from touchline.operators.competition import league_tables
from touchline.operators.ordering import with_preceding_values, with_row_number
from touchline.schemas import MANAGER

few_examples = hypothesis_settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
small_ints = st.integers(-2, 2)


@pytest.fixture(scope="module", autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@few_examples
@given(st.lists(st.none() | small_ints, min_size=12, max_size=60))
@example([])
def test_with_row_number_matches_sort_order(spark, values):
    rows = list(enumerate(values))
    numbered_df = with_row_number(
        create_bigint_df(spark, "id value", rows), [F.desc("value"), "id"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert collect_sorted(numbered_df, "place", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows, 1)
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 1, 1, 2]), st.none() | small_ints), min_size=12
    )
)
@example([])
@example([(0, 9), (1, 7), *[(1, None)] * 50, (2, None)])
def test_with_preceding_values_matches_sequential_scan(spark, keyed_values):
    rows = [(key, time, value) for time, (key, value) in enumerate(keyed_values)]
    expected, counts, last_non_null = [], {}, {}
    for key, time, value in rows:
        counts[key] = counts.get(key, 0) + 1
        expected.append((time, counts[key], last_non_null.get(key)))
        last_non_null[key] = last_non_null.get(key) if value is None else value
    input_df = create_bigint_df(spark, "key time value", rows)
    result_df = with_preceding_values(
        input_df, ["key"], ["time"], {"was": F.col("value")}
    )
    assert collect_sorted(result_df, "time", "position", "was") == expected


@few_examples
@given(st.lists(st.tuples(st.integers(1, 2), small_ints, small_ints), min_size=12))
def test_league_tables_compute_ranks_and_point_gaps(spark, standings):
    rows = [
        {
            "manager_id": manager,
            "league_id": league,
            "pts": 5 * pts,
            "gw_points": gw_points,
        }
        for manager, (league, pts, gw_points) in enumerate(standings)
    ]
    expected, previous_pts = [], {}
    for row in sorted(rows, key=lambda r: (-r["pts"], r["gw_points"], r["manager_id"])):
        league, pts = row["league_id"], row["pts"]
        higher_scorer_leagues = [
            other["league_id"] for other in rows if other["pts"] > pts
        ]
        gap, previous_pts[league] = pts - previous_pts.get(league, pts), pts
        expected.append(
            (
                row["manager_id"],
                higher_scorer_leagues.count(league) + 1,
                len(higher_scorer_leagues) + 1,
                gap,
            )
        )
    result_df = league_tables(create_df(spark, MANAGER, rows))
    assert collect_sorted(
        result_df, "manager_id", "league_pos", "overall_pos", "dif"
    ) == sorted(expected)

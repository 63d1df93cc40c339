import random
from itertools import product

import pytest

from tests.support import create_df, make_pick_rows, collect_sorted
from touchline.operators.sketches import (
    estimate_player_reach,
    estimate_score_percentiles,
)
from touchline.schemas import MANAGER_HISTORY, PLAYER_ALLOCATION

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_player_reach_approximates_distinct_manager_count(spark):
    rng = random.Random(5)
    owners = {
        (player, week): [rng.randrange(2 * size) * 2**40 - 1 for _ in range(size)]
        for player, size in [(0, 9), (-1, 1), (2, 30), (3, 700), (2**60, 6000)]
        for week in (0, 1, 4)
    }
    picks = [
        make_pick_rows(m, week, [player])[0]
        for (player, week), ids in owners.items()
        for m in ids
    ]
    rows = collect_sorted(
        estimate_player_reach(create_df(spark, PLAYER_ALLOCATION, picks))
    )

    assert [row[:2] for row in rows] == sorted(key for key in owners if key[0])
    for player, week, pick_count, estimated_reach in rows:
        exact_reach = len(
            {
                m
                for (p, w), ids in owners.items()
                if p == player and w <= week
                for m in ids
            }
        )
        assert pick_count == len(owners[player, week])
        assert abs(estimated_reach - exact_reach) <= 0.05 * exact_reach


def test_percentiles_are_observed_scores_within_rank_tolerance(spark):
    rng = random.Random(6)
    scores_by_week = {
        0: [3],
        1: [-4],
        2: [7] * 40,
        3: [rng.randint(-5000, 5000) for _ in range(9000)],
    }
    history = [
        {"manager_id": manager, "gameweek": week, "points": points - pending_points}
        for week, scores in scores_by_week.items()
        for manager, points in enumerate(scores)
        for pending_points in (0, 900)
    ]
    rows = collect_sorted(
        estimate_score_percentiles(create_df(spark, MANAGER_HISTORY, history))
    )

    assert [row[:2] for row in rows] == list(
        product((1, 2, 3), (10, 25, 50, 75, 90, 99))
    )
    for week, percentile, num_managers, points in rows:
        scores, rank_tolerance = scores_by_week[week], 0.005 * num_managers + 1
        assert num_managers == len(scores)
        assert points in scores
        assert (
            sum(score < points for score in scores)
            <= percentile / 100 * num_managers + rank_tolerance
        )
        assert (
            sum(score <= points for score in scores)
            >= percentile / 100 * num_managers - rank_tolerance
        )

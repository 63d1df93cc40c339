import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import EdgeCaseSeason
from tests.support import create_df, create_bigint_df, make_pick_rows, collect_sorted
from touchline.operators.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from touchline.operators.transfers import find_league_trades, compute_swap_rank
from touchline.schemas import MANAGER, PLAYER_ALLOCATION

pytestmark = pytest.mark.usefixtures("side_by_side")


def group_by_label(labels):
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((n, n + 1) for n in range(300)),
        *((-(2**63), 1000 + n) for n in range(100)),
        *((rng.randint(2000, 2100), rng.randint(2101, 2200)) for _ in range(90)),
        (1, 0),
        (5, 5),
    ]
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges:
        labels = {
            node: labels[a] if label == labels[b] else label
            for node, label in labels.items()
        }
    actual = collect_sorted(
        connected_components(create_bigint_df(spark, "a b", edges)), "node", "component"
    )
    assert len(actual) == len(labels)
    assert group_by_label(actual) == group_by_label(labels.items())


def test_breadth_first_search_finds_shortest_paths_in_cyclic_graph(spark):
    edges = create_bigint_df(
        spark, "node next", [(1, 2), (2, 3), (3, 4), (4, 1), (1, 3), (4, 5), (9, 1)]
    )

    def expand(frontier):
        return (
            edges.join(frontier, "node").select(F.col("next").alias("node")).distinct()
        )

    distances_df = breadth_first_search(create_bigint_df(spark, "node", [(1,)]), expand)
    assert collect_sorted(distances_df) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3)]


def assert_page_rank(actual_df, weights):
    """Assert that the result matches the exact solution of the PageRank equations."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array([[weights.get((a, b), 0) for b in nodes] for a in nodes])
    out_weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition_matrix = out_weights / out_weights.sum(axis=1, keepdims=True)
    n_nodes = len(nodes)
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    rows = collect_sorted(actual_df)
    assert [row[:3] for row in rows] == list(
        zip(nodes, adjacency.sum(0), adjacency.sum(1), strict=True)
    )
    assert [row[3] for row in rows] == pytest.approx(scores, abs=1e-9)


def test_page_rank_with_dangling_and_source_nodes(spark):
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 1, (2, 4): 1, (-5, 1): 2, (-5, 2**60): 2}
    edges = create_bigint_df(
        spark,
        "source target weight",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert_page_rank(page_rank(edges), weights)


def test_swap_rank_matches_brute_force(spark):
    picks = EdgeCaseSeason(1).tables()[PLAYER_ALLOCATION]
    squads = defaultdict(set)
    for pick in picks:
        if pick["player_id"]:
            squads[pick["manager_id"], pick["gameweek"]].add(pick["player_id"])
    weights = Counter(
        (dropped, added)
        for (manager, week), current_squad in squads.items()
        for dropped in squads.get((manager, week - 1), set()) - current_squad
        for added in current_squad - squads[manager, week - 1]
    )
    assert_page_rank(
        compute_swap_rank(create_df(spark, PLAYER_ALLOCATION, picks)), weights
    )


def test_swap_rank_without_swaps_is_empty(spark):
    picks = (
        make_pick_rows(1, 1, [5])
        + make_pick_rows(1, 2, [5, 6])
        + make_pick_rows(1, 4, [7])
    )
    assert (
        collect_sorted(compute_swap_rank(create_df(spark, PLAYER_ALLOCATION, picks)))
        == []
    )


def test_trade_requires_reciprocal_transfers_between_sole_owners_in_same_league(spark):
    squads_before = {1: [11, 12, 50], 2: [21, 22], 3: [31, 50], 4: [41]}
    squads_after = {1: [21, 41], 2: [11, 12, 12, 50], 3: [31, 22], 4: [11]}
    picks = [
        pick
        for week, squads in enumerate([squads_before, squads_after], start=1)
        for manager, players in squads.items()
        for pick in make_pick_rows(manager, week, players)
    ]
    managers = [
        {"manager_id": m, "league_id": 9 if m == 4 else 8} for m in squads_before
    ]
    trades = find_league_trades(
        create_df(spark, PLAYER_ALLOCATION, picks), create_df(spark, MANAGER, managers)
    )
    assert collect_sorted(trades) == [(8, 2, 1, 2, 2, 1)]


def collect_trades(spark, squads_by_manager, memberships):
    """Return the trades for each manager's squads by gameweek and (manager, league) memberships."""
    picks = [
        pick
        for manager, squads_by_week in squads_by_manager.items()
        for week, players in squads_by_week.items()
        for pick in make_pick_rows(manager, week, players)
    ]
    managers = [
        {"manager_id": manager, "league_id": league} for manager, league in memberships
    ]
    allocation_df = create_df(spark, PLAYER_ALLOCATION, picks)
    return collect_sorted(
        find_league_trades(allocation_df, create_df(spark, MANAGER, managers))
    )


@pytest.mark.parametrize(
    ("weeks_of_third_holder", "trade_weeks"),
    [
        ([], [3, 4]),
        ([1, 5], [3, 4]),
        ([1, 2], [4]),
        ([3], []),
        ([4, 5], [3]),
        ([1, 2, 3, 4, 5], []),
    ],
)
def test_third_owner_excludes_only_overlapping_trades(
    spark, weeks_of_third_holder, trade_weeks
):
    squads_by_manager = {
        1: {1: [11], 2: [11], 3: [21], 4: [11], 5: [11]},
        2: {1: [21], 2: [21], 3: [11], 4: [21], 5: [21]},
        3: {week: [11] for week in weeks_of_third_holder},
    }
    trades = collect_trades(
        spark, squads_by_manager, [(manager, 8) for manager in squads_by_manager]
    )
    assert trades == [(8, week, 1, 2, 1, 1) for week in trade_weeks]


@pytest.mark.parametrize("week", [-(2**63) + 1, 0, 2, 2**63 - 1])
def test_trades_with_null_duplicate_and_boundary_keys(spark, week):
    squads_by_manager = {
        1: {None: [11, 21], week - 1: [11, 11, None, 0], week: [21]},
        2: {week - 1: [21], week: [11, None, 0]},
        3: {week - 1: [11], week: [21]},
        4: {week - 1: [21], week: [11]},
        5: {week - 1: [11], week: [11]},
        None: {week - 1: [21], week: [21]},
    }
    memberships = [(1, 8), (1, 8), (2, 8), (None, 8), (3, None), (4, None)]
    assert collect_trades(spark, squads_by_manager, memberships) == [
        (None, week, 3, 4, 1, 1),
        (8, week, 1, 2, 1, 1),
    ]


def test_no_trade_spans_a_missing_gameweek(spark):
    squads_by_manager = {1: {1: [11], 3: [21]}, 2: {1: [21], 2: [21], 3: [11]}}
    assert collect_trades(spark, squads_by_manager, [(1, 8), (2, 8)]) == []

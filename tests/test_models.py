"""Tests that the models beat their baselines on a holdout gameweek without data leakage."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.awkward import EdgeCaseSeason
from tests.support import (
    assert_same_rows,
    create_df,
    make_pick_rows,
    run_sql,
    collect_sorted,
    write_tables,
)
from touchline.models import drops, forecasts, recommendations, segments, titles
from touchline.plans import learning
from touchline.queries import predictions
from touchline.schemas import MANAGER, MANAGER_HISTORY, PLAYER_ALLOCATION, PLAYER_STATS
from touchline.sources.folder import TableFolder
from touchline.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("side_by_side")

SEASON = EdgeCaseSeason(4).tables()
LAST_WEEK = 6


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def warehouse(spark, sample):
    return Warehouse.scratch(TableFolder(spark, str(sample)))


def rmse(predicted, actual):
    return math.sqrt(((predicted - actual) ** 2).mean())


def historical_mean(data_dir, table, column):
    training_filter = f"gameweek BETWEEN 1 AND (SELECT max(gameweek) - 1 FROM {table})"
    return collect_sorted(
        run_sql(data_dir, f"SELECT avg({column}) FROM {table} WHERE {training_filter}")
    )[0][0]


def override_latest_gameweek(table, **overrides):
    """Return the table's rows with `overrides` applied to those in the latest gameweek."""
    return [
        row | overrides if row["gameweek"] == LAST_WEEK else row
        for row in SEASON[table]
    ]


def test_manager_forecasts_beat_last_score_baseline(warehouse, sample):
    pdf = learning.forecast_managers(warehouse).toPandas()
    model_rmse = rmse(pdf.predicted, pdf.actual)
    assert pdf.predicted.corr(pdf.actual) > 0.1
    assert model_rmse <= 0.9 * rmse(pdf.last_points, pdf.actual)
    assert model_rmse <= rmse(
        historical_mean(sample, "manager_history", "points"), pdf.actual
    )
    assert warehouse.snapshot().notes["quality.manager_forecasts"][
        "rmse"
    ] == pytest.approx(model_rmse)


def test_squad_forecasts_beat_mean_baseline(warehouse, sample):
    pdf = learning.forecast_squads(warehouse).where("starters = 11").toPandas()
    baseline = 11 * historical_mean(sample, "player_stats", "total_points")
    assert pdf.predicted.corr(pdf.actual) > 0.1
    assert rmse(pdf.predicted, pdf.actual) <= 0.85 * rmse(baseline, pdf.actual)
    assert not warehouse.read(learning.PLAYER_FORECASTS).isEmpty()


def test_drop_probabilities_meet_auc_and_calibration_thresholds(warehouse):
    pdf = learning.predict_drops(warehouse).toPandas()
    num_positives = pdf.dropped.sum()
    num_negatives = (~pdf.dropped).sum()
    auc = (
        pdf.probability.rank()[pdf.dropped].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.62
    assert abs(pdf.probability.mean() - pdf.dropped.mean()) <= 0.03
    reported_auc = warehouse.snapshot().notes["quality.drop_predictions"]["roc_area"]
    assert reported_auc == pytest.approx(auc, abs=0.005)


def test_recommendations_beat_random_baseline_across_holdout_gameweeks(spark, sample):
    picks = collect_sorted(
        run_sql(sample, "FROM player_allocation WHERE player_id <> 0")
    )
    allocation_df = TableFolder(spark, str(sample)).read(PLAYER_ALLOCATION)

    def evaluate_holdout(holdout_week):
        held = defaultdict(set)
        holdout_squads = defaultdict(set)
        for player, manager, week, _ in picks:
            if week <= holdout_week:
                (held if week < holdout_week else holdout_squads)[manager].add(player)
        player_pool = set().union(*held.values())
        pickups = {
            (m, player)
            for m in held
            for player in holdout_squads[m] & player_pool - held[m]
        }
        baseline_hits = sum(
            min(5 / len(player_pool - held[manager]), 1) for manager, _ in pickups
        )

        interactions_df = recommendations.build_manager_interactions(
            allocation_df.where(f"gameweek <= {holdout_week}")
        )
        recommended = collect_sorted(
            recommendations.recommend(interactions_df), "manager_id", "player_id"
        )
        return len(pickups), len(pickups.intersection(recommended)), baseline_hits

    num_pickups, hits, baseline_hits = np.sum(
        [evaluate_holdout(week) for week in range(7, 13)], axis=0
    )
    assert num_pickups >= 10_000
    assert hits >= 1.2 * baseline_hits


def test_recommendations_are_published_with_quality_metrics(warehouse):
    learning.recommend_players(warehouse)
    metrics = warehouse.snapshot().notes["quality.recommendations"]
    assert metrics["hits"] >= 1.2 * metrics["hits_by_chance"]


@pytest.mark.parametrize(
    ("played", "heat_size"), [(36, 1000), (36, 2), (38, 2), (4, 1000)]
)
def test_title_odds_match_exact_distribution(spark, played, heat_size):
    weeks_left = 38 - played
    members = {
        1: (10, [0, 3]),
        2: (10, [1, 1, 2]),
        -3: (12, []),
        4: (12, [-2, 4, 2, 1]),
    }
    managers = [
        {"manager_id": m, "league_id": 1, "pts": pts} for m, (pts, _) in members.items()
    ]
    history = [
        {"manager_id": manager, "gameweek": played - n, "points": points}
        for manager, (_, scores) in members.items()
        for n, points in enumerate(scores)
    ]
    out_of_season_rows = [
        {"manager_id": 1, "gameweek": week, "points": 99} for week in (0, 39)
    ]
    odds_df = titles.simulate_title_odds(
        create_df(spark, MANAGER, [*managers * 2, {"manager_id": 5, "league_id": 2}]),
        create_df(spark, MANAGER_HISTORY, history * 2 + out_of_season_rows),
        heat_size=heat_size,
    )
    actual = {row[0]: row[3:] for row in collect_sorted(odds_df)}
    assert actual.pop(5) == (weeks_left, 0, 1)
    assert sum(probability for *_, probability in actual.values()) == pytest.approx(1)

    # Probability mass function of each manager's final total; index 0 represents -100 points.
    pmfs = {manager: np.eye(400)[100 + pts] for manager, (pts, _) in members.items()}
    for _, (manager, (_, scores)) in product(range(weeks_left), members.items()):
        pmfs[manager] = np.mean(
            [np.roll(pmfs[manager], n) for n in scores or [0]], axis=0
        )
    for manager, pmf in pmfs.items():
        opponent_probs = [
            (other.cumsum() - other, other) for m, other in pmfs.items() if m != manager
        ]
        win_prob_by_total = sum(
            math.prod(probs[tied] for probs, tied in zip(opponent_probs, ties))
            / (1 + sum(ties))
            for ties in product((0, 1), repeat=len(opponent_probs))
        )
        assert actual[manager][:2] == pytest.approx(
            (weeks_left, pmf @ np.arange(-100, 300))
        )
        assert actual[manager][2] == pytest.approx(pmf @ win_prob_by_total, abs=0.012)


def test_manager_clusters_are_compact_and_converged(spark, sample):
    pdf = predictions.manager_segments(spark, str(sample)).toPandas()
    features = pdf[segments.STYLE_FEATURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.65 * scaled.size
    )


def test_recommends_players_held_by_similar_managers(spark):
    rng, picks = random.Random(1), []
    for manager in range(60):
        players = rng.sample(range(100, 110) if manager < 30 else range(200, 210), 5)
        picks += make_pick_rows(manager, 1, players[:2]) + make_pick_rows(
            manager, 2, players[1:4]
        )
        picks += make_pick_rows(manager, 3, players[2:])
    interactions_df = recommendations.build_manager_interactions(
        create_df(spark, PLAYER_ALLOCATION, picks)
    )
    recommended = collect_sorted(
        recommendations.recommend(interactions_df), "manager_id", "player_id"
    )
    assert len(recommended) == 300
    assert all((manager < 30) == (player < 200) for manager, player in recommended)


def test_recommendations_exclude_held_players_regardless_of_block_size(spark):
    held = defaultdict(set)
    for pick in SEASON[PLAYER_ALLOCATION]:
        if pick["player_id"] and pick["gameweek"] < LAST_WEEK:
            held[pick["manager_id"]].add(pick["player_id"])
    player_pool = set().union(*held.values())
    interactions_df = recommendations.build_manager_interactions(
        create_df(spark, PLAYER_ALLOCATION, SEASON[PLAYER_ALLOCATION])
    )
    rows = collect_sorted(recommendations.recommend(interactions_df, count=9))

    assert rows == collect_sorted(
        recommendations.recommend(interactions_df, count=9, max_cells=200)
    )
    for manager, players in held.items():
        _, ranks, recommended, scores = zip(
            *(row for row in rows if row[0] == manager), strict=True
        )
        assert list(ranks) == list(range(1, min(9, len(player_pool - players)) + 1))
        assert len(set(recommended) & (player_pool - players)) == len(recommended)
        assert list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize("max_cells", [40, 1000, 1_000_000])
def test_recommendations_match_brute_force(spark, max_cells):
    rng = random.Random(3)
    rare_players = [-(2**63), 2**53, 2**53 + 1, *range(100, 200)]
    squads = [
        rng.sample(range(1, 13), n % 5) + rng.sample(rare_players, 1)
        for n in range(150)
    ]
    interactions = [(manager, held, held[1:]) for manager, held in enumerate(squads)]
    interactions += [
        (None, [*rare_players, *range(1, 12)], rare_players[:9]),
        (-1, [999], []),
    ]
    owner_counts = Counter(player for _, held, _ in interactions for player in held)
    pickup_counts = Counter(
        pair for _, held, picked_up in interactions for pair in product(held, picked_up)
    )

    def score_candidate(held, candidate):
        smoothed_rates = (
            pickup_counts[player, candidate] / (owner_counts[player] + 20)
            for player in held
        )
        return sum(round(rate * 1e6) for rate in smoothed_rates) / (len(held) * 1e6)

    expected = Counter()
    for manager, held, _ in interactions:
        top_k = sorted(
            (-score_candidate(held, player), player)
            for player in owner_counts.keys() - held
        )[:5]
        expected.update(
            (manager, rank, player, -neg_score)
            for rank, (neg_score, player) in enumerate(top_k, 1)
        )
    schema = "manager_id bigint, held array<bigint>, picked_up array<bigint>"
    result_df = recommendations.recommend(
        spark.createDataFrame(interactions, schema), max_cells=max_cells
    )
    assert Counter(collect_sorted(result_df)) == expected


def test_manager_forecasts_ignore_holdout_scores(spark):
    variants = (
        SEASON[MANAGER_HISTORY],
        override_latest_gameweek(MANAGER_HISTORY, points=500),
    )
    results = (
        forecasts.forecast_managers(create_df(spark, MANAGER_HISTORY, v))
        for v in variants
    )
    assert_same_rows(*(df.drop("actual") for df in results))


def test_player_forecasts_ignore_holdout_stats(spark):
    variants = (
        SEASON[PLAYER_STATS],
        override_latest_gameweek(PLAYER_STATS, total_points=50, minutes=9, bps=70),
    )
    results = (
        forecasts.forecast_players(create_df(spark, PLAYER_STATS, v)) for v in variants
    )
    assert_same_rows(*(df.drop("actual") for df in results))


def test_drop_probabilities_ignore_holdout_gameweek(spark):
    def predict(picks, stats):
        inputs = create_df(spark, PLAYER_ALLOCATION, picks), create_df(
            spark, PLAYER_STATS, stats
        )
        return drops.predict_drops(*inputs).drop("dropped")

    assert_same_rows(
        predict(SEASON[PLAYER_ALLOCATION], SEASON[PLAYER_STATS]),
        predict(
            override_latest_gameweek(PLAYER_ALLOCATION, player_id=555),
            override_latest_gameweek(PLAYER_STATS, total_points=50),
        ),
    )


def test_recommendations_ignore_holdout_picks(spark):
    variants = (
        SEASON[PLAYER_ALLOCATION],
        override_latest_gameweek(PLAYER_ALLOCATION, player_id=555),
    )
    interaction_dfs = (
        recommendations.build_manager_interactions(
            create_df(spark, PLAYER_ALLOCATION, v)
        )
        for v in variants
    )
    assert_same_rows(*map(recommendations.recommend, interaction_dfs))


@pytest.mark.parametrize(
    ("query", "weeks", "rows"),
    [
        (predictions.forecast_manager_points, 2, 1),
        (predictions.forecast_manager_points, 3, 1),
        (predictions.forecast_squad_points, 1, 1),
        (predictions.forecast_squad_points, 2, 1),
        (predictions.predict_player_drops, 2, 2),
        (predictions.predict_player_drops, 3, 2),
        (predictions.recommend_players, 2, 0),
        (predictions.manager_segments, 3, 1),
        (predictions.forecast_manager_points, 0, 0),
        (predictions.forecast_squad_points, 0, 0),
        (predictions.predict_player_drops, 0, 0),
        (predictions.recommend_players, 0, 0),
        (predictions.manager_segments, 0, 0),
    ],
)
def test_models_handle_minimal_or_empty_input(spark, tmp_path, query, weeks, rows):
    gameweeks = range(1, weeks + 1)
    tables = {
        MANAGER_HISTORY: [
            {"manager_id": 1, "gameweek": week, "points": 5} for week in gameweeks
        ],
        PLAYER_ALLOCATION: [
            pick for week in gameweeks for pick in make_pick_rows(1, week, [7, 8])
        ],
        PLAYER_STATS: [{"player_id": 7, "gameweek": week} for week in gameweeks],
    }
    result = collect_sorted(query(spark, str(write_tables(tmp_path, tables))))
    assert len(result) == rows
    assert all(math.isfinite(value) for row in result for value in row)

"""Train the models on the stored tables and publish their predictions.

Each model is evaluated on the latest gameweek, which is held out from training. The evaluation
metrics are logged and published with the predictions in the note `quality.<table>`.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.models import drops, forecasts, recommendations
from touchline.schemas import (
    MANAGER_HISTORY,
    PLAYER_ALLOCATION,
    PLAYER_STATS,
    Table,
    define_table,
)
from touchline.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)

MANAGER_FORECASTS = define_table(
    "manager_forecasts",
    "manager_id bigint, gameweek bigint, last_points bigint, actual bigint, predicted double",
    key="manager_id",
)
PLAYER_FORECASTS = define_table(
    "player_forecasts",
    "player_id bigint, gameweek bigint, actual bigint, predicted double",
    key="player_id",
)
SQUAD_FORECASTS = define_table(
    "squad_forecasts",
    "manager_id bigint, starters bigint, actual bigint, predicted double",
    key="manager_id",
)
DROP_PREDICTIONS = define_table(
    "drop_predictions",
    "manager_id bigint, player_id bigint, dropped boolean, probability double",
    key="manager_id player_id",
)
RECOMMENDATIONS = define_table(
    "recommendations",
    "manager_id bigint, place bigint, player_id bigint, score double",
    key="manager_id place",
)


def _publish_predictions(
    txn: Transaction,
    table: Table,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], dict],
) -> DataFrame:
    txn.replace(table, predictions)
    written = txn.read(table)
    metrics = txn.notes[f"quality.{table.name}"] = evaluate(written)
    _log.info("%s on the held-out gameweek: %s", table.name, metrics)
    return written


def forecast_managers(warehouse: Warehouse) -> DataFrame:
    """Publish and return a forecast of each manager's score in the latest gameweek."""
    with warehouse.change() as txn:
        predictions = forecasts.forecast_managers(txn.read(MANAGER_HISTORY))
        return _publish_predictions(
            txn, MANAGER_FORECASTS, predictions, forecasts.quality
        )


def forecast_squads(warehouse: Warehouse) -> DataFrame:
    """Publish player forecasts, then publish and return their totals per lineup."""
    with warehouse.change() as txn:
        predictions = forecasts.forecast_players(txn.read(PLAYER_STATS))
        player_forecasts = _publish_predictions(
            txn, PLAYER_FORECASTS, predictions, forecasts.quality
        )
        predictions = forecasts.project_lineups(
            txn.read(PLAYER_ALLOCATION), player_forecasts
        )
        return _publish_predictions(
            txn, SQUAD_FORECASTS, predictions, forecasts.quality
        )


def predict_drops(warehouse: Warehouse) -> DataFrame:
    """Publish and return each owned player's drop probability for the latest gameweek."""
    with warehouse.change() as txn:
        predictions = drops.predict_drops(
            txn.read(PLAYER_ALLOCATION), txn.read(PLAYER_STATS)
        )
        return _publish_predictions(txn, DROP_PREDICTIONS, predictions, drops.quality)


def recommend_players(warehouse: Warehouse, count: int = 5) -> DataFrame:
    """Publish and return `count` recommendations per manager, excluding players they have owned."""
    with warehouse.change() as txn:
        interactions = recommendations.build_manager_interactions(
            txn.read(PLAYER_ALLOCATION)
        )
        predictions = recommendations.recommend(interactions, count)
        return _publish_predictions(
            txn,
            RECOMMENDATIONS,
            predictions,
            lambda df: recommendations.evaluate_recommendations(df, interactions),
        )

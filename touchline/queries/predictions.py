"""Queries backed by models trained on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import segments, titles
from touchline.plans import learning
from touchline.schemas import MANAGER, MANAGER_HISTORY
from touchline.sources.folder import TableFolder
from touchline.sources.warehouse import Warehouse


def forecast_manager_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's predicted and actual score for the latest gameweek."""
    return learning.forecast_managers(Warehouse.scratch(TableFolder(spark, data_dir)))


def forecast_squad_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line-up's predicted and actual points for the latest gameweek."""
    return learning.forecast_squads(Warehouse.scratch(TableFolder(spark, data_dir)))


def predict_player_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owned player's predicted drop probability and the actual outcome."""
    return learning.predict_drops(Warehouse.scratch(TableFolder(spark, data_dir)))


def recommend_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new players per manager, based on what similar managers picked up."""
    return learning.recommend_players(Warehouse.scratch(TableFolder(spark, data_dir)))


def manager_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster managers into five playing styles."""
    return segments.cluster_managers(TableFolder(spark, data_dir).read(MANAGER_HISTORY))


def title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each manager's expected final points and probability of winning their league."""
    source = TableFolder(spark, data_dir)
    return titles.simulate_title_odds(
        source.read(MANAGER), source.read(MANAGER_HISTORY)
    )

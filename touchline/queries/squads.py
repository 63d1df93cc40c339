"""Queries for player ownership, transfers and line-ups."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    matchday,
    players,
    similarity,
    sketches,
    squads,
    transfers,
)
from touchline.schemas import MANAGER, PLAYER_ALLOCATION, PLAYER_STATS
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import LIVE, PICKS
from touchline.sources.responses import read_latest


def drafted_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for players who have been picked at least once."""
    source = TableFolder(spark, data_dir)
    return players.get_drafted_player_stats(
        source.read(PLAYER_STATS), source.read(PLAYER_ALLOCATION)
    )


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how widely each player is owned and started in each gameweek."""
    return squads.compute_ownership(
        TableFolder(spark, data_dir).read(PLAYER_ALLOCATION)
    )


def approx_player_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's cumulative distinct owner count after each gameweek."""
    return sketches.estimate_player_reach(
        TableFolder(spark, data_dir).read(PLAYER_ALLOCATION)
    )


def ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in which a manager owned a player, with the points scored."""
    source = TableFolder(spark, data_dir)
    return squads.compute_ownership_spells(
        source.read(PLAYER_ALLOCATION), source.read(PLAYER_STATS)
    )


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's top three players by points contributed."""
    source = TableFolder(spark, data_dir)
    return squads.find_top_contributors(
        source.read(PLAYER_ALLOCATION), source.read(PLAYER_STATS)
    )


def lineup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each manager lost by benching higher-scoring players."""
    source = TableFolder(spark, data_dir)
    return squads.compute_lineup_losses(
        source.read(PLAYER_ALLOCATION), source.read(PLAYER_STATS)
    )


def free_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unowned players in each league."""
    source = TableFolder(spark, data_dir)
    return squads.free_agents(
        *map(source.read, (PLAYER_ALLOCATION, PLAYER_STATS, MANAGER))
    )


def squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer log, with the points gained or lost by each transfer."""
    source = TableFolder(spark, data_dir)
    return transfers.build_transfer_log(
        source.read(PLAYER_ALLOCATION), source.read(PLAYER_STATS)
    )


def league_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers in the same league who traded players between consecutive gameweeks."""
    source = TableFolder(spark, data_dir)
    return transfers.find_league_trades(
        source.read(PLAYER_ALLOCATION), source.read(MANAGER)
    )


def player_swap_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by demand, based on who is picked up when other in-demand players are dropped."""
    return transfers.compute_swap_rank(
        TableFolder(spark, data_dir).read(PLAYER_ALLOCATION)
    )


def player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of players frequently owned together, with support and lift."""
    return similarity.find_frequent_player_pairs(
        TableFolder(spark, data_dir).read(PLAYER_ALLOCATION)
    )


def similar_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers across all leagues whose current squads are nearly identical."""
    return similarity.similar_squads(
        TableFolder(spark, data_dir).read(PLAYER_ALLOCATION)
    )


def captain_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points added by each manager's captains with the best choice in their squad."""
    source = TableFolder(spark, data_dir)
    snapshots = materialize(read_latest(source, LIVE))
    return matchday.compute_captain_returns(
        read_latest(source, PICKS, "picks"), snapshots
    )

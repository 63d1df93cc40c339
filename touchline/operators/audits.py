"""Data quality checks on the stored tables: profiling, reconciliation and report exclusions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.gameweeks import latest_gameweek
from touchline.functions.numbers import or_zero
from touchline.operators.form import get_gameweek_scores
from touchline.operators.frames import union_by_name
from touchline.operators.leagues import extract_reported_standings
from touchline.operators.managers import get_current_profiles
from touchline.operators.picks import SQUAD_KEY
from touchline.operators.players import PLAYER_WEEK_KEY, join_player_week
from touchline.operators.ranking import rank_score_groups
from touchline.operators.registry import get_registered_manager_ids
from touchline.operators.skew import salted_join
from touchline.operators.squads import compute_lineup_points
from touchline.schemas import (
    EMPTY_SLOT,
    PLAYER_ALLOCATION,
    SQUAD_SIZE,
    VACANT_SEAT,
    Table,
)
from touchline.session import materialize

_RECONCILED_COLUMNS = ("pos", "pts", "gw_points")


def profile_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count, empty flag, distinct key count and latest gameweek."""
    return union_by_name(_profile_table(table, df) for table, df in tables.items())


def _profile_table(table: Table, df: DataFrame) -> DataFrame:
    max_gameweek = (
        F.max("gameweek") if "gameweek" in table.key else F.lit(None).cast("bigint")
    )
    if table.key == PLAYER_ALLOCATION.key:
        key_counts = _count_keys_by_squad(df)
    else:
        key_counts = df.groupBy(*table.key).count().withColumn("keys", F.lit(1))
    return key_counts.agg(
        F.lit(table.name).alias("table_name"),
        or_zero(F.sum("count")).alias("row_count"),
        (F.count("*") == 0).alias("is_empty"),
        or_zero(F.sum("keys")).alias("distinct_keys"),
        max_gameweek.alias("latest_gameweek"),
    )


def _count_keys_by_squad(allocation: DataFrame) -> DataFrame:
    """Count each squad's picks (`count`) and distinct `keys`, including empty slots and nulls.

    Each squad is shuffled as one set of players, whose size is bounded by the player pool.
    """
    # collect_set makes a task sort all its rows, including duplicates. Halving each input split
    # costs a second scan, but keeps that sort smaller than a hash table of the split's distinct picks.
    is_even_hash = F.hash(*SQUAD_KEY) % 2 == 0
    split_df = allocation.filter(is_even_hash).union(allocation.filter(~is_even_hash))
    num_players = F.size(F.collect_set("player_id"))
    has_null = F.bool_or(F.isnull("player_id")).cast("int")
    return split_df.groupBy(*SQUAD_KEY).agg(
        F.count("*").alias("count"), (num_players + has_null).alias("keys")
    )


def _with_matched_flag(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Add `matched`: whether there are statistics for the pick's player and gameweek."""
    stats_keys = stats.select(*PLAYER_WEEK_KEY, F.lit(True).alias("matched"))
    return join_player_week(allocation, stats_keys, "left").na.fill(False)


def find_excluded_managers(
    members: DataFrame,
    managers: DataFrame,
    history: DataFrame,
    allocation: DataFrame,
    stats: DataFrame,
) -> DataFrame:
    """Return registered managers excluded from the standings, with the first applicable reason."""
    profiles = managers.groupBy("manager_id").agg(F.lit(True).alias("has_profile"))
    last_gameweeks = history.groupBy("manager_id").agg(
        F.max("gameweek").alias("last_gameweek")
    )
    picks_by_manager = _with_matched_flag(allocation, stats).groupBy("manager_id")
    reason = (
        F.when(F.isnull("has_profile"), "no_profile")
        .when(F.isnull("last_gameweek"), "no_history")
        .when(F.col("last_gameweek") < latest_gameweek(history), "not_current")
        .when(F.isnull("has_stats"), "no_picks")
        .when(~F.col("has_stats"), "no_stats")
    )
    return (
        get_registered_manager_ids(members)
        .join(profiles, "manager_id", "left")
        .join(last_gameweeks, "manager_id", "left")
        .join(
            picks_by_manager.agg(F.bool_or("matched").alias("has_stats")),
            "manager_id",
            "left",
        )
        .select("manager_id", reason.alias("reason"), "last_gameweek")
        .filter(F.isnotnull("reason"))
    )


def reconcile_season_points(managers: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each manager's season points with the sum of their gameweek scores."""
    reported_totals = managers.groupBy("manager_id").agg(F.max("pts").alias("pts"))
    history_totals = (
        get_gameweek_scores(history)
        .groupBy("manager_id")
        .agg(F.count("*").alias("weeks"), F.sum("points").alias("history_points"))
    )
    difference = F.col("pts") - F.col("history_points")
    status = (
        F.when(F.isnull("pts"), "no_profile")
        .when(F.isnull("history_points"), "no_history")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    return reported_totals.join(history_totals, "manager_id", "full").withColumns(
        {"weeks": or_zero("weeks"), "difference": difference, "verdict": status}
    )


def reconcile_squad_points(
    history: DataFrame, allocation: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return the gameweek scores that differ from the total points of the stored starters."""
    lineup_points = compute_lineup_points(allocation, stats).drop("best_points")
    joined_df = get_gameweek_scores(history).join(lineup_points, SQUAD_KEY)
    difference = F.col("points") - F.col("starter_points")
    return joined_df.withColumn("difference", difference).filter("difference != 0")


def reconcile_league_tables(
    latest_leagues: DataFrame, managers: DataFrame
) -> DataFrame:
    """Return mismatches between each fetched league's reported standings and the stored managers."""
    standing = F.expr(
        "struct(league_rank AS pos, total AS pts, event_total AS gw_points)"
    )
    reported_df = (
        extract_reported_standings(latest_leagues)
        .filter(F.col("manager_id") != VACANT_SEAT)
        .groupBy("league_id", "manager_id")
        .agg(F.min_by(standing, "ordinal").alias("reported"))
    )
    profiles = materialize(get_current_profiles(managers))
    league_ids = latest_leagues.select("league_id")
    score_ranks = materialize(
        rank_score_groups(profiles, "pts", ["league_id"]).join(league_ids, "league_id")
    )
    ranked_profiles = profiles.join(score_ranks, ["league_id", "pts"])
    stored_df = ranked_profiles.select(
        "league_id", "manager_id", F.struct(*_RECONCILED_COLUMNS).alias("stored")
    )

    joined_df = reported_df.join(stored_df, ["league_id", "manager_id"], "full")
    mismatches = materialize(joined_df.filter(~F.equal_null("reported", "stored")))
    manager_leagues = profiles.selectExpr("manager_id", "league_id AS home")
    status = (
        F.when(F.isnull("reported"), "not_reported")
        .when(F.isnull("home"), "not_stored")
        .when(F.isnull("stored"), "other_league")
        .when(F.expr("reported.pts != stored.pts"), "points")
        .when(F.expr("reported.gw_points != stored.gw_points"), "points")
        .otherwise("position")
    )
    sides = ("reported", "stored")
    return salted_join(mismatches, manager_leagues, "manager_id", "left").select(
        "league_id",
        "manager_id",
        status.alias("verdict"),
        *(
            F.col(side)[field].alias(f"{side}_{field}")
            for field in _RECONCILED_COLUMNS
            for side in sides
        ),
        F.expr("reported.pts - stored.pts AS difference"),
    )


def find_invalid_squads(
    allocation: DataFrame, stats: DataFrame, squad_size: int = SQUAD_SIZE
) -> DataFrame:
    """Return stored squads with the wrong size, duplicate picks or a player without statistics."""
    player_id = F.col("player_id")
    position = F.col("squad_position")
    players = F.collect_set(F.when(player_id != EMPTY_SLOT, player_id))
    positions = F.collect_set(F.when(position.between(1, squad_size), position))
    squad_counts = (
        _with_matched_flag(allocation, stats)
        .groupBy(*SQUAD_KEY)
        .agg(
            F.count("*").alias("picks"),
            lists.array_length(players).alias("players"),
            lists.array_length(positions).alias("positions"),
            F.count_if(~F.col("matched")).alias("unmatched"),
        )
    )
    count_cols = ("picks", "players", "positions")
    has_wrong_size = (F.least(*count_cols) != squad_size) | (
        F.greatest(*count_cols) != squad_size
    )
    return squad_counts.filter(has_wrong_size | (F.col("unmatched") > 0))

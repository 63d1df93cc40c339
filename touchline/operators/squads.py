"""Player ownership and squad scoring metrics.

A squad is the set of distinct players that a manager owned in a gameweek. These operators first
aggregate picks into sets of players or gameweeks. Set size is bounded by the player pool or season
length, and partial aggregation runs before the shuffle, so a manager with millions of duplicate
rows does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.gameweeks import (
    latest_gameweek,
    season_window,
    previous_gameweek_value,
)
from touchline.functions.numbers import or_zero
from touchline.operators.managers import get_primary_leagues
from touchline.operators.ordering import with_row_number, top_n_per_group
from touchline.operators.picks import SQUAD_KEY
from touchline.operators.players import PLAYER_WEEK_KEY, with_points
from touchline.schemas import EMPTY_SLOT, STARTERS
from touchline.session import materialize


def filter_filled_slots(allocation: DataFrame) -> DataFrame:
    """Filter out picks for empty squad slots."""
    return allocation.filter(F.col("player_id") != EMPTY_SLOT)


def get_current_picks(allocation: DataFrame) -> DataFrame:
    """Return the picks for the latest stored gameweek."""
    return allocation.filter(F.col("gameweek") == latest_gameweek(allocation))


def collect_squads(allocation: DataFrame) -> DataFrame:
    """Aggregate picks into one row per squad, with `players` and `starters` arrays."""
    starter_id = F.when(
        F.col("squad_position").between(1, STARTERS), F.col("player_id")
    )
    return (
        filter_filled_slots(allocation)
        .groupBy(*SQUAD_KEY)
        .agg(
            F.collect_set("player_id").alias("players"),
            F.collect_set(starter_id).alias("starters"),
        )
    )


def explode_squads(weekly_squads: DataFrame) -> DataFrame:
    """Explode squads into one row per squad and player, flagging starters in `starts`."""
    squad_players = weekly_squads.withColumn("player_id", F.explode("players"))
    is_starter = F.array_contains("starters", F.col("player_id"))
    return squad_players.withColumn("starts", is_starter).drop("players", "starters")


def _get_ownership_weeks(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Return one row per manager, player and gameweek, with `points` and `weeks_before`.

    `weeks_before` counts the earlier gameweeks in which the manager owned the player. The result is
    partitioned by manager and player, so grouping by those keys again needs no shuffle.
    """
    owned_weeks = (
        filter_filled_slots(allocation)
        .groupBy("manager_id", "player_id")
        .agg(F.sort_array(F.collect_set("gameweek")).alias("weeks"))
    )
    exploded_weeks = F.posexplode("weeks").alias("weeks_before", "gameweek")
    return with_points(
        owned_weeks.select("manager_id", "player_id", exploded_weeks), stats
    )


def compute_ownership(allocation: DataFrame) -> DataFrame:
    """Compute each player's weekly owner and starter counts, ownership share and owner change."""
    counts = (
        explode_squads(
            collect_squads(allocation).withColumn("lowest_id", F.array_min("players"))
        )
        .groupBy(*PLAYER_WEEK_KEY)
        .agg(
            F.count("*").alias("owners"),
            F.count_if("starts").alias("starters"),
            # Count each squad once, under its lowest player ID, to get the total in the same pass.
            F.count_if(F.col("player_id") == F.col("lowest_id")).alias("squads"),
        )
    )
    owners = F.col("owners")
    return counts.select(
        *PLAYER_WEEK_KEY,
        owners,
        "starters",
        (owners / F.expr("sum(squads) OVER (PARTITION BY gameweek)")).alias(
            "owned_share"
        ),
        (
            owners
            - or_zero(previous_gameweek_value(owners, season_window("player_id")))
        ).alias("owner_change"),
    )


def compute_ownership_spells(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Return one row per spell of consecutive gameweeks in which a manager owned a player."""
    # Gaps and islands: gameweek minus weeks_before is constant within a spell.
    spell_id = (F.col("gameweek") - F.col("weeks_before")).alias("run")
    spells = (
        _get_ownership_weeks(allocation, stats)
        .groupBy("manager_id", "player_id", spell_id)
        .agg(
            F.min("gameweek").alias("first_gameweek"),
            F.max("gameweek").alias("last_gameweek"),
            F.sum("points").alias("points"),
        )
    )
    is_open = F.col("last_gameweek") == latest_gameweek(allocation)
    return spells.drop("run").withColumn("is_open", is_open)


def find_top_contributors(
    allocation: DataFrame, stats: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each manager's top players by points scored while in their squad."""
    contributions = (
        _get_ownership_weeks(allocation, stats)
        .groupBy("manager_id", "player_id")
        .agg(F.count("*").alias("weeks"), F.sum("points").alias("points"))
    )
    top_players = top_n_per_group(
        contributions, "manager_id", [F.desc("points"), "player_id"], top_n, "place"
    )
    return top_players.select("manager_id", "place", "player_id", "weeks", "points")


def compute_lineup_points(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute points for each squad's starting lineup and its optimal lineup of the same size."""
    squad_points = (
        with_points(explode_squads(collect_squads(allocation)), stats)
        .groupBy(*SQUAD_KEY)
        .agg(
            F.sum(F.when(F.col("starts"), F.col("points")).otherwise(0)).alias(
                "starter_points"
            ),
            F.count_if("starts").cast("int").alias("starters"),
            F.sort_array(F.collect_list("points"), asc=False).alias("best_first"),
        )
    )
    best_points = lists.array_sum(F.slice("best_first", 1, F.col("starters")))
    return squad_points.select(
        *SQUAD_KEY, "starter_points", best_points.alias("best_points")
    )


def compute_lineup_losses(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Sum the points each manager lost over the season by benching higher-scoring players."""
    lost_points = F.col("best_points") - F.col("starter_points")
    return (
        compute_lineup_points(allocation, stats)
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("weeks"),
            F.sum("starter_points").alias("starter_points"),
            F.sum("best_points").alias("best_points"),
            F.sum(lost_points).alias("lost_points"),
            F.count_if(lost_points == 0).alias("perfect_weeks"),
        )
    )


def free_agents(
    allocation: DataFrame, stats: DataFrame, managers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each league's top currently unowned players by season points.

    Players are ranked once globally. If a league owns n players, its top free agents fall within
    the first n + `top_n` ranks, which avoids a cross join of leagues with the full player pool.
    """
    season_totals = stats.groupBy("player_id").agg(
        F.sum("total_points").alias("season_points")
    )
    ranked = materialize(
        with_row_number(season_totals, [F.desc("season_points"), "player_id"], "rank")
    )
    owned_ranks = (
        explode_squads(
            collect_squads(get_current_picks(allocation)).join(
                get_primary_leagues(managers), "manager_id"
            )
        )
        .join(ranked, "player_id", "left")
        .groupBy("league_id")
        .agg(F.collect_set("rank").alias("taken"))
    )
    candidate_ranks = F.sequence(F.lit(1), lists.array_length("taken") + top_n)
    free_agent_ranks = F.slice(F.array_except(candidate_ranks, "taken"), 1, top_n)
    return (
        owned_ranks.select(
            "league_id", F.posexplode(free_agent_ranks).alias("at", "rank")
        )
        .join(ranked, "rank")
        .selectExpr(
            "league_id", "bigint(at + 1) AS place", "player_id", "season_points"
        )
    )

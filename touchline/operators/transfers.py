"""Player transfers between squads, derived from the picks of consecutive gameweeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.gameweeks import (
    season_window,
    next_gameweek_value,
    previous_gameweek_value,
)
from touchline.operators.cooccurrence import count_cooccurrences
from touchline.operators.graphs import page_rank
from touchline.operators.managers import get_primary_leagues
from touchline.operators.picks import SQUAD_KEY
from touchline.operators.players import with_points
from touchline.operators.squads import explode_squads, collect_squads

_LEAGUE_PLAYER_KEY = ("league_id", "player_id")


def compute_squad_turnover(allocation: DataFrame) -> DataFrame:
    """Return the players `added` and `dropped` for each squad with previous-gameweek picks."""
    previous_players = previous_gameweek_value("players", season_window("manager_id"))
    return (
        collect_squads(allocation)
        .withColumn("before", previous_players)
        .filter(F.isnotnull("before"))
        .select(
            *SQUAD_KEY,
            F.array_except("players", "before").alias("added"),
            F.array_except("before", "players").alias("dropped"),
        )
    )


def build_transfer_log(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Return one row per transfer in or out, with the player's points for that gameweek."""
    unpivot_expr = "stack(2, 'in', added, 'out', dropped) AS (direction, moved)"
    transfers = (
        compute_squad_turnover(allocation)
        .selectExpr(*SQUAD_KEY, unpivot_expr)
        .select(*SQUAD_KEY, F.explode("moved").alias("player_id"), "direction")
    )
    return with_points(transfers, stats).select(*transfers.columns, "points")


def _compute_league_spells(allocation: DataFrame, managers: DataFrame) -> DataFrame:
    """Return one row per continuous ownership spell, from `first_week` to `last_week`."""
    manager_window = season_window("manager_id")
    arriving = F.array_except(
        "players",
        lists.coalesce_array(previous_gameweek_value("players", manager_window)),
    )
    leaving = F.array_except(
        "players", lists.coalesce_array(next_gameweek_value("players", manager_window))
    )
    unpivot_expr = "stack(2, true, arriving, false, leaving) AS (arrives, players)"
    changes = (
        collect_squads(allocation)
        .withColumns({"arriving": arriving, "leaving": leaving})
        .join(get_primary_leagues(managers), "manager_id")
        .selectExpr(*SQUAD_KEY, "league_id", "starters", unpivot_expr)
    )
    # In this order, each arrival is followed by the departure that ends its spell.
    event_window = Window.partitionBy("manager_id", "player_id").orderBy(
        "gameweek", F.desc("arrives")
    )
    return (
        explode_squads(changes)
        .withColumn("last_week", F.lead("gameweek").over(event_window))
        .filter("arrives")
        .selectExpr(
            *_LEAGUE_PLAYER_KEY, "manager_id", "gameweek AS first_week", "last_week"
        )
    )


def _find_owners_at_spell_boundaries(spells: DataFrame) -> DataFrame:
    """Return the `owner` at each spell's first and last gameweek, where no other spell overlaps.

    All steps reuse a single shuffle, which also distributes large leagues by player. Spells with
    identical bounds are aggregated first, so window size depends on season length, not league size.
    """
    boundaries = (
        spells.repartition(*_LEAGUE_PLAYER_KEY)
        .groupBy(*_LEAGUE_PLAYER_KEY, "first_week", "last_week")
        .agg(F.count("*").alias("spells"), F.min("manager_id").alias("owner"))
        .withColumn(
            "gameweek", F.explode(F.array_distinct(F.array("first_week", "last_week")))
        )
    )
    spells_started = F.expr("if(gameweek = first_week, spells, 0)")
    spells_ended = F.expr("if(gameweek = last_week, spells, 0)")
    player_window = Window.partitionBy(*_LEAGUE_PLAYER_KEY).orderBy("gameweek")
    cumulative_window = player_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    current_week_window = player_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    owner_count = F.sum(spells_started - spells_ended).over(cumulative_window) + F.sum(
        spells_ended
    ).over(current_week_window)
    return (
        boundaries.withColumn("holders", owner_count)
        .filter("holders = 1")
        .select(*_LEAGUE_PLAYER_KEY, "gameweek", "owner")
    )


def find_league_trades(allocation: DataFrame, managers: DataFrame) -> DataFrame:
    """Find pairs of managers in a league who exchanged players between consecutive gameweeks.

    Transfers are tracked per player to avoid a self-join on managers. A player in multiple squads
    in a league has no unique owner and is excluded for that gameweek. A transfer ends one spell and
    starts another, so only spell boundaries need rows.
    """
    owners = _find_owners_at_spell_boundaries(
        _compute_league_spells(allocation, managers)
    )
    previous_owner = F.col("giver")
    new_owner = F.col("owner")
    return (
        owners.withColumn(
            "giver",
            previous_gameweek_value(new_owner, season_window(*_LEAGUE_PLAYER_KEY)),
        )
        .filter(previous_owner != new_owner)
        .groupBy(
            "league_id",
            "gameweek",
            F.least(previous_owner, new_owner).alias("manager_a"),
            F.greatest(previous_owner, new_owner).alias("manager_b"),
        )
        .agg(
            F.count_if(previous_owner < new_owner).alias("a_to_b"),
            F.count_if(previous_owner > new_owner).alias("b_to_a"),
        )
        .filter("a_to_b > 0 AND b_to_a > 0")
    )


def compute_swap_rank(allocation: DataFrame) -> DataFrame:
    """Rank players by PageRank, with edges from each dropped player to their replacements."""
    swaps = compute_squad_turnover(allocation).filter(
        "size(added) > 0 AND size(dropped) > 0"
    )
    edges = count_cooccurrences(swaps, "dropped", "added").toDF(
        "source", "target", "weight"
    )
    return page_rank(edges).withColumnRenamed("node", "player_id")

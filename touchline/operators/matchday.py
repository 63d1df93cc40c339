"""Metrics that require the fetched squads: captain returns and players yet to play in a gameweek."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.numbers import or_zero
from touchline.operators import ranking
from touchline.operators.calendar import explode_fixtures
from touchline.operators.picks import SQUAD_KEY
from touchline.operators.players import PLAYER_WEEK_KEY, with_points
from touchline.operators.skew import salted_join
from touchline.schemas import STARTERS
from touchline.session import materialize

_STATES = ("playing", "to_play", "done")


def _extract_live_players(latest_live: DataFrame) -> DataFrame:
    """Extract `total_points` and `matches` per player and gameweek, keeping the first occurrence."""
    exploded = latest_live.select(
        "gameweek", F.posexplode("elements").alias("at", "player")
    )
    player_stats = F.struct(
        or_zero("player.stats.total_points").alias("total_points"),
        lists.fill_nulls_with_zero("player.explain.fixture").alias("matches"),
    )
    by_player = exploded.groupBy(or_zero("player.id").alias("player_id"), "gameweek")
    return by_player.agg(F.min_by(player_stats, "at").alias("first")).select(
        *PLAYER_WEEK_KEY, "first.*"
    )


def _filter_picked_players(predicate: str) -> Column:
    """Return the player ids in `picks` that match an SQL predicate on `pick`, in array order."""
    return F.expr(f"filter(picks, pick -> pick.element != 0 AND {predicate}).element")


def compute_captain_returns(
    latest_picks: DataFrame, latest_live: DataFrame
) -> DataFrame:
    """Compare each manager's captain points with the points of the top scorer in each squad.

    Only includes squads with a captain, in gameweeks with statistics. Multipliers are ignored.
    """
    squad_players = (
        latest_picks.join(latest_live.select("gameweek"), "gameweek")
        .withColumn("captain", F.get(_filter_picked_players("pick.is_captain"), 0))
        .filter("captain IS NOT NULL")
        .select(
            *SQUAD_KEY,
            "captain",
            F.explode(_filter_picked_players("true")).alias("player_id"),
        )
    )
    by_squad = with_points(
        squad_players, materialize(_extract_live_players(latest_live))
    ).groupBy(*SQUAD_KEY)
    captain_points = F.max(
        F.when(F.col("player_id") == F.col("captain"), F.col("points"))
    )
    return (
        by_squad.agg(captain_points.alias("earned"), F.max("points").alias("best"))
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("weeks"),
            F.sum("earned").alias("captain_points"),
            F.sum("best").alias("best_points"),
            F.sum(F.col("best") - F.col("earned")).alias("lost_points"),
            F.count_if(F.col("best") == F.col("earned")).alias("perfect_weeks"),
        )
    )


def build_leaderboard(
    squads: DataFrame,
    latest_live: DataFrame,
    latest_polls: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Build each league's leaderboard for one gameweek from the latest responses for only that week.

    Each row has the points scored so far by a manager's starters, and counts of the starters who
    are `playing`, still have a match `to_play`, or are `done`.
    """
    starter_ids = F.array_distinct(
        _filter_picked_players(f"pick.position BETWEEN 1 AND {STARTERS}")
    )
    starters = squads.select(*SQUAD_KEY, F.explode(starter_ids).alias("player_id"))
    state = F.coalesce("state", F.lit("done"))
    totals = (
        starters.join(
            materialize(_get_player_states(latest_live, latest_polls)),
            "player_id",
            "left",
        )
        .groupBy(*SQUAD_KEY)
        .agg(
            or_zero(F.sum("total_points")).alias("points"),
            *(F.count_if(state == name).alias(name) for name in _STATES),
        )
    )
    memberships = members.select("league_id", "manager_id").distinct()
    member_scores = materialize(salted_join(memberships, totals, "manager_id"))
    score_ranks = materialize(
        ranking.rank_score_groups(member_scores, "points", ["league_id"])
    )
    return member_scores.join(score_ranks, ["league_id", "points"]).selectExpr(
        "league_id", *SQUAD_KEY, "points", "pos AS league_pos", *_STATES
    )


def _get_player_states(latest_live: DataFrame, latest_polls: DataFrame) -> DataFrame:
    """Return each listed player's `total_points` and `state`, which is null if no match remains."""
    status_flags = F.min_by(F.struct("started", "finished"), "ordinal").alias("game")
    fixtures = explode_fixtures(latest_polls).groupBy("fixture_id").agg(status_flags)
    unfinished = fixtures.filter("NOT game.finished").select(
        "fixture_id", "game.started"
    )
    any_started = F.bool_or("started")
    return (
        _extract_live_players(latest_live)
        .withColumn("fixture_id", F.explode_outer("matches"))
        .join(unfinished, "fixture_id", "left")
        .groupBy("player_id", "total_points")
        .agg(
            F.when(any_started, "playing").when(~any_started, "to_play").alias("state")
        )
    )

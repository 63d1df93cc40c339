"""The main report: one table over all leagues, and the part of it that a request asks for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import latest_gameweek
from touchline.functions.text import manager_label, team_label
from touchline.operators import ranking
from touchline.operators.form import compute_season_form
from touchline.operators.managers import get_current_profiles
from touchline.operators.players import squad_totals
from touchline.operators.skew import fan_out_join, find_fan_out_keys
from touchline.schemas import STANDINGS
from touchline.session import materialize

_SQUAD_COLUMNS = ("minutes", "goals_scored", "assists", "clean_sheets")


def get_active_managers(managers: DataFrame, history: DataFrame) -> DataFrame:
    """Report labels, points and form of the managers who have a score in the latest gameweek."""
    form = compute_season_form(history).filter(
        F.col("last_gameweek") == latest_gameweek(history)
    )
    profiles = get_current_profiles(
        managers, "league_name", "team_name", "first_name", "last_name"
    )
    return profiles.join(form, "manager_id").select(
        "manager_id",
        "league_id",
        "league_name",
        team_label("team_name").alias("team_name"),
        manager_label("first_name", "last_name").alias("manager"),
        "gw_points",
        "pts",
        "best_gw",
        "worst_gw",
        "avg_gw",
    )


def build_combined_standings(
    managers: DataFrame, history: DataFrame, allocation: DataFrame, stats: DataFrame
) -> DataFrame:
    """Rank all active managers by season points, with points gap, squad totals and form.

    A manager none of whose picks has statistics is ranked but not listed, and so leaves a hole in
    `pos`. `dif` compares listed managers only. Each input is reduced to one row per manager before
    it is joined, and the result is kept so that the picks are scanned once. The ladder is kept too:
    knowing its size, Spark broadcasts it without first shuffling the managers by points.
    """
    totals = squad_totals(allocation, stats).select("manager_id", *_SQUAD_COLUMNS)
    ranked = materialize(
        get_active_managers(managers, history).join(totals, "manager_id", "left")
    )
    listed = F.isnotnull("minutes")
    rungs = ranking.with_score_group_gaps(
        ranking.rank_score_groups(
            ranked, "pts", (), ranking.first_in_score_group(listed)
        )
    )
    report = ranked.filter(listed).join(materialize(rungs), "pts")
    return report.withColumn("dif", ranking.points_gap()).select(STANDINGS.columns)


def filter_complete_rows(standings: DataFrame) -> DataFrame:
    """The rows that can be shown to a requester: those without a null cell."""
    return standings.dropna()


def build_request_standings(
    standings: DataFrame, request_leagues: DataFrame, shown: DataFrame | None = None
) -> DataFrame:
    """For each request, the standings of its leagues, given as distinct (request_id, league_id).

    `pos` stays the rank over all leagues, while `dif` is worked out anew over all rows of the
    request's leagues. Only then is the result narrowed to `shown`, by default the complete rows.
    The gaps are settled on the leagues' ladders, so the wide rows are never shuffled per request.
    A large league that many requests name makes its rows in many tasks.
    """
    crowded = not find_fan_out_keys(request_leagues, standings, ["league_id"]).isEmpty()

    def joined(asked: DataFrame, offered: DataFrame, keys: list[str]) -> DataFrame:
        if crowded:
            return fan_out_join(materialize(asked), offered, keys)
        return asked.join(offered, keys)

    league_rungs = standings.groupBy("league_id", "pts").agg(
        ranking.first_in_score_group()
    )
    same_points = ranking.descending_score_window("pts", ["request_id"]).rangeBetween(
        0, 0
    )
    request_rungs = joined(request_leagues, league_rungs, ["league_id"]).withColumn(
        "opener", F.min("opener").over(same_points)
    )
    shown = filter_complete_rows(standings) if shown is None else shown
    return (
        joined(
            ranking.with_score_group_gaps(request_rungs, ["request_id"]),
            shown,
            ["league_id", "pts"],
        )
        .withColumn("dif", ranking.points_gap())
        .select("request_id", *STANDINGS.columns)
    )


def get_standings_for_leagues(standings: DataFrame, league_ids: list[int]) -> DataFrame:
    """The table that one request for the given leagues gets."""
    chosen = standings.filter(F.col("league_id").isin(league_ids))
    rungs = ranking.with_score_group_gaps(
        chosen.groupBy("pts").agg(ranking.first_in_score_group())
    )
    table = (
        filter_complete_rows(chosen)
        .join(rungs, "pts")
        .withColumn("dif", ranking.points_gap())
    )
    return table.select(STANDINGS.columns)

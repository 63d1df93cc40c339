"""Graph analysis of leagues connected by shared requests or shared members."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.lists import fill_nulls_with_zero
from touchline.operators.graphs import breadth_first_search, connected_components
from touchline.operators.leagues import extract_member_ids
from touchline.operators.managers import get_primary_leagues
from touchline.operators.registry import get_stored_league_ids
from touchline.operators.requests import (
    get_first_leagues,
    map_requests_to_leagues,
    get_requested_leagues,
)
from touchline.operators.skew import salted_join
from touchline.session import run_concurrently, materialize


def find_league_clusters(requests: DataFrame, managers: DataFrame) -> DataFrame:
    """Cluster leagues that are requested together, directly or transitively."""
    primary_leagues = materialize(get_primary_leagues(managers))
    # Linking each league to the request's minimum league id connects them with one edge each.
    # The collected set is bounded by the number of ids submitted in a single request.
    by_request = map_requests_to_leagues(requests, primary_leagues).groupBy(
        "request_id"
    )
    adjacency = by_request.agg(
        F.min("league_id").alias("a"), F.collect_set("league_id").alias("named")
    )
    components = connected_components(
        adjacency.select("a", F.explode("named").alias("b"))
    )

    leagues = materialize(
        primary_leagues.groupBy("league_id")
        .agg(F.count("*").alias("size"))
        .join(components.withColumnRenamed("node", "league_id"), "league_id", "left")
        .withColumn("component", F.coalesce("component", "league_id"))
    )
    clusters = leagues.groupBy("component").agg(
        F.min("league_id").alias("cluster_id"),
        F.count("*").alias("leagues"),
        F.sum("size").alias("managers"),
    )
    return salted_join(leagues, clusters, "component").drop("component", "size")


def find_reachable_leagues(
    requests: DataFrame,
    latest_entries: DataFrame,
    latest_leagues: DataFrame,
    leagues: DataFrame,
) -> DataFrame:
    """Return all leagues reachable from the requested leagues through their members.

    Each BFS step goes from leagues to distinct managers and back, because direct league-to-league
    edges would be quadratic in a manager's league count. Visited managers and their memberships
    are pruned, so each step reads less data.
    """
    memberships = materialize(extract_member_ids(latest_leagues))
    profiles = materialize(
        latest_entries.select(
            "manager_id",
            "first_league",
            fill_nulls_with_zero("entry.league_set").alias("league_set"),
        )
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        nonlocal memberships, profiles
        frontier_memberships = memberships.join(frontier, "league_id", "left_semi")
        members = materialize(frontier_memberships.select("manager_id").distinct())
        member_profiles = profiles.join(members, "manager_id", "left_semi")
        memberships, profiles = run_concurrently(
            members.sparkSession,
            partial(materialize, memberships.join(members, "manager_id", "left_anti")),
            partial(materialize, profiles.join(members, "manager_id", "left_anti")),
        )
        return member_profiles.select(F.explode("league_set").alias("league_id"))

    requested = get_requested_leagues(requests, get_first_leagues(profiles))
    reachable = breadth_first_search(requested, expand_frontier)
    stored = get_stored_league_ids(leagues).withColumn("stored", F.lit(True))
    return reachable.join(stored, "league_id", "left").na.fill(False)

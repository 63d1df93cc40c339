"""The registry of leagues and their members. A league is stored once and never updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.frames import union_by_name
from touchline.operators.leagues import extract_member_ids
from touchline.operators.skew import salted_join
from touchline.schemas import VACANT_SEAT


def get_registered_manager_ids(members: DataFrame) -> DataFrame:
    """Return the distinct ids of all managers with a league membership."""
    return members.select("manager_id").distinct()


def get_stored_league_ids(leagues: DataFrame) -> DataFrame:
    """Return the distinct ids of all stored leagues."""
    return leagues.select("league_id").distinct()


def filter_registered(latest_responses: DataFrame, members: DataFrame) -> DataFrame:
    """Filter the latest responses to those of registered managers."""
    return latest_responses.join(
        get_registered_manager_ids(members), "manager_id", "left_semi"
    )


def filter_new_leagues(candidates: DataFrame, leagues: DataFrame) -> DataFrame:
    """Filter `candidates` (one row per league, e.g. its latest response) to leagues not yet stored."""
    return candidates.join(get_stored_league_ids(leagues), "league_id", "left_anti")


def get_league_status(
    leagues: DataFrame, members: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Return the stored flag and member count for each league id in any input."""
    combined = union_by_name(
        [
            leagues.select("league_id", F.lit(True).alias("stored")),
            members.select("league_id", "manager_id"),
            fetched.select("league_id"),
        ]
    )
    return combined.groupBy("league_id").agg(
        (F.count("stored") > 0).alias("stored"),
        F.count_distinct("manager_id").alias("members"),
    )


def find_registry_drift(
    leagues: DataFrame, members: DataFrame, latest_leagues: DataFrame
) -> DataFrame:
    """Find managers listed in either the registry or a stored league's latest response, not both."""
    stored_league_responses = latest_leagues.join(
        get_stored_league_ids(leagues), "league_id", "left_semi"
    )
    memberships = members.select("league_id", "manager_id").distinct()
    registered = salted_join(
        memberships,
        stored_league_responses.select("league_id"),
        "league_id",
        "left_semi",
    )
    combined = union_by_name(
        [
            registered.withColumn("drift", F.lit("unlisted")),
            extract_member_ids(stored_league_responses).withColumn(
                "drift", F.lit("joined")
            ),
        ]
    )
    return (
        combined.filter(F.col("manager_id") != VACANT_SEAT)
        .groupBy("league_id", "manager_id")
        .agg(F.when(F.count("*") == 1, F.first("drift")).alias("drift"))
        .filter(F.isnotnull("drift"))
    )

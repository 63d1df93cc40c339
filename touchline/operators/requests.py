"""Parse the manager ids submitted in report requests and resolve them to leagues.

Requests can be heavily skewed towards one popular manager, so they are always pre-aggregated or
redistributed before being grouped or joined by manager.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import or_zero
from touchline.functions.text import typed_id, id_validation_error
from touchline.operators.frames import union_by_name
from touchline.operators.ordering import with_preceding_values
from touchline.operators.registry import (
    get_registered_manager_ids,
    get_stored_league_ids,
)
from touchline.operators.skew import salted_join
from touchline.schemas import REFRESH_SECONDS, REJECTED_IDS
from touchline.session import materialize


def parse_requested_ids(requests: DataFrame) -> DataFrame:
    """Return one row per submitted id, with its parsed `manager_id` or a rejection `reason`."""
    raw_id = F.col("typed")
    return requests.select(
        "request_id", F.posexplode("manager_ids").alias("at", "typed")
    ).select(
        "request_id",
        F.col("at").cast("bigint").alias("ordinal"),
        raw_id,
        typed_id(raw_id).alias("manager_id"),
        id_validation_error(raw_id).alias("reason"),
    )


def rejected_ids(requests: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Return submitted ids that fail to parse or have no valid profile (`invalid_manager`)."""
    parsed_ids = parse_requested_ids(requests)
    is_numeric = F.isnull("reason")
    valid_ids = latest_entries.select("manager_id")
    unmatched_ids = salted_join(
        parsed_ids.filter(is_numeric), valid_ids, "manager_id", "left_anti"
    )
    invalid_ids = unmatched_ids.withColumn("reason", F.lit("invalid_manager"))
    return (
        parsed_ids.filter(~is_numeric)
        .unionByName(invalid_ids)
        .select(REJECTED_IDS.columns)
    )


def get_requested_managers(requests: DataFrame) -> DataFrame:
    """Return one row per request and manager, deduplicating ids after parsing."""
    manager_ids = F.array_distinct(
        F.array_compact(F.transform("manager_ids", typed_id))
    )
    return requests.select(
        "request_id", "requested_at", F.explode(manager_ids).alias("manager_id")
    )


def count_requests_per_manager(requests: DataFrame) -> DataFrame:
    """Count the requests that reference each manager."""
    return (
        get_requested_managers(requests)
        .groupBy("manager_id")
        .agg(F.count("*").alias("requests"))
    )


def get_first_leagues(latest_entries: DataFrame) -> DataFrame:
    """Return each valid manager's first league, which requests for that manager resolve to."""
    return latest_entries.selectExpr("manager_id", "first_league AS league_id")


def map_requests_to_leagues(
    requests: DataFrame, manager_leagues: DataFrame
) -> DataFrame:
    """Return one row per request and distinct league. Expects one `league_id` per `manager_id`."""
    resolved = salted_join(
        get_requested_managers(requests), manager_leagues, "manager_id"
    )
    return resolved.select("request_id", "requested_at", "league_id").distinct()


def get_requested_leagues(requests: DataFrame, manager_leagues: DataFrame) -> DataFrame:
    """Return the distinct league ids that the requests resolve to."""
    requested_ids = get_requested_managers(requests).select("manager_id").distinct()
    return (
        manager_leagues.join(requested_ids, "manager_id", "left_semi")
        .select("league_id")
        .distinct()
    )


def resolve_leagues(
    requests: DataFrame,
    latest_entries: DataFrame,
    members: DataFrame,
    leagues: DataFrame,
) -> DataFrame:
    """Resolve each requested manager's league, adding `registered` and `league_stored` flags."""
    registered = get_registered_manager_ids(members).withColumn(
        "registered", F.lit(True)
    )
    stored = get_stored_league_ids(leagues).withColumn("league_stored", F.lit(True))
    managers = materialize(
        count_requests_per_manager(requests)
        .join(registered, "manager_id", "left")
        .join(get_first_leagues(latest_entries), "manager_id", "left")
    )
    # Unknown ids bypass the join, as their null join keys would all be shuffled to one task.
    has_league = F.isnotnull("league_id")
    resolved = salted_join(managers.filter(has_league), stored, "league_id", "left")
    return union_by_name([managers.filter(~has_league), resolved]).na.fill(False)


def compute_request_statuses(
    requests: DataFrame,
    latest_entries: DataFrame,
    latest_leagues: DataFrame,
    members: DataFrame,
    leagues: DataFrame,
) -> DataFrame:
    """Compute each request's `status`: `rejected` if no id parses, else `waiting` or `served`.

    A request is `waiting` if any of its managers has no valid profile, or is unregistered and in a
    league that is neither stored nor fetched.
    """
    managers = materialize(resolve_leagues(requests, latest_entries, members, leagues))
    unregistered = managers.filter(
        "league_id IS NOT NULL AND NOT (registered OR league_stored)"
    )
    unfetched = salted_join(
        unregistered, latest_leagues.select("league_id"), "league_id", "left_anti"
    )
    pending_ids = union_by_name(
        [managers.filter("league_id IS NULL"), unfetched]
    ).select("manager_id")

    pending_flags = pending_ids.withColumn("waits", F.lit(True))
    requested_managers = salted_join(
        get_requested_managers(requests), pending_flags, "manager_id", "left"
    )
    status = (
        F.when(F.count("manager_id") == 0, "rejected")
        .when(F.bool_or("waits"), "waiting")
        .otherwise("served")
    )
    all_requests = union_by_name([requests.select("request_id"), requested_managers])
    return all_requests.groupBy("request_id").agg(status.alias("status"))


def find_frequent_managers(
    requests: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return managers who account for at least `min_share` of all mentions, with exact counts."""
    counts = count_requests_per_manager(requests)
    counts_with_total = counts.withColumn(
        "mentions", counts.agg(F.sum("requests")).scalar()
    )
    return counts_with_total.filter(
        F.col("requests") * min_share.denominator
        >= F.col("mentions") * min_share.numerator
    )


def compute_profile_freshness(
    requests: DataFrame,
    valid_entries: DataFrame,
    max_age_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Compute the age of each requested manager's latest profile as of the request time.

    This as-of join unions requests and fetches into one timeline per manager, so its cost grows
    with their sum rather than their product. Fetches sort before requests with the same timestamp.
    """
    fetch_events = valid_entries.select(
        "manager_id",
        F.unix_micros("fetched_at").alias("moment"),
        F.lit(False).alias("is_request"),
        F.col("seq").alias("id"),
        or_zero("entry.overall_points").alias("pts"),
    )
    request_events = get_requested_managers(requests).selectExpr(
        "manager_id",
        "unix_micros(requested_at) AS moment",
        "true AS is_request",
        "request_id AS id",
    )
    profile = F.when(~F.col("is_request"), F.struct("id", "pts", "moment"))
    timeline = with_preceding_values(
        union_by_name([fetch_events.distinct(), request_events]),
        ["manager_id"],
        ["moment", "is_request", "id"],
        {"profile": profile},
    )
    profile_ages = timeline.filter("is_request").selectExpr(
        "id AS request_id",
        "manager_id",
        "profile.id AS seq",
        "profile.pts",
        "(moment - profile.moment) DIV 1000000 AS age_seconds",
    )
    is_fresh = F.coalesce(F.col("age_seconds") <= max_age_seconds, F.lit(False))
    return profile_ages.withColumn("fresh", is_fresh)

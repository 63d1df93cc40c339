"""Flatten and deduplicate manager profiles, and track their changes between fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.operators.frames import union_by_name, fill_defaults
from touchline.operators.leagues import get_league_names
from touchline.operators.ordering import with_preceding_values
from touchline.operators.skew import salted_join
from touchline.schemas import FETCH_ORDER, MANAGER

_STANDING_COLUMNS = ("pts", "gw_points", "league_id")

_NAME_EXPRS = (
    "entry.name AS team_name",
    "entry.player_first_name AS first_name",
    "entry.player_last_name AS last_name",
)
_STANDING_EXPRS = (
    "entry.overall_points AS pts",
    "entry.event_points AS gw_points",
    "first_league AS league_id",
)


def get_current_profiles(managers: DataFrame, *extra_cols: str) -> DataFrame:
    """One stored row per manager: the greatest by points, gameweek points, league and `more`.

    The table keeps older snapshots of a manager and has no time column to tell them apart.
    """
    deduplicated = managers.groupBy("manager_id").agg(
        F.max(F.struct(*_STANDING_COLUMNS, *extra_cols)).alias("row")
    )
    return deduplicated.select("manager_id", "row.*")


def get_primary_leagues(managers: DataFrame) -> DataFrame:
    """Return the single league that each stored manager is counted in."""
    return get_current_profiles(managers).select("manager_id", "league_id")


def flatten_entry_responses(entries: DataFrame) -> DataFrame:
    """Flatten each decoded profile response to one row, including those without a league."""
    decoded = entries.filter(F.isnull("reason") | (F.col("reason") == "no_league"))
    summarised = decoded.withColumns(
        {
            "league_set": lists.join_with_commas("entry.league_set"),
            "history_items": lists.array_length("history"),
            "history_points": lists.array_sum("history.points"),
        }
    )
    records = summarised.selectExpr(
        "seq",
        "manager_id",
        "fetched_at",
        "entry.id AS entry_id",
        *_NAME_EXPRS,
        "entry.overall_points",
        "entry.event_points",
        "entry.favourite_team",
        "league_set",
        "entry.region_name",
        "entry.region_code_short",
        "entry.region_code_long",
        "entry.started_event",
        "entry.transactions_event",
        "entry.transactions_total",
        "history_items",
        "history_points",
    )
    return fill_defaults(records).distinct()


def compute_manager_validity(entries: DataFrame) -> DataFrame:
    """Return whether each manager id has any valid decoded response, along with its first league."""
    is_valid = F.isnull("reason")
    sort_key = F.struct(*FETCH_ORDER)
    return entries.groupBy("manager_id").agg(
        F.bool_or(is_valid).alias("valid"),
        F.max_by("first_league", F.when(is_valid, sort_key)).alias("league_id"),
        F.max_by(is_valid, sort_key).alias("last_fetch_good"),
    )


def build_manager_rows(latest_entries: DataFrame, leagues: DataFrame) -> DataFrame:
    """Build rows for the `MANAGER` table. The league name is empty if the league is not stored."""
    profiles = latest_entries.selectExpr(
        "manager_id",
        *_NAME_EXPRS,
        *_STANDING_EXPRS,
        "entry.transactions_event",
        "entry.transactions_total",
    )
    with_league_names = salted_join(
        profiles, get_league_names(leagues), "league_id", "left"
    )
    return fill_defaults(with_league_names).select(MANAGER.columns)


def find_pending_changes(managers: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Find the managers that a reload from `latest_entries` would add, remove or change."""
    standing = F.struct(*_STANDING_COLUMNS)
    fetched = fill_defaults(latest_entries.selectExpr("manager_id", *_STANDING_EXPRS))
    old = get_current_profiles(managers).select("manager_id", standing.alias("old"))
    new = fetched.select("manager_id", standing.alias("new"))
    action = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    diff_cols = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in _STANDING_COLUMNS
    )
    changes = old.join(new, "manager_id", "full").filter(~F.equal_null("old", "new"))
    return changes.select("manager_id", action.alias("action"), *diff_cols)


def build_profile_versions(valid_entries: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per run of consecutive fetches with the same team name and first league."""
    profile = F.struct(
        F.coalesce("entry.name", F.lit("")).alias("team_name"),
        F.col("first_league").alias("league_id"),
    )
    snapshots = valid_entries.select(
        "manager_id", *FETCH_ORDER, profile.alias("profile")
    ).distinct()
    fetches = with_preceding_values(
        snapshots, ["manager_id"], FETCH_ORDER, {"before": F.col("profile")}
    )

    # Each boundary closes the version opened by the previous boundary. A sentinel boundary with a
    # null timestamp follows each manager's final fetch.
    changes = fetches.filter(~F.equal_null("profile", "before")).drop("before", "seq")
    sentinels = fetches.groupBy("manager_id").agg((F.count("*") + 1).alias("position"))
    boundaries = union_by_name([changes, sentinels]).withColumnRenamed(
        "position", "fetch_number"
    )
    version_start = F.struct("profile", "fetched_at", "fetch_number")
    versions = with_preceding_values(
        boundaries, ["manager_id"], ["fetch_number"], {"run": version_start}
    )
    return versions.filter(F.isnotnull("run")).selectExpr(
        "manager_id",
        "position - 1 AS version",
        "run.profile.*",
        "run.fetched_at AS valid_from",
        "fetched_at AS valid_to",
        "fetch_number - run.fetch_number AS fetches",
    )

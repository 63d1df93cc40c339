"""Build manifests of the API requests that the fetcher must make for a refresh or onboarding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import gameweek_series, is_within_horizon
from touchline.functions.lists import coalesce_array
from touchline.operators.frames import union_by_name
from touchline.operators.registry import get_registered_manager_ids

# API endpoint path templates, relative to the base URL, and the columns for their placeholders.
_PATH_TEMPLATES = {
    "entry": ("entry/%s/history", "manager_id"),
    "league": ("league/%s/details", "league_id"),
    "picks": ("entry/%s/event/%s", "manager_id", "gameweek"),
    "live": ("event/%s/live", "gameweek"),
}


def _with_path(keys: DataFrame, resource: str) -> DataFrame:
    path = F.format_string(*_PATH_TEMPLATES[resource])
    return keys.withColumns({"resource": F.lit(resource), "path": path})


def compute_fetch_progress(
    resource: str, request_keys: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return each request key's `path`, number of `attempts`, and whether any succeeded (`landed`)."""
    outcomes = attempts.groupBy(request_keys.columns).agg(
        F.count_distinct("seq").alias("attempts"), F.bool_or("landed").alias("landed")
    )
    progress = request_keys.join(outcomes, request_keys.columns, "left")
    return _with_path(progress.na.fill({"attempts": 0, "landed": False}), resource)


def build_fetch_manifest(
    members: DataFrame,
    valid_entries: DataFrame,
    valid_picks: DataFrame,
    valid_live: DataFrame,
    horizon: int,
) -> DataFrame:
    """List requests for a profile per manager, picks per manager and gameweek, and stats per gameweek.

    `landed` indicates whether a valid response already exists. Managers are exploded to gameweeks
    after the last join, so the exploded rows are never shuffled.
    """
    managers = get_registered_manager_ids(members)
    fetched_entries = valid_entries.groupBy("manager_id").agg(
        F.lit(True).alias("landed")
    )
    entries = managers.join(fetched_entries, "manager_id", "left")

    picks_within_horizon = valid_picks.filter(is_within_horizon(horizon))
    fetched_picks = picks_within_horizon.groupBy("manager_id").agg(
        F.collect_set("gameweek").alias("fetched")
    )
    picks = (
        managers.join(fetched_picks, "manager_id", "left")
        .withColumn("gameweek", F.explode(gameweek_series(horizon)))
        .withColumn(
            "landed", F.array_contains(coalesce_array("fetched"), F.col("gameweek"))
        )
    )

    gameweeks = members.sparkSession.range(1, horizon + 1).toDF("gameweek")
    fetched_live = valid_live.groupBy("gameweek").agg(F.lit(True).alias("landed"))
    live = gameweeks.join(fetched_live, "gameweek", "left")

    manifest = union_by_name(
        map(_with_path, (entries, picks, live), ("entry", "picks", "live"))
    )
    return manifest.select(
        "path", "resource", "manager_id", "gameweek", "landed"
    ).na.fill(False)

"""Flatten score history from profile responses, detect gaps, and upsert new rows."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.gameweeks import gameweek_series, is_within_horizon
from touchline.operators.frames import union_by_name, fill_defaults
from touchline.operators.ordering import with_preceding_values, with_row_number
from touchline.operators.registry import get_registered_manager_ids
from touchline.schemas import FETCH_ORDER, MANAGER_HISTORY

OnConflict = Literal["update", "ignore"]

_KEY = list(MANAGER_HISTORY.key)


def extract_history_rows(entries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode history to one row per response and gameweek, placing `passthrough_cols` last.

    If a response repeats a gameweek, the last item is kept. Deduplication happens within each
    response, so flattening needs no shuffle.
    """
    reversed_history = entries.withColumn("history", F.reverse("history"))
    exploded = reversed_history.withColumn(
        "events", lists.fill_nulls_with_zero("history.event")
    ).select(
        "manager_id",
        *passthrough_cols,
        "events",
        F.posexplode("history").alias("at", "item"),
    )
    deduplicated = exploded.filter(
        "array_position(events, events[at]) = at + 1"
    ).selectExpr(
        "item.id AS history_id",
        "item.points",
        "item.total_points",
        "item.event_transfers",
        "item.points_on_bench",
        "manager_id",
        "item.event AS gameweek",
        *passthrough_cols,
    )
    return fill_defaults(deduplicated)


def upsert_history(
    existing: DataFrame, incoming: DataFrame, on_conflict: OnConflict = "update"
) -> DataFrame:
    """Upsert `incoming` into `existing`, returning one row per key with its `action`.

    All existing keys are preserved. Existing duplicates resolve to the row with the most points.
    """
    if on_conflict not in ("update", "ignore"):
        raise ValueError(
            f"on_conflict must be 'update' or 'ignore', not {on_conflict!r}"
        )
    values = F.struct(
        "points", "history_id", "total_points", "event_transfers", "points_on_bench"
    )
    combined = union_by_name(
        [
            existing.select(*_KEY, values.alias("old")),
            incoming.select(*_KEY, values.alias("new")),
        ]
    )
    paired = combined.groupBy(*_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    resolved = (
        F.coalesce("new", "old")
        if on_conflict == "update"
        else F.coalesce("old", "new")
    )
    old = F.col("old")
    action = (
        F.when(old.isNull(), "inserted")
        .when(resolved != old, "updated")
        .otherwise("kept")
    )
    merged = paired.withColumn("winner", resolved).select(
        "winner.*", *_KEY, action.alias("action")
    )
    return merged.select(*MANAGER_HISTORY.columns, "action")


def _compute_gameweek_coverage(history: DataFrame, horizon: int) -> DataFrame:
    """Return each manager's row count and the set of gameweeks covered up to the horizon."""
    return history.groupBy("manager_id").agg(
        F.count("*").alias("history_rows"),
        F.collect_set(F.when(is_within_horizon(horizon), F.col("gameweek"))).alias(
            "covered"
        ),
    )


def missing_gameweeks(
    history: DataFrame, members: DataFrame, horizon: int
) -> DataFrame:
    """Find each gameweek up to the horizon for which a registered manager has no row."""
    missing = F.array_except(gameweek_series(horizon), lists.coalesce_array("covered"))
    coverage = get_registered_manager_ids(members).join(
        _compute_gameweek_coverage(history, horizon), "manager_id", "left"
    )
    return coverage.select("manager_id", F.explode(missing).alias("gameweek"))


def get_backfill_rows(gaps: DataFrame, latest_entries: DataFrame) -> DataFrame:
    """Return the history rows from the latest profiles that fill the given gaps."""
    gaps_by_manager = gaps.groupBy("manager_id").agg(
        F.collect_set("gameweek").alias("wanted")
    )
    candidates = extract_history_rows(
        latest_entries.join(gaps_by_manager, "manager_id"), "wanted"
    )
    return candidates.filter(F.array_contains("wanted", F.col("gameweek"))).drop(
        "wanted"
    )


def find_managers_with_gaps(history: DataFrame, horizon: int) -> DataFrame:
    """Find managers with fewer rows than the horizon, numbered by ascending row count."""
    counts = _compute_gameweek_coverage(history, horizon).drop("covered")
    incomplete = counts.withColumn("shortfall", horizon - F.col("history_rows")).filter(
        "shortfall > 0"
    )
    return with_row_number(incomplete, ["history_rows", "manager_id"], "place")


def summarize_gaps(history: DataFrame, members: DataFrame, horizon: int) -> DataFrame:
    """Return one row counting the incomplete managers that the row-count check flags and misses.

    The check (`find_managers_with_gaps`) misses registered managers who have no rows at all, or
    whose duplicate rows mask a gap.
    """
    registered = get_registered_manager_ids(members).withColumn(
        "registered", F.lit(True)
    )
    all_managers = _compute_gameweek_coverage(history, horizon).join(
        registered, "manager_id", "full"
    )
    is_flagged = F.coalesce(F.col("history_rows") < horizon, F.lit(False))
    is_incomplete = F.col("registered") & (lists.array_length("covered") < horizon)
    return all_managers.agg(
        F.lit(horizon).cast("bigint").alias("gap_horizon"),
        F.count("history_rows").alias("managers"),
        F.count_if(is_flagged).alias("managers_with_gaps"),
        (F.count_if(is_flagged) > 0).alias("has_gap"),
        F.count_if(is_incomplete & ~is_flagged).alias("overlooked"),
    )


def find_score_corrections(valid_entries: DataFrame) -> DataFrame:
    """Find scores that changed between consecutive fetches after their gameweek was closed.

    A gameweek counts as closed if the same response also contains a later one.
    """
    with_max_gameweek = valid_entries.withColumn(
        "newest", F.array_max(lists.fill_nulls_with_zero("history.event"))
    )
    snapshots = extract_history_rows(
        with_max_gameweek, *FETCH_ORDER, "newest"
    ).selectExpr(*_KEY, *FETCH_ORDER, "points", "gameweek < newest AS closed")
    lag_exprs = {"before": F.struct("points", "closed")}
    with_previous = with_preceding_values(
        snapshots.distinct(), _KEY, FETCH_ORDER, lag_exprs
    )
    return with_previous.filter("before.closed AND before.points != points").selectExpr(
        *_KEY,
        "seq",
        "fetched_at",
        "before.points AS old_points",
        "points AS new_points",
    )

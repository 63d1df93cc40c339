"""Flatten fetched squads into picks and merge them into the stored squads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.numbers import or_zero
from touchline.schemas import PLAYER_ALLOCATION

SQUAD_KEY = ["manager_id", "gameweek"]


def _first_flagged_player(flag: str) -> Column:
    return lists.first_item(F.filter("picks", lambda pick: pick[flag])["element"])


def squad_summary_columns() -> list[Column]:
    """Return columns for a fetched squad's `picks` count and ordered, comma-separated `players`."""
    return [
        lists.array_length("players").alias("picks"),
        lists.join_with_commas("players").alias("players"),
    ]


def flatten_picks_responses(valid_picks: DataFrame) -> DataFrame:
    """Flatten each picks response to one row, with captaincy and substitutions (neither is stored)."""
    records = valid_picks.select(
        "seq",
        *SQUAD_KEY,
        *squad_summary_columns(),
        _first_flagged_player("is_captain").alias("captain_id"),
        _first_flagged_player("is_vice_captain").alias("vice_captain_id"),
        lists.array_sum("picks.multiplier").alias("multiplier_sum"),
        lists.array_length("subs").alias("subs"),
    )
    return records.distinct()


def extract_allocation_rows(latest_picks: DataFrame) -> DataFrame:
    """Return one picks table row per pick, including bench players and duplicates."""
    exploded = latest_picks.selectExpr(
        *SQUAD_KEY,
        "inline(arrays_zip(players, positions)) AS (player_id, squad_position)",
    )
    return exploded.na.fill(0).select(PLAYER_ALLOCATION.columns)


def _encode_slot(player: Column | str, position: Column | str) -> Column:
    # Spark compares string arrays using a hash set, but struct arrays pairwise.
    return F.concat_ws(":", or_zero(player), or_zero(position))


def merge_squads(allocation: DataFrame, latest_picks: DataFrame) -> DataFrame:
    """Upsert whole fetched squads into the stored ones, returning the merged `slots` and changes.

    A squad is treated as a set of (player, position) pairs, so its size is bounded by the player
    pool regardless of duplicate rows. An empty fetched squad deletes the stored one. `repeated`
    flags stored squads that contain duplicate pairs.
    """
    stored_slots = F.collect_set(_encode_slot("player_id", "squad_position"))
    fetched_slots = lists.coalesce_array(
        F.array_distinct(F.zip_with("players", "positions", _encode_slot))
    )
    has_duplicates = (F.count("*") > F.size(stored_slots)).alias("repeated")
    stored = allocation.groupBy(*SQUAD_KEY).agg(
        stored_slots.alias("stored"), has_duplicates
    )
    fetched = latest_picks.select(*SQUAD_KEY, fetched_slots.alias("fresh"))

    num_picks = F.col("picks")
    num_retained = F.col("stayed")
    diff = (
        stored.join(fetched, SQUAD_KEY, "full")
        .filter("stored IS NOT NULL OR size(fresh) > 0")
        .withColumn("slots", F.coalesce("fresh", "stored"))
        .withColumn("picks", lists.array_length("slots"))
        .withColumn("stayed", lists.array_length(F.array_intersect("stored", "slots")))
        .withColumns(
            {
                "added": num_picks - num_retained,
                "removed": lists.array_length("stored") - num_retained,
            }
        )
    )
    action = (
        F.when(F.isnull("fresh"), "kept")
        .when(F.isnull("stored"), "inserted")
        .when(num_picks == 0, "deleted")
        .when(F.col("added") + F.col("removed") == 0, "unchanged")
        .otherwise("replaced")
    )
    return diff.select(
        *SQUAD_KEY,
        action.alias("action"),
        "picks",
        "added",
        "removed",
        "slots",
        "repeated",
    )


def explode_merged_squads(merged_squads: DataFrame) -> DataFrame:
    """Explode the output of `merge_squads` into picks table rows."""
    return merged_squads.selectExpr(*SQUAD_KEY, "explode(slots) AS slot").selectExpr(
        "bigint(substring_index(slot, ':', 1)) AS player_id",
        *SQUAD_KEY,
        "bigint(substring_index(slot, ':', -1)) AS squad_position",
    )

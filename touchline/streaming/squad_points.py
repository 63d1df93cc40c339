"""Incrementally update each manager's squad totals as snapshots of player statistics arrive.

A snapshot supersedes the previous one for its gameweek. The delta between the two is applied to
the totals, so a batch reads only the picks of the gameweeks that changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.frames import union_by_name
from touchline.operators.picks import SQUAD_KEY
from touchline.operators.players import (
    SQUAD_MEASURES,
    join_player_week,
    flatten_live_responses,
)
from touchline.plans.intake import normalize_responses, quarantine_and_get_latest
from touchline.schemas import PLAYER_ALLOCATION, define_table
from touchline.session import run_concurrently, materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import LIVE
from touchline.sources.responses import get_latest_records
from touchline.sources.warehouse import Transaction, Warehouse
from touchline.streaming.runner import start_stream, stream_decoded

_MEASURES_DDL = ", ".join(f"{measure} bigint" for measure in SQUAD_MEASURES)

LIVE_SQUAD_POINTS = define_table(
    "live_squad_points",
    f"manager_id bigint, weeks bigint, {_MEASURES_DDL}",
    key="manager_id",
)
_COUNTED_SNAPSHOTS = define_table(
    "counted_snapshots",
    "gameweek bigint, fetched_at timestamp, seq bigint",
    key="gameweek",
)
_COUNTED_STATS = define_table(
    "counted_stats", f"player_id bigint, gameweek bigint, {_MEASURES_DDL}"
)
_COUNTED_PICKS = "live_squad_points.picks"


def track_squad_points(
    landing: TableFolder, warehouse: Warehouse, period_seconds: float | None = None
) -> StreamingQuery:
    """Maintain `live_squad_points` from live statistics and the warehouse's picks table."""
    responses = normalize_responses(stream_decoded(landing, LIVE), LIVE)
    return start_stream(
        responses, warehouse, LIVE_SQUAD_POINTS.name, _apply_batch, period_seconds
    )


def _apply_batch(batch: DataFrame, change: Transaction) -> None:
    incoming_df = quarantine_and_get_latest(batch, change)[LIVE]
    processed_df = change.read(_COUNTED_SNAPSHOTS)
    unprocessed_df = incoming_df.join(processed_df, "seq", "left_anti").withColumn(
        "is_new", F.lit(True)
    )
    latest_snapshots = materialize(
        get_latest_records(union_by_name([processed_df, unprocessed_df]), LIVE.key)
    )
    new_snapshots = latest_snapshots.filter("is_new")
    is_changed_week = F.col("gameweek").isin(
        new_snapshots.agg(F.collect_set("gameweek")).first()[0]
    )

    prev_stats = change.read(_COUNTED_STATS)
    totals = change.read(LIVE_SQUAD_POINTS)
    current_stats = union_by_name(
        [prev_stats.filter(~is_changed_week), flatten_live_responses(new_snapshots)]
    )
    run_concurrently(
        change.spark,
        lambda: change.replace(_COUNTED_SNAPSHOTS, latest_snapshots),
        lambda: change.replace(_COUNTED_STATS, current_stats),
    )

    picks_version = change.folders.get(PLAYER_ALLOCATION.name, [])
    if change.notes.get(_COUNTED_PICKS) != picks_version:
        # Another job has written the picks since the last aggregation, so recompute all totals.
        prev_stats, totals, is_changed_week = (
            prev_stats.limit(0),
            totals.limit(0),
            F.lit(True),
        )
        change.notes[_COUNTED_PICKS] = picks_version
    input_dfs = (
        change.read(PLAYER_ALLOCATION),
        prev_stats,
        change.read(_COUNTED_STATS),
    )
    deltas = _compute_squad_deltas(*(df.filter(is_changed_week) for df in input_dfs))
    sum_exprs = (F.sum(column).alias(column) for column in ("weeks", *SQUAD_MEASURES))
    updated_totals = (
        union_by_name([totals, deltas]).groupBy("manager_id").agg(*sum_exprs)
    )
    change.replace(LIVE_SQUAD_POINTS, updated_totals.filter("weeks > 0"))


def _compute_squad_deltas(
    allocation: DataFrame, prev_stats: DataFrame, current_stats: DataFrame
) -> DataFrame:
    """Return each squad's change in measures and week count between two versions of the statistics."""
    sign = F.col("sign")
    signed_stats = union_by_name(
        [
            prev_stats.withColumn("sign", F.lit(-1)),
            current_stats.withColumn("sign", F.lit(1)),
        ]
    )
    return (
        join_player_week(allocation, signed_stats)
        .groupBy(*SQUAD_KEY)
        .agg(
            F.expr("(min(sign) + max(sign)) DIV 2").alias("weeks"),
            *(
                F.sum(sign * F.col(measure)).alias(measure)
                for measure in SQUAD_MEASURES
            ),
        )
    )

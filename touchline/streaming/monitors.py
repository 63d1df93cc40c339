"""Small status tables built by streaming aggregations and overwritten after every batch.

Their size is bounded by the calendar: one row per gameweek, or per resource and refresh period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.numbers import or_zero
from touchline.operators.calendar import play_state
from touchline.operators.frames import union_by_name
from touchline.schemas import REFRESH_SECONDS, Table, define_table
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, FIXTURES, PICKS
from touchline.sources.responses import select_valid
from touchline.sources.warehouse import Transaction, Warehouse
from touchline.streaming.runner import start_stream, stream_decoded

PLAY_STATE = define_table(
    "play_state",
    """gameweek bigint, in_progress boolean, first_live_at timestamp, last_live_at timestamp,
    last_polled_at timestamp""",
    key="gameweek",
)
FETCH_HEALTH = define_table(
    "fetch_health",
    """resource string, period_start timestamp, fetches bigint, no_answer bigint,
    http_errors bigint, empty_bodies bigint, body_bytes bigint""",
    key="resource period_start",
)


def _start_complete_mode_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    period_seconds: float | None,
) -> StreamingQuery:
    def apply_batch(batch: DataFrame, change: Transaction) -> None:
        change.replace(table, batch)

    return start_stream(
        aggregated_df, warehouse, table.name, apply_batch, period_seconds, "complete"
    )


def track_play(
    landing: TableFolder, warehouse: Warehouse, period_seconds: float | None = None
) -> StreamingQuery:
    """Maintain `play_state`, which records whether each gameweek is in progress."""
    polls = select_valid(stream_decoded(landing, FIXTURES), FIXTURES)
    return _start_complete_mode_stream(
        play_state(polls), warehouse, PLAY_STATE, period_seconds
    )


def track_fetch_health(
    landing: TableFolder, warehouse: Warehouse, period_seconds: float | None = None
) -> StreamingQuery:
    """Maintain `fetch_health`, which counts failed profile and picks fetches per refresh period.

    A row may be redelivered at any time, so the deduplication state retains every sequence number.
    That state holds only the deduplication key and is partitioned across the cluster by it.
    """
    status = F.col("status")
    body_bytes = F.col("body_bytes")
    fetches = union_by_name(
        landing.stream(resource.table).select(
            F.lit(resource.name).alias("resource"),
            "seq",
            "fetched_at",
            status,
            or_zero(F.octet_length("body")).alias("body_bytes"),
        )
        for resource in (ENTRIES, PICKS)
    )
    health_metrics = (
        fetches.dropDuplicates(["resource", "seq"])
        .groupBy("resource", F.window("fetched_at", f"{REFRESH_SECONDS} seconds"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(status.isNull()).alias("no_answer"),
            F.count_if(status != 200).alias("http_errors"),
            F.count_if((status == 200) & (body_bytes == 0)).alias("empty_bodies"),
            F.sum(body_bytes).alias("body_bytes"),
        )
        .withColumn("period_start", F.col("window.start"))
    )
    return _start_complete_mode_stream(
        health_metrics, warehouse, FETCH_HEALTH, period_seconds
    )

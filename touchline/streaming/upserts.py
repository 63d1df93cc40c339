"""Streaming upserts into tables that hold the most recently fetched record for each key.

The table itself is the state. There is no watermark, so corrections apply regardless of gameweek
age or arrival order. Each batch only appends its own latest record per key. The warehouse merges
these with older rows on read and compacts them periodically.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.history import extract_history_rows
from touchline.operators.picks import SQUAD_KEY, squad_summary_columns
from touchline.plans.intake import (
    quarantine_invalid,
    normalize_responses,
    quarantine_and_get_latest,
)
from touchline.schemas import FETCH_ORDER, MANAGER_HISTORY, define_table
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import ENTRIES, PICKS
from touchline.sources.responses import get_latest_records
from touchline.sources.warehouse import Transaction, Warehouse
from touchline.streaming.runner import start_stream, stream_decoded

LATEST_SQUADS = define_table(
    "latest_squads",
    """manager_id bigint, gameweek bigint, seq bigint, fetched_at timestamp, picks bigint,
    players string""",
    key="manager_id gameweek",
    newest_wins=True,
)
LATEST_HISTORY = define_table(
    "latest_history",
    f"{MANAGER_HISTORY.ddl}, seq bigint, fetched_at timestamp",
    key="manager_id gameweek",
    newest_wins=True,
)


def track_squads(
    landing: TableFolder, warehouse: Warehouse, period_seconds: float | None = None
) -> StreamingQuery:
    """Upsert the latest valid squad for each manager and gameweek into `latest_squads`."""

    def apply_batch(batch: DataFrame, change: Transaction) -> None:
        squads = quarantine_and_get_latest(batch, change)[PICKS]
        change.append(
            LATEST_SQUADS,
            squads.select(*SQUAD_KEY, *FETCH_ORDER, *squad_summary_columns()),
        )

    responses = normalize_responses(stream_decoded(landing, PICKS), PICKS)
    return start_stream(
        responses, warehouse, LATEST_SQUADS.name, apply_batch, period_seconds
    )


def track_history(
    landing: TableFolder, warehouse: Warehouse, period_seconds: float | None = None
) -> StreamingQuery:
    """Upsert the latest score for each manager and gameweek into `latest_history`.

    All valid profile responses are used, not just a manager's latest, so a gameweek is retained
    even when newer responses omit it.
    """

    def apply_batch(batch: DataFrame, change: Transaction) -> None:
        batch = materialize(batch)
        quarantine_invalid(batch, change)
        entries = batch.filter("reason IS NULL").select(
            "manager_id", *FETCH_ORDER, "entry.history"
        )
        scores = extract_history_rows(entries, *FETCH_ORDER)
        change.append(LATEST_HISTORY, get_latest_records(scores, LATEST_HISTORY.key))

    responses = normalize_responses(stream_decoded(landing, ENTRIES), ENTRIES)
    return start_stream(
        responses, warehouse, LATEST_HISTORY.name, apply_batch, period_seconds
    )

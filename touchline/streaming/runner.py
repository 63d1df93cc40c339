"""Write streams to the warehouse with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.session import temporary_steps
from touchline.sources.folder import TableFolder
from touchline.sources.resources import Resource
from touchline.sources.responses import decode
from touchline.sources.warehouse import Transaction, Warehouse, WriteConflict

StreamJob = Callable[[TableFolder, Warehouse, float | None], StreamingQuery]

_MAX_RETRIES = 4


def stream_decoded(landing: TableFolder, resource: Resource) -> DataFrame:
    """Return a streaming DataFrame of the resource's decoded responses."""
    return decode(landing.stream(resource.table), resource)


def commit_with_retry(
    warehouse: Warehouse, apply_writes: Callable[[Transaction], None]
) -> Transaction:
    """Run and commit a transaction, retrying against the latest version on a write conflict."""

    def try_commit() -> Transaction:
        with temporary_steps(warehouse.spark), warehouse.change() as change:
            apply_writes(change)
        return change

    for _ in range(_MAX_RETRIES):
        with suppress(WriteConflict):
            return try_commit()
    return try_commit()


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, Transaction], None],
    period_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger a batch every `period_seconds` or, if None, process all available input and stop.

    The batch ID is committed atomically with the batch's writes. Spark can replay the last batch
    after a restart, and the ID shows whether it has already been applied. The stream's checkpoint
    is stored inside the warehouse so that the two stay in sync.
    """
    last_batch_key = f"batch.{name}"

    def apply_idempotently(
        batch: DataFrame, batch_id: int, change: Transaction
    ) -> None:
        if batch_id > change.notes.get(last_batch_key, -1):
            apply_batch(batch, change)
            change.notes[last_batch_key] = batch_id
        else:
            # Stateful operators save their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        commit_with_retry(warehouse, partial(apply_idempotently, batch, batch_id))

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
    )
    if period_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{period_seconds} seconds").start()

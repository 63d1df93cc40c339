"""Ingestion for every load: parse responses once, quarantine failures and deduplicate the rest."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.calendar import Calendar
from touchline.operators.frames import union_by_name
from touchline.schemas import FETCH_ORDER, QUARANTINE, define_table
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import (
    ALL_RESOURCES,
    FIXTURES,
    REQUEST_COLUMNS,
    Resource,
)
from touchline.sources.responses import get_latest_records, read_decoded
from touchline.sources.warehouse import Transaction, Warehouse

REQUEST_KEY = ["resource", *REQUEST_COLUMNS]
BITMAP_WORDS_PER_PASS = 1_000_000

COMPACTED_RESPONSES = define_table(
    "compacted_responses",
    """resource string, seq bigint, manager_id bigint, league_id bigint, gameweek bigint,
    fetched_at timestamp, versions bigint, body_bytes bigint, body string""",
    key="resource seq",
)


@dataclass(frozen=True)
class LatestResponses:
    """The latest valid response per request key, indexed by resource."""

    read: Callable[[Resource], DataFrame]

    def __getitem__(self, resource: Resource) -> DataFrame:
        return self.read(resource)

    def calendar(self) -> Calendar:
        return Calendar.of(self[FIXTURES])


def of_resource(responses: DataFrame, resource: Resource) -> DataFrame:
    """Select one resource's request key, fetch order and payload from normalized responses."""
    resource_rows = responses.filter(F.col("resource") == resource.name)
    return resource_rows.select(*resource.key, *FETCH_ORDER, f"{resource.name}.*")


def _with_resource_columns(df: DataFrame, resource: Resource) -> DataFrame:
    """Add the resource name, and fill the request columns it does not use with nulls."""
    null_columns = (
        f"bigint(NULL) AS {name}"
        for name in REQUEST_COLUMNS
        if name not in resource.key
    )
    return df.selectExpr("*", f"'{resource.name}' AS resource", *null_columns)


def normalize_responses(decoded: DataFrame, resource: Resource) -> DataFrame:
    """Project decoded responses onto a common schema so that resources can be unioned.

    Invalid responses keep their raw body. Valid responses keep their parsed payload in a struct
    column named after the resource.
    """
    return _with_resource_columns(decoded, resource).selectExpr(
        *REQUEST_KEY,
        *FETCH_ORDER,
        "status",
        "reason",
        "if(reason IS NULL, NULL, body) AS body",
        f"if(reason IS NULL, struct({', '.join(resource.stored)}), NULL) AS {resource.name}",
    )


def _read_normalized_responses(
    landing: TableFolder, resources: Iterable[Resource]
) -> DataFrame:
    return union_by_name(
        normalize_responses(read_decoded(landing, resource), resource)
        for resource in resources
    )


def quarantine_invalid(responses: DataFrame, txn: Transaction) -> None:
    """Append invalid normalized responses to the quarantine table, skipping duplicates."""
    failures = responses.filter("reason IS NOT NULL").selectExpr(*QUARANTINE.columns)
    txn.append_missing(QUARANTINE, failures.distinct())


def deduplicate_responses(
    responses: DataFrame, every_row_of: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest valid response per request key and one copy of each invalid response.

    Expects normalized responses. A single aggregation handles both cases: valid responses are
    grouped by request key, while invalid ones are also grouped by `seq`, which removes only
    duplicate deliveries. Resources in `every_row_of` are likewise grouped by `seq`. The output is
    partitioned by resource for partition pruning, and its files are in gameweek order.
    """
    keep_all_versions = F.isnotnull("reason") | F.col("resource").isin(*every_row_of)
    keyed = responses.withColumn("own_seq", F.when(keep_all_versions, F.col("seq")))
    dedup_keys = ["resource", "gameweek", "manager_id", "league_id", "own_seq"]
    return materialize(get_latest_records(keyed, dedup_keys), partition_by=["resource"])


def quarantine_and_get_latest(
    responses: DataFrame, txn: Transaction
) -> LatestResponses:
    """Quarantine invalid normalized responses and return the latest valid ones."""
    deduplicated = deduplicate_responses(responses)
    txn.append_missing(QUARANTINE, deduplicated.filter("reason IS NOT NULL"))
    return LatestResponses(partial(of_resource, deduplicated.filter("reason IS NULL")))


def take_in(
    landing: TableFolder, txn: Transaction, *resources: Resource
) -> LatestResponses:
    """Ingest `resources` in one pass: quarantine failures and return the latest valid responses."""
    return quarantine_and_get_latest(
        _read_normalized_responses(landing, resources), txn
    )


def quarantine_failures(landing: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Quarantine each invalid response with its body and reason; return the quarantine table."""
    with warehouse.change() as txn:
        quarantine_invalid(_read_normalized_responses(landing, ALL_RESOURCES), txn)
    return txn.read(QUARANTINE)


def compact_responses(
    landing: TableFolder,
    warehouse: Warehouse,
    words_per_pass: int = BITMAP_WORDS_PER_PASS,
) -> DataFrame:
    """Write the latest valid response per request key, with its raw body, to a single table.

    The latest versions are selected on a narrow projection, and a bitmap of their sequence numbers
    filters the scan. Only the selected bodies are shuffled to remove duplicate deliveries.
    """
    latest_versions = materialize(
        _read_normalized_responses(landing, ALL_RESOURCES)
        .filter("reason IS NULL")
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max(F.struct(*FETCH_ORDER)).alias("newest"),
            F.count_distinct("seq").alias("versions"),
        )
        .select(*REQUEST_KEY, "newest.*", "versions")
    )
    raw_responses = union_by_name(
        _with_resource_columns(landing.read(r.table), r) for r in ALL_RESOURCES
    )
    ok_responses = raw_responses.filter("status = 200").select(
        "resource", "seq", "body"
    )
    compacted_batches = (
        batch.dropDuplicates(["resource", "seq"])
        .join(latest_versions.filter(in_seq_range), ["resource", "seq"])
        .withColumn("body_bytes", F.octet_length("body"))
        for in_seq_range, batch in _filter_by_bitmap(
            ok_responses, latest_versions, words_per_pass
        )
    )
    with warehouse.change() as txn:
        txn.replace(COMPACTED_RESPONSES, *compacted_batches)
    return txn.read(COMPACTED_RESPONSES)


def _filter_by_bitmap(
    responses: DataFrame, latest_versions: DataFrame, words_per_pass: int
) -> Iterator[tuple[Column, DataFrame]]:
    """Yield a predicate for each `seq` range and its responses that match `latest_versions`.

    A broadcast semi join on a bitmap avoids shuffling the responses. Each range covers at most
    roughly `words_per_pass` bitmap words, which bounds the broadcast size. Files hold contiguous
    sequence numbers, so each pass skips nearly all files belonging to other ranges.
    """
    word_start = F.expr("seq & ~63")
    bit_mask = F.expr("shiftleft(1L, int(seq & 63))")
    by_word = latest_versions.groupBy(
        F.col("resource").alias("owner"), word_start.alias("word")
    )
    bitmap = materialize(by_word.agg(F.bit_or(bit_mask).alias("bits")))
    num_passes = -(-bitmap.count() // words_per_pass)
    quantiles = [i / num_passes for i in range(1, num_passes)]
    split_points = (
        quantiles
        and bitmap.agg(
            F.percentile_approx("word", quantiles, 100 * num_passes)
        ).first()[0]
    )

    join_condition = F.expr("resource = owner") & (word_start == F.col("word"))
    join_condition &= bit_mask.bitwiseAND(F.col("bits")) != 0
    for start, end in pairwise(sorted({-(2**63), *split_points, 2**63})):
        bitmap_slice = F.broadcast(bitmap.filter(F.col("word").between(start, end - 1)))
        in_seq_range = F.col("seq").between(start, end - 1)
        yield in_seq_range, responses.filter(in_seq_range).join(
            bitmap_slice, join_condition, "left_semi"
        )

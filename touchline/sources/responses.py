"""Decode and validate API responses, and select the latest valid response per request key.

A response is valid if its status is 200 and its body matches the resource's schema; a profile must
also reference a league. Responses are ordered by fetch time, then by ingestion sequence (`seq`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import FETCH_ORDER
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.resources import Resource

MAX_BROADCAST_KEYS = 1_000_000


def decode(responses_df: DataFrame, resource: Resource) -> DataFrame:
    """Add the parsed fields, derived columns and a rejection `reason` (null for valid responses)."""
    # Predicate pushdown inlines projected expressions into each filter, which would parse every
    # body several times. These filters cannot be pushed below a generator, so it is parsed once.
    parsed_df = responses_df.withColumn(
        "document", F.explode(F.array(resource.document))
    )
    flattened_df = parsed_df.selectExpr("*", "document.*").selectExpr(
        "*", *resource.shortcuts
    )
    return flattened_df.withColumn("reason", resource.reason).drop("document")


def read_decoded(
    landing: TableFolder, resource: Resource, needed: DataFrame | None = None
) -> DataFrame:
    """Read and decode a resource's responses, optionally filtered to the keys in `needed`.

    The key count only affects when the filter is applied. If the keys can be broadcast, filtering
    first avoids parsing unneeded responses. Otherwise, parsing every body before the join is
    cheaper than shuffling the raw bodies.
    """
    responses_df = landing.read_spread(resource.table)
    if needed is None:
        return decode(responses_df, resource)
    keys_df = needed.select(resource.key).distinct()
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        return decode(responses_df.join(F.broadcast(keys_df), resource.key), resource)
    return decode(responses_df, resource).join(materialize(keys_df), resource.key)


def select_valid(decoded_df: DataFrame, resource: Resource, *columns: str) -> DataFrame:
    """Select the key, fetch order and `columns` (default: `resource.stored`) of valid responses."""
    valid_df = decoded_df.filter(F.col("reason").isNull())
    return valid_df.select(*resource.key, *FETCH_ORDER, *(columns or resource.stored))


def get_latest_records(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the most recently fetched record for each key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns_sql = ", ".join(
        column for column in df.columns if column not in key_columns
    )
    latest_record = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(FETCH_ORDER)})) AS newest"
    )
    return (
        df.groupBy(*key_columns).agg(latest_record).selectExpr(*key_columns, "newest.*")
    )


def read_valid(
    landing: TableFolder,
    resource: Resource,
    *columns: str,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Read all valid responses, including older versions and duplicate deliveries."""
    return select_valid(read_decoded(landing, resource, needed), resource, *columns)


def read_latest(
    landing: TableFolder,
    resource: Resource,
    *columns: str,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Read the latest valid response for each request key, ignoring newer invalid responses."""
    return get_latest_records(
        read_valid(landing, resource, *columns, needed=needed), resource.key
    )

"""Find near-duplicate squads and frequently co-occurring player pairs."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil, comb

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.operators.cooccurrence import count_cooccurrences
from touchline.operators.skew import fan_out_join, salted_join
from touchline.operators.squads import (
    get_current_picks,
    filter_filled_slots,
    collect_squads,
)
from touchline.schemas import EMPTY_SLOT, STARTERS
from touchline.session import materialize

_SIGNATURE_LENGTH = 6
_SIGNATURES_PER_SET = 128


def find_frequent_player_pairs(
    allocation: DataFrame, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Compute support and lift for pairs in at least two squads and `min_support` of all squads."""
    # Append the empty slot to every squad as a sentinel, so the same pass also counts the squads.
    squads = collect_squads(allocation).select(
        F.array_append("players", EMPTY_SLOT).alias("players")
    )
    counts = materialize(count_cooccurrences(squads, "players", "players"))
    player_counts = counts.filter("a = b").select("a", "rows")
    total_squads = (
        player_counts.filter(F.col("a") == EMPTY_SLOT).select("rows").scalar()
    )

    pair_count = F.col("squads")
    lift = (
        pair_count.cast("double") * total_squads / F.expr("double(squads_a) * squads_b")
    )
    pairs = counts.filter(f"a < b AND {EMPTY_SLOT} NOT IN (a, b)")
    return (
        pairs.toDF("player_a", "player_b", "squads")
        .filter(pair_count >= 2)
        .filter(
            pair_count * min_support.denominator >= total_squads * min_support.numerator
        )
        .join(player_counts.toDF("player_a", "squads_a"), "player_a")
        .join(player_counts.toDF("player_b", "squads_b"), "player_b")
        .withColumn("lift", lift)
        .select("player_a", "player_b", "squads", "squads_a", "squads_b", "lift")
    )


def similar_squads(
    allocation: DataFrame,
    threshold: Fraction = Fraction(3, 4),
    min_players: int = STARTERS,
) -> DataFrame:
    """Find manager pairs whose current squads have a Jaccard similarity of at least `threshold`.

    Identical squads are deduplicated first, so a widely copied squad is compared only once.
    Matches are then expanded back to manager pairs.
    """
    picks = filter_filled_slots(get_current_picks(allocation))
    players_by_frequency = F.sort_array(F.collect_set(F.struct("count", "player_id")))[
        "player_id"
    ]
    squads = materialize(
        picks.join(picks.groupBy("player_id").count(), "player_id")
        .groupBy("manager_id")
        .agg(players_by_frequency.alias("items"))
        .filter(F.size("items") >= min_players)
    )
    distinct_squads = materialize(
        squads.groupBy("items").agg(
            F.min("manager_id").alias("id"), F.count("*").alias("copies")
        )
    )
    managers = materialize(
        salted_join(squads, distinct_squads, "items").select("id", "manager_id")
    )

    exact_matches = distinct_squads.filter("copies > 1").selectExpr(
        "id AS a", "id AS b", "bigint(size(items)) AS shared", "1D AS similarity"
    )
    matches = find_similar_sets(
        distinct_squads.select("id", "items"), threshold
    ).unionByName(exact_matches)
    left_expanded = materialize(
        fan_out_join(managers.toDF("a", "one"), materialize(matches), ["a"])
    )
    pairs = fan_out_join(left_expanded, managers.toDF("b", "other"), ["b"])
    return pairs.filter("a != b OR one < other").selectExpr(
        "least(one, other) AS manager_a",
        "greatest(one, other) AS manager_b",
        "shared",
        "similarity",
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs (a, b) of sets (id, items) with a Jaccard similarity of at least `threshold`.

    Items must be sorted in the same global order in every set, ideally by ascending frequency.
    """
    overlap = lists.array_length(F.array_intersect("items_a", "items_b"))
    union_size = F.size("items_a") + F.size("items_b") - overlap
    return (
        generate_candidate_pairs(sets, threshold)
        .distinct()
        .join(sets.toDF("a", "items_a"), "a")
        .join(sets.toDF("b", "items_b"), "b")
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            "a",
            "b",
            overlap.alias("shared"),
            (overlap / union_size).alias("similarity"),
        )
    )


def generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate a superset of the pairs (a, b) that meet `threshold`, possibly with duplicates.

    Uses prefix filtering: if two sets share t items, the first k of these lie within the first
    (size - t + k) items of both. Each set gets a signature for every k-combination of that prefix,
    and only sets that share a signature are paired. With k = 6, unrelated squads rarely collide,
    even though there are only a few hundred players. The many variants of a popular squad do
    collide, and are joined in blocks.
    """
    sizes = sets.agg(F.collect_set(F.size("items"))).first()[0]
    plan = [row for size in sizes for row in _plan_signatures(size, sizes, threshold)]
    schema = pa.schema(
        {"size": pa.int32(), "larger": pa.bool_(), "places": pa.list_(pa.int32())}
    )
    # Safe to broadcast: a few hundred rows per distinct size, regardless of the number of sets.
    plan_df = F.broadcast(
        sets.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))
    )

    signature_items = (
        F.get("items", F.get("places", i)) for i in range(_SIGNATURE_LENGTH)
    )
    signatures = (
        sets.withColumn("size", F.size("items"))
        .join(plan_df, "size")
        .select("larger", F.xxhash64(*signature_items).alias("signature"), "size", "id")
    )
    smaller = signatures.filter("NOT larger").selectExpr(
        "signature", "size AS size_a", "id AS a"
    )
    larger = signatures.filter("larger").selectExpr(
        "signature", "size AS size_b", "id AS b"
    )
    candidates = fan_out_join(smaller, larger, ["signature"])
    return candidates.filter("(size_a, a) < (size_b, b)").select("a", "b")


def _choose_signature_length(size: int, threshold: Fraction) -> int:
    """Return the largest k within the signature limit, given the `size` of a pair's larger set."""
    min_overlap = ceil(threshold * size)
    lengths = range(1, min(_SIGNATURE_LENGTH, min_overlap) + 1)
    valid_lengths = [
        k for k in lengths if comb(size - min_overlap + k, k) <= _SIGNATURES_PER_SET
    ]
    return max(valid_lengths, default=1)


def _plan_signatures(
    size: int, sizes: Sequence[int], threshold: Fraction
) -> Iterator[dict]:
    """Yield the item indices of a set's signatures, as both the larger and smaller of a pair."""
    for is_larger in (True, False):
        prefixes = set()
        for other_size in sizes:
            min_size, max_size = (other_size, size) if is_larger else (size, other_size)
            if threshold * max_size <= min_size <= max_size:
                min_overlap = ceil(threshold * (min_size + max_size) / (1 + threshold))
                length = _choose_signature_length(max_size, threshold)
                prefixes.add((size - min_overlap + length, length))
        index_combinations = {
            c for end, length in prefixes for c in combinations(range(end), length)
        }
        for indices in sorted(index_combinations):
            yield {"size": size, "larger": is_larger, "places": indices}

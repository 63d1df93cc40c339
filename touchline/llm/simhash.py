"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

When split into blocks, two fingerprints that differ in at most k bits match on all but k blocks
(Manku, Jain and Das Sarma, 2007). Each combination of all but k blocks is therefore a join key, and
only fingerprints that share a key are compared. Fingerprints are deduplicated first, and the
blocking has no false negatives.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.documents import (
    NULL_ID,
    join_results,
    document_key,
    unique_column_name,
    document_text,
)
from touchline.llm.workers import configure_executors
from touchline.operators.frames import union_by_name
from touchline.operators.graphs import connected_components
from touchline.operators.skew import salted_join
from touchline.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets up to the first size are compared with a self-join, and up to the second within a single
# task. Larger buckets are split again.
MAX_SELF_JOIN_BUCKET_SIZE = 16
MAX_BUCKET_SIZE = 4096

_BITS = 64
_MAX_SPARE_BLOCKS = 4
_BUCKET_KEYS = ["mask", "block"]
_HASH_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each document's `fingerprint` and the `component_id` of its near-duplicate group.

    A fingerprint is a signed integer with the bits that are set in over half of the XXH64 hashes of
    the text's shingles. Words are split on ASCII whitespace, with A to Z lowercased. A text with
    fewer than `shingle_words` words is treated as one shingle.

    Fingerprints that differ in at most `max_distance` bits share an edge, and each group is a
    connected component. Its id is the smallest `doc_id` in it, or null if all are null.

    Null or blank text has fingerprint 0, which is matched like any other, and long text is not
    truncated. Duplicate rows each get their document's result. See `documents` for duplicate ids
    and for column name collisions.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    groups = salted_join(
        fingerprints, _find_representatives(fingerprints, max_distance), "fingerprint"
    )
    component_id = F.nullif(F.col("leader.id"), F.lit(NULL_ID)).alias("component_id")
    return join_results(
        docs, document_key(), groups.select("key", "fingerprint", component_id)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` group, choosing one with the smallest id.

    Ties between rows with the same id and text are broken by the smallest string representation of
    the other columns.
    """
    representatives = _find_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    ).select("leader.*")
    join_keys = {
        unique_column_name(docs, field): document_key()[field]
        for field in representatives.columns
    }
    rank_column = unique_column_name(docs, "copy")
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    # Spark drops duplicates map-side before the shuffle, and the join reuses the partitioning.
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(rank_column)
    )
    ranked = docs.withColumns(join_keys | {rank_column: tiebreaker}).withColumn(
        rank_column, row_number
    )
    deduplicated = ranked.filter(F.col(rank_column) == 1).join(
        representatives.distinct().toDF(*join_keys), list(join_keys)
    )
    return deduplicated.drop(*join_keys, rank_column)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the `key` and `fingerprint` of each document."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_compute_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    configure_executors(docs.sparkSession)
    fingerprint = simhash(document_text().cast("binary")).alias("fingerprint")
    return materialize(docs.select(document_key().alias("key"), fingerprint).distinct())


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to the key of its group's representative, as `leader`."""
    sort_key = F.struct((F.col("key.id") == NULL_ID).alias("has_no_id"), "key")
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
    )

    components = connected_components(
        find_near_duplicate_edges(vertices.select("fingerprint"), max_distance)
    )
    members = materialize(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = members.groupBy("component").agg(F.min("claim").alias("winner"))
    assignments = salted_join(members, representatives, "component").select(
        "fingerprint", "winner"
    )
    return vertices.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("winner.key", "claim.key").alias("leader")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_self_join_size: int = MAX_SELF_JOIN_BUCKET_SIZE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (a, b) that yield the same components as all pairs within `max_distance`.

    `fingerprints` must be distinct. A bucket holds those with the same `block` of bits under a
    `mask`. A large bucket emits only a spanning forest of its matching pairs. A bucket too large
    for one task is split again the same way, on the bits in which its members still differ.
    """
    configure_executors(fingerprints.sparkSession)
    masks = F.lit(_initial_masks(fingerprints.count(), max_distance)).cast(
        "array<bigint>"
    )
    members = fingerprints.withColumn("masks", masks)
    edges = []
    while True:
        entries = members.select("fingerprint", F.explode("masks").alias("mask"))
        entries = entries.withColumn(
            "block", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        # Splitting different buckets can produce the same sub-bucket.
        entries = entries.distinct() if edges else entries
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        buckets = entries.groupBy(_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        candidates = materialize(
            entries.join(materialize(buckets.filter("size > 1")), _BUCKET_KEYS)
        )

        size = F.col("size")
        too_large = (size > max_bucket_size) & (F.bit_count("varying") > max_distance)
        edges.append(
            _self_join_buckets(
                candidates.filter((size <= max_self_join_size) & ~too_large),
                max_distance,
            )
        )
        edges.append(
            _build_spanning_forests(
                candidates.filter((size > max_self_join_size) & ~too_large),
                max_distance,
            )
        )
        members = candidates.filter(too_large)
        if members.isEmpty():
            return union_by_name(edges)
        members = members.withColumn("masks", _refine_masks(max_distance))


def _initial_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the join key masks, using the fewest blocks that keep random collisions rare."""
    if not 0 <= max_distance < _BITS - _MAX_SPARE_BLOCKS:
        raise ValueError(
            f"Fingerprints cannot be linked at a distance of {max_distance}"
        )
    for n_key_blocks in range(1, _MAX_SPARE_BLOCKS + 1):
        n_blocks = max_distance + n_key_blocks
        if 2 ** (_BITS * n_key_blocks // n_blocks) >= 4 * n_fingerprints:
            break
    block_masks = [
        sum(1 << bit for bit in range(i, _BITS, n_blocks)) for i in range(n_blocks)
    ]
    key_masks = np.array(
        [sum(subset) for subset in combinations(block_masks, n_key_blocks)], np.uint64
    )
    return key_masks.view(np.int64).tolist()


def _refine_masks(max_distance: int) -> Column:
    """Return k + 1 masks, each extending a bucket's `mask` with one block of its `varying` bits."""
    all_bits = F.expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0)
    n_blocks = max_distance + 1

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block)
        return F.aggregate(
            block_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), extend_mask)


def _self_join_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        entries.selectExpr(*_BUCKET_KEYS, f"fingerprint AS {alias}") for alias in "ab"
    )
    match_condition = f"a < b AND bit_count(a ^ b) <= {max_distance:d}"
    return left.join(right, _BUCKET_KEYS).filter(match_condition).select("a", "b")


def _build_spanning_forests(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return the edges of a spanning forest of each bucket's near-duplicate graph."""

    def build_forest(bucket: pa.Table) -> pa.Table:
        unvisited = bucket["fingerprint"].to_numpy()
        edges = []
        while len(unvisited):
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            while frontier and len(unvisited):
                vertex = frontier.pop()
                is_neighbor = (
                    np.bitwise_count((unvisited ^ vertex).view(np.uint64))
                    <= max_distance
                )
                edges += zip(repeat(vertex), unvisited[is_neighbor])
                frontier.extend(unvisited[is_neighbor])
                unvisited = unvisited[~is_neighbor]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    members = entries.select(*_BUCKET_KEYS, "fingerprint")
    return members.groupBy(_BUCKET_KEYS).applyInArrow(
        build_forest, "a bigint, b bigint"
    )

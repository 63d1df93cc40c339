"""Remove duplicate passages across the corpus, keeping the first occurrence of each.

Each fixed-size word window gets a Rabin-Karp hash. Windows are shuffled by hash to mark all but the
first occurrence as duplicates, which are then shuffled by document and merged into maximal
intervals. Each batch is deduplicated map-side, so the hashes of a very common passage are emitted
only once per batch.

Windows are treated as equal if their 64-bit hashes match and a second hash routes them to the same
group. With a single-hop route, the probability that a window collides with one of the million
others in its group is about 1 in 10^13. Each additional hop multiplies that by its fan-out.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.llm.documents import (
    join_results,
    evaluate_once,
    document_key,
    find_duplicate_ids,
    unique_column_name,
    document_text,
)
from touchline.llm.intervals import merge_intervals
from touchline.llm.parcels import MAX_FAN_OUT, Route, unpack
from touchline.llm.ragged import dictionary_encode_words
from touchline.llm.workers import configure_executors
from touchline.session import materialize, get_shuffle_task_count

WINDOW_WORDS = 20

# Bytes of text whose windows one task compares at a time. 6 MB of prose is about a million windows.
GROUP_BYTES = 6 << 20

# Bases of the two rolling hashes: odd constants with well-mixed bits.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

# Records are stored as matrix columns. A location is (id, variant, start), and a window is its hash
# followed by its location.
_LOCATION_FIELD_COUNT = 3
_SHUFFLE_BLOCK_SCHEMA = "address int, windows binary, repeats binary"
_REMOVALS_SCHEMA = (
    "id bigint, variant bigint, removed array<struct<first_word: int, end_word: int>>"
)

_LEADING_SPACE = r"\A[\x20\x09-\x0D]*"
_WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_bytes: int = GROUP_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Add the `removed` word intervals, their total length `n_removed`, and the `kept_text`.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it lies in a
    window that also occurs earlier: in a document with a smaller id, or earlier in the same one.
    Intervals are zero-based and half-open, [`first_word`, `end_word`). `kept_text` omits those
    words and their trailing whitespace. `group_bytes` and `max_fan_out` only tune execution.

    Text that is null, empty or shorter than the window is returned unchanged, and long text is not
    truncated. Duplicate rows count as one document and all get its result. See `documents` for
    null or duplicate ids and for column name collisions.
    """
    configure_executors(docs.sparkSession)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    finder = _DuplicateWindowFinder(
        window, Route.to_groups(-(-text_bytes // group_bytes), max_fan_out)
    )

    flag_column = unique_column_name(docs, "id_is_shared")
    duplicate_ids = find_duplicate_ids(docs).select(
        F.col("id").alias("key"), F.lit(True).alias(flag_column)
    )
    flagged = join_results(docs, document_key()["id"], materialize(duplicate_ids))
    # Every window includes its document key, and a variant of 0 takes no space in a shuffle block.
    variant = F.when(F.col(flag_column), document_key()["variant"]).otherwise(0)
    key = F.struct(document_key()["id"].alias("id"), variant.alias("variant"))

    removals = finder.run(
        flagged.select(key.alias("key"), document_text().alias("text"))
    )
    removed = lists.coalesce_array("removed")
    lengths = F.transform(
        removed, lambda interval: interval["end_word"] - interval["first_word"]
    )
    output_columns = {
        "removed": removed,
        "n_removed": lists.array_sum(lengths),
        "kept_text": remove_word_intervals(F.col("text").cast("string"), removed),
    }
    # Force a sort-merge join instead of a broadcast: the intervals grow with the corpus and are
    # about twenty times larger in memory than on disk.
    with_removals = join_results(flagged, key, materialize(removals).hint("merge"))
    return with_removals.drop(flag_column).withColumns(output_columns)


def remove_word_intervals(text: Column, intervals: Column) -> Column:
    """Remove the words in the sorted `intervals`, and their trailing whitespace, from the text."""

    def select_kept_words(words: Column) -> Column:
        starts = F.array_prepend(intervals["end_word"], 0)
        ends = F.array_append(intervals["first_word"], F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    kept_words = evaluate_once(
        F.regexp_extract_all(text, F.lit(_WORD_AND_SPACE), 0), select_kept_words
    )
    kept_text = F.concat_ws("", F.regexp_extract(text, _LEADING_SPACE, 0), kept_words)
    return F.when(F.size(intervals) > 0, kept_text).otherwise(text)


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Return each window's polynomial hash: the sum of `values[start + n] * base**n` modulo 2**64.

    Each hash comes from a difference of two prefix sums, so its cost is independent of window size.
    """
    n_windows = max(len(values) - window + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return (
        prefix_sums[window : window + n_windows] - prefix_sums[:n_windows]
    ) * _powers(pow(base, -1, 2**64), n_windows)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


@dataclass(frozen=True)
class _DuplicateWindowFinder:
    """Find duplicates by shuffling windows along `route` by hash, then duplicates by document."""

    window: int
    route: Route

    def run(self, texts: DataFrame) -> DataFrame:
        """Return the `key` and `removed` intervals of every document with a duplicate window."""
        # Shuffle block contents depend on the batch, so a retried task must build the same batches.
        blocks = texts.sortWithinPartitions("key").mapInArrow(
            self._send_off, _SHUFFLE_BLOCK_SCHEMA
        )
        for hop in range(1, 2 * self.route.hops):
            blocks = self._relay(blocks, hop)
        merged = self._delivered(blocks).applyInArrow(
            lambda group: self._merge(group), _REMOVALS_SCHEMA
        )
        return merged.select(F.struct("id", "variant").alias("key"), "removed")

    def _delivered(self, blocks: DataFrame) -> GroupedData:
        """Group shuffle blocks by address, partitioning round-robin as groups are evenly sized."""
        n_partitions = min(
            get_shuffle_task_count(blocks.sparkSession), self.route.groups
        )
        return blocks.repartitionById(n_partitions, "address").groupBy("address")

    def _send_off(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_duplicates = unpack([], _LOCATION_FIELD_COUNT)
        for batch in batches:
            source_address = (
                xxhash.xxh3_64_intdigest(str(batch["key"][0]).encode())
                % self.route.groups
            )
            yield from self._settle(
                *self._hashed(batch), empty_duplicates, source_address, hop=0
            ).to_batches()

    def _hashed(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's window records and the first digit of each one's destination address."""
        codes, dictionary = dictionary_encode_words(batch["text"])
        word_bytes = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            codes.values
        ]
        pa.default_memory_pool().release_unused()

        counts = np.maximum(np.diff(codes.offsets) - self.window + 1, 0)
        windows = np.empty((1 + _LOCATION_FIELD_COUNT, counts.sum()), np.int64)
        windows[1] = np.repeat(batch["key"].field("id").to_numpy(), counts)
        windows[2] = np.repeat(batch["key"].field("variant").to_numpy(), counts)
        windows[3] = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        starts = windows[3] + np.repeat(codes.offsets[:-1], counts)
        windows[0] = rolling_hashes(word_hashes, self.window, _HASH_BASES[0])[
            starts
        ].view(np.int64)
        return windows, self.route.digit(
            rolling_hashes(word_hashes, self.window, _HASH_BASES[1])[starts], 0
        )

    def _relay(self, blocks: DataFrame, hop: int) -> DataFrame:
        def forward_group(group: pa.Table) -> pa.Table:
            windows = unpack(
                _iter_payloads(group["windows"]), 1 + _LOCATION_FIELD_COUNT
            )
            duplicates = unpack(_iter_payloads(group["repeats"]), _LOCATION_FIELD_COUNT)
            window_digits = (
                self.route.digit(windows[0], hop) if hop < self.route.hops else None
            )
            return self._settle(
                windows, window_digits, duplicates, group["address"][0].as_py(), hop
            )

        return self._delivered(blocks).applyInArrow(
            forward_group, _SHUFFLE_BLOCK_SCHEMA
        )

    def _settle(
        self,
        windows: np.ndarray,
        window_digits: np.ndarray | None,
        duplicates: np.ndarray,
        source_address: int,
        hop: int,
    ) -> pa.Table:
        """Deduplicate `windows` and build the shuffle blocks for the next hop.

        Known and newly found duplicates are routed by document. First occurrences are forwarded
        only if `window_digits` is given.
        """
        is_first, new_duplicates = _first_occurrences(windows)
        window_blocks = {}
        if window_digits is not None:
            window_blocks = self.route.parcels(
                windows, source_address, window_digits, only=is_first
            )
        duplicates = _deduplicate_records(
            np.concatenate([duplicates, new_duplicates], axis=1)
        )
        document_digits = self.route.digit(
            _document_hashes(duplicates), hop % self.route.hops
        )
        duplicate_blocks = self.route.parcels(
            duplicates, source_address, document_digits
        )

        addresses = sorted({*window_blocks, *duplicate_blocks})
        payloads = (
            pa.array(map(blocks.get, addresses), pa.binary())
            for blocks in (window_blocks, duplicate_blocks)
        )
        columns = [pa.array(addresses, pa.int32()), *payloads]
        return pa.table(columns, ["address", "windows", "repeats"])

    def _merge(self, group: pa.Table) -> pa.Table:
        """Merge the duplicate windows of each document in the group into maximal intervals."""
        duplicates = _deduplicate_records(
            unpack(_iter_payloads(group["repeats"]), _LOCATION_FIELD_COUNT)
        )
        is_new_document = _differs_from_previous(duplicates[:2])
        # Put the document index in the high bits so that intervals never merge across documents.
        starts = (np.cumsum(is_new_document) - 1) << 32 | duplicates[2]
        starts, ends = merge_intervals(starts, starts + self.window)
        bounds = [(bound & 0xFFFFFFFF).astype(np.int32) for bound in (starts, ends)]
        intervals = pa.StructArray.from_arrays(bounds, ["first_word", "end_word"])
        offsets = np.searchsorted(starts >> 32, np.arange(is_new_document.sum() + 1))
        removed = pa.ListArray.from_arrays(offsets, intervals)
        return pa.table(
            [*duplicates[:2, is_new_document], removed], ["id", "variant", "removed"]
        )


def _first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the first window with each hash, and the locations of later occurrences."""
    order = np.argsort(windows[0])
    is_new_hash = _differs_from_previous(windows[:1].take(order, 1))
    candidate_indices = order[~(is_new_hash & np.roll(is_new_hash, -1))]

    sorted_indices = candidate_indices[
        np.lexsort(windows.take(candidate_indices, 1)[::-1])
    ]
    sorted_windows = windows.take(sorted_indices, 1)
    is_duplicate = ~_differs_from_previous(sorted_windows[:1])
    is_first = np.ones(windows.shape[1], bool)
    is_first[sorted_indices[is_duplicate]] = False
    # A duplicate row yields the same window at the same location, which is not a later occurrence.
    return (
        is_first,
        sorted_windows[1:, is_duplicate & _differs_from_previous(sorted_windows)],
    )


def _differs_from_previous(records: np.ndarray) -> np.ndarray:
    differs = np.ones(records.shape[1], bool)
    differs[1:] = (records[:, 1:] != records[:, :-1]).any(axis=0)
    return differs


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    """Sort and deduplicate records, so that copies from duplicate rows are dropped at every hop."""
    sorted_records = records.take(np.lexsort(records[::-1]), 1)
    return sorted_records.compress(_differs_from_previous(sorted_records), 1)


def _document_hashes(locations: np.ndarray) -> np.ndarray:
    mixed = (locations[0] ^ locations[1]).view(np.uint64) * np.uint64(_HASH_BASES[0])
    return (mixed ^ mixed >> 32) * np.uint64(_HASH_BASES[1])


def _iter_payloads(blocks: pa.ChunkedArray) -> Iterator[bytes]:
    return (block.as_py() for block in blocks if block.is_valid)

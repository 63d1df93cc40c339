"""Store a tokenized corpus as wavelet shards that can be searched without decoding them.

The corpus is a single token sequence ordered by document ID. A manifest lists each shard with its
start position. Each task attempt writes to unique file names, and only successful attempts are
committed to the manifest, so task failures and retries are safe.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import or_zero
from touchline.llm.documents import NULL_ID, document_key, document_text
from touchline.llm.pretokens import load_codec
from touchline.llm.ragged import Ragged, lengths_to_offsets
from touchline.llm.wavelet import WaveletShard, write_shard
from touchline.llm.workers import (
    create_file,
    open_file,
    configure_executors,
    broadcast_vocabulary,
)
from touchline.operators.ordering import preceding_rows_window
from touchline.session import materialize, get_shuffle_task_count
from touchline.sources.files import HadoopFileSystem

SHARD_TOKENS = 1 << 23

_MANIFEST_SCHEMA = "path string, start bigint, n_tokens bigint, n_documents bigint"
_TOKENS_PER_BATCH = 1 << 20
_POSITIONS_PER_BIN = 1 << 20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_token_id: int,
    tokens_per_shard: int = SHARD_TOKENS,
) -> "TokenShards":
    """Encode each `text`, append `eos_token_id`, and write documents to a new folder in ID order.

    A shard is closed after the document that brings it to `tokens_per_shard`, so a document never
    spans shards. Null or empty text produces only the EOS token. Duplicate rows are all written,
    null IDs sort first, and rows that share an ID are ordered by a hash of the text.
    Other columns are not read. Empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(docs.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(folder)
    folder, tokenizer = fs.qualified(folder), broadcast_vocabulary(
        spark, tokenizer_file
    )

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            ids = load_codec(tokenizer.value).encode(batch["text"])
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_token_id)
            offsets = ids.offsets + np.arange(len(ids.offsets))
            yield from zip(batch["id"].to_pylist(), Ragged(ids_with_eos, offsets))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for shard_index, (doc_ids, tokens) in enumerate(
            _batch_into_shards(encode_documents(batches), tokens_per_shard)
        ):
            path = f"{folder}/shard-{partition_id:06d}-{shard_index:04d}-{attempt_id}.wavelet"
            with create_file(path) as file:
                write_shard(file, doc_ids, tokens)
            entry = {"part": partition_id, "number": shard_index, "path": path}
            sizes = {"n_tokens": len(tokens.values), "n_documents": len(doc_ids)}
            yield pa.RecordBatch.from_pylist([entry | sizes])

    texts = docs.select(document_key().alias("key"), document_text().alias("text"))
    # The source partition ID lets range partitioning split duplicates consistently across retries.
    with_origin = texts.select("key.*", "text", F.spark_partition_id().alias("origin"))
    partitioned = with_origin.repartitionByRange("id", "variant", "origin").drop(
        "origin"
    )
    shards = partitioned.sortWithinPartitions("id", "variant").mapInArrow(
        write_partition,
        "part bigint, number bigint, path string, n_tokens bigint, n_documents bigint",
    )
    _with_start_offsets(materialize(shards)).write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


def _batch_into_shards(
    documents: Iterable[tuple[int, np.ndarray]], tokens_per_shard: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Group consecutive (id, tokens) pairs into shards."""
    doc_ids, sequences, token_count = [], [], 0

    def flush() -> tuple[np.ndarray, Ragged]:
        tokens = Ragged(
            np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
        )
        shard = np.array(doc_ids), tokens
        doc_ids.clear()
        sequences.clear()
        return shard

    for doc_id, sequence in documents:
        doc_ids.append(doc_id)
        sequences.append(sequence)
        token_count += len(sequence)
        if token_count >= tokens_per_shard:
            yield flush()
            token_count = 0
    if doc_ids:
        yield flush()


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's start offset. The global window has one row per partition, not per shard."""
    partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_start = or_zero(
        F.sum("size").over(preceding_rows_window(Window.orderBy("part")))
    )
    shard_window = preceding_rows_window(Window.partitionBy("part").orderBy("number"))
    start = F.col("part_start") + or_zero(F.sum("n_tokens").over(shard_window))
    with_offsets = shards.join(
        partition_sizes.select("part", partition_start.alias("part_start")), "part"
    )
    return with_offsets.select("path", start.alias("start"), "n_tokens", "n_documents")


@dataclass(frozen=True)
class TokenShards:
    """Reads and searches a folder of shards. Positions are relative to the start of the corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens` and `token_ids`.

        Token IDs are an array, or bytes of little-endian unsigned 32-bit integers if `packed`.
        """

        def read_documents(
            shard: WaveletShard, shard_start: int
        ) -> Iterator[pa.RecordBatch]:
            tokens = shard.documents()
            doc_starts = shard.doc_offsets[:-1]
            _, batch_starts = np.unique(
                doc_starts // _TOKENS_PER_BATCH, return_index=True
            )
            for start, end in pairwise([*batch_starts, len(doc_starts)]):
                ids = tokens.between(start, end)
                yield pa.record_batch(
                    {
                        "doc_id": _restore_null_ids(shard.doc_ids[start:end]),
                        "start": shard_start + doc_starts[start:end],
                        "n_tokens": np.diff(ids.offsets),
                        "token_ids": ids.packed() if packed else ids.to_arrow(),
                    }
                )

        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}"
        return self._scan(self.manifest(), read_documents, schema)

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int = 2**62
    ) -> DataFrame:
        """Count the `occurrences` of each `token_id` in the position range [`start`, `end`)."""
        unique_ids = sorted(set(token_ids))

        def count_in_shard(
            shard: WaveletShard, shard_start: int
        ) -> Iterator[pa.RecordBatch]:
            token_counts = [
                shard.count(token, start - shard_start, end - shard_start)
                for token in unique_ids
            ]
            columns = [
                pa.array(unique_ids, pa.int64()),
                pa.array(token_counts, pa.int64()),
            ]
            yield pa.record_batch(columns, ["token_id", "occurrences"])

        schema = "token_id bigint, occurrences bigint"
        overlapping_shards = self.manifest().filter(
            f"start < {end:d} AND start + n_tokens > {start:d}"
        )
        zero_counts = self.spark.createDataFrame(
            [(token, 0) for token in unique_ids], schema
        )
        shard_counts = self._scan(overlapping_shards, count_in_shard, schema).union(
            zero_counts
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_in_shard(
            shard: WaveletShard, shard_start: int
        ) -> Iterator[pa.RecordBatch]:
            positions = shard.occurrences(token_id)
            doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
            columns = {
                "position": shard_start + positions,
                "doc_id": _restore_null_ids(shard.doc_ids[doc_indices]),
            }
            yield pa.record_batch(
                columns | {"offset": positions - shard.doc_offsets[doc_indices]}
            )

        return self._scan(
            self.manifest(),
            find_in_shard,
            "position bigint, doc_id bigint, offset bigint",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the `token_id` at each distinct `position` within the corpus bounds."""

        def look_up_tokens(requests: pa.Table) -> pa.Table:
            with open_file(requests["path"][0].as_py()) as file:
                local_positions = (
                    requests["position"].to_numpy() - requests["start"].to_numpy()
                )
                tokens = WaveletShard(file).access(local_positions)
            return pa.table({"position": requests["position"], "token_id": tokens})

        configure_executors(self.spark)
        div_bin_size = f"DIV {_POSITIONS_PER_BIN}"
        bins = f"sequence(start {div_bin_size}, (start + n_tokens - 1) {div_bin_size})"
        return (
            positions.selectExpr(
                "bigint(position) AS position", f"position {div_bin_size} AS bin"
            )
            .distinct()
            .join(self.manifest().selectExpr("*", f"explode({bins}) AS bin"), "bin")
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("path")
            .applyInArrow(look_up_tokens, "position bigint, token_id bigint")
        )

    def _scan(
        self,
        shards: DataFrame,
        process_shard: Callable[[WaveletShard, int], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `process_shard` to each shard and its start position across the cluster."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(entry["path"]) as file:
                    yield from process_shard(WaveletShard(file), entry["start"])

        configure_executors(self.spark)
        num_partitions = get_shuffle_task_count(self.spark)
        return shards.repartitionByRange(num_partitions, "start").mapInArrow(
            read_partition, schema
        )


def _restore_null_ids(doc_ids: np.ndarray) -> pa.Array:
    return pa.array(doc_ids, mask=doc_ids == NULL_ID)

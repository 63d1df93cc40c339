"""Count tokens per document without materializing token ID sequences.

The tokenizer model runs once per distinct pre-token in the corpus. A document's token count is
the sum, over its pre-tokens, of frequency times the number of subword pieces.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import join_results, document_key, document_text
from touchline.llm.pretokens import load_codec
from touchline.llm.workers import broadcast_vocabulary
from touchline.session import materialize

BROADCAST_BYTES = 32 << 20

# Per-row overhead in a broadcast hash table, excluding the string itself.
_ROW_BYTES = 72


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8 size) and `n_tokens` (matching the tokenizers library) for `text`.

    No special tokens are added, and nothing is truncated or padded.

    The most frequent pre-tokens, up to `broadcast_bytes`, are broadcast-joined and aggregated
    map-side. Only the remaining rare pre-tokens are shuffled, which avoids skew from frequent
    words. The limit shifts work between the two joins and does not affect the counts.

    Null or empty text has 0 tokens, and long text is counted in full. Duplicate rows each get the
    count of a single copy. See `documents` for null or duplicate IDs and column name conflicts.
    """
    tokenizer = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    texts = docs.select(document_key().alias("key"), document_text().alias("text"))
    vocabulary = materialize(_build_pretoken_counts(texts.select("text"), tokenizer))
    frequent_pretokens = _select_most_frequent(vocabulary, broadcast_bytes)

    # After each join, matched frequencies are multiplied by their piece counts and unmatched ones
    # pass through. Duplicate documents are summed together, so the rows with a null pre-token
    # count the copies to divide by.
    total_pieces = F.sum(F.col("frequency") * F.coalesce("pieces", F.lit(1)))
    is_rare = F.isnull("pieces") & F.isnotnull("pretoken")
    partial_counts = (
        _count_pretoken_frequencies(texts, tokenizer)
        .join(F.broadcast(frequent_pretokens), "pretoken", "left")
        .groupBy("id", "variant", F.when(is_rare, F.col("pretoken")).alias("rare"))
        .agg(
            total_pieces.alias("frequency"),
            F.count_if(F.isnull("pretoken")).alias("copies"),
        )
    )
    # Give already-counted rows a salted join key that never matches, since null keys would all
    # be shuffled to one partition.
    join_key = F.coalesce(
        "rare", F.concat(F.lit("\0counted:"), F.col("variant") % 100_000)
    )
    counts = (
        partial_counts.join(vocabulary, join_key == F.col("pretoken"), "left")
        .groupBy("id", "variant")
        .agg(total_pieces.alias("pieces"), F.sum("copies").alias("copies"))
        .selectExpr("struct(id, variant) AS key", "pieces DIV copies AS n_tokens")
    )
    docs_with_size = docs.withColumn(
        "n_bytes", F.octet_length(document_text()).cast("bigint")
    )
    return join_results(docs_with_size, document_key(), counts)


def _build_pretoken_counts(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct `pretoken` with its corpus `occurrences` and number of `pieces`."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, pretokens = load_codec(tokenizer.value).split(batch["text"])
            occurrences = np.bincount(codes.values, minlength=len(pretokens))
            yield pa.record_batch({"pretoken": pretokens, "occurrences": occurrences})

    @F.arrow_udf("int")
    def count_pieces(pretokens: pa.Array) -> pa.Array:
        codec = load_codec(tokenizer.value)
        values = pretokens.to_numpy(zero_copy_only=False)
        return pa.array([len(codec.ids(pretoken)) for pretoken in values], pa.int32())

    return (
        texts.mapInArrow(count_occurrences, "pretoken string, occurrences bigint")
        .groupBy("pretoken")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("pretoken"))
    )


def _select_most_frequent(vocabulary: DataFrame, limit_bytes: int) -> DataFrame:
    """Select the most frequent pre-tokens that fit in `limit_bytes`, using a small histogram."""
    bucket = F.floor(8 * F.log2("occurrences"))
    size = F.sum(F.octet_length("pretoken") + _ROW_BYTES)
    histogram = vocabulary.groupBy(bucket.alias("band")).agg(size).collect()
    cutoff_bucket = -1
    for bucket_id, bucket_bytes in sorted(histogram, reverse=True):
        limit_bytes -= bucket_bytes
        if limit_bytes < 0:
            cutoff_bucket = bucket_id
            break
    return vocabulary.filter(bucket > cutoff_bucket).select("pretoken", "pieces")


def _count_pretoken_frequencies(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Emit each input row's distinct `pretoken` values with `frequency`, plus a null marker row."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, pretokens = load_codec(tokenizer.value).split(batch["text"])
            keys = pa.RecordBatch.from_struct_array(batch["key"])
            row_indices = np.repeat(np.arange(len(keys)), np.diff(codes.offsets))
            pairs, counts = np.unique(
                row_indices << 32 | codes.values, return_counts=True
            )
            yield _build_frequency_batch(
                keys.take(pairs >> 32), pretokens.take(pairs & 0xFFFFFFFF), counts
            )
            yield _build_frequency_batch(
                keys, pa.nulls(len(keys), pa.string()), np.zeros(len(keys), np.int64)
            )

    return texts.mapInArrow(
        count_frequencies,
        "id bigint, variant bigint, pretoken string, frequency bigint",
    )


def _build_frequency_batch(
    keys: pa.RecordBatch, pretokens: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return keys.append_column("pretoken", pretokens).append_column(
        "frequency", pa.array(counts)
    )

"""Deduplicate boilerplate lines shared by many documents, keeping each in only one document.

Only line hashes are sorted, producing a small bitmap per document that marks the lines to keep.
The implementation uses only built-in Spark functions.

A keep bitmap has one bit per line, packed into 64-bit words. It is run-length encoded as an array
of (skip, bits): `skip` words in which all lines are kept, then one literal word `bits`, least
significant bit first. Lines after the last entry are also kept, so a document with no dropped lines
has an empty array.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.lists import coalesce_array
from touchline.functions.numbers import or_zero
from touchline.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    join_results,
    evaluate_once,
    document_key,
    split_lines,
    find_duplicate_ids,
    document_text,
)
from touchline.operators.ordering import preceding_rows_window
from touchline.session import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_HASH_BYTES = 16


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate lines, adding `keep_bitmap`, `n_lines`, `n_dropped` and the filtered `kept_text`.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A line of at
    least `min_chars` code points that appears in at least `min_documents` documents is kept only in
    the document with the largest id, which retains all its occurrences.

    Null or empty text counts as one empty line. Text with no dropped lines, including null, is
    returned unchanged. Long text is processed in full. Duplicate rows count as one document and
    receive the same result. See `documents` for null or duplicate ids and column name collisions.
    """
    joined_df = join_results(
        docs, document_key(), build_keep_bitmaps(docs, min_chars, min_documents)
    )
    bitmap = coalesce_array("keep_bitmap")
    return joined_df.withColumns(
        {
            "keep_bitmap": bitmap,
            "n_lines": F.size(split_lines(document_text())).cast("bigint"),
            "n_dropped": or_zero("n_dropped"),
            "kept_text": kept_text(F.col("text").cast("string"), bitmap),
        }
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return `key`, `keep_bitmap` and `n_dropped` for each document with dropped lines."""
    duplicates_df = _find_duplicate_occurrences(
        materialize(line_hashes(docs, min_chars)), min_documents
    )
    drop_masks_df = (
        duplicates_df.repartition("id", "variant")
        .groupBy("id", "variant", F.shiftright("position", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("gone"))
    )
    doc_window = Window.partitionBy("id", "variant").orderBy("word")
    skip = F.col("word") - F.lag("word", 1, -1).over(doc_window) - 1
    run = F.struct(skip.alias("skip"), F.bitwise_not("gone").alias("bits"))
    return (
        drop_masks_df.withColumn("run", run)
        .groupBy("id", "variant")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "run")))["run"].alias(
                "keep_bitmap"
            ),
            F.sum(F.bit_count("gone")).alias("n_dropped"),
        )
        .select(F.struct("id", "variant").alias("key"), "keep_bitmap", "n_dropped")
    )


def kept_text(text: Column, keep_bitmap: Column) -> Column:
    """Filter the lines of `text` by `keep_bitmap` and rejoin them with line feeds."""
    all_ones = F.lit(-1).cast("bigint")
    runs = F.transform(
        keep_bitmap,
        lambda run: F.array_append(F.array_repeat(all_ones, run["skip"]), run["bits"]),
    )

    def filter_lines(bitmap_words: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            word = F.coalesce(F.get(bitmap_words, F.shiftright(position, 6)), all_ones)
            return F.bit_get(word, position % 64) == 1

        return F.filter(split_lines(text), should_keep)

    filtered_text = F.concat_ws("\n", evaluate_once(F.flatten(runs), filter_lines))
    return F.when(F.size(keep_bitmap) > 0, filtered_text).otherwise(text)


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the `hash`, document key and `position` of each line long enough to deduplicate.

    Lines from duplicate rows are emitted once, since range partitioning cannot split identical
    keys. This requires a shuffle, which is skipped when all ids are unique.
    """
    trimmed_lines = F.transform(
        split_lines(F.col("text")), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    digest = F.substring(
        F.unhex(F.sha2(ascii_lower(F.col("line")), 256)), 1, _HASH_BYTES
    )
    hashes_df = (
        docs.select(document_key().alias("key"), document_text().alias("text"))
        .select("key", F.posexplode(trimmed_lines).alias("position", "line"))
        .filter(F.length("line") >= min_chars)
        .select(digest.alias("hash"), "key.id", "key.variant", "position")
    )
    return hashes_df if find_duplicate_ids(docs).isEmpty() else hashes_df.distinct()


def _find_duplicate_occurrences(hashes_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences of each frequent line, except in the document with the largest key.

    Range partitioning by hash and document avoids skew by spreading a very frequent line across
    partitions. Each partition ranks its documents in one sorted pass, and a small broadcast summary
    supplies the counts from other partitions. The partitions are materialized because their range
    boundaries are determined by sampling.
    """
    doc_order = (F.desc("id"), F.desc("variant"))
    partitioned_df = materialize(
        hashes_df.repartitionByRange("hash", *doc_order)
        .sortWithinPartitions("hash", *doc_order, "position")
        .withColumn("slice", F.spark_partition_id())
    )
    local_window = Window.partitionBy("slice", "hash")
    return (
        partitioned_df.withColumn(
            "place", F.dense_rank().over(local_window.orderBy(*doc_order))
        )
        .withColumn("documents_here", F.max("place").over(local_window))
        .join(
            F.broadcast(_count_boundary_lines(partitioned_df)),
            ["slice", "hash"],
            "left",
        )
        .filter(F.coalesce("documents", "documents_here") >= min_documents)
        .filter(F.col("place") + or_zero("documents_before") > 1)
    )


def _count_boundary_lines(partitioned_df: DataFrame) -> DataFrame:
    """Count documents globally for lines that may span partitions (at most two per partition)."""
    bounds_df = partitioned_df.groupBy("slice").agg(
        F.array(F.min("hash"), F.max("hash")).alias("hashes")
    )
    boundary_hashes_df = F.broadcast(
        bounds_df.select(F.explode("hashes").alias("hash"))
    )
    partial_counts_df = (
        partitioned_df.join(boundary_hashes_df, "hash", "left_semi")
        .groupBy("slice", "hash")
        .agg(F.count_distinct("id", "variant").alias("share"))
    )
    hash_window = Window.partitionBy("hash")
    return partial_counts_df.select(
        "slice",
        "hash",
        F.sum("share").over(hash_window).alias("documents"),
        F.sum("share")
        .over(preceding_rows_window(hash_window.orderBy("slice")))
        .alias("documents_before"),
    )

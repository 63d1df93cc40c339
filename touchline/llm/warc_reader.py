"""Read WARC files in parallel byte ranges, ignoring records embedded in payloads.

A task that starts mid-file can only find candidates: offsets that parse as a record and point to
a successor. The actual records are those on the pointer chain that starts at offset 0.
Pointer jumping traverses that chain in a logarithmic number of steps, first within each range and
then across ranges using joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.warc_format import ArchiveRange
from touchline.llm.workers import open_file, configure_executors
from touchline.operators.skew import salted_join
from touchline.session import materialize, get_shuffle_task_count

RANGE_BYTES = 8 << 20

_CANDIDATE_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# Header fields exposed as top-level columns.
_NAMED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `size` of the .warc and .warc.gz files in a folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    return files.selectExpr("path", "length AS size")


def read_archives(
    archives: DataFrame, range_bytes: int = RANGE_BYTES, skip_damaged: bool = False
) -> DataFrame:
    """Read all records from the files that `archives` lists by `path` and `size`.

    Each row has the record's `path`, `offset` and `length`, all header `fields` by lowercase name,
    its `record_type`, `record_id`, `refers_to` and `url`, and its `payload`, which for an HTTP
    message is the raw body. Records of any length are read in full.

    Records after a break in the chain cannot be verified. A break fails the job, or skips the rest
    of that file if `skip_damaged` is set. A file listed twice is read once, and an empty file
    produces no rows.
    """
    spark = archives.sparkSession
    configure_executors(spark)
    files = (
        archives.select("path", "size")
        .where("path IS NOT NULL AND size > 0")
        .distinct()
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    end = F.least(F.col("start") + range_bytes, F.col("size")).alias("end")
    ranges = materialize(files.withColumn("start", starts).select("path", "start", end))

    def repartition_ranges(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(get_shuffle_task_count(spark), "path", "start")

    candidates = materialize(
        repartition_ranges(ranges).mapInArrow(_scan_candidates, _CANDIDATE_SCHEMA)
    )
    range_start = (F.col("offset") - F.col("offset") % range_bytes).alias("start")
    offsets_by_range = _find_reachable_offsets(candidates).groupBy("path", range_start)
    entry_offsets = offsets_by_range.agg(F.min("offset").alias("entry"))
    ranges_to_read = materialize(ranges.join(entry_offsets, ["path", "start"], "left"))
    # Always read the first range, so a file that does not start with a valid record is reported.
    ranges_to_read = ranges_to_read.where("entry IS NOT NULL OR start = 0").na.fill(
        0, ["entry"]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_range, archive in _open_ranges(batches):
            yield pa.RecordBatch.from_pylist(
                list(_read_range_records(archive, file_range, skip_damaged)),
                _RECORD_SCHEMA,
            )

    records = repartition_ranges(ranges_to_read).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {name: F.col("fields")[key] for name, key in _NAMED_FIELDS.items()}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record that stores each row's payload.

    For a revisit this is the referenced record, or null if it is not in `records`. Other records
    are their own original. `records` is read several times, so it should be materialized.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_struct = F.struct(*columns)
    non_revisits = records.where(~is_revisit).withColumn("original", original_struct)
    originals = (
        non_revisits.groupBy("record_id")
        .agg(F.first("original"))
        .toDF("refers_to", "original")
    )
    revisits = salted_join(records.where(is_revisit), originals, "refers_to", "left")
    return non_revisits.unionByName(revisits)


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, ArchiveRange]]:
    for file_range in (row for batch in batches for row in batch.to_pylist()):
        with open_file(file_range["path"]) as file:
            yield file_range, ArchiveRange(file, file_range["start"], file_range["end"])


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each candidate's `successor` and `exit`, where its chain leaves the range or breaks."""
    for file_range, archive in _open_ranges(batches):
        offsets, successors = np.fromiter(archive.candidates(), (np.int64, 2)).T
        has_local_successor = np.isin(successors, offsets)
        pointers = np.where(
            has_local_successor,
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        while not np.array_equal(pointers, next_pointers := pointers[pointers]):
            pointers = next_pointers
        locations = {
            "path": pa.repeat(file_range["path"], len(offsets)),
            "offset": offsets,
        }
        yield pa.record_batch(
            locations | {"successor": successors, "exit": successors[pointers]}
        )


def _find_reachable_offsets(candidates: DataFrame) -> DataFrame:
    """Find each `offset` where the chain from the start of a file enters a range or breaks.

    After n iterations, `jump` points 2**n ranges ahead and the first 2**n ranges are `reached`.
    """
    exits = candidates.selectExpr(
        "path", "exit AS offset", "true AS is_entered"
    ).distinct()
    nodes = materialize(
        candidates.join(exits, ["path", "offset"], "left")
        .where("is_entered OR offset = 0")
        .selectExpr("path", "offset", "exit", "exit AS jump", "offset = 0 AS reached")
    )
    while not nodes.where("offset = 0 AND jump IS NOT NULL").isEmpty():
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS further")
        reached_targets = nodes.where("reached").selectExpr(
            "path", "jump AS offset", "true AS arrived"
        )
        nodes = materialize(
            nodes.join(reached_targets, ["path", "offset"], "left")
            .join(next_jumps, ["path", "jump"], "left")
            .withColumn("reached", F.col("reached") | F.isnotnull("arrived"))
            .selectExpr("path", "offset", "exit", "further AS jump", "reached")
        )
    return nodes.where("reached").selectExpr(
        "path", "explode(array(offset, exit)) AS offset"
    )


def _read_range_records(
    archive: ArchiveRange, file_range: dict, skip_damaged: bool
) -> Iterator[dict]:
    """Yield the records in a range, starting from its verified entry offset."""
    path = file_range["path"]
    offset = file_range["entry"]
    while offset < file_range["end"]:
        parsed = archive.record(offset)
        if parsed is None and skip_damaged:
            return
        if parsed is None:
            raise ValueError(f"{path} has no sound WARC record at offset {offset}")
        record, next_offset = parsed
        location = {"path": path, "offset": offset, "length": next_offset - offset}
        yield location | {"fields": record.fields, "payload": record.payload}
        offset = next_offset

"""Write pages as WARC 1.1 files with deduplicated payloads.

Each task attempt writes to unique file names, and only successful attempts are committed to the
manifest, so task failures and retries do not affect readers that use the manifest.
"""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.documents import join_results, evaluate_once
from touchline.llm.warc_format import BLANK_LINE
from touchline.llm.workers import create_file, configure_executors
from touchline.operators.skew import salted_join
from touchline.session import materialize
from touchline.sources.files import HadoopFileSystem

FILE_BYTES = 1 << 30

# WARC extension field that stores the page ID.
PAGE_ID_FIELD = "WARC-Page-ID"

_MANIFEST_SCHEMA = "path string, size bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)

# Base32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        hex_chunks = (F.substring(hex_digest, start, 10) for start in range(1, 40, 10))
        digits = F.concat(
            *(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks)
        )
        return F.translate(digits, _SPARK_BASE32, _RFC_BASE32)

    return evaluate_once(F.sha1(payload), hex_to_base32)


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return its manifest.

    Among pages with an identical payload of at least `min_revisit_bytes`, the one with the largest
    ID is a response, and the others are revisits that refer to it. With `compress`, each record is
    a separate gzip member. A file is closed after the record that brings it to `file_bytes`.

    Null HTML is an empty payload, and long HTML and URLs are not truncated. The field for a null
    URL or ID is omitted, and a null ID ranks lowest. Spaces and control characters in a URL are
    percent-encoded. Rows tied for the largest ID are all responses, and duplicate rows are all
    written with the same record ID. Other columns are not read. Empty input produces no WARC files.

    Invalid UTF-8 bytes are preserved in payloads and replaced with U+FFFD in URLs.
    """
    spark = pages.sparkSession
    fs = HadoopFileSystem(pages.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(folder)
    configure_executors(spark)
    folder, suffix = fs.qualified(folder), ".warc.gz" if compress else ".warc"
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            path = f"{folder}/part-{uuid.uuid4().hex}{suffix}"
            with create_file(path) as file:
                for record in chain([first_record], records):
                    file.write(
                        gzip.compress(record, 6, mtime=0) if compress else record
                    )
                    if file.tell() >= file_bytes:
                        break
                size = file.tell()
            yield pa.record_batch({"path": [path], "size": [size]})

    manifest = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_archive_manifest(spark, folder)


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `size` of the files that `write_archives` committed to a folder."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's digest and record ID, plus the `original` record ID for revisits.

    Revisits are detected from digests alone. Payloads are shuffled only if there are too many
    revisits to broadcast, and then by record ID, which avoids skew from heavily duplicated pages.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    record_id = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    records = (
        pages.select(F.col("page_id").cast("bigint"), url, payload.alias("payload"))
        .withColumns(
            {"digest": payload_digest(F.col("payload")), "size": F.length("payload")}
        )
        .withColumn("record_id", record_id)
    )
    candidates = materialize(
        records.filter(F.col("size") >= min_revisit_bytes).select(
            "digest", "page_id", "record_id"
        )
    )
    original = F.max(F.struct("page_id", "record_id")).alias("winner")
    duplicate_digests = (
        candidates.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = (
        salted_join(candidates, materialize(duplicate_digests), "digest")
        .filter("page_id IS DISTINCT FROM winner.page_id")
        .selectExpr("record_id AS key", "winner.record_id AS original")
        .distinct()
    )
    return join_results(records, F.col("record_id"), materialize(revisits))


def _serialize_record(page: dict, warc_date: str) -> bytes:
    original_id, url = page["original"], page["url"]
    block = _HTTP_HEADER.format(page["size"]).encode() + BLANK_LINE
    if not original_id:
        block += page["payload"]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and _format_urn(original_id),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _format_urn(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"

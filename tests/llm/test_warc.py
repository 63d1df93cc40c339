"""Check that WARC files round-trip regardless of split boundaries and payload content."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, create_corpus_df
from tests.support import collect_sorted
from touchline.llm.warc_reader import list_archives, read_archives, resolve_revisits
from touchline.llm.warc_writer import write_archives
from touchline.session import materialize

pytestmark = pytest.mark.usefixtures("side_by_side")


def record(block: bytes, length: int | None = None) -> bytes:
    content_length = len(block) if length is None else length
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d" % content_length
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


# These synthetic payloads contain false record boundaries: a sequence of valid records, a gzipped
# record, and a header whose Content-Length points exactly to the next real record.
PAYLOADS = [
    record(b"quoted") * 12,
    b"",
    gzip.compress(record(b"zipped")),
    record(b"rejoins")[:-4],
    record(b"far", length=10**12),
    *(random_text(n, 3 * n).encode() for n in range(12)),
]


def read_folder(spark, archive_dir: Path, **options):
    return read_archives(list_archives(spark, str(archive_dir)), **options)


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, range_bytes):
    records = list(map(record, PAYLOADS))
    (tmp_path / "plain file.warc").write_bytes(b"".join(records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(r, 0) for r in records)
    )
    (tmp_path / "empty.warc").touch()
    result_df = read_folder(spark, tmp_path, range_bytes=range_bytes)
    assert [
        payload
        for *_, payload in collect_sorted(result_df, "path", "offset", "payload")
    ] == PAYLOADS * 2


# The files are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("content", "sound"),
    [
        (record(b"a") + record(b"b") + record(b"cut off")[:-6], [b"a", b"b"]),
        (record(b"a") + b"noise" + record(b"unverifiable"), [b"a"]),
        (b"noise" + record(b"unverifiable"), []),
    ],
)
def test_corrupt_record_raises_or_skips_rest_of_file(spark, tmp_path, content, sound):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="no sound WARC record"):
        read_folder(spark, tmp_path, range_bytes=100).collect()
    recovered_df = read_folder(spark, tmp_path, range_bytes=100, skip_damaged=True)
    assert collect_sorted(recovered_df, "payload") == [(payload,) for payload in sound]


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_with_revisits_resolved(spark, tmp_path, compress):
    nested_warc = PAYLOADS[0].decode()
    long_text = random_text(1, 3000)
    long_url = "u" * 2_000_000
    rows = [
        *(
            (1, "http://a/x y\r\nWARC-Type: z", nested_warc),
            (2, None, nested_warc),
            (None, "", nested_warc),
        ),
        *((3, "http://b/", "tiny"), (4, "http://c/", "tiny"), (5, "http://é/", None)),
        *(
            (7, "http://d/", long_text),
            (7, "http://d/", long_text),
            (7, "http://e/", long_text),
        ),
        (6, long_url, long_text),
    ]
    pages = create_corpus_df(spark, "pages", rows).selectExpr(
        "*", "1 AS size", "2 AS original", "3 AS key"
    )
    archives = write_archives(
        pages.coalesce(1), f"{tmp_path}/out", compress, 5, file_bytes=4000
    )
    assert archives.count() > 2

    page_id = F.col("fields")["warc-page-id"].cast("bigint")
    records = materialize(
        read_archives(archives, 20_000).withColumn("page_id", page_id)
    )
    resolved_df = resolve_revisits(records, "page_id", "payload").selectExpr(
        "page_id",
        "url",
        "record_type",
        "original.page_id AS holder",
        "string(original.payload)",
    )
    assert collect_sorted(resolved_df) == [
        (None, "", "revisit", 2, nested_warc),
        (1, "http://a/x%20y%0D%0AWARC-Type:%20z", "revisit", 2, nested_warc),
        (2, None, "response", 2, nested_warc),
        (3, "http://b/", "response", 3, "tiny"),
        (4, "http://c/", "response", 4, "tiny"),
        (5, "http://é/", "response", 5, ""),
        (6, long_url, "revisit", 7, long_text),
        (7, "http://d/", "response", 7, long_text),
        (7, "http://d/", "response", 7, long_text),
        (7, "http://e/", "response", 7, long_text),
    ]

"""Tests for handling invalid UTF-8 text and null-typed columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, random_text, create_corpus_df, table
from tests.llm.test_pipeline import expected_pipeline_output
from tests.llm.test_queries import COLUMNS, get_input_tables
from tests.support import collect_sorted
from touchline.llm import queries
from touchline.llm.decontamination import find_contamination
from touchline.llm.warc_reader import read_archives
from touchline.llm.warc_writer import write_archives

pytestmark = pytest.mark.usefixtures("side_by_side")

# Deliberately invalid UTF-8: a Latin-1 character, an illegal byte, and a truncated sequence.
CORRUPT = b" caf\xe9 \xff x\xe2\x82"
REPAIRED = CORRUPT.decode(errors="replace")

SHARED_PASSAGE = random_text(0, 24) + REPAIRED
ROWS = {
    "corrupt": {
        "documents": [
            (n, f"{random_text(n, 60)}{REPAIRED}\n{SHARED_PASSAGE}", "en", "a")
            for n in range(1, 7)
        ],
        "pages": [
            (n, f"http://a.net/{n}{REPAIRED}", random_text(n % 2, 9)) for n in range(4)
        ],
        "benchmark": [(1, SHARED_PASSAGE)],
    },
    "untyped": {
        "documents": [(n, None) for n in range(3)],
        "pages": [(n, None, None) for n in range(3)],
        "benchmark": [(1, None)],
    },
}


def to_edge_case_column(column: pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Convert an all-null column to the null type, or inject invalid UTF-8 into a string column."""
    if column.null_count == len(column):
        return pa.nulls(len(column))
    if column.type != pa.string():
        return column
    raw = [
        text.encode().replace(REPAIRED.encode(), CORRUPT) for text in column.to_pylist()
    ]
    return pa.array(raw, pa.binary()).view(pa.string())


def write_tables(output_dir, tables) -> str:
    for name, rows in tables.items():
        columns = [to_edge_case_column(column) for column in table(name, rows).columns]
        pq.write_table(
            pa.table(columns, SCHEMAS[name].names), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("data", ROWS)
def test_pipeline_handles_invalid_utf8_and_null_typed_columns(spark, tmp_path, data):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, ROWS[data])).drop(
        "token_ids"
    )
    expected = expected_pipeline_output(
        ROWS[data]["documents"], ROWS[data]["benchmark"]
    )
    assert collect_sorted(result_df) == sorted(
        brute_force.byte_bpe_round_trip(expected)
    )


@pytest.mark.parametrize("name", COLUMNS)
@pytest.mark.parametrize("data", ROWS)
def test_queries_handle_invalid_utf8_and_null_typed_columns(
    spark, tmp_path, data, name
):
    result_df = getattr(queries, name)(spark, write_tables(tmp_path, ROWS[data]))
    actual = result_df.toArrow().select(range(len(COLUMNS[name].split())))
    reference_fn = getattr(brute_force, name)
    assert collect_sorted(actual) == sorted(
        reference_fn(
            *(ROWS[data][table_name] for table_name in get_input_tables(reference_fn))
        )
    )


def test_archive_preserves_corrupt_payload_bytes(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, None, CORRUPT)], "page_id bigint, url string, html binary"
    )
    archives = write_archives(pages, str(tmp_path / "archives"))
    assert collect_sorted(read_archives(archives), "payload") == [(CORRUPT,)]


def test_numeric_answer_is_matched_as_string(spark):
    schema = "item_id string, question string, answer int"
    benchmark = spark.createDataFrame([("sum", "What is it?", 8128)], schema)
    docs = create_corpus_df(
        spark, "documents", [(1, "It is 8128."), (2, "It is 81280."), (3, "what is it")]
    )
    result_df = find_contamination(docs, benchmark, ["question", "answer"])
    assert collect_sorted(result_df, "doc_id", "n_hit") == [(1, 1), (2, 0), (3, 3)]

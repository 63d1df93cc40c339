"""Compare each corpus query with its brute-force implementation and reference SQL, if any."""

import inspect

import duckdb
import pytest

from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, build_edge_case_corpus, random_text, write_corpus
from tests.support import assert_same_rows, collect_sorted
from touchline.llm import queries, statements

pytestmark = pytest.mark.usefixtures("side_by_side")

COLUMNS = {
    "byte_bpe_round_trip": "doc_id n_tokens ids_sha256:string decoded_sha256:string",
    "url_verdicts": "page_id host:string path:string rule:string verdict:string",
    "token_counts": "doc_id n_bytes n_tokens over_limit:boolean",
    "benchmark_contamination": """doc_id n_words n_hit n_items items_sha256:string
        contaminated:boolean""",
    "warc_round_trip": "page_id payload_bytes payload_digest:string record_type:string refers_to",
    "quality_verdicts": """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words
        base_failed:boolean kept:boolean""",
    "token_shard_round_trip": "doc_id start n_tokens ids_crc32",
    "line_dedup": "doc_id n_lines n_dropped kept_sha256:string",
    "substring_dedup": "doc_id n_words n_removed kept_sha256:string",
    "simhash_groups": "doc_id fingerprint:string component_id",
}


def get_input_tables(reference_impl) -> list[str]:
    """Return a brute-force implementation's input tables, inferred from its parameter names."""
    return list(inspect.signature(reference_impl).parameters)


def run_reference_sql(data_dir, statement):
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for table in SCHEMAS:
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return conn.sql(statement).to_arrow_table()


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpora")
    return {
        "sample": data_root / "sf0.001",
        "awkward": write_corpus(root / "awkward", build_edge_case_corpus()),
        "empty": write_corpus(root / "empty", {}),
    }


@pytest.mark.parametrize("name", COLUMNS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_brute_force(spark, folders, data, name):
    data_dir = folders[data]
    reference_impl = getattr(brute_force, name)
    result_df = getattr(queries, name)(spark, str(data_dir))
    expected_dtypes = [
        tuple(f"{column}:bigint".split(":")[:2]) for column in COLUMNS[name].split()
    ]
    assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes

    actual = result_df.toArrow()
    tables = (
        brute_force.read_rows(data_dir, table)
        for table in get_input_tables(reference_impl)
    )
    assert collect_sorted(actual.select(range(len(expected_dtypes)))) == sorted(
        reference_impl(*tables)
    )

    if statement := getattr(statements, name.upper(), None):
        assert_same_rows(actual, run_reference_sql(data_dir, statement))


def test_blocked_hosts_match_reference_sql(spark, tmp_path):
    texts = [
        (random_text(n, 55) if n >= host**3 // 50 else "too short", f"site{host}")
        for host in range(14)
        for n in range(10 + 3 * host)
    ]
    rows = [(n, text, None, host) for n, (text, host) in enumerate(texts)]
    data_dir = write_corpus(tmp_path, {"documents": rows})
    actual = queries.quality_verdicts(spark, str(data_dir)).toArrow()
    assert_same_rows(actual, run_reference_sql(data_dir, statements.QUALITY_VERDICTS))
    assert {(False, False), (False, True)} <= set(
        collect_sorted(actual, "base_failed", "kept")
    )

"""Compare wavelet shard queries with the same operations on a plain token list."""

import io

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import reference_token_ids
from tests.llm.corpus import random_text, create_corpus_df
from tests.support import create_bigint_df, collect_sorted
from touchline.llm.queries import WORD_TOKENIZER
from touchline.llm.ragged import Ragged
from touchline.llm.token_shards import write_token_shards
from touchline.llm.wavelet import WaveletShard, write_shard
from touchline.llm.workers import vocabulary_path

END_TOKEN_ID = 1
ROWS = [(None, "first"), (-4, None), (2, "twice"), (2, "twice")]
ROWS += [(n, f"the {random_text(n, n)} the end") for n in range(3, 40)]
CORPUS = [
    (doc_id, offset, token)
    for doc_id, text in ROWS
    for offset, token in enumerate([*reference_token_ids(text), END_TOKEN_ID])
]


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def stored(tokens: np.ndarray, block_bits: int) -> CountingFile:
    file = CountingFile()
    write_shard(
        file, np.array([7]), Ragged(tokens, np.array([0, len(tokens)])), block_bits
    )
    file.seek(0)
    return file


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 70_000), min_size=1, max_size=70),
    st.data(),
)
def test_shard_queries_match_token_list(token_list, data):
    tokens = np.array(token_list)
    shard = WaveletShard(stored(tokens, data.draw(st.sampled_from([8, 16, 1024]))))
    start, end = sorted(data.draw(st.integers(0, len(token_list))) for _ in range(2))
    assert shard.documents().values.tolist() == token_list
    assert shard.access(np.arange(len(token_list))[::-1]).tolist() == token_list[::-1]
    for token in {*token_list[:5], 3, 70_001}:
        assert (
            shard.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert shard.count(token, start, end) == token_list[start:end].count(token)


@pytest.mark.parametrize("distinct", [256, 257, 65_536, 65_537])
def test_round_trip_with_alphabet_sizes_at_dtype_boundaries(distinct):
    tokens = np.random.default_rng(0).permutation(distinct)
    assert np.array_equal(WaveletShard(stored(tokens, 4096)).documents().values, tokens)


def test_shard_is_compressed_and_lookups_avoid_full_scan():
    tokens = np.random.default_rng(0).zipf(1.3, 1_000_000) % 3000
    file = stored(tokens, 8192)
    shard = WaveletShard(file)
    assert shard.access(np.array([654_321])) == tokens[654_321]
    assert shard.count(17) == np.count_nonzero(tokens == 17)
    assert 10 * file.bytes_read < len(file.getvalue()) < len(tokens)


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    docs = create_corpus_df(spark, "documents", ROWS[::-1]).selectExpr(
        "*", "1 AS id", "2 AS key"
    )
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    token_shards = write_token_shards(
        docs, str(output_dir), vocabulary_path(WORD_TOKENIZER), END_TOKEN_ID, 300
    )
    (output_dir / "shard-of-a-lost-task.wavelet").write_bytes(b"cut off")
    return token_shards


def test_documents_are_ordered_by_id_across_shards(shards):
    actual = collect_sorted(shards.documents(), "start", "doc_id", "token_ids")
    assert shards.manifest().count() > 4
    assert [start for start, *_ in actual] == [
        n for n, row in enumerate(CORPUS) if row[1] == 0
    ]
    assert [
        (doc_id, n, token) for _, doc_id, ids in actual for n, token in enumerate(ids)
    ] == CORPUS


def test_token_counts_occurrences_and_lookups_across_shards(spark, shards):
    (target_id,), tokens = reference_token_ids("the"), [token for *_, token in CORPUS]
    occurrences = [
        (n, doc_id, offset)
        for n, (doc_id, offset, token) in enumerate(CORPUS)
        if token == target_id
    ]
    assert collect_sorted(shards.occurrences(target_id)) == occurrences
    expected_counts = [
        (END_TOKEN_ID, len(ROWS)),
        (target_id, len(occurrences)),
        (99_999, 0),
    ]
    assert (
        collect_sorted(shards.counts([END_TOKEN_ID, target_id, 99_999]))
        == expected_counts
    )
    assert collect_sorted(shards.counts([target_id], 250, 900)) == [
        (target_id, tokens[250:900].count(target_id))
    ]

    positions_df = create_bigint_df(
        spark, "position", zip([None, -1, 5, *range(5, len(tokens) + 20, 7)])
    )
    assert (
        collect_sorted(shards.tokens_at(positions_df)) == list(enumerate(tokens))[5::7]
    )


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_corpus_df(spark, "documents", []),
            str(tmp_path),
            "unread.json",
            END_TOKEN_ID,
        )


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = session.range(0, 800, 1, 8).selectExpr(
        "if(id % 4 = 0, id, 7) AS doc_id", "'a' AS text"
    )
    shards = write_token_shards(
        docs, str(tmp_path / "shards"), vocabulary_path(WORD_TOKENIZER), 1
    )
    assert max(collect_sorted(shards.manifest(), "n_documents")) <= (200,)

    doc_ids = sorted(7 if n % 4 else n for n in range(800))
    assert collect_sorted(shards.documents(), "start", "doc_id") == list(
        zip(range(0, 1600, 2), doc_ids)
    )

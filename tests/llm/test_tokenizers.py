"""Check that chunked tokenization exactly matches the reference libraries on full texts."""

import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import reference_token_ids, rank_encoding
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, create_corpus_df
from tests.support import collect_sorted
from touchline.llm.byte_bpe import (
    GPT2_SPLIT,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from touchline.llm.pretokens import PretokenCodec
from touchline.llm.queries import RANK_FILE, WORD_TOKENIZER
from touchline.llm.token_counts import count_tokens
from touchline.llm.workers import vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\xa0\u2003'sSltre1²é.<|。中İΣ\u0301😀",
    "<|endoftext|>",
    "'ll",
    "  ",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
) | st.text(max_size=40)


@cache
def byte_codec():
    return BytePairCodec(vocabulary_path(RANK_FILE).read_bytes())


@cache
def pretoken_codec(name):
    return PretokenCodec(vocabulary_path(name).read_bytes())


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_chunking_at_safe_boundaries_preserves_token_ids(text, chunk_size):
    chunks = list(GPT2_SPLIT.chunks(text, chunk_size))
    chunked_ids = [
        token_id
        for chunk in chunks
        for token_id in rank_encoding().encode_ordinary(chunk)
    ]
    assert "".join(chunks) == text
    assert chunked_ids == rank_encoding().encode_ordinary(text)


@pytest.mark.parametrize(
    "text", [random_text(1, 5000), "中文，没有空格。" * 900, "ab" * 3000, "1+" * 3000]
)
def test_chunked_encoding_of_long_texts_matches_reference(text):
    ids = byte_codec().encode(text, chunk_chars=100)
    assert ids.tolist() == rank_encoding().encode_ordinary(text)
    assert byte_codec().decode(ids) == text.encode()


def test_whitespace_run_exceeding_library_limit_round_trips():
    text = "a" + " " * 1_200_000 + "b"
    assert byte_codec().decode(byte_codec().encode(text)) == text.encode()


def test_encoding_outputs_are_consistent(spark):
    texts = [None, *EDGE_CASE_TEXTS]
    docs = create_corpus_df(spark, "documents", enumerate(texts))
    outputs = ["decoded", "packed_ids"]
    encoded_df = encode_documents(
        docs, vocabulary_path(RANK_FILE), outputs=[*outputs, "token_ids"]
    )
    actual = collect_sorted(encoded_df, "doc_id", "token_ids", *outputs)
    for text, (_, ids, decoded, packed) in zip(texts, actual, strict=True):
        assert list(ids) == rank_encoding().encode_ordinary(text or "")
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert decoded == (text or "").encode()


@pytest.mark.parametrize("outputs", [[], ["token_ids", "offsets"]])
def test_rejects_empty_or_unknown_outputs(spark, outputs):
    with pytest.raises(ValueError, match="Choose the outputs"):
        encode_documents(
            create_corpus_df(spark, "documents", []), "unread.tiktoken", outputs=outputs
        )


def test_decoding_returns_raw_bytes_for_partial_utf8_characters(spark):
    ids = rank_encoding().encode_ordinary("\U0001d518")
    rows = [(1, ids[:1]), (2, [None, *ids[1:]]), (3, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    decoded = collect_sorted(
        decode_documents(encoded_df, vocabulary_path(RANK_FILE)), "doc_id", "decoded"
    )
    (_, head), (_, tail), (_, decoded_null) = decoded
    assert head and tail and head + tail == "\U0001d518".encode()
    assert decoded_null == b""


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TEXTS | st.sampled_from(EDGE_CASE_TEXTS), max_size=4))
def test_pretoken_codec_matches_reference(name, texts):
    actual = pretoken_codec(name).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("touchline.llm.pretokens.CACHE_BYTES", 0)
    for text in (f"the {random_text(n // 2, 9)} end" for n in range(4)):
        actual = pretoken_codec(WORD_TOKENIZER).encode(pa.array([text]))
        assert actual.values.tolist() == reference_token_ids(text)


def test_tokenization_matches_reference_for_code_points_below_u2100():
    texts = [f"{c} A{c}b 1{c}{c}'S .{c}" for c in map(chr, range(0x2100))]
    actual = pretoken_codec(WORD_TOKENIZER).encode(pa.array(texts))
    assert all(
        np.array_equal(ids, reference_token_ids(text))
        for ids, text in zip(actual, texts)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_token_counts_are_independent_of_broadcast_size(spark, broadcast_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"the end, {random_text(n % 3, 9 + n)} of the {n}" for n in range(9)),
    ]
    docs = create_corpus_df(spark, "documents", enumerate(texts)).repartition(3)
    counts_df = count_tokens(docs, vocabulary_path(WORD_TOKENIZER), broadcast_bytes)
    expected = [(n, len(reference_token_ids(text))) for n, text in enumerate(texts)]
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == expected

"""Byte-level BPE with the tiktoken library and a local rank file.

Encoding and decoding are row-wise transformations and require no shuffle.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import document_text, with_struct_fields
from touchline.llm.ragged import Ragged, lengths_to_offsets
from touchline.llm.workers import broadcast_vocabulary

CHUNK_CHARS = 16_384

_OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}


@dataclass(frozen=True)
class SplitRule:
    """Rule for splitting text into pre-tokens, each of which is BPE-encoded independently.

    Attributes:
        pattern: The vocabulary's pre-tokenization regex.
        safe_boundary: Regex for positions where splitting does not change any match of `pattern`.
    """

    pattern: str
    safe_boundary: str

    def chunks(self, text: str, size: int) -> Iterator[str]:
        """Split text into chunks, ending each at the first safe boundary after `size` characters."""
        boundary = re.compile(self.safe_boundary)
        start = 0
        while match := boundary.search(text, start + size):
            yield text[start : match.start()]
            start = match.start()
        yield text[start:]


# The GPT-2 split pattern. The boundaries are safe because it has no lookbehind, and no match
# extends from non-whitespace into whitespace, or from a letter or digit into punctuation.
GPT2_SPLIT = SplitRule(
    pattern=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
    safe_boundary=r"(?<=\S)[ \t\n\r]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]",
)


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with one base64 token and rank per line."""

    def __init__(self, rank_file: bytes, split: SplitRule = GPT2_SPLIT):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._split = split
        self._encoding = self._encoding_for(split.pattern)

    def _encoding_for(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return self._encoding_for("(?s).+")

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        parts = []
        for chunk in self._split.chunks(text, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                ids = self._encoding.encode_ordinary(chunk)
            else:
                # A long chunk with no boundary would overflow the stack in tiktoken's regex engine.
                pretokens = (
                    match[0] for match in regex.finditer(self._split.pattern, chunk)
                )
                id_lists = map(self._unsplit_encoding.encode_ordinary, pretokens)
                ids = list(chain.from_iterable(id_lists))
            parts.append(np.array(ids, np.int32))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        starts = range(0, len(ids), CHUNK_CHARS)
        chunks = (ids[start : start + CHUNK_CHARS].tolist() for start in starts)
        return b"".join(map(self._encoding.decode_bytes, chunks))

    def encode_all(self, texts: pa.Array, chunk_chars: int = CHUNK_CHARS) -> Ragged:
        ids = [self.encode(text.as_py(), chunk_chars) for text in texts]
        return Ragged(
            np.concatenate([np.empty(0, np.int32), *ids]),
            lengths_to_offsets([*map(len, ids)]),
        )

    def decode_all(self, ids: Ragged) -> pa.BinaryArray:
        return pa.array(map(self.decode, ids), pa.binary())


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes, split: SplitRule) -> BytePairCodec:
    return BytePairCodec(rank_file, split)


def encode_documents(
    docs: DataFrame,
    rank_file: str | Path,
    split: SplitRule = GPT2_SPLIT,
    chunk_chars: int = CHUNK_CHARS,
    outputs: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """Tokenize each `text` in full and add the requested `outputs`, replacing same-named columns.

        token_ids     the token ids
        packed_ids    the token ids packed as little-endian unsigned 32-bit integers
        decoded       the token ids decoded to raw bytes, for round-trip validation

    One Python worker per task computes all outputs, so the ranks are held in memory only once.

    Null or empty text produces no tokens, and special token strings are treated as ordinary text.
    Long text is encoded in chunks of about `chunk_chars` characters, which does not affect the
    result. Other columns are not read, and duplicate rows are encoded independently.
    """
    if not outputs or not set(outputs) <= set(_OUTPUT_TYPES):
        raise ValueError(f"Choose the outputs from {', '.join(_OUTPUT_TYPES)}")
    ranks = broadcast_vocabulary(docs.sparkSession, rank_file)

    @F.arrow_udf(", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs))
    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(ranks.value, split)
        ids = codec.encode_all(texts, chunk_chars)
        converters = {
            "token_ids": Ragged.to_arrow,
            "packed_ids": Ragged.packed,
            "decoded": codec.decode_all,
        }
        return pa.StructArray.from_arrays(
            [converters[name](ids) for name in outputs], outputs
        )

    return with_struct_fields(docs, encode(document_text()))


def decode_documents(encoded_df: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode `token_ids` to raw bytes in `decoded`, replacing any column of that name.

    The output stays binary because a slice of tokens may end partway through a UTF-8 character.
    Null arrays and null ids produce no bytes. An id missing from the rank file fails the job.
    """
    ranks = broadcast_vocabulary(encoded_df.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_codec(ranks.value, GPT2_SPLIT).decode_all(
            Ragged.from_arrow(id_lists)
        )

    return encoded_df.withColumn("decoded", decode("token_ids"))

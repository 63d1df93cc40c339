"""Token id shard format: a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Tokens are encoded by their frequency rank in the shard. Plane 0 holds the top bit of every code.
The codes are then stably sorted by that bit, plane 1 holds their next bit, and so on. Rank and
select queries on the planes map a position to its token and a token to its positions.

File layout (all integers are little-endian):

    header      magic, token count, document count, alphabet size, bits per block, index size
    index       one zstd frame of 64-bit integers: the alphabet, the document ids and end offsets,
                the size of each block, and the popcount of each block
    blocks      one zstd frame per block, ordered by plane

A lookup reads the index and then only the blocks it needs.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import zstandard

from touchline.llm.ragged import Ragged, lengths_to_offsets

BLOCK_BITS = 1 << 16

_MAGIC = b"TLWAVE01"
_HEADER = struct.Struct("<8s5Q")


def write_shard(
    file: BinaryIO, doc_ids: np.ndarray, tokens: Ragged, block_bits: int = BLOCK_BITS
) -> None:
    """Write the token sequences of the documents `doc_ids` as one shard."""
    counts = np.bincount(tokens.values)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), _code_type(alphabet))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code[tokens.values]

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    blocks, popcounts = [], []
    for shift in reversed(range(_plane_count(alphabet))):
        zero_codes, one_codes = [], []
        for start in range(0, len(codes), block_bits):
            block = codes[start : start + block_bits]
            bits = block & (1 << shift) != 0
            blocks.append(compress(np.packbits(bits).tobytes()))
            zero_codes.append(block.compress(~bits))
            one_codes.append(block.compress(bits))
        popcounts.extend(map(len, one_codes))
        codes = np.concatenate(zero_codes + one_codes)

    sections = (
        alphabet,
        doc_ids,
        tokens.offsets[1:],
        list(map(len, blocks)),
        popcounts,
    )
    index = compress(
        b"".join(np.asarray(section, "<i8").tobytes() for section in sections)
    )
    sizes = (len(codes), len(doc_ids), len(alphabet), block_bits, len(index))
    file.write(b"".join([_HEADER.pack(_MAGIC, *sizes), index, *blocks]))


def _plane_count(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 0).bit_length()


def _code_type(alphabet: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(alphabet))


class BitPlane:
    """A bit vector with rank and select. `read_block` loads each block as a boolean array."""

    def __init__(
        self,
        size: int,
        block_bits: int,
        popcounts: np.ndarray,
        read_block: Callable[[int], np.ndarray],
    ):
        self._block_bits = block_bits
        self._read_block = read_block
        self._starts = np.minimum(np.arange(len(popcounts) + 1) * block_bits, size)
        self._ones_before = lengths_to_offsets(popcounts)
        self.zeros = size - int(self._ones_before[-1])

    def _block(self, block_id: int) -> np.ndarray:
        return self._read_block(block_id)[
            : self._starts[block_id + 1] - self._starts[block_id]
        ]

    def blocks(self) -> Iterator[np.ndarray]:
        return map(self._block, range(len(self._starts) - 1))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_ids, offsets = np.divmod(positions, self._block_bits)
        ranks = self._ones_before[block_ids]
        for block_id, indices in _group_indices(block_ids):
            if offsets[indices].any():
                ranks[indices] += lengths_to_offsets(self._block(block_id))[
                    offsets[indices]
                ]
        return ranks

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based rank k."""
        prefix_counts = self._ones_before if bit else self._starts - self._ones_before
        block_ids = np.searchsorted(prefix_counts, ranks, "right") - 1
        positions = self._starts[block_ids]
        for block_id, indices in _group_indices(block_ids):
            offsets = np.flatnonzero(self._block(block_id) == bit)
            positions[indices] += offsets[ranks[indices] - prefix_counts[block_id]]
        return positions


def _group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


class WaveletShard:
    """Reader for an open shard file. Positions are relative to the start of the shard."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        magic, self.size, num_docs, alphabet_size, block_bits, index_size = (
            _HEADER.unpack(file.read(_HEADER.size))
        )
        if magic != _MAGIC:
            raise ValueError("This is not a shard of token ids")
        index = np.frombuffer(self._decompress(file.read(index_size)), "<i8")
        sections = np.split(index, np.cumsum([alphabet_size, num_docs, num_docs]))
        self._alphabet, self.doc_ids, doc_ends, block_metadata = sections
        self.doc_offsets = np.concatenate([[0], doc_ends])

        block_sizes, popcounts = np.split(block_metadata, 2)
        self._block_offsets = (
            _HEADER.size + index_size + lengths_to_offsets(block_sizes)
        )
        num_blocks = -(-self.size // block_bits)
        self._planes = [
            BitPlane(
                self.size,
                block_bits,
                popcounts[start : start + num_blocks],
                partial(self._read, start),
            )
            for start in (
                plane * num_blocks for plane in range(_plane_count(self._alphabet))
            )
        ]

    def _read(self, first_block: int, block_id: int) -> np.ndarray:
        start, end = self._block_offsets[
            first_block + block_id : first_block + block_id + 2
        ].tolist()
        self._file.seek(start)
        packed = self._decompress(self._file.read(end - start))
        return np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, next_ranks = np.split(
                plane.rank(np.concatenate([positions, positions + 1])), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, plane.zeros + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in the position range [start, end)."""
        _, (low, high) = self._descend(token, start, self.size if end is None else end)
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        bits, span = self._descend(token, 0, self.size)
        positions = np.arange(*span)
        for plane, bit in zip(reversed(self._planes), reversed(bits)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(
        self, token: int, start: int, end: int
    ) -> tuple[list[bool], np.ndarray]:
        """Return the token's code bits and the range of its occurrences after the last plane."""
        codes = np.flatnonzero(self._alphabet == token)
        if not len(codes) or start >= end:
            return [], np.zeros(2, np.int64)
        bits = [
            bool(codes[0] >> shift & 1) for shift in reversed(range(len(self._planes)))
        ]
        span = np.clip([start, end], 0, self.size)
        for plane, bit in zip(self._planes, bits):
            span = plane.zeros + plane.rank(span) if bit else span - plane.rank(span)
        return bits, span

    def documents(self) -> Ragged:
        """Decode all documents by inverting the sorts from the last plane to the first."""
        codes = np.zeros(self.size, _code_type(self._alphabet))
        for shift, plane in enumerate(reversed(self._planes)):
            zero_codes = codes[: plane.zeros]
            one_codes = codes[plane.zeros :] | (1 << shift)
            merged_blocks = []
            for bits in plane.blocks():
                zeros = np.flatnonzero(~bits)
                ones = np.flatnonzero(bits)
                block = np.empty(len(bits), codes.dtype)
                block[zeros], zero_codes = (
                    zero_codes[: len(zeros)],
                    zero_codes[len(zeros) :],
                )
                block[ones], one_codes = one_codes[: len(ones)], one_codes[len(ones) :]
                merged_blocks.append(block)
            codes = np.concatenate(merged_blocks)
        return Ragged(self._alphabet.astype(np.int32)[codes], self.doc_offsets)

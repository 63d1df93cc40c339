"""Ragged arrays: one variable-length numeric sequence per document, as flat values and offsets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty and dropping null elements."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        values = lists.flatten()
        offsets = lengths_to_offsets(lengths)
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return cls(values.drop_null().to_numpy(), offsets)

    def to_arrow(self) -> pa.ListArray:
        values = self.values.astype(np.int32, copy=False)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def packed(self) -> pa.BinaryArray:
        """Serialize each sequence as little-endian unsigned 32-bit integers."""
        buffers = ((4 * self.offsets).astype(np.int32), self.values.astype("<u4"))
        size = len(self.offsets) - 1
        return pa.Array.from_buffers(
            pa.binary(), size, [None, *map(pa.py_buffer, buffers)]
        )

    def between(self, start: int, end: int) -> "Ragged":
        """Return the sequences from `start` (inclusive) to `end` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def expand(self, lookup_table: pa.ListArray) -> "Ragged":
        """Replace each value with the elements of the list at that index in `lookup_table`."""
        expanded = lookup_table.take(self.values)
        return Ragged(
            expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[self.offsets]
        )


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.StringArray]:
    """Split each text on ASCII whitespace and return the word indices and their dictionary."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = parts.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty string when split.
    empty_positions = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    word_codes = Ragged(
        np.delete(codes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
    return word_codes, encoded.dictionary

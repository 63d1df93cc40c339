"""Shuffle large numbers of small records as compressed blocks, called parcels.

Row overhead dominates when a small record, such as a hash and a position, is stored as a Spark row.
A parcel packs all of a batch's records for one destination group into a single row, in columnar
layout. This is only efficient when a batch has many records per group, so large group counts use
a multi-stage shuffle.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from touchline.llm.ragged import lengths_to_offsets

MAX_FAN_OUT = 1024


@dataclass(frozen=True)
class Route:
    """Shuffle plan for `fan_out ** hops` groups. Each hop routes on one digit of the group id."""

    fan_out: int
    hops: int

    @classmethod
    def to_groups(cls, min_groups: int, max_fan_out: int = MAX_FAN_OUT) -> "Route":
        """Return the route with the fewest hops that covers at least `min_groups` groups."""
        hops = max(1, math.ceil(math.log(min_groups, max_fan_out)))
        return cls(math.ceil(min_groups ** (1 / hops)), hops)

    @property
    def groups(self) -> int:
        return self.fan_out**self.hops

    def digit(self, hashes: np.ndarray, position: int) -> np.ndarray:
        """Extract one base-`fan_out` digit of the group id from well-distributed 64-bit hashes."""
        digits = (hashes.view(np.uint64) >> 16) // self.fan_out**position % self.fan_out
        return digits.astype(np.min_scalar_type(self.fan_out))

    def parcels(
        self,
        records: np.ndarray,
        source_group: int,
        digits: np.ndarray,
        only: np.ndarray | None = None,
    ) -> dict[int, bytes]:
        """Pack records into one parcel per next-hop group, optionally filtered by the mask `only`.

        Each record is a column of a 64-bit matrix. A hop shifts the record's digit into the source
        group id and drops the most significant digit. After the final hop, the group id is
        independent of the record's original source.
        """
        order = np.argsort(digits, kind="stable")
        if only is not None:
            order = order[only[order]]
        bounds = pairwise(lengths_to_offsets(np.bincount(digits[order])))
        return {
            (source_group * self.fan_out + digit)
            % self.groups: _delta_encode(records.take(order[start:end], 1))
            for digit, (start, end) in enumerate(bounds)
            if start < end
        }


def _delta_encode(records: np.ndarray) -> bytes:
    """Delta-encode the records, group the bytes by significance and compress with Zstandard."""
    deltas = np.diff(records, axis=1, prepend=0)
    byte_planes = deltas.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(parcels: Iterable[bytes], num_fields: int) -> np.ndarray:
    """Decode parcels and concatenate their records into a matrix with one row per field."""
    parts = [np.empty((num_fields, 0), np.int64)]
    for parcel in parcels:
        byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(
            num_fields, 8, -1
        )
        deltas = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)
        parts.append(deltas.reshape(num_fields, -1).cumsum(axis=1))
    return np.concatenate(parts, axis=1)

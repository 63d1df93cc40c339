"""Parse records from WARC files (ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex

BLANK_LINE = b"\r\n\r\n"

# Magic bytes at the start of a WARC record and of a gzip member.
_RECORD_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"

_HEADER_PATTERN = regex.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[^\r\n:\t ]+:|[\t ])[^\r\n]*\r\n)+)\r\n"
)
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_BYTES = 1 << 13
_READ_AHEAD_BYTES = 1 << 17


@dataclass(frozen=True)
class WarcRecord:
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        header_end = _HTTP_HEADER_END.search(self.block)
        return self.block[header_end.end() :] if header_end else b""


def _parse_header(match: regex.Match | None) -> tuple[dict[str, str], int, int] | None:
    """Return the header fields and record-relative block start and end, or None if malformed."""
    if not match or match.partial:
        return None
    unfolded = re.sub(r"\r\n[\t ]+", " ", match[1].decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
    fields = {name.lower(): value.strip("\t ") for name, _, value in pairs}
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    return fields, match.end(), match.end() + int(fields["content-length"])


class ArchiveRange:
    """Reads the records that start in a byte range of a file. They may extend far past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._held = file.read_at(
            min(end + _READ_AHEAD_BYTES, self._size) - start, start
        )
        self._gzipped = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, next offset) for each candidate record in the range.

        A payload can embed a well-formed record, so the range alone cannot rule out false matches.
        """
        magic = _GZIP_MAGIC if self._gzipped else _RECORD_MAGIC
        limit = self._end - self._start + len(magic) - 1
        for match in re.compile(re.escape(magic)).finditer(self._held, 0, limit):
            offset = self._start + match.start()
            parsed = self._unzipped(offset) if self._gzipped else self._framed(offset)
            if parsed:
                yield offset, parsed[-1]

    def record(self, offset: int) -> tuple[WarcRecord, int] | None:
        """Return the record at `offset` and the next record's offset, or None if corrupt."""
        if self._gzipped:
            return self._unzipped(offset)
        if not (frame := self._framed(offset)):
            return None
        fields, block_start, next_offset = frame
        return (
            WarcRecord(fields, self._bytes(block_start, next_offset - len(BLANK_LINE))),
            next_offset,
        )

    def _bytes(self, start: int, end: int) -> bytes:
        end = min(end, self._size)
        if end - self._start <= len(self._held) or start >= end:
            return self._held[start - self._start : end - self._start]
        return self._file.read_at(end - start, start)

    def _framed(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Parse an uncompressed record's fields, block start and next offset; skip its block."""
        read_size = _CHUNK_BYTES
        while match := _HEADER_PATTERN.match(
            self._bytes(offset, offset + read_size), partial=True
        ):
            if not match.partial or offset + read_size >= self._size:
                break
            read_size *= 4
        if not (header := _parse_header(match)):
            return None
        fields, block_start, block_end = header
        next_offset = offset + block_end + len(BLANK_LINE)
        if self._bytes(offset + block_end, next_offset) != BLANK_LINE:
            return None
        return fields, offset + block_start, next_offset

    def _unzipped(self, offset: int) -> tuple[WarcRecord, int] | None:
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        try:
            while not decompressor.eof and (
                chunk := self._bytes(offset, offset + _CHUNK_BYTES)
            ):
                data += decompressor.decompress(chunk)
                offset += len(chunk)
                if not _RECORD_MAGIC.startswith(data[: len(_RECORD_MAGIC)]):
                    return None
        except zlib.error:
            return None
        data = bytes(data)
        if not decompressor.eof or not (
            header := _parse_header(_HEADER_PATTERN.match(data))
        ):
            return None
        fields, block_start, block_end = header
        if data[block_end:] != BLANK_LINE:
            return None
        return WarcRecord(fields, data[block_start:block_end]), offset - len(
            decompressor.unused_data
        )

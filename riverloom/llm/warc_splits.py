"""Split large Zstandard archives at frame boundaries so tasks can decode them in parallel with bounded memory.

Boundaries are computed from the sizes in frame and block headers, without decompressing. Searching
for the magic number alone is unreliable because a payload may contain embedded Zstandard frames.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem

# A skippable frame header holds a magic number and a size. The dictionary frame uses a dedicated magic number.
SKIPPABLE_HEADER = "<II"
SKIPPABLE_HEADER_BYTES = 8
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

# Layout of a regular (non-skippable) frame, per RFC 8878.
_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_CHECKSUM_FLAG, _REPEATED_BYTE_BLOCK = 0b100, 1

_WINDOW_BYTES = 4 << 20


class Split(NamedTuple):
    """A frame-aligned byte range, plus the byte range of the dictionary frame active at its start, if any."""

    start: int
    end: int
    dictionary_start: int
    dictionary_end: int


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def open_archive(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_filesystem(uri)
    return fs.open_input_file(path)


def parse_skippable_header(header: bytes | memoryview) -> tuple[int, int]:
    """Return the magic number and size from ``header``. The size is only meaningful for skippable frames."""
    return struct.unpack(
        SKIPPABLE_HEADER,
        bytes(header[:SKIPPABLE_HEADER_BYTES]).ljust(SKIPPABLE_HEADER_BYTES, b"\0"),
    )


def find_splits(archive: pa.NativeFile, split_bytes: int) -> Iterator[Split]:
    """Yield splits covering the archive, each ending at the first valid frame that brings it to ``split_bytes``.

    Corrupt byte ranges are kept inside a split so that its decoder reports them.
    """
    scanner = _FrameScanner(archive)
    start = 0
    offset = 0
    active_dict_range = latest_dict_range = (0, 0)
    while offset < scanner.size:
        if (end := scanner.end_of(offset)) is None:
            offset = scanner.next_after(offset)
            continue
        if scanner.magic_at(offset) == DICTIONARY_MAGIC:
            latest_dict_range = (offset, end)
        if end - start >= split_bytes:
            yield Split(start, end, *active_dict_range)
            start, active_dict_range = end, latest_dict_range
        offset = end
    if start < scanner.size:
        yield Split(start, scanner.size, *active_dict_range)


class _FrameScanner:
    """Scans the frame and block headers of an archive through a sliding read buffer."""

    def __init__(self, archive: pa.NativeFile):
        self._archive, self.size = archive, archive.size()
        self._start, self._window = 0, b""

    def magic_at(self, offset: int) -> int:
        return parse_skippable_header(self._read(offset, SKIPPABLE_HEADER_BYTES))[0]

    def end_of(self, offset: int) -> int | None:
        """Return the end of the frame at ``offset``, or None if its sizes lead to neither another frame nor EOF."""
        header = self._read(offset, _MAX_FRAME_HEADER_BYTES).ljust(
            _MAX_FRAME_HEADER_BYTES, b"\0"
        )
        magic, size = parse_skippable_header(header)
        if magic in SKIPPABLE_MAGICS:
            end = offset + SKIPPABLE_HEADER_BYTES + size
            return end if end <= self.size else None
        if not header.startswith(zstandard.FRAME_HEADER):
            return None
        end = offset + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end <= self.size:
            block_header = int.from_bytes(
                self._read(end, _BLOCK_HEADER_BYTES), "little"
            )
            is_last = block_header & 1
            block_type = block_header >> 1 & 0b11
            size = block_header >> 3
            end += _BLOCK_HEADER_BYTES + (
                1 if block_type == _REPEATED_BYTE_BLOCK else size
            )
        if header[len(zstandard.FRAME_HEADER)] & _CHECKSUM_FLAG:
            end += _CHECKSUM_BYTES
        return end if end == self.size or self._starts_frame(end) else None

    def next_after(self, offset: int) -> int:
        """Return the offset of the next candidate frame start, or the archive size if there is none."""
        for start in range(
            offset + 1, self.size, _WINDOW_BYTES - len(zstandard.FRAME_HEADER)
        ):
            if (
                index := self._read(start, _WINDOW_BYTES).find(zstandard.FRAME_HEADER)
            ) >= 0:
                return start + index
        return self.size

    def _starts_frame(self, offset: int) -> bool:
        is_record = (
            self._read(offset, len(zstandard.FRAME_HEADER)) == zstandard.FRAME_HEADER
        )
        return is_record or self.magic_at(offset) in SKIPPABLE_MAGICS

    def _read(self, offset: int, length: int) -> bytes:
        if offset >= self.size:
            return b""
        if offset < self._start or min(offset + length, self.size) > self._start + len(
            self._window
        ):
            self._start, self._window = offset, self._archive.read_at(
                min(_WINDOW_BYTES, self.size - offset), offset
            )
        return self._window[offset - self._start : offset - self._start + length]

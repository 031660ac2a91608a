"""Tokenize Arrow batches of text into words without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Equivalent tokenization in Spark SQL: a word is a run of characters other than ASCII whitespace.
WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"

CHUNK_BYTES = 2 << 20


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about ``chunk_bytes`` of text to limit memory usage. A text never spans two chunks."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // chunk_bytes, return_index=True
    )
    for bounds in pairwise([*starts.tolist(), len(texts)]):
        yield bounds
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks by applying :func:`chunk_bounds` to their ``text`` column."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive byte ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a binary array. Inverse of :func:`to_binary_array`."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def unpack_binary_column(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of ``dtype`` elements and the row offsets into that array."""
    offsets, data = from_binary_array(
        pa.concat_arrays([values]).cast(pa.large_binary())
    )
    return data.view(dtype), offsets // dtype.itemsize


class Words:
    """Dictionary-encoded words of a batch of texts, tokenized on ASCII whitespace.

    ``ids`` holds each word's index into ``distinct``. The words of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        encoded = to_utf8_bytes(texts)
        self._bytes = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = (self._bytes != 0x20) & (
            (self._bytes < 0x09) | (self._bytes > 0x0D)
        )
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        words = to_binary_array(
            sizes_to_offsets(self._ends - self._starts), self._bytes[is_word_byte]
        ).dictionary_encode()
        self.ids: np.ndarray = words.indices.to_numpy()
        self.distinct: pa.Array = words.dictionary
        self.bounds: np.ndarray = np.searchsorted(self._starts, self._text_starts)

    @cached_property
    def vocabulary(self) -> list[bytes]:
        """The distinct words as Python ``bytes`` objects."""
        return to_utf8_bytes(self.distinct)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def character_spans(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets, within its text, of each ``first_word`` to ``last_word`` span."""
        continuation_offsets = np.flatnonzero((self._bytes & 0xC0) == 0x80)
        byte_offsets = (
            self._text_starts[self.text_of(first_word)],
            self._starts[first_word],
            self._ends[last_word],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start

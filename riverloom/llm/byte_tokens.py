"""Lossless tokenizers whose tokens decode to the exact input bytes, so every token has a byte offset."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riverloom.llm.words import (
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    to_utf8_bytes,
)

_CACHE_BYTES = 64 << 20
_SEGMENTS_PER_CALL = 1024
_TOKEN_ID_DTYPE = np.dtype("<i4")

# Synthetic text used to detect whether a model normalizes characters or whitespace.
_PROBE_TEXT = (
    "  It's  a\tProbe,\n\nof 12 \ufb01ne words:\u00a0naïve... e\u0301 東京.\r\n end.  "
)


def _byte_mask(*byte_sets: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(chain(*byte_sets)))


_IS_PUNCTUATION = _byte_mask(b".,;:!?")
_IS_LETTER = _byte_mask(range(0x41, 0x5B), range(0x61, 0x7B))
_IS_GRAPHIC = _byte_mask(range(0x21, 0x7F))
# UTF-8 lead bytes of characters that cannot be whitespace.
_IS_NON_SPACE = _IS_GRAPHIC | _byte_mask(range(0xC3, 0xE1), range(0xE4, 0xF5))


class ByteLevelBpe:
    """Wraps a byte-level ``tokenizers`` definition. Special-token strings are encoded as plain text."""

    def __init__(self, definition: bytes):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.splits_at_words = (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token id. The vocabulary maps non-printable bytes to code points from U+0100."""
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
        ]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 0x100)
        )
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        return [
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def encode(self, parts: list[str], whole: bool) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                parts, add_special_tokens=False
            )
        ]


class SentencePieceTokenizer:
    """Wraps a ``sentencepiece`` model that prepends a space to every text."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        crosses_boundary = re.compile(
            rb"[^ ] |[A-Za-z][.,;:!?]|\n.|.\n", re.DOTALL
        ).search
        vocab_bytes, (ids,) = self.spellings(), self.encode([_PROBE_TEXT], whole=False)
        is_lossless = (
            b"".join(vocab_bytes[token_id] for token_id in ids) == _PROBE_TEXT.encode()
        )
        self.splits_at_words = is_lossless and not any(
            map(crosses_boundary, vocab_bytes)
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token id. U+2581 decodes to a space, and a piece such as <0x0A> to that byte."""
        processor = self._processor
        pieces = (
            (processor.id_to_piece(token_id), processor.is_byte(token_id))
            for token_id in range(len(processor))
        )
        return [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace("\u2581", " ").encode()
            )
            for piece, is_byte in pieces
        ]

    def encode(self, parts: list[str], whole: bool) -> list[list[int]]:
        if whole:
            return self._processor.encode([text[1:] for text in parts], num_threads=1)
        # A newline never merges with other tokens, so prepending one isolates a segment from the model's prefix space.
        prefix_len = len(self._processor.encode("\n"))
        return [
            ids[prefix_len:]
            for ids in self._processor.encode(
                ["\n" + part for part in parts], num_threads=1
            )
        ]


def load(path: str) -> ByteLevelBpe | SentencePieceTokenizer:
    """Load a tokenizer from a ``.json`` definition or a ``sentencepiece`` model."""
    return (ByteLevelBpe if path.endswith(".json") else SentencePieceTokenizer)(
        Path(path).read_bytes()
    )


class TokenBatch(NamedTuple):
    """Tokens for a batch of texts. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``, and ``sizes`` are in bytes."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


class JointEncoder:
    """Encodes each text, prefixed with a space, with several tokenizers at once.

    If no tokenizer merges or uses context across the start of a word or its trailing punctuation, texts
    are split into segments at those boundaries and each distinct segment is encoded only once. Otherwise
    each text is a single segment. Both paths produce the same ids.
    """

    def __init__(self, tokenizers: Sequence[ByteLevelBpe | SentencePieceTokenizer]):
        self._tokenizers = tokenizers
        self._whole = not all(tokenizer.splits_at_words for tokenizer in tokenizers)
        # Parallel arrays: the cached segments, followed by their token ids for each tokenizer.
        self._cache = [pa.array([], pa.large_binary())] * (1 + len(tokenizers))

    @cached_property
    def spellings(self) -> list[pa.Array]:
        """The bytes of every token id, for each tokenizer."""
        return [
            pa.array(tokenizer.spellings(), pa.large_binary())
            for tokenizer in self._tokenizers
        ]

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Return one batch per tokenizer. A text has no tokens if it is null, empty or fails to round-trip in any."""
        prefixed = [text and b" " + text for text in to_utf8_bytes(texts)]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_bounds = sizes_to_offsets([len(text) for text in prefixed])
        is_boundary = (
            np.zeros(len(data) + 1, bool)
            if self._whole
            else _find_word_boundaries(data)
        )
        is_boundary[text_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = to_binary_array(boundaries, data).dictionary_encode()
        part_bounds = np.searchsorted(boundaries, text_bounds)

        batches, is_lossless = [], np.ones(len(prefixed), bool)
        for distinct_part_ids, vocab_bytes in zip(
            self._recall(parts.dictionary), self.spellings
        ):
            offsets, packed = from_binary_array(distinct_part_ids.take(parts.indices))
            ids = packed.view(_TOKEN_ID_DTYPE)
            bounds = offsets[part_bounds] // _TOKEN_ID_DTYPE.itemsize
            sizes = pc.binary_length(vocab_bytes).to_numpy()[ids]
            is_lossless &= np.diff(sizes_to_offsets(sizes)[bounds]) == np.diff(
                text_bounds
            )
            batches.append(TokenBatch(ids, sizes, bounds))
        return (
            batches
            if is_lossless.all()
            else [_filter_tokens(batch, is_lossless) for batch in batches]
        )

    def _recall(self, parts: pa.Array) -> list[pa.Array]:
        """Look up the token ids of distinct segments in a bounded cache, encoding and caching any misses."""
        while sum(column.nbytes for column in self._cache) > _CACHE_BYTES:
            # Frequent segments tend to be cached first, so evict the newest entries.
            self._cache = [column[: 2 * len(column) // 3] for column in self._cache]
        matches = pc.index_in(self._cache[0], parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._cache[0]) + np.arange(len(misses))
            new_parts = parts.take(misses)
            new_entries = [
                new_parts,
                *(
                    self._ids(new_parts, *pair)
                    for pair in zip(self._tokenizers, self.spellings)
                ),
            ]
            self._cache = [
                pa.concat_arrays(columns) for columns in zip(self._cache, new_entries)
            ]
        return [column.take(cache_indices) for column in self._cache[1:]]

    def _ids(
        self,
        parts: pa.Array,
        tokenizer: ByteLevelBpe | SentencePieceTokenizer,
        vocab_bytes: pa.Array,
    ) -> pa.Array:
        """Return the packed token ids of each segment, left empty if they do not decode back to it."""
        texts = [part.decode(errors="replace") for part in to_utf8_bytes(parts)]
        batches = (
            texts[start : start + _SEGMENTS_PER_CALL]
            for start in range(0, len(texts), _SEGMENTS_PER_CALL)
        )
        encoded = [
            ids for batch in batches for ids in tokenizer.encode(batch, self._whole)
        ]
        ids = np.fromiter(chain(*encoded), _TOKEN_ID_DTYPE)
        counts = np.fromiter(map(len, encoded), np.int64)
        offsets, decoded = from_binary_array(vocab_bytes.take(ids))
        is_lossless = pc.equal(
            to_binary_array(offsets[sizes_to_offsets(counts)], decoded), parts
        ).to_numpy(zero_copy_only=False)
        return to_binary_array(
            sizes_to_offsets(counts * is_lossless) * _TOKEN_ID_DTYPE.itemsize,
            ids[np.repeat(is_lossless, counts)],
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag offsets before a word's single leading space, before its trailing punctuation, or after a single newline."""
    padded = np.pad(data, 2)
    second_prev_byte, prev_byte, current_byte, next_byte = (
        padded[shift : shift + len(data) + 1] for shift in range(4)
    )
    return (
        (current_byte == 0x20) & (prev_byte != 0x20) & _IS_NON_SPACE[next_byte]
        | _IS_LETTER[prev_byte] & _IS_PUNCTUATION[current_byte]
        | (prev_byte == 0x0A)
        & _IS_GRAPHIC[second_prev_byte]
        & _IS_NON_SPACE[current_byte]
    )


def _filter_tokens(tokens: TokenBatch, text_mask: np.ndarray) -> TokenBatch:
    counts = np.diff(tokens.bounds)
    token_mask = np.repeat(text_mask, counts)
    return TokenBatch(
        tokens.ids[token_mask],
        tokens.sizes[token_mask],
        sizes_to_offsets(counts * text_mask),
    )

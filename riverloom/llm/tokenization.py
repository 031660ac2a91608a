"""Tokenizes documents and splits the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riverloom.llm.sharing import broadcast_with_code
from riverloom.llm.words import (
    Words,
    to_binary_array,
    from_binary_array,
    sizes_to_offsets,
    ranges,
    iter_text_chunks,
    to_utf8_bytes,
)
from riverloom.runtime import ensure_parallelism

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 256

# Common Latin, Greek and Cyrillic letters that remain letters after normalization or lowercasing.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ωЀ-џ]"

# Synthetic text on which the per-word fast path gives wrong ids if a tokenizer is sensitive to whitespace, case or context.
_PROBE_TEXT = " It's  a\tProbe,\n\nof 12 WORDS: naïve... e\u0301 \u0301 ΟΔΟΣ 東京. (x), 's \r\n end. "


class Encoder:
    """Wraps a ``tokenizers`` definition and caches token ids per word when doing so does not change the output.

    Caching applies to tokenizers that discard whitespace, ignore case and split punctuation from letters.
    All others fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = self._word_ids = pa.array([], pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        return np.isin(
            np.arange(max(vocab.values()) + 1),
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)],
        )

    @cached_property
    def by_word(self) -> bool:
        return np.array_equal(
            self._ids(_PROBE_TEXT.encode()),
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids, sizes = self._encode_each(to_utf8_bytes(texts))
        return ids, sizes_to_offsets(sizes)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        word_parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        offsets, data = from_binary_array(
            self._recall(word_parts.dictionary).take(word_parts.indices)
        )
        offsets, data = from_binary_array(
            to_binary_array(offsets[::2].copy(), data).take(words.ids)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in a bounded cache, encoding and caching any misses."""
        if len(self._words) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._words, self._word_ids = (
                self._words[: _MAX_CACHED_WORDS // 2],
                self._word_ids[: _MAX_CACHED_WORDS // 2],
            )
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        is_alpha = _is_alphabetic(words)
        for batched in (True, False):
            if len(
                misses := np.flatnonzero((cache_indices < 0) & (is_alpha == batched))
            ):
                cache_indices[misses] = len(self._words) + np.arange(len(misses))
                self._learn(words.take(misses), batched)
        return self._word_ids.take(cache_indices)

    def _learn(self, words: pa.Array, batched: bool) -> None:
        encode = self._encode_together if batched else self._encode_each
        word_bytes = to_utf8_bytes(words)
        encoded_chunks = (
            encode(word_bytes[start : start + _WORDS_PER_CALL])
            for start in range(0, len(word_bytes), _WORDS_PER_CALL)
        )
        ids, sizes = map(np.concatenate, zip(*encoded_chunks))
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids,
                to_binary_array(sizes_to_offsets(sizes) * TOKEN_ID_DTYPE.itemsize, ids),
            ]
        )

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in one call, falling back to per-word calls unless each has one end-of-word token."""
        ids = self._ids(b" ".join(words))
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _is_alphabetic(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(
        words.view(pa.large_string()), f"^{_LETTER}+$"
    ).to_numpy(zero_copy_only=False)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two entries: its ASCII-lowercased stem and its trailing punctuation.

    If the stem is not alphabetic, the entries are the unchanged word and an empty string.
    """
    offsets, data = from_binary_array(words)
    stems = pc.ascii_rtrim(words.view(pa.large_string()), ".,;:!?")
    is_alpha = _is_alphabetic(stems)
    split_offsets = np.where(
        is_alpha, offsets[:-1] + pc.binary_length(stems).to_numpy(), offsets[1:]
    )
    is_upper = (
        np.repeat(is_alpha, np.diff(offsets)) & (data >= ord("A")) & (data <= ord("Z"))
    )
    return to_binary_array(
        np.insert(offsets, np.arange(1, len(offsets)), split_offsets),
        data + is_upper * np.uint8(0x20),
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, as an argument or in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into pieces of at most ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids``. ``ids`` holds little-endian unsigned 32-bit integers, and
    ``start`` is the piece's token offset within the document. A null or empty text yields one piece containing
    only ``eos_id``. Every row is encoded without truncation, including duplicates and rows with a null id.
    Empty input gives empty output, and other columns are ignored. The tokenizer file is read on the driver.
    """
    encoder = broadcast_with_code(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            ids, bounds = encoder.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id)
            sizes = np.diff(bounds) + 1
            piece_counts = -(-sizes // max_tokens)
            doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                sizes[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": to_binary_array(
                        sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize, ids
                    ).cast(pa.binary()),
                }
            )

    texts = ensure_parallelism(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )

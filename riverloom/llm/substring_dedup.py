"""Removes long word sequences that also occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content.
Each window of words has an anchor (its minimizer: the smallest n-gram hash in the window), and consecutive
windows with the same anchor form a passage. Identical windows have identical anchors, so a passage is sent
only to its anchor's shard. There it is indexed and matched against passages from earlier documents, and
matching statistics of at least the window length mark the spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.llm.fm_index import FmIndex
from riverloom.llm.words import (
    WORDS_SQL,
    Words,
    sizes_to_offsets,
    ranges,
    iter_text_chunks,
    to_utf8_bytes,
)
from riverloom.operators.skew import lookup_join
from riverloom.runtime import (
    CheckpointedTable,
    aliased_columns,
    save,
    ensure_parallelism,
)

_PASSAGE_SCHEMA = "doc_id long, start int, length int, anchor long, digest long"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    docs: DataFrame,
    window_words: int = 50,
    shard_words: int = 1_000_000,
    anchor_passages: int = 512,
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, spans, text``, where ``spans`` holds the disjoint ranges of removed
    word positions and ``text`` holds the remaining words joined by single spaces. Words are split on ASCII
    whitespace. Matches are computed on the original input, and repeats within a single document are kept.
    A null or empty text has no words, and texts are never truncated. Rows with a null id are dropped, empty
    input gives empty output, and other columns are ignored. Rows that share an id are treated as duplicates
    of one document, and each produces an output row.

    ``shard_words`` sets the target size of each index, and ``anchor_passages`` limits the number of distinct
    passages that one anchor can add to it. Neither affects the result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    passages = save(
        ensure_parallelism(texts).mapInArrow(
            partial(_split_passages, window_words), _PASSAGE_SCHEMA
        )
    ).df
    shared_passages = save(
        lookup_join(passages, save(_shared_anchors(passages)), "anchor")
    )
    candidates, max_index_words = _split_skewed_anchors(
        shared_passages, texts, window_words, anchor_passages
    )

    # Deduplicate passages before indexing so that a large group of duplicates does not fill a shard.
    distinct_passages = (
        candidates.groupBy("anchor", "digest")
        .agg(
            *aliased_columns(
                first="min(struct(doc_id, start, length))", last_doc_id="max(doc_id)"
            )
        )
        .select("anchor", "digest", "first.*", "last_doc_id")
    )
    n_shards = max(
        -(-max_index_words // shard_words),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    matches = (
        _with_passage_text(distinct_passages, texts)
        .selectExpr("*", f"int(pmod(xxhash64(anchor), {n_shards})) AS shard")
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window_words),
            "anchor long, digest long, first_doc_id long, for_first boolean, match_start int, match_end int",
        )
    )
    matches_by_doc = (
        candidates.join(matches, ["anchor", "digest"])
        .filter("for_first = (doc_id = first_doc_id)")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                matches="collect_set(struct(start + match_start AS start, start + match_end AS end))"
            )
        )
    )
    return texts.join(matches_by_doc.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_matches,
        f"doc_id long, n_words long, n_removed long, spans {_SPANS_TYPE}, text string",
    )


def _split_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = max(1, 2 * window // 5)
    for batch in iter_text_chunks(batches):
        words = Words(batch["text"])
        window_starts = ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
        )
        if not len(window_starts):
            continue
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64
        )[words.ids]
        anchors = _sliding_minimum(
            _ngram_hashes(hashes, ngram_size), window - ngram_size + 1
        )[window_starts]
        is_run_start = np.concatenate(
            [
                [True],
                (anchors[1:] != anchors[:-1])
                | np.isin(window_starts[1:], words.bounds),
            ]
        )
        # Periodic text can keep the same anchor indefinitely, so cap each passage at `window` windows.
        run_offsets = np.arange(len(window_starts)) - np.maximum.accumulate(
            np.arange(len(window_starts)) * is_run_start
        )
        first_windows = np.flatnonzero(run_offsets % window == 0)
        passage_starts, lengths = (
            window_starts[first_windows],
            np.diff(first_windows, append=len(window_starts)) + window - 1,
        )
        hash_view, doc_indices = memoryview(hashes), words.text_of(passage_starts)
        hash_slices = (
            hash_view[start : start + size]
            for start, size in zip(passage_starts.tolist(), lengths.tolist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": (passage_starts - words.bounds[doc_indices]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors[first_windows].view(np.int64),
                "digest": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, hash_slices), np.uint64
                ).view(np.int64),
            }
        )


def _ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    combined = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        combined += hashes[offset : offset + len(combined)]
        combined *= _HASH_MULTIPLIER
    return combined


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _shared_anchors(passages: DataFrame) -> DataFrame:
    """Return the anchors that occur in more than one document. Only their passages can be part of a match."""
    return (
        passages.groupBy("anchor")
        .agg(*aliased_columns(shared="min(doc_id) < max(doc_id)"))
        .filter("shared")
        .select("anchor")
    )


def _split_skewed_anchors(
    passages: CheckpointedTable, texts: DataFrame, window: int, max_passages: int
) -> tuple[DataFrame, int]:
    """Split the passages of skewed anchors into individual windows, each anchored by its own hash.

    An anchor is skewed if it has more than ``max_passages`` distinct passages, as when a third of the
    corpus quotes the same sentence. Splitting distributes its windows evenly across shards.
    Also returns an upper bound on the number of words to index for the distinct passages and windows.
    """
    by_anchor = (
        passages.df.select("anchor", "digest", "length").distinct().groupBy("anchor")
    )
    max_words_sql = f"if(count(1) > {max_passages}, {window} * sum(length - {window} + 1), sum(length))"
    anchor_stats = by_anchor.agg(
        *aliased_columns(crowded=f"count(1) > {max_passages}", words=max_words_sql)
    )
    # Aggregate all non-skewed anchors into a single row.
    anchor_stats = anchor_stats.groupBy(
        "crowded", *aliased_columns(anchor="if(crowded, anchor, NULL)")
    ).agg(*aliased_columns(words="sum(words)"))
    anchor_stats = save(
        anchor_stats, crowded="count_if(crowded)", words="coalesce(sum(words), 0)"
    )
    if not anchor_stats.metrics["crowded"]:
        return passages.df, anchor_stats.metrics["words"]
    skewed_anchors = anchor_stats.narrowed(
        anchor_stats.df.filter("crowded").select("anchor", "crowded")
    )
    flagged = lookup_join(passages.df, skewed_anchors, "anchor", "left")
    windows = (
        _with_passage_text(
            flagged.filter("crowded").select("doc_id", "start", "length"), texts
        )
        .selectExpr("doc_id", "start", f"{WORDS_SQL} AS words", "length")
        .selectExpr("*", f"explode(sequence(0, length - {window})) AS offset")
        .selectExpr(
            "doc_id",
            "start + offset AS start",
            f"slice(words, offset + 1, {window}) AS words",
        )
        .select(
            "doc_id",
            "start",
            *aliased_columns(
                length=str(window),
                anchor="xxhash64(words)",
                digest="xxhash64(1, words)",
            ),
        )
    )
    windows = windows.join(_shared_anchors(windows), "anchor")
    return (
        flagged.filter("crowded IS NULL").drop("crowded").unionByName(windows),
        anchor_stats.metrics["words"],
    )


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each passage's ``text``. Each document is sent to Python once, regardless of its passage count."""
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct(*passages.columns)).alias("passages")
    )
    joined = texts.join(passages_by_doc.hint("shuffle_hash"), "doc_id")
    return joined.mapInArrow(
        _extract_passage_text, f"{passages.schema.toDDL()}, text string"
    )


def _extract_passage_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        words = [text.split() for text in to_utf8_bytes(batch["text"])]
        passages = pa.RecordBatch.from_struct_array(batch["passages"].flatten())
        span_columns = (
            batch["passages"].value_parent_indices(),
            passages["start"],
            passages["length"],
        )
        passage_texts = [
            b" ".join(words[row][start : start + size])
            for row, start, size in zip(*(col.to_pylist() for col in span_columns))
        ]
        yield passages.append_column(
            "text", pa.array(passage_texts, pa.binary()).view(pa.string())
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Query the shard's index with each passage: once for its first document and once for all later ones."""
    words = Words(shard["text"])
    first_doc_ids = shard["doc_id"].to_numpy()
    last_doc_ids = shard["last_doc_id"].to_numpy()
    index = FmIndex(words.ids, words.bounds, first_doc_ids)

    duplicated_rows = np.flatnonzero(last_doc_ids > first_doc_ids)
    query_rows = np.concatenate([np.arange(len(shard)), duplicated_rows])
    doc_id_cutoffs = np.concatenate([first_doc_ids, last_doc_ids[duplicated_rows]])
    sizes = np.diff(words.bounds)[query_rows]
    match_lengths = index.matching_statistics(
        words.ids, words.bounds[query_rows], sizes, doc_id_cutoffs, at_least=window
    )

    # Keep only the longest match ending at each word.
    positions = np.flatnonzero(match_lengths >= window)
    positions = positions[np.diff(positions + match_lengths[positions], prepend=-1) > 0]
    offsets = sizes_to_offsets(sizes)
    query_indices = np.searchsorted(offsets, positions, side="right") - 1
    starts = (positions - offsets[query_indices]).astype(np.int32)
    return pa.table(
        {
            "anchor": shard["anchor"].take(query_rows[query_indices]),
            "digest": shard["digest"].take(query_rows[query_indices]),
            "first_doc_id": first_doc_ids[query_rows[query_indices]],
            "for_first": query_indices < len(shard),
            "match_start": starts,
            "match_end": starts + match_lengths[positions],
        }
    )


def _remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in iter_text_chunks(batches):
        word_counts, removed_counts, spans, cleaned_texts = zip(
            *map(
                _remove_spans,
                to_utf8_bytes(batch["text"]),
                batch["matches"].to_pylist(),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(word_counts, pa.int64()),
                "n_removed": pa.array(removed_counts, pa.int64()),
                "spans": pa.array(spans, span_type),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )


def _remove_spans(
    text: bytes, matches: list[dict] | None
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    words, spans = text.split(), []
    for start, end in sorted((match["start"], match["end"]) for match in matches or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    n_words = len(words)
    for start, end in reversed(spans):
        del words[start:end]
    return n_words, n_words - len(words), spans, b" ".join(words)

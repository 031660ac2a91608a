"""Aligns the output of two tokenizers, A and B, on the same text, to transfer labels or logits between them.

A *link* is a pair of an A token and a B token whose byte ranges overlap. Two tokens overlap if and only if one
starts within the other, so an as-of join in each direction finds all links. Token boundaries shared by both
sides split the text into *groups*, the shortest token sequences that cover the same bytes.

A document's links are packed in text order as little-endian 64-bit integers: the A token id in the upper
32 bits, the B token id in the next 30, and two flag bits for whether the B and A tokens end at this link.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverloom.llm import byte_tokens
from riverloom.llm.byte_tokens import JointEncoder, TokenBatch
from riverloom.llm.sharing import broadcast_with_code
from riverloom.llm.words import (
    to_binary_array,
    from_binary_array,
    chunk_bounds,
    sizes_to_offsets,
    iter_text_chunks,
    unpack_binary_column,
)
from riverloom.runtime import (
    aliased_columns,
    save,
    new_scratch_path,
    ensure_parallelism,
)

_LINK_DTYPE = np.dtype("<i8")
_A_ENDS, _B_ENDS, _GROUP_ENDS = 1, 2, 3
_FLAG_BITS, _B_BITS = 2, 30

# Number of pair counts a task buffers before compacting them and, if necessary, flushing.
_PAIRS_PER_TASK = 2_000_000


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Return ``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for every ``doc_id, text`` row.

    Each tokenizer is the path to a byte-level ``tokenizers`` definition or a ``sentencepiece`` model, and is
    read on the driver. Both encode the full text with a leading space, without truncation or special tokens.
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``, and ``links`` is packed as described in the module docstring.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers, has no tokens:
    its counts are zero, and ``groups`` and ``links`` are empty. Duplicate rows and rows with a null id are each
    aligned, empty input gives empty output, and other columns are ignored.
    """
    encoder = broadcast_with_code(
        docs.sparkSession,
        JointEncoder([byte_tokens.load(tokenizer_a), byte_tokens.load(tokenizer_b)]),
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = _id_labels(max(map(len, encoder.value.spellings)))
        for batch in iter_text_chunks(batches):
            a, b = encoder.value.encode(batch["text"])
            links = _find_overlaps(a, b)
            link_bounds = np.searchsorted(links.a, a.bounds)
            group_ends = np.flatnonzero(links.ends == _GROUP_ENDS)
            packed = (
                a.ids[links.a].astype(_LINK_DTYPE) << _B_BITS | b.ids[links.b]
            ) << _FLAG_BITS | links.ends
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": np.diff(a.bounds),
                    "n_b": np.diff(b.bounds),
                    "n_groups": np.diff(np.searchsorted(group_ends, link_bounds)),
                    "n_links": np.diff(link_bounds),
                    "groups": _format_groups(
                        a, b, links.a[group_ends], links.b[group_ends], labels
                    ),
                    "links": to_binary_array(
                        link_bounds * _LINK_DTYPE.itemsize, packed
                    ).cast(pa.binary()),
                }
            )

    counts_ddl = "n_a long, n_b long, n_groups long, n_links long"
    texts = ensure_parallelism(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts.mapInArrow(
        align_batches, f"doc_id long, {counts_ddl}, groups string, links binary"
    )


class _Links(NamedTuple):
    """The batch indices of each link's A and B tokens, and flags for which of them end at the link."""

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray


def _find_overlaps(a: TokenBatch, b: TokenBatch) -> _Links:
    """Find overlapping tokens. Offsets are cumulative across the batch, so they are sorted as ``merge_asof`` requires."""
    a_offsets = sizes_to_offsets(a.sizes)
    b_offsets = sizes_to_offsets(b.sizes)
    a_starts = _starts(a, a_offsets, "a")
    b_starts = _starts(b, b_offsets, "b")
    # a + b strictly increases from link to link, so indexing by it deduplicates and sorts the results of both joins.
    a_by_sum = np.full(len(a_starts) + len(b_starts), -1)
    for left, right in ((a_starts, b_starts), (b_starts, a_starts)):
        joined = pd.merge_asof(
            left, right, on="start", by="document", direction="backward"
        )
        a_by_sum[joined["a"].to_numpy() + joined["b"].to_numpy()] = joined[
            "a"
        ].to_numpy()
    index_sums = np.flatnonzero(a_by_sum >= 0)
    a_indices = a_by_sum[index_sums]
    b_indices = index_sums - a_indices
    end_diff = a_offsets[1:][a_indices] - b_offsets[1:][b_indices]
    return _Links(
        a_indices,
        b_indices,
        (end_diff <= 0) * np.int8(_A_ENDS) | (end_diff >= 0) * np.int8(_B_ENDS),
    )


def _starts(tokens: TokenBatch, offsets: np.ndarray, index_col: str) -> pd.DataFrame:
    doc_indices = np.repeat(np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds))
    return pd.DataFrame(
        {
            "document": doc_indices,
            "start": offsets[:-1],
            index_col: np.arange(len(doc_indices)),
        },
        copy=False,
    )


# Separator after an id in `groups`: within a side, after a group's A side, after its B side, at the end of the document.
_SEPARATORS = (",", "|", ";", "")


def _id_labels(n_ids: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(n_ids)
            for separator in _SEPARATORS
        ],
        pa.large_binary(),
    )


def _format_groups(
    a: TokenBatch,
    b: TokenBatch,
    last_a: np.ndarray,
    last_b: np.ndarray,
    labels: pa.Array,
) -> pa.Array:
    """Format each document's groups as a string. ``last_a`` and ``last_b`` index the last tokens of each group."""
    a_labels = a.ids * len(_SEPARATORS)
    b_labels = b.ids * len(_SEPARATORS)
    a_labels[last_a] += _SEPARATORS.index("|")
    b_labels[last_b] += _SEPARATORS.index(";")
    b_labels[np.unique(b.bounds)[1:] - 1] += _SEPARATORS.index("") - _SEPARATORS.index(
        ";"
    )
    run_lengths = np.diff(np.column_stack([last_a, last_b]), axis=0, prepend=-1).ravel()
    is_a_token = np.repeat(np.tile([True, False], len(last_a)), run_lengths)
    interleaved = np.empty(len(is_a_token), a_labels.dtype)
    (
        interleaved[np.flatnonzero(is_a_token)],
        interleaved[np.flatnonzero(~is_a_token)],
    ) = (a_labels, b_labels)
    offsets, text = from_binary_array(labels.take(interleaved))
    return (
        to_binary_array(offsets[a.bounds + b.bounds], text)
        .cast(pa.binary())
        .view(pa.string())
    )


def _iter_link_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield bounded-size chunks, each with its flattened links and their row offsets."""
    for batch in batches:
        for start, end in chunk_bounds(batch["links"], 8 << 20):
            chunk = batch[start:end]
            yield chunk, *unpack_binary_column(chunk["links"], _LINK_DTYPE)


def explode_links(aligned: DataFrame) -> DataFrame:
    """Return one ``doc_id, group, a_position, a_id, b_position, b_id`` row per link. Groups and positions are 0-based."""

    def unpack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, links, bounds in _iter_link_chunks(batches):
            doc_indices = np.repeat(np.arange(len(chunk)), np.diff(bounds))

            def count_preceding_ends(flags: int) -> np.ndarray:
                prefix_sums = sizes_to_offsets(links & flags == flags)
                return prefix_sums[:-1] - prefix_sums[bounds][doc_indices]

            a_ids, b_ids = np.divmod(links >> _FLAG_BITS, 1 << _B_BITS)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "group": count_preceding_ends(_GROUP_ENDS),
                }
                | {"a_position": count_preceding_ends(_A_ENDS), "a_id": a_ids}
                | {"b_position": count_preceding_ends(_B_ENDS), "b_id": b_ids}
            )

    schema = "doc_id long, group long, a_position long, a_id long, b_position long, b_id long"
    return aligned.select("doc_id", "links").mapInArrow(unpack_links, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Return ``a_id, b_id, count, is_best``: each id pair's link count, and whether it is the maximum for that B id.

    The best pairs map B's vocabulary to A's. Counts are pre-aggregated in each task before the shuffle.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("pair", use_threads=False)
                .aggregate([("count", "sum")])
            )
            return totals.select(["pair", "count_sum"]).rename_columns(
                ["pair", "count"]
            )

        buffer: list[pa.Table] = []
        for _, links, _ in _iter_link_chunks(batches):
            buffer.append(
                pa.table(
                    pa.array(links >> _FLAG_BITS).value_counts().flatten(),
                    ["pair", "count"],
                )
            )
            if sum(map(len, buffer)) > _PAIRS_PER_TASK:
                buffer = [merge_counts(buffer)]
                if 2 * len(buffer[0]) > _PAIRS_PER_TASK:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    return (
        aligned.select("links")
        .mapInArrow(count_pairs, "pair long, count long")
        .groupBy("pair")
        .agg(*aliased_columns(count="sum(count)"))
        .selectExpr(
            f"pair div {1 << _B_BITS} AS a_id",
            f"pair % {1 << _B_BITS} AS b_id",
            "count",
        )
        .selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS is_best")
    )


def with_link_statistics(
    aligned: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Replace ``links`` with ``n_best`` and ``count_sum``, based on :func:`pair_counts` over the whole table.

    ``n_best`` is the number of a row's links that are best pairs, including ties, and ``count_sum`` is the sum of
    the pair counts of all its links. Both are zero for rows without links. Other columns pass through, and
    duplicate rows are counted separately.

    Only the ``max_broadcast_pairs`` most frequent pairs are broadcast, which bounds the broadcast size and avoids
    shuffling hot keys. The remaining pairs are resolved with a join, so the limit affects only the query plan.
    """
    spark = aligned.sparkSession
    scratch_path = new_scratch_path(aligned.sparkSession, "alignments")
    staged = aligned.select(
        F.struct(F.lit(0).alias("_"), *aligned.drop("links")).alias("given"), "links"
    )
    staged.write.options(
        **{"compression": "zstd", "parquet.block.size": 32 << 20}
    ).parquet(scratch_path)
    staged = spark.read.schema(staged.schema).parquet(scratch_path)

    counts = save(
        pair_counts(staged).selectExpr(
            f"a_id * {1 << _B_BITS} + b_id AS pair", "count", "is_best"
        )
    ).df
    frequent_pairs = broadcast_with_code(
        spark,
        _PairTable(
            counts.orderBy(F.desc("count"), "pair").limit(max_broadcast_pairs).toArrow()
        ),
    )

    def lookup_frequent_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, links, bounds in _iter_link_chunks(batches):
            yield pa.record_batch(
                {"given": chunk["given"]}
                | frequent_pairs.value.sums(links >> _FLAG_BITS, bounds)
            )

    stats_schema = StructType.fromDDL("n_best long, count_sum long, rare array<long>")
    frequent_stats = staged.mapInArrow(
        lookup_frequent_pairs, StructType([staged.schema["given"], *stats_schema])
    )
    frequent_stats = save(
        frequent_stats.selectExpr("*", "monotonically_increasing_id() AS row")
    ).df
    rare_stats = (
        frequent_stats.selectExpr("row", "explode(rare) AS pair")
        .join(counts, "pair")
        .groupBy("row")
        .agg(*aliased_columns(more_best="count_if(is_best)", more_sum="sum(count)"))
    )
    total_cols = aliased_columns(
        n_best="n_best + coalesce(more_best, 0)",
        count_sum="count_sum + coalesce(more_sum, 0)",
    )
    passthrough_cols = (
        name for name in aligned.columns if name not in ("links", "n_best", "count_sum")
    )
    return frequent_stats.join(rare_stats, "row", "left").select(
        *(F.col("given")[name].alias(name) for name in passthrough_cols), *total_cols
    )


class _PairTable:
    """Lookup table of counts for a subset of pairs. Missing pairs map to a trailing sentinel entry of zeros."""

    def __init__(self, table: pa.Table):
        self._pairs = pd.Index(table["pair"].to_numpy())
        self._counts = np.append(table["count"].to_numpy(), 0)
        self._is_best = np.append(table["is_best"].to_numpy(), False)

    def sums(
        self, pairs: np.ndarray, bounds: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """For each row delimited by ``bounds``, return the sums over matched pairs and a list of unmatched pairs."""
        indices = self._pairs.get_indexer(pairs)
        unmatched = np.flatnonzero(indices < 0)
        return {
            "n_best": np.diff(sizes_to_offsets(self._is_best[indices])[bounds]),
            "count_sum": np.diff(sizes_to_offsets(self._counts[indices])[bounds]),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(unmatched, bounds).astype(np.int32), pairs[unmatched]
            ),
        }

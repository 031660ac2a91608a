"""Top-k document retrieval with a BM25-like score computed exactly in 64-bit integers.

A single scan counts the query terms in every document and collects corpus statistics. Each task then
converts its counts to impact vectors and searches them with :mod:`norm_buckets`, so postings are never
shuffled and frequent terms or large duplicate groups cause no skew. A first pass searches the documents
that contain the most query terms, and its scores become pruning thresholds for the remaining documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riverloom.llm.norm_buckets import TopK
from riverloom.llm.sharing import broadcast_with_code
from riverloom.llm.words import (
    to_binary_array,
    chunk_bounds,
    sizes_to_offsets,
    iter_text_chunks,
    unpack_binary_column,
    to_utf8_bytes,
)
from riverloom.runtime import aliased_columns, save, ensure_parallelism

# A term is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z is lowercased.
_TERMS_SQL = (
    f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),"
    r" r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+', 0)"
)
_NORMALIZE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_POSTING_DTYPE = np.dtype([("term", "<i4"), ("tf", "<i4")])
_SHARD_BYTES = 16 << 20

# Fraction of the documents searched in the first pass.
_FIRST_PASS_FRACTION = 1 / 16

# Number of salt buckets used to pre-rank each query's candidates before the final top-k.
_RANKING_SALTS = 256


@dataclass(frozen=True)
class Scoring:
    """Parameters of the score: the sum of ``w * ((10**9 * tf) div (1000 * tf + saturation * m))`` over distinct query terms.

    N is the number of documents with at least one term, L their total length and n one document's length, in
    terms. A term with document frequency df has IDF weight ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
    and the length normalization is ``m = 100 - length_weight + (length_weight * n * N) div L``. ``saturation``
    is BM25's k1 in tenths and ``length_weight`` is its b in hundredths.
    """

    saturation: int = 8
    length_weight: int = 90

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_weight <= 100:
            raise ValueError(
                "saturation must not be negative, and length_weight lies between 0 and 100"
            )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Scoring = Scoring(),
    batch_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` ``docs(doc_id, text)`` per ``queries(item_id, text)``.

    Only positive scores are returned, with ties broken by ascending ``doc_id``. Null and empty texts have no
    terms, and texts are never truncated. Query rows that share an ``item_id``, which may be null, are merged
    into one query. Documents are not deduplicated, so a duplicate row may be returned twice; rows with a null
    id are excluded. If either input is empty, the result is empty. Other columns are ignored.

    Queries are broadcast in batches of about ``batch_bytes``, and each batch scans the documents once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    terms_by_item = queries.selectExpr(
        "item_id", f"explode({_TERMS_SQL}) AS term"
    ).groupBy("item_id")
    query_terms = save(
        terms_by_item.agg(*aliased_columns(terms="collect_set(term)")).selectExpr(
            "*", "monotonically_increasing_id() AS query"
        )
    )
    texts_df = ensure_parallelism(
        docs.filter("doc_id IS NOT NULL").selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    n_batches = query_terms.variable_bytes["terms"] // batch_bytes + 1
    batches = (
        query_terms.df.filter(f"pmod(xxhash64(query), {n_batches}) = {batch_index}")
        for batch_index in range(n_batches)
    )
    batch_results = [
        _search_batch(
            texts_df, _QueryBatch(batch.select("query", "terms").toArrow()), k, scoring
        )
        for batch in batches
    ]
    ranked_df = reduce(DataFrame.union, batch_results).join(
        query_terms.side("query", "item_id"), "query"
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")


class _QueryBatch:
    """A batch of queries, each encoded as term indices into a shared ``vocabulary``."""

    def __init__(self, table: pa.Table):
        terms = (
            pc.list_flatten(table["terms"])
            .combine_chunks()
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        self.numbers: np.ndarray = table["query"].to_numpy()
        self.vocabulary: pa.Array = terms.dictionary
        self._terms = terms.indices.to_numpy()
        self._bounds = sizes_to_offsets(pc.list_value_length(table["terms"]).to_numpy())

    def queries(self) -> list[np.ndarray]:
        return np.split(self._terms, self._bounds[1:])[:-1]


def _search_batch(
    texts_df: DataFrame, batch: _QueryBatch, k: int, scoring: Scoring
) -> DataFrame:
    spark = texts_df.sparkSession
    queries_bc = broadcast_with_code(spark, batch)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_terms(chunk, queries_bc.value.vocabulary)
            for chunk in iter_text_chunks(batches)
        )

    term_counts = save(
        texts_df.mapInArrow(count_terms, "doc_id long, n long, postings binary"),
        documents="count_if(n > 0)",
        terms="coalesce(sum(n), 0)",
        leading=f"coalesce(percentile_approx(length(postings), {1 - _FIRST_PASS_FRACTION}, 100), 0)",
    )
    doc_freqs = _document_frequencies(term_counts.df, len(batch.vocabulary))
    scorer_bc = broadcast_with_code(
        spark,
        _TermScorer(
            scoring,
            term_counts.metrics["documents"],
            term_counts.metrics["terms"],
            doc_freqs,
        ),
    )

    def find_candidates(length_predicate: str, thresholds: dict[int, int]) -> DataFrame:
        thresholds_bc = broadcast_with_code(
            spark,
            np.array(
                [thresholds.get(query_id, 0) for query_id in batch.numbers.tolist()],
                np.int64,
            ),
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopK(queries_bc.value.queries(), k, thresholds_bc.value)
            for shard, postings, bounds in _iter_shards(batches):
                impacts = scorer_bc.value.of(
                    postings, shard["n"].to_numpy(), np.diff(bounds)
                )
                top_k.search(
                    shard["doc_id"].to_numpy(), bounds, postings["term"], impacts
                )
            if top_k.best:
                query_ids = np.repeat(
                    queries_bc.value.numbers[list(top_k.best)],
                    [len(ids) for ids, _ in top_k.best.values()],
                )
                doc_ids, scores = map(np.concatenate, zip(*top_k.best.values()))
                yield pa.record_batch(
                    {"query": query_ids, "doc_id": doc_ids, "score": scores}
                )

        filtered_df = term_counts.df.filter(f"length(postings) {length_predicate}")
        return filtered_df.mapInArrow(
            search_shards, "query long, doc_id long, score long"
        )

    first_pass_df = save(
        _top_k_per_query(find_candidates(f"> {term_counts.metrics['leading']}", {}), k)
    ).df
    thresholds = dict(
        first_pass_df.filter(f"rank = {k}").select("query", "score").collect()
    )
    second_pass_df = find_candidates(
        f"BETWEEN 1 AND {term_counts.metrics['leading']}", thresholds
    )
    return save(
        _top_k_per_query(second_pass_df.unionByName(first_pass_df.drop("rank")), k)
    ).df


def _count_terms(chunk: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each text's total term count and its packed postings for the terms in ``vocabulary``."""
    encoded = to_utf8_bytes(chunk["text"])
    data = np.frombuffer(
        b" ".join([b"", *encoded, b""]).translate(_NORMALIZE_TABLE), np.uint8
    )
    is_term_byte = data != 0x20
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    doc_lengths = np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in encoded]))
    )
    term_ids = (
        pc.index_in(
            to_binary_array(sizes_to_offsets(ends - starts), data[is_term_byte]),
            vocabulary,
        )
        .fill_null(-1)
        .to_numpy()
    )
    keys, counts = np.unique(
        (np.repeat(np.arange(len(doc_lengths)) << 32, doc_lengths) | term_ids)[
            term_ids >= 0
        ],
        return_counts=True,
    )
    postings = np.empty(len(keys), _POSTING_DTYPE)
    postings["term"], postings["tf"] = keys & 0xFFFFFFFF, counts
    bounds = (
        np.searchsorted(keys, np.arange(len(doc_lengths) + 1) << 32)
        * _POSTING_DTYPE.itemsize
    )
    packed = to_binary_array(bounds, postings.view(np.uint8)).cast(pa.binary())
    return pa.record_batch(
        {"doc_id": chunk["doc_id"], "n": doc_lengths, "postings": packed}
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-limited batch slices, each with its concatenated postings and per-row offsets."""
    for batch in batches:
        for start, end in chunk_bounds(batch["postings"], _SHARD_BYTES):
            shard = batch[start:end]
            yield shard, *unpack_binary_column(shard["postings"], _POSTING_DTYPE)


def _document_frequencies(postings_df: DataFrame, n_terms: int) -> np.ndarray:
    """Return the document frequency of each vocabulary term. Each task pre-aggregates to one count per term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms, np.int64)
        for _, postings, _ in _iter_shards(batches):
            totals += np.bincount(postings["term"], minlength=n_terms)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "df": totals[totals > 0]}
        )

    partial_counts_df = postings_df.select("postings").mapInArrow(
        count_partition, "term long, df long"
    )
    table = (
        partial_counts_df.groupBy("term").agg(*aliased_columns(df="sum(df)")).toArrow()
    )
    doc_freqs = np.zeros(n_terms, np.int64)
    doc_freqs[table["term"].to_numpy()] = table["df"].to_numpy()
    return doc_freqs


class _TermScorer:
    """Computes each term's contribution to a document's score from corpus-wide statistics."""

    def __init__(
        self, scoring: Scoring, documents: int, terms: int, doc_freqs: np.ndarray
    ):
        self._scoring = scoring
        self._documents = documents
        self._terms = terms
        ratios = (
            (2 * documents + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        self._weights = np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def of(
        self, postings: np.ndarray, doc_lengths: np.ndarray, posting_counts: np.ndarray
    ) -> np.ndarray:
        """Return the impact score of each posting, given each document's length and number of postings."""
        length_weight = self._scoring.length_weight
        tf = postings["tf"].astype(np.int64)
        # Use Python ints: on a very large corpus the product overflows 64 bits, although the quotient fits.
        length_norms = [
            100
            - length_weight
            + length_weight * length * self._documents // self._terms
            for length in doc_lengths.tolist()
        ]
        damping = self._scoring.saturation * np.repeat(
            np.array(length_norms, np.int64), posting_counts
        )
        return self._weights[postings["term"]] * (10**9 * tf // (1000 * tf + damping))


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates for each query, with their ``rank``."""
    for partition_by in (f"query, pmod(xxhash64(doc_id), {_RANKING_SALTS})", "query"):
        rank_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id) AS rank"
        candidates_df = candidates_df.selectExpr(
            "query", "doc_id", "score", rank_sql
        ).filter(f"rank <= {k}")
    return candidates_df

"""Exact top-k inner product search within one shard, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

A document is a sparse vector of non-negative integer impacts and a query is a set of coordinates, so the
score is the inner product with a vector of ones. Documents are sorted by norm and split into buckets of
similar norm. By Cauchy-Schwarz, a query can stop at the first bucket whose largest norm cannot reach its k-th
best score. Within a bucket, a few coordinates are read and the rest are upper-bounded; only documents that can
still reach that score are scored exactly, in integers. Bounds are floats with a safety margin and never
affect the ranking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from riverloom.llm.words import sizes_to_offsets, ranges

# Norms are computed over the coordinates of one block of queries. Fewer coordinates give tighter bounds.
_BLOCK_TERMS = 64

# A bucket ends where norms fall below this fraction of its largest norm, subject to the size limits.
_BUCKET_NORM_RATIO = 0.9
_LEAST_BUCKET, _BUCKET_CELLS = 256, 1 << 21

# The coordinates that a bound skips can contribute at most this fraction of the score threshold in total.
_PRUNED_FRACTION = 0.6

# Inflates bounds by far more than the rounding error of a floating-point sum.
_SAFETY_FACTOR = 1 + 1e-6


class TopK:
    """Tracks the top ``k`` documents for each query across the shards searched so far.

    ``queries`` are arrays of distinct coordinates. Scores below a query's entry in ``floors`` are discarded.
    ``work`` counts the query-document pairs that were 'possible', 'bounded' and 'scored'.
    """

    def __init__(self, queries: Sequence[np.ndarray], k: int, floors: np.ndarray):
        self._queries, self._k = queries, k
        self._thresholds = np.maximum(floors, 1)
        self._lengths = np.sqrt([len(query) for query in queries])
        self.best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.work: Counter[str] = Counter()

    def search(
        self,
        doc_ids: np.ndarray,
        indptr: np.ndarray,
        coordinates: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Search a shard in CSR format, where document ``i`` has the entries from ``indptr[i]`` to ``indptr[i + 1]``."""
        order = np.argsort(
            coordinates.astype(np.min_scalar_type(coordinates.max(initial=0))),
            kind="stable",
        )
        doc_idx = np.repeat(np.arange(len(doc_ids)), np.diff(indptr))[order]
        coordinates, impacts = coordinates[order], impacts[order]
        self.work["possible"] += len(doc_ids) * len(self._queries)
        for block in self._blocks():
            block_queries = [self._queries[query] for query in block]
            block_coords, rows = np.unique(
                np.concatenate(block_queries), return_inverse=True
            )
            starts, ends = (
                np.searchsorted(coordinates, block_coords, side)
                for side in ("left", "right")
            )
            entries = ranges(starts, ends - starts)
            rows_by_query = dict(
                zip(
                    block.tolist(),
                    np.split(
                        rows,
                        sizes_to_offsets([len(query) for query in block_queries])[1:-1],
                    ),
                )
            )
            coo_arrays = (
                np.repeat(np.arange(len(block_coords)), ends - starts),
                doc_idx[entries],
                impacts[entries],
            )
            self._search_block(
                rows_by_query, _NormBuckets(len(block_coords), *coo_arrays), doc_ids
            )

    def _blocks(self) -> Iterator[np.ndarray]:
        offsets = sizes_to_offsets([len(query) for query in self._queries])[:-1]
        _, starts = np.unique(offsets // _BLOCK_TERMS, return_index=True)
        return (np.arange(*bounds) for bounds in pairwise([*starts, len(offsets)]))

    def _search_block(
        self,
        rows_by_query: dict[int, np.ndarray],
        buckets: _NormBuckets,
        doc_ids: np.ndarray,
    ) -> None:
        active = np.array(list(rows_by_query))
        for start, end in buckets.bounds():
            active = active[
                self._lengths[active] * buckets.lengths[start] * _SAFETY_FACTOR
                >= self._thresholds[active]
            ]
            if not len(active):
                return
            matrix = buckets.matrix(start, end)
            sq_norms = buckets.lengths[start:end] ** 2 * _SAFETY_FACTOR
            max_impacts = matrix.max(axis=1)
            bucket_doc_ids = doc_ids[buckets.owners[start:end]]
            for query in active.tolist():
                rows = rows_by_query[query]
                candidates = self._survivors(
                    matrix, max_impacts, sq_norms, rows, self._thresholds[query]
                )
                if len(candidates):
                    self.work["scored"] += len(candidates)
                    self._offer(
                        query,
                        bucket_doc_ids[candidates],
                        matrix[np.ix_(rows, candidates)].sum(axis=0),
                    )

    def _survivors(
        self,
        matrix: np.ndarray,
        max_impacts: np.ndarray,
        squares: np.ndarray,
        rows: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return the columns of a bucket whose score on ``rows`` may reach ``threshold``.

        The focus coordinates are those with the highest ``max_impacts`` in the bucket. The rest contribute at most
        the sum of their maximum impacts, and at most the product of the document's and the query's residual norms.
        """
        if max_impacts[rows].sum() < threshold:
            return rows[:0]
        self.work["bounded"] += matrix.shape[1]
        rows = rows[
            np.argsort(max_impacts[rows])[-np.count_nonzero(max_impacts[rows]) :]
        ]
        rest, focus = np.split(
            rows,
            [
                np.searchsorted(
                    np.cumsum(max_impacts[rows]), _PRUNED_FRACTION * threshold
                )
            ],
        )
        focus_impacts = matrix[focus].astype(float)
        residual_bound = np.sqrt(
            len(rest)
            * np.maximum(
                squares - np.einsum("ij,ij->j", focus_impacts, focus_impacts), 0
            )
        )
        return np.flatnonzero(
            (
                focus_impacts.sum(axis=0)
                + np.minimum(residual_bound, max_impacts[rest].sum())
            )
            * _SAFETY_FACTOR
            >= threshold
        )

    def _offer(self, query: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        if not (meets_threshold := scores >= self._thresholds[query]).any():
            return
        doc_ids = doc_ids[meets_threshold]
        scores = scores[meets_threshold]
        if query in self.best:
            doc_ids, scores = map(
                np.concatenate, zip(self.best[query], (doc_ids, scores))
            )
        top_k = np.lexsort((doc_ids, -scores))[: self._k]
        self.best[query] = doc_ids[top_k], scores[top_k]
        if len(top_k) == self._k:
            self._thresholds[query] = scores[top_k[-1]]


class _NormBuckets:
    """Sparse vectors sorted by descending norm. A bucket is materialized as a dense matrix only when a query needs it."""

    def __init__(
        self, n_rows: int, rows: np.ndarray, doc_idx: np.ndarray, impacts: np.ndarray
    ):
        norms = np.sqrt(np.bincount(doc_idx, impacts.astype(float) ** 2))
        order = np.argsort(-norms)
        self.owners = order[: np.count_nonzero(norms)]
        self.lengths = norms[self.owners]
        ranks = np.argsort(order).astype(np.min_scalar_type(len(order)))[doc_idx]
        rank_order = np.argsort(ranks, kind="stable")
        self._n_rows = n_rows
        self._places = ranks[rank_order].astype(np.int64)
        self._rows = rows[rank_order]
        self._impacts = impacts[rank_order]

    def bounds(self) -> Iterator[tuple[int, int]]:
        start = 0
        max_size = max(_BUCKET_CELLS // max(self._n_rows, 1), 1)
        negated_norms = -self.lengths
        while start < len(negated_norms):
            n_similar = (
                np.searchsorted(
                    negated_norms, _BUCKET_NORM_RATIO * negated_norms[start], "right"
                )
                - start
            )
            end = min(
                start + min(max(n_similar, _LEAST_BUCKET), max_size), len(negated_norms)
            )
            yield start, end
            start = end

    def matrix(self, start: int, end: int) -> np.ndarray:
        """Return a bucket as a dense matrix with one row per coordinate and one column per vector."""
        entries = slice(*np.searchsorted(self._places, [start, end]))
        matrix = np.zeros((self._n_rows, end - start), np.int64)
        matrix[self._rows[entries], self._places[entries] - start] = self._impacts[
            entries
        ]
        return matrix

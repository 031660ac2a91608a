"""Approximate cosine nearest neighbours using Gaussian random projections and a kd-tree (Sun et al., 2014).

Under ``m`` Gaussian projections, a squared distance is multiplied by a chi-square variable with ``m``
degrees of freedom. Candidates are therefore visited in order of increasing projected distance and verified
on the full vectors, until any candidate closer than the k-th best would have been found with the requested
confidence.

The top levels of the tree are broadcast to all tasks and partition the candidates into shards. Each query
searches its own shard first, and then only the shards that the same stopping test cannot prune.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from riverloom.llm.sharing import broadcast_with_code
from riverloom.runtime import CheckpointedTable, aliased_columns, save

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_IS_VALID_VECTOR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x <> 0)"

_LEAF_SIZE = 128

# Minimum number of sampled points per cell, which caps the depth of the partitioner.
_SAMPLES_PER_CELL = 16

_SHARD_KEYS = ["cell", "salt"]

# Batch sizes: queries per tree traversal, and vector components per multiplication step.
_PROBE_BATCH_SIZE = 1024
_COMPONENTS_PER_STEP = 1 << 17

# Squared distances below this are rounding error, so duplicates of a query are always within the search radius.
_EPSILON = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    projections: int = 16,
    confidence: float = 0.95,
    shard_rows: int = 65_536,
    block_rows: int = 32_768,
    seed: int = 0,
    sample_rows: int = 65_536,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest candidates found per query, by exact cosine.

    Both inputs need ``vec_id, embedding``; other columns are ignored. Each true neighbour is found with
    probability at least ``confidence``. Ties are broken by the smaller ``vec_id``, and a query never
    matches its own id. A row is dropped if its id is null or its vector is null, zero or contains a null
    or non-finite value. Only vectors of the same dimension are compared, and duplicate rows count once. A
    query gets all candidates if there are fewer than ``k``, so an empty input returns no rows.

    The partitioner is fitted on the projections of at most ``sample_rows`` candidates, but all candidates
    are indexed. A cell with more than ``shard_rows`` rows is salted by id into shards, and the queries of a
    shard are likewise hashed into blocks, so duplicate vectors do not cause skew. Each task indexes one shard
    and searches it for one block; apart from those two inputs, its working memory does not grow with their
    row counts.
    """
    if k < 1 or projections < 2 or projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "k must be positive, projections positive and even, and confidence between 0 and 1"
        )
    unique_queries = (
        _usable(queries)
        .groupBy("vec_id", *aliased_columns(size="size(vector)"))
        .agg(*aliased_columns(vector="min(vector)"))
    )
    query_table = save(unique_queries.drop("size"))
    candidate_table = save(_usable(candidates))
    chi2_quantile = chi_square_quantile(confidence, projections)
    partitioner = broadcast_with_code(
        candidates.sparkSession,
        _fit_partitioner(candidate_table, projections, seed, shard_rows, sample_rows),
    )

    def assign_cells(rows: DataFrame) -> DataFrame:
        def append_cell_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell",
                    pa.array(
                        partitioner.value.cells(
                            _project_batch(batch, projections, seed)
                        )
                    ),
                )

        return rows.mapInArrow(append_cell_column, f"{rows.schema.toDDL()}, cell long")

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sq_radius = _squared_search_radius(batch["floor"].to_numpy(), chi2_quantile)
            for cell, probe_idx in partitioner.value.cells_within(
                _project_batch(batch, projections, seed), sq_radius
            ):
                yield batch.take(probe_idx).append_column(
                    "cell", pa.repeat(cell, len(probe_idx))
                )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, projections, chi2_quantile, seed)

    candidate_cells = assign_cells(candidate_table.df)
    salt_counts = save(
        candidate_cells.groupBy("cell").agg(
            *aliased_columns(salts=f"ceil(count(1) / {shard_rows})")
        )
    ).side()
    salted_columns = (
        "vec_id",
        "vector",
        "cell",
        "pmod(xxhash64(vec_id), coalesce(salts, 1)) AS salt",
    )
    shards = candidate_cells.join(salt_counts, "cell").selectExpr(*salted_columns)
    local_queries = (
        assign_cells(query_table.df)
        .join(salt_counts, "cell", "left")
        .selectExpr(*salted_columns)
    )
    local_top_k = save(
        _top_k_per_query(_visit(local_queries, shards, block_rows, search), k)
    )

    with_kth_score = local_queries.join(
        local_top_k.side("query_id AS vec_id", "score", where=f"rank = {k}"),
        "vec_id",
        "left",
    )
    floor_expr = f"coalesce(score - {_EPSILON}D, double('-inf')) AS floor"
    bounded_queries = save(
        with_kth_score.selectExpr(
            "vec_id", "vector", "cell AS home", "salt AS home_salt", floor_expr
        )
    ).df
    cross_shard_queries = (
        bounded_queries.mapInArrow(
            route_queries, f"{bounded_queries.schema.toDDL()}, cell long"
        )
        .join(salt_counts, "cell")
        .selectExpr("*", "explode(sequence(0L, salts - 1)) AS salt")
        .filter("cell <> home OR salt <> home_salt")
        .select("vec_id", "vector", "floor", *_SHARD_KEYS)
    )
    return _top_k_per_query(
        _visit(cross_shard_queries, shards, block_rows, search).union(
            local_top_k.df.drop("rank")
        ),
        k,
    )


def _fit_partitioner(
    candidates: CheckpointedTable,
    projections: int,
    seed: int,
    shard_rows: int,
    sample_rows: int,
) -> KdPartitioner:
    """Fit enough levels for one cell per core and at most ``shard_rows`` per cell, as far as the sample size allows."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"point": list(_project_batch(batch, projections, seed))})
            for batch in batches
        )

    sampled_df = candidates.df.sample(
        min(sample_rows / max(candidates.rows, 1), 1.0), seed
    )
    sample = (
        sampled_df.mapInArrow(project, "point array<double>")
        .limit(sample_rows)
        .toArrow()
    )
    target_cells = max(
        -(-candidates.rows // shard_rows),
        candidates.df.sparkSession.sparkContext.defaultParallelism,
    )
    levels = min(
        (target_cells - 1).bit_length(),
        max(len(sample) // _SAMPLES_PER_CELL, 1).bit_length() - 1,
    )
    return KdPartitioner(
        pc.list_flatten(sample["point"]).to_numpy().reshape(-1, projections), levels
    )


def _visit(
    visits: DataFrame,
    shards: DataFrame,
    block_rows: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Search each shard for the queries routed to it, one block per task. Shards with no queries are not shuffled."""
    block_counts_df = visits.groupBy(*_SHARD_KEYS).agg(
        *aliased_columns(blocks=f"ceil(count(1) / {block_rows})")
    )
    block_counts = save(block_counts_df, tasks="coalesce(sum(blocks), 1)")

    def group_by_task(rows: DataFrame, block_expr: str) -> GroupedData:
        with_block = rows.join(block_counts.side(), _SHARD_KEYS).selectExpr(
            "*", "size(vector) AS size", f"{block_expr} AS block"
        )
        task_keys = [*_SHARD_KEYS, "block", "size"]
        return (
            with_block.drop("blocks")
            .repartition(block_counts.metrics["tasks"], *task_keys)
            .groupBy(*task_keys)
        )

    query_groups = group_by_task(visits, "pmod(xxhash64(vec_id, salt), blocks)")
    cogrouped = query_groups.cogroup(
        group_by_task(shards, "explode(sequence(0L, blocks - 1))")
    )
    return cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")


def _top_k_per_query(found: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        found.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(*aliased_columns(score="max(score)"))
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return deduplicated.selectExpr(
        "query_id", f"{rank_expr} AS rank", "vec_id", "score"
    ).filter(f"rank <= {k}")


def _usable(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector").filter(
        f"vec_id IS NOT NULL AND {_IS_VALID_VECTOR}"
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection on the CDF, which is a finite sum for even ``degrees``."""
    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(60):
        half_mid = (low + high) / 4
        tail = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


def _squared_search_radius(scores: np.ndarray, chi2_quantile: float) -> np.ndarray:
    """Return the squared projected distance at which the stopping test holds, given the k-th best cosine scores."""
    return chi2_quantile * (2 - 2 * scores) + _EPSILON


class KdPartitioner:
    """The top ``levels`` of a kd-tree. Node ``n`` has children ``2n`` and ``2n + 1``, and the leaves are the cells."""

    def __init__(self, sample: np.ndarray, levels: int):
        self._levels = levels
        self._axes = np.zeros(1 << levels, np.intp)
        self._cuts = np.zeros(1 << levels)
        points_by_node = {1: sample}
        for node in range(1, 1 << levels):
            if len(points := points_by_node.pop(node)):
                self._axes[node] = np.argmax(points.var(axis=0))
                self._cuts[node] = np.median(points[:, self._axes[node]])
            is_right = points[:, self._axes[node]] > self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

    def cells(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._levels):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes

    def cells_within(
        self, probes: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the probes whose squared distance to it is at most their ``reach``."""
        stack = [(1, np.arange(len(probes)), np.zeros_like(probes))]
        while stack:
            node, probe_idx, axis_distances = stack.pop()
            if node >> self._levels:
                yield node, probe_idx
                continue
            axis = self._axes[node]
            split_offset = probes[probe_idx, axis] - self._cuts[node]
            for child, distance in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(axis_distances[:, axis], distance)
                if (
                    in_range := np.square(child_distances).sum(axis=1)
                    <= reach[probe_idx]
                ).any():
                    stack.append(
                        (child, probe_idx[in_range], child_distances[in_range])
                    )


class KdTree:
    """A kd-tree that splits at the median of the widest dimension and searches a batch of probes per traversal."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None):
        rows = np.arange(len(points)) if rows is None else rows
        self._low = points.min(axis=0)
        self._high = points.max(axis=0)
        self._children: list[KdTree] = []
        if len(points) <= _LEAF_SIZE:
            self._points, self._rows = points, rows
        else:
            order = np.argpartition(
                points[:, np.argmax(self._high - self._low)], len(points) // 2
            )
            self._children = [
                KdTree(points[half], rows[half])
                for half in np.split(order, [len(points) // 2])
            ]

    def ring(
        self,
        probes: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
        probe_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per leaf, the matching ``probe_idx``, the leaf's row indices, and a mask of the pairs in the ring.

        The ring covers squared distances in ``(inner, outer]``. The caller may lower ``outer`` during iteration.
        """
        active_probes = probes[probe_idx]
        in_range = (
            np.square(active_probes - active_probes.clip(self._low, self._high)).sum(
                axis=1
            )
            <= outer[probe_idx]
        )
        probe_idx = probe_idx[in_range]
        active_probes = active_probes[in_range]
        if len(probe_idx) and self._children:
            for child in self._children:
                yield from child.ring(probes, inner, outer, probe_idx)
        elif len(probe_idx):
            sq_distances = np.square(active_probes).sum(axis=1)[:, None] + np.square(
                self._points
            ).sum(axis=1)
            sq_distances -= 2 * active_probes @ self._points.T
            in_ring = (sq_distances > inner[probe_idx, None]) & (
                sq_distances <= outer[probe_idx, None]
            )
            if (has_match := in_ring.any(axis=1)).any():
                yield probe_idx[has_match], self._rows, in_ring[has_match]


class _Vectors:
    """A table's vectors, sorted and deduplicated by id. If ``copies`` is set, keeps at most that many identical vectors."""

    def __init__(self, rows: pa.Table, copies: int | None = None):
        values = _to_scaled_matrix(rows["vector"].combine_chunks())
        _, group_ids = np.unique(
            values.view(f"V{values[0].nbytes}").ravel(), return_inverse=True
        )
        group_order = np.argsort(group_ids, kind="stable")
        ids, first_idx = np.unique(
            rows["vec_id"].to_numpy()[group_order], return_index=True
        )
        row_idx = group_order[first_idx]
        if copies:
            order = np.argsort(group_ids[row_idx], kind="stable")
            keep_idx = np.sort(order[_places(group_ids[row_idx][order]) < copies])
            ids, row_idx = ids[keep_idx], row_idx[keep_idx]
        self.ids = ids
        self.picked = row_idx
        self.values = values[row_idx]
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two. This preserves cosines and keeps squares from overflowing."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(
        values, -np.frexp(np.abs(values).max(axis=1))[1][:, None], out=values
    )


def _project_matrix(values: np.ndarray, projections: int, seed: int) -> np.ndarray:
    directions = np.random.default_rng(seed).standard_normal(
        (values.shape[1], projections)
    )
    return values @ directions / np.linalg.norm(values, axis=1, keepdims=True)


def _project_batch(batch: pa.RecordBatch, projections: int, seed: int) -> np.ndarray:
    """Project a batch whose vectors may differ in dimension."""
    sizes = pc.list_value_length(batch["vector"]).to_numpy()
    points = np.empty((len(batch), projections))
    for size in np.unique(sizes):
        points[sizes == size] = _project_matrix(
            _to_scaled_matrix(batch["vector"].filter(sizes == size)), projections, seed
        )
    return points


def _places(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group of equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def search_shard(
    block: pa.Table,
    shard: pa.Table,
    k: int,
    projections: int,
    chi2_quantile: float,
    seed: int,
) -> pa.Table:
    """Return each query's top ``k`` in one shard, limited to scores above ``floor`` if the block has that column.

    ``chi2_quantile`` is the chi-square quantile used by the stopping test.
    """
    if not len(block) or not len(shard):
        return _NEIGHBOUR_SCHEMA.empty_table()
    queries = _Vectors(block)
    points = _Vectors(shard, copies=k + 1)
    tree = KdTree(_project_matrix(points.values, projections, seed))
    probes = _project_matrix(queries.values, projections, seed)

    # Unfilled top-k slots hold the floor score and an out-of-range row index as a sentinel.
    floors = (
        block["floor"].to_numpy()
        if "floor" in block.column_names
        else np.full(len(block), -np.inf)
    )
    scores = np.repeat(floors[queries.picked, None], k, axis=1)
    rows = np.full((len(probes), k), len(points.ids))
    n_unverified = np.full(len(probes), len(points.ids))
    stop_radius = _squared_search_radius(scores[:, -1], chi2_quantile)
    inner = np.full(len(probes), -np.inf)
    outer = np.minimum(projections / 64, stop_radius)
    for active in _steps(np.arange(len(probes)), _PROBE_BATCH_SIZE):
        # Verify the whole leaf the first time a query's ring intersects it, so no pair is multiplied twice.
        is_verified = defaultdict(lambda: np.zeros(_PROBE_BATCH_SIZE, bool))
        while len(
            active := active[
                (inner[active] < stop_radius[active]) & (n_unverified[active] > 0)
            ]
        ):
            for matched, leaf, _ in tree.ring(probes, inner, outer, active):
                if not len(
                    matched := matched[
                        ~is_verified[leaf[0]][matched % _PROBE_BATCH_SIZE]
                    ]
                ):
                    continue
                is_verified[leaf[0]][matched % _PROBE_BATCH_SIZE] = True
                n_unverified[matched] -= len(leaf)
                query_idx, point_idx = _contenders(
                    queries, matched, points, leaf, scores[matched, -1]
                )
                if len(query_idx):
                    updated = _merge_top_k(
                        scores,
                        rows,
                        query_idx,
                        point_idx,
                        _paired_cosines(queries, query_idx, points, point_idx),
                    )
                    stop_radius[updated] = _squared_search_radius(
                        scores[updated, -1], chi2_quantile
                    )
                    outer[updated] = np.minimum(outer[updated], stop_radius[updated])
            inner[active], outer[active] = outer[active], np.minimum(
                2 * outer[active], stop_radius[active]
            )

    query_idx, slot = np.nonzero(rows < len(points.ids))
    return pa.table(
        [
            queries.ids[query_idx],
            points.ids[rows[query_idx, slot]],
            scores[query_idx, slot],
        ],
        schema=_NEIGHBOUR_SCHEMA,
    )


def _steps(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _contenders(
    queries: _Vectors,
    met: np.ndarray,
    points: _Vectors,
    leaf: np.ndarray,
    to_beat: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify a leaf on the full vectors and return the pairs that reach their query's k-th best score, excluding self-matches."""
    products = queries.values[met] @ (points.values[leaf] / points.norms[leaf, None]).T
    probe_idx, point_idx = np.nonzero(
        products >= ((to_beat - _EPSILON) * queries.norms[met])[:, None]
    )
    query_idx = met[probe_idx]
    point_idx = leaf[point_idx]
    not_self = queries.ids[query_idx] != points.ids[point_idx]
    return query_idx[not_self], point_idx[not_self]


def _paired_cosines(
    queries: _Vectors, query: np.ndarray, points: _Vectors, point: np.ndarray
) -> np.ndarray:
    """Compute cosines pair by pair, since matrix product rounding depends on position and would break ties between duplicates."""
    chunk_size = max(_COMPONENTS_PER_STEP // points.values.shape[1], 1)
    chunks = zip(_steps(query, chunk_size), _steps(point, chunk_size))
    products = [
        np.einsum("ij,ij->i", queries.values[left], points.values[right])
        for left, right in chunks
    ]
    return np.concatenate(products) / (queries.norms[query] * points.norms[point])


def _merge_top_k(
    scores: np.ndarray,
    rows: np.ndarray,
    query: np.ndarray,
    point: np.ndarray,
    cosines: np.ndarray,
) -> np.ndarray:
    """Merge verified pairs into the top-k ``scores`` and ``rows`` in place, and return the affected query indices."""
    updated, k = np.unique(query), scores.shape[1]
    query = np.concatenate([np.repeat(updated, k), query])
    point = np.concatenate([rows[updated].ravel(), point])
    cosines = np.concatenate([scores[updated].ravel(), cosines])
    order = np.lexsort((point, -cosines, query))
    top_k = order[_places(query[order]) < k]
    scores[updated], rows[updated] = cosines[top_k].reshape(-1, k), point[
        top_k
    ].reshape(-1, k)
    return updated

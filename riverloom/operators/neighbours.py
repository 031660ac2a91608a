"""k-nearest-neighbour search over vectors, without an all-pairs comparison.

Vectors are partitioned into Voronoi cells around pivots (Lu, Shen, Chen and Ooi, 2012). An initial pass over
some rows of a query vector's own cell gives an upper bound on the distance to its neighbours. The query then probes
only the cells whose bisecting hyperplane lies within that bound, or just enough of the nearest to reach a target recall.
Each cell's candidates and queries are both split into fixed-size blocks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverloom.runtime import aliased_columns, save

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1024

_ROUNDING_TOLERANCE = 1e-12

# Pivots are serialised with every task, so their number is capped. Beyond the cap, cells get larger instead.
_MAX_PIVOTS = 32_768

# Number of vectors sampled to estimate recall by brute-force search.
_RECALL_SAMPLE_SIZE = 512


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    probes: int | None = None,
    recall: float = 0.0,
) -> DataFrame:
    """Return ``id, place, neighbour_id, distance`` for the ``k`` nearest other rows of ``vectors(id, vector)``.

    The search is exact unless ``probes`` limits the number of cells searched per vector. That limit is raised
    as needed to reach the target ``recall`` on a sample. Distances are always exact.
    """
    if probes is not None and probes <= k:
        raise ValueError(
            "probes must exceed k, so that every vector meets enough others"
        )
    checkpointed = save(vectors.selectExpr("id", "vector"))
    pivot_sample = checkpointed.df.orderBy(F.xxhash64("id")).take(
        min(math.isqrt(checkpointed.rows) + 1, _MAX_PIVOTS)
    )
    pivots = np.unique([row.vector for row in pivot_sample], axis=0)

    @F.pandas_udf("int")
    def nearest_pivot(vector: pd.Series) -> pd.Series:
        return pd.Series(_squared_distances(np.stack(vector), pivots).argmin(axis=1))

    queries = save(checkpointed.df.withColumn("cell", nearest_pivot("vector"))).df
    # Keep at most k + 1 duplicates of a vector as candidates, which is enough to give any query k neighbours.
    numbered = queries.selectExpr(
        "*", "row_number() OVER (PARTITION BY vector ORDER BY id) AS copy"
    )
    candidates = numbered.where(f"copy <= {k + 1}").selectExpr(
        "cell AS host_cell", "id AS host_id", "vector AS host_vector"
    )
    if probes is not None and recall and probes < len(pivots):
        probes = max(
            probes, _estimate_probes_for_recall(recall, queries, candidates, pivots, k)
        )
    matches = _search_candidate_cells(
        save(_find_candidate_cells(queries, pivots, k, block_rows, probes)).df,
        candidates,
        k,
        block_rows,
    )
    ranked = matches.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS place",
    )
    return ranked.where(f"place <= {k}").selectExpr(
        "id", "place", "neighbour_id", "distance"
    )


def _estimate_probes_for_recall(
    recall: float, queries: DataFrame, candidates: DataFrame, pivots: np.ndarray, k: int
) -> int:
    """Estimate from a sample of ``queries`` how many of the nearest cells must be probed to reach ``recall``."""
    sample = queries.orderBy(F.xxhash64("id", F.lit("sample"))).take(
        _RECALL_SAMPLE_SIZE
    )
    ids = np.array([row.id for row in sample])
    vectors = np.array([row.vector for row in sample])

    def find_top_k_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            sq_dists = _squared_distances(vectors, np.stack(batch["host_vector"]))
            sq_dists[ids[:, None] == batch["host_id"].to_numpy()] = np.inf
            top_k = np.argpartition(sq_dists, min(k, len(batch)) - 1, axis=1)[:, :k]
            rows = np.repeat(np.arange(len(ids)), top_k.shape[1])
            columns = top_k.ravel()
            cells = batch["host_cell"].to_numpy()[columns]
            yield pd.DataFrame(
                {"row": rows, "square": sq_dists[rows, columns], "cell": cells}
            )

    matches = candidates.mapInPandas(
        find_top_k_per_batch, "row int, square double, cell int"
    )
    ranked = matches.selectExpr(
        "row", "cell", "row_number() OVER (PARTITION BY row ORDER BY square) AS place"
    )
    rows, cells, _ = np.array(ranked.where(f"place <= {k}").collect()).T
    pivot_sq_dists = _squared_distances(vectors, pivots)
    required_probes = [
        np.count_nonzero(pivot_sq_dists[row] <= pivot_sq_dists[row, cell])
        for row, cell in zip(rows, cells)
    ]
    return int(np.quantile(required_probes, recall, method="higher"))


def _find_candidate_cells(
    queries: DataFrame, pivots: np.ndarray, k: int, block_rows: int, probes: int | None
) -> DataFrame:
    """Return ``id, vector, cell`` for each cell that may contain a neighbour, up to ``probes`` cells per vector."""

    def find_cells_in_range(block: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(block["vector"])
        assigned_cells = block["cell"].to_numpy()
        upper_bound = np.full(len(block), np.inf)
        if len(block) > k:
            upper_bound = np.sqrt(
                np.partition(_squared_distances(vectors, vectors), k, axis=1)[:, k]
                + _ROUNDING_TOLERANCE
            )
        sq_dists = _squared_distances(vectors, pivots)
        sq_dist_diffs = (
            sq_dists
            - sq_dists[np.arange(len(block)), assigned_cells][:, None]
            - _ROUNDING_TOLERANCE
        )
        inter_pivot_dists = np.sqrt(
            _squared_distances(pivots[assigned_cells], pivots) + _ROUNDING_TOLERANCE
        )
        in_range = sq_dist_diffs <= 2 * inter_pivot_dists * upper_bound[:, None]
        return block.assign(
            cell=[
                cells[mask[cells]][:probes]
                for mask, cells in zip(in_range, sq_dists.argsort(axis=1))
            ]
        )

    def process_in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                yield find_cells_in_range(batch.iloc[start : start + block_rows])

    cell_lists = queries.orderBy("cell", "id").mapInPandas(
        process_in_blocks, "id bigint, vector array<double>, cell array<int>"
    )
    return cell_lists.selectExpr("id", "vector", "explode(cell) AS cell")


def _search_candidate_cells(
    query_cells: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return ``id, neighbour_id, distance`` for each query's ``k`` nearest candidates in every block it probes."""
    cell_rows = query_cells.selectExpr("cell", "false AS is_host").union(
        candidates.selectExpr("host_cell", "true")
    )
    block_count_exprs = aliased_columns(
        n_blocks=f"count_if(is_host) div {block_rows} + 1",
        n_turns=f"count_if(NOT is_host) div {block_rows} + 1",
    )
    block_counts = save(cell_rows.groupBy("cell").agg(*block_count_exprs))
    salted_queries = query_cells.join(block_counts.side(), "cell").selectExpr(
        *query_cells.columns,
        "explode(sequence(0L, n_blocks - 1)) AS block",
        "pmod(xxhash64(id), n_turns) AS turn",
    )
    salted_candidates = candidates.join(
        block_counts.side("cell AS host_cell", "n_blocks", "n_turns"), "host_cell"
    ).selectExpr(
        *candidates.columns,
        "pmod(xxhash64(host_id), n_blocks) AS block",
        "explode(sequence(0L, n_turns - 1)) AS turn",
    )

    def find_top_k(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        query_vectors = np.stack(query_pdf["vector"])
        candidate_vectors = np.stack(candidate_pdf["host_vector"])
        query_ids = query_pdf["id"].to_numpy()
        candidate_ids = candidate_pdf["host_id"].to_numpy()
        sq_dists = _squared_distances(query_vectors, candidate_vectors)
        sq_dists[query_ids[:, None] == candidate_ids] = np.inf
        top_k = np.argpartition(sq_dists, min(k, len(candidate_vectors)) - 1, axis=1)[
            :, :k
        ]
        rows = np.repeat(np.arange(len(query_vectors)), top_k.shape[1])
        columns = top_k.ravel()
        distances = np.linalg.norm(
            query_vectors[rows] - candidate_vectors[columns], axis=1
        )
        matches = pd.DataFrame(
            {
                "id": query_ids[rows],
                "neighbour_id": candidate_ids[columns],
                "distance": distances,
            }
        )
        return matches[matches["id"] != matches["neighbour_id"]]

    grouped = salted_queries.groupBy("cell", "block", "turn").cogroup(
        salted_candidates.groupBy("host_cell", "block", "turn")
    )
    return grouped.applyInPandas(
        find_top_k, "id bigint, neighbour_id bigint, distance double"
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    centre = right.mean(axis=0)
    left, right = left - centre, right - centre
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )

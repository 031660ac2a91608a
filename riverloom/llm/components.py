"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.skew import lookup_join
from riverloom.runtime import CheckpointedTable, aliased_columns, save


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``edges`` except each component's smallest, which is its id.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Each step computes a per-node
    minimum with map-side partial aggregation, then runs a join that salts hot keys, so the
    neighbours of a high-degree node never have to be processed by a single task.
    """
    current = _save_with_checksum(edges)
    while current.rows:
        previous = current
        current = _save_with_checksum(_small_star(_large_star(current)))
        if (current.rows, current.metrics) == (previous.rows, previous.metrics):
            break
    return current.df.selectExpr("high AS node", "low AS component")


def _save_with_checksum(edges: DataFrame) -> CheckpointedTable:
    return save(
        edges.select("high", "low").distinct(), checksum="bit_xor(xxhash64(high, low))"
    )


def _min_neighbours(edges: CheckpointedTable, node_col: str) -> CheckpointedTable:
    """Return the minimum neighbour of each ``high`` node. The result is no larger than ``edges``, so small if it is."""
    return edges.narrowed(
        edges.df.groupBy("high")
        .agg(*aliased_columns(lowest="min(low)"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: CheckpointedTable) -> CheckpointedTable:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges.df, _min_neighbours(edges, "low"), "low", "left")
    new_edges = joined.selectExpr("coalesce(lowest, low) AS low", "high")
    return edges.narrowed(new_edges) if edges.is_small() else save(new_edges.distinct())


def _small_star(edges: CheckpointedTable) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges.df, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")

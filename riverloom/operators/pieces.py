"""Partition a large network into small trees (*pieces*), so that pointer-jumping passes shuffle only their roots.

The root of a piece is its *head*. Every fork and terminal node is a head, as is a pseudo-random sample of the other
nodes. Each *inner* node belongs to the nearest head downstream. Inner nodes have exactly one outgoing link, so the
pieces do not depend on how forks are resolved, and an inner node is shuffled only a few times regardless of path length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from riverloom.operators.paths import FlowPaths
from riverloom.runtime import CheckpointedTable, run_concurrently, aliased_columns, save

# Pickle this module by value so that executors can run the Arrow UDF without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A piece whose nodes have more incoming links than this in total is split into single-node pieces (*loose* nodes).
MAX_INFLOWS = 2048

# On average, one in this many nodes with an inflow is sampled as a head.
_HEAD_SPACING = 12

# Pieces grow upstream by one link per step. Nodes still unassigned after the last pass also become heads.
_PASSES, _STEPS_PER_PASS = 4, 6


@dataclass(frozen=True)
class PartitionedNetwork:
    """A network contracted into pieces, each identified by the id of its head.

    ``exits(id, to_id, next_id, weight, meets_loose)`` holds the outgoing links of the heads. The target ``to_id`` is in
    piece ``next_id``, whose head is ``weight`` links away.
    ``heads(id, is_fork, size, height, ...)`` holds per-piece statistics, plus the exit columns if the piece has exactly
    one exit (null otherwise).
    ``inner(id, next_id, inflows, piece, depth)`` is None if every node is loose.
    """

    heads: CheckpointedTable
    exits: CheckpointedTable
    inner: DataFrame | None

    @cached_property
    def unforked(self) -> FlowPaths:
        """The paths from each head downstream to the next fork or terminal node."""
        return FlowPaths(self.heads, jump_tables=not self.heads.metrics["forks"])


def partition_network(links: CheckpointedTable) -> PartitionedNetwork:
    """Partition ``links(from_id, to_id)``, which must be distinct and free of self-loops, into pieces.

    A network small enough to broadcast is not contracted: every node is its own piece.
    """
    endpoints_by_id = links.df.selectExpr(
        "stack(2, from_id, to_id, to_id, bigint(NULL)) AS (id, to_id)"
    ).groupBy("id")
    outflow_aggregates = aliased_columns(
        next_id="if(count(to_id) = 1, max(to_id), NULL)", is_fork="count(to_id) > 1"
    )
    nodes = save(
        endpoints_by_id.agg(
            *outflow_aggregates, *aliased_columns(inflows="count_if(to_id IS NULL)")
        ),
        forks="count_if(is_fork)",
    )

    exit_columns = ("1L AS weight", "true AS meets_loose")
    singleton_heads = nodes.df.selectExpr(
        "id",
        "is_fork",
        "1L AS size",
        "0L AS height",
        "next_id AS to_id",
        "next_id",
        *exit_columns,
    )
    if nodes.narrowed(singleton_heads).is_small():
        exits = links.df.selectExpr(
            "from_id AS id", "to_id", "to_id AS next_id", *exit_columns
        )
        return PartitionedNetwork(
            nodes.narrowed(singleton_heads), links.narrowed(exits), None
        )

    members = _assign_pieces(nodes.df)
    forks = nodes.narrowed(nodes.df.filter("is_fork"), nodes.metrics["forks"])
    pieces = _link_pieces(members, links, forks)
    if not pieces.unforked.has_cycles and not pieces.heads.metrics["closed"]:
        return pieces
    # A cycle is identified by its lowest node id, so that node must be a head.
    cyclic_pieces = pieces.unforked.cycle_nodes.df.select("id").union(
        pieces.heads.df.filter("next_id = id").select("id")
    )
    return _link_pieces(
        _mark_members_loose(members, save(cyclic_pieces.toDF("piece"))), links, forks
    )


def _link_pieces(
    members: DataFrame, links: CheckpointedTable, forks: CheckpointedTable
) -> PartitionedNetwork:
    """Compute per-piece statistics from ``members`` and resolve each head's outgoing links to their target pieces."""
    targets = members.filter("inflows > 0").selectExpr(
        "id", "piece", "depth + 1", "is_loose"
    )
    exits = save(
        members.filter("depth = 0 AND next_id IS NOT NULL")
        .selectExpr("id", "next_id AS to_id")
        .union(links.df.join(forks.side("id AS from_id"), "from_id", "left_semi"))
        .join(targets.toDF("to_id", "next_id", "weight", "meets_loose"), "to_id")
    )
    piece_aggregates = aliased_columns(
        is_fork="bool_or(is_fork)", size="count(1)", height="max(depth)"
    )
    piece_stats = (
        members.groupBy("piece").agg(*piece_aggregates).withColumnRenamed("piece", "id")
    )
    heads = piece_stats.join(
        exits.df.join(forks.side("id"), "id", "left_anti"), "id", "left"
    )
    heads = save(heads, forks="count_if(is_fork)", closed="count_if(next_id = id)")
    return PartitionedNetwork(
        heads, exits, members.filter("depth > 0").drop("is_fork", "is_loose")
    )


def _assign_pieces(nodes: DataFrame) -> DataFrame:
    """Add ``piece``, ``depth`` (distance to the head) and ``is_loose`` to ``nodes(id, next_id, is_fork, inflows)``."""
    is_head = (
        f"(next_id IS NULL OR inflows > 0 AND pmod(xxhash64(id), {_HEAD_SPACING}) = 0)"
    )
    head_columns = (*nodes.columns, "id AS piece", "0L AS depth")

    def expand_upstream(assigned: DataFrame, unassigned: DataFrame) -> DataFrame:
        parents = assigned.selectExpr(
            "id AS next_id", "piece", "depth + 1 AS depth"
        ).hint("shuffle_hash")
        return unassigned.join(parents, "next_id").selectExpr(*assigned.columns)

    # The steps of a pass reuse the shuffle of the unassigned nodes only if they all apply identical filters.
    unassigned = nodes.filter(f"inflows > 0 AND NOT {is_head}")
    frontier = nodes.filter(is_head).selectExpr(*head_columns)
    assigned_dfs = [frontier]
    for pass_number in range(1, _PASSES + 1):
        unassigned, layers = unassigned.filter(
            "id IS NOT NULL AND next_id IS NOT NULL"
        ), [frontier]
        for _ in range(_STEPS_PER_PASS - 1):
            layers.append(expand_upstream(layers[-1], unassigned))
        visited = reduce(DataFrame.union, layers).selectExpr(
            "id AS next_id", "piece", "depth + 1 AS depth"
        )
        joined = unassigned.join(visited.hint("shuffle_hash"), "next_id", "left")
        pass_result = save(
            joined.selectExpr(*frontier.columns), waiting="count_if(piece IS NULL)"
        )
        assigned_dfs.append(pass_result.df.filter("piece IS NOT NULL"))
        unassigned = pass_result.df.filter("piece IS NULL").selectExpr(*nodes.columns)
        frontier = pass_result.df.filter(f"depth = {pass_number * _STEPS_PER_PASS}")
        if not pass_result.metrics["waiting"]:
            break
    assigned = reduce(
        DataFrame.union, assigned_dfs, unassigned.selectExpr(*head_columns)
    )

    oversized_df = (
        assigned.groupBy("piece")
        .agg(*aliased_columns(total="sum(inflows)"))
        .filter(f"total > {MAX_INFLOWS}")
        .drop("total")
    )
    leaves = expand_upstream(assigned, nodes.filter(f"inflows = 0 AND NOT {is_head}"))
    oversized_pieces, leaves = run_concurrently(
        nodes.sparkSession, partial(save, oversized_df), partial(save, leaves)
    )
    return _mark_members_loose(
        assigned.union(leaves.df).selectExpr("*", "false AS is_loose"), oversized_pieces
    )


def _mark_members_loose(members: DataFrame, pieces: CheckpointedTable) -> DataFrame:
    """Split each of the distinct ``pieces(piece)`` into single-node pieces and set ``is_loose`` on its members."""
    if not pieces.rows:
        return members
    return members.join(
        pieces.side("piece", "true AS falls_apart"), "piece", "left"
    ).selectExpr(
        "* EXCEPT (piece, depth, is_loose, falls_apart)",
        "if(falls_apart, id, piece) AS piece",
        "if(falls_apart, 0, depth) AS depth",
        "coalesce(falls_apart, is_loose) AS is_loose",
    )


def number_within_pieces(nodes: DataFrame) -> DataFrame:
    """Number ``nodes(piece, id, next_id, depth, size, top, ...)``, all inner nodes of each piece, in depth-first order.

    ``size`` becomes the sum and ``top`` the maximum over a node's subtree. ``offset`` is its position relative to the head.
    """
    sorted_nodes = nodes.repartition("piece").sortWithinPartitions(
        "piece", "next_id", "id"
    )
    return sorted_nodes.mapInArrow(
        _number_batches, nodes.selectExpr("*", "0L AS offset").schema
    )


def _number_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the nodes batch by batch, buffering the last piece of each batch because it may continue in the next."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        piece_ids = table["piece"].to_numpy()
        if last_piece_start := np.searchsorted(piece_ids, piece_ids[-1]):
            yield from _number_depth_first(
                table.slice(0, last_piece_start)
            ).to_batches()
        buffered = table.slice(last_piece_start).to_batches()
    if buffered:
        yield from _number_depth_first(pa.Table.from_batches(buffered)).to_batches()


def _number_depth_first(table: pa.Table) -> pa.Table:
    ids, next_ids, depth, size, top = (
        np.array(table[name]) for name in ("id", "next_id", "depth", "size", "top")
    )
    id_order = np.argsort(ids)
    layers = [np.flatnonzero(depth == level) for level in range(2, depth.max() + 1)]
    edges_by_layer = [
        (layer, id_order[np.searchsorted(ids, next_ids[layer], sorter=id_order)])
        for layer in layers
    ]
    for children, parents in reversed(edges_by_layer):
        np.add.at(size, parents, size[children])
        np.maximum.at(top, parents, top[children])

    preceding_size = np.cumsum(size) - size
    is_first_sibling = np.r_[True, next_ids[1:] != next_ids[:-1]]
    offset = (
        1 + preceding_size - np.maximum.accumulate(preceding_size * is_first_sibling)
    )
    for children, parents in edges_by_layer:
        offset[children] += offset[parents]
    return pa.table(
        dict(zip(table.column_names, table.columns))
        | {"size": size, "top": top, "offset": offset}
    )

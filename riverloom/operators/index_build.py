"""Builds an interval index that stores each basin as a few position ranges and gives depths by subtraction.

Each node keeps one outgoing link, on a shortest path to the outlet. In the resulting spanning forest a node's
``level`` is its distance from the root, and in depth-first order its *subtree* is a contiguous range. Subpaths of
a shortest path are also shortest paths, so a member of the subtree is ``level - own level`` links upstream.

The rest of a node's basin drains in through *side links* (non-tree edges) and consists of additional complete
subtrees (Agrawal, Borgida and Jagadish, 1989). Each has a ``detour``: the number of links to add to the level
difference to get its members' depths. Most nodes have no side subtrees, because a braid that has already
rejoined is contained in their own subtree.

Shortest paths and accumulations are computed only on the head nodes of the network's :mod:`pieces`. Inner nodes
are then positioned relative to their head.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riverloom.operators.closure import shortest_paths
from riverloom.operators.paths import FlowPaths
from riverloom.operators.pieces import PartitionedNetwork, number_within_pieces
from riverloom.operators.skew import lookup_join, with_preceding_aggregates
from riverloom.runtime import CheckpointedTable, aliased_columns, save

# Maximum number of shortcuts (nested subtrees with a smaller detour) stored per side subtree. Above this limit the
# subtree is flagged ``is_tangled`` instead: membership stays exact, but depths need a search at query time.
MAX_SHORTCUTS = 6

# Skew threshold. A node's subtrees are deduplicated in one task, with a single shuffle, unless they may exceed it.
ROWS_PER_NODE = 1_000_000

# A fork with no path to an outlet may become a root, with a penalty higher than the cost of any real path.
# Pseudo-random penalties make most such forks drain to a cheaper one, which keeps the trees large.
_ROOT_PENALTY_EXPR = (
    "if(is_fork, shiftleft(1L, 31) + shiftleft(pmod(xxhash64(id), 16384), 16), 0L)"
)

_NODE_COLUMNS = (
    "id",
    "next_id",
    "is_fork",
    "root",
    "position",
    "until",
    "level",
    "top",
)
_EXIT_COLUMNS = ("to_id", "next_id", "weight", "meets_loose")
_SUBTREE_COLUMNS = ("start", "until", "top")
_SIDE_FED_NODE_COLUMNS = ("id", "own_start", "own_until", "level")
_SIDE_SUBTREE_COLUMNS = ("head", *_SUBTREE_COLUMNS, "detour", "is_tangled")
_IS_OUTSIDE = "start < own_start OR start >= own_until"
_CHECKSUM_EXPR = "bit_xor(xxhash64(id, head, detour, is_tangled))"


@dataclass(frozen=True)
class NumberedNodes:
    """Nodes as ``id, next_id, is_fork, root, position, until, level, top``, numbered depth-first, tree by tree.

    A node's subtree spans the range ``[position, until)``, and ``top`` is the maximum level in that subtree.
    ``heads`` also has the ``piece`` each head drains into; ``inner`` also has each node's own ``piece`` and ``inflows``.
    """

    heads: CheckpointedTable
    inner: CheckpointedTable | None

    @property
    def nodes(self) -> CheckpointedTable:
        heads = self.heads.narrowed(self.heads.df.selectExpr(*_NODE_COLUMNS))
        if self.inner is None:
            return heads
        return replace(
            heads,
            df=heads.df.union(self.inner.df.selectExpr(*_NODE_COLUMNS)),
            rows=heads.rows + self.inner.rows,
        )


def build_shortest_path_forest(network: PartitionedNetwork) -> FlowPaths:
    """Build a spanning forest over the pieces. Its successors table holds each head with its selected exit link."""
    heads, unforked = network.heads, network.unforked
    if not heads.metrics["forks"] and not unforked.has_cycles:
        return unforked

    forest = heads.df
    if unforked.has_cycles:
        with_cycle_ids = forest.join(
            unforked.cycle_nodes.side(where="id = cycle_id"), "id", "left"
        )
        forest = with_cycle_ids.selectExpr(
            "* EXCEPT (next_id, cycle_id)",
            "if(cycle_id IS NULL, next_id, NULL) AS next_id",
        )
    if heads.metrics["forks"]:
        selected_exits = _select_shortest_branches(network.exits, unforked).side(
            "id", *(f"{name} AS _{name}" for name in _EXIT_COLUMNS)
        )
        forest = forest.join(selected_exits, "id", "left").selectExpr(
            "id",
            "is_fork",
            "size",
            "height",
            *(f"coalesce(_{name}, {name}) AS {name}" for name in _EXIT_COLUMNS),
        )
    return FlowPaths(forest)


def _select_shortest_branches(
    exits: CheckpointedTable, unforked: FlowPaths
) -> CheckpointedTable:
    """Select one shortest-path exit for each non-root fork. The search runs on forks and outlets only."""
    heads = unforked.successors
    path_ends = unforked.ends.side(
        "id AS next_id", "reached", "weight AS onward", where="cycle_id IS NULL"
    )
    branches = save(
        exits.df.join(heads.side("id", where="is_fork"), "id", "left_semi")
        .join(path_ends, "next_id")
        .filter("id <> reached")
        .selectExpr("id", *_EXIT_COLUMNS, "reached", "weight + onward AS cost")
    )
    roots = heads.df.filter("next_id IS NULL").selectExpr(
        "id", "0L AS goal_id", f"{_ROOT_PENALTY_EXPR} AS cost"
    )
    path_costs = shortest_paths(
        branches.df.selectExpr("id", "reached AS next_id", "cost"), roots
    )
    shortest_branches = (
        branches.df.join(path_costs.side("id AS reached", "cost AS rest"), "reached")
        .join(path_costs.side("id", "cost AS shortest"), "id")
        .filter("cost + rest = shortest")
        .groupBy("id")
        .agg(
            *aliased_columns(
                **{name: f"min_by({name}, to_id)" for name in _EXIT_COLUMNS}
            )
        )
    )
    return branches.narrowed(shortest_branches, heads.metrics["forks"])


def number_nodes_depth_first(
    forest: FlowPaths, inner_nodes: DataFrame | None
) -> NumberedNodes:
    """Assign depth-first positions to the heads in ``forest`` and to the ``inner_nodes`` of their pieces."""
    piece_stats = forest.ends.df.join(
        forest.successors.side("id", "size", "height"), "id"
    )
    piece_stats = piece_stats.selectExpr(
        "id", "size", "weight AS level", "weight + height AS top"
    )
    subtrees = (
        forest.accumulate(piece_stats, size="sum", level="min", top="max")
        .join(forest.successors.side("id", "is_fork", *_EXIT_COLUMNS), "id")
        .withColumnRenamed("next_id", "piece")
        .selectExpr("* EXCEPT (to_id)", "if(piece IS NULL, NULL, to_id) AS next_id")
    )
    if inner_nodes is None:
        return NumberedNodes(
            _compute_head_positions(
                _with_sibling_offsets(subtrees, not forest.successors.is_small())
            ),
            None,
        )

    subtrees = save(subtrees, apart="count_if(piece IS NULL OR meets_loose)")
    detached = subtrees.narrowed(
        subtrees.df.filter("piece IS NULL OR meets_loose"), subtrees.metrics["apart"]
    )
    attached = subtrees.df.filter("piece IS NOT NULL AND NOT meets_loose")
    # In the piece it drains into, a head is a placeholder for its whole subtree, identified by null ``inflows``.
    placeholders = attached.selectExpr(
        "piece", "id", "next_id", "weight", "size", "top - level + weight", "NULL"
    )
    members = inner_nodes.selectExpr(
        "piece", "id", "next_id", "depth", "1L AS size", "depth AS top", "inflows"
    )
    local_offsets = save(number_within_pieces(members.union(placeholders))).df
    attached = attached.join(
        local_offsets.filter("inflows IS NULL").selectExpr("id", "offset"), "id"
    )
    heads = _compute_head_positions(
        _with_sibling_offsets(detached.df, not detached.is_small()).unionByName(
            attached
        )
    )

    base_positions = heads.side(
        "id AS piece", "root", "position AS base", "level AS base_level"
    )
    position_exprs = (
        "root",
        "base + offset AS position",
        "position + size AS until",
        "base_level + depth AS level",
    )
    inner_with_base = local_offsets.filter("inflows IS NOT NULL").join(
        base_positions, "piece"
    )
    columns = (
        "id",
        "next_id",
        "false AS is_fork",
        *position_exprs,
        "base_level + top AS top",
        "piece",
        "inflows",
    )
    return NumberedNodes(heads, save(inner_with_base.selectExpr(*columns)))


def _with_sibling_offsets(subtrees: DataFrame, handle_skew: bool) -> DataFrame:
    """Add each node's ``offset`` from its parent: one plus the total subtree size of its preceding siblings."""
    with_parent = subtrees.selectExpr(
        "*", "next_id IS NULL AS is_root", "coalesce(next_id, 0) AS parent"
    )
    siblings = with_preceding_aggregates(
        with_parent, ["is_root", "parent"], ["id"], handle_skew, before=("sum", "size")
    )
    return siblings.selectExpr(*subtrees.columns, "coalesce(before, 0) + 1 AS offset")


def _compute_head_positions(subtrees: DataFrame) -> CheckpointedTable:
    """Compute each head's absolute position by summing ``offset`` along its downstream pieces to the root."""
    offsets = save(
        subtrees.drop("weight", "meets_loose"), roots="count_if(piece IS NULL)"
    )
    successors = offsets.narrowed(
        offsets.df.selectExpr("id", "piece AS next_id", "offset AS weight")
    )
    path_ends = FlowPaths(successors, jump_tables=False).ends
    roots = offsets.df.filter("piece IS NULL").selectExpr(
        "id AS reached", "offset - 1 AS root"
    )
    cumulative_offsets = offsets.df.join(
        path_ends.side("id", "reached", "weight"), "id"
    )
    with_root = lookup_join(
        cumulative_offsets, offsets.narrowed(roots, offsets.metrics["roots"]), "reached"
    )
    numbered = with_root.selectExpr(
        "*", "root + weight AS position", "position + size AS until"
    )
    return save(numbered.selectExpr(*_NODE_COLUMNS, "piece"), linked="count(next_id)")


def _find_direct_side_subtrees(
    forest: FlowPaths, numbered: NumberedNodes, side_exits: DataFrame
) -> DataFrame:
    """Return the subtrees that reach each node through a single side link, along with the node's own range."""
    heads = numbered.heads
    node_cols = (
        "id",
        "position AS own_start",
        "until AS own_until",
        "top AS own_top",
        "level",
        "piece",
    )
    is_large = not heads.is_small("id", *_SUBTREE_COLUMNS)

    def filter_external_subtrees(visits: DataFrame) -> DataFrame:
        external = (
            visits.join(heads.side(*node_cols[:3]), "id")
            .filter(_IS_OUTSIDE)
            .selectExpr(*visits.columns)
        )
        return _drop_subsumed_subtrees(external, ["id", "_level"], is_large).drop(
            "outer"
        )

    # A side link contributes to every node from its target down to where its source's tree path rejoins.
    side_inflows = (
        side_exits.join(
            heads.side("id", "position AS start", "until", "top", "level"), "id"
        )
        .join(heads.side("id AS next_id", "level AS next_level"), "next_id")
        .selectExpr(
            "*",
            "id AS head",
            "next_level + weight - level AS detour",
            "false AS is_tangled",
        )
        .selectExpr("next_id AS id", "to_id", *_SIDE_SUBTREE_COLUMNS)
    )
    if numbered.inner is None:
        return forest.trace(side_inflows.drop("to_id"), filter_external_subtrees).join(
            heads.side(*node_cols), "id"
        )

    # Within each piece it enters, a side inflow contributes to the inner nodes whose subtree contains the entry point.
    side_inflows = save(side_inflows).df
    head_inflows = save(
        forest.trace(side_inflows.drop("to_id"), filter_external_subtrees)
        .drop("step")
        .join(heads.side(*node_cols), "id")
    ).df
    targets = numbered.inner.side(
        "id AS to_id", "position AS entry", where="inflows > 0"
    )
    entry_points = side_inflows.join(targets, "to_id").selectExpr(
        "id AS piece", "entry", *_SIDE_SUBTREE_COLUMNS
    )
    inner_inflows = (
        entry_points.union(
            head_inflows.selectExpr("piece", "own_start", *_SIDE_SUBTREE_COLUMNS)
        )
        .join(numbered.inner.side(*node_cols, where="inflows > 0"), "piece")
        .filter(f"entry >= own_start AND entry < own_until AND ({_IS_OUTSIDE})")
    )
    return head_inflows.unionByName(inner_inflows.drop("entry"))


def compute_side_subtrees(
    forest: FlowPaths, numbered: NumberedNodes, side_exits: DataFrame
) -> CheckpointedTable:
    """Return all subtrees that drain to each node with a side inflow, including the node's own subtree.

    Node columns are ``id, own_start, own_until, level``. Subtree columns are ``head, start, until, top, detour,
    is_tangled`` and ``outer``, the start of the node's outermost enclosing subtree. The ``fed`` metric counts nodes.
    """
    stack_expr = "stack(2, head, start, until, top, detour, id, own_start, own_until, own_top, 0L)"
    candidates = _find_direct_side_subtrees(forest, numbered, side_exits).selectExpr(
        *_SIDE_FED_NODE_COLUMNS, stack_expr, "is_tangled"
    )
    candidates = candidates.toDF(*_SIDE_FED_NODE_COLUMNS, *_SIDE_SUBTREE_COLUMNS)
    handle_skew = False
    if not numbered.nodes.is_small("id", *_SUBTREE_COLUMNS):
        checkpointed = save(candidates)
        candidates = checkpointed.df
        handle_skew = _is_skewed(checkpointed, ROWS_PER_NODE)
    direct = save(_deduplicate_by_min_detour(candidates, handle_skew))

    # Side subtrees can have side inflows too, so compute the transitive closure over their heads, a small node subset.
    # Each iteration doubles the number of side links a path may use.
    heads = direct.side("head AS id", where="head <> id")
    closure = save(direct.df.join(heads, "id", "left_semi"), digest=_CHECKSUM_EXPR)
    prev_checksum = None
    while closure.metrics["digest"] != prev_checksum:
        closure, prev_checksum = (
            save(_expand_inherited_subtrees(closure, closure), digest=_CHECKSUM_EXPR),
            closure.metrics["digest"],
        )
    return save(_expand_inherited_subtrees(direct, closure), fed="count_if(head = id)")


def _expand_inherited_subtrees(
    subtrees: CheckpointedTable, head_subtrees: CheckpointedTable
) -> DataFrame:
    """Extend each node's ``subtrees`` with the side subtrees that their heads have in ``head_subtrees``."""
    upstream = head_subtrees.side(
        "id AS via",
        "head",
        *_SUBTREE_COLUMNS,
        "detour AS further",
        "is_tangled AS is_tangled_above",
        where="head <> id",
    )
    inherited = (
        subtrees.df.filter("head <> id")
        .selectExpr(*_SIDE_FED_NODE_COLUMNS, "head AS via", "detour", "is_tangled")
        .join(upstream, "via")
        .filter(_IS_OUTSIDE)
        .selectExpr(
            *_SIDE_FED_NODE_COLUMNS,
            "head",
            *_SUBTREE_COLUMNS,
            "detour + further",
            "is_tangled OR is_tangled_above",
        )
    )
    max_rows = math.isqrt(ROWS_PER_NODE)
    handle_skew = _is_skewed(subtrees, max_rows) or (
        head_subtrees is not subtrees and _is_skewed(head_subtrees, max_rows)
    )
    return _deduplicate_by_min_detour(
        subtrees.df.selectExpr(*_SIDE_FED_NODE_COLUMNS, *_SIDE_SUBTREE_COLUMNS).union(
            inherited
        ),
        handle_skew,
    )


def _is_skewed(subtrees: CheckpointedTable, max_rows: int) -> bool:
    """Return whether the table is large and any single node has more than ``max_rows`` rows."""
    if subtrees.rows <= max_rows or subtrees.is_small():
        return False
    return not subtrees.df.groupBy("id").count().filter(f"count > {max_rows}").isEmpty()


def _drop_subsumed_subtrees(
    subtrees: DataFrame, partition_cols: list[str], handle_skew: bool
) -> DataFrame:
    """Add ``outer`` and drop nested side subtrees that are not a shortcut within their outermost enclosing subtree."""
    outermost = "named_struct('until', until, 'start', -start, 'detour', -detour, 'is_tangled', is_tangled)"
    with_enclosing = with_preceding_aggregates(
        subtrees,
        partition_cols,
        ["start", "detour"],
        handle_skew,
        around=("max", outermost),
    )
    is_nested = "coalesce(start < around.until, false)"
    is_shortcut = "NOT around.is_tangled AND (is_tangled OR detour < -around.detour)"
    pruned = with_enclosing.filter(f"NOT {is_nested} OR head = id OR {is_shortcut}")
    return pruned.selectExpr(
        *subtrees.columns, f"if({is_nested}, -around.start, start) AS outer"
    )


def _deduplicate_by_min_detour(subtrees: DataFrame, handle_skew: bool) -> DataFrame:
    """Deduplicate each node's subtrees, keeping the minimum detour and enforcing ``MAX_SHORTCUTS``."""
    agg_exprs = aliased_columns(detour="min(detour)", is_tangled="bool_or(is_tangled)")
    partitioned = subtrees if handle_skew else subtrees.repartition("id")
    pruned = _drop_subsumed_subtrees(
        partitioned.groupBy(*_SIDE_FED_NODE_COLUMNS, "head", *_SUBTREE_COLUMNS).agg(
            *agg_exprs
        ),
        ["id"],
        handle_skew,
    )
    flagged = pruned.selectExpr(
        "*",
        f"count(1) OVER (PARTITION BY id, outer) > {MAX_SHORTCUTS + 1} AS is_crowded",
    )
    return flagged.filter("NOT is_crowded OR start = outer OR head = id").selectExpr(
        "* EXCEPT (is_tangled, is_crowded)",
        "is_tangled OR is_crowded AND head <> id AS is_tangled",
    )


def compute_basin_ranges(
    nodes: CheckpointedTable, side_subtrees: CheckpointedTable | None
) -> DataFrame:
    """Return the disjoint ranges that make up each node's basin, as ``id, start, until, lift, farthest, is_tangled``.

    A member is ``level + lift`` links upstream of the node, and ``farthest`` caps that depth for the range. Where
    ``is_tangled`` is set, both are only upper bounds.
    """
    tree_ranges = nodes.df.selectExpr(
        "id",
        "position AS start",
        "until",
        "-level AS lift",
        "top - level AS farthest",
        "false AS is_tangled",
    )
    if side_subtrees is None:
        return tree_ranges
    nested = side_subtrees.df.groupBy("id", "level", "outer").agg(
        *aliased_columns(
            parts="collect_list(struct(start, until, detour))",
            top="max(top)",
            is_tangled="bool_or(is_tangled)",
        )
    )
    min_detour = "array_min(filter(parts, part -> part.start <= cut AND cut < part.until).detour)"
    disjoint_ranges = (
        nested.selectExpr(
            "*", "sort_array(array_union(parts.start, parts.until)) AS cuts"
        )
        .selectExpr("*", "posexplode(slice(cuts, 1, size(cuts) - 1)) AS (place, cut)")
        .selectExpr(
            "id",
            "cut",
            "cuts[place + 1]",
            f"{min_detour} - level AS lift",
            "top + lift",
            "is_tangled",
        )
    )
    side_fed_nodes = side_subtrees.narrowed(
        side_subtrees.df.filter("head = id"), side_subtrees.metrics["fed"]
    )
    return tree_ranges.join(side_fed_nodes.side("id"), "id", "left_anti").union(
        disjoint_ranges
    )

"""Exact upstream totals for every node of a network with forks and cycles, without enumerating members.

Following only each node's primary link reduces the network to a spanning forest. With depth-first
numbering, the *subtree* upstream of a node is a single interval. All other upstream nodes connect
through side links (non-tree edges) and form a few more complete subtrees. Most nodes need none,
because a braided channel that has rejoined lies within their own subtree. Totals are then sums
over disjoint intervals (Agrawal, Borgida and Jagadish, 1989).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.paths import FlowPaths
from riverloom.operators.skew import with_preceding_aggregates, salted_join
from riverloom.runtime import CheckpointedTable, aliased_columns, save

_INTERVAL_COLUMNS = ("root", "start", "size")


class UpstreamIndex:
    """Reachability index of ``nodes(id, <measures>)`` over the ``links(from_id, to_id, delta)`` between them.

    Measures must not be null. ``delta`` only selects the primary link and does not affect the results.
    """

    def __init__(self, nodes: DataFrame, links: DataFrame):
        self._measures = [name for name in nodes.columns if name != "id"]
        self.links = save(links.selectExpr("from_id", "to_id", "delta")).df
        out_links = self.links.filter("from_id <> to_id").selectExpr(
            "from_id AS id", "to_id AS next_id", "delta"
        )
        primary_links = out_links.groupBy("id").agg(
            *aliased_columns(next_id="min(struct(delta, next_id)).next_id")
        )
        paths = FlowPaths(nodes.selectExpr("id").join(primary_links, "id", "left"))
        self._subtrees = _number_subtrees(
            _aggregate_subtrees(paths, nodes, self._measures)
        )
        self._extended = _add_side_subtrees(
            paths,
            self._subtrees,
            out_links.join(paths.steps, ["id", "next_id"], "anti"),
        )

    def totals(self) -> DataFrame:
        """Return ``id, size, <measures>``, summed over each node and all nodes that reach it by any path."""
        sum_columns = ["size", *self._measures]
        tree_only_totals = self._subtrees.df.join(
            self._extended.side("id"), "id", "left_anti"
        ).selectExpr("id", *sum_columns)
        partial_totals = self._extended.df.selectExpr("id", "head").join(
            self._subtrees.side("id AS head", *sum_columns), "head"
        )
        return tree_only_totals.union(
            partial_totals.groupBy("id").agg(
                *aliased_columns(**{name: f"sum({name})" for name in sum_columns})
            )
        )

    def joint_totals(self, node_sets: DataFrame, key: str) -> DataFrame:
        """Compute :meth:`totals` per ``key``, over all nodes upstream of any of its ``id`` values in ``node_sets``.

        Every counted node is at most ``depth_bound`` links upstream of its set.
        """
        # Skip members that drain to another member of the same set, as they are already covered.
        set_outlets = node_sets.join(self._subtrees.side("id", "next_id"), "id").join(
            node_sets.selectExpr(key, "id AS next_id"), [key, "next_id"], "left_anti"
        )
        heads = set_outlets.join(
            self._extended.side("id", "head", "steps"), "id", "left"
        ).selectExpr(key, "coalesce(head, id) AS head", "coalesce(steps, 0) AS steps")
        intervals = save(
            heads.join(
                self._subtrees.side(
                    "id AS head", *_INTERVAL_COLUMNS, "height", *self._measures
                ),
                "head",
            )
        )
        sum_exprs = {name: f"sum({name})" for name in ("size", *self._measures)}
        outermost = _drop_nested_subtrees(intervals.df, [key], not intervals.is_small())
        return outermost.groupBy(key).agg(
            *aliased_columns(**sum_exprs, depth_bound="max(steps + height)")
        )

    def strong_components(self) -> DataFrame:
        """Return the strongly connected components as ``id, group_id, group_size``, labelled by their lowest id.

        All nodes of a component have the same upstream set. Any subtree head in that set that also has
        the entire set upstream belongs to the component, and the first such head is the grouping key.
        """
        extended = self._extended
        upstream_sizes = extended.narrowed(
            extended.df.groupBy("id").agg(*aliased_columns(reach="sum(size)"))
        )
        first_heads = (
            extended.df.join(upstream_sizes.side(), "id")
            .join(
                upstream_sizes.side("id AS head", "reach AS head_reach"), "head", "left"
            )
            .filter("coalesce(head_reach, size) = reach")
            .groupBy("id")
            .agg(*aliased_columns(first="min(struct(root, start))"))
        )
        keyed_nodes = save(
            self._subtrees.df.join(first_heads, "id", "left").selectExpr(
                "id",
                "coalesce(first.root, root) AS root",
                "coalesce(first.start, start) AS start",
            )
        ).df
        components = (
            keyed_nodes.groupBy("root", "start")
            .agg(*aliased_columns(lowest="min(id)", members="count(1)"))
            .filter("members > 1")
        )
        return salted_join(
            keyed_nodes, components, ["root", "start"], "left"
        ).selectExpr(
            "id",
            "coalesce(lowest, id) AS group_id",
            "coalesce(members, 1) AS group_size",
        )


def _aggregate_subtrees(
    paths: FlowPaths, nodes: DataFrame, measures: list[str]
) -> CheckpointedTable:
    """Aggregate each node's subtree into ``id, next_id, root, size, height, <measures>``.

    The nodes of a cycle act as a single root: they share its children and have no ``next_id``.
    ``height`` is an upper bound on the number of steps from any node of the subtree to its head.
    """
    roots = save(
        paths.ends.df.selectExpr(
            "id", "coalesce(cycle_id, reached) AS root", "cycle_id", "steps"
        )
    )
    node_values = nodes.join(roots.side("id", "steps AS farthest"), "id").selectExpr(
        "*", "1L AS size"
    )
    return save(
        paths.upstream_totals(
            node_values, size="sum", farthest="max", **dict.fromkeys(measures, "sum")
        )
        .join(roots.side(), "id")
        .join(paths.steps, "id", "left")
        .join(paths.cycle_nodes.side("id", "cycle_id AS own_cycle"), "id", "left")
        .join(
            paths.cycle_nodes.side("id AS next_id", "cycle_id AS next_cycle"),
            "next_id",
            "left",
        )
        .selectExpr(
            "id",
            "if(own_cycle IS NULL, coalesce(next_cycle, next_id), NULL) AS next_id",
            "root",
            "size",
            "least(size - 1, if(cycle_id IS NULL, farthest - steps, farthest)) AS height",
            *measures,
        )
    )


def _number_subtrees(subtrees: CheckpointedTable) -> CheckpointedTable:
    """Add ``start``, the preorder index: the parent's index plus one, plus the sizes of preceding siblings."""
    children = subtrees.df.filter("next_id IS NOT NULL").selectExpr(
        "id", "next_id", "size"
    )
    is_large = not subtrees.is_small(*children.columns)
    siblings = with_preceding_aggregates(
        children, ["next_id"], ["id"], split=is_large, before=("sum", "size")
    )
    offsets = siblings.selectExpr("id", "next_id", "coalesce(before, 0) + 1 AS weight")
    starts = FlowPaths(offsets, jump_tables=False).ends
    numbered = subtrees.df.join(starts.side("id", "weight"), "id", "left")
    return save(
        numbered.selectExpr("* EXCEPT (weight)", "coalesce(weight, 0) AS start")
    )


def _add_side_subtrees(
    paths: FlowPaths, subtrees: CheckpointedTable, side_links: DataFrame
) -> CheckpointedTable:
    """Return ``id, head, steps, root, start, size`` for the disjoint subtrees upstream of nodes fed by side links.

    ``steps`` is the length of some path, not necessarily the shortest, from the subtree's head to the node.
    """
    node_intervals = subtrees.side(
        "id", *(f"{name} AS own_{name}" for name in _INTERVAL_COLUMNS)
    )
    is_outside = (
        "root <> own_root OR start < own_start OR start >= own_start + own_size"
    )

    def prune_covered_visits(visits: DataFrame) -> DataFrame:
        # Among subtrees that visit the same node at the same jump level, only the outermost need to propagate.
        uncovered = (
            visits.join(node_intervals, "id")
            .filter(is_outside)
            .selectExpr(*visits.columns, "step AS steps")
        )
        return _drop_nested_subtrees(
            uncovered, ["id", "_level"], not subtrees.is_small("id", *_INTERVAL_COLUMNS)
        ).drop("steps")

    # A side link feeds every node from its target down to where the primary path of its source rejoins them.
    sources = side_links.join(subtrees.side("id", *_INTERVAL_COLUMNS), "id")
    seeds = sources.selectExpr("id AS head", *_INTERVAL_COLUMNS, "next_id AS id")
    side_subtrees = save(
        paths.trace(seeds, prune_covered_visits).selectExpr(
            "id", "head", "step + 1 AS steps", *_INTERVAL_COLUMNS
        )
    )
    own_subtrees = subtrees.df.join(
        side_subtrees.side("id"), "id", "left_semi"
    ).selectExpr("id", "id AS head", "0L", *_INTERVAL_COLUMNS)

    # Those subtrees may have side links of their own. Expand transitively until the covered size converges.
    closure = side_subtrees
    candidates = side_subtrees.df.union(own_subtrees)
    covered_size = None
    while True:
        closure = save(
            _drop_nested_subtrees(candidates, ["id"], not closure.is_small()),
            covered="sum(CAST(size AS decimal(28)))",
        )
        if closure.metrics["covered"] == covered_size:
            return closure
        covered_size = closure.metrics["covered"]
        inherited_columns = ("head", *_INTERVAL_COLUMNS)
        upstream = closure.side(
            "id AS head",
            "steps AS up_steps",
            *(f"{name} AS up_{name}" for name in inherited_columns),
        )
        candidates = closure.df.join(upstream, "head", "left").selectExpr(
            "id",
            "steps + coalesce(up_steps, 0) AS steps",
            *(f"coalesce(up_{name}, {name}) AS {name}" for name in inherited_columns),
        )


def _drop_nested_subtrees(
    subtrees: DataFrame, group_keys: list[str], split: bool
) -> DataFrame:
    """Drop subtrees that duplicate or are nested within another subtree with the same ``group_keys``."""
    with_max_end = with_preceding_aggregates(
        subtrees,
        [*group_keys, "root"],
        ["start", "steps", "head"],
        split,
        covered_to=("max", "start + size"),
    )
    return with_max_end.filter("covered_to IS NULL OR start >= covered_to").drop(
        "covered_to"
    )

"""Trace upstream basins for many outlets at once using the network index, handling braids and cycles.

A basin maps to a few index ranges, so a single range join lists its members. For expensive per-member
work, the ranges split the network into *patches*: trees of segments that belong to the same basins.
Statistics and outlines are computed once per patch and reused by every nested basin that contains it.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riverloom.operators.closure import shortest_paths
from riverloom.operators.network import Network
from riverloom.operators.network_index import BasinRanges
from riverloom.operators.ranges import range_join
from riverloom.operators.skew import with_preceding_aggregates
from riverloom.runtime import (
    CheckpointedTable,
    aggregate_columns,
    run_concurrently,
    aliased_columns,
    reaggregate_columns,
    save,
)

# Maximum number of links to traverse upstream of an outlet.
MAX_DEPTH = 5000


class DepthLimitWarning(UserWarning):
    """Some segments drain to an outlet but were excluded from its basin by the depth limit."""


@dataclass(frozen=True)
class Basins:
    """The basins of a set of outlets.

    ``patches(segment_id, patch_id, hops)`` maps each segment to its patch, ``hops`` links upstream of the patch head.
    ``reach(outlet_id, patch_id, depth)`` maps each outlet to its patches, whose heads are ``depth`` links upstream.
    ``links(from_id, to_id, is_fork)`` includes the links that were traversed, up to ``max_depth``.
    """

    patches: CheckpointedTable
    reach: CheckpointedTable
    links: DataFrame
    max_depth: int = MAX_DEPTH

    @classmethod
    def of_members(cls, members: DataFrame) -> Basins:
        """Build basins from arbitrary ``outlet_id, segment_id`` pairs, for aggregating or dissolving.

        ``outlet_id`` is only a grouping key and may have any type. Segments in the same groups form a patch.
        """
        distinct_members = save(
            members.selectExpr("outlet_id", "segment_id").distinct()
        ).df
        patches = save(
            distinct_members.groupBy("segment_id").agg(
                *aliased_columns(patch_id="bit_xor(xxhash64(outlet_id))", hops="0L")
            )
        )
        patch_members = distinct_members.join(
            patches.side("segment_id", "patch_id"), "segment_id"
        )
        reach = save(
            patch_members.selectExpr("outlet_id", "patch_id", "0L AS depth").distinct()
        )
        empty_links = distinct_members.selectExpr(
            "segment_id AS from_id", "segment_id AS to_id", "false AS is_fork"
        ).limit(0)
        return cls(patches, reach, empty_links)

    @property
    def outlets(self) -> DataFrame:
        return self.reach.df.selectExpr("outlet_id").distinct()

    @property
    def segments(self) -> CheckpointedTable:
        """The rows of ``patches`` that belong to at least one basin."""
        patch_ids = self.reach.side("patch_id")
        if not self.reach.is_small("patch_id"):
            patch_ids = patch_ids.distinct()
        return self.patches.narrowed(
            self.patches.df.join(patch_ids, "patch_id", "left_semi")
        )

    def among(self, df: DataFrame, id_column: str) -> DataFrame:
        """Filter ``df`` to members of any basin, renaming ``id_column`` to ``segment_id``."""
        members = self.segments.side("segment_id")
        return df.withColumnRenamed(id_column, "segment_id").join(
            members, "segment_id", "left_semi"
        )

    def placed(self, df: DataFrame, id_column: str) -> DataFrame:
        """Filter like :meth:`among` and also add ``patch_id``, avoiding a second join on wide rows."""
        members = self.segments.side("segment_id", "patch_id")
        return df.withColumnRenamed(id_column, "segment_id").join(members, "segment_id")

    def in_patches(self, segments: DataFrame) -> DataFrame:
        """Inner join ``segments(segment_id, ...)`` to ``patches``, adding ``patch_id`` and ``hops``."""
        return segments.join(self.patches.side(), "segment_id")

    def members(self, segments: DataFrame | None = None) -> DataFrame:
        """Return ``outlet_id, segment_id, depth``, optionally limited to ``segments`` and including its columns."""
        patch_members = (
            self.patches.df if segments is None else self.in_patches(segments)
        )
        extra_columns = [
            name
            for name in patch_members.columns
            if name not in self.patches.df.columns
        ]
        if self.patches.is_small() and self.reach.is_small():
            # Both inputs fit in a task or two, but the join fans out, so repartition first.
            patch_members = patch_members.repartition(
                patch_members.sparkSession.sparkContext.defaultParallelism, "segment_id"
            )
        return patch_members.join(self.reach.side(), "patch_id").selectExpr(
            "outlet_id", "segment_id", "int(depth + hops) AS depth", *extra_columns
        )

    def totals(
        self,
        segments: DataFrame,
        outlet_filters: DataFrame | None = None,
        **aggregates: tuple[str, str],
    ) -> DataFrame:
        """Aggregate ``segments(segment_id, ...)`` over each basin that contains any of them.

        Aggregates are given as ``name=(function, expression)``, where the function is "sum", "min" or "max". If
        ``outlet_filters`` (one row per ``outlet_id``) is given, only segments that match its other columns are included.
        """
        outlet_patches = self.reach.narrowed(
            self.reach.df.selectExpr("outlet_id", "patch_id")
        )
        join_keys = []
        if outlet_filters is not None:
            outlet_patches = save(outlet_patches.df.join(outlet_filters, "outlet_id"))
            join_keys = outlet_filters.drop("outlet_id").columns
        per_patch = (
            self.in_patches(segments)
            .groupBy("patch_id", *join_keys)
            .agg(*aggregate_columns(**aggregates))
        )
        return (
            per_patch.join(outlet_patches.side(), ["patch_id", *join_keys])
            .groupBy("outlet_id")
            .agg(*reaggregate_columns(**aggregates))
        )

    def sizes(self) -> DataFrame:
        """Return ``outlet_id, n_members`` for every outlet."""
        per_patch = self.patches.df.groupBy("patch_id").count()
        outlet_patch_counts = per_patch.join(
            self.reach.side("outlet_id", "patch_id"), "patch_id"
        )
        return outlet_patch_counts.groupBy("outlet_id").agg(
            *aliased_columns(n_members="sum(count)")
        )

    def only(self, outlets: DataFrame) -> Basins:
        """Return the basins for a subset of the outlets without tracing them again."""
        return replace(
            self, reach=save(self.reach.df.join(outlets, "outlet_id", "left_semi"))
        )


def trace_basins(
    net: Network,
    outlets: DataFrame,
    stop_at: DataFrame | None = None,
    max_depth: int = MAX_DEPTH,
) -> Basins:
    """Trace all segments within ``max_depth`` links upstream of each ``outlet_id``.

    Every outlet is a member of its own basin, even if it is not a network feature. Segments whose id matches
    a ``comid`` in ``stop_at`` are included, but traversal stops there. Emits a :class:`DepthLimitWarning`
    if the depth limit excludes any segment.
    """
    basin_ranges = net.index.basins_of(outlets)
    tree_links = basin_ranges.nodes.df.filter("next_id IS NOT NULL").selectExpr(
        "id AS from_id", "next_id AS to_id", "is_fork"
    )
    links = tree_links.union(
        basin_ranges.side_links.selectExpr("from_id", "to_id", "true")
    )
    range_starts = basin_ranges.ranges.narrowed(
        basin_ranges.ranges.df.selectExpr(
            "start AS position", "true AS begins_range"
        ).distinct()
    )
    nodes = basin_ranges.nodes.df.join(range_starts.side(), "position", "left").fillna(
        False, "begins_range"
    )

    if stop_at is not None:
        stop_nodes = stop_at.selectExpr(
            "comid AS next_id", "true AS is_stopped"
        ).distinct()
        links = links.join(
            stop_nodes.selectExpr("next_id AS to_id"), "to_id", "left_anti"
        )
        patches = _assign_patches(
            basin_ranges,
            nodes.join(stop_nodes, "next_id", "left"),
            "begins_range OR is_fork OR is_stopped",
        )
        reach = _search_patch_reach(basin_ranges, patches, links, max_depth)
    elif basin_ranges.ranges.metrics["tangled"]:
        patches = _assign_patches(basin_ranges, nodes, "begins_range OR is_fork")
        reach = _search_patch_reach(basin_ranges, patches, links, max_depth)
    else:
        patch_heads = range_join(
            nodes.filter("begins_range"), basin_ranges.ranges, "outlet_id", "lift"
        )
        head_depths = patch_heads.selectExpr(
            "outlet_id", "id AS patch_id", "level + lift AS depth"
        )
        patches, reach = run_concurrently(
            nodes.sparkSession,
            lambda: _assign_patches(basin_ranges, nodes, "begins_range"),
            lambda: save(head_depths, highest_cost="coalesce(max(depth), 0)"),
        )
    if reach.metrics["highest_cost"] + patches.metrics["highest"] > max_depth:
        patches, reach = _split_deep_patches(patches, reach, max_depth)
    return Basins(patches, reach, links, max_depth)


def _assign_patches(
    basin_ranges: BasinRanges, nodes: DataFrame, head_condition: str
) -> CheckpointedTable:
    """Assign each node in the ranges to the patch of its nearest downstream head, using two index scans.

    The subtrees rooted at the heads are nested. The first scan counts the open subtrees at each node to get
    its nesting level. The second finds the node's head: the last preceding head at the same level.
    """
    flagged_nodes = nodes.selectExpr(
        "*", f"int(({head_condition}) IS TRUE) AS opens", "int(begins_range) AS covers"
    )
    open_event_sql = "2 * position + 1, id, opens, covers"
    close_event_sql = "2 * until, NULL, -opens, -covers"
    events = flagged_nodes.selectExpr(
        "root",
        "level",
        f"stack(2, {open_event_sql}, {close_event_sql}) AS (place, id, opens, covers)",
    )
    events = events.filter("id IS NOT NULL OR opens <> 0")
    is_large = not basin_ranges.nodes.is_small()
    running_counts = with_preceding_aggregates(
        events,
        ["root"],
        ["place"],
        is_large,
        heads=("sum", "opens"),
        ranges=("sum", "covers"),
    )
    nodes_in_range = running_counts.filter(
        "id IS NOT NULL AND coalesce(ranges, 0) + covers > 0"
    ).selectExpr(
        "root",
        "place",
        "id",
        "level",
        "coalesce(heads, 0) + opens AS nesting",
        "opens = 1 AS is_head",
    )
    last_head_agg = ("max", "if(is_head, struct(place, id, level), NULL)")
    assignments = with_preceding_aggregates(
        nodes_in_range, ["root", "nesting"], ["place"], is_large, head=last_head_agg
    ).selectExpr(
        "id AS segment_id",
        "if(is_head, id, head.id) AS patch_id",
        "if(is_head, 0, level - head.level) AS hops",
    )
    return save(assignments, highest="coalesce(max(hops), 0)")


def _search_patch_reach(
    basin_ranges: BasinRanges,
    patches: CheckpointedTable,
    links: DataFrame,
    max_depth: int,
) -> CheckpointedTable:
    """Compute depths the index cannot provide by shortest-path search. Patches must have no interior forks."""
    patch_links = (
        links.join(
            patches.side("segment_id AS from_id", where="hops = 0"),
            "from_id",
            "left_semi",
        )
        .join(patches.side("segment_id AS to_id", "patch_id", "hops"), "to_id")
        .filter("from_id <> patch_id")
        .selectExpr("from_id AS id", "patch_id AS next_id", "hops + 1 AS cost")
    )
    goals = basin_ranges.outlets.df.selectExpr(
        "outlet_id AS id", "outlet_id AS goal_id", "0L AS cost"
    )
    routes = shortest_paths(patch_links, goals, max_depth + 1)
    return routes.narrowed(
        routes.df.selectExpr("goal_id AS outlet_id", "id AS patch_id", "cost AS depth")
    )


def _split_deep_patches(
    patches: CheckpointedTable, reach: CheckpointedTable, max_depth: int
) -> tuple[CheckpointedTable, CheckpointedTable]:
    """Split patches that exceed the depth limit into single-segment patches, then apply the limit."""
    patch_heights = patches.df.groupBy("patch_id").agg(
        *aliased_columns(height="max(hops)")
    )
    head_depths = reach.df.groupBy("patch_id").agg(
        *aliased_columns(deepest="max(depth)")
    )
    deep_patches = save(
        patch_heights.join(head_depths, "patch_id").filter(
            f"height + deepest > {max_depth}"
        )
    )
    if not deep_patches.rows:
        return patches, reach
    warnings.warn(
        f"basins are cut off {max_depth} links above their outlets",
        DepthLimitWarning,
        stacklevel=3,
    )
    deep_patch_ids = deep_patches.side("patch_id")
    split_segments = patches.df.join(deep_patch_ids, "patch_id", "left_semi")
    split_patches = split_segments.selectExpr(
        "segment_id", "segment_id AS patch_id", "0L AS hops"
    )
    split_reach = split_segments.join(reach.side(), "patch_id").selectExpr(
        "outlet_id", "segment_id AS patch_id", "depth + hops AS depth"
    )
    return (
        save(
            patches.df.join(deep_patch_ids, "patch_id", "left_anti").unionByName(
                split_patches
            )
        ),
        save(
            reach.df.join(deep_patch_ids, "patch_id", "left_anti").unionByName(
                split_reach.filter(f"depth <= {max_depth}")
            )
        ),
    )


def upstream_segments(
    net: Network, outlets: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return ``outlet_id, segment_id, depth``, with one row per basin member at its minimum depth."""
    basin_ranges = net.index.basins_of(outlets)
    if (
        not basin_ranges.ranges.metrics["tangled"]
        and basin_ranges.ranges.metrics["farthest"] <= max_depth
    ):
        return basin_ranges.members()
    outlets_to_trace, simple_ranges = basin_ranges.split(
        f"is_tangled OR farthest > {max_depth}"
    )
    return simple_ranges.members().union(
        trace_basins(net, outlets_to_trace, max_depth=max_depth).members()
    )


def with_stored_flag(members: DataFrame, basin_shapes: DataFrame) -> DataFrame:
    """Add ``is_stored``, which is true if the outline store has a row for ``segment_id``."""
    stored_ids = basin_shapes.selectExpr("comid AS segment_id", "true AS is_stored")
    return members.join(stored_ids, "segment_id", "left").selectExpr(
        *members.columns, "is_stored IS NOT NULL AS is_stored"
    )


def upstream_until_stored(
    net: Network,
    outlets: DataFrame,
    basin_shapes: DataFrame,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Like :func:`upstream_segments`, but stop at segments with a stored outline and add ``is_stored``."""
    basins = trace_basins(net, outlets, basin_shapes, max_depth)
    return basins.members(
        with_stored_flag(basins.patches.df.selectExpr("segment_id"), basin_shapes)
    )


def upstream_tree(basins: Basins) -> DataFrame:
    """Return each basin as a shortest-path tree: ``outlet_id, segment_id, parent_id, depth, tribs``.

    A member's parent is the lowest-id downstream neighbour that is one link closer to the outlet. Only a fork
    can have different parents in different basins, so all other parents and tributaries are computed once.
    """
    patches = basins.patches
    member_keys = ["outlet_id", "segment_id"]
    links = basins.links.withColumnRenamed("from_id", "segment_id")
    endpoints_sql = "stack(2, segment_id, to_id, NULL, to_id, NULL, segment_id) AS (segment_id, parent, trib)"
    non_fork_adjacency = (
        links.filter("NOT is_fork")
        .selectExpr(endpoints_sql)
        .union(patches.df.selectExpr("segment_id", "NULL", "NULL"))
        .groupBy("segment_id")
        .agg(
            *aliased_columns(
                only_parent="max(parent)", fixed_tribs="collect_list(trib)"
            )
        )
    )
    fork_parents = save(
        basins.members(links.filter("is_fork").drop("is_fork"))
        .join(patches.side("segment_id AS to_id", "patch_id", "hops"), "to_id")
        .join(
            basins.reach.side("outlet_id", "patch_id", "depth AS head_depth"),
            ["outlet_id", "patch_id"],
        )
        .filter("head_depth + hops + 1 = depth")
        .groupBy(*member_keys)
        .agg(*aliased_columns(fork_parent="min(to_id)"))
    )
    fork_tribs = fork_parents.df.groupBy("outlet_id", "fork_parent").agg(
        *aliased_columns(fork_tribs="collect_list(segment_id)")
    )
    tribs_sql = (
        "concat(array_remove(fixed_tribs, outlet_id), coalesce(fork_tribs, array()))"
    )
    return (
        basins.members(non_fork_adjacency)
        .join(fork_parents.side(), member_keys, "left")
        .join(
            fork_parents.narrowed(fork_tribs.toDF(*member_keys, "fork_tribs")).side(),
            member_keys,
            "left",
        )
        .selectExpr(
            *member_keys,
            "if(depth = 0, NULL, coalesce(only_parent, fork_parent)) AS parent_id",
            "depth",
            f"if(depth = {basins.max_depth}, array(), sort_array({tribs_sql})) AS tribs",
        )
    )

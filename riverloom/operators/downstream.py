"""Downstream traversal along each feature's chosen successor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.divergences import choose_branches
from riverloom.operators.network import Network
from riverloom.operators.paths import FlowPaths, JumpLevel
from riverloom.operators.skew import lookup_join, with_preceding_aggregates, salted_join
from riverloom.runtime import run_concurrently, aliased_columns, save

_PAIR_KEYS = ["first_id", "second_id"]


def walk_down(
    network: Network,
    requests: DataFrame,
    start: str = "outlet_id",
    steps: str = "extra_basins",
) -> DataFrame:
    """Add ``end_id``, the node ``steps`` steps downstream of ``start``. A null or negative count is treated as zero.

    Walks are deduplicated, so each is computed once regardless of how many requests share it.
    """
    keyed_requests = requests.selectExpr(
        "*", f"{start} AS id", f"bigint(greatest({steps}, 0)) AS n_steps"
    )
    walks = (
        keyed_requests.filter("n_steps > 0")
        .selectExpr("id", "n_steps", "id AS end_id")
        .distinct()
    )
    walks, _ = run_concurrently(
        requests.sparkSession,
        lambda: save(walks, longest="coalesce(max(n_steps), 0)"),
        lambda: network.branches,
    )
    if network.routes:
        endpoints = network.routes.ends(walks.df)
    else:
        max_steps = walks.metrics["longest"]
        paths = FlowPaths(
            network.successors_along(walks.df, max_steps), horizon=max_steps
        )
        endpoints = paths.advance(walks.df, "end_id", "n_steps")
    return salted_join(keyed_requests, endpoints, ["id", "n_steps"], "left").selectExpr(
        *requests.columns, "coalesce(end_id, id) AS end_id"
    )


def trace_downstream(
    network: Network, outlets: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return ``outlet_id, step, segment_id, distance_km`` for the full downstream path of each outlet.

    A path stops before it would revisit a segment. ``lengths(comid, lengthkm)`` has one row per
    segment; the distance excludes the outlet's own length.
    """
    paths, lengths = run_concurrently(
        outlets.sparkSession,
        lambda: FlowPaths(network.successors),
        lambda: save(lengths),
    )
    path_segments = save(
        paths.trace(outlets.selectExpr("outlet_id", "outlet_id AS id"))
        .groupBy("outlet_id", "id")
        .agg(*aliased_columns(step="int(min(step))"))
        .join(lengths.side("comid AS id", "lengthkm"), "id", "left")
        .selectExpr(
            "outlet_id",
            "step",
            "id AS segment_id",
            "if(step > 0, coalesce(lengthkm, 0), 0) AS length",
        )
    )
    return with_preceding_aggregates(
        path_segments.df,
        ["outlet_id"],
        ["step"],
        not path_segments.is_small(),
        before=("sum", "length"),
    ).selectExpr(
        "outlet_id", "step", "segment_id", "coalesce(before, 0) + length AS distance_km"
    )


def find_nearest_outlets(network: Network, outlets: DataFrame) -> DataFrame:
    """Return ``segment_id, outlet_id`` for the nearest of the distinct ``outlets`` at or downstream of each segment."""
    outlet_ids = save(outlets.selectExpr("outlet_id"))
    non_outlet_successors = network.successors.narrowed(
        network.successors.df.join(
            outlet_ids.side("outlet_id AS id"), "id", "left_anti"
        )
    )
    endpoints = FlowPaths(non_outlet_successors, jump_tables=False).ends.df.selectExpr(
        "id AS segment_id", "reached AS outlet_id"
    )
    upstream_segments = endpoints.join(outlet_ids.side(), "outlet_id", "left_semi")
    return outlet_ids.df.selectExpr("outlet_id AS segment_id", "outlet_id").unionByName(
        upstream_segments
    )


def compute_incremental_basins(
    network: Network, nearest_outlets: DataFrame, catchments: DataFrame
) -> DataFrame:
    """Return each outlet's segment count, local area and next downstream outlet from :func:`find_nearest_outlets` output."""
    basin_totals = (
        nearest_outlets.join(
            catchments.selectExpr("comid AS segment_id", "areasqkm"),
            "segment_id",
            "left",
        )
        .groupBy("outlet_id")
        .agg(
            *aliased_columns(
                n_segments="count(1)", local_areasqkm="coalesce(sum(areasqkm), 0)"
            )
        )
    )
    next_outlets = (
        network.successors.df.selectExpr("id AS outlet_id", "next_id AS segment_id")
        .join(
            nearest_outlets.filter("segment_id = outlet_id").selectExpr("outlet_id"),
            "outlet_id",
            "left_semi",
        )
        .join(
            nearest_outlets.selectExpr("segment_id", "outlet_id AS next_outlet_id"),
            "segment_id",
        )
        .filter("next_outlet_id <> outlet_id")
    )
    return basin_totals.join(next_outlets.drop("segment_id"), "outlet_id", "left")


def find_rejoin_points(network: Network) -> DataFrame:
    """Find where the first two branches of each fork rejoin, and which branch takes fewer steps."""
    forks = network.branches.df.filter("second_id IS NOT NULL").select(
        "hydroid", *_PAIR_KEYS
    )
    return forks.join(
        find_meeting_points(FlowPaths(network.successors), forks), _PAIR_KEYS, "left"
    ).selectExpr(
        *forks.columns,
        "meet_id AS rejoin_id",
        "int(first_steps) AS first_steps",
        "int(second_steps) AS second_steps",
        "CASE first_steps <= second_steps WHEN true THEN first_id WHEN false THEN second_id END AS shorter_id",
    )


def find_confluences(
    network: Network, pairs: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Add ``meet_id, km_a, km_b, chosen_id`` to rows with the segment columns ``comid_a`` and ``comid_b``.

    The first three give the confluence of the two paths and each segment's distance to it, based on
    ``lengths(comid, lengthkm)``; they are null if the paths never meet. ``chosen_id`` is the segment that
    the fork look-ahead rule would select. Each distinct pair is computed once, without materializing paths.
    """
    distinct_pairs = save(
        pairs.selectExpr("comid_a AS first_id", "comid_b AS second_id")
        .dropna()
        .distinct()
    ).df
    paths = FlowPaths(network.successors)
    meeting_points, distances_to_end, choices = run_concurrently(
        pairs.sparkSession,
        lambda: save(find_meeting_points(paths, distinct_pairs)).df,
        lambda: save(_compute_distances_to_end(paths, lengths)),
        lambda: save(choose_branches(distinct_pairs, network.successors)).df,
    )
    meeting_points = meeting_points.join(
        distances_to_end.side("id AS meet_id", "km AS km_below"), "meet_id", "left"
    )
    for prefix, distance_col in zip(("first", "second"), ("km_a", "km_b")):
        joined = meeting_points.join(
            distances_to_end.side(f"id AS {prefix}_id", "steps", "km", "lap_km"),
            f"{prefix}_id",
            "left",
        )
        distance_sql = (
            f"km - coalesce(km_below, 0) + if({prefix}_steps > steps, lap_km, 0)"
        )
        meeting_points = joined.selectExpr(
            *meeting_points.columns,
            f"if({prefix}_steps = 0, 0, round({distance_sql}, 10)) AS {distance_col}",
        )
    confluences = choices.join(meeting_points, _PAIR_KEYS, "left").selectExpr(
        "first_id AS comid_a",
        "second_id AS comid_b",
        "meet_id",
        "km_a",
        "km_b",
        "chosen_id",
    )
    return salted_join(pairs, confluences, ["comid_a", "comid_b"], "left")


def _compute_distances_to_end(paths: FlowPaths, lengths: DataFrame) -> DataFrame:
    """Return ``id, steps, km, lap_km`` to the end of each path. A cycle is cut at its lowest id; ``lap_km`` is its length."""
    edges = paths.successors.df.join(
        lengths.withColumnRenamed("comid", "next_id"), "next_id", "left"
    )
    edges = save(
        edges.join(
            paths.cycle_nodes.side(where="id = cycle_id"), "id", "left"
        ).selectExpr("id", "next_id", "coalesce(lengthkm, 0) AS weight", "cycle_id")
    )
    acyclic_edges = edges.df.selectExpr(
        "id", "if(cycle_id IS NULL, next_id, NULL) AS next_id", "weight"
    )
    endpoints = save(
        FlowPaths(edges.narrowed(acyclic_edges), jump_tables=False).ends.df.drop(
            "cycle_id"
        )
    ).df
    back_edges = edges.side(
        "next_id AS id", "cycle_id", "weight AS closing", where="cycle_id IS NOT NULL"
    )
    cycle_lengths = save(
        endpoints.join(back_edges, "id").selectExpr(
            "cycle_id AS reached", "weight + closing AS lap_km"
        )
    )
    return lookup_join(endpoints, cycle_lengths, "reached", "left").selectExpr(
        "id", "steps", "weight AS km", "lap_km"
    )


def find_meeting_points(paths: FlowPaths, pairs: DataFrame) -> DataFrame:
    """Return ``first_id, second_id, meet_id, first_steps, second_steps`` for the distinct pairs whose paths meet.

    This is a lowest common ancestor search. The deeper node is advanced to the depth of the other, then
    both advance through the jump tables, by increasing and then decreasing strides, as long as they differ.
    """
    depths = save(_compute_depths(paths))
    pairs = (
        pairs.select(*_PAIR_KEYS)
        .distinct()
        .join(depths.side("id AS first_id", "depth AS first_depth"), "first_id", "left")
        .join(
            depths.side("id AS second_id", "depth AS second_depth"), "second_id", "left"
        )
        .fillna(0, ["first_depth", "second_depth"])
        .selectExpr(
            "*", "if(first_depth > second_depth, first_id, second_id) AS farther"
        )
    )
    aligned_pairs = paths.advance(
        pairs, "farther", "abs(first_depth - second_depth)"
    ).selectExpr(
        "* EXCEPT (farther)",
        "if(first_depth > second_depth, farther, first_id) AS one",
        "if(first_depth > second_depth, second_id, farther) AS other",
        "least(first_depth, second_depth) AS remaining",
    )
    pairs = save(_advance_to_last_distinct_nodes(paths, save(aligned_pairs).df)).df
    # Nodes that still differ and have steps remaining meet at the next step.
    meeting_points = (
        pairs.filter("one = other OR remaining > 0")
        .join(paths.steps.withColumnRenamed("id", "one"), "one", "left")
        .selectExpr("*", "if(one = other, remaining, remaining - 1) AS below")
        .selectExpr(
            *_PAIR_KEYS,
            "if(one = other, one, next_id) AS meet_id",
            "first_depth - below AS first_steps",
            "second_depth - below AS second_steps",
        )
    )
    if paths.has_cycles:
        meeting_points = meeting_points.union(
            _find_cycle_meeting_points(
                paths, pairs.filter("one <> other AND remaining = 0")
            )
        )
    return meeting_points


def _advance_to_last_distinct_nodes(paths: FlowPaths, pairs: DataFrame) -> DataFrame:
    """Advance ``one`` and ``other`` in lockstep to the last nodes at which they differ, decrementing ``remaining``."""
    passthrough_cols = [
        name for name in pairs.columns if name not in ("one", "other", "remaining")
    ]

    def advance_pairs(level: JumpLevel, target_col: str, stride: int) -> DataFrame:
        joined = level.attach(
            level.attach(pairs, "one", f"{target_col} AS ones"),
            "other",
            f"{target_col} AS others",
        )
        first_targets, second_targets = (
            ("ones", "others")
            if target_col == "marks"
            else ("array(ones)", "array(others)")
        )
        mismatch_count_sql = f"size(filter(coalesce(zip_with({first_targets}, {second_targets}, (a, b) -> a <> b), array()), differ -> differ))"
        return joined.selectExpr(
            "*", f"int(least({mismatch_count_sql}, remaining div {stride})) AS strides"
        ).selectExpr(
            *passthrough_cols,
            f"coalesce(get({first_targets}, strides - 1), one) AS one",
            f"coalesce(get({second_targets}, strides - 1), other) AS other",
            f"remaining - strides * {stride}L AS remaining",
        )

    for level in paths.levels[:-1]:
        pairs = advance_pairs(level, "reached", level.window)
    for level in reversed(paths.levels):
        pairs = advance_pairs(level, "marks", level.stride)
    return pairs


def _compute_depths(paths: FlowPaths) -> DataFrame:
    """Return ``id, depth``: the number of steps to the end of the path, or to the node where it enters a cycle."""
    depths = paths.ends.df.filter("cycle_id IS NULL").selectExpr("id", "steps AS depth")
    if not paths.has_cycles:
        return depths
    tail_nodes = paths.ends.df.filter("cycle_id IS NOT NULL").join(
        paths.cycle_nodes.side(), "id", "left_anti"
    )
    cycle_entries = FlowPaths(
        tail_nodes.selectExpr("id").join(paths.steps, "id"), jump_tables=False
    ).ends.df
    return depths.union(cycle_entries.selectExpr("id", "steps"))


def _find_cycle_meeting_points(paths: FlowPaths, pairs: DataFrame) -> DataFrame:
    """For paths that enter the same cycle at different nodes, return the entry node the other path reaches in fewer steps."""
    cycle_roots = paths.cycle_nodes.df.filter("id = cycle_id").selectExpr(
        "cycle_id", "id"
    )
    cycle_positions = save(
        paths.trace(cycle_roots)
        .groupBy("cycle_id", "id")
        .agg(*aliased_columns(place="min(step)"))
    )
    return (
        pairs.join(
            cycle_positions.side("id AS one", "cycle_id", "place AS one_place"), "one"
        )
        .join(
            cycle_positions.side("id AS other", "cycle_id", "place AS other_place"),
            ["other", "cycle_id"],
        )
        .join(cycle_positions.df.groupBy("cycle_id").count(), "cycle_id")
        .selectExpr(
            "*",
            "pmod(other_place - one_place, count) AS forth",
            "count - forth AS back",
        )
        .selectExpr("*", "forth < back OR (forth = back AND other < one) AS at_other")
        .selectExpr(
            *_PAIR_KEYS,
            "if(at_other, other, one)",
            "first_depth + if(at_other, forth, 0)",
            "second_depth + if(at_other, 0, back)",
        )
    )

"""Compute stream orders and main stems from the flowlines' main successors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.flowlines import deduplicate_flowlines, get_main_successors
from riverloom.operators.paths import FlowPaths
from riverloom.runtime import run_concurrently, aliased_columns, save


def compute_stream_order(flowlines: DataFrame) -> DataFrame:
    """Return ``comid, stream_order, magnitude``: the Strahler order and headwater count, both null on a cycle."""
    paths = FlowPaths(get_main_successors(flowlines))
    flowline_ids = paths.successors.df.selectExpr("id")
    inflow_counts = save(
        paths.successors.df.selectExpr("next_id AS id")
        .filter("id IS NOT NULL")
        .groupBy("id")
        .count()
    )
    headwaters = flowline_ids.join(
        inflow_counts.side("id"), "id", "left_anti"
    ).selectExpr("id", "1L AS magnitude")
    magnitudes, orders = run_concurrently(
        flowlines.sparkSession,
        lambda: save(
            paths.accumulate(headwaters, magnitude="sum").join(
                paths.cycle_nodes.side(), "id", "left_anti"
            )
        ).df,
        lambda: _compute_higher_orders(paths, inflow_counts.df.filter("count > 1")),
    )
    return (
        flowline_ids.join(magnitudes, "id", "left")
        .join(orders, "id", "left")
        .selectExpr(
            "id AS comid",
            "if(magnitude > 0, coalesce(stream_order, 1), NULL) AS stream_order",
            "magnitude",
        )
    )


def _compute_higher_orders(paths: FlowPaths, confluences: DataFrame) -> DataFrame:
    """Return ``id, stream_order`` for orders above 1.

    Order k + 1 starts at a confluence of two streams of at least order k and propagates downstream.
    Each order requires twice as many headwaters as the previous one, so few iterations are needed.
    """
    order = 2
    candidate_orders = confluences.selectExpr("id", "2 AS stream_order")
    while True:
        downstream = paths.accumulate(
            confluences.selectExpr("id", f"{order} AS stream_order"), stream_order="max"
        )
        endpoints = downstream.join(paths.steps, "id", "left").selectExpr(
            "stack(2, id, 0, next_id, 1) AS (id, inflows)"
        )
        inflow_counts = (
            endpoints.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(*aliased_columns(inflows="sum(inflows)"))
        )
        streams = save(inflow_counts, meetings="count_if(inflows > 1)")
        candidate_orders = candidate_orders.union(
            streams.df.selectExpr("id", str(order))
        )
        confluences = streams.df.filter("inflows > 1").join(
            paths.cycle_nodes.side(), "id", "left_anti"
        )
        if not streams.metrics["meetings"]:
            return candidate_orders.groupBy("id").agg(
                *aliased_columns(stream_order="max(stream_order)")
            )
        order += 1


def level_paths(flowlines: DataFrame) -> DataFrame:
    """Return ``comid, stem_comid, stream_level``: each flowline's stem, identified by its outlet, and the stem's level.

    Going upstream, a stem follows the tributary with the same river name if there is one, and otherwise the largest.
    Terminal stems have level 1 and their tributaries level 2. Both columns are null for flowlines that drain into a cycle.
    """
    spark = flowlines.sparkSession
    paths, river_names = run_concurrently(
        spark,
        lambda: FlowPaths(get_main_successors(flowlines)),
        lambda: save(deduplicate_flowlines(flowlines, "gnis_id")),
    )
    acyclic_nodes = paths.ends.df.filter("cycle_id IS NULL").selectExpr(
        "id", "1L AS size"
    )
    flowline_attrs = save(
        paths.accumulate(acyclic_nodes, size="sum")
        .join(river_names.side("comid AS id", "gnis_id"), "id")
        .join(paths.steps, "id", "left")
        .join(
            river_names.side("comid AS next_id", "gnis_id AS next_gnis_id"),
            "next_id",
            "left",
        )
    ).df
    main_inflow_expr = "min(struct(if(gnis_id = next_gnis_id, 0, 1), -size, id)).id"
    stem_steps = (
        flowline_attrs.filter("next_id IS NOT NULL")
        .groupBy("next_id")
        .agg(*aliased_columns(id=main_inflow_expr))
    )
    steps = save(
        flowline_attrs.join(
            stem_steps.selectExpr("id", "next_id AS along_stem"), "id", "left"
        )
    )
    within_stems = steps.df.selectExpr("id", "along_stem AS next_id")
    across_stems = steps.df.selectExpr(
        "id", "next_id", "int(along_stem IS NULL) AS weight"
    )
    stem_outlets, stem_crossings = run_concurrently(
        spark,
        lambda: FlowPaths(steps.narrowed(within_stems), jump_tables=False).ends,
        lambda: FlowPaths(steps.narrowed(across_stems), jump_tables=False).ends,
    )
    return (
        river_names.df.join(
            stem_outlets.side("id AS comid", "reached AS stem_comid"), "comid", "left"
        )
        .join(stem_crossings.side("id AS comid", "weight"), "comid", "left")
        .selectExpr("comid", "stem_comid", "weight + 1 AS stream_level")
    )

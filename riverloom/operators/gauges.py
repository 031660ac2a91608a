"""Finds the nearest gauges along the river, used to estimate flow at ungauged sites by drainage-area ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.functions.geometry import is_finite
from riverloom.operators.closure import shortest_paths
from riverloom.operators.network import Network
from riverloom.operators.paths import FlowPaths
from riverloom.operators.skew import lookup_join
from riverloom.runtime import CheckpointedTable, run_concurrently, aliased_columns, save

_LENGTH_METRES_EXPR = (
    f"if(lengthkm > 0 AND {is_finite('lengthkm')}, bigint(round(lengthkm * 1000)), 0L)"
)


def find_nearest_gauges(
    network: Network, gauges: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return ``comid, down_gauge_id, down_m, up_gauge_id, up_m`` for every segment with a link or a gauge.

    ``gauges(hydroid, comid)`` maps each gauge to a segment. A route may follow any branch. Its distance is the
    sum of ``lengths(comid, lengthkm)``, rounded to metres, over the segments it enters; unknown or negative
    lengths count as 0. Ties go to the lowest gauge ID, and a direction with no gauge yields nulls.

    Chains without a fork or a gauge are contracted, so only forks and gauges take part in the two shortest-path
    searches. Each retains only its nearest gauge, so no segment is paired with more than one per direction.
    """
    links_with_length = network.links.filter("from_id <> to_id").join(
        lengths.withColumnRenamed("comid", "to_id"), "to_id", "left"
    )
    links = save(
        links_with_length.selectExpr(
            "from_id AS id", "to_id AS next_id", f"{_LENGTH_METRES_EXPR} AS weight"
        )
    ).df
    targets = gauges.selectExpr("comid AS id", "hydroid AS goal_id", "0L AS cost")
    paths = _build_paths_to_fork_or_gauge(links, targets)
    path_ends = save(paths.ends.df)
    contracted_links = save(
        links.join(path_ends.side("id", where="steps = 0"), "id", "left_semi")
        .join(path_ends.side("id AS next_id", "reached", "weight AS rest"), "next_id")
        .selectExpr("id", "next_id AS entered", "reached", "weight + rest AS cost")
    ).df
    downstream, upstream = run_concurrently(
        links.sparkSession,
        lambda: shortest_paths(
            contracted_links.selectExpr("id", "reached AS next_id", "cost"),
            targets,
            nearest_only=True,
        ),
        lambda: shortest_paths(
            contracted_links.selectExpr("reached AS id", "id AS next_id", "cost"),
            targets,
            nearest_only=True,
        ),
    )

    # Measure each inflow to the end of the chain it enters, so one running minimum covers all of the chain's segments.
    inflows = contracted_links.join(
        upstream.side("id", "goal_id", "cost AS before"), "id"
    )
    sources = inflows.selectExpr("entered", "before + cost", "goal_id").union(
        targets.select("id", "cost", "goal_id")
    )
    sources = sources.toDF("id", "cost", "goal_id").selectExpr(
        "id", "struct(cost, goal_id) AS nearest"
    )
    return (
        lookup_join(
            path_ends.df,
            downstream.narrowed(downstream.df.withColumnRenamed("id", "reached")),
            "reached",
            "left",
        )
        .join(paths.accumulate(sources, nearest="min"), "id", "left")
        .selectExpr(
            "id AS comid",
            "goal_id AS down_gauge_id",
            "weight + cost AS down_m",
            "nearest.goal_id AS up_gauge_id",
            "nearest.cost - weight AS up_m",
        )
    )


def _build_paths_to_fork_or_gauge(links: DataFrame, targets: DataFrame) -> FlowPaths:
    """Build flow paths that end at the next fork or gauge. A cycle with neither is broken at its lowest ID."""
    successors = (
        links.selectExpr(
            "stack(2, id, next_id, weight, 1, next_id, NULL, NULL, 0) AS (id, next_id, weight, ways)"
        )
        .union(targets.selectExpr("id", "NULL", "NULL", "2"))
        .groupBy("id")
        .agg(
            *aliased_columns(
                next_id="if(sum(ways) = 1, max(next_id), NULL)", weight="max(weight)"
            )
        )
    )
    paths = FlowPaths(successors)
    if not paths.has_cycles:
        return paths
    with_cycle_ids = paths.successors.df.join(
        paths.cycle_nodes.side(where="id = cycle_id"), "id", "left"
    )
    return FlowPaths(
        with_cycle_ids.selectExpr(
            "id", "if(cycle_id IS NULL, next_id, NULL) AS next_id", "weight"
        )
    )


def with_drainage_ratios(
    nearest_gauges: DataFrame, gauges: CheckpointedTable, flow_attrs: DataFrame
) -> DataFrame:
    """Add ``down_ratio`` and ``up_ratio``: the segment's drainage area divided by the gauge's, if both are positive."""
    areas = flow_attrs.filter("cumdrainag > 0 AND NOT isnan(cumdrainag)").select(
        "comid", "cumdrainag"
    )
    gauge_areas = gauges.df.join(areas, "comid")
    result = nearest_gauges.join(areas, "comid", "left")
    for direction in ("down", "up"):
        area_lookup = gauges.narrowed(
            gauge_areas.selectExpr(
                f"hydroid AS {direction}_gauge_id", "cumdrainag AS gauged_area"
            )
        )
        result = lookup_join(result, area_lookup, f"{direction}_gauge_id", "left")
        result = result.selectExpr(
            "* EXCEPT (gauged_area)", f"cumdrainag / gauged_area AS {direction}_ratio"
        )
    return result.select(
        "comid",
        *(
            f"{direction}_{suffix}"
            for direction in ("down", "up")
            for suffix in ("gauge_id", "m", "ratio")
        ),
    )

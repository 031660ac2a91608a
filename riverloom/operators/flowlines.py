"""Derives the flow network from the junction ids of a flowline dataset.

A flowline drains to every other flowline that starts at the junction where it ends. A junction
with many incoming and outgoing flowlines expands to a quadratic number of links, so these operators
work on the junctions directly unless the links themselves are the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.closure import shortest_paths
from riverloom.operators.paths import FlowPaths
from riverloom.operators.skew import lookup_join, with_preceding_aggregates, tiled_join
from riverloom.operators.upstream_index import UpstreamIndex
from riverloom.runtime import CheckpointedTable, run_concurrently, aliased_columns, save

_TOPOLOGY_COLUMNS = ("vaa_fromnode", "vaa_tonode", "vaa_hydroseq", "vaa_dnhydroseq")


def deduplicate_flowlines(flowlines: DataFrame, *columns: str) -> DataFrame:
    """Select ``comid`` and the given columns, and drop duplicate rows."""
    return flowlines.selectExpr("comid", *columns).distinct()


def flowline_links(flowlines: DataFrame) -> DataFrame:
    """Return ``from_id, to_id, delta`` for every link, ranking the publisher's main branch first."""
    topology = save(deduplicate_flowlines(flowlines, *_TOPOLOGY_COLUMNS))
    sources = topology.df.selectExpr(
        "comid AS from_id", "vaa_tonode AS junction", "vaa_dnhydroseq"
    )
    targets = topology.df.selectExpr(
        "comid AS to_id", "vaa_fromnode AS junction", "vaa_hydroseq"
    )
    links = tiled_join(sources, targets, "junction", "from_id <> to_id")
    order_by = ["if(vaa_hydroseq = vaa_dnhydroseq, 0, 1)", "to_id"]
    ranked = with_preceding_aggregates(
        links, ["from_id"], order_by, not topology.is_small(), n_before=("sum", "1")
    )
    return ranked.selectExpr("from_id", "to_id", "int(coalesce(n_before, 0)) AS delta")


def get_main_successors(flowlines: DataFrame) -> DataFrame:
    """Return ``id, next_id`` for every flowline: its first target in :func:`flowline_links`, or null."""
    topology = save(deduplicate_flowlines(flowlines, *_TOPOLOGY_COLUMNS))
    # Each flowline is a candidate keyed by its sequence number and, as a fallback, by a null sequence.
    # Keep the two lowest ids, because the lowest may be the source flowline itself.
    candidates = save(
        topology.df.filter("vaa_fromnode IS NOT NULL")
        .selectExpr(
            "comid",
            "vaa_fromnode",
            "explode(array_distinct(array(vaa_hydroseq, NULL))) AS sequence",
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY vaa_fromnode, sequence ORDER BY comid) AS place",
        )
        .filter("place <= 2")
        .groupBy("vaa_fromnode", "sequence")
        .agg(*aliased_columns(first="min(comid)", second="max(comid)"))
    )
    by_junction = candidates.df.withColumnRenamed("vaa_fromnode", "vaa_tonode")
    main_candidates = by_junction.withColumnRenamed("sequence", "vaa_dnhydroseq")
    fallback_candidates = by_junction.filter("sequence IS NULL").selectExpr(
        "vaa_tonode", "first AS third", "second AS fourth"
    )
    joined = lookup_join(
        topology.df,
        candidates.narrowed(main_candidates),
        ["vaa_tonode", "vaa_dnhydroseq"],
        "left",
    )
    joined = lookup_join(
        joined, candidates.narrowed(fallback_candidates), "vaa_tonode", "left"
    )
    candidates_sql = ", ".join(
        f"nullif({column}, comid)" for column in ("first", "second", "third", "fourth")
    )
    return joined.selectExpr("comid AS id", f"coalesce({candidates_sql}) AS next_id")


def path_to_terminal(flowlines: DataFrame) -> DataFrame:
    """Return ``comid, terminal_comid, hops, path_lengthkm`` along main successors, with nulls if the path enters a cycle."""
    lengths, successors = run_concurrently(
        flowlines.sparkSession,
        lambda: save(deduplicate_flowlines(flowlines, "lengthkm")),
        lambda: get_main_successors(flowlines),
    )
    edges = successors.join(
        lengths.side("comid AS next_id", "lengthkm"), "next_id", "left"
    )
    endpoints = FlowPaths(
        edges.selectExpr("id", "next_id", "coalesce(lengthkm, 0) AS weight"),
        jump_tables=False,
    ).ends
    output_columns = {
        "terminal_comid": "reached",
        "hops": "int(steps)",
        "path_lengthkm": "weight",
    }
    null_if_cyclic_exprs = (
        f"if(cycle_id IS NULL, {sql}, NULL) AS {name}"
        for name, sql in output_columns.items()
    )
    return endpoints.df.selectExpr("id AS comid", *null_if_cyclic_exprs)


def accumulate_routed(flowlines: DataFrame, values: DataFrame) -> DataFrame:
    """Accumulate the measure columns of ``values(comid, ...)`` downstream along main successors, for every flowline."""
    paths, values = run_concurrently(
        flowlines.sparkSession,
        lambda: FlowPaths(get_main_successors(flowlines)),
        lambda: save(values).df,
    )
    measures = [name for name in values.columns if name != "comid"]
    totals = paths.upstream_totals(
        values.withColumnRenamed("comid", "id"), **dict.fromkeys(measures, "sum")
    )
    return paths.successors.df.join(totals, "id", "left").selectExpr(
        "id AS comid", *(f"coalesce({name}, 0) AS {name}" for name in measures)
    )


def accumulate_drainage(flowlines: DataFrame) -> DataFrame:
    """Compute each flowline's upstream count, length and area over all paths, and its area routed along main branches."""
    measures = {
        "n_upstream": "1L",
        "total_lengthkm": "lengthkm",
        "total_areasqkm": "vaa_areasqkm",
    }
    edges = _build_junction_edges(
        flowlines, *(f"coalesce({sql}, 0) AS {name}" for name, sql in measures.items())
    )
    junction_totals, routed_totals = run_concurrently(
        flowlines.sparkSession,
        lambda: save(_index_junctions(edges, *measures).totals()),
        lambda: save(
            accumulate_routed(
                flowlines,
                edges.df.selectExpr("comid", "total_areasqkm AS routed_areasqkm"),
            )
        ),
    )
    upstream_totals = junction_totals.side(
        "id AS from_id", "size", *(f"{name} AS above_{name}" for name in measures)
    )
    # A flowline whose two junctions have the same upstream set is on a cycle and is already counted.
    total_exprs = [
        f"coalesce(above_{name}, 0) + if(size = size_below, 0, {name}) AS {name}"
        for name in measures
    ]
    return (
        edges.df.join(upstream_totals, "from_id", "left")
        .join(
            junction_totals.side("id AS to_id", "size AS size_below"), "to_id", "left"
        )
        .join(routed_totals.side(), "comid")
        .selectExpr("comid", *total_exprs, "routed_areasqkm")
    )


def compute_routing_order(flowlines: DataFrame) -> DataFrame:
    """Return ``comid, group_id, wave``, where ``wave`` is a topological level and flowlines in a cycle share a group and wave."""
    edges = _build_junction_edges(flowlines)
    components = save(_index_junctions(edges).strong_components())
    component_edges = save(
        edges.df.join(
            components.side("id AS from_id", "group_id AS id"), "from_id", "left"
        )
        .join(components.side("id AS to_id", "group_id AS next_id"), "to_id", "left")
        .selectExpr(
            "comid", "id", "next_id", "coalesce(id = next_id, false) AS circles"
        )
    ).df
    cycles = save(
        component_edges.filter("circles")
        .groupBy("id")
        .agg(*aliased_columns(loop_id="min(comid)"))
    )
    # Each flowline adds one wave, and a cycle at its upstream junction adds one more.
    edges_with_delay = component_edges.join(cycles.side(), "id", "left").selectExpr(
        "*", "if(circles OR loop_id IS NULL, 0L, 1L) AS delay"
    )
    dag_links = edges_with_delay.filter(
        "NOT circles AND next_id IS NOT NULL"
    ).selectExpr("id", "next_id", "delay + 1 AS weight")
    longest_paths = save(_compute_longest_paths(save(dag_links.distinct()).df))
    return edges_with_delay.join(longest_paths.side(), "id", "left").selectExpr(
        "comid",
        "if(circles, loop_id, comid) AS group_id",
        "int(coalesce(arrival, 0) + delay) AS wave",
    )


def _build_junction_edges(flowlines: DataFrame, *columns: str) -> CheckpointedTable:
    """Convert flowlines to edges between junctions, ranking the publisher's minor branches last."""
    edge_exprs = (
        "vaa_fromnode AS from_id",
        "vaa_tonode AS to_id",
        "if(vaa_divergence = 2, 1, 0) AS delta",
    )
    return save(deduplicate_flowlines(flowlines, *edge_exprs, *columns))


def _index_junctions(edges: CheckpointedTable, *measures: str) -> UpstreamIndex:
    """Build an upstream index of the junctions, summing the measures of each junction's incoming flowlines."""
    endpoints = edges.df.selectExpr(
        "stack(2, from_id, false, to_id, true) AS (id, arrives)", *measures
    )
    agg_exprs = aliased_columns(
        _ends="count(1)", **{name: f"sum(if(arrives, {name}, 0))" for name in measures}
    )
    junctions = save(
        endpoints.filter("id IS NOT NULL").groupBy("id").agg(*agg_exprs).drop("_ends")
    ).df
    links = edges.df.filter("from_id <> to_id").selectExpr("from_id", "to_id", "delta")
    return UpstreamIndex(junctions, links.distinct())


def _compute_longest_paths(links: DataFrame) -> DataFrame:
    """Return ``id, arrival``: the weight of the longest path into each node of the DAG ``links(id, next_id, weight)``.

    A link with a null ``id`` has no source node. Chains without a fork are contracted first, so
    that the search runs only on the forks.
    """
    internal_links = links.filter("id IS NOT NULL")
    outgoing_by_node = internal_links.union(
        links.selectExpr("next_id", "NULL", "NULL")
    ).groupBy("id")
    paths = FlowPaths(
        outgoing_by_node.agg(
            *aliased_columns(
                next_id="if(count(next_id) = 1, max(next_id), NULL)",
                weight="max(weight)",
            )
        )
    )
    chain_ends = save(paths.ends.df)
    chain_end_lookup = chain_ends.side("id AS next_id", "reached", "weight AS rest")
    fork_links = internal_links.join(
        chain_ends.side("id", where="steps = 0"), "id", "left_semi"
    ).join(chain_end_lookup, "next_id")
    sourceless_links = links.filter("id IS NULL").join(chain_end_lookup, "next_id")
    initial_weights = chain_ends.df.selectExpr(
        "id", "reached", "weight AS at_head"
    ).union(sourceless_links.selectExpr("next_id", "reached", "weight + rest"))
    # Negate the weights to solve the longest path as a shortest path in the upstream direction.
    chain_end_costs = shortest_paths(
        fork_links.selectExpr(
            "reached AS id", "id AS next_id", "-(weight + rest) AS cost"
        ),
        initial_weights.selectExpr(
            "reached AS id", "0L AS goal_id", "-at_head AS cost"
        ),
    )
    weights_via_forks = fork_links.join(
        chain_end_costs.side("id", "cost"), "id"
    ).selectExpr("next_id AS id", "weight + rest - cost AS at_head")
    max_weights = paths.accumulate(
        weights_via_forks.union(initial_weights.drop("reached")), at_head="max"
    )
    return max_weights.join(chain_ends.side("id", "weight"), "id").selectExpr(
        "id", "at_head - weight AS arrival"
    )

"""Connected components, cycle detection and basin sizes for the river network."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.network import Network
from riverloom.operators.paths import FlowPaths
from riverloom.operators.skew import salted_join
from riverloom.operators.upstream_index import UpstreamIndex
from riverloom.runtime import CheckpointedTable, aliased_columns, save


def drainage_components(net: Network) -> DataFrame:
    """Find weakly connected components: ``hydroid, component_id, n_features, n_terminals``.

    Each feature is first labelled with the terminal node it drains to. The few terminals connected by
    forks are then merged into their lowest-id neighbour until no links remain between labels.
    """
    links = remaining_links = save(
        net.links.filter("from_id <> to_id").selectExpr("from_id", "to_id")
    )
    labelled = net.features.selectExpr("hydroid", "hydroid AS label")
    while remaining_links.rows:
        parent_links = (
            remaining_links.df.selectExpr("from_id AS id", "to_id")
            .groupBy("id")
            .agg(*aliased_columns(next_id="min(to_id)"))
        )
        path_ends = FlowPaths(parent_links, jump_tables=False).ends
        roots = path_ends.narrowed(
            path_ends.df.selectExpr("id", "coalesce(cycle_id, reached) AS root")
        )
        labelled = _relabel_with_roots(labelled, "label", roots)
        cross_links = _relabel_with_roots(
            _relabel_with_roots(remaining_links.df, "from_id", roots), "to_id", roots
        ).filter("from_id <> to_id")
        descending_links = cross_links.selectExpr(
            "greatest(from_id, to_id) AS from_id", "least(from_id, to_id) AS to_id"
        )
        remaining_links = save(descending_links.distinct())

    non_terminals = links.df.selectExpr(
        "from_id AS hydroid", "true AS drains"
    ).distinct()
    labelled = save(labelled.join(non_terminals, "hydroid", "left")).df
    components = labelled.groupBy("label").agg(
        *aliased_columns(
            component_id="min(hydroid)",
            n_features="count(1)",
            n_terminals="count_if(drains IS NULL)",
        )
    )
    return salted_join(labelled, components, "label").drop("label", "drains")


def _relabel_with_roots(
    df: DataFrame, column: str, roots: CheckpointedTable
) -> DataFrame:
    joined = df.join(roots.side(f"id AS {column}", "root"), column, "left")
    return joined.selectExpr(
        *(
            f"coalesce(root, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def flow_cycles(net: Network) -> DataFrame:
    """Return ``hydroid, cycle_id, cycle_size, has_exit`` for every feature on a cycle, including self-loops."""
    index = UpstreamIndex(net.features.selectExpr("hydroid AS id"), net.links)
    self_loops = index.links.filter("from_id = to_id").selectExpr(
        "from_id AS id", "true AS loops"
    )
    cycle_nodes = save(
        index.strong_components()
        .join(self_loops, "id", "left")
        .filter("group_size > 1 OR loops")
    )
    exit_flags = (
        index.links.join(cycle_nodes.side("id AS from_id", "group_id"), "from_id")
        .join(
            cycle_nodes.side("id AS to_id", "group_id AS target_group"), "to_id", "left"
        )
        .groupBy("group_id")
        .agg(
            *aliased_columns(has_exit="bool_or(target_group IS DISTINCT FROM group_id)")
        )
    )
    return salted_join(cycle_nodes.df, exit_flags, "group_id").selectExpr(
        "id AS hydroid", "group_id AS cycle_id", "group_size AS cycle_size", "has_exit"
    )


def compute_basin_sizes(net: Network) -> DataFrame:
    """Return ``hydroid, n_upstream``: each feature's upstream feature count, including itself, with no depth limit."""
    index = UpstreamIndex(net.features.selectExpr("hydroid AS id"), net.links)
    return index.totals().selectExpr("id AS hydroid", "size AS n_upstream")

"""Correct the link network against the publisher's junctions and remove its cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.divergences import get_first_two_branches, resolve_divergences
from riverloom.operators.features import build_link_rows
from riverloom.operators.flowlines import deduplicate_flowlines, get_main_successors
from riverloom.operators.network import Network
from riverloom.operators.paths import FlowPaths
from riverloom.operators.skew import lookup_join
from riverloom.operators.upstream_index import UpstreamIndex
from riverloom.runtime import CheckpointedTable, aliased_columns, save

_LINK_KEYS = ["from_id", "to_id"]


def repair_links(
    network: Network,
    flowlines: DataFrame,
    flow_attrs: DataFrame,
    tides: DataFrame | None = None,
) -> DataFrame:
    """Return ``from_id, to_id, action`` for every existing link, and for every new link that is not cut.

    Three stages run in order, each on the output of the previous one. An existing link that is never cut is 'kept'.

    added
        A feature with no link to another feature is linked to the first other feature of the same type
        downstream along the flowlines' main successors.
    cut_loop
        In each strongly connected component, one feature loses its links into the component, until no cycle
        remains. The most likely outlet is chosen: a feature with a link that leaves the component, then the
        lowest sequence number, the largest drainage area and the lowest id.
    cut_fork
        A fork keeps all its links if ``tides(comid, is_tidal)`` marks it as tidal. Otherwise it keeps the
        links confirmed by the flowlines' junctions or, if there are none, the link chosen by routing.
    """
    existing_links = network.links.selectExpr("*", "false AS is_new")
    links = save(
        existing_links.union(
            _find_reconnections(network, flowlines).selectExpr(*_LINK_KEYS, "0", "true")
        )
    ).df
    flowline_attrs = save(
        deduplicate_flowlines(flowlines, "vaa_fromnode", "vaa_tonode", "vaa_hydroseq")
    )
    cycle_cuts = _find_cycle_breaking_links(links, flowline_attrs, flow_attrs)
    false_branches = _find_false_branches(
        save(links.join(cycle_cuts.side(), _LINK_KEYS, "left_anti")).df,
        flowline_attrs,
        tides,
    )
    cuts = cycle_cuts.df.selectExpr(*_LINK_KEYS, "'cut_loop' AS cut").union(
        false_branches.selectExpr(*_LINK_KEYS, "'cut_fork'")
    )
    labeled_links = links.join(cuts, _LINK_KEYS, "left").filter(
        "cut IS NULL OR NOT is_new"
    )
    return labeled_links.selectExpr(
        *_LINK_KEYS, "coalesce(cut, if(is_new, 'added', 'kept')) AS action"
    )


def apply_repairs(flow_links: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the updated ``flow_links``, with one row per link in ``repairs``, marked deleted if it was cut.

    Rows that are not network links, such as deleted and dangling ones, pass through unchanged.
    """
    join_keys = ["entity_id", "target_id", "entity_type", "deleted"]
    actions = repairs.selectExpr("from_id", "to_id", "'feature'", "0", "action").toDF(
        *join_keys, "action"
    )
    other_columns = ", ".join(
        name for name in flow_links.columns if name not in (*join_keys, "delta")
    )
    deduplicated = (
        flow_links.join(actions, join_keys)
        .groupBy(*join_keys, "action")
        .agg(*aliased_columns(first=f"min(struct(delta, {other_columns}))"))
    )
    return (
        build_link_rows(repairs.filter("action = 'added'"), "waterline")
        .unionByName(
            deduplicated.selectExpr(
                *join_keys[:-1], "int(action <> 'kept') AS deleted", "first.*"
            )
        )
        .unionByName(flow_links.join(actions, join_keys, "left_anti"))
    )


def _find_reconnections(network: Network, flowlines: DataFrame) -> DataFrame:
    """Return ``from_id, to_id`` linking each disconnected feature to the next of its type along the main successors."""
    feature_types = network.features.filter("ftype IS NOT NULL").selectExpr(
        "hydroid AS id", "ftype"
    )
    successors = save(get_main_successors(flowlines).join(feature_types, "id", "left"))
    # Skip non-feature flowlines first, so that nearly every disconnected feature is resolved in one step.
    non_feature_steps = successors.narrowed(
        successors.df.selectExpr("id", "if(ftype IS NULL, next_id, NULL) AS next_id")
    )
    path_ends = FlowPaths(non_feature_steps, jump_tables=False).ends.side(
        "id AS next_id", "reached"
    )
    linked_features = (
        network.links.filter("from_id <> to_id")
        .selectExpr("from_id AS id", "true AS drains")
        .distinct()
    )
    needs_trace = "is_loose AND ftype <> next_ftype"
    feature_successors = save(
        successors.df.filter("ftype IS NOT NULL")
        .join(path_ends, "next_id")
        .join(
            successors.side(
                "id AS reached", "ftype AS next_ftype", where="ftype IS NOT NULL"
            ),
            "reached",
        )
        .join(linked_features, "id", "left")
        .selectExpr(
            "id",
            "reached AS next_id",
            "ftype",
            "next_ftype",
            "drains IS NULL AS is_loose",
        ),
        astray=f"count_if({needs_trace})",
    )
    new_links = feature_successors.df.filter(
        "is_loose AND ftype = next_ftype AND id <> next_id"
    ).select("id", "next_id")
    if feature_successors.metrics["astray"]:
        downstream = FlowPaths(feature_successors).trace(
            feature_successors.df.filter(needs_trace).selectExpr(
                "id AS from_id", "ftype", "id"
            )
        )
        same_type = downstream.join(feature_types, ["id", "ftype"], "left_semi").filter(
            "id <> from_id"
        )
        new_links = new_links.union(
            same_type.groupBy("from_id").agg(*aliased_columns(to_id="min_by(id, step)"))
        )
    return new_links.toDF(*_LINK_KEYS)


def _find_cycle_breaking_links(
    links: DataFrame, flowline_attrs: CheckpointedTable, flow_attrs: DataFrame
) -> CheckpointedTable:
    """Return the links to cut to break all cycles. Later passes revisit only components that were not simple cycles."""
    cut_links = links.filter("from_id = to_id").select(*_LINK_KEYS)
    remaining_links = save(links.filter("from_id <> to_id"))
    outlet_priority = "struct(NOT leaves, vaa_hydroseq IS NULL, vaa_hydroseq, cumdrainag IS NULL, -cumdrainag, from_id)"
    while remaining_links.rows:
        nodes = save(
            remaining_links.df.selectExpr(
                "explode(array(from_id, to_id)) AS id"
            ).distinct()
        ).df
        members = save(
            UpstreamIndex(nodes, remaining_links.df)
            .strong_components()
            .filter("group_size > 1")
        )
        component_links = save(
            links.join(
                members.side("id AS from_id", "group_id", "group_size"), "from_id"
            )
            .join(cut_links, _LINK_KEYS, "left_anti")
            .join(
                members.side("id AS to_id", "group_id AS target_group"), "to_id", "left"
            )
            .selectExpr(
                *_LINK_KEYS,
                "delta",
                "group_id",
                "group_size",
                "target_group IS DISTINCT FROM group_id AS leaves",
            )
        ).df
        components = save(
            component_links.join(
                flowline_attrs.side("comid AS from_id", "vaa_hydroseq"),
                "from_id",
                "left",
            )
            .join(
                flow_attrs.selectExpr("comid AS from_id", "cumdrainag"),
                "from_id",
                "left",
            )
            .groupBy("group_id")
            .agg(
                *aliased_columns(
                    way_out=f"min({outlet_priority}).from_id",
                    is_ring="count_if(NOT leaves) = max(group_size)",
                )
            )
        )
        internal_links = lookup_join(
            component_links.filter("NOT leaves"), components, "group_id"
        )
        cut_links = cut_links.union(
            internal_links.filter("from_id = way_out").select(*_LINK_KEYS)
        )
        remaining_links = save(
            internal_links.filter(
                "NOT is_ring AND way_out NOT IN (from_id, to_id)"
            ).select(*_LINK_KEYS, "delta")
        )
    return save(cut_links)


def _find_false_branches(
    links: DataFrame, flowline_attrs: CheckpointedTable, tides: DataFrame | None
) -> DataFrame:
    """Return the links of non-tidal forks that no junction confirms, except routing's choice if none is confirmed."""
    forks = resolve_divergences(save(get_first_two_branches(links))).selectExpr(
        "hydroid AS from_id", "chosen_id"
    )
    if tides is not None:
        forks = forks.join(
            tides.filter("is_tidal").selectExpr("comid AS from_id"),
            "from_id",
            "left_anti",
        )
    branches = save(
        links.join(forks, "from_id")
        .join(flowline_attrs.side("comid AS from_id", "vaa_tonode"), "from_id", "left")
        .join(flowline_attrs.side("comid AS to_id", "vaa_fromnode"), "to_id", "left")
        .selectExpr(
            *_LINK_KEYS,
            "chosen_id",
            "(vaa_tonode = vaa_fromnode) IS TRUE AS is_confirmed",
        )
    )
    fork_flags = branches.narrowed(
        branches.df.groupBy("from_id").agg(
            *aliased_columns(has_confirmed="bool_or(is_confirmed)")
        )
    )
    return lookup_join(branches.df, fork_flags, "from_id").filter(
        "NOT if(has_confirmed, is_confirmed, to_id = chosen_id)"
    )

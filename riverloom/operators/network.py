"""The feature flow network, and queries for direct upstream and downstream neighbours."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from riverloom.operators.divergences import (
    find_reachable_branches,
    get_first_two_branches,
    resolve_divergences,
)
from riverloom.operators.network_index import NetworkIndex, write_index
from riverloom.operators.routes import RouteStore
from riverloom.runtime import CheckpointedTable, aliased_columns, save, new_scratch_path


def live_links(flow_links: DataFrame) -> DataFrame:
    """Return the non-deleted feature links as ``from_id, to_id, delta``."""
    active_links = flow_links.filter("entity_type = 'feature' AND deleted = 0")
    return active_links.selectExpr(
        "entity_id AS from_id", "target_id AS to_id", "delta"
    )


def deduplicate_links(flow_links: DataFrame) -> DataFrame:
    """Deduplicate the non-deleted links that have a target, keeping the minimum ``delta`` per pair.

    Endpoints are not checked against the features table.
    """
    links = live_links(flow_links).filter("to_id IS NOT NULL")
    return links.groupBy("from_id", "to_id").agg(*aliased_columns(delta="min(delta)"))


class Network:
    """The graph used for traversals: non-deleted links between features of the same non-null type.

    Derived tables are computed lazily and cached, so all operators that use this network share them.
    ``index_folder`` returns the path of the stored index; if omitted, an index is written to the shared scratch folder.
    ``routes_folder`` returns the path of the stored routes, if any; otherwise divergences are resolved from the links.
    """

    def __init__(
        self,
        features: DataFrame,
        flow_links: DataFrame,
        index_folder: Callable[[], str] | None = None,
        routes_folder: Callable[[], str | None] = lambda: None,
    ):
        self.features = features
        self._index_folder = index_folder
        self._routes_folder = routes_folder
        self.links = (
            deduplicate_links(flow_links)
            .join(features.selectExpr("hydroid AS to_id", "ftype"), "to_id")
            .join(
                features.selectExpr("hydroid AS from_id", "ftype"),
                ["from_id", "ftype"],
                "left_semi",
            )
            .selectExpr("from_id", "to_id", "delta")
        )

    @cached_property
    def index(self) -> NetworkIndex:
        """The network index, which stores each basin as a few position ranges."""
        spark = self.features.sparkSession
        if self._index_folder:
            return NetworkIndex(spark, self._index_folder())
        write_index(self.links, folder := new_scratch_path(spark, "network_index"))
        return NetworkIndex(spark, folder)

    @cached_property
    def routes(self) -> RouteStore | None:
        """The stored routes, or None if there are none."""
        folder = self._routes_folder()
        return RouteStore(self.features.sparkSession, folder) if folder else None

    @cached_property
    def branches(self) -> CheckpointedTable:
        """``hydroid, first_id, second_id, n_targets`` for every feature with an outgoing link."""
        return (
            self.routes.branches
            if self.routes
            else save(get_first_two_branches(self.links))
        )

    @cached_property
    def divergences(self) -> DataFrame:
        """``hydroid, first_id, second_id, chosen_id, decided_in`` for every fork."""
        return (
            self.routes.divergences
            if self.routes
            else resolve_divergences(self.branches)
        )

    @cached_property
    def successors(self) -> CheckpointedTable:
        """``id, next_id``: the single downstream successor of every feature with an outgoing link."""
        return (
            self.routes.successors
            if self.routes
            else _resolve_successors(self.branches, self.divergences)
        )

    def successors_along(self, walks: DataFrame, longest: int) -> CheckpointedTable:
        """Return the :attr:`successors` needed for ``walks(id, n_steps)``. Short walks resolve only nearby forks."""
        reachable = find_reachable_branches(self.branches, walks, longest)
        return (
            self.successors
            if reachable is self.branches
            else _resolve_successors(reachable, resolve_divergences(reachable))
        )


def _resolve_successors(
    branches: CheckpointedTable, divergences: DataFrame
) -> CheckpointedTable:
    routed = branches.df.join(
        branches.narrowed(divergences).side("hydroid", "chosen_id"), "hydroid", "left"
    )
    return save(
        routed.selectExpr("hydroid AS id", "coalesce(chosen_id, first_id) AS next_id")
    )


def next_up(network: Network, outlets: DataFrame) -> DataFrame:
    """Return the direct tributaries of each ``outlet_id``, considering all of their outgoing links."""
    tributaries = network.links.selectExpr("to_id AS outlet_id", "from_id AS trib_id")
    return tributaries.join(save(outlets).side("outlet_id"), "outlet_id", "left_semi")


def find_verified_tributaries(network: Network, outlets: DataFrame) -> DataFrame:
    """Return the direct tributaries of each ``outlet_id`` that have the outlet as their resolved successor."""
    tributaries = network.successors.df.selectExpr(
        "next_id AS outlet_id", "id AS trib_id"
    )
    return tributaries.join(save(outlets).side("outlet_id"), "outlet_id", "left_semi")


def find_next_downstream(network: Network) -> DataFrame:
    """Return ``hydroid, next_id, n_targets`` for every feature. A feature with no outgoing link is its own successor."""
    return (
        network.features.selectExpr("hydroid AS id")
        .join(network.successors.side(), "id", "left")
        .join(network.branches.side("hydroid AS id", "n_targets"), "id", "left")
        .selectExpr(
            "id AS hydroid",
            "coalesce(next_id, id) AS next_id",
            "coalesce(n_targets, 0) AS n_targets",
        )
    )


def select_watershed_units(features: DataFrame) -> DataFrame:
    """Return the headwater candidates: watershed features with a non-null type."""
    return features.filter("bundle = 'watershed' AND ftype IS NOT NULL")


def headwaters(units: DataFrame, flow_links: DataFrame) -> DataFrame:
    """Return the ``units`` with an outflow and no inflow from a unit of the same type. Self-loops count as inflows."""
    sources = units.selectExpr("hydroid AS from_id", "ftype")
    outflows = (
        live_links(flow_links).filter("to_id IS NOT NULL").join(sources, "from_id")
    )
    endpoints = outflows.selectExpr(
        "ftype", "stack(2, from_id, false, to_id, true) AS (hydroid, receives)"
    )
    without_inflow = (
        endpoints.groupBy("hydroid", "ftype")
        .agg(*aliased_columns(receives="bool_or(receives)"))
        .filter("NOT receives")
    )
    return units.join(without_inflow, ["hydroid", "ftype"], "left_semi")

"""Basin aggregations whose cost is proportional to network size, regardless of outlet count or basin nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.basins import MAX_DEPTH, trace_basins
from riverloom.operators.network import Network
from riverloom.operators.ranges import aggregate_ranges
from riverloom.runtime import aliased_columns, reaggregate_columns


class BasinSums:
    """Aggregates over the basins of ``outlets(outlet_id)`` like :class:`Basins`, but using only their index ranges.

    This avoids materializing (outlet, member) pairs. Ranges cannot enforce a depth limit, so only the basins
    that may reach ``max_depth`` fall back to a graph traversal.
    """

    def __init__(
        self, network: Network, outlets: DataFrame, max_depth: int = MAX_DEPTH
    ):
        self._whole = network.index.basins_of(outlets)
        self._deep = None
        self.outlets = self._whole.outlets.df
        if self._whole.ranges.metrics["farthest"] > max_depth:
            deep_outlets, self._whole = self._whole.split(f"farthest > {max_depth}")
            self._deep = trace_basins(network, deep_outlets, max_depth=max_depth)

    def among(self, df: DataFrame, id_column: str) -> DataFrame:
        """Rename ``id_column`` to ``segment_id`` and prefilter ``df`` to the basins' index range if it is small."""
        nodes = self._whole.nodes
        df = df.withColumnRenamed(id_column, "segment_id")
        # Skip the semi join if the nodes are too large to broadcast, since it would not avoid a shuffle.
        return (
            df.join(nodes.side("id AS segment_id"), "segment_id", "left_semi")
            if nodes.is_small("id")
            else df
        )

    def totals(
        self,
        segments: DataFrame,
        match_keys: DataFrame | None = None,
        **aggregates: tuple[str, str],
    ) -> DataFrame:
        """Aggregate ``segments(segment_id, ...)`` over each basin that contains at least one of them.

        Aggregates are passed as ``name=(function, expression)``, where the function is "sum", "min" or "max".
        If given, ``match_keys`` has one row per ``outlet_id``, and only segments matching its other columns are included.
        """
        ranges_df = self._whole.ranges.df.selectExpr("outlet_id", "start", "until")
        join_keys = []
        if match_keys is not None:
            ranges_df = ranges_df.join(match_keys, "outlet_id")
            join_keys = match_keys.drop("outlet_id").columns
        points_df = segments.join(
            self._whole.nodes.side("id AS segment_id", "position"), "segment_id"
        )
        partial_aggs_df = aggregate_ranges(
            points_df, self._whole.ranges.narrowed(ranges_df), join_keys, **aggregates
        )
        totals_df = partial_aggs_df.groupBy("outlet_id").agg(
            *reaggregate_columns(**aggregates)
        )
        return (
            totals_df.unionByName(self._deep.totals(segments, match_keys, **aggregates))
            if self._deep
            else totals_df
        )

    def sizes(self) -> DataFrame:
        """Return ``outlet_id, n_members`` for every outlet."""
        sizes_df = self._whole.ranges.df.groupBy("outlet_id").agg(
            *aliased_columns(n_members="sum(until - start)")
        )
        return sizes_df.unionByName(self._deep.sizes()) if self._deep else sizes_df

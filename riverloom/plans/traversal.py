"""Jobs that traverse the network of linked features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.operators import basins, connectivity, downstream, network
from riverloom.operators.flowlines import deduplicate_flowlines
from riverloom.operators.network_index import NetworkIndex
from riverloom.operators.routes import RouteStore
from riverloom.plans import inputs
from riverloom.runtime import aliased_columns
from riverloom.sources.tables import Tables


def index_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the index that later jobs on `out_dir` use for basin lookups. It is valid until the links change.

    Writes ``network_index``, and returns the basin size and number of index ranges for each linked feature.
    """
    index = NetworkIndex(
        spark, inputs.NETWORK_INDEX.publish(Tables(spark, data_dir, out_dir))
    )
    ranges_by_feature = index.ranges.withColumnRenamed("id", "hydroid").groupBy(
        "hydroid"
    )
    return ranges_by_feature.agg(
        *aliased_columns(n_upstream="sum(until - start)", n_ranges="count(1)")
    )


def route_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve all divergences and store downstream routes for later jobs on `out_dir`, valid until the links change.

    Writes ``flow_routes``, and returns each linked feature's successor and up to 16 downstream features.
    """
    routes = RouteStore(
        spark, inputs.FLOW_ROUTES.publish(Tables(spark, data_dir, out_dir))
    )
    return routes.table.selectExpr("id AS hydroid", "next_id", "ahead")


def next_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct tributaries of the segments and watershed units in the 'info' requests."""
    tables = Tables(spark, data_dir)
    return network.next_up(inputs.network(tables), tables.outlets("info"))


def next_up_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """List direct tributaries, assigning a diverging tributary only to the branch it is routed to."""
    tables = Tables(spark, data_dir)
    return network.find_verified_tributaries(
        inputs.network(tables), tables.outlets("info")
    )


def next_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every feature to exactly one successor, so that flow can be traced downstream."""
    return network.find_next_downstream(inputs.network(Tables(spark, data_dir)))


def resolve_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the routing at each divergence: both branches, the selected branch and the deciding step."""
    return inputs.network(Tables(spark, data_dir)).divergences


def walk_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segment `extra_basins` steps downstream of the outlet of each 'info' request."""
    tables = Tables(spark, data_dir)
    requests = tables.requests("info", "outlet_id", "extra_basins").filter(
        "outlet_id IS NOT NULL"
    )
    return downstream.walk_down(inputs.network(tables), requests).drop("extra_basins")


def downstream_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the flow path from each requested basin outlet to its terminal segment, with distances."""
    tables = Tables(spark, data_dir)
    lengths = deduplicate_flowlines(tables["flowlines"], "lengthkm")
    return downstream.trace_downstream(
        inputs.network(tables), tables.outlets("basin"), lengths
    )


def upstream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each requested basin with their distance, in links, from its outlet."""
    tables = Tables(spark, data_dir)
    return basins.upstream_segments(inputs.network(tables), tables.outlets("basin"))


def upstream_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanning tree of each requested basin, rooted at its outlet."""
    return basins.upstream_tree(inputs.load_requested_basins(Tables(spark, data_dir)))


def upstream_until_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each requested basin, stopping at subbasins that already have a stored outline."""
    tables = Tables(spark, data_dir)
    return basins.upstream_until_stored(
        inputs.network(tables), tables.outlets("basin"), tables["basin_shapes"]
    )


def headwaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headwater watersheds: those with an outgoing link and no incoming link from the same level."""
    tables = Tables(spark, data_dir)
    watershed_units = network.select_watershed_units(tables["features"])
    return network.headwaters(watershed_units, tables["flow_links"]).selectExpr(
        "hydroid", "ftype", "hydrocode"
    )


def incremental_basins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the drainage area among the requested outlets into linked incremental subbasins for a flow model.

    Writes ``segment_outlets``, which maps each segment to its nearest downstream outlet.
    """
    tables = Tables(spark, data_dir, out_dir)
    net = inputs.network(tables)
    segment_outlets = tables.publish(
        "segment_outlets", downstream.find_nearest_outlets(net, tables.outlets("basin"))
    )
    return downstream.compute_incremental_basins(
        net, segment_outlets, tables["catchments"]
    )


def divergence_rejoin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the branches of each divergence rejoin, if at all, to distinguish braids from permanent splits."""
    return downstream.find_rejoin_points(inputs.network(Tables(spark, data_dir)))


def drainage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all features into connected components. Small components suggest missing links."""
    return connectivity.drainage_components(inputs.network(Tables(spark, data_dir)))


def flow_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the groups of features whose flow links form cycles."""
    return connectivity.flow_cycles(inputs.network(Tables(spark, data_dir)))


def approx_basin_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basin size of every feature without enumerating members, to help plan more expensive jobs.

    Uses the interval index, which is cheaper than a cardinality sketch per feature and gives exact counts.
    """
    return connectivity.compute_basin_sizes(inputs.network(Tables(spark, data_dir)))

"""Loaders for the prepared inputs shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from functools import partial

from pyspark.sql import DataFrame

from riverloom.functions import geometry
from riverloom.operators import features
from riverloom.operators.basin_sums import BasinSums
from riverloom.operators.basins import Basins, trace_basins
from riverloom.operators.downstream import walk_down
from riverloom.operators.network import Network
from riverloom.operators.network_index import write_index
from riverloom.operators.regions import RegionStore, write_regions
from riverloom.operators.routes import write_routes
from riverloom.operators.spatial import Layer, locate_points
from riverloom.runtime import run_concurrently, save, ensure_parallelism
from riverloom.sources.layouts import MaterializedLayout
from riverloom.sources.tables import Tables

# Maps each source table to the table that stores its parsed geometries.
PREPARED_TABLES = {
    "feature_geoms": "prepared_geometries",
    "catchments": "prepared_catchments",
    "requests": "prepared_points",
}

NETWORK_INDEX = MaterializedLayout(
    "network_index",
    ("features", "flow_links"),
    lambda tables, folder: write_index(network(tables).links, folder),
)
FLOW_ROUTES = MaterializedLayout(
    "flow_routes",
    ("features", "flow_links"),
    lambda tables, folder: _write_network_routes(network(tables), folder),
)
CATCHMENT_REGIONS = MaterializedLayout(
    "catchment_regions",
    ("catchments",),
    lambda tables, folder: write_regions(
        Layer(load_usable_polygons(tables, "catchments")), folder
    ),
)


def network(tables: Tables) -> Network:
    """Return the network for the current snapshot of the tables, with its materialized index and routes."""
    snapshot = copy(tables)
    layout_resolvers = partial(NETWORK_INDEX.find_or_write, snapshot), partial(
        FLOW_ROUTES.find, snapshot
    )
    return Network(tables["features"], tables["flow_links"], *layout_resolvers)


def _write_network_routes(net: Network, folder: str) -> None:
    write_routes(net.branches, net.divergences, folder)


def load_requested_basin_sums(tables: Tables) -> BasinSums:
    """Return a ``BasinSums`` aggregator for the outlets of 'basin' requests."""
    return BasinSums(network(tables), tables.outlets("basin"))


def load_requested_basins(tables: Tables) -> Basins:
    """Trace the basins upstream of the outlets of 'basin' requests."""
    return trace_basins(network(tables), tables.outlets("basin"))


def load_usable_polygons(
    tables: Tables,
    table: str,
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Load the valid polygons selected by ``row_filter``. Parses only those rows, or none if the prepared table is current."""
    if tables.is_current(PREPARED_TABLES[table], table):
        geometry.register(tables.spark)
        prepared = (
            tables[PREPARED_TABLES[table]]
            .filter(geometry.IS_VALID_POLYGON)
            .drop("status", "geom_type", "srid")
        )
        return ensure_parallelism(row_filter(prepared))
    return geometry.filter_valid_polygons(
        ensure_parallelism(row_filter(tables[table]))
    ).drop("geom_type", "n_points")


def catchment_regions(tables: Tables) -> RegionStore:
    """Return the region-partitioned store of valid catchment polygons, with ``comid`` and ``areasqkm``."""
    return RegionStore(tables.spark, CATCHMENT_REGIONS.find_or_write(tables))


def load_catchment_layer(tables: Tables) -> Layer:
    """Load the catchments of all regions as a single layer."""
    return catchment_regions(tables).whole()


def with_catchment_ids(tables: Tables, points: DataFrame) -> DataFrame:
    """Add ``comid`` to distinct ``points``, reading only the catchment regions that cover them."""
    points, regions = run_concurrently(
        tables.spark, lambda: save(points).df, lambda: catchment_regions(tables)
    )
    return locate_points(points, regions.around_points(points))


def load_member_polygons(tables: Tables, basins: Basins) -> DataFrame:
    """Load the valid catchment polygons of the basin members, keyed by ``segment_id`` and with ``patch_id``.

    Reads from the region store if it is already materialized. Otherwise parses only the member catchments.
    """
    filter_to_members = partial(basins.placed, id_column="comid")
    if folder := CATCHMENT_REGIONS.find(tables):
        return RegionStore(tables.spark, folder).among(filter_to_members)
    return load_usable_polygons(tables, "catchments", filter_to_members)


def member_catchments(tables: Tables, basins: Basins) -> Layer:
    """Return the result of :func:`load_member_polygons` as a layer."""
    return Layer(load_member_polygons(tables, basins))


def member_features(tables: Tables, basins: Basins) -> Layer:
    """Load the valid feature polygons of the basin members, keyed by ``segment_id``."""

    def filter_to_members(df: DataFrame) -> DataFrame:
        return basins.placed(
            df.filter("entity_type = 'feature'").drop("entity_type"), "entity_id"
        )

    return Layer(load_usable_polygons(tables, "feature_geoms", filter_to_members))


def load_located_sites(tables: Tables, ftypes: Sequence[str] = ()) -> DataFrame:
    """Return ``hydroid, lon, lat, comid`` for sites inside a catchment, optionally filtered by ``ftypes``."""
    sites = features.select_features(tables["features"], ftypes=ftypes, bundle="site")
    sites = features.with_geometry(sites, tables["feature_geoms"])
    points = (
        geometry.parse(sites)
        .filter("geom_type = 'POINT'")
        .selectExpr("hydroid", "xmin AS lon", "ymin AS lat")
    )
    return save(with_catchment_ids(tables, points).filter("comid IS NOT NULL")).df


def resolve_point_outlets(tables: Tables, net: Network) -> DataFrame:
    """Return ``request_id, outlet_id`` for 'delineate' requests: the point's segment, moved downstream if requested."""
    points = save(
        tables.requests("delineate", "lon", "lat", "extra_basins"),
        moving="count_if(extra_basins > 0)",
    )

    def find_outlets() -> DataFrame:
        located = locate_points(
            points, catchment_regions(tables).around_points(points.df)
        )
        if not points.metrics["moving"]:
            return save(located.selectExpr("request_id", "comid AS outlet_id")).df
        located, _ = run_concurrently(
            tables.spark, partial(save, located), lambda: net.branches
        )
        return save(
            walk_down(net, located.df, start="comid").selectExpr(
                "request_id", "end_id AS outlet_id"
            )
        ).df

    # Callers trace these outlets next, so load or build the network index concurrently.
    return run_concurrently(tables.spark, find_outlets, lambda: net.index)[0]

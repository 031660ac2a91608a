"""Spatial overlay jobs for 'zone' requests, each of which supplies a polygon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.operators import zones as zone_operators
from riverloom.operators.spatial import Layer
from riverloom.operators.zones import Zones
from riverloom.plans import inputs
from riverloom.runtime import run_concurrently, save
from riverloom.sources.tables import Tables


def _load_layers(tables: Tables, *extra_columns: str) -> tuple[Zones, Layer]:
    zone_requests = (
        tables["requests"]
        .filter("kind = 'zone'")
        .selectExpr("request_id", "wkt", *extra_columns)
    )
    zones, regions = run_concurrently(
        tables.spark,
        lambda: Zones(zone_requests),
        lambda: inputs.catchment_regions(tables),
    )
    return zones, regions.around(zones.layer.df)


def _checkpoint_overlaps(tables: Tables) -> tuple[Zones, DataFrame]:
    zones, catchments = _load_layers(tables)
    return zones, save(zones.overlaps(catchments)).df


def catchment_overlap(
    spark: SparkSession, data_dir: str, requests: DataFrame | str | None = None
) -> DataFrame:
    """Return the catchments that each zone overlaps and the fraction of each catchment it covers."""
    zones, catchments = _load_layers(Tables(spark, data_dir).asking("zone", requests))
    return zones.answer(zones.overlaps(catchments)).withColumnRenamed(
        "areasqkm", "areasqkm_orig"
    )


def zone_land_use(
    spark: SparkSession, data_dir: str, requests: DataFrame | str | None = None
) -> DataFrame:
    """Compute the area of each land-cover class within each zone, in the requested units."""
    tables = Tables(spark, data_dir).asking("zone", requests)
    return zone_operators.zone_land_use(
        *_load_layers(tables, "area_units"), tables["land_cover"]
    )


def approx_zone_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the land cover of each zone in square kilometres, without listing its catchments."""
    tables = Tables(spark, data_dir)
    return zone_operators.screen_land_use(*_load_layers(tables), tables["land_cover"])


def zone_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlets where rivers exit or terminate in each zone, and flag the largest."""
    tables = Tables(spark, data_dir)
    net = inputs.network(tables)
    (zones, overlaps), _ = run_concurrently(
        spark, lambda: _checkpoint_overlaps(tables), lambda: net.successors
    )
    return zones.answer(
        zone_operators.find_zone_outlets(overlaps, net, tables["flow_attrs"])
    )


def zone_contributing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the area inside each zone with the upstream area that drains into it."""
    tables = Tables(spark, data_dir)
    net = inputs.network(tables)
    catchments = tables["catchments"]
    (zones, overlaps), area_index = run_concurrently(
        spark,
        lambda: _checkpoint_overlaps(tables),
        lambda: zone_operators.build_area_index(net, catchments),
    )
    areas = zone_operators.compute_contributing_areas(
        overlaps, area_index, net, catchments
    )
    measure_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in areas.columns if name != "zone"
    )
    return zones.answer(areas, "left").selectExpr("request_id", *measure_exprs)

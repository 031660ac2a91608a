"""Jobs for a single point, polygon or outlet passed as arguments.

Each job calls its batch counterpart with a single request. If the data directory has a network index, stored routes
and partitioned catchments, the job reads only the request's region, one route partition and the basin's index ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverloom.plans import (
    confluences,
    lookups,
    outlines,
    overlays,
    stored_outlines,
    study_areas,
    summaries,
)


def _build_single_request(spark: SparkSession, **arguments: object) -> DataFrame:
    literal_columns = (F.lit(value).alias(name) for name, value in arguments.items())
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"), *literal_columns
    )


def locate_point(
    spark: SparkSession, data_dir: str, lat: float, lon: float, area_units: str = "sqmi"
) -> DataFrame:
    """Return the catchment that contains a point, along with its segment's attributes."""
    return lookups.locate_points(
        spark,
        data_dir,
        _build_single_request(spark, lat=lat, lon=lon, area_units=area_units),
    )


def delineate_point(
    spark: SparkSession,
    data_dir: str,
    lat: float,
    lon: float,
    extra_basins: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Delineate the basin upstream of a point, or of the segment `extra_basins` steps downstream of it."""
    request = _build_single_request(spark, lat=lat, lon=lon, extra_basins=extra_basins)
    return outlines.delineate_basins(spark, data_dir, out_dir, requests=request)


def point_report(
    spark: SparkSession,
    data_dir: str,
    lat: float,
    lon: float,
    extra_basins: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the size, land use and main channel statistics of the basin upstream of a point."""
    request = _build_single_request(spark, lat=lat, lon=lon, extra_basins=extra_basins)
    return summaries.point_basin_report(spark, data_dir, out_dir, request)


def point_gauges(
    spark: SparkSession, data_dir: str, lat: float, lon: float
) -> DataFrame:
    """Find the nearest gauges upstream and downstream of a point."""
    return confluences.nearest_gauges(
        spark, data_dir, _build_single_request(spark, lat=lat, lon=lon)
    )


def polygon_overlap(spark: SparkSession, data_dir: str, wkt: str) -> DataFrame:
    """List the catchments that a polygon overlaps, with the overlap ratio of each."""
    return overlays.catchment_overlap(
        spark, data_dir, _build_single_request(spark, wkt=wkt)
    )


def polygon_land_use(
    spark: SparkSession, data_dir: str, wkt: str, area_units: str = "sqmi"
) -> DataFrame:
    """Compute the area of each land-cover class inside a polygon."""
    return overlays.zone_land_use(
        spark, data_dir, _build_single_request(spark, wkt=wkt, area_units=area_units)
    )


def extract_study_area(
    spark: SparkSession,
    data_dir: str,
    wkt: str,
    area_units: str = "sqmi",
    out_dir: str | None = None,
) -> DataFrame:
    """Clip the catchments, flowlines and sites to a polygon, and write them along with its land use."""
    return study_areas.extract_study_areas(
        spark,
        data_dir,
        out_dir,
        _build_single_request(spark, wkt=wkt, area_units=area_units),
    )


def get_basin_shape(spark: SparkSession, data_dir: str, outlet_id: int) -> DataFrame:
    """Fetch the stored outline of an outlet, if one exists."""
    return stored_outlines.get_basin_shapes(
        spark, data_dir, _build_single_request(spark, outlet_id=outlet_id)
    )


def store_basin_shape(
    spark: SparkSession,
    data_dir: str,
    outlet_id: int,
    wkt: str,
    overwrite: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the outline of an outlet and return the outlet's resulting row in the store."""
    request = _build_single_request(
        spark, outlet_id=outlet_id, wkt=wkt, do_overwrite=overwrite
    )
    return stored_outlines.store_basin_shapes(spark, data_dir, out_dir, request).filter(
        F.col("comid") == outlet_id
    )


def delete_basin_shape(
    spark: SparkSession, data_dir: str, outlet_id: int, out_dir: str | None = None
) -> DataFrame:
    """Delete the stored outline of an outlet and return the remaining outlines."""
    return stored_outlines.delete_basin_shapes(
        spark, data_dir, out_dir, _build_single_request(spark, outlet_id=outlet_id)
    )


def refresh_basin_shape(
    spark: SparkSession, data_dir: str, outlet_id: int, out_dir: str | None = None
) -> DataFrame:
    """Recompute the outline of an outlet and return the outlet's resulting row in the store."""
    updated_shapes = stored_outlines.refresh_basin_shapes(
        spark, data_dir, out_dir, _build_single_request(spark, outlet_id=outlet_id)
    )
    return updated_shapes.filter(F.col("comid") == outlet_id)

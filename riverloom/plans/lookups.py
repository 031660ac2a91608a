"""Lookup jobs for individual points, segments and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import units
from riverloom.operators import features, properties, segments, spatial
from riverloom.operators.flowlines import deduplicate_flowlines
from riverloom.plans import inputs
from riverloom.runtime import save
from riverloom.sources.schemas import HUC12
from riverloom.sources.tables import Tables

# 2024-04-01 00:00 UTC, in epoch seconds.
REPORTING_TIMESTAMP = 1711929600


def _load_segment_records(tables: Tables) -> DataFrame:
    return segments.build_segment_records(
        tables["catchments"],
        tables["land_cover"],
        tables["flow_attrs"],
        tables["basin_shapes"],
    )


def locate_points(
    spark: SparkSession, data_dir: str, requests: DataFrame | str | None = None
) -> DataFrame:
    """Return the catchment containing each 'locate' request's point, along with its segment record."""
    tables = Tables(spark, data_dir).asking("locate", requests)
    located = inputs.with_catchment_ids(
        tables, tables.requests("locate", "lon", "lat", "area_units")
    )
    return segments.segment_info(
        save(located.drop("lon", "lat")).df,
        _load_segment_records(tables),
        "sqmi",
        "left",
    )


def snap_points_to_flowlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each 'locate' point to the nearest flowline within 0.01 degrees."""
    tables = Tables(spark, data_dir)
    points = tables.requests("locate", "lon", "lat")
    return spatial.snap_points(
        points, deduplicate_flowlines(tables["flowlines"], "wkt")
    ).drop("lon", "lat")


def segment_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment's land cover, areas and stored outline for each 'info' request."""
    tables = Tables(spark, data_dir)
    return segments.segment_info(
        tables.requests("info", "outlet_id AS comid", "area_units"),
        _load_segment_records(tables),
    )


def select_features(
    spark: SparkSession, data_dir: str, ftype: str = HUC12, bundle: str = "watershed"
) -> DataFrame:
    """Select the features of the given type and bundle that are the outlet of any request."""
    tables = Tables(spark, data_dir)
    return features.select_features(
        tables["features"], tables["requests"].selectExpr("outlet_id"), [ftype], bundle
    )


def current_feature_properties(
    spark: SparkSession, data_dir: str, moment: int = REPORTING_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of each feature's property values as of ``moment``."""
    tables = Tables(spark, data_dir)
    return properties.get_current_properties(
        tables["feature_props"], tables["features"], tables["variable_defs"], moment
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flowline's length, local area and drainage area to US customary units."""
    tables = Tables(spark, data_dir)
    metric_df = (
        deduplicate_flowlines(tables["flowlines"], "lengthkm")
        .join(tables["catchments"], "comid", "left")
        .join(tables["flow_attrs"], "comid", "left")
    )
    conversions = {
        "length_mi": ("lengthkm", "mi"),
        "length_ft": ("lengthkm", "ft"),
        "area_sqmi": ("areasqkm", "sqmi"),
        "area_acres": ("areasqkm", "acres"),
        "drainage_sqmi": ("cumdrainag", "sqmi"),
        "drainage_acres": ("cumdrainag", "acres"),
    }
    return units.convert_units(metric_df, **conversions).selectExpr(
        "comid", *conversions
    )

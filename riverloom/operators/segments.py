"""Build and look up the attribute records of individual river segments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.functions import units
from riverloom.operators.skew import salted_join
from riverloom.sources.schemas import LAND_COVER_MEASURES


def build_segment_records(
    catchments: DataFrame,
    land_cover: DataFrame,
    flow_attrs: DataFrame,
    basin_shapes: DataFrame,
) -> DataFrame:
    """Return one row per ``comid`` present in all three attribute tables, with its stored basin geometry if any."""
    return (
        land_cover.join(catchments.selectExpr("comid", "areasqkm"), "comid")
        .join(flow_attrs.selectExpr("comid", "cumdrainag"), "comid")
        .join(basin_shapes.selectExpr("comid", "wkt AS wktgeom"), "comid", "left")
    )


def segment_info(
    requests: DataFrame,
    records: DataFrame,
    default_units: str = "sqkm",
    how: str = "inner",
) -> DataFrame:
    """Join ``requests(request_id, comid, area_units)`` to the output of :func:`build_segment_records`.

    Only the drainage area is converted to the requested units; ``areasqkm`` stays in square kilometers.
    """
    factor = units.unit_factor_sql(
        "area_units", units.ROUNDED_AREA_FACTORS, default_units
    )
    return salted_join(requests, records, "comid", how).selectExpr(
        "request_id",
        "comid",
        "areasqkm",
        f"cumdrainag * {factor} AS cumdrainag",
        *LAND_COVER_MEASURES,
        "wktgeom",
    )

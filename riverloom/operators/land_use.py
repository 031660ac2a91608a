"""Aggregates catchment land-cover percentages into areas per basin, polygon or unit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.operators.basin_sums import BasinSums
from riverloom.operators.basins import Basins
from riverloom.runtime import aliased_columns
from riverloom.sources.schemas import NLCD_COLUMNS

# Maps each output area column to its source percentage column.
AREA_SOURCE_COLUMNS = {name: name for name in NLCD_COLUMNS} | {
    "area_cn": "pct_cn",
    "area_mx": "pct_mx",
}


def _terms(area_expr: str) -> dict[str, str]:
    area_exprs = {
        name: f"{area_expr} * {pct_col} / 100"
        for name, pct_col in AREA_SOURCE_COLUMNS.items()
    }
    return {"n_catchments": "1L", **area_exprs, "sum_pct": "sum_pct"}


def compute_class_areas(catchments: DataFrame, land_cover: DataFrame) -> DataFrame:
    """Return ``comid, n_catchments`` and each class's area in square kilometres, for catchments with land cover."""
    exprs = _terms("areasqkm")
    with_land_cover = catchments.selectExpr("comid", "areasqkm").join(
        land_cover, "comid"
    )
    return with_land_cover.selectExpr(
        "comid",
        *(f"{exprs[name]} AS {name}" for name in ("n_catchments", *NLCD_COLUMNS)),
    )


def aggregate_by_basin(
    basins: Basins | BasinSums, catchments: DataFrame, land_cover: DataFrame
) -> DataFrame:
    """Sum land-cover areas in square kilometres by ``outlet_id``, as input to :func:`build_report`."""
    areas = basins.among(catchments.select("comid", "areasqkm"), "comid")
    with_land_cover = areas.join(basins.among(land_cover, "comid"), "segment_id")
    return basins.totals(
        with_land_cover,
        **{name: ("sum", expr) for name, expr in _terms("areasqkm").items()},
    )


def aggregate_overlaps(
    overlaps: DataFrame, key: str, land_cover: DataFrame
) -> DataFrame:
    """Sum land-cover areas in square kilometres by ``key``, weighted by ``overlaps(<key>, comid, areasqkm, ratio)``."""
    agg_exprs = aliased_columns(
        **{name: f"sum({expr})" for name, expr in _terms("areasqkm * ratio").items()}
    )
    return overlaps.join(land_cover, "comid").groupBy(key).agg(*agg_exprs)


def build_report(totals: DataFrame, factor_expr: str, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` and the land-use measures, with areas scaled by the SQL expression ``factor_expr``.

    ``sum_pct`` is the unweighted mean over all catchments, so missing totals are visible as a lower value.
    """
    return totals.selectExpr("*", f"{factor_expr} AS _factor").selectExpr(
        *leading_cols,
        "coalesce(n_catchments, 0) AS n_catchments",
        *(f"{name} * _factor AS {name}" for name in AREA_SOURCE_COLUMNS),
        "sum_pct / n_catchments AS sum_pct",
    )

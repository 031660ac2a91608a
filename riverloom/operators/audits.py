"""Data quality checks that report the rows other jobs would skip or miscount, along with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from riverloom.functions import geometry
from riverloom.operators.basins import Basins
from riverloom.operators.network import live_links
from riverloom.operators.skew import salted_join
from riverloom.operators.spatial import Layer
from riverloom.operators.tiling import BasinTiles
from riverloom.runtime import (
    run_concurrently,
    aliased_columns,
    save,
    ensure_parallelism,
)
from riverloom.sources.schemas import NLCD_COLUMNS


def audit_links(flow_links: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``entity_id, target_id, n_rows, problem`` for each active link that is duplicated or not traversable."""

    def select_endpoint(prefix: str) -> DataFrame:
        return features.selectExpr(
            f"hydroid AS {prefix}_id",
            f"ftype AS {prefix}_ftype",
            f"true AS {prefix}_exists",
        )

    problem_expr = """CASE WHEN from_exists IS NULL THEN 'missing_source'
                      WHEN to_id IS NULL THEN 'null_target'
                      WHEN to_exists IS NULL THEN 'missing_target'
                      WHEN from_id = to_id THEN 'self_link'
                      WHEN (from_ftype = to_ftype) IS NOT TRUE THEN 'mixed_ftype'
                      WHEN count > 1 THEN 'repeated' END"""
    link_counts_df = (
        live_links(flow_links)
        .groupBy("from_id", "to_id")
        .count()
        .join(select_endpoint("from"), "from_id", "left")
    )
    return (
        salted_join(link_counts_df, select_endpoint("to"), "to_id", "left")
        .selectExpr(
            "from_id AS entity_id",
            "to_id AS target_id",
            "count AS n_rows",
            f"{problem_expr} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def audit_segment_tables(
    catchments: DataFrame,
    land_cover: DataFrame,
    flow_attrs: DataFrame,
    flowlines: DataFrame,
) -> DataFrame:
    """Return ``comid, problems`` for each segment that is missing from a table or has invalid values.

    The four tables are unioned and aggregated once, which is cheaper than three outer joins.
    """
    total_cover_expr = " + ".join([*NLCD_COLUMNS, "pct_cn", "pct_mx"])
    check_dfs = [
        geometry.parse(ensure_parallelism(catchments)).selectExpr(
            "comid",
            "true AS catchment",
            f"{geometry.IS_VALID_POLYGON} IS NOT TRUE AS bad_polygon",
            "(areasqkm > 0) IS NOT TRUE AS bad_area",
        ),
        land_cover.selectExpr(
            "comid",
            "true AS land_cover",
            f"(round({total_cover_expr}, 2) BETWEEN 99 AND 101) IS NOT TRUE AS bad_cover",
        ),
        flow_attrs.selectExpr("comid", "true AS flow_attrs"),
        flowlines.selectExpr("comid", "true AS flowline"),
    ]
    problem_exprs = [
        *(
            f"if(count({table}) = 0, 'no_{table}', NULL)"
            for table in ("catchment", "land_cover", "flow_attrs", "flowline")
        ),
        *(
            f"if(bool_or({flag}), '{flag}', NULL)"
            for flag in ("bad_polygon", "bad_area", "bad_cover")
        ),
    ]
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), check_dfs
    )
    problems_df = unioned_df.groupBy("comid").agg(
        *aliased_columns(problems=f"array_compact(array({', '.join(problem_exprs)}))")
    )
    return problems_df.filter("size(problems) > 0")


def audit_stored_shapes(
    basins: Basins, catchments: Layer, basin_shapes: DataFrame
) -> DataFrame:
    """Return the overlap between stored and current basins as ``comid, n_members, basin_share, stored_share``.

    The overlay is computed per tile, which avoids a geometric union of the whole basin. Both shares are null
    if the stored outline is not a valid polygon, or if no basin member has a valid polygon.
    """
    outlines_df = geometry.filter_valid_polygons(
        ensure_parallelism(basin_shapes)
    ).selectExpr("comid AS outlet_id", "geom", "area")
    stored_outlines, tiles = run_concurrently(
        basin_shapes.sparkSession,
        lambda: save(outlines_df),
        lambda: BasinTiles(basins, catchments, merge=geometry.strict_union_sql("geom")),
    )
    overlap_df = (
        tiles.overlay(stored_outlines.side("outlet_id", "geom"))
        .join(stored_outlines.side("outlet_id", "area"), "outlet_id")
        .selectExpr(
            "outlet_id",
            "try_divide(shared_area, basin_area) AS basin_share",
            "try_divide(shared_area, area) AS stored_share",
        )
    )
    return (
        basins.sizes()
        .join(overlap_df, "outlet_id", "left")
        .withColumnRenamed("outlet_id", "comid")
    )

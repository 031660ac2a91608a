"""Zonal analysis of arbitrary polygons: catchment overlaps, land use, outlets and contributing areas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.functions import geometry, units
from riverloom.operators import land_use
from riverloom.operators.basins import MAX_DEPTH, trace_basins
from riverloom.operators.network import Network
from riverloom.operators.skew import salted_join, tiled_join
from riverloom.operators.spatial import MIN_SHARE, Layer
from riverloom.operators.upstream_index import UpstreamIndex
from riverloom.runtime import (
    run_concurrently,
    aliased_columns,
    save,
    ensure_parallelism,
)
from riverloom.sources.schemas import NLCD_COLUMNS


class Zones:
    """Deduplicated rows with a ``wkt`` polygon. Each distinct polygon is processed once.

    ``layer`` holds the tiles of each valid polygon, keyed by ``zone``, the SHA-256 hash of its WKT.
    """

    def __init__(self, rows: DataFrame):
        keyed_rows = rows.selectExpr("*", "unhex(sha2(wkt, 256)) AS zone")
        self._rows, self.layer = run_concurrently(
            rows.sparkSession,
            lambda: save(keyed_rows.drop("wkt").distinct()),
            lambda: Layer.of_tiles(
                geometry.filter_valid_polygons(
                    ensure_parallelism(keyed_rows.selectExpr("zone", "wkt").distinct())
                )
            ),
        )

    def answer(self, zone_results: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``zone_results`` back to the input rows on ``zone``."""
        if self._rows.is_small():
            return (
                (self._rows.side() if how == "inner" else self._rows.df)
                .join(zone_results, "zone", how)
                .drop("zone")
            )
        if how != "inner":
            return salted_join(self._rows.df, zone_results, "zone", how).drop("zone")
        return tiled_join(self._rows.df, save(zone_results).df, "zone").drop("zone")

    def overlaps(self, catchments: Layer) -> DataFrame:
        """Return the fraction of each catchment covered by each polygon, as ``comid, zone, areasqkm, ratio``."""
        return compute_catchment_shares(catchments, self.layer, "zone")

    def cut(self, shapes: Layer, measure: str) -> DataFrame:
        """Clip the valid ``shapes`` to each polygon, boundary included, and return ``<keys>, zone, share, wkt``.

        ``share`` is the clipped fraction, as measured by the SQL function ``measure``. Slivers are dropped.
        """
        keys = [
            name
            for name in shapes.df.columns
            if name not in (*geometry.GEOMETRY_COLUMNS, "scale")
        ]
        clip_expr = geometry.evaluate_once_sql(
            "if(is_inside, geom, geo_clip(geom, other_geom))", "part"
        )
        clipped = shapes.near_tiles(self.layer).selectExpr(
            *keys, "other_zone AS zone", f"{measure}(geom) AS whole", clip_expr
        )
        if self.layer.table.metrics["cut"]:
            grouped_parts = clipped.filter(f"{measure}(part) > 0").groupBy(
                *keys, "zone", "whole"
            )
            clipped = grouped_parts.agg(
                *aliased_columns(part=geometry.strict_union_sql("part"))
            )
        with_share = clipped.selectExpr(
            "*",
            geometry.evaluate_once_sql(f"try_divide({measure}(part), whole)", "share"),
        )
        return with_share.filter(f"share > {MIN_SHARE}").selectExpr(
            *keys,
            "zone",
            "least(share, 1) AS share",
            "geo_text(geo_multi(part)) AS wkt",
        )


def compute_catchment_shares(catchments: Layer, tiles: Layer, *keys: str) -> DataFrame:
    """Return ``comid, <keys>, areasqkm, ratio`` for each polygon and catchment whose interiors intersect.

    ``tiles`` holds the polygons as built by :meth:`Layer.of_tiles`. Each catchment is joined only to nearby tiles,
    so its cost does not grow with the polygon's outline. Shares are re-aggregated only if a polygon was split.
    """
    shares = _compute_tile_shares(catchments, tiles, *keys)
    if tiles.table.metrics["cut"]:
        shares = shares.groupBy("comid", *keys, "areasqkm").agg(
            *aliased_columns(ratio="sum(ratio)")
        )
    return shares.filter(f"ratio > {MIN_SHARE}").selectExpr(
        "* EXCEPT (ratio)", "least(ratio, 1) AS ratio"
    )


def _compute_tile_shares(catchments: Layer, tiles: Layer, *keys: str) -> DataFrame:
    ratio_expr = geometry.evaluate_once_sql(
        "if(is_inside, 1D, try_divide(geo_shared_area(geom, other_geom), area))",
        "ratio",
    )
    pairs = catchments.near_tiles(tiles)
    return pairs.selectExpr(
        "comid", *(f"other_{key} AS {key}" for key in keys), "areasqkm", ratio_expr
    ).filter("ratio > 0")


def zone_land_use(zones: Zones, catchments: Layer, land_cover: DataFrame) -> DataFrame:
    """Compute land use within each of ``zones(request_id, area_units)``, in square miles by default."""
    return compute_land_use_from_overlaps(zones, zones.overlaps(catchments), land_cover)


def compute_land_use_from_overlaps(
    zones: Zones, overlaps: DataFrame, land_cover: DataFrame
) -> DataFrame:
    """Compute :func:`zone_land_use` from precomputed :meth:`Zones.overlaps`."""
    totals = zones.answer(
        land_use.aggregate_overlaps(overlaps, "zone", land_cover), "left"
    )
    return land_use.build_report(
        totals,
        units.unit_factor_sql("area_units", units.ROUNDED_AREA_FACTORS, "sqmi"),
        "request_id",
    )


def screen_land_use(
    zones: Zones, catchments: Layer, land_cover: DataFrame
) -> DataFrame:
    """Compute the area of each land cover class within each valid zone, in square kilometres.

    Shares are summed directly over tiles, without first aggregating them per catchment. This
    saves a shuffle and differs from :func:`zone_land_use` only by slivers along shared boundaries.
    """
    totals = land_use.aggregate_overlaps(
        _compute_tile_shares(catchments, zones.layer, "zone"), "zone", land_cover
    )
    zone_totals = (
        zones.layer.df.selectExpr("zone").distinct().join(totals, "zone", "left")
    )
    return zones.answer(
        zone_totals.selectExpr(
            "zone", *(f"coalesce({name}, 0) AS {name}" for name in NLCD_COLUMNS)
        )
    )


def find_zone_outlets(
    overlaps: DataFrame, net: Network, flow_attrs: DataFrame
) -> DataFrame:
    """Return ``zone, comid, next_id, cumdrainag, is_main`` for the segments where a river ends in or exits a zone."""
    zone_members = overlaps.selectExpr("zone", "comid")
    outlets = save(
        zone_members.join(
            net.features.selectExpr("hydroid AS comid"), "comid", "left_semi"
        )
        .join(net.successors.side("id AS comid", "next_id"), "comid", "left")
        .selectExpr("zone", "comid", "coalesce(next_id, comid) AS next_id")
        .join(
            zone_members.selectExpr("zone", "comid AS next_id", "true AS stays"),
            ["zone", "next_id"],
            "left",
        )
        .filter("next_id = comid OR stays IS NULL")
        .join(flow_attrs.selectExpr("comid", "cumdrainag"), "comid", "left")
        .selectExpr("comid", "zone", "next_id", "cumdrainag")
    ).df
    main_outlets = outlets.groupBy("zone").agg(
        *aliased_columns(main="max_by(comid, struct(cumdrainag, ~comid))")
    )
    return salted_join(outlets, main_outlets, "zone").selectExpr(
        "* EXCEPT (main)", "comid = main AS is_main"
    )


def build_area_index(net: Network, catchments: DataFrame) -> UpstreamIndex:
    """Build an upstream area index over all features and catchments, for :func:`compute_contributing_areas`."""
    return UpstreamIndex(save(_compute_node_areas(net, catchments)).df, net.links)


def compute_contributing_areas(
    overlaps: DataFrame,
    index: UpstreamIndex,
    net: Network,
    catchments: DataFrame,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return ``zone, n_inside, inside_areasqkm, n_upstream, upstream_areasqkm``.

    The index does not support a depth limit. The rare zones that may have a member more than
    ``max_depth`` links upstream fall back to tracing.
    """
    zone_members = overlaps.selectExpr("zone", "comid AS id")
    may_exceed_depth = f"least(depth_bound, size - 1) > {max_depth}"
    indexed_totals = save(
        index.joint_totals(zone_members, "zone"), deep=f"count_if({may_exceed_depth})"
    )
    totals = indexed_totals.df.filter(f"NOT {may_exceed_depth}").drop("depth_bound")
    if indexed_totals.metrics["deep"]:
        outlets = zone_members.join(
            indexed_totals.side("zone", where=may_exceed_depth), "zone", "left_semi"
        )
        traced_totals = _compute_traced_totals(
            outlets.withColumnRenamed("id", "outlet_id"), net, catchments, max_depth
        )
        totals = totals.unionByName(traced_totals)
    inside_totals = overlaps.groupBy("zone").agg(
        *aliased_columns(
            n_inside="count(1)",
            inside_areasqkm="coalesce(sum(areasqkm * ratio), 0)",
            own_area="coalesce(sum(areasqkm), 0)",
            own_measured="count_if(areasqkm <> 0)",
        )
    )
    return inside_totals.join(totals, "zone").selectExpr(
        "zone",
        "n_inside",
        "inside_areasqkm",
        "size - n_inside AS n_upstream",
        "if(measured = own_measured, 0, area - own_area) AS upstream_areasqkm",
    )


def _compute_node_areas(net: Network, catchments: DataFrame) -> DataFrame:
    """Return node areas. ``measured`` counts non-zero areas, to distinguish an exact zero from rounding error."""
    areas = catchments.selectExpr("comid AS id", "areasqkm")
    nodes = net.features.selectExpr("hydroid AS id").join(areas, "id", "full")
    return nodes.selectExpr(
        "id", "coalesce(areasqkm, 0) AS area", "if(areasqkm <> 0, 1L, 0L) AS measured"
    )


def _compute_traced_totals(
    outlets: DataFrame, net: Network, catchments: DataFrame, max_depth: int
) -> DataFrame:
    basins = trace_basins(net, outlets, max_depth=max_depth)
    sum_aggs = aliased_columns(
        size="sum(size)", area="sum(area)", measured="sum(measured)"
    )
    nodes = _compute_node_areas(net, catchments).selectExpr(
        "id AS segment_id", "1L AS size", "area", "measured"
    )
    patch_totals = basins.in_patches(nodes).groupBy("patch_id").agg(*sum_aggs)
    zone_patches = outlets.join(
        basins.reach.side("outlet_id", "patch_id"), "outlet_id"
    ).selectExpr("zone", "patch_id")
    return (
        salted_join(zone_patches.distinct(), patch_totals, "patch_id")
        .groupBy("zone")
        .agg(*sum_aggs)
    )

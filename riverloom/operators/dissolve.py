"""Dissolve the polygons of many, mostly nested, basins into outlines and hulls.

Outlines are unioned, buffered and validated one map tile at a time, as described in :mod:`tiling`. Only a
basin's finished arcs are collected and stitched together. Hulls are computed from a covering geometry that is
merged and simplified on progressively coarser tiles, so they never require the exact union of a basin.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riverloom.functions import geometry
from riverloom.operators.basins import Basins
from riverloom.operators.spatial import Layer
from riverloom.operators.tiling import (
    BasinTiles,
    TileGeometries,
    build_closed_arcs,
    walk_rings,
)
from riverloom.runtime import aliased_columns, save, ensure_parallelism

# Initial tiles are 2**_INITIAL_TILE_LEVEL grid cells wide, and each later level is _TILE_GROWTH times wider.
_INITIAL_TILE_LEVEL = 3
_TILE_GROWTH = 4

# Tiles stop growing once no basin has more pieces than this.
FINAL_PIECES = 64

_PIECE_KEYS = ("tile_x", "tile_y", "piece")

# Aggregates for merging pieces. The simplified union gains up to 1% of area per stage, and is null if any stage fails.
_UNION_EXPR = geometry.strict_union_sql("geom")
_SIMPLIFIED_UNION_EXPR = f"geo_thin({geometry.try_union_sql('geom')}, 0.01D)"
_CONVEX_HULL_EXPR = "geo_hull_agg(geom)"


@dataclass(frozen=True)
class DissolveRetryPolicy:
    """Buffer margins, in degrees, and the retry and fallback behaviour for failed unions.

    The buffer closes sliver gaps between adjacent polygons and is not removed afterwards. After a failure it
    increases in steps of ``margin`` up to ``max_margin``. ``last_resort`` then selects the fallback: 'hull', a
    concave hull with ``hull_share`` of the convex hull's area, or 'faces', the area enclosed by the
    members' boundaries. With ``one_piece``, a multipart outline also counts as a failure.
    """

    margin: float = 0.00001
    max_margin: float = 0.001
    last_resort: str = "hull"
    hull_share: float = 0.9
    one_piece: bool = False

    def __post_init__(self):
        if self.last_resort not in ("hull", "faces"):
            raise ValueError("last_resort must be 'hull' or 'faces'")

    def wider_margins(self) -> list[list[float]]:
        """Return the retry margins in batches of increasing size. Each batch is tried in one job."""
        steps = range(2, int(self.max_margin / self.margin + 1e-9) + 1)
        batches = (steps[:3], steps[3:19], steps[19:])
        return [
            [float(f"{step * self.margin:.12g}") for step in batch]
            for batch in batches
            if batch
        ]


def union_basin_shapes(
    basins: Basins, shapes: Layer, merge: str = _UNION_EXPR
) -> DataFrame:
    """Union ``shapes(segment_id, ...)`` within each basin, returning ``outlet_id, n_polygons, geom``.

    Shapes are unioned per patch and tile, then on progressively coarser tiles, once per distinct combination of pieces.
    ``merge`` is the SQL aggregate that combines ``geom`` at every stage. Basins without shapes are omitted.
    """
    merge_aggs = aliased_columns(geom=merge, n_polygons="sum(n_polygons)")
    tile_width = 2.0 ** (shapes.finest_grid + _INITIAL_TILE_LEVEL)
    piece_keys = list(_PIECE_KEYS)
    tiled_shapes = basins.placed(shapes.df.drop("patch_id"), "segment_id").selectExpr(
        f"floor((xmin / 2 + xmax / 2) / {tile_width}D) AS tile_x",
        f"floor((ymin / 2 + ymax / 2) / {tile_width}D) AS tile_y",
        "patch_id AS piece",
        "geom",
        "1L AS n_polygons",
    )
    pieces = save(tiled_shapes.groupBy(*piece_keys).agg(*merge_aggs)).df
    outlet_pieces = pieces.join(
        basins.reach.side("outlet_id", "patch_id AS piece"), "piece"
    ).selectExpr("outlet_id", *piece_keys)
    growth_factor = 1
    while (
        not outlet_pieces.groupBy("outlet_id")
        .count()
        .filter(f"count > {FINAL_PIECES}")
        .isEmpty()
    ):
        # Deduplicate combinations by the hash of their pieces, using the lowest outlet_id as the representative.
        tile_keys = ["next_x", "next_y"]
        retiled = outlet_pieces.selectExpr(
            "*",
            f"tile_x div {growth_factor} AS next_x",
            f"tile_y div {growth_factor} AS next_y",
        )
        hash_aggs = aliased_columns(
            combination=f"bit_xor(xxhash64({', '.join(_PIECE_KEYS)}))"
        )
        combinations = save(retiled.groupBy("outlet_id", *tile_keys).agg(*hash_aggs)).df
        representatives = combinations.groupBy(*tile_keys, "combination").agg(
            *aliased_columns(outlet_id="min(outlet_id)")
        )
        pieces_to_merge = pieces.join(
            retiled.join(representatives, ["outlet_id", *tile_keys]), piece_keys
        )
        pieces = save(
            pieces_to_merge.groupBy(*tile_keys, "combination")
            .agg(*merge_aggs)
            .toDF(*piece_keys, "geom", "n_polygons")
        ).df
        outlet_pieces = combinations.toDF("outlet_id", *piece_keys)
        growth_factor = _TILE_GROWTH
    return pieces.join(outlet_pieces, piece_keys).groupBy("outlet_id").agg(*merge_aggs)


def dissolve(
    basins: Basins,
    shapes: Layer,
    retry: DissolveRetryPolicy = DissolveRetryPolicy(),
    beside: DataFrame | None = None,
) -> DataFrame:
    """Dissolve each basin into an outline: ``outlet_id, n_polygons, margin, method, wkt, area, width, height``.

    ``shapes`` holds valid polygons keyed by ``segment_id``. Rows where ``is_outline`` is true are already
    buffered and are not buffered again. ``method`` is 'union', 'faces', 'hull' or 'convex_hull'.
    A basin without polygons has nulls in the outline columns after ``n_polygons``.

    ``beside`` has at most one row per ``outlet_id``, and its other columns are appended to the result. They are
    joined before the outlines are assembled, because joining them afterwards would shuffle every outline.
    """
    extra_columns = [] if beside is None else beside.drop("outlet_id").columns

    def join_extra_columns(df: DataFrame) -> DataFrame:
        return df if beside is None else df.join(beside, "outlet_id", "left")

    initial_outlines = _assemble_outlines(
        _compute_tile_borders(basins, shapes, retry.margin).gathered(beside),
        retry.one_piece,
    )
    attempt = save(
        initial_outlines.selectExpr("*", f"{retry.margin}D AS margin"),
        failed="count_if(geom IS NULL)",
    )
    outlines = attempt.df.filter("geom IS NOT NULL")
    for margins in retry.wider_margins():
        if not attempt.metrics["failed"]:
            break
        failed_basins = basins.only(attempt.df.filter("geom IS NULL"))
        attempt = save(
            _retry_with_wider_margins(failed_basins, shapes, margins, retry),
            failed="count_if(geom IS NULL)",
        )
        outlines = outlines.unionByName(
            join_extra_columns(attempt.df.filter("geom IS NOT NULL"))
        )
    outlines = outlines.selectExpr("*", "'union' AS method")
    if attempt.metrics["failed"]:
        fallback_outlines = _build_fallback_outlines(
            basins.only(attempt.df.filter("geom IS NULL")), shapes, retry
        )
        fallback_outlines = fallback_outlines.selectExpr(
            "* EXCEPT (convex_area, geom)", "geo_multi(geom) AS geom"
        )
        outlines = outlines.unionByName(join_extra_columns(fallback_outlines))

    wkt_outlines = geometry.with_geometry_columns(outlines).selectExpr(
        "outlet_id",
        "n_polygons",
        "margin",
        "method",
        "geo_text(geom) AS wkt",
        "area",
        "xmax - xmin AS width",
        "ymax - ymin AS height",
        *extra_columns,
    )
    empty_basins = basins.outlets.join(
        outlines.selectExpr("outlet_id"), "outlet_id", "left_anti"
    )
    return wkt_outlines.unionByName(
        join_extra_columns(empty_basins.selectExpr("outlet_id", "0L AS n_polygons")),
        allowMissingColumns=True,
    )


def extract_outline_rings(
    basins: Basins, shapes: Layer, margin: float = DissolveRetryPolicy.margin
) -> DataFrame:
    """Return each ring of each outline as a separate polygon: ``outlet_id, is_hole, n_points, area, wkt``.

    The rings match those of :func:`dissolve`, but they are collected one at a time, so this also handles
    outlines that are too large for a single row. There are no retries: a failed union fails the job.
    """
    arcs = build_closed_arcs(_compute_tile_borders(basins, shapes, margin).by_basin())
    validated_arcs = arcs.selectExpr(
        "outlet_id", "coalesce(arcs, raise_error('shapes could not be united')) AS arcs"
    )
    grouped_rings = (
        walk_rings(validated_arcs)
        .df.groupBy("outlet_id", "ring")
        .agg(*aliased_columns(rings="geo_rings(collect_list(geom))"))
    )
    rings = geometry.with_geometry_columns(
        grouped_rings.selectExpr("outlet_id", "inline(rings)")
    )
    return rings.selectExpr(
        "outlet_id", "is_hole", "n_points", "area", "geo_text(geom) AS wkt"
    )


def _compute_tile_borders(
    basins: Basins, shapes: Layer, margin: float = 0.0, by: Sequence[str] = ()
) -> TileGeometries:
    """Compute the boundary of each basin's buffered union per tile. ``arcs`` is null for failed tiles."""

    def buffered_union_sql(geom: str) -> str:
        # Buffering the union is equivalent to unioning the buffered members, but only processes the outer boundary.
        return (
            f"geo_grow(geo_union_agg({geom}), {margin}D)"
            if margin
            else f"geo_union_agg({geom})"
        )

    union_sql = buffered_union_sql("geom")
    split_columns = []
    if "is_outline" in shapes.df.columns:
        catchments_sql = buffered_union_sql("if(is_outline, NULL, geom)")
        outlines_sql = "geo_union_agg(if(is_outline, geom, NULL))"
        union_sql = f"""CASE WHEN bool_and(is_outline) THEN {outlines_sql}
                        WHEN bool_or(is_outline) THEN geo_union({catchments_sql}, {outlines_sql}) ELSE {catchments_sql} END"""
        split_columns = ["is_outline"]
    tiles = BasinTiles(basins, shapes, reach=margin, by=by, apart=split_columns)
    return tiles.borders(
        "geo_land_border", f"if(count(geom) = count(1), {union_sql}, NULL)"
    )


def _assemble_outlines(
    basin_arcs: DataFrame, single_part: bool = False, fill_holes: bool = False
) -> DataFrame:
    """Assemble each basin's ``arcs`` into one ``geom``, which is null if a tile failed or the outline is rejected."""
    assemble_sql = f"if(exists(arcs, arc -> arc IS NULL), NULL, geo_assemble(arcs, {fill_holes})) AS geom"
    outlines = basin_arcs.selectExpr("* EXCEPT (arcs)", assemble_sql)
    if single_part:
        return outlines.selectExpr(
            "* EXCEPT (geom)", "if(geo_pieces(geom) = 1, geom, NULL) AS geom"
        )
    return outlines


def _retry_with_wider_margins(
    basins: Basins, shapes: Layer, margins: list[float], retry: DissolveRetryPolicy
) -> DataFrame:
    """Buffer the members by each margin before unioning them, and keep the smallest margin that succeeds."""
    members = shapes.df.join(
        basins.segments.side("segment_id"), "segment_id", "left_semi"
    ).drop("scale")
    candidates = members.selectExpr(
        "*",
        f"explode(array({', '.join(f'{margin}D' for margin in margins)})) AS margin",
    )
    is_outline_sql = "is_outline" if "is_outline" in candidates.columns else "false"
    # A member that cannot be buffered is left unchanged; if it is the cause of the failure, the union fails again.
    buffered = geometry.with_geometry_columns(
        candidates,
        f"if({is_outline_sql}, geom, coalesce(geo_grow(geom, margin), geom))",
    )
    outlines = _assemble_outlines(
        _compute_tile_borders(basins, Layer(buffered), by=["margin"]).gathered(),
        retry.one_piece,
    )
    valid_margin_sql = "if(geom IS NULL, NULL, margin)"
    return outlines.groupBy("outlet_id").agg(
        *aliased_columns(
            margin=f"min({valid_margin_sql})",
            n_polygons="max(n_polygons)",
            geom=f"min_by(geom, {valid_margin_sql})",
        )
    )


def _build_fallback_outlines(
    basins: Basins, shapes: Layer, retry: DissolveRetryPolicy
) -> DataFrame:
    """Fall back to the enclosed faces or a concave hull, and then to the convex hull, which cannot fail.

    The original members could not be unioned, so each is rebuilt from its rings. Noding and polygonizing
    the rings produces valid faces even if the member was invalid.
    """
    convex_hulls = union_basin_shapes(
        basins, shapes, merge=_CONVEX_HULL_EXPR
    ).withColumnRenamed("geom", "convex")
    members = shapes.df.join(
        basins.segments.side("segment_id"), "segment_id", "left_semi"
    )
    faces = geometry.with_geometry_columns(
        members.selectExpr("segment_id", "explode(geo_faces(geom, NULL, NULL)) AS geom")
    )
    if retry.last_resort == "faces":
        filled_outlines = _assemble_outlines(
            _compute_tile_borders(basins, Layer(faces)).gathered(), fill_holes=True
        )
        rebuilt_outlines = filled_outlines.selectExpr("outlet_id", "geom AS drawn")
    else:
        simplified_unions = union_basin_shapes(
            basins, Layer(faces), merge=_SIMPLIFIED_UNION_EXPR
        )
        rebuilt_outlines = simplified_unions.selectExpr(
            "outlet_id", f"geo_concave_hull(geom, {retry.hull_share}D) AS drawn"
        )
    fallback = convex_hulls.join(rebuilt_outlines, "outlet_id", "left").selectExpr(
        "outlet_id",
        "n_polygons",
        "0D AS margin",
        f"if(drawn IS NULL, 'convex_hull', '{retry.last_resort}') AS method",
        "coalesce(drawn, convex) AS geom",
        "geo_area(convex) AS convex_area",
    )
    return save(fallback).df


def compute_concave_hulls(
    basins: Basins, shapes: Layer, area_ratio: float = DissolveRetryPolicy.hull_share
) -> DataFrame:
    """Compute a single-part concave hull per basin: ``outlet_id, n_polygons, convex_area, area, wkt``.

    Concavities are filled, smallest first, until the hull has ``area_ratio`` of the convex hull's area. If that fails,
    the basin is rebuilt from its members' rings. Emits a warning if any basin then falls back to its convex hull.
    """
    # Simplification only removes vertices in concavities, so it preserves the convex hull.
    simplified_unions = union_basin_shapes(
        basins, shapes, merge=_SIMPLIFIED_UNION_EXPR
    ).selectExpr("*", "geo_area(geo_convex_hull(geom)) AS convex_area")
    base_columns = ("outlet_id", "n_polygons", "convex_area")
    hull_sql = geometry.evaluate_once_sql(
        f"geo_concave_hull(geom, {area_ratio}D)", "hull"
    )
    attempt = save(
        simplified_unions.selectExpr(*base_columns, hull_sql),
        failed="count_if(hull IS NULL)",
    )
    hulls = attempt.df.filter("hull IS NOT NULL")
    if attempt.metrics["failed"]:
        fallback_hulls = _build_fallback_outlines(
            basins.only(attempt.df.filter("hull IS NULL")),
            shapes,
            DissolveRetryPolicy(hull_share=area_ratio),
        )
        if convex_count := fallback_hulls.filter("method = 'convex_hull'").count():
            warnings.warn(
                f"{convex_count} basins got their convex hull, as no tighter one could be drawn",
                stacklevel=2,
            )
        hulls = hulls.union(fallback_hulls.select(*base_columns, "geom"))
    return hulls.selectExpr(
        *base_columns, "geo_area(hull) AS area", "geo_text(geo_multi(hull)) AS wkt"
    )


def dissolve_with_stored(
    basins: Basins,
    catchments: DataFrame,
    basin_shapes: DataFrame,
    retry: DissolveRetryPolicy = DissolveRetryPolicy(),
    beside: DataFrame | None = None,
) -> DataFrame:
    """Dissolve basins traced up to ``basin_shapes``, reusing each stored outline for everything upstream of it.

    ``catchments`` holds the members' parsed, valid polygons, keyed by ``segment_id``. See :func:`dissolve`
    for the output schema and ``beside``.
    """
    shape_columns = ("segment_id", "patch_id", "geom", *geometry.BBOX_COLUMNS)
    if "patch_id" not in catchments.columns:
        catchments = basins.placed(catchments, "segment_id")
    unstored_catchments = catchments.join(
        basin_shapes.selectExpr("comid AS segment_id"), "segment_id", "left_anti"
    )
    stored_outlines = geometry.filter_valid_polygons(
        ensure_parallelism(basins.placed(basin_shapes, "comid"))
    )
    shapes = unstored_catchments.selectExpr(
        *shape_columns, "false AS is_outline"
    ).union(stored_outlines.selectExpr(*shape_columns, "true"))
    return dissolve(basins, Layer(shapes), retry, beside)

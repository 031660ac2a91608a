"""Polygonizes catchment boundaries to rebuild each basin as the faces those boundaries enclose.

Polygonizing all the lines of a basin in one task would not scale, and is not necessary. A catchment's
own rings enclose its *cells*. A cell is already a face unless another member catchment's boundary
crosses it, and the only other faces are the gaps enclosed by the union of the cells. Gaps are found per
tile, and those that cross a tile boundary are assembled by half-edge traversal.

Nested basins share most of their faces. A shared face is computed once with an array of its outlets,
and is exploded to one row per outlet only after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverloom.functions import geometry
from riverloom.operators.basins import Basins
from riverloom.operators.spatial import Layer
from riverloom.operators.tiling import BasinTiles, build_closed_arcs, walk_rings
from riverloom.runtime import (
    CheckpointedTable,
    run_concurrently,
    aliased_columns,
    save,
    ensure_parallelism,
    repartition_by,
)

# Faces up to this area, in square degrees, are slivers caused by rounding error.
MIN_FACE_AREA = 1e-12
_MIN_OVERLAP = MIN_FACE_AREA / 1000

_CELL_KEYS = ["segment_id", "part"]


def build_border_cells(polygons: DataFrame) -> Layer:
    """Build the cells of all parseable ``polygons(segment_id, wkt)``, including invalid ones.

    Ring sections that enclose no area can still split other faces, so they are kept with ``is_line`` set.
    The ``patch_id`` column is preserved if present.
    """
    parts_sql = "array_append(geo_faces(geom, NULL, NULL), if(status = 'ok', NULL, geo_loose_lines(geom)))"
    parsed_polygons = geometry.parse(ensure_parallelism(polygons)).filter(
        geometry.IS_POLYGON
    )
    id_cols = [name for name in ("segment_id", "patch_id") if name in polygons.columns]
    cells = geometry.with_geometry_columns(
        parsed_polygons.selectExpr(*id_cols, f"posexplode({parts_sql}) AS (part, geom)")
    )
    return Layer(
        cells.selectExpr(
            *id_cols,
            "part",
            f"{geometry.IS_LINE} AS is_line",
            "geom",
            "area",
            *geometry.BBOX_COLUMNS,
        )
    )


def compute_basin_faces(basins: Basins, cells: Layer) -> DataFrame:
    """Return ``outlet_id, area, wkt`` for every face of every basin. The rows of a shared face are consecutive."""
    if "patch_id" not in cells.df.columns:
        cells = Layer(cells.table.narrowed(basins.placed(cells.table.df, "segment_id")))
    patch_outlets = save(
        basins.reach.df.groupBy("patch_id").agg(
            *aliased_columns(outlets="collect_list(outlet_id)")
        )
    )
    split_cells, gaps = run_concurrently(
        cells.df.sparkSession,
        lambda: save(_split_cells(basins, patch_outlets, cells)),
        lambda: _find_gaps(basins, cells),
    )
    split_cell_outlets = split_cells.df.groupBy(*_CELL_KEYS).agg(
        *aliased_columns(cut_in="flatten(collect_list(outlets))")
    )
    unsplit_faces = (
        cells.df.filter("NOT is_line")
        .join(split_cell_outlets, _CELL_KEYS, "left")
        .join(patch_outlets.side(), "patch_id")
        .sortWithinPartitions("patch_id")
        .selectExpr(
            "if(cut_in IS NULL, outlets, array_except(outlets, cut_in)) AS outlets",
            "geom AS face",
        )
    )
    split_faces = split_cells.df.selectExpr(
        "outlets", "explode(geo_faces(lines, geom, taken)) AS face"
    )
    faces = (
        unsplit_faces.union(split_faces)
        .union(gaps)
        .selectExpr("*", geometry.evaluate_once_sql("geo_area(face)", "area"))
    )
    wkt_faces = faces.filter(f"area > {MIN_FACE_AREA}").selectExpr(
        "outlets", "area", "geo_text(face) AS wkt"
    )
    return wkt_faces.selectExpr("explode(outlets) AS outlet_id", "area", "wkt")


def _split_cells(
    basins: Basins, patch_outlets: CheckpointedTable, cells: Layer
) -> DataFrame:
    """Return the cells crossed by other catchments, one row per group of ``outlets`` whose basins split them identically.

    Overlapping area is assigned to the smallest cell. ``taken`` is the area a cell loses to smaller
    cells, and ``lines`` are the boundaries that split the remainder.
    """
    crosses_sql = f"if(other_is_line, geo_intersects(geom, other_geom), geo_shared_area(geom, other_geom) > {_MIN_OVERLAP})"
    other_is_smaller_sql = (
        "NOT other_is_line AND (other_area, other_segment_id) < (area, segment_id)"
    )
    crossings = save(
        cells.near_shapes(cells)
        .filter("NOT is_line AND segment_id <> other_segment_id")
        .selectExpr("*", geometry.evaluate_once_sql(crosses_sql, "crosses"))
        .filter("crosses")
        .selectExpr(
            *_CELL_KEYS,
            "geom",
            "patch_id",
            "other_patch_id AS other_patch",
            f"if({other_is_smaller_sql}, other_geom, NULL) AS taken",
            f"if({other_is_smaller_sql}, NULL, geo_lines(other_geom)) AS lines",
        )
    )
    shared_outlets = (
        crossings.df.select(*_CELL_KEYS, "patch_id", "other_patch")
        .distinct()
        .join(patch_outlets.side(), "patch_id")
        .join(
            patch_outlets.side("patch_id AS other_patch", "outlets AS other_outlets"),
            "other_patch",
        )
        .selectExpr(
            *_CELL_KEYS,
            "other_patch",
            "array_intersect(outlets, other_outlets) AS outlets",
        )
    )
    split_groups = save(
        repartition_by(shared_outlets, *_CELL_KEYS)
        .selectExpr(*_CELL_KEYS, "other_patch", "explode(outlets) AS outlet_id")
        .groupBy(*_CELL_KEYS, "outlet_id")
        .agg(*aliased_columns(cutters="sort_array(collect_list(other_patch))"))
        .groupBy(*_CELL_KEYS, "cutters")
        .agg(*aliased_columns(outlets="collect_list(outlet_id)"))
    )
    return (
        split_groups.df.selectExpr(
            *_CELL_KEYS, "cutters", "explode(cutters) AS other_patch"
        )
        .join(crossings.side(), [*_CELL_KEYS, "other_patch"])
        .groupBy(*_CELL_KEYS, "cutters")
        .agg(
            *aliased_columns(
                geom="first(geom)",
                taken=geometry.strict_union_sql("taken"),
                lines=geometry.strict_union_sql("lines"),
            )
        )
        .join(split_groups.side(), [*_CELL_KEYS, "cutters"])
    )


def _find_gaps(basins: Basins, cells: Layer) -> DataFrame:
    """Return ``outlets, face`` for areas enclosed by those basins' boundary lines but not covered by any of their cells."""
    # Keep lines out of the union so that adjacent tiles clip them at exactly the same point.
    cells_with_line_id = Layer(
        cells.table.narrowed(
            cells.table.df.selectExpr("*", "if(is_line, segment_id, NULL) AS line_id")
        )
    )
    tiles = BasinTiles(
        basins, cells_with_line_id, geometry.strict_union_sql("geom"), apart=["line_id"]
    )
    polygon_union_sql = geometry.strict_union_sql("if(line_id IS NULL, geom, NULL)")
    borders = tiles.borders(
        "geo_gap_border",
        polygon_union_sql,
        "collect_list(if(line_id IS NULL, NULL, geom))",
    )
    arcs = walk_rings(build_closed_arcs(borders.by_basin()))

    # A gap lies to the left of its arcs, so its exterior ring is counterclockwise and its holes (islands) are clockwise.
    rings = save(
        arcs.df.groupBy("outlet_id", "ring").agg(
            *aliased_columns(area="sum(area)", spot="min(struct(lon, lat))")
        )
    )
    exterior_rings = rings.df.filter(f"area > {MIN_FACE_AREA / 2}").selectExpr(
        "ring", "ring AS gap"
    )
    shells = geometry.with_geometry_columns(
        _assemble_gap_geometries(arcs, rings.narrowed(exterior_rings))
    )
    for axis in "xy":
        tile_index_sql = f"explode(sequence(floor({axis}min / {tiles.width}D), floor({axis}max / {tiles.width}D)))"
        shells = shells.selectExpr("*", f"{tile_index_sql} AS {axis}")
    holes = rings.df.filter("area < 0").selectExpr(
        "outlet_id",
        "ring",
        "spot",
        "-area AS island_area",
        *(
            f"floor(spot.{coord} / {tiles.width}D) AS {axis}"
            for coord, axis in (("lon", "x"), ("lat", "y"))
        ),
    )
    interior_rings = (
        shells.join(rings.narrowed(holes).side(), ["outlet_id", "x", "y"])
        .filter(
            "if(area > island_area * (1 + 1e-9), geo_contains(geom, spot.lon, spot.lat), false)"
        )
        .groupBy("ring")
        .agg(*aliased_columns(gap="min_by(gap, area)"))
    )
    cross_tile_gaps = _assemble_gap_geometries(
        arcs, rings.narrowed(exterior_rings.union(interior_rings))
    )
    single_tile_gaps = borders.with_outlets().selectExpr(
        "outlets", "explode(faces) AS face"
    )
    return single_tile_gaps.union(
        cross_tile_gaps.selectExpr("array(outlet_id)", "explode(geo_parts(geom))")
    )


def _assemble_gap_geometries(
    arcs: CheckpointedTable, rings: CheckpointedTable
) -> DataFrame:
    """Assemble the arcs of ``rings(ring, gap)`` into ``outlet_id, gap, geom``."""
    assemble_sql = "coalesce(geo_assemble(collect_list(geom), false), raise_error('the border of a gap does not close'))"
    return (
        arcs.df.join(rings.side(), "ring")
        .groupBy("outlet_id", "gap")
        .agg(*aliased_columns(geom=assemble_sql))
    )

"""Tests that boundaries computed per tile match the untiled result, regardless of tile size."""

import itertools
import math
import random

import pytest

from riverloom.operators import audits, dissolve, faces, tiling
from riverloom.operators.basins import Basins
from riverloom.operators.spatial import Layer
from tests.support.rows import collect_dicts, collect_sorted_tuples
from tests.support.worlds import box, read_table, ring


def make_wavy_ring(x, y, radius, n_points):
    angles = (2 * math.pi * step / n_points for step in range(n_points))
    polar_coords = ((radius * (1 + math.sin(9 * angle) / 9), angle) for angle in angles)
    return ring(
        [
            (x + r * math.cos(angle), y + r * math.sin(angle))
            for r, angle in polar_coords
        ]
    )


def make_grid_squares(predicate, grid_size):
    return [
        box(x, y, x + 1, y + 1)
        for x, y in itertools.product(range(grid_size), repeat=2)
        if predicate(x, y)
    ]


def create_basin_polygon_lists(spark, groups, *extra_exprs):
    """Return one basin per polygon group, numbered from 0, and a DataFrame of their polygons."""
    rows = [
        (n, 10_000 * n + i, wkt)
        for n, group in enumerate(groups)
        for i, wkt in enumerate(group)
    ]
    members_df = spark.createDataFrame(
        rows, "outlet_id long, segment_id long, wkt string"
    )
    return Basins.of_members(members_df), members_df.selectExpr(
        "segment_id", "wkt", *extra_exprs
    )


@pytest.fixture(params=[-1, 1])
def small_tiles(request, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_GRID", request.param)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return [
        # Nested rings: a hole spanning several tiles contains a polygon, whose own hole contains another polygon.
        make_grid_squares(lambda x, y: max(abs(x - 12), abs(y - 12)) in (0, 2, 12), 25),
        make_grid_squares(lambda x, y: rng.random() < 0.62, 14),
        [
            f"POLYGON({make_wavy_ring(0, 0, 9, 900)}, {make_wavy_ring(1, 1, 3, 400)})",
            box(-1, -1, 12, 0),
        ],
        [
            f"POLYGON({ring([(rng.uniform(0, 9), rng.uniform(0, 9)) for _ in range(3)])})"
            for _ in range(9)
        ],
    ]


def count_parts_and_rings(geom):
    return geom.getNumGeometries(), geom.getBoundary().getNumGeometries()


@pytest.mark.parametrize("is_outline", [False, True])
def test_tiled_dissolve_matches_union_parts_holes_and_area(
    spark, jts, small_tiles, groups, is_outline
):
    basins, polygons_df = create_basin_polygon_lists(
        spark, groups, f"{is_outline} AS is_outline"
    )
    for row in collect_dicts(dissolve.dissolve(basins, Layer.of_polygons(polygons_df))):
        group = groups[row["outlet_id"]]
        union_geom = jts.union(
            [(jts.read if is_outline else jts.grown)(wkt) for wkt in group]
        )
        assert (row["n_polygons"], row["method"], row["margin"]) == (
            len(group),
            "union",
            0.00001,
        )
        assert count_parts_and_rings(jts.usable(row["wkt"])) == count_parts_and_rings(
            union_geom
        )
        assert row["area"] == pytest.approx(union_geom.getArea(), rel=1e-9)


def test_rings_are_extracted_in_parallel(
    spark, jts, small_tiles, groups, many_partitions
):
    basins, polygons_df = create_basin_polygon_lists(spark, groups)
    rings = dissolve.extract_outline_rings(basins, Layer.of_polygons(polygons_df))
    rings = collect_dicts(rings.selectExpr("*", "spark_partition_id() task"))
    nested_rings = sorted(
        (round(row["area"]), row["is_hole"]) for row in rings if row["outlet_id"] == 0
    )
    assert nested_rings == [
        (1, False),
        (9, True),
        (25, False),
        (529, True),
        (625, False),
    ]
    assert len({row["task"] for row in rings if row["outlet_id"] == 1}) > 2


def test_gaps_spanning_tiles_are_reassembled_in_parallel(
    spark, jts, small_tiles, groups, many_partitions
):
    # Add spikes that split the large hole, dangle into it, and enclose an area outside the polygons.
    spikes = [
        "POLYGON((0 5, 1 5, 5 24.5, 1 5, 1 6, 0 5))",
        "POLYGON((20 0, 21 0, 21 1, 19 9, 21 1, 20 0))",
    ]
    spikes += [
        "POLYGON((0 0, 1 0, -7 9, 1 0, 1 1, 0 0))",
        "POLYGON((0 20, 1 20, -7 2, 1 20, 1 21, 0 20))",
    ]
    groups = [*groups, groups[0] + spikes]
    basins, polygons_df = create_basin_polygon_lists(spark, groups)
    face_rows = collect_dicts(
        faces.compute_basin_faces(
            basins, faces.build_border_cells(polygons_df)
        ).selectExpr("*", "spark_partition_id() task")
    )
    for outlet, group in enumerate(groups):
        areas = sorted(
            jts.area(row["wkt"]) for row in face_rows if row["outlet_id"] == outlet
        )
        assert areas == pytest.approx(
            sorted(a for a in jts.face_areas([*map(jts.read, group)]) if a > 1e-12)
        )
    assert (
        len(
            {
                row["task"]
                for row in face_rows
                if row["outlet_id"] == 4 and row["area"] > 2
            }
        )
        > 1
    )


def test_invalid_catchment_faces_match_reference_on_small_tiles(
    spark, jts, odd_world, monkeypatch
):
    monkeypatch.setattr(tiling, "TILE_GRID", -1)
    wkts = [
        row["wkt"]
        for row in read_table(odd_world, "catchments")
        if jts.of_type(row["wkt"], "Polygon")
    ]
    groups = [random.Random(n).sample(wkts, len(wkts) * n // 6) for n in range(2, 7)]
    basins, polygons_df = create_basin_polygon_lists(spark, groups)
    face_rows = collect_sorted_tuples(
        faces.compute_basin_faces(basins, faces.build_border_cells(polygons_df)),
        "outlet_id",
        "area",
    )
    for outlet, group in enumerate(groups):
        expected = sorted(
            area for area in jts.face_areas([*map(jts.read, group)]) if area > 1e-12
        )
        assert [
            area for face_outlet, area in face_rows if face_outlet == outlet
        ] == pytest.approx(expected, abs=1e-13)


def test_tiny_and_huge_polygons_dissolve_in_few_tiles_without_broadcasts(
    spark, without_broadcasts, checkpoints
):
    tiny_group = [box(80, 40, 80 + 1e-9, 40 + 1e-9)]
    huge_group = [box(0, 0, 1, 1), box(0, 1, 1e7, 2)]
    for group, expected_area in ((tiny_group, math.pi * 1e-10), (huge_group, 1e7)):
        basins, polygons_df = create_basin_polygon_lists(spark, [group])
        (row,) = collect_dicts(
            dissolve.dissolve(basins, Layer.of_polygons(polygons_df))
        )
        assert (row["method"], row["area"]) == (
            "union",
            pytest.approx(expected_area, rel=0.01),
        )
    assert max(checkpoint.rows for checkpoint in checkpoints) <= 257


def test_concave_hull_uses_simplified_union_with_fewer_vertices(spark, jts):
    group = [
        f"POLYGON({make_wavy_ring(1.5 * abs(step), 1.5 * step, 1.3, 300)})"
        for step in range(-20, 21)
    ]
    basins, polygons_df = create_basin_polygon_lists(spark, [group])
    layer = Layer.of_polygons(polygons_df)
    union_geom = jts.union([*map(jts.read, group)])
    simplified = jts.usable(
        dissolve.union_basin_shapes(basins, layer, dissolve._SIMPLIFIED_UNION_EXPR)
        .selectExpr("geo_text(geom)")
        .first()[0]
    )
    assert (
        simplified.getNumPoints() < 0.75 * union_geom.getNumPoints()
        and simplified.getArea() < 1.03 * union_geom.getArea()
    )
    (row,) = collect_dicts(dissolve.compute_concave_hulls(basins, layer))
    assert jts.usable(row["wkt"]).buffer(1e-9).covers(union_geom)
    assert (
        row["convex_area"] == pytest.approx(union_geom.convexHull().getArea())
        and row["area"] <= 0.9 * row["convex_area"]
    )


def get_audit_shares(spark, groups, outlines):
    basins, polygons_df = create_basin_polygon_lists(spark, groups)
    stored_df = spark.createDataFrame(
        list(enumerate(outlines)), "comid long, wkt string"
    )
    report_df = audits.audit_stored_shapes(
        basins, Layer.of_polygons(polygons_df), stored_df
    )
    return [
        shares
        for _, *shares in collect_sorted_tuples(
            report_df, "comid", "basin_share", "stored_share"
        )
    ]


def test_tiled_overlap_shares_match_untiled_overlay(
    spark, jts, small_tiles, groups, monkeypatch
):
    monkeypatch.setattr(tiling, "BLOCK_GRID", 1)
    outline = (
        f"POLYGON({make_wavy_ring(3, 2, 11, 700)}, {make_wavy_ring(5, 5, 2, 300)})"
    )
    for group, shares in zip(
        groups, get_audit_shares(spark, groups, [outline] * len(groups)), strict=True
    ):
        union_geom = jts.union([*map(jts.read, group)])
        overlap_area = jts.shared_area(union_geom, jts.read(outline))
        assert shares == pytest.approx(
            [overlap_area / union_geom.getArea(), overlap_area / jts.area(outline)],
            rel=1e-9,
        )


def test_audit_handles_huge_disjoint_and_invalid_outlines_without_broadcasts(
    spark, without_broadcasts
):
    squares = make_grid_squares(lambda x, y: True, 2)
    outlines = [
        box(-1e6, -1e6, 1e6, 1e6),
        box(50, 50, 51, 51),
        None,
        "POLYGON((0 0, 1",
        box(0, 0, 1, 1),
    ]
    huge_outline_shares, *other_shares = get_audit_shares(
        spark, [squares, squares, squares, squares, [None]], outlines
    )
    assert huge_outline_shares == pytest.approx([1, 1e-12], rel=1e-9, abs=0)
    assert other_shares == [[0, 0], [None, None], [None, None], [None, None]]

import math
import random

import pytest

from riverloom.functions import geometry, jar
from riverloom.operators import spatial
from riverloom.operators.spatial import Layer
from riverloom.operators.zones import (
    Zones,
    compute_contributing_areas,
    build_area_index,
)
from tests.support.rows import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.worlds import (
    BOW_TIE_WKT,
    box,
    create_df,
    create_network,
    make_request_row,
    ring,
)

U_SHAPE_WKT = "POLYGON((0 0, 3 0, 3 3, 2 3, 2 1, 1 1, 1 3, 0 3, 0 0))"


def catchments(spark, *wkts):
    return create_df(
        spark,
        "catchments",
        [{"comid": i, "areasqkm": 1.0, "wkt": wkt} for i, wkt in enumerate(wkts)],
    )


def create_points_df(spark, *points):
    rows = [
        make_request_row(i, "locate", lon=lon, lat=lat)
        for i, (lon, lat) in enumerate(points)
    ]
    return create_df(spark, "requests", rows).select("request_id", "lon", "lat")


def create_zones(spark, *wkts):
    rows = [make_request_row(i, "zone", wkt=wkt) for i, wkt in enumerate(wkts)]
    return Zones(create_df(spark, "requests", rows).select("request_id", "wkt"))


def make_star_wkt(rng, scale, corners=9):
    x, y = rng.uniform(-1, 1), rng.uniform(-1, 1)
    polar_coords = [
        (scale * rng.uniform(0.3, 1), 2 * math.pi * i / corners) for i in range(corners)
    ]
    vertices = [
        (x + radius * math.cos(angle), y + radius * math.sin(angle))
        for radius, angle in polar_coords
    ]
    return f"POLYGON({ring(vertices[:: rng.choice([1, -1])])})"


def test_jar_is_up_to_date_with_sources():
    assert jar.is_current()


def test_parse_assigns_status_to_every_wkt(spark):
    # The malformed WKT strings are synthetic.
    cases = {
        None: "missing",
        " \t": "missing",
        "POLYGON((0 0, 1 0, 1": "unreadable",
        "POLYGON((0 0, 1 0, 1 1, 0 1))": "unreadable",
        "POINT(1 2) and more": "unreadable",
        "LINESTRING(1 2)": "unreadable",
        "multipolygon empty": "empty",
        BOW_TIE_WKT: "invalid",
        "POINT(NaN 2)": "invalid",
        "  polygon ( (0 0 5,0 1 5 , 1 1 5,0 0 5) ) ": "ok",
        "POINT Z (1 2 3)": "ok",
        "GEOMETRYCOLLECTION(POINT(1 2), LINESTRING(0 0, 1 1))": "ok",
    }
    assert (
        dict(
            collect_sorted_tuples(
                geometry.parse(catchments(spark, *cases)), "wkt", "status"
            )
        )
        == cases
    )


def test_wkt_output_preserves_precision_and_geometry_type(spark, jts):
    wkts = [
        "POINT(0.000012345678901234567 -12345678.9)",
        "MULTIPOINT(1 2, 3 4)",
        "MULTILINESTRING((0.1 0.30000000000000004 9, 1 1 9), (2 2 9, 3 3 9))",
        "GEOMETRYCOLLECTION(POINT EMPTY, POLYGON((0 0, 9 0, 0 9, 0 0), (1 1, 2 1, 1 2, 1 1)))",
    ]
    for input_wkt, output_wkt in (
        geometry.parse(catchments(spark, *wkts))
        .selectExpr("wkt", "geo_text(geom)")
        .collect()
    ):
        assert (
            jts.read(output_wkt).equalsExact(jts.read(input_wkt))
            and "E-" not in output_wkt
            and " 9," not in output_wkt
        )


def test_coordinate_columns_are_prepared_as_points(spark):
    points_df = create_points_df(spark, (-80.5, 1e-7), (None, 3.0), (math.nan, 3.0))
    prepared_df = geometry.prepare_geometries(points_df, lon_lat=("lon", "lat"))
    assert collect_sorted_tuples(
        prepared_df, "request_id", "status", "geom_type", "srid", "xmin", "ymax"
    ) == [
        (0, "ok", "MULTIPOINT", 4269, -80.5, 1e-7),
        (1, "missing", None, None, None, None),
        (2, "invalid", None, None, None, None),
    ]


def test_interior_point_lies_inside_concave_polygon(spark):
    interior_point_df = geometry.parse(catchments(spark, U_SHAPE_WKT)).selectExpr(
        "area", "geom", "geo_inner_point(geom) AS point"
    )
    assert collect_sorted_tuples(
        interior_point_df.selectExpr("area", "geo_contains(geom, point.lon, point.lat)")
    ) == [(7.0, True)]


def test_locate_points_excludes_boundaries_and_holes_and_picks_lowest_comid(spark):
    polygon_with_hole = "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"
    layer = Layer.of_polygons(
        catchments(spark, BOW_TIE_WKT, polygon_with_hole, box(3, 3, 5, 5))
    )
    points = [
        (0.1, 0.5),
        (4.0, 0.5),
        (1.5, 1.5),
        (3.5, 3.5),
        (4.5, 4.5),
        (None, 1.0),
        (math.inf, math.nan),
    ]
    actual = collect_sorted_tuples(
        spatial.locate_points(create_points_df(spark, *points), layer),
        "request_id",
        "comid",
    )
    assert actual == list(enumerate([1, None, None, 1, 2, None, None]))


def test_snapping_skips_multilinestring_gaps_and_breaks_ties_by_id(spark):
    lines_df = catchments(
        spark,
        "MULTILINESTRING((0 0, 1 0), (2 0, 3 0))",
        "LINESTRING(3 0, 3 1)",
        "POINT(1.5 0)",
    )
    snapped_df = spatial.snap_points(
        create_points_df(spark, (0.5, 0.0078125), (1.5, 0.0), (3.0, 0.0), (0.5, 0.011)),
        lines_df,
    )
    assert collect_sorted_tuples(snapped_df.drop("lon", "lat")) == [
        (0, 0, 0.0078125),
        (1, None, None),
        (2, 0, 0.0),
        (3, None, None),
    ]


def test_touching_polygons_do_not_overlap(spark):
    zones = create_zones(
        spark, "POLYGON((0 0, 1 0, 0 1, 0 0))", box(1, 0, 2, 1), BOW_TIE_WKT
    )
    overlaps_df = zones.answer(
        zones.overlaps(Layer.of_polygons(catchments(spark, box(0, 0, 1, 1))))
    )
    assert collect_sorted_tuples(overlaps_df, "request_id", "ratio") == [(0, 0.5)]


def test_spatial_joins_match_brute_force_across_geometry_sizes(
    spark, jts, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(spatial, "_ROWS_PER_SALT", 3)
    monkeypatch.setattr(spatial, "_PAIRS_PER_TASK", 30)
    rng = random.Random(5)
    catchment_wkts, zone_wkts = (
        [make_star_wkt(rng, rng.choice(scales)) for _ in range(40)]
        for scales in ([0.004, 0.2, 30], [0.05, 1, 900])
    )
    catchment_wkts[0], zone_wkts[0] = make_star_wkt(
        rng, 3, corners=5000
    ), make_star_wkt(rng, 3, corners=5000)
    layer = Layer.of_polygons(catchments(spark, *catchment_wkts))
    zones = create_zones(spark, *zone_wkts)

    pairs = [
        dict(
            request_id=i,
            comid=j,
            ratio=jts.shared_area(jts.read(zone_wkt), jts.read(wkt)) / jts.area(wkt),
        )
        for i, zone_wkt in enumerate(zone_wkts)
        for j, wkt in enumerate(catchment_wkts)
    ]
    assert_same_rows(
        collect_dicts(zones.answer(zones.overlaps(layer))),
        [pair for pair in pairs if pair["ratio"] > 1e-9],
    )

    points = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(40)]
    expected_matches = [
        (i, j)
        for i, point in enumerate(points)
        for j, wkt in enumerate(catchment_wkts)
        if jts.read(wkt).contains(jts.point(*point))
    ]
    matches_df = layer.near_points(
        create_points_df(spark, *points), condition="geo_contains(geom, lon, lat)"
    )
    assert collect_sorted_tuples(matches_df, "request_id", "comid") == expected_matches


@pytest.mark.parametrize(("max_depth", "n_upstream"), [(5000, 7), (3, 3)])
def test_contributing_area_respects_the_depth_limit(spark, max_depth, n_upstream):
    network = create_network(spark, [(node + 1, node) for node in range(9)])
    catchments_df = catchments(spark, *(box(x, 0, x + 1, 1) for x in range(10)))
    overlaps_df = create_zones(spark, box(1.5, 0, 3, 1)).overlaps(
        Layer.of_polygons(catchments_df)
    )
    areas_df = compute_contributing_areas(
        overlaps_df,
        build_area_index(network, catchments_df),
        network,
        catchments_df,
        max_depth,
    )
    assert collect_sorted_tuples(areas_df.drop("zone")) == [
        (2, 1.5, n_upstream, n_upstream)
    ]

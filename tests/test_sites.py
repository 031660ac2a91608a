"""Tests for gauges, study areas and single-point or single-polygon jobs against hand-computed results."""

import pytest

from riverloom import cli
from riverloom.operators import gauges
from riverloom.plans import single, study_areas
from riverloom.sources.tables import Tables
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    box,
    create_network,
    make_network_tables,
    ring,
    write_tables,
)


@pytest.fixture(scope="module")
def valley(tmp_path_factory):
    """Write tables for a river 3 -> 2 -> 1 through three unit squares, with gauges 11 and 13 and well 12."""
    tables = make_network_tables([(3, 2), (2, 1)])
    tables["features"] += [
        dict(hydroid=10 + i, ftype="gauge" if i % 2 else "well", bundle="site")
        for i in (1, 2, 3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("valley"),
        feature_geoms=[
            dict(entity_id=10 + i, entity_type="feature", wkt=f"POINT({i}.5 0.5)")
            for i in (1, 2, 3)
        ],
        catchments=[
            dict(comid=i, areasqkm=8.0, wkt=box(i, 0, i + 1, 1)) for i in (1, 2, 3)
        ],
        land_cover=[dict(comid=i, nlcd_41=50.0) for i in (1, 2, 3)],
        flow_attrs=[dict(comid=i, cumdrainag=32.0 - 8 * i) for i in (1, 2, 3)],
        flowlines=[
            dict(
                comid=i,
                lengthkm=i + 0.0006,
                wkt=f"LINESTRING({i + 1} 0.5 9, {i} 0.5 9)",
            )
            for i in (1, 2, 3)
        ],
        **tables,
    )


def test_nearest_gauge_search_follows_all_branches_and_breaks_ties_by_id(spark):
    # Covers a braid with a shorter second branch, two gauges 0 m apart, an ungauged cycle, and an isolated segment.
    edges = [
        (6, 5),
        (5, 4),
        (5, 3),
        (4, 2),
        (3, 2),
        (2, 1),
        (1, 0),
        (20, 21),
        (21, 22),
        (22, 23),
        (23, 21),
    ]
    lengths = [
        (5, 0.5),
        (4, 9.0),
        (3, 0.03),
        (2, 0.002),
        (1, -1.0),
        (21, 1.0),
        (22, 2.0),
        (23, None),
    ]
    gauges_df = spark.createDataFrame(
        [(106, 6), (102, 1), (101, 0), (120, 20), (199, 99)], "hydroid long, comid long"
    )
    flowlines_df = spark.createDataFrame(lengths, ["comid", "lengthkm"])
    result_df = gauges.find_nearest_gauges(
        create_network(spark, edges), gauges_df, flowlines_df
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 101, 0, 101, 0),
        (1, 101, 0, 102, 0),
        (2, 101, 0, 106, 532),
        (3, 101, 2, 106, 530),
        (4, 101, 2, 106, 9500),
        (5, 101, 32, 106, 500),
        (6, 106, 0, 106, 0),
        (20, 120, 0, 120, 0),
        (21, None, None, 120, 1000),
        (22, None, None, 120, 3000),
        (23, None, None, 120, 3000),
        (99, 199, 0, 199, 0),
    ]


def test_single_point_jobs_accept_coordinate_arguments(spark, valley, tmp_path):
    assert collect_sorted_tuples(
        single.locate_point(spark, valley, 0.2, 2.2, "sqkm"), "comid", "cumdrainag"
    ) == [(2, 16.0)]
    assert collect_sorted_tuples(single.point_gauges(spark, valley, 0.2, 2.2)) == [
        (0, 2, 11, 1001, 16 / 24, 13, 2001, 2.0)
    ]
    assert collect_sorted_tuples(
        single.point_report(spark, valley, 0.2, 2.2), "outlet_comid", "n_members"
    ) == [(2, 2)]
    options = [
        "--extra-basins",
        "1",
        "--out-dir",
        str(tmp_path / "out"),
        "--result",
        str(tmp_path / "result"),
    ]
    cli.main(["delineate_point", valley, "0.2", "2.2", *options])
    basin_rows = collect_sorted_tuples(
        spark.read.parquet(options[-1]), "outlet_comid", "n_flow_segments", "area"
    )
    assert basin_rows == [(1, 3, pytest.approx(3.00008))]


def test_single_polygon_jobs_accept_wkt_argument(spark, valley):
    polygon_wkt = box(1.75, 0, 3, 1)
    assert collect_sorted_tuples(
        single.polygon_overlap(spark, valley, polygon_wkt), "comid", "ratio"
    ) == [(1, 0.25), (2, 1.0)]
    assert collect_sorted_tuples(
        single.polygon_land_use(spark, valley, polygon_wkt, "sqkm"), "nlcd_41"
    ) == [(5.0,)]
    assert single.extract_study_area(spark, valley, polygon_wkt).count() == 5


def test_tiled_study_area_includes_boundary_and_excludes_holes(spark, valley, tmp_path):
    # The northern boundary runs along the river and through two sites. The southern boundary has 2,500 vertices.
    south_boundary = [(1.5 + step / 1666, -1 - step % 2 / 1000) for step in range(2500)]
    polygon_wkt = f"POLYGON({ring([*south_boundary, (3, 0.5), (1.5, 0.5)])}, {ring([(2, 0), (2.5, 0), (2.5, 0.25), (2, 0.25)])})"
    requests_df = spark.createDataFrame(
        [(7, polygon_wkt, "sqkm"), (8, "POINT(2 0)", None)],
        ["request_id", "wkt", "area_units"],
    )
    result_df = study_areas.extract_study_areas(
        spark, valley, str(tmp_path), requests_df
    )
    assert collect_sorted_tuples(
        result_df.selectExpr(
            "request_id", "layer", "item_id", "round(share, 9)", "round(amount, 9)"
        )
    ) == [
        (7, "catchment", 1, 0.25, 2.0),
        (7, "catchment", 2, 0.375, 3.0),
        (7, "flowline", 1, 0.5, 0.5003),
        (7, "flowline", 2, 1.0, 2.0006),
        (7, "site", 11, 1.0, None),
        (7, "site", 12, 1.0, None),
    ]
    tables = Tables(spark, str(tmp_path))
    assert collect_sorted_tuples(tables["study_sites"], "wkt") == [
        ("MULTIPOINT ((1.5 0.5))",),
        ("MULTIPOINT ((2.5 0.5))",),
    ]
    assert collect_sorted_tuples(tables["study_land_use"], "request_id", "nlcd_41") == [
        (7, pytest.approx(2.5)),
        (8, None),
    ]
    assert collect_sorted_tuples(
        tables["unusable_study_areas"], "request_id", "problem"
    ) == [(8, "not_a_polygon")]

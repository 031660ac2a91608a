"""Test that spatial jobs prune region partitions and overlay only the geometries along a boundary."""

import itertools
import math

import pytest

from riverloom.functions import geometry
from riverloom.operators.spatial import Layer
from riverloom.plans import feature_store, inputs, overlays, single, traversal
from riverloom.sources.tables import Tables
from tests.support.metrics import measure_scan
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    box,
    create_df,
    make_network_tables,
    make_request_row,
    ring,
    write_tables,
)

GRID_SIZE = 96
CELLS = {
    GRID_SIZE * x + y: box(x, y, x + 1, y + 1)
    for x, y in itertools.product(range(GRID_SIZE), repeat=2)
}


@pytest.fixture(scope="module")
def partitioned(spark, tmp_path_factory):
    """Return a directory with a catchment grid and one long overlapping catchment, partitioned into nine regions."""
    catchments = [
        dict(comid=comid, wkt=wkt)
        for comid, wkt in (CELLS | {-1: box(0, 90.25, 95, 90.75)}).items()
    ]
    request_rows = [
        make_request_row(1, "zone", wkt=box(40.5, 40, 42, 41)),
        make_request_row(2, "basin", outlet_id=0),
    ]
    input_tables = make_network_tables([(1, 0)]) | {
        "catchments": catchments,
        "requests": request_rows,
    }
    data_dir = write_tables(tmp_path_factory.mktemp("in"), **input_tables)
    work_dir = str(tmp_path_factory.mktemp("partitioned"))
    region_sizes = collect_sorted_tuples(
        feature_store.partition_catchments(spark, data_dir, work_dir), "n_shapes"
    )
    assert region_sizes == [(1024,)] * 8 + [(1025,)]
    return work_dir


def test_point_lookup_prunes_region_partitions(spark, partitioned):
    def locate_points(*coords):
        points_df = spark.createDataFrame(
            [(n, *coord) for n, coord in enumerate(coords)],
            "id long, lon double, lat double",
        )
        return inputs.with_catchment_ids(Tables(spark, partitioned), points_df).select(
            "id", "comid"
        )

    single_region_df = locate_points(
        (40.5, 41.5), (60.5, 33.5), (-500.0, 0.0), (math.nan, 1.0), (None, 1.0)
    )
    assert measure_scan(single_region_df, "shapes") == (1, 1024)
    assert collect_sorted_tuples(single_region_df) == [
        (0, GRID_SIZE * 40 + 41),
        (1, GRID_SIZE * 60 + 33),
        (2, None),
        (3, None),
        (4, None),
    ]

    multi_region_df = locate_points((0.5, 0.5), (94.5, 90.5))
    assert measure_scan(multi_region_df, "shapes")[0] == 3 and collect_sorted_tuples(
        multi_region_df
    ) == [(0, 0), (1, -1)]


def test_polygon_and_basin_queries_prune_partitions_and_skip_catchment_parsing(
    spark, partitioned, monkeypatch
):
    overlaps_df = overlays.catchment_overlap(spark, partitioned)
    assert measure_scan(overlaps_df, "shapes") == (1, 1024)
    assert collect_sorted_tuples(overlaps_df, "comid", "ratio") == [
        (GRID_SIZE * 40 + 40, 0.5),
        (GRID_SIZE * 41 + 40, 1.0),
    ]
    monkeypatch.delattr(geometry, "parse")
    tables = Tables(spark, partitioned)
    members_df = inputs.load_member_polygons(
        tables, inputs.load_requested_basins(tables)
    )
    assert measure_scan(members_df, "shapes") == (1, 1024) and collect_sorted_tuples(
        members_df, "segment_id"
    ) == [(0,), (1,)]


def test_point_delineation_checkpoints_only_small_tables(
    spark, partitioned, tmp_path, checkpoints
):
    traversal.index_network(spark, partitioned, str(tmp_path))
    checkpoints.clear()
    (basin,) = single.delineate_point(spark, str(tmp_path), 0.5, 0.5).collect()
    assert (basin.outlet_comid, basin.n_flow_segments, basin.area) == (
        0,
        2,
        pytest.approx(2.00006),
    )
    assert max(table.rows for table in checkpoints) <= 2 and not any(
        "target_id" in t.plan for t in checkpoints
    )


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_tile_covering_requires_overlay_only_for_boundary_pairs(
    spark, jts, partitioned, request, joins
):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    zone_wkt = f"POLYGON({ring([(20, 5), (35, 20), (20, 35), (5, 20)])}, {ring([(17, 17), (23, 17), (23, 23), (17, 23)])})"
    tiles = Layer.of_tiles(
        geometry.filter_valid_polygons(
            create_df(spark, "basin_shapes", [{"comid": 0, "wkt": zone_wkt}])
        )
    )
    is_inside_by_comid = dict(
        collect_sorted_tuples(
            inputs.load_catchment_layer(Tables(spark, partitioned)).near_tiles(tiles),
            "comid",
            "is_inside",
        )
    )

    def is_within_zone(x, y, margin):
        return (
            abs(x - 20) + abs(y - 20) <= 15 - margin
            and max(abs(x - 20), abs(y - 20)) >= 3 + margin
        )

    for x, y in itertools.product(range(40), repeat=2):
        samples_inside = [
            is_within_zone(x + i, y + j, 0) for i in (0, 0.5, 1) for j in (0, 0.5, 1)
        ]
        is_inside = is_inside_by_comid.get(GRID_SIZE * x + y)
        assert is_inside is False or (
            all(samples_inside) if is_inside else not any(samples_inside)
        )
        assert (
            is_inside is not False
            or is_within_zone(x + 0.5, y + 0.5, -3)
            and not is_within_zone(x + 0.5, y + 0.5, 3)
        )

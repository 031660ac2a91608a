"""Tests that data shared by nested basins is not shuffled once per basin."""

import pytest

from riverloom.functions import geometry
from riverloom.operators import faces
from riverloom.plans import (
    feature_store,
    inputs,
    learning,
    outlines,
    summaries,
    traversal,
)
from riverloom.sources.tables import Tables
from tests.support.metrics import get_shuffle_bytes
from tests.support.worlds import (
    box,
    create_df,
    make_network_tables,
    make_request_row,
    ring,
    write_tables,
)
from tests.test_tiling import make_wavy_ring

RIVER_LENGTH = 96
TREE_SIZE = 4095


@pytest.fixture
def run(spark, monkeypatch, without_broadcasts):
    """Return a function that collects a job's rows and the size in bytes of each shuffle that produced them."""
    df_class, shuffle_bytes = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_shuffles(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_bytes.extend(get_shuffle_bytes(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_shuffles)
    monkeypatch.setattr(Tables, "publish", lambda tables, name, df: df)
    return lambda result_df: (
        result_df.collect(),
        shuffle_bytes + get_shuffle_bytes(result_df),
    )


def build_index(spark, tmp_path_factory, **tables):
    work_dir = str(tmp_path_factory.mktemp("indexed"))
    traversal.index_network(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables), work_dir
    )
    return work_dir


def make_square_with_hole(x):
    return f"POLYGON({ring([(x, 0), (x + 1, 0), (x + 1, 1), (x, 1)])}, {make_wavy_ring(x + 0.5, 0.5, 0.3, 100)})"


def total_wkt_bytes(rows):
    return sum(len(row.wkt) for row in rows)


@pytest.fixture(scope="module")
def river(spark, tmp_path_factory):
    """Index a chain of square catchments draining to the first, each with a 100-vertex hole and its own requests."""
    ids = range(RIVER_LENGTH)
    last_id = RIVER_LENGTH - 1
    requests = [make_request_row(i, "basin", outlet_id=i) for i in ids]
    requests += [
        make_request_row(1000 + i, "delineate", lon=i + 0.05, lat=0.05) for i in ids
    ]
    requests += [make_request_row(2000 + i, "merge", outlet_id=i) for i in ids]
    return build_index(
        spark,
        tmp_path_factory,
        catchments=[
            dict(comid=i, areasqkm=float(i), wkt=make_square_with_hole(i)) for i in ids
        ],
        feature_geoms=[
            dict(entity_id=i, entity_type="feature", wkt=make_square_with_hole(i))
            for i in ids
        ],
        basin_shapes=[dict(comid=last_id, wkt=make_square_with_hole(last_id))],
        requests=requests,
        **make_network_tables([(i, i - 1) for i in ids if i]),
    )


def test_faces_are_replicated_per_outlet_after_last_shuffle(spark, river, run):
    tables = Tables(spark, river)
    basins = inputs.load_requested_basins(tables)
    rows, shuffle_bytes = run(
        faces.compute_basin_faces(
            basins,
            faces.build_border_cells(basins.among(tables["catchments"], "comid")),
        )
    )
    assert len(set(rows)) == len(rows) == RIVER_LENGTH * (RIVER_LENGTH + 1)
    assert sum(row.area for row in rows if row.outlet_id == 6) == pytest.approx(
        RIVER_LENGTH - 6
    )
    assert sum(shuffle_bytes) < total_wkt_bytes(rows) / 2


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    """Index a full binary tree of segments rooted at 1. Each is 50% forest; the first two also have open water."""
    ids = range(1, TREE_SIZE + 1)
    requests = [
        make_request_row(i, "basin", outlet_id=i, area_units="sqkm") for i in (1, 2, 3)
    ]
    return build_index(
        spark,
        tmp_path_factory,
        catchments=[
            dict(comid=i, areasqkm=1.0, wkt=box(0, 0, 1, 1) if i == 1 else None)
            for i in ids
        ],
        land_cover=[
            dict(comid=i, nlcd_41=50.0, nlcd_11={1: 10.0, 2: 50.0}.get(i)) for i in ids
        ],
        flowlines=[dict(comid=i, lengthkm=0.5) for i in ids],
        flow_attrs=[dict(comid=i, slope=0.25) for i in ids],
        requests=[*requests, make_request_row(4, "delineate", lon=0.5, lat=0.5)],
        **make_network_tables([(i, i // 2) for i in ids if i > 1]),
    )


def assert_land_cover_shuffled_twice(shuffle_bytes):
    """Assert that land cover rows (about 200 bytes each) are shuffled twice: by catchment, then by index position."""
    wide_row_bytes = [
        size / TREE_SIZE for size in shuffle_bytes if size > 175 * TREE_SIZE
    ]
    assert len(wide_row_bytes) == 2 and max(wide_row_bytes) < 250


def test_profile_aggregation_does_not_shuffle_segment_running_totals(spark, tree, run):
    rows, shuffle_bytes = run(learning.similar_basins(spark, tree))
    assert {row.outlet_id: row.similar_id for row in rows if row.place == 1} == {
        1: 2,
        2: 1,
        3: 1,
    }
    assert_land_cover_shuffled_twice(shuffle_bytes)


def test_land_use_is_not_shuffled_per_block_level(spark, tree, run, many_partitions):
    rows, shuffle_bytes = run(summaries.basin_land_use(spark, tree))
    actual = {
        row.request_id: (row.n_catchments, row.nlcd_41, row.nlcd_11) for row in rows
    }
    assert actual == {
        1: (4095, 2047.5, 0.6),
        2: (2047, 1023.5, 0.5),
        3: (2047, 1023.5, None),
    }
    assert_land_cover_shuffled_twice(shuffle_bytes)


def assert_nested_areas(jts, rows):
    catchment_area = jts.area(make_square_with_hole(0))
    assert sorted(row.area for row in rows) == pytest.approx(
        [catchment_area * (n + 1) for n in range(RIVER_LENGTH)], rel=1e-3
    )


def test_dissolve_with_stored_does_not_shuffle_output_outlines(spark, jts, river, run):
    rows, shuffle_bytes = run(outlines.dissolve_with_stored(spark, river))
    last_id = RIVER_LENGTH - 1
    assert_nested_areas(jts, rows)
    assert all(
        (row.n_flow_segments, row.merged_segments)
        == (last_id - row.outlet_id, [last_id])
        for row in rows
    )
    assert [row.wkt for row in rows if row.outlet_id == last_id] == [
        make_square_with_hole(last_id)
    ]
    assert sum(shuffle_bytes) < total_wkt_bytes(rows) / 3


def test_interior_tile_geometry_is_reduced_to_a_box(spark):
    outline_df = geometry.parse(
        create_df(
            spark,
            "basin_shapes",
            [{"wkt": f"POLYGON({make_wavy_ring(0, 0, 20, 200)})"}],
        )
    )
    tiles_df = geometry.with_geometry_columns(
        outline_df.selectExpr("inline(geo_deal(geom, 1D, 0D))")
    )
    area_expr = "geo_area(geo_tile_part(geom, 1D, tile_x, tile_y, 1)) AS covered"
    interior_tiles = (
        tiles_df.filter("abs(tile_x) <= 10 AND abs(tile_y) <= 10")
        .selectExpr("n_points", area_expr)
        .collect()
    )
    assert [row.n_points for row in interior_tiles] == [5] * 21 * 21
    assert [row.covered for row in interior_tiles] == pytest.approx([1] * 21 * 21)


def test_delineated_outlines_are_shuffled_only_to_join_requests(spark, jts, river, run):
    rows, shuffle_bytes = run(outlines.delineate_basins(spark, river))
    assert_nested_areas(jts, rows)
    assert all(
        row.request_id - 1000 == row.outlet_comid == row.areasqkm for row in rows
    )
    assert sum(shuffle_bytes) < total_wkt_bytes(rows) * 4 / 3


def test_basin_characteristics_shuffle_size_is_bounded_per_segment(spark, tree, run):
    rows, shuffle_bytes = run(summaries.basin_characteristics(spark, tree))
    sizes = {i: 2 ** (13 - i.bit_length()) - 1 for i in range(1, TREE_SIZE + 1)}
    assert {row.outlet_id: (row.n_members, row.reachlen) for row in rows} == {
        i: (n, n / 2) for i, n in sizes.items()
    }
    assert all(
        row.nlcd_41 == pytest.approx(row.n_members / 2 * 0.386102159) for row in rows
    )
    assert max(shuffle_bytes) < 300 * TREE_SIZE


def test_repairs_are_counted_without_shuffling_outlines(spark, jts, river, run):
    rows, shuffle_bytes = run(outlines.dissolve_with_repair(spark, river))
    assert_nested_areas(jts, rows)
    assert {(row.n_repaired, row.method) for row in rows} == {(0, "union")}
    assert sum(shuffle_bytes) < total_wkt_bytes(rows) / 3


def test_nested_outlines_share_arcs_and_are_built_in_parallel(spark, jts, river, run):
    rows, shuffle_bytes = run(
        outlines.dissolve_catchments(spark, river).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert_nested_areas(jts, rows)
    assert all(
        row.wkt.count("(") - 3 == row.n_polygons == RIVER_LENGTH - row.outlet_id
        for row in rows
    )
    assert sum(shuffle_bytes) < total_wkt_bytes(rows) / 3
    assert len({row.task for row in rows}) > 2


def test_merged_outlines_are_shuffled_only_to_join_requests_and_outcomes(
    spark, jts, river, run
):
    rows, shuffle_bytes = run(feature_store.add_merged_features(spark, river))
    assert_nested_areas(jts, rows)
    assert all(row.n_members == RIVER_LENGTH - (row.request_id - 2000) for row in rows)
    assert sum(shuffle_bytes) < total_wkt_bytes(rows) * 7 / 3


def test_point_report_does_not_shuffle_segment_running_totals(spark, tree, run):
    (row,), shuffle_bytes = run(summaries.point_basin_report(spark, tree))
    assert (row.outlet_comid, row.n_members, row.reachlen) == (
        1,
        TREE_SIZE,
        TREE_SIZE / 2,
    )
    assert row.nlcd_41 == pytest.approx(TREE_SIZE / 2 * 0.386102159)
    assert_land_cover_shuffled_twice(shuffle_bytes)


def test_point_report_shuffles_only_nearby_catchments(spark, river, run):
    inputs.catchment_regions(Tables(spark, river))
    _, setup_shuffle_bytes = run(spark.range(0))
    # Set the threshold so that the points can be broadcast but the catchments cannot.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    points_df = spark.range(0, RIVER_LENGTH, 16).selectExpr(
        "id AS request_id", "id + 0.05D AS lon", "0.05D AS lat"
    )
    rows, shuffle_bytes = run(
        summaries.point_basin_report(spark, river, requests=points_df)
    )
    sizes = {row.outlet_comid: row.n_members for row in rows}
    assert sizes == {i: RIVER_LENGTH - i for i in range(0, RIVER_LENGTH, 16)}
    hole_vertex_bytes = 16 * 100 * RIVER_LENGTH
    assert max(shuffle_bytes[len(setup_shuffle_bytes) :]) < hole_vertex_bytes / 2

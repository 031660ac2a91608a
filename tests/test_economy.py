"""Tests that jobs avoid unnecessary reads, parsing and writes, and return consistent results across input sizes."""

import math

import pytest

from riverloom.functions import geometry
from riverloom.operators.spatial import Layer
from riverloom.plans import feature_store, inputs, lookups, outlines, overlays, single
from riverloom.sources import delimited
from riverloom.sources.tables import Tables
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    append_parquet_file,
    box,
    create_df,
    make_link_row,
    make_network_tables,
    make_request_row,
    ring,
    write_tables,
)


@pytest.mark.parametrize("job", [overlays.approx_zone_land_use, overlays.zone_land_use])
def test_zone_land_use_handles_narrow_corridors_of_any_length(spark, tmp_path, job):
    cells = {
        2 * x + y: box(x / 100, y / 100, (x + 1) / 100, (y + 1) / 100)
        for x in range(260)
        for y in (0, 1)
    }
    data_dir = write_tables(
        tmp_path,
        catchments=[
            dict(comid=comid, areasqkm=1.0, wkt=wkt) for comid, wkt in cells.items()
        ],
        land_cover=[dict(comid=comid, nlcd_41=100.0) for comid in cells],
        requests=[
            make_request_row(
                n, "zone", wkt=box(0, 0.006, n / 100, 0.014), area_units="sqkm"
            )
            for n in (240, 260)
        ],
    )
    actual = collect_sorted_tuples(job(spark, data_dir), "request_id", "nlcd_41")
    assert actual == [pytest.approx((240, 192)), pytest.approx((260, 208))]


def test_complex_zone_is_split_into_small_tiles_for_overlay(spark, jts, tmp_path):
    angles = [2 * math.pi * step / 5000 for step in range(5000)]
    exterior = [
        ((4 + math.sin(40 * a)) * math.cos(a), (4 + math.sin(40 * a)) * math.sin(a))
        for a in angles
    ]
    zone_wkt = f"POLYGON({ring(exterior)}, {ring([(0, 0), (1, 0), (1, 1), (0, 1)])})"
    tiles = Layer.of_tiles(
        geometry.filter_valid_polygons(
            create_df(spark, "basin_shapes", [{"wkt": zone_wkt}])
        )
    )
    assert (
        geometry.with_geometry_columns(tiles.df).selectExpr("max(n_points)").first()[0]
        <= 64
    )

    cells = {
        100 * x + y: box(x, y, x + 1, y + 1) for x in range(-6, 6) for y in range(-6, 6)
    }
    catchments = [dict(comid=comid, wkt=wkt) for comid, wkt in cells.items()]
    data_dir = write_tables(
        tmp_path,
        catchments=catchments,
        requests=[make_request_row(1, "zone", wkt=zone_wkt)],
    )
    zone_geom = jts.read(zone_wkt)
    expected_ratios = {
        comid: jts.shared_area(jts.read(wkt), zone_geom) for comid, wkt in cells.items()
    }
    actual = dict(
        collect_sorted_tuples(
            overlays.catchment_overlap(spark, data_dir), "comid", "ratio"
        )
    )
    assert actual == pytest.approx(
        {comid: ratio for comid, ratio in expected_ratios.items() if ratio}, abs=1e-12
    )


def test_catchments_outside_requested_basins_are_not_parsed(
    spark, tmp_path, monkeypatch
):
    catchments = [dict(comid=i, wkt=box(i, 0, i + 1, 1)) for i in range(50)]
    requests = [make_request_row(1, "basin", outlet_id=1)]
    data_dir = write_tables(
        tmp_path,
        catchments=catchments,
        requests=requests,
        **make_network_tables([(2, 1), (4, 3)]),
    )
    original_parse, parsed_counts = geometry.parse, []
    monkeypatch.setattr(
        geometry,
        "parse",
        lambda df: parsed_counts.append(df.count()) or original_parse(df),
    )
    for job in (
        outlines.dissolve_catchments,
        outlines.dissolve_with_repair,
        outlines.basin_polygonize,
    ):
        assert job(spark, data_dir).first().area == pytest.approx(2, abs=0.001)
    assert parsed_counts == [2, 2, 2]


def test_prepared_geometry_is_reused_until_source_changes(spark, tmp_path, monkeypatch):
    requests = [make_request_row(i, "locate", lon=i + 0.5, lat=0.5) for i in (1, 2)]
    data_dir = write_tables(
        tmp_path / "in",
        catchments=[dict(comid=1, wkt=box(1, 0, 2, 1))],
        requests=requests,
    )
    work_dir = str(tmp_path / "work")
    feature_store.prepare_geometries(spark, data_dir, work_dir, table="catchments")
    with monkeypatch.context() as patch:
        patch.delattr(geometry, "parse")
        assert collect_sorted_tuples(
            lookups.locate_points(spark, work_dir), "request_id", "comid"
        ) == [(1, 1), (2, None)]
    append_parquet_file(data_dir, "catchments", [dict(comid=2, wkt=box(2, 0, 3, 1))])
    assert collect_sorted_tuples(
        inputs.load_catchment_layer(Tables(spark, work_dir)).df, "comid"
    ) == [(1,), (2,)]


def test_upsert_writes_only_changed_rows_and_avoids_id_collisions(spark, tmp_path):
    network_tables = make_network_tables(
        [(i, 1) for i in range(2, 100)] + [(2**63 - 2, 1)]
    )
    network_tables["flow_links"] += [
        make_link_row(1, target) for target in range(100, 3000)
    ]
    geoms = [
        dict(entity_id=i, entity_type="feature", wkt=box(0, 0, 1, 1))
        for i in range(1, 100)
    ]
    requests = [
        make_request_row(1, "save", wkt=box(0, 0, 2, 1)),
        make_request_row(2, "save", wkt=box(0, 0, 3, 1), hydroid=5),
    ]
    requests.append(make_request_row(3, "info", outlet_id=2**63 - 1))
    data_dir = write_tables(
        tmp_path / "in", feature_geoms=geoms, requests=requests, **network_tables
    )
    out_dir = str(tmp_path / "out")
    (_, new_id), _ = collect_sorted_tuples(
        feature_store.upsert_features(spark, data_dir, out_dir), "request_id", "hydroid"
    )
    assert 3000 <= new_id < 10_000
    tables = Tables(spark, out_dir)
    assert spark.read.parquet(*tables.paths("feature_geoms")[1:]).count() == 2
    expected = dict.fromkeys(range(1, 100), box(0, 0, 1, 1)) | {
        5: box(0, 0, 3, 1),
        new_id: box(0, 0, 2, 1),
    }
    assert collect_sorted_tuples(tables["feature_geoms"], "entity_id", "wkt") == sorted(
        expected.items()
    )


def test_repeated_appends_are_compacted_to_max_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riverloom.sources.tables.MAX_PARTS", 3)
    for i in range(11):
        tables = Tables(spark, str(tmp_path), str(tmp_path))
        tables.commit(append={"log": spark.range(i, i + 1, numPartitions=1)})
    assert (
        collect_sorted_tuples(tables["log"]) == [(i,) for i in range(11)]
        and len(tables.paths("log")) == 3
    )


@pytest.mark.parametrize("gap", [" ", "\n\n"])
def test_large_csv_is_read_in_multiple_partitions_with_or_without_multiline_fields(
    spark, tmp_path, monkeypatch, gap
):
    name = f'a "quoted",{gap}{"long " * 200}{gap}name'
    path = tmp_path / "delivery.csv"
    partition_counts = []
    path.write_text(
        "id,name\n"
        + "".join(f'{i},"{name.replace('"', '""')}"\n' for i in range(10_000))
    )
    original_save = delimited.save
    monkeypatch.setattr(
        delimited,
        "save",
        lambda df, **kwargs: partition_counts.append(df.rdd.getNumPartitions())
        or original_save(df, **kwargs),
    )
    result_df = delimited.read_raw_csv(spark, str(path), ["id int", "name string"])
    assert partition_counts[0] > 1 and collect_sorted_tuples(result_df) == [
        (i, name, None) for i in range(10_000)
    ]


def test_changing_one_outline_writes_one_row(spark, tmp_path):
    stored_wkts = {comid: box(0, 0, comid, 1) for comid in range(10, 60)}
    data_dir = write_tables(
        tmp_path / "in",
        basin_shapes=[dict(comid=comid, wkt=wkt) for comid, wkt in stored_wkts.items()],
        catchments=[dict(comid=12, wkt=box(0, 0, 1, 1))],
    )
    out_dir = str(tmp_path / "out")
    assert single.delete_basin_shape(spark, data_dir, 10, out_dir).count() == 49
    assert (
        single.store_basin_shape(spark, data_dir, 11, box(0, 0, 2, 2), out_dir=out_dir)
        .first()
        .area
        == 11
    )
    assert (
        single.store_basin_shape(spark, data_dir, 11, box(0, 0, 2, 2), True, out_dir)
        .first()
        .area
        == 4
    )
    assert (
        single.refresh_basin_shape(spark, data_dir, 12, out_dir).first().status
        == "replaced"
    )
    tables = Tables(spark, out_dir)
    assert [
        spark.read.parquet(path).count() for path in tables.paths("basin_shapes")
    ] == [50, 1, 0, 1, 1]
    areas = dict(
        collect_sorted_tuples(
            geometry.with_polygon_area(tables["basin_shapes"]), "comid", "area"
        )
    )
    assert areas == {comid: comid for comid in range(13, 60)} | {
        11: 4,
        12: pytest.approx(1.00004),
    }
    assert collect_sorted_tuples(single.get_basin_shape(spark, out_dir, 10)) == [
        (10, False, None)
    ]

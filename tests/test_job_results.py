"""Validate each job's full output against reference SQL, a brute-force implementation, or expected invariants."""

import bisect
import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

from riverloom.cli import JOBS
from riverloom.plans import (
    lookups_sql,
    maintenance_sql,
    routing_sql,
    summaries_sql,
    traversal_sql,
)
from riverloom.sources.schemas import NLCD_COLUMNS, SCHEMAS
from tests.support.brute_force import BruteForceReference
from tests.support.graphs import Graph
from tests.support.rows import assert_same_rows, collect_dicts
from tests.support.worlds import create_arrow_table, read_table

REFERENCE_SQL_BY_JOB = {
    "next_up": traversal_sql.NEXT_UP,
    "upstream_segments": traversal_sql.UPSTREAM_SEGMENTS,
    "upstream_tree": traversal_sql.UPSTREAM_TREE,
    "upstream_until_stored": traversal_sql.UPSTREAM_UNTIL_STORED,
    "headwaters": traversal_sql.HEADWATERS,
    "drainage_components": traversal_sql.DRAINAGE_COMPONENTS,
    "flow_cycles": traversal_sql.FLOW_CYCLES,
    "approx_basin_sizes": traversal_sql.BASIN_SIZES,
    "flowline_links": routing_sql.FLOWLINE_LINKS,
    "path_to_terminal": routing_sql.PATH_TO_TERMINAL,
    "accumulate_drainage": routing_sql.ACCUMULATED_DRAINAGE,
    "accumulate_land_cover": routing_sql.ACCUMULATED_LAND_COVER,
    "level_paths": routing_sql.LEVEL_PATHS,
    "segment_info": lookups_sql.SEGMENT_INFO,
    "select_features": lookups_sql.SELECTED_FEATURES,
    "current_feature_properties": lookups_sql.CURRENT_PROPERTIES,
    "convert_units": lookups_sql.CONVERTED_UNITS,
    "basin_land_use": summaries_sql.BASIN_LAND_USE,
    "channel_stats": summaries_sql.CHANNEL_STATS,
    "basin_characteristics": summaries_sql.BASIN_CHARACTERISTICS,
    "main_channel_profile": summaries_sql.CHANNEL_PROFILES,
    "named_river_summary": summaries_sql.NAMED_RIVERS,
    "get_basin_shapes": maintenance_sql.STORED_SHAPES,
    "has_basin_shape": maintenance_sql.SHAPE_PRESENCE,
    "delete_basin_shapes": maintenance_sql.STORE_AFTER_DELETES,
    "invalidate_stored_shapes": maintenance_sql.STALE_SHAPES,
    "backfill_revisions": maintenance_sql.FIRST_REVISIONS,
    "load_network": maintenance_sql.LOADED_NETWORK,
    "audit_links": maintenance_sql.LINK_PROBLEMS,
}

BRUTE_FORCE_JOBS = [name for name in JOBS if hasattr(BruteForceReference, name)]

# Buffering members individually approximates rounded corners with different line segments.
BUFFERED_GEOMETRY_JOBS = (
    "dissolve_catchments",
    "dissolve_features",
    "dissolve_with_stored",
    "delineate_basins",
    "refresh_basin_shapes",
    "add_merged_features",
    "segment_list_report",
)


def parametrize_jobs(*job_names):
    return pytest.mark.parametrize("job", job_names)


@pytest.fixture(scope="session")
def running_jobs(request, spark, data_dir):
    """Run the jobs for all selected tests concurrently, since each mostly waits on small Spark stages."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if "rows" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                lambda name: collect_dicts(JOBS[name](spark, data_dir)), job
            )
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(running_jobs, job):
    return running_jobs[job].result()


@pytest.fixture(scope="session")
def expected(jts, data_dir):
    return BruteForceReference(jts, data_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.from_arrow(
            create_arrow_table(name, read_table(data_dir, name))
        ).create(name)
    return connection


@parametrize_jobs(*REFERENCE_SQL_BY_JOB)
def test_matches_reference_sql(job, rows, database):
    cursor = database.execute(REFERENCE_SQL_BY_JOB[job])
    columns = [column[0] for column in cursor.description]
    assert_same_rows(rows, [dict(zip(columns, values)) for values in cursor.fetchall()])
    assert not rows or list(rows[0]) == columns


@parametrize_jobs(*BRUTE_FORCE_JOBS)
def test_matches_brute_force(job, rows, expected):
    expected_rows = list(getattr(expected, job)())
    if job not in BUFFERED_GEOMETRY_JOBS:
        assert_same_rows(rows, expected_rows)
        return
    assert_same_rows(
        rows,
        [
            {k: v for k, v in row.items() if k not in ("width", "height")}
            for row in expected_rows
        ],
        1e-6,
    )
    assert_same_rows(rows, expected_rows, 1e-4)


@parametrize_jobs("basin_outline_rings")
def test_signed_ring_areas_sum_to_basin_area(rows, expected, jts):
    areas = defaultdict(float)
    for row in rows:
        assert jts.area(row["wkt"]) == pytest.approx(row["area"], rel=1e-12)
        areas[row["outlet_id"]] += -row["area"] if row["is_hole"] else row["area"]
    expected_areas = {
        row["outlet_id"]: row["area"]
        for row in expected.dissolve_catchments()
        if row["area"]
    }
    assert areas == pytest.approx(expected_areas, rel=1e-6)


@parametrize_jobs("delineate_basins")
def test_stored_outlets_return_stored_wkt(rows, expected):
    assert all(
        row["wkt"] == expected.store.get(row["outlet_comid"], row["wkt"])
        for row in rows
    )


@parametrize_jobs("export_geometries")
def test_export_preserves_coordinates(rows, expected, jts):
    assert all(
        jts.read(row["wkt"]).equalsExact(jts.read(expected.geoms[row["hydroid"]]))
        for row in rows
    )


@parametrize_jobs("dissolve_with_repair")
def test_dissolve_includes_repaired_polygons(rows, expected, jts):
    assert {row["outlet_id"] for row in rows} == expected.outlets()
    for row in rows:
        wkts = expected.catchment_texts(expected.net.upstream(row["outlet_id"]))
        invalid_polygons = [
            jts.read(wkt)
            for wkt in wkts
            if not jts.usable(wkt) and jts.of_type(wkt, "Polygon")
        ]
        valid_union = jts.union([jts.usable(wkt) for wkt in wkts if jts.usable(wkt)])
        assert row["n_repaired"] == len(invalid_polygons)
        if row["n_polygons"]:
            assert (row["margin"], row["method"]) == (0.00001, "union")
            assert valid_union is None or jts.read(row["wkt"]).covers(valid_union)
            assert all(
                jts.read(row["wkt"]).covers(polygon.buffer(0.0))
                for polygon in invalid_polygons
            )


@parametrize_jobs("basin_concave_hull")
def test_concave_hull_is_single_polygon_covering_basin_within_convex_hull(
    rows, expected, jts
):
    members = {
        outlet: expected.net.upstream(outlet).keys() & expected.polygons.keys()
        for outlet in expected.outlets()
    }
    assert {row["outlet_id"]: row["n_polygons"] for row in rows} == {
        o: len(m) for o, m in members.items() if m
    }
    for row in rows:
        hull = jts.read(row["wkt"])
        basin = jts.union(
            [expected.polygons[comid] for comid in members[row["outlet_id"]]]
        )
        assert row["convex_area"] == pytest.approx(basin.convexHull().getArea())
        assert hull.getNumGeometries() == 1
        assert hull.buffer(1e-9).covers(basin) and basin.convexHull().buffer(
            1e-5
        ).covers(hull)
        if basin.getArea() < 0.8 * row["convex_area"]:
            assert row["area"] <= 0.901 * row["convex_area"]


@parametrize_jobs("simplify_outlines")
def test_simplified_outlines_are_valid_and_within_tolerance(rows, expected, jts):
    watersheds = [
        hydroid
        for hydroid, row in expected.features.items()
        if row.bundle == "watershed"
    ]
    assert {row["hydroid"] for row in rows} == {
        h for h in watersheds if jts.usable(expected.geoms.get(h))
    }
    for row in rows:
        before = jts.usable(expected.geoms[row["hydroid"]])
        after = jts.usable(row["wkt"])
        assert (
            row["n_points_after"]
            == after.getNumPoints()
            <= before.getNumPoints()
            == row["n_points_before"]
        )
        assert after.getNumGeometries() == before.getNumGeometries()
        old_boundary = before.getBoundary()
        new_boundary = after.getBoundary()
        assert new_boundary.getNumGeometries() == old_boundary.getNumGeometries()
        assert old_boundary.buffer(0.0010001, 64).covers(
            new_boundary
        ) and new_boundary.buffer(0.0010001, 64).covers(old_boundary)


@parametrize_jobs("approx_zone_land_use")
def test_approx_land_use_is_within_five_percent_for_most_zones(rows, expected, jts):
    zones = {
        row.request_id: row.wkt
        for row in expected.requests("zone")
        if jts.usable(row.wkt)
    }
    assert sorted(row["request_id"] for row in rows) == sorted(zones)
    n_within_tolerance = 0
    for row in rows:
        exact = expected.land_use(expected.zone_shares(zones[row["request_id"]]), 1.0)
        error = sum(abs(row[name] - (exact[name] or 0)) for name in NLCD_COLUMNS)
        n_within_tolerance += error <= 0.05 * max(
            sum(exact[name] or 0 for name in NLCD_COLUMNS), 1
        )
    assert n_within_tolerance >= 0.95 * len(rows)


@parametrize_jobs("approx_slope_quantiles")
def test_quantile_rank_error_is_within_one_percent(rows, expected):
    slopes = defaultdict(list)
    for comid, line in expected.lines.items():
        slope = getattr(expected.attrs.get(comid), "slope", None)
        if (
            re.fullmatch("[0-9]{14}", line.reachcode or "")
            and slope is not None
            and math.isfinite(slope)
        ):
            bisect.insort(slopes[line.reachcode[:4]], slope)
    assert {row["subregion"]: row["n_segments"] for row in rows} == {
        key: len(values) for key, values in slopes.items()
    }
    for row in rows:
        values = slopes[row["subregion"]]
        for percentile in (10, 50, 90):
            ranks = [
                rank
                for rank, slope in enumerate(values, 1)
                if slope == row[f"p{percentile}"]
            ]
            assert any(
                abs(rank - percentile / 100 * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


@parametrize_jobs("similar_basins")
def test_similar_basins_are_five_nearest_neighbours(rows, expected):
    profiles = {}
    for outlet in expected.outlets():
        land_use = expected.land_use(
            dict.fromkeys(expected.net.upstream(outlet), 1.0), 1.0
        )
        areas = np.array([land_use[name] or 0 for name in NLCD_COLUMNS])
        if areas.sum() > 0:
            profiles[outlet] = areas / areas.sum()
    expected_rows = [
        dict(outlet_id=outlet, place=rank, distance=distance)
        for outlet, profile in profiles.items()
        for rank, distance in enumerate(
            sorted(math.dist(profile, p) for o, p in profiles.items() if o != outlet)[
                :5
            ],
            1,
        )
    ]
    assert_same_rows(rows, expected_rows)
    pairs = {(row["outlet_id"], row["similar_id"]) for row in rows}
    assert len(pairs) == len(rows) and all(outlet != other for outlet, other in pairs)
    for row in rows:
        assert row["distance"] == pytest.approx(
            math.dist(profiles[row["outlet_id"]], profiles[row["similar_id"]])
        )


@parametrize_jobs("cluster_land_cover")
def test_clustering_converges(rows, expected):
    profiles = {
        comid: [getattr(row, name) for name in NLCD_COLUMNS]
        for comid, row in expected.cover.items()
    }
    valid_ids = [
        comid
        for comid, profile in profiles.items()
        if None not in profile and math.isfinite(sum(profile))
    ]
    assert sorted(row["comid"] for row in rows) == sorted(valid_ids)
    if not rows:
        return
    vectors = np.array([profiles[row["comid"]] for row in rows])
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) == set(range(8))
    distances = np.linalg.norm(
        vectors[:, None]
        - [vectors[labels == label].mean(axis=0) for label in range(8)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95


@parametrize_jobs("impute_slopes")
def test_every_segment_gets_a_positive_slope(rows, expected):
    assert_same_rows(
        rows,
        [dict(comid=comid, slope=row.slope) for comid, row in expected.attrs.items()],
    )
    for row in rows:
        has_valid_slope = row["slope"] is not None and 0 < row["slope"] < math.inf
        assert row["subset"] == (
            ("train" if row["comid"] % 5 else "test") if has_valid_slope else "fill"
        )
        assert 0 < row["predicted_slope"] < math.inf


@parametrize_jobs("classify_flow_permanence")
def test_every_stream_gets_a_probability(rows, expected):
    labels = {46006: True, 46003: False, 46000: None}
    streams = [
        dict(comid=r.comid, is_perennial=labels[r.fcode])
        for r in expected.lines.values()
        if r.fcode in labels
    ]
    assert_same_rows(rows, streams)
    for row in rows:
        assert row["subset"] == (
            "score"
            if row["is_perennial"] is None
            else "train" if row["comid"] % 5 else "test"
        )
        assert 0 <= row["probability"] <= 1


@parametrize_jobs("repair_flow_network")
def test_repaired_network_is_acyclic_and_preserves_confirmed_links(rows, expected):
    edges_by_action = defaultdict(list)
    for row in rows:
        edges_by_action[row["action"]].append((row["from_id"], row["to_id"]))
    input_edges = [
        (source, target)
        for source in expected.features
        for target in expected.net.down[source]
    ]
    assert sorted(
        edges_by_action["kept"]
        + edges_by_action["cut_loop"]
        + edges_by_action["cut_fork"]
    ) == sorted(input_edges)
    repaired = Graph(edges_by_action["kept"] + edges_by_action["added"])
    assert all(
        repaired.loop_of(node) == {node} and node not in repaired.down[node]
        for node in expected.features
    )
    assert not any(
        target in expected.line_graph.down[source]
        for source, target in edges_by_action["cut_fork"]
    )


@parametrize_jobs("extract_study_areas")
def test_clipped_geometries_are_valid_and_within_study_area(rows, expected, jts):
    zones = {row.request_id: row.wkt for row in expected.requests("zone")}
    geometry_types = {
        "catchment": "MultiPolygon",
        "flowline": "MultiLineString",
        "site": "MultiPoint",
    }
    for row in rows:
        clipped = jts.read(row["wkt"])
        assert (
            clipped.getGeometryType() == geometry_types[row["layer"]]
            and clipped.isValid()
        )
        assert jts.grown(zones[row["request_id"]]).covers(clipped)


@parametrize_jobs("partition_catchments")
def test_every_valid_catchment_is_in_one_region(rows, expected):
    assert sum(row["n_shapes"] for row in rows) == len(expected.polygons)

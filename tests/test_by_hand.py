"""Job tests on a synthetic river network small enough to calculate every expected result by hand.

4 forks into 2 and 3, which both drain to 1. Mill Creek is 4, 2 and 1; 3 has no name.
"""

import pytest
from pytest import approx

from riverloom.plans import (
    confluences,
    lookups,
    quality,
    segment_lists,
    stored_outlines,
    summaries,
)
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    box,
    make_link_row,
    make_network_tables,
    make_request_row,
    write_tables,
)

BRAID_EDGES = [(4, 2), (4, 3), (2, 1), (3, 1)]
APRIL_1_EPOCH_SECONDS = 1711929600


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def creek(tmp_path_factory):
    flowline_values = [
        (1, 7, "Mill Creek", 2.0, 10, 0),
        (2, 7, "Mill Cr.", 3.0, 20, 10),
        (3, None, None, 5.0, 20, 10),
    ]
    flowline_values += [
        (4, 7, "Mill Creek", 5.0, 40, 20),
        flowline_values[1],
        (5, None, None, 1.0, 50, 40),
    ]
    flowlines = rows(
        "comid gnis_id gnis_name lengthkm vaa_fromnode vaa_tonode", *flowline_values
    )
    land_cover_values = [
        (1, 10.0, 90.0, 100.0),
        (2, 50.0, None, None),
        (4, 25.0, 5.0, 80.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("creek"),
        **make_network_tables(BRAID_EDGES),
        flowlines=[flowline | {"ftype": "river"} for flowline in flowlines],
        catchments=[
            dict(comid=i, areasqkm=10.0 * i, wkt=box(i, 0, i + 1, 1))
            for i in (1, 2, 3, 4)
        ],
        feature_geoms=[
            dict(entity_id=i, entity_type="feature", wkt=box(i, 0, i + 1, 3))
            for i in (1, 4)
        ],
        land_cover=rows("comid nlcd_11 nlcd_41 sum_pct", *land_cover_values),
        flow_attrs=rows(
            "comid slope cumdrainag",
            (1, 0.01, 100.0),
            (2, 0.02, 60.0),
            (3, 0.5, 70.0),
            (4, None, 40.0),
        ),
        basin_shapes=rows("comid wkt", (2, "as stored"), (9, None)),
        requests=[
            make_request_row(1, "basin", outlet_id=1, area_units="sqkm"),
            make_request_row(
                2, "basin", outlet_id=3, area_units="acres", length_units="ft"
            ),
            make_request_row(3, "basin"),
            make_request_row(4, "info", outlet_id=2, area_units="acres"),
            make_request_row(5, "info", outlet_id=3),
        ],
    )


def test_land_use_counts_catchment_upstream_of_braid_once(spark, creek):
    columns = ("request_id", "n_catchments", "nlcd_11", "nlcd_41", "sum_pct")
    actual = collect_sorted_tuples(summaries.basin_land_use(spark, creek), *columns)
    assert actual == [
        (1, 3, 1 + 10 + 10, 9 + 2, 60),
        approx((2, 1, 2471.05, 494.21, 80)),
        (3, 0, None, None, None),
    ]


def test_channel_stats_aggregate_segments_matching_outlet_name(spark, creek):
    assert collect_sorted_tuples(summaries.channel_stats(spark, creek)) == [
        approx((1, 3, 0.008, 100, 10, 0.08)),
        approx((2, 1, 0.5, 70 * 3280.8**2, 16404, 2.5)),
        (3, 0, None, None, None, None),
    ]


def test_main_channel_profile_follows_named_river_upstream(spark, creek):
    profile = collect_sorted_tuples(summaries.main_channel_profile(spark, creek))
    assert profile == [(1, 1, 1, 2, 20), (1, 2, 2, 5, 80), (1, 4, 3, 10, 80)]


def test_named_river_summary_uses_most_frequent_spelling(spark, creek):
    assert collect_sorted_tuples(summaries.named_river_summary(spark, creek)) == [
        (7, "Mill Creek", 3, 10, approx(0.008), 100)
    ]


def test_segment_info_converts_units_only_for_drainage_area(spark, creek):
    actual = collect_sorted_tuples(
        lookups.segment_info(spark, creek),
        "request_id",
        "areasqkm",
        "cumdrainag",
        "nlcd_11",
        "wktgeom",
    )
    assert actual == [(4, 20, approx(14826), 50, "as stored")]


def test_new_flowline_invalidates_downstream_outline(spark, creek):
    assert collect_sorted_tuples(
        stored_outlines.invalidate_stored_shapes(spark, creek)
    ) == [(2, 2, 3)]


def test_segment_lists_can_share_members(spark, creek):
    members_df = spark.createDataFrame(
        [("a", 1), ("a", 4), ("a", 4), ("b", 4), ("b", 3)], "list_id string, comid long"
    )
    outlets_df = spark.createDataFrame(
        [("a", 1), ("b", 3)], "list_id string, outlet_id long"
    )
    columns = ("list_id", "n_members", "nlcd_11", "reachlen", "round(area, 2)")
    report_df = segment_lists.list_table_report(
        spark, creek, members_df, outlets_df, "sqkm"
    )
    assert collect_sorted_tuples(report_df.selectExpr(*columns)) == [
        ("a", 2, 11, 7, 2),
        ("b", 2, 10, 5, 2),
    ]
    report_df = segment_lists.single_list_report(
        spark, creek, [1, 4, 2**40], 1, "acres", "ft", own_polygons=True
    )
    assert collect_sorted_tuples(report_df.selectExpr(*columns[1:])) == [
        approx((3, 11 * 247.105, 7 * 3280.8, 6))
    ]


def test_finds_confluence_of_segments_and_of_points(spark, creek):
    assert collect_sorted_tuples(
        confluences.segment_confluence(spark, creek, 4, 3)
    ) == [(4, 3, 1, 5, 2, 3)]
    assert collect_sorted_tuples(
        confluences.point_confluence(spark, creek, 0.5, 2.5, 0.5, 4.5)
    ) == [(2, 4, 2, 0, 3, 2)]


def test_finds_confluences_on_cycle(spark, tmp_path):
    flowlines = [dict(comid=i, lengthkm=10.0**i) for i in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path,
        flowlines=flowlines,
        **make_network_tables([(1, 2), (2, 3), (3, 1), (7, 1), (8, 2)]),
    )
    pairs_df = spark.createDataFrame(
        [(7, 8), (2, 3), (99, 99), (1, 99)], "comid_a long, comid_b long"
    )
    actual = collect_sorted_tuples(
        confluences.pair_table_confluences(spark, data_dir, pairs_df).drop("chosen_id")
    )
    assert actual == [
        (1, 99, None, None, None),
        (2, 3, 3, 1000, 0),
        (7, 8, 2, 110, 100),
        (99, 99, 99, 0, 0),
    ]


def test_outline_lookups_return_version_as_of_request_time(
    spark, tmp_path, many_partitions
):
    kinds = "info store info refresh info delete delete info store store info".split()
    requests = [
        make_request_row(i, kind, minute=i // 2, outlet_id=1, wkt=box(0, 0, 1, 1))
        for i, kind in enumerate(kinds)
    ]
    data_dir = write_tables(
        tmp_path, requests=requests[::-1] + requests, basin_shapes=[{"comid": 1}]
    )
    assert collect_sorted_tuples(
        stored_outlines.replay_outline_lookups(spark, data_dir).drop("comid")
    ) == [
        (0, True, None, 3),
        (2, True, None, 3),
        (4, True, 3, 5),
        (7, False, None, None),
        (10, True, 8, None),
    ]


def test_current_properties_use_latest_active_period(spark, tmp_path):
    periods = [
        (9, 1, None, None),
        (2, 1, APRIL_1_EPOCH_SECONDS, None),
        (3, 1, APRIL_1_EPOCH_SECONDS, APRIL_1_EPOCH_SECONDS + 1),
        (4, 1, APRIL_1_EPOCH_SECONDS + 1, None),
    ]
    periods += [
        (5, 2, 0, APRIL_1_EPOCH_SECONDS),
        (6, 2, None, None),
        (7, 99, None, None),
    ]
    props = [
        row | dict(varid=1, entity_type="feature")
        for row in rows("pid featureid startdate enddate", *periods)
    ]
    data_dir = write_tables(
        tmp_path,
        feature_props=props,
        variable_defs=[{"varid": 1}],
        **make_network_tables(BRAID_EDGES),
    )
    assert collect_sorted_tuples(
        lookups.current_feature_properties(spark, data_dir), "featureid", "pid"
    ) == [(1, 3), (2, 6)]


def test_audit_links_reports_each_issue_type(spark, tmp_path):
    network_tables = make_network_tables(
        [(1, 1), (2, 1), (2, 1), (3, 1), (4, 1)], ftypes={3: "River"}
    )
    network_tables["flow_links"] += [
        make_link_row(9, None),
        make_link_row(4, None),
        make_link_row(4, 9),
        make_link_row(4, 1, deleted=1),
    ]
    assert set(
        quality.audit_links(spark, write_tables(tmp_path, **network_tables)).collect()
    ) == {
        (9, None, 1, "missing_source"),
        (4, None, 1, "null_target"),
        (4, 9, 1, "missing_target"),
        (1, 1, 1, "self_link"),
        (3, 1, 1, "mixed_ftype"),
        (2, 1, 2, "repeated"),
    }


def test_each_repair_stage_uses_previous_stage_output(spark, tmp_path):
    expected_actions = {
        # An unconfirmed braid, a tidal fork, and a fork with two of its three branches confirmed.
        **{
            (4, 2): "kept",
            (4, 3): "cut_fork",
            (2, 1): "kept",
            (3, 1): "kept",
            (10, 11): "kept",
            (10, 12): "kept",
        },
        **{(20, 21): "cut_fork", (20, 22): "kept", (20, 23): "kept"},
        # 42 is the exit of a component with two cycles. In the remaining cycle, 40 has the lowest vaa_hydroseq.
        **{
            (40, 41): "cut_loop",
            (41, 40): "cut_fork",
            (41, 42): "kept",
            (42, 41): "cut_loop",
            (42, 43): "kept",
        },
        **{
            (40, 44): "kept",
            (30, 30): "cut_loop",
            (33, 1): "kept",
            (32, 32): "cut_loop",
            (51, 50): "kept",
        },
    }
    flowlines = rows(
        "comid vaa_fromnode vaa_tonode vaa_hydroseq",
        *[
            (20, 0, 1, None),
            (21, 9, None, None),
            (22, 1, None, None),
            (23, 1, None, None),
        ],
        # Downstream of 30 are a flowline with no feature row, a canal, and then river 33.
        *[(30, 2, 3, None), (31, 3, 4, None), (32, 4, 5, None), (33, 5, None, None)],
        *[(40, None, None, 7), (41, None, 6, 8), (42, 6, None, 5)],
        # The new link from 50 would create a cycle, so it is removed rather than the existing link.
        *[(50, 7, 8, 1), (51, 8, None, 2)],
    )
    tides = rows("comid is_tidal", (10, True), (20, False), (3, True), (4, None))
    network_tables = make_network_tables(list(expected_actions), ftypes={32: "canal"})
    data_dir = write_tables(
        tmp_path, flowlines=flowlines, flowline_tides=tides, **network_tables
    )
    actual = collect_sorted_tuples(quality.repair_flow_network(spark, data_dir))
    assert {
        (source, target): action for source, target, action in actual
    } == expected_actions | {(30, 33): "added"}

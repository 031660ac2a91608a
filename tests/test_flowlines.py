import pytest

from riverloom.operators import flowlines, stems
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import create_df


def lines(spark, *rows):
    columns = (
        "comid",
        "vaa_fromnode",
        "vaa_tonode",
        "gnis_id",
        "lengthkm",
        "vaa_areasqkm",
    )
    return create_df(spark, "flowlines", [dict(zip(columns, row)) for row in rows])


@pytest.fixture
def creek(spark):
    """Four published NHDPlus flowlines that form a complete basin."""
    return lines(
        spark,
        (24850232, 470058787, 470034545, 1485901, 1.539, 3.3552),
        (22539134, 470034545, 470034544, 1485901, 2.28, 3.0798),
        (22539212, 470058492, 470034544, None, 2.242, 2.6145),
        (22539132, 470034544, 470034550, 1485901, 0.387, 0.0945),
    )


def test_drainage_totals_match_published_cumulative_values(creek):
    totals = collect_sorted_tuples(
        flowlines.accumulate_drainage(creek),
        "comid",
        "total_lengthkm",
        "total_areasqkm",
    )
    published_totals = [
        (22539132, 6.448, 9.144),
        (22539134, 3.819, 6.435),
        (22539212, 2.242, 2.6145),
        (24850232, 1.539, 3.3552),
    ]
    assert totals == [pytest.approx(row, rel=1e-12) for row in published_totals]


def test_level_path_prefers_same_name_over_larger_tributary(spark):
    river_df = lines(
        spark, (1, 10, 0, 77), (2, 20, 10, 77), (3, 30, 10), (4, 40, 30), (5, 50, 30)
    )
    assert collect_sorted_tuples(stems.level_paths(river_df)) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 2),
        (4, 3, 2),
        (5, 5, 3),
    ]


def test_stream_order_of_perfect_binary_tree_equals_height(spark):
    tree_df = lines(spark, *((comid, comid, comid // 2) for comid in range(1, 64)))
    heights = [(comid, 7 - comid.bit_length()) for comid in range(1, 64)]
    assert collect_sorted_tuples(stems.compute_stream_order(tree_df)) == [
        (comid, height, 2 ** (height - 1)) for comid, height in heights
    ]


def test_flowline_links_exclude_self_loops(spark):
    self_loop_df = lines(spark, (1, 10, 10), (2, 10, 20), (3, 30, 10), (4, None, None))
    assert collect_sorted_tuples(flowlines.flowline_links(self_loop_df)) == [
        (1, 2, 0),
        (3, 1, 0),
        (3, 2, 1),
    ]
    assert collect_sorted_tuples(
        flowlines.path_to_terminal(self_loop_df), "comid", "hops"
    ) == [(1, 1), (2, 0), (3, 2), (4, 0)]


def test_high_degree_junction_is_not_expanded_into_pairwise_links(spark):
    n_per_side = 20_000
    junction_df = lines(
        spark,
        *((i, i, 0) for i in range(1, n_per_side + 1)),
        *((-i, 0, -i) for i in range(1, n_per_side + 1)),
    )
    assert collect_sorted_tuples(
        flowlines.accumulate_drainage(junction_df).groupBy("n_upstream").count()
    ) == [(1, n_per_side), (n_per_side + 1, n_per_side)]
    assert collect_sorted_tuples(
        flowlines.compute_routing_order(junction_df).groupBy("wave").count()
    ) == [(0, n_per_side), (1, n_per_side)]

"""Tests for cascading divergences, where one basin includes the subtrees of many other rivers."""

from riverloom.operators import basins
from riverloom.plans import summaries
from tests.support.graphs import Graph
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    create_network,
    make_network_tables,
    create_outlets_df,
    write_tables,
)
from tests.test_network import reference_upstream_members

LENGTH, N_BROOKS = 100, 16


def make_cascading_forks():
    """Return edges for a river 0, 1, 2, ... fed by forks -1, -2, ..., each of which also drains to its own outlet."""
    river_edges = [(i, i - 1) for i in range(1, LENGTH)]
    fork_edges = [(-i, -i - N_BROOKS) for i in range(1, N_BROOKS + 1)] + [
        (-i - 1, -i) for i in range(1, N_BROOKS)
    ]
    return [*river_edges, (-1, LENGTH - 1), *fork_edges]


def test_cascade_subtrees_propagate_downstream_in_one_pass(
    spark, tmp_path, checkpoints
):
    flowlines = [dict(comid=i, lengthkm=1.0) for i in range(LENGTH)]
    data_dir = write_tables(
        tmp_path, flowlines=flowlines, **make_network_tables(make_cascading_forks())
    )
    actual = collect_sorted_tuples(
        summaries.basin_characteristics(spark, data_dir), "outlet_id", "n_members"
    )
    assert actual == [(i, LENGTH - i + N_BROOKS) for i in range(LENGTH)]
    assert (
        sum(
            checkpoint.rows > 4 * LENGTH
            for checkpoint in checkpoints
            if "detour" in checkpoint.plan
        )
        == 1
    )


def test_basins_match_reference_when_subtrees_exceed_per_node_limit(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("riverloom.operators.index_build.ROWS_PER_NODE", 1)
    outlets = [-9, -1, 0, 50]
    members_df = basins.upstream_segments(
        create_network(spark, make_cascading_forks()),
        create_outlets_df(spark, *outlets),
    )
    assert collect_sorted_tuples(members_df) == reference_upstream_members(
        Graph(make_cascading_forks()), outlets
    )

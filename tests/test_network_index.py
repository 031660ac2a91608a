"""Test the correctness and cost of queries against the persisted network index."""

import math
import random

import pytest

from riverloom.operators import basins, channels, paths
from riverloom.operators.basin_sums import BasinSums
from riverloom.operators.ranges import RANGE_METRICS, range_join, aggregate_ranges
from riverloom.plans import inputs, summaries, traversal
from riverloom.runtime import reaggregate_columns, save
from riverloom.sources.tables import Tables
from tests.support.graphs import Graph
from tests.support.metrics import measure_max_output_rows, measure_scan
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    append_parquet_file,
    make_link_row,
    create_network,
    make_network_tables,
    create_outlets_df,
    make_request_row,
    write_tables,
)
from tests.test_network import reference_upstream_members

RIVER_LENGTH = 1500


@pytest.fixture(scope="module")
def comb(spark, tmp_path_factory):
    """Index a comb graph: a named river 0, 1, 2, ... with an unnamed three-segment tributary at each segment."""
    edges = [(node, node - 1) for node in range(1, RIVER_LENGTH)]
    edges += [(node + RIVER_LENGTH, node) for node in range(3 * RIVER_LENGTH)]
    ids = range(4 * RIVER_LENGTH)
    data_dir = write_tables(
        tmp_path_factory.mktemp("comb"),
        flowlines=[
            dict(
                comid=i, gnis_id=7 if i < RIVER_LENGTH and i % 2 else None, lengthkm=0.5
            )
            for i in ids
        ],
        flow_attrs=[
            dict(comid=i, slope=0.25, cumdrainag=float(i * 7919 % 1000)) for i in ids
        ],
        catchments=[dict(comid=i, areasqkm=1.0) for i in ids],
        land_cover=[dict(comid=i, nlcd_41=50.0) for i in ids],
        basin_shapes=[dict(comid=RIVER_LENGTH - 1)],
        requests=[
            make_request_row(1, "basin", outlet_id=RIVER_LENGTH - 3, area_units="sqkm")
        ],
        **make_network_tables(edges),
    )
    work_dir = str(tmp_path_factory.mktemp("indexed"))
    traversal.index_network(spark, data_dir, work_dir)
    return work_dir, Graph(edges)


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_range_join_and_aggregation_match_brute_force(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(joins)
    points = [
        (rng.randrange(5000), rng.randrange(2), rng.choice([None, rng.randrange(999)]))
        for _ in range(900)
    ]
    starts = [rng.choice([0, 16, 256, rng.randrange(5000)]) for _ in range(150)]
    range_rows = [
        (n, n % 2, start, start + rng.choice([1, 15, 16, 17, 256, 4096, 700]))
        for n, start in enumerate(starts)
    ]
    points_df = spark.createDataFrame(points, "position long, kind long, value long")
    ranges = save(
        spark.createDataFrame(range_rows, "id long, kind long, start long, until long"),
        **RANGE_METRICS,
    )
    points_by_range = {
        n: [point for point in points if start <= point[0] < end]
        for n, _, start, end in range_rows
    }
    joined = collect_sorted_tuples(
        range_join(points_df, ranges, "id"), "id", "position"
    )
    assert joined == sorted(
        (n, point[0]) for n, matches in points_by_range.items() for point in matches
    )

    aggregations = {"total": ("sum", "value"), "peak": ("max", "value")}
    totals_df = (
        aggregate_ranges(points_df, ranges, ["kind"], **aggregations)
        .groupBy("id")
        .agg(*reaggregate_columns(**aggregations))
    )
    values_by_range = {
        n: [v for _, kind, v in matches if kind == n % 2 and v is not None]
        for n, matches in points_by_range.items()
    }
    assert collect_sorted_tuples(totals_df.dropna()) == [
        (n, sum(values), max(values)) for n, values in values_by_range.items() if values
    ]


def test_range_sum_is_unaffected_by_preceding_large_or_non_finite_values(spark):
    points_df = spark.createDataFrame(
        list(enumerate([1e300, math.inf, math.nan, 1e-300, 0.0])),
        "position long, v double",
    )
    ranges = save(
        spark.range(3, 5).selectExpr("id", "id AS start", "5L AS until"),
        **RANGE_METRICS,
    )
    assert collect_sorted_tuples(
        aggregate_ranges(points_df, ranges, v=("sum", "v")).groupBy("id").sum("v")
    ) == [(3, 1e-300), (4, 0.0)]


def test_subsequent_jobs_reuse_index_without_traversing_or_scanning_links(
    spark, comb, monkeypatch, checkpoints
):
    work_dir, graph = comb
    monkeypatch.delattr(paths.FlowPaths, "_chain")
    outlet = RIVER_LENGTH - 3
    assert collect_sorted_tuples(
        traversal.upstream_segments(spark, work_dir)
    ) == reference_upstream_members(graph, [outlet])
    assert len(checkpoints) == 2
    assert traversal.upstream_tree(spark, work_dir).count() == 12
    assert traversal.upstream_until_stored(spark, work_dir).count() == 9
    assert collect_sorted_tuples(
        summaries.basin_land_use(spark, work_dir), "n_catchments", "nlcd_41"
    ) == [(12, 6.0)]
    assert max(table.rows for table in checkpoints) <= 12
    assert not any("target_id" in table.plan for table in checkpoints)


def test_small_basin_scans_one_index_partition(spark, comb):
    n_files, n_rows = measure_scan(traversal.upstream_segments(spark, comb[0]), "nodes")
    assert n_files == 1 and n_rows < 4 * RIVER_LENGTH / 3


def test_channel_totals_for_all_outlets_use_linear_space(spark, comb, checkpoints):
    (work_dir, graph), n_segments = comb, 4 * RIVER_LENGTH
    tables = Tables(spark, work_dir)
    aggregator = BasinSums(
        inputs.network(tables), spark.range(n_segments).toDF("outlet_id")
    )
    totals_df = channels.channel_totals(
        aggregator, tables["flowlines"], tables["flow_attrs"]
    )
    # Materializing basin membership would produce 750 rows per segment.
    assert (
        max(measure_max_output_rows(totals_df), *(table.rows for table in checkpoints))
        <= 5 * n_segments
    )
    totals_by_outlet = {row.outlet_id: tuple(row)[1:] for row in totals_df.collect()}
    for outlet in range(0, n_segments, 37):
        is_named = outlet < RIVER_LENGTH and outlet % 2
        channel = [
            node
            for node in graph.upstream(outlet)
            if (node < RIVER_LENGTH and node % 2) == is_named
        ]
        max_drainage = max(node * 7919 % 1000 for node in channel)
        assert totals_by_outlet[outlet] == (
            len(channel),
            len(channel) / 2,
            len(channel) / 8,
            max_drainage,
        )


def test_index_is_reused_within_application_until_links_change(
    spark, tmp_path, monkeypatch
):
    input_tables = make_network_tables([(2, 1), (4, 3)])
    data_dir = write_tables(
        tmp_path / "in",
        requests=[make_request_row(1, "basin", outlet_id=1)],
        **input_tables,
    )
    work_dir = str(tmp_path / "work")
    traversal.index_network(spark, data_dir, work_dir)
    append_parquet_file(data_dir, "flow_links", [make_link_row(3, 2)])
    assert traversal.upstream_segments(spark, work_dir).count() == 4
    monkeypatch.delattr(inputs, "write_index")
    assert traversal.upstream_segments(spark, data_dir).count() == 4


def test_depths_are_exact_when_cross_edges_give_successively_shorter_paths(spark):
    # River 100, 101, ... links to river 1, 2, ... at every other segment, and each link gives a shorter path.
    edges = [(node, node - 1) for node in (*range(1, 20), *range(101, 140))] + [
        (100 + 2 * n, n) for n in range(1, 20)
    ]
    edges += [(-node, -node - 1) for node in range(60)]
    graph = Graph(edges)
    net = create_network(spark, edges)
    outlets_df = create_outlets_df(spark, -5, *range(20))
    tangled_ids = {row.id for row in net.index.ranges.filter("is_tangled").collect()}
    assert 0 in tangled_ids and 16 not in tangled_ids
    assert collect_sorted_tuples(
        basins.upstream_segments(net, outlets_df)
    ) == reference_upstream_members(graph, [-5, *range(20)])
    assert dict(collect_sorted_tuples(BasinSums(net, outlets_df).sizes())) == {
        n: len(graph.upstream(n)) for n in (-5, *range(20))
    }


def test_upstream_trees_match_reference_with_and_without_stop_nodes(spark):
    rng = random.Random(3)
    subgraph_specs = ((20 * n, rng.randint(2, 14)) for n in range(120))
    edges = [
        (n + rng.randrange(k), n + rng.randrange(k))
        for n, k in subgraph_specs
        for _ in range(rng.randint(k, 2 * k))
    ]
    graph = Graph(edges)
    net = create_network(spark, edges)
    nodes = sorted({node for edge in edges for node in edge})
    tangled_ids = {row.id for row in net.index.ranges.filter("is_tangled").collect()}

    def build_expected_tree(outlet, stop_ids):
        depths = graph.upstream(outlet, stop_at=stop_ids)
        parent_candidates = {
            n: [
                t
                for t in graph.down[n]
                if depths.get(t) == depths[n] - 1 and t not in stop_ids
            ]
            for n in depths
        }
        parents = {
            node: min(targets, default=None)
            for node, targets in parent_candidates.items()
        }
        members = sorted(depths)
        return [
            (outlet, n, parents[n], depths[n], [t for t in members if parents[t] == n])
            for n in members
        ]

    for outlets, stop_ids in (
        ([n for n in nodes if n not in tangled_ids and n % 3], []),
        (nodes[::2], nodes[::5]),
    ):
        stop_nodes_df = (
            create_outlets_df(spark, *stop_ids).toDF("comid") if stop_ids else None
        )
        traced = basins.trace_basins(
            net, create_outlets_df(spark, *outlets), stop_nodes_df
        )
        assert collect_sorted_tuples(basins.upstream_tree(traced)) == [
            row for outlet in outlets for row in build_expected_tree(outlet, stop_ids)
        ]

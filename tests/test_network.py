"""Test traversal rules on hand-built networks and compare random networks against a reference implementation."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riverloom.operators import basin_sums, basins, connectivity, downstream, network
from riverloom.operators.divergences import choose_branches
from riverloom.operators.paths import FlowPaths
from riverloom.operators.upstream_index import UpstreamIndex
from tests.support.graphs import Graph
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    create_df,
    create_network,
    make_network_tables,
    create_outlets_df,
)

FORK_CASES = {
    "zero is an ordinary id": ([(9, 3), (9, 0), (3, 0), (0, 1)], 0, 1),
    "even braid": ([(9, 2), (9, 3), (2, 1), (3, 1)], 2, 2),
    "shortcut": ([(9, 3), (9, 2), (3, 2), (2, 1)], 2, 1),
    "rejoins at step three": ([(9, 5), (9, 2), (5, 4), (4, 3), (3, 2), (2, 1)], 2, 3),
    "rejoins too late": (
        [(9, 6), (9, 2), (6, 5), (5, 4), (4, 3), (3, 2), (2, 1)],
        6,
        None,
    ),
    "third link is ignored": ([(9, 3), (9, 2), (9, 1), (3, 1), (2, 1)], 3, 2),
    "choice depends on itself": ([(9, 3), (9, 2), (3, 9), (2, 1)], 3, None),
}


def generate_braided_rivers(seed, size):
    """Generate an edge list of long rivers with nested braids, cross-river forks, cycles and shuffled node IDs."""
    rng = random.Random(seed)
    ids = rng.sample(range(-size, 10 * size), size)
    edges = []
    for node in range(1, size):
        offsets = [rng.randint(1, 3)] * (rng.random() > 0.005) + [rng.randint(1, 5)] * (
            rng.random() < 0.2
        )
        offsets += [rng.randint(1, size // 4)] * (rng.random() < 0.01) + [
            rng.randint(-8, 0)
        ] * (rng.random() < 0.02)
        rng.shuffle(offsets)
        edges += [
            (ids[node], ids[min(max(node - offset, 0), size - 1)]) for offset in offsets
        ]
    return edges + [(ids[0], ids[30])]


def reference_upstream_members(graph, outlets, **options):
    return sorted(
        (outlet, *member)
        for outlet in outlets
        for member in graph.upstream(outlet, **options).items()
    )


def test_lookahead_resolves_forks(spark):
    cases = dict(zip(range(0, 1000, 100), FORK_CASES.values()))
    net = create_network(
        spark,
        [
            (a + offset, b + offset)
            for offset, (edges, _, _) in cases.items()
            for a, b in edges
        ],
    )
    expected = [
        (9 + offset, chosen + offset, step)
        for offset, (_, chosen, step) in cases.items()
    ]
    assert (
        collect_sorted_tuples(net.divergences, "hydroid", "chosen_id", "decided_in")
        == expected
    )


def test_lookahead_compares_arbitrary_segment_pairs(spark):
    net = create_network(spark, [(4, 3), (3, 2), (2, 1)])
    pairs_df = spark.createDataFrame(
        [(4, 2), (2, 4), (4, 77)], "first_id bigint, second_id bigint"
    )
    assert collect_sorted_tuples(choose_branches(pairs_df, net.successors)) == [
        (2, 4, 2, 2),
        (4, 2, 2, 2),
        (4, 77, 4, None),
    ]


def test_chained_forks_are_resolved_bottom_up(spark):
    edges = [(node, node - step) for node in range(2, 60) for step in (1, 2)] + [(1, 0)]
    graph = Graph(edges)
    resolved = collect_sorted_tuples(
        create_network(spark, edges).divergences, "hydroid", "chosen_id", "decided_in"
    )
    assert resolved == [(fork, *graph.choice(fork)) for fork in range(2, 60)]


def test_thousand_chained_forks_resolve_in_few_iterations(spark, checkpoints):
    ids = random.Random(1).sample(range(10_000), 1002)
    edges = [
        (ids[node], ids[node - step]) for node in range(2, 1002) for step in (1, 2)
    ] + [(ids[1], ids[0])]
    edges += [(-node, -node + step) for node in range(3, 40) for step in (1, 2)] + [
        (-2, -1),
        (-1, -3),
    ]
    graph = Graph(edges)
    resolved = collect_sorted_tuples(
        create_network(spark, edges).divergences, "hydroid", "chosen_id", "decided_in"
    )
    assert resolved == [(fork, *graph.choice(fork)) for fork in sorted(graph.forks())]
    assert len(checkpoints) < 20


def test_short_walks_resolve_only_required_forks(spark, checkpoints):
    chain = [(node, node - step) for node in range(102, 1102) for step in (1, 2)] + [
        (101, 100)
    ]
    net = create_network(
        spark,
        [(10, 9), (9, 5), (9, 2), (5, 4), (4, 3), (3, 2), (2, 1), (100, 10), *chain],
    )
    endpoints_df = downstream.walk_down(
        net, spark.createDataFrame([(10, 2)], "outlet_id bigint, extra_basins int")
    )
    assert collect_sorted_tuples(endpoints_df) == [(10, 2, 2)]
    assert len(checkpoints) <= 7 and [
        table.rows for table in checkpoints if table.rows > 10
    ] == [net.branches.rows]


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_short_walks_match_reference(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(joins)
    edges = [
        (20 * n + rng.randrange(16), 20 * n + rng.randrange(16))
        for n in range(40)
        for _ in range(20)
    ]
    edges += [(node, node - step) for node in range(1002, 1020) for step in (1, 2)] + [
        (1001, 1000)
    ]
    graph = Graph(edges)
    net = create_network(spark, edges)
    walks = [(20 * n, 1 + n % 8) for n in range(40)] + [(1019, 1), (-1, 3)]
    endpoints_df = downstream.walk_down(
        net, spark.createDataFrame(walks, "outlet_id bigint, extra_basins int")
    )
    assert collect_sorted_tuples(endpoints_df) == sorted(
        (*walk, graph.walk(*walk)) for walk in walks
    )
    assert "divergences" not in vars(net)


def test_short_walk_resolves_long_chain_of_downstream_forks(spark):
    edges = [(node, node - step) for node in range(2, 120) for step in (1, 2)] + [
        (1, 0)
    ]
    requests_df = spark.createDataFrame(
        [(119, 2)], "outlet_id bigint, extra_basins int"
    )
    assert collect_sorted_tuples(
        downstream.walk_down(create_network(spark, edges), requests_df)
    ) == [(119, 2, Graph(edges).walk(119, 2))]


def test_continuous_braid_is_traced_in_linear_space(spark, checkpoints):
    edges = [(node, node - step) for node in range(2, 4000) for step in (1, 2)] + [
        (1, 0),
        (2000, 2007),
    ]
    members_df = basins.upstream_segments(
        create_network(spark, edges), create_outlets_df(spark, 0, 2004)
    )
    assert collect_sorted_tuples(members_df) == reference_upstream_members(
        Graph(edges), [0, 2004]
    )
    assert max(table.rows for table in checkpoints) < 5 * len(edges)


def test_cross_edges_that_never_rejoin_are_indexed_in_linear_space(spark, checkpoints):
    river_edges = [
        (sign * node, sign * (node - 1)) for sign in (1, -1) for node in range(2, 1001)
    ]
    net = create_network(
        spark, river_edges + [(node, -node) for node in range(2, 1001)]
    )
    sizes = dict(collect_sorted_tuples(connectivity.compute_basin_sizes(net)))
    assert all(
        sizes[-node] == 2 * sizes[node] == 2 * (1001 - node) for node in range(2, 1001)
    )
    assert max(table.rows for table in checkpoints) < 3 * len(sizes)


def test_verified_tributaries_follow_the_chosen_branch(spark):
    net = create_network(spark, FORK_CASES["even braid"][0])
    outlets_df = create_outlets_df(spark, 2, 3)
    assert collect_sorted_tuples(network.next_up(net, outlets_df)) == [(2, 9), (3, 9)]
    assert collect_sorted_tuples(
        network.find_verified_tributaries(net, outlets_df)
    ) == [(2, 9)]


def test_upstream_traversal_handles_cycles_and_stops_at_other_feature_types(spark):
    net = create_network(
        spark, [(1, 2), (2, 3), (3, 1), (13, 12), (12, 11)], ftypes={12: "canal"}
    )
    members_df = basins.upstream_segments(
        net, create_outlets_df(spark, 1, 1, 11, 99, None)
    )
    assert collect_sorted_tuples(members_df) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 1),
        (11, 11, 0),
        (99, 99, 0),
    ]


def test_stored_segment_is_included_but_not_traversed(spark):
    net = create_network(spark, [(5, 3), (5, 2), (4, 3), (3, 2), (2, 1)])
    members_df = basins.upstream_until_stored(
        net,
        create_outlets_df(spark, 1, 3),
        create_df(spark, "basin_shapes", [{"comid": 3}]),
    )
    assert collect_sorted_tuples(members_df.filter("NOT is_stored")) == [
        (1, 1, 0, False),
        (1, 2, 1, False),
        (1, 5, 2, False),
    ]
    assert collect_sorted_tuples(members_df.filter("is_stored IS NOT FALSE")) == [
        (1, 3, 2, True),
        (3, 3, 0, True),
    ]


def test_basin_is_truncated_at_depth_5000(spark):
    edges = [(node + 1, node) for node in range(5200)] + [(20, 10)]
    with pytest.warns(basins.DepthLimitWarning):
        traced = basins.trace_basins(
            create_network(spark, edges), create_outlets_df(spark, 0, 150, 4000)
        )
    assert collect_sorted_tuples(traced.members()) == reference_upstream_members(
        Graph(edges), [0, 150, 4000]
    )
    assert collect_sorted_tuples(traced.sizes()) == [
        (0, 5010),
        (150, 5001),
        (4000, 1201),
    ]
    max_depth_df = basins.upstream_tree(traced).filter("depth = 5000")
    assert collect_sorted_tuples(max_depth_df) == [
        (0, 5009, 5008, 5000, []),
        (150, 5150, 5149, 5000, []),
    ]


def test_indexed_basin_sums_match_reference(spark):
    edges = generate_braided_rivers(seed=1, size=300)
    graph = Graph(edges)
    outlets = sorted({source for source, _ in edges} | {-999})
    values = {node: node % 5 or None for node in outlets[::2]}
    segments_df = spark.createDataFrame(
        list(values.items()), "segment_id long, value long"
    )
    aggregator = basin_sums.BasinSums(
        create_network(spark, edges), create_outlets_df(spark, *outlets), max_depth=40
    )
    totals_df = aggregator.totals(segments_df, total=("sum", "value"))
    expected = {
        outlet: sum(values.get(n) or 0 for n in graph.upstream(outlet, max_depth=40))
        for outlet in outlets
    }
    assert dict(collect_sorted_tuples(totals_df.dropna())) == {
        outlet: total for outlet, total in expected.items() if total
    }


def test_basin_sums_for_all_outlets_use_linear_space(spark, checkpoints):
    net = create_network(spark, [(node, node - 1) for node in range(1, 3000)])
    nodes_df = spark.range(3000)
    totals_df = basin_sums.BasinSums(net, nodes_df.toDF("outlet_id")).totals(
        nodes_df.toDF("segment_id"), members=("sum", "1L")
    )
    assert collect_sorted_tuples(totals_df) == [
        (node, 3000 - node) for node in range(3000)
    ]
    assert max(table.rows for table in checkpoints) <= 3000


def test_headwaters_exclude_isolated_nodes_and_self_loops(spark):
    tables = make_network_tables([(3, 2), (3, 1), (2, 1), (5, 5)], bundle="watershed")
    features_df = create_df(
        spark,
        "features",
        tables["features"] + [{"hydroid": 7, "ftype": "river", "bundle": "watershed"}],
    )
    assert collect_sorted_tuples(
        network.headwaters(
            features_df, create_df(spark, "flow_links", tables["flow_links"])
        ),
        "hydroid",
    ) == [(3,)]


def test_long_flow_path_resolves_in_few_iterations(spark):
    paths = FlowPaths(
        spark.range(1, 20_000).selectExpr("id", "id - 1 AS next_id", "2L AS weight")
    )
    assert len(paths.levels) == 4
    assert (
        paths.ends.df.filter("reached = 0 AND steps = id AND weight = 2 * id").count()
        == 19_999
    )


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_braided_river_traversals_match_reference(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    edges = generate_braided_rivers(seed=len(joins), size=400)
    graph = Graph(edges)
    net = create_network(spark, edges)
    nodes = sorted({node for edge in edges for node in edge})
    outlets = nodes[::9]

    members_df = basins.upstream_segments(
        net, create_outlets_df(spark, *outlets), max_depth=60
    )
    assert collect_sorted_tuples(members_df) == reference_upstream_members(
        graph, outlets, max_depth=60
    )

    index = UpstreamIndex(net.features.selectExpr("hydroid AS id"), net.links)
    assert collect_sorted_tuples(index.totals()) == [
        (node, len(graph.upstream(node))) for node in nodes
    ]
    assert collect_sorted_tuples(index.strong_components()) == [
        (n, min(graph.loop_of(n)), len(graph.loop_of(n))) for n in nodes
    ]

    walks = [
        (node, steps)
        for node in outlets
        for steps in (0, 1, 11, 12, 13, 150, 2**31 - 1)
    ]
    endpoints_df = downstream.walk_down(
        net, spark.createDataFrame(walks, "outlet_id bigint, extra_basins int")
    )
    assert collect_sorted_tuples(endpoints_df) == [
        (*walk, graph.walk(*walk)) for walk in walks
    ]

    rejoin_points_df = downstream.find_rejoin_points(net).drop("first_id", "second_id")
    assert collect_sorted_tuples(rejoin_points_df) == [
        (fork, *graph.rejoin(fork)) for fork in sorted(graph.forks())
    ]


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=12),
        min_size=30,
        max_size=30,
    )
)
def test_arbitrary_graph_traversals_match_reference(spark, graphs):
    edges = [
        (10 * i + a, 10 * i + b) for i, links in enumerate(graphs) for a, b in links
    ]
    graph = Graph(edges)
    net = create_network(spark, edges)
    nodes = sorted({node for edge in edges for node in edge})
    members_df = basins.upstream_segments(net, create_outlets_df(spark, *nodes[::2]))
    assert collect_sorted_tuples(members_df) == reference_upstream_members(
        graph, nodes[::2]
    )
    assert collect_sorted_tuples(
        network.find_next_downstream(net), "hydroid", "next_id"
    ) == [(node, graph.successor(node)) for node in nodes]
    assert collect_sorted_tuples(connectivity.compute_basin_sizes(net)) == [
        (node, len(graph.upstream(node))) for node in nodes
    ]
    components_df = connectivity.drainage_components(net)
    assert collect_sorted_tuples(components_df, "hydroid", "component_id") == [
        (node, min(graph.component_of(node))) for node in nodes
    ]

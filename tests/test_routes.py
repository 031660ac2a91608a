"""Tests that precomputed routes match link-by-link traversal and minimize the data scanned."""

import random
import re

import pytest

from riverloom.operators import downstream, network
from riverloom.plans import inputs, traversal
from riverloom.sources.tables import Tables
from tests.support.graphs import Graph
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    append_parquet_file,
    make_link_row,
    make_network_tables,
    make_request_row,
    write_tables,
)

RIVER_LENGTH = 2000


@pytest.fixture(scope="module")
def routed(spark, tmp_path_factory):
    """Precompute routes for a long river and many small networks with divergences, cycles and self-loops."""
    rng = random.Random(8)
    base_dir = tmp_path_factory.mktemp("routed")
    subnetworks = ((RIVER_LENGTH + 20 * n, rng.randint(2, 12)) for n in range(40))
    edges = [
        (n + rng.randrange(k), n + rng.randrange(k))
        for n, k in subnetworks
        for _ in range(k + 1)
    ]
    edges = sorted({*edges, *((node, node - 1) for node in range(1, RIVER_LENGTH))})
    data_dir = write_tables(base_dir / "in", **make_network_tables(edges))
    traversal.route_network(spark, data_dir, str(base_dir / "work"))
    return data_dir, str(base_dir / "work"), edges


def run_downstream_traversal(spark, data_dir, requests):
    requests_df = spark.createDataFrame(requests, "outlet_id long, extra_basins int")
    return collect_sorted_tuples(
        downstream.walk_down(inputs.network(Tables(spark, data_dir)), requests_df)
    )


def test_traversal_matches_reference_for_any_step_count(spark, routed):
    _, work_dir, edges = routed
    graph = Graph(edges)
    start_ids = [-1, 0, 15, 16, 17, *range(RIVER_LENGTH - 1, RIVER_LENGTH + 800, 3)]
    requests = [
        (start_id, steps)
        for start_id in start_ids
        for steps in (-2, 0, 1, 15, 16, 17, 40, 2500)
    ]
    assert run_downstream_traversal(spark, work_dir, requests) == [
        (*req, graph.walk(*req)) for req in requests
    ]
    assert run_downstream_traversal(spark, work_dir, [(None, 3)]) == [(None, 3, None)]


def test_short_traversal_prunes_partitions_and_skips_link_scan(
    spark, routed, checkpoints
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        assert run_downstream_traversal(spark, routed[1], [(900, 16)]) == [
            (900, 16, 884)
        ]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    (scan,) = (
        line
        for checkpoint in checkpoints
        for line in checkpoint.plan.splitlines()
        if "FileScan" in line
    )
    assert "/routes" in scan and re.search(
        r"PartitionFilters: \[part#\d+ IN \(-1,\d\)\]", scan
    )
    assert {checkpoint.rows for checkpoint in checkpoints} == {1}


@pytest.mark.parametrize("job", [traversal.next_down, traversal.resolve_divergences])
def test_routing_jobs_reuse_routes_without_resolving_divergences(
    spark, routed, monkeypatch, job
):
    expected = collect_sorted_tuples(job(spark, routed[0]))
    monkeypatch.delattr(network, "resolve_divergences")
    assert collect_sorted_tuples(job(spark, routed[1])) == expected


def test_routes_build_without_broadcasts_and_are_invalidated_by_link_changes(
    spark, tmp_path, without_broadcasts
):
    requests = [make_request_row(1, "info", outlet_id=4, extra_basins=9)]
    data_dir = write_tables(
        tmp_path / "in",
        requests=requests,
        **make_network_tables([(4, 3), (3, 2), (1, 0)]),
    )
    routes_df = traversal.route_network(
        spark, data_dir, work_dir := str(tmp_path / "work")
    )
    assert collect_sorted_tuples(routes_df) == [
        (1, 0, [0]),
        (3, 2, [2]),
        (4, 3, [3, 2]),
    ]
    assert collect_sorted_tuples(traversal.walk_down(spark, work_dir)) == [(1, 4, 2)]
    append_parquet_file(data_dir, "flow_links", [make_link_row(2, 1)])
    assert inputs.network(Tables(spark, work_dir)).routes is None

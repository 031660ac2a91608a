"""Test partitioned indexing of networks that are too large to broadcast."""

from riverloom.operators import paths
from riverloom.plans import summaries
from tests.support.rows import collect_sorted_tuples
from tests.support.worlds import (
    create_network,
    make_network_tables,
    make_request_row,
    write_tables,
)
from tests.test_network import generate_braided_rivers


def test_land_use_on_raw_tables_computes_flow_paths_for_few_segments(
    spark, tmp_path, monkeypatch, without_broadcasts
):
    river_length, n_segments = 300, 1200
    edges = [
        (i, i - 1 if i < river_length else i - river_length)
        for i in range(1, n_segments)
    ] + [(river_length + 7, 3)]
    data_dir = write_tables(
        tmp_path,
        catchments=[dict(comid=i, areasqkm=1.0) for i in range(n_segments)],
        land_cover=[dict(comid=i, nlcd_41=50.0) for i in range(n_segments)],
        requests=[
            make_request_row(i, "basin", outlet_id=i, area_units="sqkm")
            for i in (0, 5, river_length)
        ],
        **make_network_tables(edges),
    )
    original_save, saved_tables = paths.save, []
    monkeypatch.setattr(
        paths,
        "save",
        lambda df, **metrics: saved_tables.append(original_save(df, **metrics))
        or saved_tables[-1],
    )
    actual = collect_sorted_tuples(
        summaries.basin_land_use(spark, data_dir),
        "request_id",
        "n_catchments",
        "nlcd_41",
    )
    assert actual == [(0, 1200, 600.0), (5, 1180, 590.0), (river_length, 3, 1.5)]
    assert max(table.rows for table in saved_tables) < n_segments / 4


def test_partitioned_index_matches_unpartitioned_index(spark, request, monkeypatch):
    edges = generate_braided_rivers(seed=5, size=200)
    hub_edges = [(-1000 - i, -1000) for i in range(1, 90)] + [
        (-1100 - i, -1000 - i) for i in range(1, 90, 3)
    ]
    cycle_edges = [
        (-start - i, -start - (i + 1) % n)
        for start, n in ((2000, 2), (2010, 9), (2100, 70))
        for i in range(n)
    ]
    edges += [
        *hub_edges,
        (-1000, edges[0][0]),
        (-1001, -2105),
        *cycle_edges,
        *((node - 500, node) for node, _ in cycle_edges),
    ]
    unpartitioned_index = create_network(spark, edges).index

    request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr("riverloom.operators.pieces.MAX_INFLOWS", 80)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    partitioned_index = create_network(spark, edges).index
    assert collect_sorted_tuples(partitioned_index.nodes) == collect_sorted_tuples(
        unpartitioned_index.nodes
    )
    assert collect_sorted_tuples(partitioned_index.ranges) == collect_sorted_tuples(
        unpartitioned_index.ranges
    )

"""Tests for jobs that modify tables: written output, failure recovery and idempotency."""

from collections import Counter

import pytest

from riverloom import cli
from riverloom.plans import (
    feature_store,
    hydrologic_units,
    outlines,
    quality,
    stored_outlines,
    traversal,
)
from riverloom.sources.tables import Tables
from tests.support.rows import collect_dicts, collect_sorted_tuples
from tests.support.worlds import (
    box,
    make_network_tables,
    make_request_row,
    write_tables,
)


def get_appended_rows(spark, before_dir, after_dir, table_name):
    """Return the rows appended to a table, asserting that all existing rows were preserved."""
    before, after = (
        Counter(Tables(spark, path)[table_name].collect())
        for path in (before_dir, after_dir)
    )
    assert not before - after
    return list((after - before).elements())


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def two_squares(tmp_path):
    geoms = [
        {"entity_id": i, "entity_type": "feature", "wkt": box(i, 0, i + 1, 1)}
        for i in (1, 2)
    ]
    permit = {"entity_id": 1, "entity_type": "permit", "wkt": "POINT(0 0)"}
    requests = [
        make_request_row(1, "save", feature_name="Drawn", wkt=box(0, 0, 3, 3)),
        make_request_row(
            2, "save", minute=9, hydroid=1, feature_name="Ignored", wkt=box(0, 0, 5, 5)
        ),
        make_request_row(3, "save", minute=1, hydroid=1, wkt=box(0, 0, 4, 4)),
        make_request_row(4, "save", minute=10, hydroid=1, wkt="POLYGON EMPTY"),
        make_request_row(5, "save", hydroid=5000, wkt=box(0, 0, 6, 6)),
    ]
    tables = make_network_tables([(2, 1)], bundle="watershed")
    return write_tables(
        tmp_path / "in", feature_geoms=[*geoms, permit], requests=requests, **tables
    )


def test_topology_build_is_idempotent_after_failure(
    spark, odd_world, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            hydrologic_units.properties, "backfill_revisions", lambda *_: 1 / 0
        )
        hydrologic_units.build_huc10_topology(spark, odd_world, out_dir)
    units = collect_dicts(
        hydrologic_units.build_huc10_topology(spark, odd_world, out_dir)
    )
    rerun_units = collect_dicts(
        hydrologic_units.build_huc10_topology(spark, odd_world, out_dir)
    )
    assert not any(row["new_targets"] or row["flag_added"] for row in rerun_units)

    links = [(row["hydroid"], target) for row in units for target in row["new_targets"]]
    assert links
    assert sorted(get_appended_rows(spark, odd_world, out_dir, "flow_links")) == [
        (source, "feature", "watershed", 0, source, "und", 0, target)
        for source, target in sorted(links)
    ]
    flags = get_appended_rows(spark, odd_world, out_dir, "feature_props")
    assert sorted(flag.featureid for flag in flags) == sorted(
        row["hydroid"] for row in units if row["flag_added"]
    )
    assert set(flags) < set(
        get_appended_rows(spark, odd_world, out_dir, "prop_revisions")
    )


def test_exported_crossings_are_imported_as_links(spark, odd_world, out_dir):
    n_exported = hydrologic_units.export_unit_crossings(
        spark, odd_world, out_dir
    ).count()
    imported_rows = collect_dicts(
        hydrologic_units.import_crossings_as_links(spark, odd_world, out_dir)
    )
    assert sum(row["n_crossings"] for row in imported_rows) == n_exported
    assert (
        len(get_appended_rows(spark, odd_world, out_dir, "flow_links"))
        == sum(row["appended"] for row in imported_rows)
        > 0
    )
    assert not any(
        row["appended"]
        for row in collect_dicts(
            hydrologic_units.import_crossings_as_links(spark, out_dir)
        )
    )


def test_headwater_flags_get_unused_pids_and_one_revision(spark, odd_world, out_dir):
    input_tables = Tables(spark, odd_world)
    used_pids = {
        row.pid
        for table in ("feature_props", "prop_revisions")
        for row in input_tables[table].collect()
    }
    pids = [
        row.pid
        for row in hydrologic_units.flag_headwaters(spark, odd_world, out_dir).collect()
    ]
    assert pids and len(set(pids) - used_pids) == len(pids)
    assert set(pids) < {
        row.pid
        for row in hydrologic_units.backfill_revisions(
            spark, odd_world, out_dir
        ).collect()
    }
    assert hydrologic_units.flag_headwaters(spark, out_dir).isEmpty()
    assert hydrologic_units.backfill_revisions(spark, out_dir).isEmpty()


def test_flowline_import_is_idempotent(spark, odd_world, out_dir):
    first_run = collect_dicts(
        feature_store.import_flowline_network(spark, odd_world, out_dir)
    )
    rerun_df = feature_store.import_flowline_network(spark, odd_world, out_dir)
    assert rerun_df.filter(
        "new_feature OR new_geometry OR size(new_targets) > 0"
    ).isEmpty()
    reported_counts = [
        sum(row["new_feature"] for row in first_run),
        sum(row["new_geometry"] for row in first_run),
    ]
    reported_counts.append(sum(len(row["new_targets"]) for row in first_run))
    changed_tables = ("features", "feature_geoms", "flow_links")
    written_counts = [
        len(get_appended_rows(spark, odd_world, out_dir, table))
        for table in changed_tables
    ]
    assert written_counts == reported_counts and all(written_counts)


def test_upsert_inserts_once_and_updates_only_geometry(spark, two_squares, out_dir):
    first_run = collect_sorted_tuples(
        feature_store.upsert_features(spark, two_squares, out_dir)
    )
    assert (
        collect_sorted_tuples(
            feature_store.upsert_features(spark, two_squares, out_dir)
        )
        == first_run
    )
    (created,) = get_appended_rows(spark, two_squares, out_dir, "features")
    assert created.hydroid > 5000
    assert first_run == [
        (1, True, created.hydroid, "Drawn", None, "watershed", 9.0),
        (2, False, 1, None, "river", "watershed", 25.0),
    ]
    assert collect_sorted_tuples(Tables(spark, out_dir)["feature_geoms"]) == [
        (1, "feature", box(0, 0, 5, 5)),
        (1, "permit", "POINT(0 0)"),
        (2, "feature", box(2, 0, 3, 1)),
        (created.hydroid, "feature", box(0, 0, 3, 3)),
    ]


def test_cli_saves_merged_feature_once(spark, jts, two_squares, out_dir):
    for _ in range(2):
        cli.main(
            [
                "add_merged_feature",
                two_squares,
                "1",
                "Miller's Creek",
                "--out-dir",
                out_dir,
            ]
        )
    (created,) = get_appended_rows(spark, two_squares, out_dir, "features")
    (geom_row,) = get_appended_rows(spark, two_squares, out_dir, "feature_geoms")
    assert (created.feature_name, created.ftype, created.bundle) == (
        "Miller's Creek",
        "nhd_full_drainage",
        "watershed",
    )
    assert (geom_row.entity_id, jts.area(geom_row.wkt)) == (
        created.hydroid,
        pytest.approx(2.00006),
    )


def test_cli_requires_feature_name(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["add_merged_feature", "tables", "1", "--out-dir", "out"])
    assert "required: name" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job", [stored_outlines.store_basin_shapes, stored_outlines.refresh_basin_shapes]
)
def test_basin_shape_writes_are_idempotent(spark, jts, odd_world, out_dir, job):
    first_run, second_run = (
        dict(collect_sorted_tuples(job(spark, odd_world, out_dir), "comid", "wkt"))
        for _ in range(2)
    )
    assert first_run.keys() == second_run.keys()
    for comid, wkt in first_run.items():
        assert wkt == second_run[comid] or jts.area(wkt) == pytest.approx(
            jts.area(second_run[comid])
        )
    assert (
        dict(collect_sorted_tuples(Tables(spark, out_dir)["basin_shapes"]))
        == second_run
    )


def test_rejected_outlines_are_reported(spark, tmp_path, out_dir):
    requests = [
        dict(wkt=box(0, 0, 1, 1)),
        dict(outlet_id=1, wkt="POINT(1 1)"),
        dict(outlet_id=1, wkt=box(0, 0, 1, 1)),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        requests=[
            make_request_row(i, "store", **row) for i, row in enumerate(requests)
        ],
    )
    assert collect_sorted_tuples(
        stored_outlines.store_basin_shapes(spark, data_dir, out_dir),
        "comid",
        "request_id",
    ) == [(1, 2)]
    rejected_df = Tables(spark, out_dir)["rejected_shape_requests"]
    assert collect_sorted_tuples(rejected_df, "request_id", "problem") == [
        (0, "no_outlet"),
        (1, "not_a_polygon"),
    ]


def test_delineation_writes_basin_trees_without_modifying_stored_shapes(
    spark, odd_world, out_dir
):
    basins_df = outlines.delineate_basins(spark, odd_world, out_dir).filter(
        "outlet_comid IS NOT NULL"
    )
    sizes_df = basins_df.selectExpr(
        "outlet_comid", "n_flow_segments + size(merged_segments)"
    ).distinct()
    assert collect_sorted_tuples(
        Tables(spark, out_dir)["basin_trees"].groupBy("outlet_id").count()
    ) == collect_sorted_tuples(sizes_df)
    assert not get_appended_rows(spark, odd_world, out_dir, "basin_shapes")


def test_repaired_link_table_has_no_cycles(spark, odd_world, out_dir):
    repairs = collect_sorted_tuples(
        quality.repair_flow_network(spark, odd_world, out_dir)
    )
    assert traversal.flow_cycles(spark, out_dir).isEmpty()

    action_by_link = {
        ("feature", 0, source, target): action for source, target, action in repairs
    }
    key_columns = ("entity_type", "deleted", "entity_id", "target_id")
    before, after = (
        Counter(collect_sorted_tuples(Tables(spark, path)["flow_links"], *key_columns))
        for path in (odd_world, out_dir)
    )
    assert all(
        after[row] == (action in ("kept", "added"))
        for row, action in action_by_link.items()
    )
    assert all(
        after[row] >= count
        for row, count in before.items()
        if row not in action_by_link
    )


def test_failed_commit_leaves_tables_unchanged(spark, odd_world, out_dir):
    tables = Tables(spark, odd_world, out_dir)
    before = collect_sorted_tuples(tables["basin_shapes"])
    failing_df = tables["features"].selectExpr(
        "string(raise_error('disk full')) AS hydroid"
    )
    with pytest.raises(Exception, match="disk full"):
        tables.commit(
            replace={
                "basin_shapes": tables["basin_shapes"].limit(1),
                "features": failing_df,
            }
        )
    assert (
        collect_sorted_tuples(Tables(spark, odd_world, out_dir)["basin_shapes"])
        == before
    )


def test_compaction_preserves_rows_in_single_directory(spark, odd_world, out_dir):
    tables = Tables(spark, odd_world, out_dir)
    for value in (1, 2):
        batch_df = spark.range(value, 3).selectExpr("id", f"{value} AS value")
        tables.commit(append={"log": batch_df}, upsert={"latest": (batch_df, ["id"])})
    assert collect_sorted_tuples(
        feature_store.compact_table(spark, odd_world, "log", out_dir)
    ) == [(1, 1), (2, 1), (2, 2)]
    assert collect_sorted_tuples(
        feature_store.compact_table(spark, odd_world, "latest", out_dir)
    ) == [(1, 1), (2, 2)]

    tables = Tables(spark, odd_world, out_dir)
    assert len(tables.paths("log")) == len(tables.paths("latest")) == 1
    tables.commit(
        upsert={"latest": (spark.range(2, 3).selectExpr("id", "3 AS value"), ["id"])}
    )
    assert collect_sorted_tuples(tables["latest"]) == [(1, 1), (2, 3)]


def test_second_concurrent_commit_fails(spark, odd_world, out_dir):
    first_writer = Tables(spark, odd_world, out_dir)
    second_writer = Tables(spark, odd_world, out_dir)
    first_writer.commit(progress={"one": 1})
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.commit(progress={"other": 1})


def test_load_network_rejects_schema_mismatch(spark, tmp_path):
    for table in ("features", "feature_geoms", "flow_links"):
        spark.range(1).selectExpr("string(id) AS hydroid").write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    expected_error = "hydroid should be bigint but is string; hydrocode should be string but is missing"
    with pytest.raises(ValueError, match=expected_error):
        feature_store.load_network(spark, str(tmp_path))

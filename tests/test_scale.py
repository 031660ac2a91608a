"""Tests for the query plan properties that determine how jobs scale on large and skewed tables."""

from types import SimpleNamespace

import pytest

from riverloom.functions import units
from riverloom.operators import skew
from riverloom.plans import (
    hydrologic_units,
    lookups,
    overlays,
    quality,
    stored_outlines,
)
from riverloom.runtime import save, get_shared_dir
from tests.support.rows import collect_sorted_tuples


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("job", "exact_test"),
    [
        (overlays.catchment_overlap, "geo_shared_area"),
        (quality.audit_catchment_overlaps, "geo_shared_area"),
        (lookups.snap_points_to_flowlines, "geo_distance"),
        (hydrologic_units.assign_parent_units, "geo_contains"),
        (quality.audit_segment_tables, "geo_parse"),
    ],
)
def test_spatial_jobs_use_equi_joins_and_evaluate_geometry_once(
    spark, odd_world, checkpoints, job, exact_test
):
    plan = get_physical_plan(job(spark, odd_world)) + "".join(
        checkpoint.plan for checkpoint in checkpoints
    )
    assert plan.count(exact_test) == 1
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
    )


def test_filters_are_pushed_down_and_unused_geometry_is_pruned(spark, odd_world):
    plan = get_physical_plan(stored_outlines.has_basin_shape(spark, odd_world))
    assert "EqualTo(kind,basin)" in plan and "wkt" not in plan


def test_broadcasts_only_when_measured_size_is_small(spark):
    saved = save(spark.range(2000).selectExpr("id", "repeat('x', 10000) AS text"))
    other_df = save(spark.range(10)).df
    assert "BroadcastHashJoin" in get_physical_plan(
        other_df.join(saved.side("id"), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        other_df.join(saved.side(), "id")
    )


def test_checkpoints_use_configured_directory(spark):
    rdd = save(spark.range(3)).df._jdf.queryExecution().analyzed().rdd()
    assert spark.conf.get("spark.checkpoint.dir") in rdd.getCheckpointFile().get()


def test_cluster_requires_checkpoint_directory():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    spark, without_broadcasts, many_partitions, how
):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(40).selectExpr("id div 2 AS key", "id AS value")
    assert collect_sorted_tuples(
        skew.salted_join(skewed_df, lookup_df, "key", how, rows_per_salt=50)
    ) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how), "id", "key", "value"
    )
    partitions_df = skew.salted_join(
        skewed_df, lookup_df, "key", how, rows_per_salt=50
    ).selectExpr("key", "spark_partition_id()")
    assert (
        len({partition for key, partition in partitions_df.collect() if key == 7}) > 4
    )


@pytest.mark.parametrize(("lefts", "rights"), [(1, 3000), (3000, 1), (60, 50)])
def test_tiled_join_distributes_hot_key_on_either_side(
    spark, without_broadcasts, many_partitions, lefts, rights
):
    left_df = spark.range(lefts + 5).selectExpr(
        "id", f"if(id < {lefts}, 7, NULL) AS key"
    )
    right_df = spark.range(rights + 5).selectExpr(
        "id AS other_id", f"if(id < {rights}, 7, -id) AS key"
    )
    joined_df = skew.tiled_join(left_df, right_df, "key", pairs_per_task=100)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key"), *joined_df.columns
    )
    assert joined_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_running_aggregates_span_range_partitions(spark, many_partitions):
    df = spark.range(200).selectExpr("id", "id % 2 AS odd")
    result_df = skew.with_preceding_aggregates(
        df, ["odd"], ["id"], total=("sum", "id"), peak=("max", "id % 150")
    )
    preceding_ids = [range(i % 2, i, 2) for i in range(200)]
    expected = [
        (i, sum(ids), max(j % 150 for j in ids)) if ids else (i, None, None)
        for i, ids in enumerate(preceding_ids)
    ]
    assert collect_sorted_tuples(result_df, "id", "total", "peak") == expected


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_tuples(
            skew.with_new_ids(spark.range(0, 5000, 1, n), "id", "new_id", 2**40)
        )
        for n in (1, 7)
    )
    assert (
        first == second
        and len({new_id for _, new_id in first if new_id > 2**40}) == 5000
    )


def test_convert_units_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="furlongs"):
        units.convert_units(spark.range(1), length=("id", "furlongs"))

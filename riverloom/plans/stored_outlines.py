"""Jobs that read and maintain ``basin_shapes``, the store of precomputed basin outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import geometry
from riverloom.operators import features, shape_store
from riverloom.operators.basin_sums import BasinSums
from riverloom.operators.basins import trace_basins
from riverloom.operators.dissolve import dissolve_with_stored
from riverloom.operators.network import Network
from riverloom.plans import inputs
from riverloom.runtime import run_concurrently, save
from riverloom.sources.tables import Tables


def _commit_changes(
    tables: Tables, changes: DataFrame, **tables_to_replace: DataFrame
) -> None:
    """Upsert ``changes(comid, request_id, wkt, removed)``. Only the changes are written; they are merged on read."""
    upserts = changes.selectExpr(
        "comid", "request_id", "wkt", f"{geometry.SRID} AS srid", "removed"
    )
    tables.commit(
        replace=tables_to_replace, upsert={"basin_shapes": (upserts, ["comid"])}
    )


def _commit_removals(tables: Tables, stored: DataFrame) -> None:
    _commit_changes(
        tables,
        stored.selectExpr(
            "comid",
            "bigint(NULL) AS request_id",
            "string(NULL) AS wkt",
            "true AS removed",
        ),
    )


def get_basin_shapes(
    spark: SparkSession, data_dir: str, requests: DataFrame | str | None = None
) -> DataFrame:
    """Fetch the stored outline, if one exists, of each outlet in the 'info' requests."""
    tables = Tables(spark, data_dir).asking("info", requests)
    return shape_store.get_basin_shapes(tables["basin_shapes"], tables.outlets("info"))


def has_basin_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which requested basins have a stored outline, without reading any geometry."""
    tables = Tables(spark, data_dir)
    return shape_store.has_basin_shape(tables["basin_shapes"], tables.outlets("basin"))


def replay_outline_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored outline served to each 'info' and 'locate' request, and the edit that later invalidated it.

    The request log is replayed chronologically, applying 'store', 'delete' and 'refresh' requests to the
    store. This identifies users who received an outline that has since been corrected.
    """
    tables = Tables(spark, data_dir)
    event_columns = ("request_id", "requested_at")
    edit_requests = (
        tables["requests"]
        .filter("kind IN ('store', 'delete')")
        .select("request_id", *shape_store.EDIT_ARGUMENTS)
    )
    valid_edits = (
        shape_store.check_edits(edit_requests.distinct())
        .filter("problem IS NULL")
        .select(*event_columns, "comid", "action")
    )
    refreshes = tables.requests(
        "refresh", "requested_at", "outlet_id", "'overwrite'"
    ).filter("outlet_id IS NOT NULL")
    located_points = inputs.with_catchment_ids(
        tables, tables.requests("locate", "requested_at", "lon", "lat")
    )
    lookups = located_points.select(*event_columns, "comid").union(
        tables.requests("info", "requested_at", "outlet_id")
    )
    return shape_store.replay_lookups(
        tables["basin_shapes"], valid_edits.union(refreshes), lookups
    )


def store_basin_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Insert the outlines from 'store' requests, overwriting existing ones only if `do_overwrite` is set.

    Writes the changes to ``basin_shapes`` and invalid requests to ``rejected_shape_requests``.
    """
    tables = Tables(spark, data_dir, out_dir).asking("store", requests)
    edits = save(
        shape_store.check_edits(tables.requests("store", *shape_store.EDIT_ARGUMENTS))
    ).df
    existing_shapes = tables["basin_shapes"].selectExpr(
        "comid", "bigint(NULL) AS request_id", "wkt"
    )
    accepted = edits.filter("problem IS NULL")
    rejected = edits.filter("problem IS NOT NULL")
    upserts = save(
        shape_store.store_basin_shapes(existing_shapes, accepted).filter(
            "request_id IS NOT NULL"
        )
    )
    _commit_changes(
        tables,
        upserts.df.selectExpr("*", "false AS removed"),
        rejected_shape_requests=rejected,
    )
    return geometry.with_polygon_area(
        existing_shapes.join(upserts.side("comid"), "comid", "left_anti").union(
            upserts.df
        )
    )


def delete_basin_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Delete the outlines specified by 'delete' requests. Writes the changes to ``basin_shapes``."""
    tables = Tables(spark, data_dir, out_dir).asking("delete", requests)
    _commit_removals(
        tables,
        tables["basin_shapes"].join(
            tables.outlets("delete").toDF("comid"), "comid", "left_semi"
        ),
    )
    return tables["basin_shapes"]


def refresh_basin_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Recompute the outlines specified by 'refresh' requests. Writes the changes to ``basin_shapes``.

    Only stored outlines that are not being refreshed are reused, so the result is independent of request order.
    """
    tables = Tables(spark, data_dir, out_dir).asking("refresh", requests)
    stored_shapes = tables["basin_shapes"]
    outlets = tables.outlets("refresh")
    reusable_shapes = shape_store.delete_basin_shapes(stored_shapes, outlets)
    basins = trace_basins(inputs.network(tables), outlets, stop_at=reusable_shapes)
    outlines = save(
        dissolve_with_stored(
            basins, inputs.load_member_polygons(tables, basins), reusable_shapes
        )
    ).df
    non_null_outlines = outlines.filter("wkt IS NOT NULL")
    _commit_changes(
        tables,
        non_null_outlines.selectExpr(
            "outlet_id AS comid",
            "bigint(NULL) AS request_id",
            "wkt",
            "false AS removed",
        ),
    )
    return shape_store.overwrite_basin_shapes(stored_shapes, outlines)


def invalidate_stored_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evict the outlines of basins that would gain segments from importing the source flowlines.

    Returns the basin sizes before and after the import, and writes the deletions to ``basin_shapes``.
    """
    tables = Tables(spark, data_dir, out_dir)
    stored_shapes = tables["basin_shapes"]
    flowlines = tables["flowlines"]
    existing_features = tables["features"]
    existing_links = tables["flow_links"]

    def compute_sizes(net: Network, size_column: str) -> DataFrame:
        return (
            BasinSums(net, stored_shapes.selectExpr("comid AS outlet_id"))
            .sizes()
            .toDF("comid", size_column)
        )

    def build_post_import_network() -> Network:
        return Network(
            existing_features.union(
                features.build_new_segment_features(flowlines, existing_features)
            ),
            existing_links.union(
                features.build_new_segment_links(flowlines, existing_links)
            ),
        )

    sizes_before, sizes_after = run_concurrently(
        spark,
        lambda: compute_sizes(inputs.network(tables), "n_before"),
        lambda: compute_sizes(build_post_import_network(), "n_after"),
    )
    stale_basins = save(
        sizes_before.join(sizes_after, "comid").filter("n_after > n_before")
    )
    _commit_removals(tables, stale_basins.df)
    return stale_basins.df

"""Jobs that compute basin outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import geometry
from riverloom.operators import dissolve, faces, features
from riverloom.operators.basins import (
    Basins,
    trace_basins,
    upstream_tree,
    with_stored_flag,
)
from riverloom.operators.dissolve import DissolveRetryPolicy
from riverloom.operators.skew import salted_join
from riverloom.operators.spatial import Layer
from riverloom.plans import inputs
from riverloom.runtime import (
    run_concurrently,
    aliased_columns,
    save,
    ensure_parallelism,
)
from riverloom.sources.schemas import HUC12
from riverloom.sources.tables import Tables


def _load_basins_and_catchments(tables: Tables) -> tuple[Basins, Layer]:
    basins = inputs.load_requested_basins(tables)
    return basins, inputs.member_catchments(tables, basins)


def dissolve_catchments(
    spark: SparkSession,
    data_dir: str,
    max_margin: float = DissolveRetryPolicy.max_margin,
) -> DataFrame:
    """Dissolve the catchments of each requested basin into a single outline."""
    basins, catchments = _load_basins_and_catchments(Tables(spark, data_dir))
    retry_policy = DissolveRetryPolicy(max_margin=max_margin, last_resort="faces")
    return dissolve.dissolve(basins, catchments, retry_policy).drop("margin", "method")


def basin_outline_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested basin's outline as separate rings, which supports basins too large for one row."""
    return dissolve.extract_outline_rings(
        *_load_basins_and_catchments(Tables(spark, data_dir))
    )


def dissolve_features(
    spark: SparkSession,
    data_dir: str,
    ftype: str = HUC12,
    max_margin: float = DissolveRetryPolicy.max_margin,
    hull_share: float = DissolveRetryPolicy.hull_share,
) -> DataFrame:
    """Build an outline for each river system by dissolving its terminal unit with all upstream units."""
    tables = Tables(spark, data_dir)
    units = features.select_features(tables["features"], ftypes=[ftype])
    net = inputs.network(tables)
    non_terminal_ids = (
        net.links.filter("from_id <> to_id")
        .selectExpr("from_id AS outlet_id")
        .distinct()
    )
    terminal_units = units.selectExpr("hydroid AS outlet_id").join(
        non_terminal_ids, "outlet_id", "left_anti"
    )
    basins = trace_basins(net, terminal_units)
    retry_policy = DissolveRetryPolicy(max_margin=max_margin, hull_share=hull_share)
    return dissolve.dissolve(
        basins, inputs.member_features(tables, basins), retry_policy
    ).drop("margin", "method")


def dissolve_with_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each requested basin, repairing self-intersecting catchments instead of dropping them.

    Invalid polygons are rebuilt from the area they enclose and counted in ``n_repaired``. ``margin``
    and ``method`` identify the attempt that produced a valid outline.
    """
    tables = Tables(spark, data_dir)
    basins = inputs.load_requested_basins(tables)
    parsed_polygons = geometry.parse(
        ensure_parallelism(basins.placed(tables["catchments"], "comid"))
    ).filter(geometry.IS_POLYGON)
    repaired_polygons = geometry.with_geometry_columns(
        parsed_polygons.selectExpr(
            "segment_id", "patch_id", "status = 'invalid' AS is_repaired", "geom"
        ),
        "if(is_repaired, geo_repair(geom), geom)",
    )
    layer = Layer(repaired_polygons)
    repair_counts = save(
        basins.totals(
            layer.df.filter("is_repaired").select("segment_id"),
            n_repaired=("sum", "1L"),
        )
    )
    return (
        dissolve.dissolve(
            basins,
            layer,
            DissolveRetryPolicy(last_resort="faces"),
            repair_counts.side(),
        )
        .fillna(0, "n_repaired")
        .selectExpr(
            "outlet_id", "n_polygons", "n_repaired", "margin", "method", "wkt", "area"
        )
    )


def dissolve_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each requested basin, reusing stored sub-basin outlines to avoid recomputing them."""
    tables = Tables(spark, data_dir)
    basins = trace_basins(
        inputs.network(tables), tables.outlets("basin"), tables["basin_shapes"]
    )
    return _build_outlines_from_store(tables, basins, DissolveRetryPolicy())


def delineate_basins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_margin: float = DissolveRetryPolicy.max_margin,
    hull_share: float = DissolveRetryPolicy.hull_share,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Resolve each 'delineate' request's point to an outlet and compute its basin outline.

    Stored outlines are reused and never modified. Writes ``basin_trees``, which lists each outlet's
    segments with their parents and tributaries.
    """
    tables = Tables(spark, data_dir, out_dir).asking("delineate", requests)
    net = inputs.network(tables)
    stored_shapes = tables["basin_shapes"]
    outlets = inputs.resolve_point_outlets(tables, net)
    basins = trace_basins(net, outlets, stored_shapes)
    outlines, _ = run_concurrently(
        spark,
        lambda: _build_outlines_from_store(
            tables,
            basins,
            DissolveRetryPolicy(max_margin=max_margin, hull_share=hull_share),
        ),
        lambda: tables.commit(
            replace={
                "basin_trees": with_stored_flag(upstream_tree(basins), stored_shapes)
            }
        ),
    )
    areas = tables["catchments"].selectExpr("comid AS outlet_id", "areasqkm")
    outlets_with_area = save(salted_join(outlets, areas, "outlet_id", "left")).df
    return salted_join(outlets_with_area, outlines, "outlet_id", "left").selectExpr(
        "request_id",
        "outlet_id AS outlet_comid",
        "areasqkm",
        "n_flow_segments",
        "merged_segments",
        "wkt",
        "area",
    )


def _build_outlines_from_store(
    tables: Tables, basins: Basins, retry_policy: DissolveRetryPolicy
) -> DataFrame:
    """Return ``outlet_id, n_flow_segments, merged_segments, wkt, area``. Stored outlets keep their original WKT."""
    stored_shapes = tables["basin_shapes"]
    stored_members = basins.members(
        stored_shapes.selectExpr("comid AS segment_id")
    ).groupBy("outlet_id")
    counts = (
        basins.sizes()
        .join(
            stored_members.agg(
                *aliased_columns(stored="sort_array(collect_list(segment_id))")
            ),
            "outlet_id",
            "left",
        )
        .selectExpr(
            "outlet_id", "n_members", "coalesce(stored, array()) AS merged_segments"
        )
    )
    counts = save(
        counts.selectExpr(
            "* EXCEPT (n_members)",
            "n_members - size(merged_segments) AS n_flow_segments",
        )
    )
    catchments = inputs.load_member_polygons(tables, basins)
    outlines = dissolve.dissolve_with_stored(
        basins, catchments, stored_shapes, retry_policy, counts.side()
    )
    outlines = outlines.select(
        "outlet_id", "n_flow_segments", "merged_segments", "wkt", "area"
    )
    is_stored = "array_contains(merged_segments, outlet_id)"
    reused_outlines = (
        outlines.filter(is_stored)
        .drop("wkt")
        .join(stored_shapes.selectExpr("comid AS outlet_id", "wkt"), "outlet_id")
    )
    return outlines.filter(f"NOT {is_stored}").unionByName(reused_outlines)


def basin_concave_hull(
    spark: SparkSession,
    data_dir: str,
    hull_share: float = DissolveRetryPolicy.hull_share,
) -> DataFrame:
    """Compute each requested basin's concave hull: one simple polygon that preserves the larger concavities."""
    return dissolve.compute_concave_hulls(
        *_load_basins_and_catchments(Tables(spark, data_dir)), hull_share
    )


def basin_polygonize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Polygonize the catchment boundaries of each requested basin and return face counts and areas.

    Invalid rings are included. Writes ``basin_faces``, with one WKT polygon per outlet and face.
    """
    tables = Tables(spark, data_dir, out_dir)
    basins = inputs.load_requested_basins(tables)
    cells = faces.build_border_cells(basins.placed(tables["catchments"], "comid"))
    # Zstandard compresses runs of identical strings to almost nothing; Snappy still needs about 5% of each copy.
    tables.commit(
        replace={"basin_faces": faces.compute_basin_faces(basins, cells)},
        compression="zstd",
    )
    basin_faces = tables["basin_faces"]
    face_stats = basin_faces.groupBy("outlet_id").agg(
        *aliased_columns(n_faces="count(1)", area="sum(area)", largest_area="max(area)")
    )
    return basins.outlets.join(face_stats, "outlet_id", "left").fillna(0, "n_faces")


def simplify_outlines(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Simplify watershed outlines for map display, moving no boundary by more than `tolerance` degrees."""
    tables = Tables(spark, data_dir)
    watersheds = features.select_features(
        tables["features"], bundle="watershed"
    ).selectExpr("hydroid")
    outlines = geometry.filter_valid_polygons(
        ensure_parallelism(
            features.with_geometry(watersheds, tables["feature_geoms"], "inner")
        )
    )
    simplified = geometry.with_geometry_columns(
        outlines.selectExpr("hydroid", "n_points AS n_points_before", "geom"),
        f"geo_simplify(geom, {tolerance}D)",
    )
    return simplified.selectExpr(
        "hydroid",
        "n_points_before",
        "n_points AS n_points_after",
        "geo_text(geom) AS wkt",
    )

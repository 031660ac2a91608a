"""Jobs that ingest, update and export feature store data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import geometry
from riverloom.operators import features, network
from riverloom.operators.basins import trace_basins
from riverloom.operators.dissolve import dissolve
from riverloom.operators.regions import RegionStore
from riverloom.operators.skew import find_free_id_offset, salted_join
from riverloom.operators.spatial import sort_by_grid_cell
from riverloom.plans import inputs
from riverloom.runtime import (
    run_concurrently,
    aliased_columns,
    save,
    ensure_parallelism,
)
from riverloom.sources.delimited import csv_reader, write_csv
from riverloom.sources.flowline_csv import get_quarantined_rows, read_flowlines
from riverloom.sources.schemas import FULL_DRAINAGE, ID_COLUMNS
from riverloom.sources.tables import Tables

_CHANGE_COLUMNS = ("requested_at", "hydroid", "feature_name", "ftype")

# New ids continue from the highest id below this limit, so a huge outlier cannot exhaust the id range.
_ID_CEILING = 2**62


def ingest_flowline_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and validate the publisher's flowline CSV files in `data_dir`, and return a per-flowline report.

    Writes valid rows to ``typed_flowlines`` and invalid rows to ``quarantined_flowlines``. Files are split
    across tasks even if values contain line breaks, and a malformed line does not affect other rows.
    """
    rows = save(read_flowlines(spark, data_dir)).df
    Tables(spark, data_dir, out_dir).commit(
        replace={
            "typed_flowlines": rows.filter("problem IS NULL").drop("problem", "raw"),
            "quarantined_flowlines": get_quarantined_rows(rows),
        }
    )
    return rows.selectExpr(
        "comid",
        "fdate",
        "enabled",
        "gnis_id",
        "gnis_name",
        "lengthkm",
        "reachcode",
        "nhd_ftype",
        "ftype",
        "problem",
    )


def import_flowline_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the features, geometries and links of a flowline delivery that are not yet in the store.

    Appends to ``features``, ``feature_geoms`` and ``flow_links`` in one commit.
    """
    tables = Tables(spark, data_dir, out_dir)
    flowlines = tables["flowlines"]
    new_features, new_geoms, new_links = run_concurrently(
        spark,
        lambda: save(
            features.build_new_segment_features(flowlines, tables["features"])
        ).df,
        lambda: save(
            features.build_new_segment_geometries(flowlines, tables["feature_geoms"])
        ).df,
        lambda: features.build_new_segment_links(flowlines, tables["flow_links"]),
    )
    tables.commit(
        append={
            "features": new_features,
            "feature_geoms": new_geoms,
            "flow_links": new_links,
        }
    )
    report_dfs = [
        flowlines.selectExpr(
            "comid",
            "false AS is_feature",
            "false AS is_line",
            "bigint(NULL) AS target_id",
        ),
        new_features.selectExpr("hydroid", "true", "false", "NULL"),
        new_geoms.selectExpr("entity_id", "false", "true", "NULL"),
        new_links.selectExpr("entity_id", "false", "false", "target_id"),
    ]
    report_aggs = aliased_columns(
        new_feature="bool_or(is_feature)",
        new_geometry="bool_or(is_line)",
        new_targets="sort_array(collect_list(target_id))",
    )
    return reduce(DataFrame.union, report_dfs).groupBy("comid").agg(*report_aggs)


def load_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the raw feature, geometry and link tables and join them into one row per feature.

    Writes ``network_features``, with geometry, and ``network_links``.
    """
    tables = Tables(spark, data_dir, out_dir)
    feature_rows, geoms, link_rows = run_concurrently(
        spark,
        lambda: tables.checked("features"),
        lambda: tables.checked("feature_geoms"),
        lambda: tables.checked("flow_links"),
    )
    links = network.deduplicate_links(link_rows).join(
        feature_rows.selectExpr("hydroid AS from_id"), "from_id", "left_semi"
    )
    network_features = tables.publish(
        "network_features",
        features.with_geometry(feature_rows, geoms),
        network_links=links,
    )
    targets = (
        tables["network_links"]
        .withColumnRenamed("from_id", "hydroid")
        .groupBy("hydroid")
        .agg(
            *aliased_columns(
                ordered="sort_array(collect_list(struct(delta, to_id))).to_id"
            )
        )
    )
    return network_features.join(targets, "hydroid", "left").selectExpr(
        *network_features.columns, "coalesce(ordered, array()) AS targets"
    )


def prepare_geometries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "feature_geoms",
) -> DataFrame:
    """Validate every geometry in a table and cluster the valid ones for spatial joins.

    `table` is 'feature_geoms', 'catchments' or 'requests' (only its 'locate' points are used).
    Writes ``prepared_geometries``, ``prepared_catchments`` or ``prepared_points``, holding 2D WKB and
    bounding boxes sorted by grid cell. Until the source table changes, jobs on the output directory
    read the prepared polygons and skip WKT parsing.
    """
    tables = Tables(spark, data_dir, out_dir)
    name = inputs.PREPARED_TABLES[table]
    source_state = tables.state(table)
    if table == "requests":
        prepared = geometry.prepare_geometries(
            tables.requests("locate", "lon", "lat"), lon_lat=("lon", "lat")
        )
    else:
        keys = (
            ("entity_type", "entity_id")
            if table == "feature_geoms"
            else ("comid", "areasqkm")
        )
        prepared = geometry.prepare_geometries(
            ensure_parallelism(tables[table].select(*keys, "wkt"))
        )
    tables.commit(
        replace={name: sort_by_grid_cell(save(prepared).df)}, made_from=source_state
    )
    return tables[name].drop("geom", "area", "lon", "lat")


def prepare_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the coordinates of 'locate' requests to validated point geometries using `prepare_geometries`."""
    return prepare_geometries(spark, data_dir, out_dir, table="requests")


def partition_catchments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition the valid catchments by region, so that later jobs on `out_dir` read only the regions they need.

    Writes ``catchment_regions``, which stays valid until the catchments change, and returns the region listing.
    """
    return RegionStore(
        spark, inputs.CATCHMENT_REGIONS.publish(Tables(spark, data_dir, out_dir))
    ).directory()


def export_geometries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write features with valid geometry to the CSV directory ``geometry_export``, and read it back."""
    tables = Tables(spark, data_dir, out_dir)
    shapes = geometry.parse(
        ensure_parallelism(
            features.with_geometry(tables["features"], tables["feature_geoms"], "inner")
        )
    )
    valid_rows = shapes.filter("status = 'ok'").selectExpr(
        "hydroid",
        "hydrocode",
        "feature_name",
        "ftype",
        "geom_type",
        "n_points",
        "geo_text(geom) AS wkt",
    )
    export_dir = tables.new_folder("geometry_export")
    write_csv(valid_rows, export_dir)
    tables.commit(exports={"geometry_export": export_dir})
    schema = ", ".join(f"{name} {dtype}" for name, dtype in valid_rows.dtypes)
    return csv_reader(spark, schema).option("mode", "FAILFAST").csv(export_dir)


def upsert_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the geometries of 'save' requests, creating new watersheds or updating existing features.

    Writes new versions of ``features`` and ``feature_geoms``, and returns the features that changed.
    """
    tables = Tables(spark, data_dir, out_dir)
    changes = geometry.with_polygon_area(
        tables.requests("save", *_CHANGE_COLUMNS, "wkt")
    )
    cleaned_changes = changes.selectExpr(
        "* EXCEPT (wkt)", "if(area IS NULL, NULL, wkt) AS wkt"
    )
    outcomes = _commit_upsert(
        tables, cleaned_changes, _find_new_id_offset(tables, tables.requests("save"))
    )
    return outcomes.filter("outcome = 'created' OR shape_saved").selectExpr(
        "request_id",
        "outcome = 'created' AS created",
        "saved_id AS hydroid",
        "feature_name",
        "ftype",
        "bundle",
        "area",
    )


def add_merged_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the dissolved basin of each 'merge' request as a watershed.

    Writes new versions of ``features`` and ``feature_geoms``.
    """
    tables = Tables(spark, data_dir, out_dir)
    return _merge_save_requests(
        tables, tables.requests("merge", *_CHANGE_COLUMNS, "outlet_id")
    )


def add_merged_feature(
    spark: SparkSession,
    data_dir: str,
    outlet_id: int,
    name: str,
    ftype: str = FULL_DRAINAGE,
    hydroid: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the basin upstream of one outlet as a new named feature, or as an update to the feature `hydroid`.

    The request id is derived from the arguments, so repeating a call does not create a duplicate feature.
    """
    if outlet_id is None or not name:
        raise ValueError("an outlet id and a name are required")
    request = spark.sql(
        """SELECT xxhash64(bigint(:outlet), :name, :ftype) | shiftleft(1L, 63) AS request_id,
                  timestamp_ntz'1970-01-01' AS requested_at, bigint(:hydroid) AS hydroid,
                  :name AS feature_name, string(:ftype) AS ftype, bigint(:outlet) AS outlet_id""",
        {"outlet": outlet_id, "name": name, "ftype": ftype, "hydroid": hydroid},
    )
    return _merge_save_requests(Tables(spark, data_dir, out_dir), request)


def compact_table(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None
) -> DataFrame:
    """Compact a table with many appends into a single Parquet directory."""
    tables = Tables(spark, data_dir, out_dir)
    return tables.publish(table, tables[table])


def _merge_save_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    basins, id_offset = run_concurrently(
        tables.spark,
        lambda: trace_basins(inputs.network(tables), requests),
        lambda: _find_new_id_offset(tables, requests),
    )
    outlines = dissolve(
        basins,
        inputs.member_features(tables, basins),
        beside=save(basins.sizes()).side(),
    )
    changes = salted_join(requests, outlines, "outlet_id", "left").selectExpr(
        "request_id",
        "requested_at",
        "hydroid",
        "feature_name",
        f"coalesce(ftype, '{FULL_DRAINAGE}') AS ftype",
        "coalesce(n_members, 0) AS n_members",
        "wkt",
        "area",
    )
    null_if_unknown_exprs = (
        f"if(outcome = 'unknown', NULL, {name}) AS {name}"
        for name in ("n_members", "wkt", "area")
    )
    return _commit_upsert(tables, changes, id_offset).selectExpr(
        "request_id",
        "outcome",
        "saved_id",
        "feature_name",
        "ftype",
        *null_if_unknown_exprs,
    )


def _commit_upsert(tables: Tables, changes: DataFrame, id_offset: int) -> DataFrame:
    """Commit an upsert with new ids above ``id_offset``. ``created_features`` records what each request created."""
    if "created_features" in tables:
        created_features = tables["created_features"]
    else:
        created_features = (
            tables.spark.range(0)
            .selectExpr("id AS request_id", "id AS saved_id")
            .limit(0)
        )
    upsert = features.upsert_features(
        tables["features"], save(changes).df, created_features, id_offset
    )
    tables.commit(
        upsert={"feature_geoms": (upsert.changed_geoms, ["entity_id", "entity_type"])},
        append={
            "features": upsert.new_features,
            "created_features": upsert.new_creations,
        },
    )
    return upsert.outcomes


def _find_new_id_offset(tables: Tables, requests: DataFrame) -> int:
    """Return an offset for new ids, above existing feature ids and avoiding ids used by dangling links or requests."""
    in_range_features = tables["features"].filter(f"hydroid < {_ID_CEILING}L")
    max_id = in_range_features.selectExpr("greatest(max(hydroid), 0)").first()[0]
    existing_tables = {name: tables[name] for name in ID_COLUMNS if name in tables}
    used_id_dfs = (
        table.selectExpr(f"{column} AS id")
        for name, table in existing_tables.items()
        for column in ID_COLUMNS[name]
    )
    return find_free_id_offset(
        reduce(DataFrame.union, used_id_dfs), max_id, requests.count()
    )

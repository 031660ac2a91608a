"""Clip map layers to the requested polygons, producing a dataset for each study area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riverloom.functions import geometry
from riverloom.operators import features
from riverloom.operators.flowlines import deduplicate_flowlines
from riverloom.operators.spatial import Layer
from riverloom.operators.zones import Zones, compute_land_use_from_overlaps
from riverloom.plans import inputs
from riverloom.runtime import run_concurrently, save, ensure_parallelism
from riverloom.sources.tables import Tables


def extract_study_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | str | None = None,
) -> DataFrame:
    """Clip the catchments, flowlines and sites to each requested polygon, including its boundary.

    For each clipped geometry, ``share`` is its fraction of the original and ``amount`` is that fraction of the source
    area (km2) or length (km). Writes ``study_catchments``, ``study_flowlines``, ``study_sites`` and ``study_land_use``
    for valid polygons. Invalid requests are written to ``unusable_study_areas`` with the rejection reason.
    """
    tables = Tables(spark, data_dir, out_dir).asking("zone", requests)
    zone_requests = (
        tables["requests"]
        .filter("kind = 'zone'")
        .select("request_id", "wkt", "area_units")
    )
    zones = Zones(zone_requests)
    clip_tasks = {
        "catchment": lambda: save(
            zones.cut(_load_catchment_layer(tables, zones), "geo_area")
        ).df,
        "flowline": lambda: save(
            zones.cut(_load_flowline_layer(tables), "geo_length")
        ).df,
        "site": lambda: save(zones.cut(_sites(tables), "geo_pieces")).df,
    }
    clipped_layers = dict(
        zip(clip_tasks, run_concurrently(spark, *clip_tasks.values()))
    )
    overlaps = clipped_layers["catchment"].selectExpr(
        "item_id AS comid", "zone", "published AS areasqkm", "share AS ratio"
    )
    valid_requests = zones.answer(zones.layer.df.select("zone").distinct())
    invalid_requests = geometry.parse(
        zone_requests.join(valid_requests, "request_id", "left_anti").distinct()
    )

    columns = ("item_id", "share", "share * published AS amount", "wkt")
    output_tables = {
        f"study_{layer}s": zones.answer(df).selectExpr(
            "request_id", f"'{layer}' AS layer", *columns
        )
        for layer, df in clipped_layers.items()
    }
    tables.commit(
        replace={
            **{
                name: df.sortWithinPartitions("request_id")
                for name, df in output_tables.items()
            },
            "study_land_use": compute_land_use_from_overlaps(
                zones, overlaps, tables["land_cover"]
            ),
            "unusable_study_areas": invalid_requests.selectExpr(
                "request_id", f"{geometry.POLYGON_ERROR_SQL} AS problem", "wkt"
            ),
        }
    )
    return reduce(DataFrame.union, (tables[name] for name in output_tables))


def _load_catchment_layer(tables: Tables, zones: Zones) -> Layer:
    candidates = inputs.catchment_regions(tables).around(zones.layer.df).table
    return Layer(
        candidates.narrowed(
            candidates.df.withColumnsRenamed(
                {"comid": "item_id", "areasqkm": "published"}
            )
        )
    )


def _load_flowline_layer(tables: Tables) -> Layer:
    flowlines = deduplicate_flowlines(tables["flowlines"], "lengthkm", "wkt").toDF(
        "item_id", "published", "wkt"
    )
    return _build_valid_layer(ensure_parallelism(flowlines), geometry.IS_LINE)


def _sites(tables: Tables) -> Layer:
    sites = features.with_geometry(
        features.select_features(tables["features"], bundle="site"),
        tables["feature_geoms"],
    )
    return _build_valid_layer(
        sites.selectExpr("hydroid AS item_id", "double(NULL) AS published", "wkt"),
        "geom_type = 'POINT'",
    )


def _build_valid_layer(df: DataFrame, geom_type_filter: str) -> Layer:
    valid_geometries = geometry.parse(df).filter(
        f"status = 'ok' AND {geom_type_filter}"
    )
    return Layer(
        valid_geometries.select("item_id", "published", "geom", *geometry.BBOX_COLUMNS)
    )
